"""Check that results are unchanged when shuffle files are repeatedly lost during a run."""

import pytest

import corpus_pipeline
from tests.support.losses import assert_fault_tolerant
from tillhouse.llm import queries
from tillhouse.llm.chat import audit_formatted, format_conversations


def chat_digests(spark, folder):
    return audit_formatted(
        format_conversations(
            queries.read_table(spark, folder, "conversations"), turns_per_part=4
        )
    )


@pytest.mark.parametrize(
    "query",
    [
        corpus_pipeline.run,
        chat_digests,
        queries.embedding_groups,
        queries.text_likelihoods,
        queries.toxicity_scores,
        queries.quality_scores,
        queries.document_manifest,
        queries.top_collocations,
    ],
)
def test_results_are_unchanged_after_shuffle_file_loss(spark, sample, query):
    assert_fault_tolerant(spark, query, sample)
