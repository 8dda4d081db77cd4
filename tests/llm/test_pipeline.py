"""Test the corpus pipeline end to end. The documents, benchmark item and credentials are synthetic."""

from random import Random

import pytest

import corpus_pipeline
from tests.llm.support import (
    collect_multiset,
    generate_text,
    records,
    table,
    with_conflicting_columns,
)
from tillhouse.scratch import materialize

DOCUMENT_SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"


def test_each_stage_takes_effect_and_preserves_clean_documents(spark, tmp_path):
    rng = Random(19)
    benchmark_text = generate_text(rng, 30)
    clean_texts = [generate_text(rng, 120) for _ in range(60)]
    dirty_texts = {
        100: None,
        101: "1234 5678",
        102: clean_texts[0],
        103: clean_texts[1] + " tako",
        104: f"{generate_text(rng, 50)} {benchmark_text}",
        105: f"{generate_text(rng, 50)} password=invented1",
    }
    texts = {
        **dict(enumerate(clean_texts)),
        **dirty_texts,
        None: generate_text(rng, 50),
    }
    rows = [
        (
            n,
            text,
            "aa" if n else None,
            "large" if n and n < 55 else None,
            len(text or ""),
        )
        for n, text in texts.items()
    ]
    df = with_conflicting_columns(table(spark, DOCUMENT_SCHEMA, [*rows, rows[2]]))
    table(spark, "item_id long, text string", [(1, benchmark_text)]).write.parquet(
        f"{tmp_path}/benchmark.parquet"
    )

    remaining_ids = set(texts)
    for (_, stage), dropped_ids in zip(
        corpus_pipeline.STAGES, [{100, 101}, {102, 103}, {104}, set()]
    ):
        previous_df, df = df, materialize(stage(spark, df, str(tmp_path)), "stage")
        remaining_ids -= dropped_ids
        assert (
            df.dtypes == previous_df.dtypes
            and {row["doc_id"] for row in records(df)} == remaining_ids
        )
    texts[105] = texts[105].replace("invented1", "[REDACTED]")
    assert collect_multiset(df, "doc_id", "text", "n_chars") == {
        (n, texts[n], len(texts[n])): 1 for n in remaining_ids
    }

    source_counts = collect_multiset(
        corpus_pipeline.STAGES[-1][1](spark, df, str(tmp_path)), "source"
    )
    assert source_counts["large",] < 54 and source_counts[None,] > 8


def test_pipeline_runs_on_empty_tables(spark, tmp_path):
    table(spark, DOCUMENT_SCHEMA, []).write.parquet(f"{tmp_path}/documents.parquet")
    table(spark, "item_id long, text string", []).write.parquet(
        f"{tmp_path}/benchmark.parquet"
    )
    result_df = corpus_pipeline.run(spark, str(tmp_path))
    assert result_df.isEmpty() and result_df.columns[:5] == [
        "doc_id",
        "text",
        "lang",
        "source",
        "n_chars",
    ]


def test_pipeline_handles_missing_language_labels_and_very_long_texts(spark, tmp_path):
    long_text = generate_text(Random(25), 200_000)
    texts = [f"{long_text} token=invented2", f"{long_text} tako", "short"]
    rows = [(n, text, None, None, None) for n, text in enumerate(texts)]
    table(spark, DOCUMENT_SCHEMA, rows).write.parquet(f"{tmp_path}/documents.parquet")
    table(spark, "item_id long, text string", []).write.parquet(
        f"{tmp_path}/benchmark.parquet"
    )
    with pytest.warns(UserWarning, match="No language"):
        result = records(corpus_pipeline.run(spark, str(tmp_path)))
    assert [row["text"].removeprefix(long_text) for row in result] == [
        " token=[REDACTED]",
        "short",
    ]
