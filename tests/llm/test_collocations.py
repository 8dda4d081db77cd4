"""Check phrase counts and ranks against Python and SQL reference implementations."""

import re
from collections import Counter
from random import Random
from unittest.mock import patch

import duckdb
import numpy as np
import pytest
from pyspark.sql import functions as F

from tests.llm.support import (
    EDGE_CASE_TEXTS,
    collect_multiset,
    generate_text,
    table,
    with_conflicting_columns,
)
from tillhouse.llm import collocations
from tillhouse.llm.collocations import (
    SUFFIX_BYTES,
    PhraseConfig,
    count_phrases,
    mine_collocations,
    score_phrases,
)
from tillhouse.llm.queries import TOP_COLLOCATIONS_SQL, top_collocations
from tillhouse.llm.suffix_trees import distinct

COLUMNS = "lang string, text string"


def reference_phrase_counts(rows: list[tuple], max_words: int) -> dict[str, Counter]:
    counts = {}
    for lang, text in rows:
        lang_counts = counts.setdefault("und" if lang is None else lang, Counter())
        for segment in re.split(
            r"[.,;:!?\x0A-\x0D]", (text or "").encode().lower().decode()
        ):
            words = tuple(re.findall(r"[^\x20\x09]+", segment))
            lang_counts.update(
                words[i : i + n]
                for n in range(1, max_words + 1)
                for i in range(len(words) - n + 1)
            )
    return counts


def reference_collocations(
    rows: list[tuple], config: PhraseConfig, top_k: int | None = None
) -> Counter:
    result = Counter()
    for lang, freq in reference_phrase_counts(rows, config.max_words).items():
        candidates = [
            words
            for words, count in freq.items()
            if len(words) > 1 and count >= config.min_count
        ]
        fragments = {
            phrase[i:j]
            for phrase in candidates
            for j in range(len(phrase) + 1)
            for i in range(j)
            if j - i < len(phrase)
            and 100 * freq[phrase] >= config.fragment_percent * freq[phrase[i:j]]
        }
        ranked, total_words = [], sum(
            count for words, count in freq.items() if len(words) == 1
        )
        for words in set(candidates) - fragments:
            count = freq[words]
            score, k = min(
                (10**6 * count * count // (freq[words[:k]] * freq[words[k:]]), k)
                for k in range(1, len(words))
            )
            ranked.append(
                (
                    " ".join(words),
                    count,
                    freq[words[:k]],
                    freq[words[k:]],
                    total_words,
                    score,
                )
            )
        ranked.sort(key=lambda row: (-row[-1], -row[1], row[0].encode()))
        result.update((lang, rank, *row) for rank, row in enumerate(ranked[:top_k], 1))
    return result


@pytest.fixture(scope="module")
def rows() -> list[tuple]:
    """Skewed corpus: one word makes up a third of the text, often in runs, so every prefix length exceeds the budget."""
    rng = Random(13)
    words = ["the"] * 9 + [
        "The",
        "É",
        "é",
        "a\x00b",
        "x\xa0y",
        "\U0001f600",
        "￿",
        "-",
        *generate_text(rng, 12).split(),
    ]
    separators = [" "] * 20 + ["\t", "  ", ". ", ",", "\n", "\x0b", "?!", " ; "]

    def random_text() -> str:
        return "".join(
            rng.choice(words) + rng.choice(separators)
            for _ in range(rng.randint(0, 80))
        )

    fixed_texts = [
        "New York City, new york",
        "tie one. tie two. ￿ z. \U0001f600 z",
        "ad hoc",
        *EDGE_CASE_TEXTS,
    ]
    random_rows = [
        (rng.choice(["en", "en", "de", None, "und", ""]), random_text())
        for _ in range(300)
    ]
    return [
        *random_rows,
        *[("en", text) for text in fixed_texts] * 12,
        ("rare", "one short text"),
    ]


@pytest.mark.parametrize(
    ("rule", "top"),
    [
        (PhraseConfig(), None),
        (PhraseConfig(min_count=3, memory_bytes=200 * SUFFIX_BYTES), 40),
        (
            PhraseConfig(
                max_words=5,
                min_count=2,
                fragment_percent=80,
                memory_bytes=60 * SUFFIX_BYTES,
            ),
            None,
        ),
    ],
)
def test_ranks_match_reference_for_any_memory_budget(spark, rows, rule, top):
    docs_df = (
        with_conflicting_columns(table(spark, COLUMNS, rows))
        .withColumn("phrase", F.lit(1))
        .repartition(3)
    )
    assert collect_multiset(
        mine_collocations(docs_df, rule, top)
    ) == reference_collocations(rows, rule, top)


@pytest.mark.parametrize("size", [0, 1, 255, 256])
@pytest.mark.parametrize("limit", [1, 200, 1 << 54, 1 << 55, 1 << 62])
def test_distinct_matches_numpy_unique_for_any_key_range(size, limit):
    rng = np.random.default_rng(size)
    keys = rng.choice(np.append(rng.integers(0, limit, 50), limit - 1), size)
    assert all(
        map(np.array_equal, distinct(keys), np.unique(keys, return_inverse=True))
    )


def test_groups_stay_within_budget_when_one_word_exceeds_it(spark):
    rng, budget = Random(5), 2000
    rows = [
        ("en", " ".join(rng.choice(["the", generate_text(rng, 2)]) for _ in range(100)))
        for _ in range(200)
    ]
    config = PhraseConfig(min_count=1, memory_bytes=budget * SUFFIX_BYTES)
    scans = []
    original_per_slice = collocations._per_slice
    with patch.object(
        collocations,
        "_per_slice",
        lambda *args: scans.append(original_per_slice(*args)) or scans[-1],
    ):
        counts_df, _ = count_phrases(table(spark, COLUMNS, rows), config)
    expected = reference_phrase_counts(rows, 3)["en"]
    assert collect_multiset(counts_df) == Counter(
        ("en", " ".join(words), count) for words, count in expected.items()
    )
    group_sizes = [
        size
        for _, size in scans[-1].groupBy("group").agg(F.sum(F.size("counts"))).collect()
    ]
    assert max(group_sizes) <= budget < expected["the",] / 4 and len(group_sizes) > 15


def test_groups_are_balanced_across_enough_partitions_in_one_shuffle(
    spark, rows, settings
):
    settings({"spark.sql.shuffle.partitions": "2"})
    docs_df = table(spark, COLUMNS, rows)
    captured_dfs = []
    repartition = type(docs_df).repartitionById
    config = PhraseConfig(memory_bytes=200 * SUFFIX_BYTES)
    with patch.object(
        type(docs_df),
        "repartitionById",
        lambda *args: captured_dfs.append(repartition(*args)) or captured_dfs[-1],
    ):
        with patch.object(
            collocations, "materialize", wraps=collocations.materialize
        ) as materialize_spy:
            count_phrases(docs_df, config)
    groups_per_task = Counter(
        task
        for task, _ in collect_multiset(
            captured_dfs[0].select(F.spark_partition_id(), "group")
        )
    ).values()
    assert len(groups_per_task) > 2 and max(groups_per_task) <= min(
        collocations.GROUPS_PER_TASK, min(groups_per_task) + 3
    )
    (phrases_df,) = (
        call.args[0]
        for call in materialize_spy.call_args_list
        if call.args[1] == "phrases"
    )
    assert (
        phrases_df._jdf.queryExecution().executedPlan().toString().count("Exchange")
        == 1
    )


def test_counts_all_overlapping_phrases_in_very_long_text(spark):
    rows = [("en", "la " * 2_000_000 + "fin " * 11)]
    assert collect_multiset(
        mine_collocations(table(spark, COLUMNS, rows)), "phrase", "a", "l", "r", "n"
    ) == {
        ("la la la", 1_999_998, 2_000_000, 1_999_999, 2_000_011): 1,
        ("fin fin", 10, 11, 11, 2_000_011): 1,
    }


def test_scores_are_exact_beyond_64_bits(spark):
    phrase_count, right_count = 10**15 - 1, 10**15
    counts_df = table(
        spark,
        "lang string, phrase string, count long",
        [("", "x y", phrase_count), ("", "x", phrase_count), ("", "y", right_count)],
    )
    assert collect_multiset(score_phrases(counts_df), "phrase", "score") == {
        ("x y", 999_999): 1
    }


@pytest.mark.parametrize("rows", [[], [(None, None), ("en", " . ")]])
def test_input_without_words_returns_no_rows(spark, rows):
    result_df = mine_collocations(table(spark, COLUMNS, rows))
    assert result_df.isEmpty() and result_df.columns == [
        "lang",
        "rank",
        "phrase",
        "a",
        "l",
        "r",
        "n",
        "score",
    ]


def test_query_matches_reference_sql(spark, sample):
    with duckdb.connect() as conn:
        conn.read_parquet(f"{sample}/documents.parquet").create_view("documents")
        expected = Counter(conn.sql(TOP_COLLOCATIONS_SQL).fetchall())
    assert expected and collect_multiset(top_collocations(spark, sample)) == expected
