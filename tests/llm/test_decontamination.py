import re
from random import Random

import duckdb
import pytest

from tests.llm.support import (
    EDGE_CASE_TEXTS,
    documents,
    collect_multiset,
    records,
    table,
    with_conflicting_columns,
)
from tillhouse.llm import decontamination, queries
from tillhouse.llm.decontamination import (
    ContaminationRule,
    measure_contamination,
    remove_contaminated_documents,
    remove_contaminated_spans,
)

BENCHMARK_SCHEMA = "item_id long, text string"


def words(text: str | None) -> tuple[str, ...]:
    return tuple(
        re.findall(
            r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (text or "").encode().lower().decode()
        )
    )


def find_sliding_window_hits(
    text: str | None, items: list[tuple], window_size: int
) -> tuple[list[int], list[int]]:
    doc_words = words(text)
    hit_positions = set()
    matched_ids = set()
    for item_id, item in items:
        for window in {
            words(item)[i : i + window_size]
            for i in range(max(len(words(item)) - window_size + 1, 1))
        } - {()}:
            for start in range(len(doc_words)):
                if doc_words[start : start + len(window)] == window:
                    hit_positions |= set(range(start, start + len(window)))
                    matched_ids |= {item_id} - {None}
    return sorted(hit_positions), sorted(matched_ids)


@pytest.mark.parametrize(
    "max_broadcast_bytes", [1 << 20, 2500], ids=["one scan", "several scans"]
)
def test_hits_match_sliding_window_reference(spark, max_broadcast_bytes):
    rng = Random(12)

    def random_text(length: int) -> str:
        return "".join(
            rng.choice(["a", "A", "b", "7", "é", "É", "c "]) + rng.choice(" ,_\n`")
            for _ in range(length)
        )

    items = [(n % 9, random_text(rng.randint(3, 8))) for n in range(14)]
    items += [(None, random_text(3)), (20, None), (21, "?"), (22, "x")]
    rows = [
        (rng.choice([None, 1, n]), text)
        for n, text in enumerate(
            [*EDGE_CASE_TEXTS, *(random_text(n) for n in range(90))]
        )
    ]
    docs_df = table(spark, "doc_id long, text string", rows + rows[-5:])
    rule = ContaminationRule(
        window_words=4, min_percent=10, max_broadcast_bytes=max_broadcast_bytes
    )
    measured_df = measure_contamination(
        with_conflicting_columns(docs_df),
        with_conflicting_columns(table(spark, BENCHMARK_SCHEMA, items * 2)),
        rule,
    )
    assert collect_multiset(measured_df, "doc_id", "text") == collect_multiset(docs_df)
    report_df = decontamination.contamination_report(
        docs_df, table(spark, BENCHMARK_SCHEMA, items), rule
    )
    assert collect_multiset(
        report_df, "doc_id", "n_words", "n_hit"
    ) == collect_multiset(measured_df, "doc_id", "n_words", "n_hit")
    for row in records(measured_df):
        hit_positions, matched_ids = find_sliding_window_hits(row["text"], items, 4)
        assert (row["hit_words"], row["n_hit"], row["item_ids"]) == (
            hit_positions,
            len(hit_positions),
            matched_ids,
        )
        assert row["n_words"] == len(words(row["text"])) and row["words"] == "extra"
        assert row["contaminated"] == (0 < 10 * len(hit_positions) >= row["n_words"])


def test_removes_contaminated_documents_or_spans(spark):
    item = "one two three four five six seven eight nine ten eleven twelve thirteen"
    at_threshold, below_threshold = (
        f"{item} {'pad ' * padding}" for padding in (247, 248)
    )
    texts = [
        f"> Before, {item.upper()}! After.",
        at_threshold,
        below_threshold,
        "one " * 300_000 + item,
        item[4:],
        None,
    ]
    docs_df = with_conflicting_columns(documents(spark, texts))
    benchmark_df = table(spark, BENCHMARK_SCHEMA, [(1, item)])
    assert (
        records(remove_contaminated_documents(docs_df, benchmark_df))
        == records(docs_df)[2:]
    )
    cleaned_texts = [
        "> Before, After.",
        "pad " * 247,
        "pad " * 248,
        "one " * 300_000,
        item[4:],
        None,
    ]
    assert records(remove_contaminated_spans(docs_df, benchmark_df)) == records(
        with_conflicting_columns(documents(spark, cleaned_texts))
    )


def test_preamble_shared_by_many_items_is_matched_once(spark):
    preamble = " ".join(f"word{n}" for n in range(22))
    docs_df = documents(spark, [preamble] * 5)
    benchmark_df = table(
        spark, BENCHMARK_SCHEMA, [(n, f"{preamble} {n}") for n in range(300)]
    )
    assert (
        decontamination._find_occurrences(
            docs_df, decontamination._build_benchmark_windows(benchmark_df, 13)
        ).count()
        == 5 * 10
    )
    assert [
        row["item_ids"] for row in records(measure_contamination(docs_df, benchmark_df))
    ] == [list(range(300))] * 5


def test_hash_collision_is_not_a_match(spark):
    windows_df = decontamination._build_benchmark_windows(
        table(spark, BENCHMARK_SCHEMA, [(1, "a b")]), 13
    )
    docs_df = documents(spark, ["a b"])
    assert decontamination._find_occurrences(docs_df, windows_df).count() == 1
    colliding_df = windows_df.selectExpr("* EXCEPT (phrase)", "upper(phrase) AS phrase")
    assert decontamination._find_occurrences(docs_df, colliding_df).isEmpty()


def test_empty_tables(spark):
    docs_df = documents(spark, ["a b"])
    benchmark_df = table(spark, BENCHMARK_SCHEMA, [(1, "a b")])
    assert measure_contamination(docs_df.limit(0), benchmark_df).isEmpty()
    unmatched_df = measure_contamination(docs_df, benchmark_df.limit(0))
    assert collect_multiset(unmatched_df, "n_words", "n_hit", "contaminated") == {
        (2, 0, False): 1
    }


def test_query_matches_reference_sql(spark, sample):
    with duckdb.connect() as conn:
        for table_name in ("documents", "benchmark"):
            conn.read_parquet(f"{sample}/{table_name}.parquet").create_view(table_name)
        expected = (
            conn.sql(queries.BENCHMARK_CONTAMINATION_SQL)
            .order("doc_id")
            .df()
            .to_dict("records")
        )
    assert records(queries.benchmark_contamination(spark, sample)) == expected
    assert any(row["contaminated"] for row in expected)
