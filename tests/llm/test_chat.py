"""Tests for chat formatting. All conversations are synthetic."""

import hashlib
from collections import defaultdict
from random import Random

import pytest

from tests.llm.support import (
    EDGE_CASE_TEXTS,
    records,
    stored,
    table,
    with_conflicting_columns,
)
from tillhouse.llm.chat import audit_formatted, format_conversations, parse_turns
from tillhouse.llm.queries import formatted_conversations, read_table

TURN_SCHEMA = "conv_id long, turn long, role string, text string"


def group_sorted_turns(turns) -> dict:
    conversations = defaultdict(list)
    for conv_id, _, role, text in sorted(
        turns, key=lambda t: (t[1] is None, t[1] or 0, t[2] or "", t[3] or "")
    ):
        conversations[conv_id].append((role or "", text or ""))
    return conversations


def assert_digests_match(formatted_df, turns) -> None:
    expected = {}
    for conv_id, conv_turns in group_sorted_turns(turns).items():
        full_text = "".join(f"{role}\n{text}\n" for role, text in conv_turns)
        loss_text = "".join(text for role, text in conv_turns if role == "assistant")
        full_digest, loss_digest = (
            hashlib.sha256(text.encode()).hexdigest() for text in (full_text, loss_text)
        )
        expected[conv_id] = (len(conv_turns), full_digest, len(loss_text), loss_digest)
    audit_rows = audit_formatted(formatted_df).collect()
    assert (
        len(audit_rows) == len(expected)
        and {row[0]: row[1:5] for row in audit_rows} == expected
    )


def test_template_and_loss_mask(spark):
    formatted_df = format_conversations(
        table(
            spark,
            TURN_SCHEMA,
            [(7, 1, "assistant", "né<|im_end|>"), (7, 0, "user", "😀?")],
        )
    )
    (row,) = records(formatted_df, "conv_id")
    assert (
        row["text"]
        == "<|im_start|>user\n😀?<|im_end|>\n<|im_start|>assistant\nné<\\|im_end|><|im_end|>\n"
    )
    assert [row["text"][span["start"] : span["end"]] for span in row["loss_spans"]] == [
        "né<\\|im_end|>"
    ]
    assert audit_formatted(formatted_df).first().formatted_chars == len(row["text"])


def test_arbitrary_content_round_trips_without_injecting_special_tokens(spark):
    rng = Random(2)
    fragments = [
        "<|im_start|>",
        "<|im_end|>",
        "assistant",
        "<",
        "|",
        "\\",
        "\n",
        "n",
        "<\\n",
        *EDGE_CASE_TEXTS[1:],
    ]

    def random_content() -> str | None:
        return (
            "".join(rng.choices(fragments, k=rng.randrange(6)))
            if rng.random() < 0.9
            else None
        )

    turns = [
        (
            rng.choice([None, *range(60)]),
            rng.choice([None, -300, *range(9)]),
            rng.choice(["assistant", random_content()]),
            random_content(),
        )
        for _ in range(900)
    ]
    turns += [*turns[:50], (99, 0, "assistant", "<|é" * 700_000)]
    formatted_df = format_conversations(
        with_conflicting_columns(table(spark, TURN_SCHEMA, turns)), turns_per_part=4
    )
    texts = defaultdict(str)
    for row in formatted_df.orderBy("part").collect():
        assert (
            row.text.count("<|im_start|>")
            == row.text.count("<|im_end|>")
            == row.n_turns
            <= 4
        )
        texts[row.conv_id] += row.text
    assert {
        conv_id: parse_turns(text) for conv_id, text in texts.items()
    } == group_sorted_turns(turns)
    assert_digests_match(formatted_df, turns)


@pytest.mark.parametrize(
    ("conv_id", "numbers"),
    [(1, range(5000)), (None, [0, 1] * 2500), (1, [None] * 5000)],
)
def test_large_conversation_is_split_across_partitions(
    spark, settings, conv_id, numbers
):
    settings(
        {
            "spark.sql.adaptive.enabled": "false",
            "spark.sql.execution.arrow.maxRecordsPerBatch": "5",
        }
    )
    turns = [
        (conv_id, turn, ("user", "assistant")[n % 2], str(n))
        for n, turn in enumerate(numbers)
    ]
    formatted_df = format_conversations(
        table(spark, TURN_SCHEMA, turns), turns_per_part=128
    )
    assert formatted_df.selectExpr("spark_partition_id()").distinct().count() > 1
    assert_digests_match(formatted_df, turns)


def test_defaults_to_one_row_per_conversation_regardless_of_turn_numbering(spark):
    turn_ids = {1: [200, 100], 2: range(129), 3: [None, 5, 5, -(2**40)], None: [0]}
    turns = [
        (conv_id, turn, "assistant", str(n))
        for conv_id, ids in turn_ids.items()
        for n, turn in enumerate(ids)
    ]
    formatted_df = format_conversations(table(spark, TURN_SCHEMA, turns))
    rows = formatted_df.filter("is_whole").collect()
    assert len(rows) == 4 and {
        row.conv_id: parse_turns(row.text) for row in rows
    } == group_sorted_turns(turns)
    assert_digests_match(formatted_df, turns)


def test_is_whole_only_when_conversation_fits_in_first_part(spark):
    turn_ids = {
        1: [0, 1],
        2: [0, 1, 2],
        3: [0, 0, 0],
        4: [0, None],
        5: [9],
        None: [-5, 0],
    }
    turns = [
        (conv_id, turn, "user", "hi")
        for conv_id, ids in turn_ids.items()
        for turn in ids
    ]
    formatted_df = format_conversations(
        table(spark, TURN_SCHEMA, turns), turns_per_part=2
    )
    assert [row.conv_id for row in formatted_df.filter("is_whole").collect()] == [1]
    assert_digests_match(formatted_df, turns)


def test_formatting_and_audit_reuse_turn_shuffle(spark, sample):
    turns_df = read_table(spark, sample, "conversations")
    audit_df = audit_formatted(format_conversations(turns_df, turns_per_part=4))
    audit_df.collect()
    plan = (
        audit_df._jdf.queryExecution()
        .executedPlan()
        .toString()
        .partition("== Initial Plan ==")[0]
    )
    turn_exchanges = [
        line
        for line in plan.splitlines()
        if "Exchange" in line and ", stretch#" in line
    ]
    assert sorted("ReusedExchange" in line for line in turn_exchanges) == [False, True]


def test_empty_input_returns_no_rows(spark):
    assert (
        audit_formatted(format_conversations(table(spark, TURN_SCHEMA, []))).collect()
        == []
    )


def test_sample_conversations_round_trip(spark, sample):
    turns = [tuple(row.values()) for row in stored(sample, "conversations")]
    assert_digests_match(
        format_conversations(read_table(spark, sample, "conversations")), turns
    )
    rows = formatted_conversations(spark, sample).collect()
    assert {row.conv_id: parse_turns(row.text) for row in rows} == group_sorted_turns(
        turns
    )
