r"""Format conversations for training, with a loss mask over the assistant's turns.

Each turn is rendered as `<|im_start|>role\ntext<|im_end|>\n`. Roles and texts are escaped by inserting a backslash
after every `<` that precedes `|` or a backslash, so content cannot inject a special token and the original can always
be restored. A newline in a role is escaped as `<\n`.
"""

import hashlib
import itertools
import re
from collections.abc import Iterable, Iterator, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema, to_arrow_type
from pyspark.sql.types import StructType

from tillhouse.llm.arrays import (
    make_list_array,
    lengths_to_offsets,
    concat_ranges,
    segment_sums,
    slices,
    make_struct_array,
    to_utf8,
)
from tillhouse.llm.frames import broadcast_if_small, sanitize_text
from tillhouse.operators.ordered import OrderingSpec
from tillhouse.scratch import materialize

TURN_START = "<|im_start|>"
ROLE_END = "\n"
TURN_END = "<|im_end|>\n"
# Limits memory use, since scatter indices take eight bytes per byte of text.
ASSEMBLY_BATCH_BYTES = 1 << 20
FORMATTED_SCHEMA = (
    "text string, n_turns long, loss_spans array<struct<start: long, end: long>>"
)
DIGEST_SCHEMA = "n_turns long, turns_sha256 string, loss_chars long, loss_sha256 string, formatted_chars long"

_TURN_PATTERN = re.compile(
    f"{re.escape(TURN_START)}(.*?){ROLE_END}(.*?){re.escape(TURN_END)}", re.DOTALL
)
_ESCAPE_PATTERN = re.compile(r"<\\(.)")


def _escape(texts: pa.Array) -> pa.Array:
    return pc.replace_substring(
        pc.replace_substring(texts, "<\\", "<\\\\"), "<|", "<\\|"
    )


def unescape(text: str) -> str:
    return _ESCAPE_PATTERN.sub(
        lambda match: "\n" if match[1] == "n" else "<" + match[1], text
    )


def parse_turns(formatted: str) -> list[tuple[str, str]]:
    """Parse a formatted conversation back into its original `(role, text)` pairs."""
    return [
        (unescape(role), unescape(text))
        for role, text in _TURN_PATTERN.findall(formatted)
    ]


def _assemble_conversations(
    conversations: pa.Array, trained_roles: Sequence[str]
) -> pa.Array:
    """Build the formatted text, turn count and loss spans of each conversation.

    Each turn has five segments. Each segment type is copied into the output buffer with one vectorized scatter.
    """
    turns = conversations.flatten()
    turn_offsets = lengths_to_offsets(conversations.value_lengths().to_numpy())
    roles = pc.replace_substring(_escape(turns.field("role")), "\n", "<\\n")
    texts = _escape(turns.field("text"))
    turn_start, role_end, turn_end = (
        pa.repeat(marker, len(turns)) for marker in (TURN_START, ROLE_END, TURN_END)
    )
    segments = (turn_start, roles, role_end, texts, turn_end)
    stride, text_index = len(segments), 3

    byte_lengths = np.column_stack([pc.binary_length(segment) for segment in segments])
    byte_offsets = lengths_to_offsets(byte_lengths.ravel())
    buffer = pa.allocate_buffer(int(byte_offsets[-1]))
    output = np.frombuffer(buffer, np.uint8)
    for i, segment in enumerate(segments):
        output[concat_ranges(byte_offsets[i:-1:stride], byte_lengths[:, i])] = to_utf8(
            segment
        )[0]
    text_offsets = pa.py_buffer(byte_offsets[turn_offsets * stride])
    formatted = pa.LargeStringArray.from_buffers(
        len(conversations), text_offsets, buffer
    )

    char_offsets = lengths_to_offsets(
        np.column_stack([pc.utf8_length(segment) for segment in segments]).ravel()
    )
    conv_starts = np.repeat(
        char_offsets[turn_offsets[:-1] * stride], np.diff(turn_offsets)
    )
    loss_turns = np.flatnonzero(
        pc.is_in(turns.field("role"), pa.array(trained_roles, pa.string()))
    )
    start, end = (
        char_offsets[loss_turns * stride + i] - conv_starts[loss_turns]
        for i in (text_index, text_index + 1)
    )
    loss_spans = make_list_array(
        make_struct_array(start=start, end=end),
        np.searchsorted(loss_turns, turn_offsets),
    )
    return make_struct_array(
        text=formatted, n_turns=np.diff(turn_offsets), loss_spans=loss_spans
    )


def _partition_turns(df: DataFrame, turns_per_part: int) -> DataFrame:
    """Split conversations into ordered, task-sized chunks keyed by `stretch` (a bucket of turn numbers) and `slice`.

    `slice` is null unless duplicate turn numbers push a bucket over `turns_per_part` rows. Only these skewed buckets
    are range-partitioned to split them further.
    """
    df = df.withColumn("stretch", F.expr(f"turn DIV {turns_per_part}"))
    keyed_df = df.withColumn("key", F.xxhash64("conv_id", "stretch"))
    skewed_keys = materialize(
        keyed_df.groupBy("key").count().where(F.col("count") > turns_per_part),
        "crowded-stretches",
    )
    if skewed_keys.isEmpty():
        return df.withColumn("slice", F.lit(None).cast("int"))
    skewed_df, unskewed_df = (
        keyed_df.join(broadcast_if_small(skewed_keys), "key", how).drop("key")
        for how in ("left_semi", "left_anti")
    )
    return (
        OrderingSpec(("conv_id",), ("turn", "role", "text"))
        .sliced(skewed_df)
        .unionByName(unskewed_df, allowMissingColumns=True)
    )


def _collect_parts(df: DataFrame, turns_per_part: int) -> DataFrame:
    """Collect each part's rows into a sorted `turns` array, with a single shuffle of the chunked rows."""
    df = _partition_turns(df, turns_per_part)
    partition_cols = ("conv_id", "stretch", "slice")
    # A marker row with a null turn in bucket 0 flags conversations that have other buckets, which avoids a join.
    markers_df = (
        df.where("stretch != 0").selectExpr("conv_id", "0L AS stretch").distinct()
    )
    turn_window = Window.partitionBy(*partition_cols).orderBy(
        F.asc_nulls_last("turn"), "role", "text"
    )
    unbounded_window = turn_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    is_whole = F.bool_and(
        F.expr("stretch = 0 AND slice IS NULL AND turn IS NOT NULL")
    ).over(unbounded_window)
    return (
        df.unionByName(markers_df, allowMissingColumns=True)
        .withColumns(
            {"place": F.row_number().over(turn_window) - 1, "is_whole": is_whole}
        )
        .where("turn IS NOT NULL")
        .groupBy(
            *partition_cols,
            F.expr(f"place DIV {turns_per_part}").alias("overflow"),
            "is_whole",
        )
        .agg(
            F.sort_array(F.collect_list(F.struct("place", "role", "text"))).alias(
                "turns"
            )
        )
        .withColumn("part", F.struct("stretch", "slice", "overflow"))
    )


def _collect_conversations(df: DataFrame) -> DataFrame:
    """Collect each conversation into a single part with a sorted `turns` array."""
    turns = F.sort_array(F.collect_list(F.struct("turn", "role", "text"))).alias(
        "turns"
    )
    single_part = "struct(0L AS stretch, int(NULL) AS slice, 0L AS overflow) AS part"
    return (
        df.groupBy("conv_id")
        .agg(turns)
        .selectExpr("*", single_part, "true AS is_whole")
    )


def format_conversations(
    turns_df: DataFrame,
    trained_roles: Sequence[str] = ("assistant",),
    turns_per_part: int | None = None,
) -> DataFrame:
    """Format `(conv_id, turn, role, text)` rows as `(conv_id, part, is_whole, text, n_turns, loss_spans)`.

    `loss_spans` holds the code point ranges of the text from `trained_roles`. By default, each conversation produces
    one row with `is_whole` set to true, regardless of how its turns are numbered.

    Set `turns_per_part` if a conversation may be too large for one row. Conversations with more turns than that, or
    with turn numbers at least that far from 0, are then split across rows and tasks. Concatenate their texts in `part`
    order to get the full conversation.

    Null roles and texts are treated as empty strings. Null turn numbers sort last, ties are broken by role and text,
    and duplicate rows are kept as repeated turns. Rows with a null `conv_id` form one conversation. Other columns are
    ignored, and empty input produces empty output.
    """
    schema = StructType.fromDDL(FORMATTED_SCHEMA)
    arrow_type = to_arrow_type(schema)

    @F.arrow_udf(schema)
    def assemble(conversations: pa.Array) -> pa.Array:
        sizes = pc.binary_length(
            conversations.flatten().field("text")
        ).to_numpy() + len(TURN_START + TURN_END)
        sizes = segment_sums(
            sizes, lengths_to_offsets(conversations.value_lengths().to_numpy())
        )
        chunks = [
            _assemble_conversations(batch, trained_roles).cast(arrow_type)
            for batch in slices(conversations, sizes, ASSEMBLY_BATCH_BYTES)
        ]
        return pa.chunked_array(chunks, arrow_type).combine_chunks()

    turn_number = F.coalesce(F.col("turn").cast("long"), F.lit(2**63 - 1))
    cleaned_df = turns_df.select(
        "conv_id",
        turn_number.alias("turn"),
        sanitize_text("role").alias("role"),
        sanitize_text().alias("text"),
    )
    grouped_df = (
        _collect_conversations(cleaned_df)
        if turns_per_part is None
        else _collect_parts(cleaned_df, turns_per_part)
    )
    return grouped_df.select(
        "conv_id", "part", "is_whole", F.inline(F.array(assemble("turns")))
    )


def _compute_digests(parts: Iterable[dict]) -> dict:
    turns_hash = hashlib.sha256()
    loss_hash = hashlib.sha256()
    counts = {"n_turns": 0, "loss_chars": 0, "formatted_chars": 0}
    for part in parts:
        counts["formatted_chars"] += len(part["text"])
        for role, text in parse_turns(part["text"]):
            counts["n_turns"] += 1
            turns_hash.update(f"{role}\n{text}\n".encode())
        for span in part["loss_spans"]:
            loss_text = unescape(part["text"][span["start"] : span["end"]])
            counts["loss_chars"] += len(loss_text)
            loss_hash.update(loss_text.encode())
    return {
        **counts,
        "turns_sha256": turns_hash.hexdigest(),
        "loss_sha256": loss_hash.hexdigest(),
    }


def audit_formatted(formatted_df: DataFrame) -> DataFrame:
    """Parse formatted text and return per-conversation counts and digests for reconciliation with the source.

    `turns_sha256` covers every role and text, each followed by a newline, and `loss_sha256` covers the unescaped text
    within the loss spans. Conversations marked `is_whole` are processed without a shuffle. SHA-256 is sequential, so
    the parts of any other conversation are shuffled to a single task and streamed through it in order.
    """
    schema = StructType(
        [formatted_df.schema["conv_id"], *StructType.fromDDL(DIGEST_SCHEMA)]
    )
    arrow_schema = to_arrow_schema(schema)

    def audit_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        parts = (part.as_py() for batch in batches for part in batch.to_struct_array())
        conversations = itertools.groupby(parts, lambda part: part["conv_id"])
        digests = (
            {"conv_id": conv_id, **_compute_digests(conv_parts)}
            for conv_id, conv_parts in conversations
        )
        for rows in itertools.batched(digests, 10_000):
            yield pa.RecordBatch.from_pylist(list(rows), arrow_schema)

    multipart_df = (
        formatted_df.where("NOT is_whole")
        .repartition("conv_id")
        .sortWithinPartitions("conv_id", "part")
    )
    return (
        formatted_df.where("is_whole")
        .mapInArrow(audit_partition, schema)
        .union(multipart_df.mapInArrow(audit_partition, schema))
    )
