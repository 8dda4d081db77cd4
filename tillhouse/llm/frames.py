"""DataFrame helpers shared by several operators."""

from collections.abc import Callable, Mapping

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import StructType

from tillhouse.llm.arrays import make_struct_array, slice_texts

# Text is processed in slices of this size, so task memory does not depend on Spark's batch size.
SLICE_BYTES = 4 << 20
# Maximum row count for broadcasting a key table, assuming rows under 100 bytes.
MAX_BROADCAST_KEYS = 500_000
# Replaces null ids so that those rows sort last.
NULL_ID_SENTINEL = 2**63 - 1


def sanitize_text(column: str = "text") -> Column:
    """Return the column as valid UTF-8, with nulls replaced by empty strings."""
    return F.make_valid_utf8(F.coalesce(F.col(column), F.lit("")))


def annotate(
    df: DataFrame,
    compute: Callable[[pa.Array], Mapping[str, object]],
    schema_ddl: str,
    text: Column | None = None,
    slice_bytes: int = SLICE_BYTES,
) -> DataFrame:
    """Add the columns in `schema_ddl` without a shuffle. `compute` maps a slice of texts to one array per column."""
    schema = StructType.fromDDL(schema_ddl)
    arrow_type = to_arrow_type(schema)

    @F.arrow_udf(schema)
    def annotations(texts: pa.Array) -> pa.Array:
        results = [
            make_struct_array(**compute(chunk)).cast(arrow_type)
            for chunk in slice_texts(texts, slice_bytes)
        ]
        # Python workers are reused across tasks and would otherwise retain their peak memory allocation.
        pa.default_memory_pool().release_unused()
        return pa.chunked_array(results, arrow_type).combine_chunks()

    # Wrap the UDF in a generator so it runs once per row, however many downstream filters use its fields.
    new_columns = F.inline(
        F.array(annotations(sanitize_text() if text is None else text))
    )
    return df.drop(*schema.names).select("*", new_columns)


def row_key(id_column: str, content_column: str) -> Column:
    """Build a key that sorts by id and uses a content hash to distinguish null or duplicate ids. Equal rows share it."""
    row_id = F.coalesce(F.col(id_column).cast("long"), F.lit(NULL_ID_SENTINEL))
    return F.struct(row_id.alias("id"), F.xxhash64(content_column).alias("content"))


def id_from_row_key(key: Column) -> Column:
    return F.nullif(key["id"], F.lit(NULL_ID_SENTINEL))


def broadcast_if_small(keys: DataFrame) -> DataFrame:
    """Count a narrow, materialized table and add a broadcast hint if it is small. Otherwise joins shuffle."""
    return F.broadcast(keys) if keys.count() <= MAX_BROADCAST_KEYS else keys


def in_fold(n_folds: int, fold: int) -> Column:
    """Check whether the CRC-32 of `doc_id` as a string, modulo `n_folds`, equals `fold`. Null ids are in no fold."""
    return (
        F.crc32(F.col("doc_id").cast("string").cast("binary")) % n_folds
    ).eqNullSafe(fold)


def sample_labelled_documents(
    documents: DataFrame, labels: DataFrame, label_column: str, max_documents: int
) -> DataFrame:
    """Return `(text, label)` for up to `max_documents` labelled ids, sampled deterministically by hash.

    Null labels and ids are ignored. Ids and texts with multiple labels are deduplicated, keeping the highest label.
    """
    valid_labels = labels.select(
        "doc_id", F.col(label_column).cast("int").alias("label")
    ).dropna()
    max_label = F.max("label").alias("label")
    sampled = (
        valid_labels.groupBy("doc_id")
        .agg(max_label)
        .orderBy(F.xxhash64("doc_id"), "doc_id")
        .limit(max_documents)
    )
    texts = documents.select("doc_id", sanitize_text().alias("text"))
    return texts.join(F.broadcast(sampled), "doc_id").groupBy("text").agg(max_label)
