"""Join strategies for large or skewed tables."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillhouse.functions.sql import comma_separated
from tillhouse.scratch import materialize

# Broadcast threshold and per-row hash table overhead. A row's size is estimated as its JSON length plus the overhead.
BROADCAST_BYTES, ENTRY_BYTES = 32 << 20, 64
# Salt buckets per task. Skewed keys are split more finely than one bucket per task, since several can hash to one task.
SHARES_PER_TASK = 8


def broadcast_size_sql(*columns: str) -> str:
    """Build a SQL aggregate estimating the broadcast size in bytes of these string columns plus a few numeric ones."""
    return f"coalesce(sum({' + '.join([str(ENTRY_BYTES), *(f'coalesce(octet_length({c}), 0L)' for c in columns)])}), 0)"


def is_broadcastable(size: int) -> bool:
    """Return whether a size measured with `broadcast_size_sql` is within the broadcast threshold."""
    return size <= BROADCAST_BYTES


def broadcast_if_small(entries: DataFrame, size: int) -> DataFrame:
    """Add a broadcast hint if `size`, a `broadcast_size_sql` result or an upper bound on it, is small enough."""
    return F.broadcast(entries) if is_broadcastable(size) else entries


def look_up(
    rows: DataFrame,
    entries: DataFrame,
    key: Sequence[str],
    how: str = "left",
    small: bool = False,
) -> DataFrame:
    """Join `rows`, which may be skewed on any key, to `entries`, an aggregate with one or a few rows per key.

    A direct join reuses the aggregate's partitioning, which prevents adaptive query execution from splitting skewed
    partitions. `entries` is therefore repartitioned first: Spark still broadcasts it if it is below the size threshold,
    and otherwise spreads each skewed key of `rows` over many tasks. Partitioning by a hash of the key keeps the shuffle
    deterministic across task retries.

    Pass `small` when a count or upper bound shows that `entries` can be broadcast. This avoids both shuffles.
    """
    entries = (
        F.broadcast(entries)
        if small
        else entries.repartition(F.expr(f"xxhash64({comma_separated(key)})"))
    )
    return rows.join(entries, list(key), how)


def _find_skewed_keys(
    rows: DataFrame, key: Sequence[str], total_buckets: int
) -> DataFrame:
    """Return the keys that need more than one salt bucket, with the bucket count in `_shares`.

    There are always fewer than `total_buckets` such keys, so the result is safe to broadcast.
    """
    counts = rows.select(*key).groupBy(*key).agg(F.count("*").alias("_rows"))
    buckets = counts.select(
        *key,
        F.ceil(F.col("_rows") / max(rows.count(), 1) * total_buckets).alias("_shares"),
    )
    return F.broadcast(materialize(buckets.filter("_shares > 1"), "hot-keys"))


def skew_join(
    rows: DataFrame,
    entries: DataFrame,
    key: Sequence[str],
    salt_columns: Sequence[str],
    how: str = "inner",
    size: int | None = None,
) -> DataFrame:
    """Run an inner join or any kind of left join, handling skew in `rows` regardless of the session configuration.

    `entries` is broadcast if it is small; its size is measured unless `size` is given. Otherwise the keys of `rows` are
    counted, rows with skewed keys are salted with a hash of `salt_columns`, and only the entries for those keys are
    replicated for each salt value.
    """
    key = list(key)
    if size is None:
        size = entries.selectExpr(broadcast_size_sql("to_json(struct(*))")).first()[0]
    if is_broadcastable(size):
        return rows.join(F.broadcast(entries), key, how)
    skewed_keys = _find_skewed_keys(
        rows,
        key,
        SHARES_PER_TASK
        * int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions")),
    )
    num_salts = F.coalesce("_shares", F.lit(1))
    salted = rows.join(skewed_keys, key, "left").withColumn(
        "_salt", F.pmod(F.xxhash64(*salt_columns), num_salts)
    )
    replicated = entries.join(skewed_keys, key, "left").withColumn(
        "_salt", F.explode(F.sequence(F.lit(0), num_salts - 1))
    )
    return (
        salted.drop("_shares")
        .join(replicated.drop("_shares"), [*key, "_salt"], how)
        .drop("_salt")
    )


def filter_at_least(
    rows: DataFrame, column: str, other: DataFrame, lower_bound: str
) -> DataFrame:
    """Keep the rows where `column` is at least `lower_bound`, a SQL aggregate over `other`.

    Spark evaluates the scalar subquery first and pushes the predicate down to the scan of `rows`, skipping old data.
    """
    return rows.filter(F.col(column) >= other.selectExpr(lower_bound).scalar())
