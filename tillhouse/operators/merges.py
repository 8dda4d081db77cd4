"""Keyed deduplication and merges: keep first, keep last, insert if absent and upsert. None of them deletes a key.

Deduplication uses `row_number() = 1`, which Spark plans as a partial group limit before the shuffle. Each map task
therefore emits one row per key, so even a heavily skewed key costs no more than any other. Key comparison is
null-safe when deduplicating.
"""

from collections.abc import Collection, Iterable, Sequence

from pyspark.sql import DataFrame

from tillhouse.functions.sql import comma_separated


def first_per_key(
    df: DataFrame, key: Iterable[str], order_by: Iterable[str]
) -> DataFrame:
    """Return the first row per key, sorted by the SQL expressions in `order_by`."""
    rank_sql = f"row_number() OVER (PARTITION BY {comma_separated(key)} ORDER BY {comma_separated(order_by)}) AS _rank"
    return df.selectExpr("*", rank_sql).filter("_rank = 1").drop("_rank")


def last_per_key(
    df: DataFrame, key: Iterable[str], order_by: Iterable[str]
) -> DataFrame:
    """Return the last row per key, sorted by the ascending SQL expressions in `order_by`."""
    return first_per_key(df, key, [f"{expression} DESC" for expression in order_by])


def rows_to_insert(
    target: DataFrame,
    source: DataFrame,
    key: Sequence[str],
    order_by: Iterable[str] = (),
) -> DataFrame:
    """Return the first source row for each key that is missing from the target.

    Target keys are included in the ranking and always sort first, so a single shuffle performs both the deduplication
    and the anti-join.
    """
    incoming = source.selectExpr("*", "true AS _incoming")
    combined = incoming.unionByName(
        target.selectExpr(*key, "false AS _incoming"), allowMissingColumns=True
    )
    return (
        first_per_key(combined, key, ["_incoming", *order_by])
        .filter("_incoming")
        .drop("_incoming")
    )


def upsert(
    target: DataFrame, source: DataFrame, key: Sequence[str], keep: Collection[str] = ()
) -> DataFrame:
    """Upsert the source into the target and flag inserted rows `is_new`. Source nulls overwrite existing values.

    The source must have one row per key. Columns missing from it, and those in `keep`, are set only on insert.
    """
    value_columns = [
        name for name in source.columns if name in target.columns and name not in key
    ]
    existing = target.selectExpr("*", "true AS _stored")
    incoming = source.selectExpr(
        *key, f"struct({comma_separated(value_columns)}) AS _new"
    )

    def build_merge_expr(name: str) -> str:
        if name not in value_columns:
            return name
        use_source = "_stored IS NULL" if name in keep else "_new IS NOT NULL"
        return f"IF({use_source}, _new.{name}, {name}) AS {name}"

    joined = existing.join(incoming, list(key), "full")
    return joined.selectExpr(
        *map(build_merge_expr, target.columns), "_stored IS NULL AS is_new"
    )
