"""Publish warehouse tables to the relational database that serves the dashboards."""

from collections.abc import Sequence
from datetime import date
from functools import reduce

from pyspark.sql import DataFrame, SparkSession

from tillhouse.functions.numbers import cast_money
from tillhouse.functions.sql import comma_separated, aliased_columns
from tillhouse.operators.merges import first_per_key
from tillhouse.schemas import (
    DIM_PRODUCT,
    FCT_INVENTORY,
    FCT_SALES,
    IDENTITY_MAP,
    TableSpec,
)
from tillhouse.sources.database import Database
from tillhouse.sources.warehouse import Warehouse

# These tables are upserted by natural key; their rows are never deleted.
KEYED_TABLES = (DIM_PRODUCT, FCT_INVENTORY)
# If a keyed table has duplicate keys, the first row in this sort order is published.
DEDUP_ORDER = {
    DIM_PRODUCT.name: ("product_id",),
    FCT_INVENTORY.name: ("loaded_at DESC", "id DESC"),
}
# These tables may have duplicate or null keys, so the database gets an exact copy.
MIRRORED_TABLES = (FCT_SALES, IDENTITY_MAP)
DASHBOARD_TABLES = (*KEYED_TABLES, *MIRRORED_TABLES)


def _partition_digests(df: DataFrame, spec: TableSpec) -> dict[str, str]:
    """Return an order-independent digest of each date partition. An unpartitioned table has one digest, keyed by ''."""
    # xxhash64 skips nulls, so also hash a null indicator for each column.
    hash_inputs = comma_separated(f"{name}, {name} IS NULL" for name in spec.columns)
    digest_sql = (
        f"concat(count(*), ':', sum(CAST(xxhash64({hash_inputs}) AS decimal(20,0))))"
    )
    daily_digests = df.groupBy(*aliased_columns(day=spec.partition_date or "''")).agg(
        *aliased_columns(digest=digest_sql)
    )
    return dict(daily_digests.selectExpr("string(day)", "digest").collect())


def publish(
    warehouse: Warehouse,
    database: Database,
    specs: Sequence[TableSpec] = DASHBOARD_TABLES,
) -> None:
    """Publish each table's partitions that changed since the last publish, creating any missing tables.

    A partition's digest is cleared before its rows are written and saved afterwards, so an interrupted run is safe to
    retry.
    """
    warehouse.require(*specs)
    for spec in specs:
        database.create_table(spec, unique=spec not in MIRRORED_TABLES)
        table = warehouse[spec]
        df, published_digests = table.read(), database.fingerprints(spec)
        current_digests = _partition_digests(df, spec)
        changed_partitions = sorted(
            {day for day, _ in published_digests.items() ^ current_digests.items()}
        )
        if not changed_partitions:
            continue
        database.note_fingerprints(
            spec, published_digests | dict.fromkeys(changed_partitions)
        )
        dates = (
            list(map(date.fromisoformat, changed_partitions))
            if spec.partition_date
            else None
        )
        if spec in MIRRORED_TABLES:
            database.replace(df.filter(table.on_dates(dates)), spec, dates)
        else:
            database.upsert(
                first_per_key(
                    df.filter(table.on_dates(dates)), spec.key, DEDUP_ORDER[spec.name]
                ),
                spec,
            )
        database.note_fingerprints(spec, current_digests)


def published_counts(spark: SparkSession, database: Database) -> DataFrame:
    """Count the database's rows, distinct product ids and distinct SKUs per keyed table and marketplace."""
    tables = (
        database.read(spark, spec).selectExpr(
            f"'{spec.name}' AS table_name", "marketplace", "product_id", "sku"
        )
        for spec in KEYED_TABLES
    )
    counts = aliased_columns(
        row_count="count(*)",
        product_ids="count(DISTINCT product_id)",
        skus="count(DISTINCT sku)",
    )
    return (
        reduce(DataFrame.union, tables)
        .groupBy("table_name", "marketplace")
        .agg(*counts)
    )


def published_sales(spark: SparkSession, database: Database) -> DataFrame:
    """Summarize the database's sales fact per marketplace and week, and its identity map per marketplace."""
    identity_columns = ("marketplace", "child_asin", "product_id", "sku")
    sales_columns = ("start_date", "units_ordered", "ordered_product_sales_amount")
    sales_fact, identity_map = (
        database.read(spark, spec, columns).selectExpr("*", f"'{spec.name}' table_name")
        for spec, columns in (
            (FCT_SALES, identity_columns + sales_columns),
            (IDENTITY_MAP, identity_columns),
        )
    )
    aggregates = aliased_columns(
        row_count="count(*)",
        with_asin="count(child_asin)",
        with_product="count(product_id)",
        with_sku="count(sku)",
        units="sum(units_ordered)",
        revenue=cast_money("sum(ordered_product_sales_amount)"),
    )
    combined = sales_fact.unionByName(identity_map, allowMissingColumns=True)
    return combined.groupBy("table_name", "marketplace", "start_date").agg(*aggregates)
