"""Initialize a warehouse, either empty or from an export of another one. Existing tables are left unchanged."""

from functools import partial, reduce

from pyspark.sql import DataFrame

from tillhouse.functions.numbers import sum_or_zero
from tillhouse.functions.sql import aliased_columns
from tillhouse.plans.job_log import read_log
from tillhouse.plans.overlap import run_concurrently
from tillhouse.schemas import (
    AUDIT_TABLES,
    EXPORTED_TABLES,
    JOB_EVENTS,
    JOB_LOG,
    PURCHASING_TABLES,
    WAREHOUSE_TABLES,
    TableSpec,
)
from tillhouse.sources.inputs import Inputs
from tillhouse.sources.warehouse import Warehouse


def create_tables(warehouse: Warehouse, export: Inputs | None = None) -> Warehouse:
    """Create any missing tables, seeding them with a partitioned copy of `export` if provided."""
    missing_specs = [
        spec for spec in EXPORTED_TABLES if export and not warehouse[spec].exists()
    ]
    if missing_specs:
        run_concurrently(
            warehouse.spark,
            *(
                partial(warehouse[spec].create_from, export[spec])
                for spec in missing_specs
            ),
        )
    warehouse.create_archive()
    return warehouse.create(*WAREHOUSE_TABLES)


def adopt_tables(warehouse: Warehouse, export: Inputs, *specs: TableSpec) -> Warehouse:
    """Create the given tables over the export's files without copying them. The job log uses `job_events`."""
    for spec in specs:
        warehouse[spec].create(
            adopt=export.path(JOB_EVENTS if spec == JOB_LOG else spec)
        )
    return warehouse


def export_tables(warehouse: Warehouse, export: Inputs) -> None:
    """Export the tables as plain Parquet in the layout `create_tables` reads. Existing exports are never overwritten."""
    for spec in EXPORTED_TABLES:
        warehouse[spec].read().write.parquet(export.path(spec))


def register_views(warehouse: Warehouse) -> None:
    """Register the current snapshot of each existing table as a temporary view of the same name."""
    for spec in (*WAREHOUSE_TABLES, *AUDIT_TABLES, *PURCHASING_TABLES):
        if warehouse[spec].exists():
            df = read_log(warehouse) if spec == JOB_LOG else warehouse[spec].read()
            df.createOrReplaceTempView(spec.name)


def table_sizes(warehouse: Warehouse) -> DataFrame:
    """Return the row count and marketplace count of each table."""

    def count_by_marketplace(spec: TableSpec) -> DataFrame:
        return (
            warehouse[spec]
            .read()
            .groupBy("marketplace")
            .count()
            .selectExpr(f"'{spec.name}' AS table_name", "count")
        )

    placeholder_rows = ", ".join(f"('{spec.name}', NULL)" for spec in WAREHOUSE_TABLES)
    counts_df = reduce(
        DataFrame.union, map(count_by_marketplace, WAREHOUSE_TABLES)
    ).union(warehouse.spark.sql(f"VALUES {placeholder_rows}"))
    return counts_df.groupBy("table_name").agg(
        *aliased_columns(
            row_count=sum_or_zero("count"), marketplace_count="count(count)"
        )
    )
