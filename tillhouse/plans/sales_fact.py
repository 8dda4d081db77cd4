"""Build the weekly sales fact table from staging and apply restatements to it."""

from dataclasses import dataclass
from datetime import date, datetime

from pyspark.sql import DataFrame

from tillhouse.functions.sql import literal, aliased_columns
from tillhouse.operators.facts import (
    new_sales_facts,
    repair_sales_facts,
    sales_corrections,
)
from tillhouse.operators.identity import products_by_asin
from tillhouse.operators.joins import broadcast_size_sql, is_broadcastable
from tillhouse.plans.overlap import WriteBarrier, open_gate, run_concurrently
from tillhouse.schemas import (
    DIM_PRODUCT,
    FCT_SALES,
    REPLACED_SALES,
    SALES_WEEK_KEY,
    STG_SALES,
)
from tillhouse.scratch import materialize, materialize_observed
from tillhouse.sources.warehouse import Warehouse

UPDATE_COUNTS = {
    "rows_inserted": "count_if(inserted)",
    "rows_repaired": "count_if(repaired)",
}


@dataclass(frozen=True)
class FactUpdate:
    """The full fact table after a run, with `inserted` and `repaired` flags on the rows that the run changed."""

    fact: DataFrame

    @property
    def counts(self) -> DataFrame:
        """`rows_inserted` and `rows_repaired` for each marketplace with changes."""
        return (
            self.fact.filter("inserted OR repaired")
            .groupBy("marketplace")
            .agg(*aliased_columns(**UPDATE_COUNTS))
        )


def with_default_flags(fact_df: DataFrame) -> DataFrame:
    """Add `inserted` and `repaired` columns, both set to false."""
    return fact_df.selectExpr("*", "false AS inserted", "false AS repaired")


def build_sales_fact(
    warehouse: Warehouse,
    run_at: datetime,
    insert: bool = True,
    gate: WriteBarrier = open_gate,
) -> FactUpdate:
    """Repair fact rows with a late-arriving SKU and, if `insert` is true, insert the missing rows from staging.

    Existing measures are not restated, and repairs and inserts are committed atomically. Rows without a SKU are stored
    in separate partitions, and a repair reads and rewrites only those. The fact table tracks the staging batches it has
    processed, so after the first run only newly staged weeks are compared instead of the full history.
    Changes are prepared immediately but written only after `gate` returns.
    """
    warehouse.require(STG_SALES, DIM_PRODUCT, FCT_SALES)
    staging = warehouse[STG_SALES]
    fact = warehouse[FCT_SALES]
    existing_df = fact.read()
    staging_version = staging.version()
    processed_batches = fact.version().built_from
    weeks, processed_batches = (
        (staging_version.dates_beyond(processed_batches), staging_version.batches)
        if insert
        else ([], processed_batches)
    )
    products_df = products_by_asin(warehouse[DIM_PRODUCT].read())
    products_df, product_metrics = materialize_observed(
        products_df,
        "products",
        size=broadcast_size_sql(*products_df.drop("product_id").columns),
    )
    can_broadcast = is_broadcastable(product_metrics.size)

    def prepare_repairs() -> tuple[DataFrame, list[date]]:
        repairs_df = repair_sales_facts(
            fact.read(only_open=True), products_df, can_broadcast
        )
        repairs_df, metrics = materialize_observed(
            repairs_df, "repairs", weeks="collect_set(IF(repaired, start_date, NULL))"
        )
        return repairs_df.filter(fact.on_dates(metrics.weeks)).selectExpr(
            "*", "false AS inserted"
        ), sorted(metrics.weeks)

    def prepare_inserts() -> DataFrame:
        new_df = new_sales_facts(
            staging.read(weeks), fact.read(weeks), products_df, run_at, can_broadcast
        )
        return new_df.selectExpr(
            *FCT_SALES.columns, "true AS inserted", "false AS repaired"
        )

    (output_df, repair_weeks), inserts_df = (
        run_concurrently(warehouse.spark, prepare_repairs, prepare_inserts)
        if insert
        else (prepare_repairs(), None)
    )
    if weeks == [] and not repair_weeks:
        return FactUpdate(with_default_flags(existing_df))
    if insert:
        output_df = output_df.unionByName(inserts_df)
    gate()
    written_df = fact.replace(
        output_df,
        repair_weeks,
        only_open=True,
        flags=["inserted", "repaired"],
        built_from=processed_batches,
    )
    return FactUpdate(
        written_df.union(
            with_default_flags(
                existing_df.filter(f"NOT {fact.on_dates(repair_weeks, only_open=True)}")
            )
        )
    )


def restate_sales_fact(warehouse: Warehouse, run_at: datetime) -> DataFrame:
    """Apply restatements and fix double-counted weeks. Return the fact table with `correction` set on corrected rows.

    Superseded rows are first appended to `replaced_sales`, unless an interrupted run has already appended them.
    """
    warehouse.require(STG_SALES, DIM_PRODUCT, FCT_SALES)
    fact = warehouse[FCT_SALES]
    audit_table = warehouse[REPLACED_SALES].create()
    join_key = list(SALES_WEEK_KEY)
    existing_df = fact.read()
    columns = [*FCT_SALES.columns, "correction"]
    corrections_df = sales_corrections(
        existing_df, warehouse[STG_SALES].read(), warehouse[DIM_PRODUCT].read(), run_at
    )
    corrections_df = materialize(corrections_df.select(*columns), "corrections")
    weeks = fact.dates_of(corrections_df)

    replaced_df = (
        fact.read(weeks)
        .join(corrections_df.select(*join_key, "correction"), join_key)
        .select(*columns)
    )
    unrecorded_df = replaced_df.exceptAll(
        audit_table.read().filter(fact.on_dates(weeks)).select(*columns)
    )
    audit_table.append(
        unrecorded_df.selectExpr("*", f"{literal(run_at)} AS corrected_at")
    )

    output_df = (
        fact.read(weeks)
        .join(corrections_df, join_key, "left_anti")
        .unionByName(corrections_df, allowMissingColumns=True)
    )
    written_df = fact.replace(
        output_df.selectExpr("*", "correction = 'doubled' AS doubled"),
        weeks,
        flags=["doubled"],
        built_from=fact.version().built_from,
    )
    written_df = written_df.selectExpr(
        *FCT_SALES.columns,
        "decode(doubled, true, 'doubled', false, 'restated') AS correction",
    )
    return written_df.unionByName(
        existing_df.filter(f"NOT {fact.on_dates(weeks)}"), allowMissingColumns=True
    )
