"""Current stock and weekly sales totals from streams of staged rows."""

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from tillhouse.functions.sql import aliased_columns
from tillhouse.functions.stock import AVAILABLE_QUANTITY
from tillhouse.operators.facts import SHORT_NAMES, STAGING_ORDER
from tillhouse.reports.sales import weekly_totals
from tillhouse.schemas import SALES_WEEK_KEY, SKU_KEY, TableSpec, typed
from tillhouse.sources.warehouse import Warehouse
from tillhouse.streaming.batches import (
    upsert_streaming_aggregate,
    upsert_first_by_key,
    start,
)

CURRENT_STOCK = TableSpec(
    "current_stock",
    {
        **typed("string", *SKU_KEY),
        "snapshot_date": "date",
        "asin": "string",
        "available_quantity": "bigint",
        "last_in_stock_date": "date",
        "snapshots": "bigint",
    },
    SKU_KEY,
)
COUNTED_SALES = TableSpec(
    "counted_sales",
    {
        **typed("string", "marketplace", "child_asin", "report_id"),
        "start_date": "date",
        "loaded_at": "timestamp",
        "id": "bigint",
        **typed("int", "units", "sessions"),
        "revenue": "decimal(14,2)",
    },
    SALES_WEEK_KEY,
    partition_date="start_date",
)
WEEKLY_TOTALS = TableSpec(
    "weekly_sales_totals",
    {
        "marketplace": "string",
        "start_date": "date",
        **typed("bigint", "products", "units"),
        "revenue": "decimal(24,2)",
        "sessions": "bigint",
    },
    ("marketplace", "start_date"),
    partition_date="start_date",
)


def stream_current_stock(
    warehouse: Warehouse, snapshots: DataFrame, interval: str | None = None
) -> StreamingQuery:
    """Maintain each SKU's latest stock level in `current_stock`. Late rows are counted but never replace newer ones."""
    stock_levels_df = (
        snapshots.selectExpr("*", f"{AVAILABLE_QUANTITY} AS available_quantity")
        .groupBy(*SKU_KEY)
        .agg(
            *aliased_columns(
                newest="max(struct(snapshot_date, asin, available_quantity))",
                last_in_stock_date="max(IF(available_quantity > 0, snapshot_date, NULL))",
                snapshots="count(*)",
            )
        )
        .selectExpr("* EXCEPT (newest)", "newest.*")
    )
    return upsert_streaming_aggregate(
        stock_levels_df, warehouse[CURRENT_STOCK].create(), interval
    )


def stream_weekly_totals(
    warehouse: Warehouse, staged_sales: DataFrame, interval: str | None = None
) -> StreamingQuery:
    """Maintain `weekly_sales_totals`, deduplicating weeks that were reported more than once.

    The row selected for each product and week must be retained indefinitely. That is too large for a state store, so
    it is kept in the `counted_sales` table, from which each micro-batch reads only the affected weeks.
    """
    deduplicated_table = warehouse[COUNTED_SALES].create()
    totals_table = warehouse[WEEKLY_TOTALS].create()
    sales_df = staged_sales.filter("child_asin IS NOT NULL").withColumnsRenamed(
        SHORT_NAMES
    )

    def process_batch(batch_df: DataFrame) -> None:
        weeks = deduplicated_table.dates_of(batch_df)
        upsert_first_by_key(deduplicated_table, batch_df, STAGING_ORDER, weeks)
        totals_table.replace(weekly_totals(deduplicated_table.read(weeks)), weeks)

    return start(
        sales_df.selectExpr(*COUNTED_SALES.columns),
        totals_table,
        process_batch,
        interval,
    )
