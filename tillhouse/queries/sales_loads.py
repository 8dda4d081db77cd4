"""Sales loads from landed reports through staging to the fact table, and the end-to-end weekly refresh."""

import logging
from datetime import date, datetime, timezone

from pyspark.sql import DataFrame, SparkSession

from tillhouse.feeds import SALES, SOURCE_SYSTEM
from tillhouse.functions import dates
from tillhouse.functions.numbers import cast_money
from tillhouse.functions.sql import as_utc, literal, aliased_columns
from tillhouse.operators import facts, identity, marketplaces
from tillhouse.operators.job_log import FILE_JOB_KEY, with_job_status
from tillhouse.operators.merges import last_per_key
from tillhouse.plans import raw_files, sales, sales_fact, weekly
from tillhouse.plans.job_log import read_log
from tillhouse.plans.loading import insert_if_absent
from tillhouse.queries.common import (
    FIRST_STAGED_CTE,
    RUN_AT,
    RUN_DATE_SQL,
    RUN_TIME_SQL,
    create_scratch_warehouse,
    to_utc_sql,
)
from tillhouse.schemas import (
    ARCHIVE_OBJECTS,
    CATALOG_RESPONSES,
    DIM_PRODUCT,
    EXPORTED_TABLES,
    FCT_SALES,
    JOB_EVENTS,
    JOB_LOG,
    MARKETPLACES,
    REPORT_FILES,
    SALES_METRICS,
    SALES_COLUMNS,
    SALES_WEEK_KEY,
    STG_SALES,
)
from tillhouse.sources.archive import recover_manifest
from tillhouse.sources.inputs import Inputs
from tillhouse.sources.sales_reports import parse_sales_files

logger = logging.getLogger(__name__)

STAGED_COLUMNS = (
    "report_id",
    *SALES_COLUMNS,
    "report_document_id",
    "s3_key",
    "file_checksum",
    "loaded_at",
)
SALES_MEASURE_COLUMNS = ("units_ordered", "ordered_product_sales_amount")


def ingest_sales(
    spark: SparkSession, folder: str, run_at: datetime = RUN_AT
) -> DataFrame:
    """Run the weekly sales load for all configured marketplaces and return the rows inserted into staging."""
    warehouse, inputs = create_scratch_warehouse(spark, folder, STG_SALES, JOB_LOG)
    result = sales.ingest_sales(
        warehouse, inputs[REPORT_FILES], inputs[MARKETPLACES], run_at
    )
    return result.staged.inserted.selectExpr(*STAGED_COLUMNS)


def ingest_sales_dry_run(
    spark: SparkSession, folder: str, run_at: datetime = RUN_AT
) -> DataFrame:
    """Run the weekly sales load in dry-run mode and return the job log rows for the archived files."""
    warehouse, inputs = create_scratch_warehouse(spark, folder, STG_SALES, JOB_LOG)
    result = sales.ingest_sales(
        warehouse, inputs[REPORT_FILES], inputs[MARKETPLACES], run_at, dry_run=True
    )
    archived_keys_df = (
        result.files.filter("outcome = 'archived'").select(*FILE_JOB_KEY).distinct()
    )
    return (
        read_log(warehouse)
        .filter(
            f"source_system = '{SOURCE_SYSTEM}' AND report_type = '{SALES.report_type}'"
        )
        .join(archived_keys_df, list(FILE_JOB_KEY), "left_semi")
        .selectExpr(
            "marketplace",
            "report_id",
            "document_id",
            "request_status",
            "s3_key",
            "file_checksum",
            "downloaded_at",
            "error_message",
        )
    )


def ingest_sales_manifest(
    spark: SparkSession,
    folder: str,
    archive_folder: str | None = None,
    run_at: datetime = RUN_AT,
) -> DataFrame:
    """Stage raw sales files under their original report IDs and return the inserted rows.

    Files are read from `archive_folder` if given, otherwise from `archive_objects` upserted with the latest landed
    report per `s3_key`. Report IDs are recovered from the landed reports and job events.
    """
    warehouse, inputs = create_scratch_warehouse(spark, folder, STG_SALES)
    landed_df = inputs.reports(SALES)
    latest_files_df = last_per_key(
        landed_df, ["s3_key"], ["landed_at", "file_id"]
    ).select("s3_key", "landed_at", "payload")
    source = archive_folder or inputs[ARCHIVE_OBJECTS].join(
        latest_files_df, "s3_key", "left_anti"
    ).union(latest_files_df)
    result = raw_files.ingest_sales_files(
        warehouse, source, recover_manifest(landed_df, inputs[JOB_EVENTS]), run_at
    )
    return result.inserted.selectExpr(*STAGED_COLUMNS)


def rerun_sales_marketplace(
    spark: SparkSession, folder: str, marketplace: str = "CA", run_at: datetime = RUN_AT
) -> DataFrame:
    """Rerun the weekly sales load for one marketplace and return the outcome of each file."""
    warehouse, inputs = create_scratch_warehouse(spark, folder, STG_SALES, JOB_LOG)
    result = sales.ingest_sales(warehouse, inputs[REPORT_FILES], [marketplace], run_at)
    return result.files.selectExpr(
        "file_id", "report_id", "outcome", "rows_parsed", "rows_inserted"
    )


def backfill_sales(
    spark: SparkSession, folder: str, run_at: datetime = RUN_AT
) -> DataFrame:
    """Backfill all weeks missing from staging and return the outcome per marketplace and week."""
    warehouse, inputs = create_scratch_warehouse(spark, folder, STG_SALES, JOB_LOG)
    return sales.backfill_sales(
        warehouse, inputs[REPORT_FILES], inputs[MARKETPLACES], run_at
    )


def stage_sales_by_report(
    spark: SparkSession, folder: str, run_at: datetime = RUN_AT
) -> DataFrame:
    """Stage all landed sales reports and return row counts and inserted totals per accepted file."""
    warehouse, inputs = create_scratch_warehouse(spark, folder, STG_SALES)
    counts_df = sales.stage_sales(warehouse, inputs.reports(SALES), run_at).file_counts(
        **sales.SALES_TOTALS
    )
    return counts_df.filter("reason IS NULL").selectExpr(
        "file_id",
        "rows_parsed",
        "rows_inserted",
        "rows_parsed - rows_inserted AS duplicates_skipped",
        "units AS units_inserted",
        "revenue AS revenue_inserted",
    )


def stage_sales_by_week(
    spark: SparkSession, folder: str, run_at: datetime = RUN_AT
) -> DataFrame:
    """Stage landed rows with a new week and product key, skipping restatements, and return the inserted rows."""
    warehouse, inputs = create_scratch_warehouse(spark, folder, STG_SALES)
    parsed = parse_sales_files(inputs.reports(SALES)).materialized("start_date")
    result = insert_if_absent(
        warehouse, STG_SALES, parsed, run_at, parsed.tally.dates, SALES_WEEK_KEY
    )
    return result.inserted.selectExpr(*STAGED_COLUMNS)


def weekly_refresh(
    spark: SparkSession, folder: str, run_at: datetime = RUN_AT
) -> DataFrame:
    """Run the weekly (Monday) refresh and return sales totals and a change summary per marketplace."""
    warehouse, inputs = create_scratch_warehouse(
        spark, folder, *EXPORTED_TABLES, JOB_LOG
    )
    files_df = inputs[REPORT_FILES]
    responses_df = inputs[CATALOG_RESPONSES]
    result = weekly.weekly_refresh(
        warehouse, files_df, responses_df, inputs[MARKETPLACES], run_at
    )
    if result.errors:
        raise RuntimeError(
            f"These steps raised errors: {', '.join(result.errors)}."
        ) from next(iter(result.errors.values()))
    return result.summary


SKIP_COMPLETED_JOBS_SQL = f"""
SELECT f.file_id, f.marketplace, f.report_id, f.document_id, arg_max(e.request_status, e.seq) AS last_status,
       coalesce(last_status = 'completed', false) AS done
FROM report_files f
LEFT JOIN job_events e ON e.source_system = '{SOURCE_SYSTEM}' AND e.report_type = '{SALES.report_type}'
     AND e.marketplace = f.marketplace AND e.report_id = f.report_id AND e.document_id = f.document_id
WHERE f.feed = 'sales' GROUP BY 1, 2, 3, 4
"""


def skip_completed_jobs(spark: SparkSession, folder: str) -> DataFrame:
    """Return each landed sales file with its latest job status, flagging files that are already loaded."""
    inputs = Inputs(spark, folder)
    return with_job_status(inputs.reports(SALES), inputs[JOB_EVENTS], SALES).selectExpr(
        "file_id", "marketplace", "report_id", "document_id", "last_status", "done"
    )


LAST_FULL_WEEK_SQL = f"""
SELECT file_id, report_date, landed_on - isodow(landed_on + 1)::INT - 6 AS start_date,
       start_date + 6 AS end_date, ((start_date - report_date) // 7)::BIGINT AS weeks_late
FROM (SELECT *, {to_utc_sql("landed_at")}::DATE AS landed_on FROM report_files WHERE feed = 'sales')
"""


def last_full_week(spark: SparkSession, folder: str) -> DataFrame:
    """Return the last full week as of each sales file's landing time, and the file's lag in weeks."""
    return (
        Inputs(spark, folder)
        .reports(SALES)
        .selectExpr(
            "file_id",
            "report_date",
            f"{dates.last_full_week(dates.utc_date('landed_at'))} AS start_date",
            f"{dates.week_end('start_date')} AS end_date",
            "datediff(start_date, report_date) div 7 AS weeks_late",
        )
    )


BACKFILL_CALENDAR_SQL = f"""
SELECT marketplace, day::DATE AS start_date, day::DATE + 6 AS end_date
FROM marketplaces, range(DATE '{sales.HISTORY_START}', {RUN_DATE_SQL} - 6, INTERVAL 1 DAY) days(day)
WHERE dayname(day) = 'Sunday'
"""


def backfill_calendar(
    spark: SparkSession, folder: str, run_at: datetime = RUN_AT
) -> DataFrame:
    """Cross join the configured marketplaces with every full week of the sales history."""
    return marketplaces.week_calendar(
        Inputs(spark, folder)[MARKETPLACES], sales.HISTORY_START, as_utc(run_at).date()
    )


MISSING_WEEKS_SQL = f"{BACKFILL_CALENDAR_SQL} EXCEPT SELECT marketplace, start_date, end_date FROM stg_sales"


def missing_weeks(
    spark: SparkSession, folder: str, run_at: datetime = RUN_AT
) -> DataFrame:
    """Return the marketplace weeks in the backfill calendar that have no staged rows."""
    return marketplaces.missing_weeks(
        backfill_calendar(spark, folder, run_at), Inputs(spark, folder)[STG_SALES]
    )


TABLE_IO_SQL = f"""
SELECT marketplace, start_date, count(*) AS row_count, count(DISTINCT report_id) AS reports,
       sum(units_ordered)::BIGINT AS units, sum(ordered_product_sales_amount)::DECIMAL(24,2) AS revenue,
       {to_utc_sql("max(loaded_at)")} AS last_loaded_at
FROM stg_sales GROUP BY ALL
"""


def table_io(
    spark: SparkSession,
    folder: str,
    split_at: datetime = datetime(2026, 1, 1, tzinfo=timezone.utc),
) -> DataFrame:
    """Copy staged sales in three appends (the second is empty) and aggregate the copy by marketplace and week."""
    warehouse, inputs = create_scratch_warehouse(spark, folder)
    table = warehouse[STG_SALES].create()
    source_df = inputs[STG_SALES]
    for predicate in (
        f"loaded_at < {literal(split_at)}",
        "false",
        f"loaded_at >= {literal(split_at)}",
    ):
        logger.info(
            "Appended %d rows.", table.append(source_df.filter(predicate)).count()
        )
    agg_columns = aliased_columns(
        row_count="count(*)",
        reports="count(DISTINCT report_id)",
        units="sum(units_ordered)",
        revenue=cast_money("sum(ordered_product_sales_amount)"),
        last_loaded_at="max(loaded_at)",
    )
    return table.read().groupBy("marketplace", "start_date").agg(*agg_columns)


SELECT_SLICE_SQL = f"SELECT id, {', '.join(SALES_COLUMNS)} FROM stg_sales SEMI JOIN marketplaces USING (marketplace)"


def select_slice(
    spark: SparkSession,
    folder: str,
    marketplace: str | None = None,
    week: date | None = None,
) -> DataFrame:
    """Return staged sales filtered by marketplace and week, defaulting to all configured marketplaces and all weeks."""
    warehouse, inputs = create_scratch_warehouse(spark, folder, STG_SALES)
    selected_marketplaces = (
        inputs[MARKETPLACES] if marketplace is None else [marketplace]
    )
    return marketplaces.filter_marketplaces(
        warehouse[STG_SALES].read([week] if week else None), selected_marketplaces
    ).selectExpr("id", *SALES_COLUMNS)


_EXISTS_IN_FACT_SQL = """EXISTS (SELECT 1 FROM fct_sales f
    WHERE f.start_date = s.start_date AND f.marketplace = s.marketplace
      AND f.child_asin IS NOT DISTINCT FROM s.child_asin)"""

UNLOADED_SALES_SQL = f"""
SELECT id, report_id, marketplace, start_date, child_asin, units_ordered, ordered_product_sales_amount
FROM stg_sales s WHERE NOT {_EXISTS_IN_FACT_SQL}
"""


def unloaded_sales(spark: SparkSession, folder: str) -> DataFrame:
    """Return staged rows whose week and product key is not yet in the sales fact table."""
    inputs = Inputs(spark, folder)
    return facts.find_unloaded_sales(inputs[STG_SALES], inputs[FCT_SALES]).selectExpr(
        "id",
        "report_id",
        "marketplace",
        "start_date",
        "child_asin",
        *SALES_MEASURE_COLUMNS,
    )


ENRICH_SALES_SQL = """
SELECT s.id, s.marketplace, s.start_date, s.child_asin, s.parent_asin, p.product_id, p.sku, p.title, p.brand
FROM stg_sales s LEFT JOIN dim_product p ON p.marketplace = s.marketplace AND p.asin = s.child_asin
"""


def enrich_sales(spark: SparkSession, folder: str) -> DataFrame:
    """Enrich staged sales with the product ID, SKU, title and brand from the product dimension."""
    inputs = Inputs(spark, folder)
    return identity.with_product(inputs[STG_SALES], inputs[DIM_PRODUCT]).selectExpr(
        "id",
        "marketplace",
        "start_date",
        "child_asin",
        "parent_asin",
        *identity.PRODUCT_COLUMNS,
    )


_REPAIRED_FACT_CTE = f"""repaired_fact AS (
    SELECT f.* REPLACE (if(p.sku IS NULL, f.sku, p.sku) AS sku, if(p.sku IS NULL, f.title, p.title) AS title,
                        if(p.sku IS NULL, f.brand, p.brand) AS brand, {to_utc_sql("f.loaded_at")} AS loaded_at,
                        if(p.sku IS NULL, f.product_id, p.product_id) AS product_id),
           p.sku IS NOT NULL AS repaired
    FROM fct_sales f
    LEFT JOIN dim_product p ON p.marketplace = f.marketplace AND p.asin = if(f.sku IS NULL, f.child_asin, NULL)
)"""

BACKFILL_SALES_IDENTITY_SQL = f"""
WITH {_REPAIRED_FACT_CTE}
SELECT start_date, marketplace, child_asin, sku, product_id, title, brand, units_ordered,
       ordered_product_sales_amount, loaded_at, repaired
FROM repaired_fact
"""


def backfill_sales_identity(spark: SparkSession, folder: str) -> DataFrame:
    """Backfill product columns in the sales fact table without inserting, and return it with repaired rows flagged."""
    warehouse, _ = create_scratch_warehouse(
        spark, folder, STG_SALES, DIM_PRODUCT, FCT_SALES
    )
    product_columns = ("child_asin", "sku", "product_id", "title", "brand")
    fact_df = sales_fact.build_sales_fact(warehouse, RUN_AT, insert=False).fact
    return fact_df.selectExpr(
        "start_date",
        "marketplace",
        *product_columns,
        *SALES_MEASURE_COLUMNS,
        "loaded_at",
        "repaired",
    )


BUILD_SALES_FACT_SQL = f"""
WITH {FIRST_STAGED_CTE}, {_REPAIRED_FACT_CTE}
SELECT {", ".join(FCT_SALES.columns)} FROM repaired_fact
UNION ALL
SELECT s.marketplace, start_date, end_date, child_asin, s.parent_asin, p.sku, {", ".join(SALES_METRICS)},
       product_id, title, brand, {RUN_TIME_SQL}
FROM first_staged s LEFT JOIN dim_product p ON p.marketplace = s.marketplace AND p.asin = s.child_asin
WHERE NOT {_EXISTS_IN_FACT_SQL}
"""


def build_sales_fact(
    spark: SparkSession, folder: str, run_at: datetime = RUN_AT
) -> DataFrame:
    """Update the sales fact table from staging and the product dimension, and return the full table."""
    warehouse, _ = create_scratch_warehouse(
        spark, folder, STG_SALES, DIM_PRODUCT, FCT_SALES
    )
    return sales_fact.build_sales_fact(warehouse, run_at).fact.drop(
        "inserted", "repaired"
    )


RESTATE_SALES_FACT_SQL = f"""
WITH latest AS (
    FROM stg_sales QUALIFY row_number() OVER (
        PARTITION BY marketplace, start_date, child_asin ORDER BY loaded_at DESC, report_id DESC, id DESC) = 1
), corrections AS (
    SELECT s.*, if(count(*) > 1, 'doubled', 'restated') AS correction
    FROM latest s JOIN fct_sales f USING (marketplace, start_date, child_asin) GROUP BY ALL
    HAVING count(*) > 1 OR bool_or({" OR ".join(f"s.{name} IS DISTINCT FROM f.{name}" for name in SALES_METRICS)})
)
SELECT {", ".join(SALES_COLUMNS)}, product_id, title, brand, {to_utc_sql("loaded_at")} AS loaded_at, NULL AS correction
FROM fct_sales ANTI JOIN corrections USING (marketplace, start_date, child_asin)
UNION ALL
SELECT c.marketplace, start_date, end_date, child_asin, c.parent_asin, p.sku, {", ".join(SALES_METRICS)},
       product_id, title, brand, {RUN_TIME_SQL}, correction
FROM corrections c LEFT JOIN dim_product p ON p.marketplace = c.marketplace AND p.asin = child_asin
QUALIFY row_number() OVER (PARTITION BY c.id ORDER BY product_id) = 1
"""


def restate_sales_fact(
    spark: SparkSession, folder: str, run_at: datetime = RUN_AT
) -> DataFrame:
    """Apply restatements to the sales fact table, deduplicate it, and return it with corrected rows flagged."""
    warehouse, _ = create_scratch_warehouse(
        spark, folder, STG_SALES, DIM_PRODUCT, FCT_SALES
    )
    return sales_fact.restate_sales_fact(warehouse, run_at)
