"""Queries that set up, validate and publish the warehouse."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from tillhouse.operators import constraints
from tillhouse.plans import catalog, publishing, quality, sales_fact, setup
from tillhouse.queries.common import RUN_AT, create_scratch_warehouse
from tillhouse.queries.jobs import UPSERT_JOB_LOG_SQL
from tillhouse.queries.products import BUILD_IDENTITY_MAP_SQL
from tillhouse.queries.sales_loads import BUILD_SALES_FACT_SQL
from tillhouse.schemas import (
    DIM_PRODUCT,
    EXPORTED_TABLES,
    FCT_INVENTORY,
    FCT_SALES,
    IDENTITY_MAP,
    STG_INVENTORY,
    STG_SALES,
)
from tillhouse.sources.database import Database, database_from_url
from tillhouse.sources.folders import get_local_path
from tillhouse.sources.inputs import Inputs
from tillhouse.sources.warehouse import Warehouse

DATABASE_URL_CONF_KEY = "spark.tillhouse.database.url"

ENSURE_TABLES_SQL = " UNION ALL ".join(
    [
        *(
            f"""SELECT '{spec.name}' AS table_name, count(*) AS row_count,
                       count(DISTINCT marketplace) AS marketplace_count FROM {spec.name}"""
            for spec in EXPORTED_TABLES
        ),
        "VALUES ('stg_catalog', 0, 0), ('job_log', 0, 0)",
    ]
)


def ensure_tables(spark: SparkSession, folder: str) -> DataFrame:
    """Create the warehouse tables from the export, rerun to exercise idempotency, and return the table sizes."""
    warehouse, export = create_scratch_warehouse(spark, folder)
    setup.create_tables(warehouse, export)
    setup.create_tables(warehouse, export)
    return setup.table_sizes(warehouse)


PUBLISH_TO_DATABASE_SQL = " UNION ALL ".join(
    f"""SELECT '{spec.name}' AS table_name, marketplace, count(*) AS row_count,
               count(DISTINCT product_id) AS product_ids, count(DISTINCT sku) AS skus
        FROM (FROM {spec.name} QUALIFY 1 = row_number() OVER (
              PARTITION BY {", ".join(spec.key)} ORDER BY {", ".join(publishing.DEDUP_ORDER[spec.name])}))
        GROUP BY ALL""" for spec in publishing.KEYED_TABLES
)


def _resolve_database(warehouse: Warehouse, url: str | None) -> Database:
    """Return the database at `url`, falling back to the session config, then to SQLite in the scratch folder."""
    url = url or warehouse.spark.conf.get(DATABASE_URL_CONF_KEY, None)
    local_root = get_local_path(warehouse.root)
    if not (url or local_root):
        raise ValueError(
            f"Name the database to publish to, as `url` or in {DATABASE_URL_CONF_KEY}."
        )
    return database_from_url(url or f"sqlite:{local_root}/dashboards.sqlite")


def publish_to_database(
    spark: SparkSession, folder: str, url: str | None = None
) -> DataFrame:
    """Publish the product dimension and inventory fact, rerun to exercise idempotency, and return published counts."""
    warehouse, _ = create_scratch_warehouse(spark, folder, *publishing.KEYED_TABLES)
    database = _resolve_database(warehouse, url)
    publishing.publish(warehouse, database, publishing.KEYED_TABLES)
    publishing.publish(warehouse, database, publishing.KEYED_TABLES)
    return publishing.published_counts(spark, database)


PUBLISH_SALES_FACT_SQL = f"""
SELECT table_name, marketplace, start_date, count(*) AS row_count, count(child_asin) AS with_asin,
       count(product_id) AS with_product, count(sku) AS with_sku, sum(units_ordered)::BIGINT AS units,
       sum(ordered_product_sales_amount)::DECIMAL(24,2) AS revenue
FROM (SELECT 'fct_sales' AS table_name, * FROM ({BUILD_SALES_FACT_SQL})
      UNION ALL BY NAME SELECT 'identity_map' AS table_name, * FROM ({BUILD_IDENTITY_MAP_SQL}))
GROUP BY ALL
"""


def publish_sales_fact(
    spark: SparkSession, folder: str, url: str | None = None, run_at: datetime = RUN_AT
) -> DataFrame:
    """Publish the sales fact and identity map, update both, publish incrementally, and return their totals."""
    warehouse, _ = create_scratch_warehouse(
        spark, folder, STG_SALES, DIM_PRODUCT, *publishing.MIRRORED_TABLES
    )
    database = _resolve_database(warehouse, url)
    publishing.publish(warehouse, database, publishing.MIRRORED_TABLES)
    sales_fact.build_sales_fact(warehouse, run_at)
    catalog.build_identity_map(warehouse, run_at)
    publishing.publish(warehouse, database, publishing.MIRRORED_TABLES)
    return publishing.published_sales(spark, database)


def _constraint_check_sql(rule_name: str, table: str, violation_condition: str) -> str:
    return f"SELECT '{rule_name}' AS rule_name, marketplace, {violation_condition} AS broken FROM {table}"


def _duplicate_key_condition(*key_columns: str) -> str:
    return f"count(*) OVER (PARTITION BY marketplace, {', '.join(key_columns)}) > 1 AND {key_columns[-1]} IS NOT NULL"


CHECK_CONSTRAINTS_SQL = f"""
SELECT rule_name, marketplace, count(*) AS rows_checked, count(*) FILTER (broken) AS rows_violating
FROM (
    {_constraint_check_sql("sales_document", "stg_sales", "report_document_id IS NULL")}
    UNION ALL {_constraint_check_sql("sales_report_key", "stg_sales", _duplicate_key_condition("report_id", "child_asin"))}
    UNION ALL {_constraint_check_sql("sales_week_key", "stg_sales", _duplicate_key_condition("start_date", "child_asin"))}
    UNION ALL {_constraint_check_sql("fact_week_key", "fct_sales", _duplicate_key_condition("start_date", "child_asin"))}
    UNION ALL {_constraint_check_sql("inventory_key", "stg_inventory", _duplicate_key_condition("snapshot_date", "sku"))}
    UNION ALL {_constraint_check_sql("inventory_range", "stg_inventory", "fulfillable_quantity < 0")}
    UNION ALL {_constraint_check_sql("product_sku_key", "dim_product", _duplicate_key_condition("sku"))}
) GROUP BY ALL
"""


def check_constraints(spark: SparkSession, folder: str) -> DataFrame:
    """Validate the warehouse constraints, store the violating rows, and return counts per rule and marketplace."""
    warehouse, _ = create_scratch_warehouse(
        spark, folder, STG_SALES, FCT_SALES, STG_INVENTORY, DIM_PRODUCT
    )
    return quality.check_constraints(warehouse)


AUDIT_NATURAL_KEYS_SQL = f"WITH job_log AS ({UPSERT_JOB_LOG_SQL}) " + " UNION ALL ".join(
    f"""SELECT '{spec.name}' AS table_name, marketplace, count(*) AS rows_checked,
               count(*) FILTER (has_null) AS null_key_rows, count(*) FILTER (shared AND NOT has_null) AS repeated_rows,
               count(*) FILTER (shared AND has_null) AS hidden_repeat_rows
        FROM (SELECT marketplace, {" IS NULL OR ".join(spec.key)} IS NULL AS has_null,
                     count(*) OVER (PARTITION BY {", ".join(spec.key)}) > 1 AS shared FROM {spec.name})
        GROUP BY ALL""" for spec in quality.AUDITED_TABLES
)


def audit_natural_keys(spark: SparkSession, folder: str) -> DataFrame:
    """Store rows whose natural key is duplicated or contains a null, and return counts per table and marketplace."""
    warehouse, _ = create_scratch_warehouse(spark, folder, *quality.AUDITED_TABLES)
    return quality.audit_natural_keys(warehouse)


_TABLES_WITH_PRODUCT_ID = (FCT_INVENTORY, FCT_SALES, IDENTITY_MAP)

ORPHAN_PRODUCT_IDS_SQL = " UNION ALL ".join(
    f"""SELECT '{spec.name}' AS table_name, marketplace, product_id, count(*) AS row_count
        FROM {spec.name} ANTI JOIN dim_product USING (product_id) WHERE product_id IS NOT NULL GROUP BY ALL"""
    for spec in _TABLES_WITH_PRODUCT_ID
)


def orphan_product_ids(spark: SparkSession, folder: str) -> DataFrame:
    """Return product IDs in the fact tables and identity map that are missing from the product dimension."""
    inputs = Inputs(spark, folder)
    return constraints.orphan_product_ids(
        {spec.name: inputs[spec] for spec in _TABLES_WITH_PRODUCT_ID},
        inputs[DIM_PRODUCT],
    )
