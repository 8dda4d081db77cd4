"""Schemas, keys and partitioning of every table. The library never infers a schema."""

from dataclasses import dataclass, field

from tillhouse.functions.stock import AVAILABLE_QUANTITY, TOTAL_INBOUND


@dataclass(frozen=True)
class TableSpec:
    """A table's schema, key and partitioning.

    `derived` maps computed columns to their SQL expressions. A `shared` table accepts concurrent appends from the
    loads of different feeds. `open_rows` is the SQL predicate for rows that may still change; they are stored in
    separate directories so they can be read and rewritten without the rest of their date partition.
    """

    name: str
    columns: dict[str, str]
    key: tuple[str, ...] = ()
    partition_date: str | None = None
    derived: dict[str, str] = field(default_factory=dict)
    shared: bool = False
    open_rows: str | None = None

    @property
    def ddl(self) -> str:
        return ", ".join(
            f"{name} {data_type}" for name, data_type in self.columns.items()
        )


def typed(data_type: str, *names: str) -> dict[str, str]:
    """Map each column name to the same data type."""
    return dict.fromkeys(names, data_type)


PRODUCT_KEY = ("marketplace", "asin")
SOLD_PRODUCT_KEY = ("marketplace", "child_asin")
SKU_KEY = ("marketplace", "sku")
SNAPSHOT_KEY = ("snapshot_date", "marketplace", "sku")
SALES_REPORT_KEY = ("report_id", "marketplace", "child_asin")
SALES_WEEK_KEY = ("marketplace", "start_date", "child_asin")
JOB_KEY = ("source_system", "report_type", "marketplace", "report_id", "document_id")

SALES_METRICS = {
    **typed("int", "sessions", "page_views"),
    **typed("decimal(6,2)", "buy_box_percentage", "unit_session_percentage"),
    "units_ordered": "int",
    "ordered_product_sales_amount": "decimal(14,2)",
    "ordered_product_sales_currency": "string",
}
SALES_COLUMNS = {
    "marketplace": "string",
    **typed("date", "start_date", "end_date"),
    **typed("string", "child_asin", "parent_asin", "sku"),
    **SALES_METRICS,
}
QUANTITY_COLUMNS = typed(
    "int",
    "fulfillable_quantity",
    "reserved_quantity",
    "inbound_working_quantity",
    "inbound_shipped_quantity",
    "inbound_receiving_quantity",
    "unsellable_quantity",
)
INVENTORY_COLUMNS = {
    "snapshot_date": "date",
    **typed(
        "string",
        "marketplace",
        "sku",
        "asin",
        "fnsku",
        "product_name",
        "condition_type",
    ),
    **QUANTITY_COLUMNS,
    "total_quantity": "int",
    "total_inbound_quantity": "bigint",
}
INVENTORY_FACT_COLUMNS = {
    "snapshot_date": "date",
    **typed("string", "marketplace", "sku"),
    "product_id": "bigint",
    **typed("string", "asin", "fnsku"),
    **QUANTITY_COLUMNS,
    **typed("bigint", "total_inbound_quantity", "available_quantity"),
}
LISTING_COLUMNS = typed(
    "string",
    "marketplace",
    "sku",
    "asin",
    "item_name",
    "status",
    "condition_type",
    "raw_response",
)
PRODUCT_ATTRIBUTE_COLUMNS = typed(
    "string",
    "parent_asin",
    "title",
    "brand",
    "product_type",
    "color",
    "item_size",
    "variation_theme",
)
LINEAGE_COLUMNS = {
    **typed("string", "report_id", "report_document_id", "s3_key", "file_checksum"),
    "loaded_at": "timestamp",
}
# A row's arrival order. Keep-first and keep-last deduplication sort by these columns, in this order.
ARRIVAL_COLUMNS = {"landed_at": "timestamp", "file_id": "bigint", "row_pos": "int"}
JOB_DETAIL_COLUMNS = {
    **typed("string", "local_file_path", "s3_key", "file_checksum"),
    "row_count": "int",
    "error_message": "string",
    **typed("timestamp", "requested_at", "downloaded_at", "loaded_at", "completed_at"),
}

# Input tables, written by the upstream process that fetches from the seller API.

MARKETPLACES = TableSpec(
    "marketplaces", typed("string", "marketplace", "seller_id", "country")
)
REPORT_FILES = TableSpec(
    "report_files",
    {
        "file_id": "bigint",
        **typed("string", "feed", "marketplace"),
        "report_date": "date",
        **typed("string", "report_id", "document_id"),
        "landed_at": "timestamp",
        "payload": "binary",
    },
)
CATALOG_RESPONSES = TableSpec(
    "catalog_responses",
    {
        "response_id": "bigint",
        **typed("string", *PRODUCT_KEY),
        "fetched_at": "timestamp",
        "payload": "string",
    },
)
ARCHIVE_OBJECTS = TableSpec(
    "archive_objects",
    {"s3_key": "string", "modified_at": "timestamp", "payload": "binary"},
)
JOB_EVENTS = TableSpec(
    "job_events",
    {
        "seq": "bigint",
        "event_ts": "timestamp",
        **typed("string", *JOB_KEY, "request_status"),
        **JOB_DETAIL_COLUMNS,
    },
)
SUPPLY_TERMS = TableSpec(
    "supply_terms",
    {
        "id": "bigint",
        **typed("string", *SKU_KEY),
        "valid_from": "date",
        "supplier_name": "string",
        **typed("int", "lead_days", "min_order_quantity"),
        "unit_cost": "decimal(10,2)",
    },
)

# Warehouse tables.

STG_SALES = TableSpec(
    "stg_sales",
    {"id": "bigint", **SALES_COLUMNS, **LINEAGE_COLUMNS, **ARRIVAL_COLUMNS},
    SALES_REPORT_KEY,
    partition_date="start_date",
)
STG_INVENTORY = TableSpec(
    "stg_inventory",
    {"id": "bigint", **INVENTORY_COLUMNS, **LINEAGE_COLUMNS, **ARRIVAL_COLUMNS},
    SNAPSHOT_KEY,
    partition_date="snapshot_date",
    derived={"total_inbound_quantity": TOTAL_INBOUND},
)
STG_LISTINGS = TableSpec(
    "stg_listings",
    {
        "id": "bigint",
        **LISTING_COLUMNS,
        "s3_key": "string",
        **typed("timestamp", "loaded_at", "updated_at"),
    },
    SKU_KEY,
)
STG_CATALOG = TableSpec(
    "stg_catalog",
    {
        **typed(
            "string", *PRODUCT_KEY, *PRODUCT_ATTRIBUTE_COLUMNS, "raw_response", "s3_key"
        ),
        "updated_at": "timestamp",
        "response_id": "bigint",
    },
    PRODUCT_KEY,
)
DIM_PRODUCT = TableSpec(
    "dim_product",
    {
        "product_id": "bigint",
        **typed("string", *PRODUCT_KEY, "sku", *PRODUCT_ATTRIBUTE_COLUMNS),
        "updated_at": "timestamp",
    },
    PRODUCT_KEY,
)
IDENTITY_MAP = TableSpec(
    "identity_map",
    {
        **typed("string", "child_asin", "marketplace", "parent_asin"),
        "product_id": "bigint",
        **typed("string", "sku", "title", "brand"),
        "updated_at": "timestamp",
    },
    SOLD_PRODUCT_KEY,
)
FCT_SALES = TableSpec(
    "fct_sales",
    {
        **SALES_COLUMNS,
        "product_id": "bigint",
        **typed("string", "title", "brand"),
        "loaded_at": "timestamp",
    },
    SALES_WEEK_KEY,
    partition_date="start_date",
    open_rows="sku IS NULL AND child_asin IS NOT NULL",
)
FCT_INVENTORY = TableSpec(
    "fct_inventory",
    {"id": "bigint", **INVENTORY_FACT_COLUMNS, "loaded_at": "timestamp"},
    SNAPSHOT_KEY,
    partition_date="snapshot_date",
    derived={
        "total_inbound_quantity": TOTAL_INBOUND,
        "available_quantity": AVAILABLE_QUANTITY,
    },
)
# Each row is one status event or several merged events. See `operators.job_log` for the last four columns.
JOB_LOG = TableSpec(
    "job_log",
    {
        **JOB_EVENTS.columns,
        **typed("bigint", "step", "log_id"),
        "created_at": "timestamp",
        "detail_places": "array<struct<seq:bigint,step:bigint>>",
    },
    JOB_KEY,
    shared=True,
)

# Tables included in an export of an existing warehouse. The other two start empty.
EXPORTED_TABLES = (
    STG_SALES,
    STG_INVENTORY,
    STG_LISTINGS,
    DIM_PRODUCT,
    IDENTITY_MAP,
    FCT_SALES,
    FCT_INVENTORY,
)
WAREHOUSE_TABLES = (*EXPORTED_TABLES, STG_CATALOG, JOB_LOG)

# Audit tables, created by the first job that writes them.

QUARANTINE = TableSpec(
    "quarantine",
    {
        "file_id": "bigint",
        **typed("string", "feed", "marketplace", "s3_key", "file_checksum", "reason"),
        "payload": "binary",
    },
    ("feed", "file_id", "file_checksum"),
    shared=True,
)
ARCHIVE_MANIFEST = TableSpec(
    "archive_manifest",
    {
        "file_id": "bigint",
        **typed(
            "string",
            "feed",
            "marketplace",
            "report_id",
            "document_id",
            "s3_key",
            "file_checksum",
        ),
        "size_bytes": "bigint",
        "landed_at": "timestamp",
    },
    ("feed", "file_id"),
    shared=True,
)
CONSTRAINT_VIOLATIONS = TableSpec(
    "constraint_violations", typed("string", "rule_name", "marketplace", "record")
)
KEY_FINDINGS = TableSpec(
    "key_findings", typed("string", "table_name", "marketplace", "finding", "record")
)
REPLACED_SALES = TableSpec(
    "replaced_sales",
    {**FCT_SALES.columns, "correction": "string", "corrected_at": "timestamp"},
)
AUDIT_TABLES = (
    QUARANTINE,
    ARCHIVE_MANIFEST,
    CONSTRAINT_VIOLATIONS,
    KEY_FINDINGS,
    REPLACED_SALES,
)

# State tables, which let incremental loads avoid rescanning history.

STAGED_REPORTS = TableSpec(
    "staged_reports",
    {**typed("string", "report_id", "marketplace"), "start_date": "date"},
)
PROCESSED_LISTING_FILES = TableSpec(
    "read_listings",
    {
        "file_id": "bigint",
        "landed_at": "timestamp",
        **typed("string", "marketplace", "reason"),
    },
    ("file_id", "landed_at"),
)
# Each ASIN in sales staging, with its latest week and its parent ASIN in that week.
SOLD_PRODUCTS = TableSpec(
    "sold_products",
    {**typed("string", *SOLD_PRODUCT_KEY, "parent_asin"), "start_date": "date"},
    SOLD_PRODUCT_KEY,
)
# A single row holding the highest `seq` merged into the job log.
JOB_LOG_WATERMARK = TableSpec("job_log_mark", {"seq": "bigint"})
# Processed raw files, which later runs can skip. `loaded_as` identifies the job and the ids assigned to the file.
SEEN_FILES = TableSpec(
    "seen_files",
    {
        **typed("string", "s3_key", "loaded_as", "reason"),
        **typed("timestamp", "modified_at", "loaded_at"),
        "size_bytes": "bigint",
    },
    ("s3_key", "modified_at", "size_bytes", "loaded_as"),
    shared=True,
)

# Purchase orders proposed by the restock plan for each `plan_date`.

ORDER_KEY = ("marketplace", "supplier_name", "order_date")
_ORDER_COLUMNS = {
    **typed("string", "order_id", "marketplace", "supplier_name"),
    **typed("date", "plan_date", "order_date"),
}
PURCHASE_ORDERS = TableSpec(
    "purchase_orders",
    {
        **_ORDER_COLUMNS,
        **typed("bigint", "order_lines", "uncosted_lines"),
        "order_cost": "decimal(38,2)",
    },
    ("order_id",),
    partition_date="plan_date",
)
PURCHASE_ORDER_LINES = TableSpec(
    "purchase_order_lines",
    {
        **_ORDER_COLUMNS,
        "sku": "string",
        **typed("bigint", "planned_quantity", "quantity"),
        "unit_cost": "decimal(10,2)",
        "line_cost": "decimal(30,2)",
        "expected_date": "date",
    },
    ("order_id", "sku"),
    partition_date="plan_date",
)
PURCHASING_TABLES = (PURCHASE_ORDERS, PURCHASE_ORDER_LINES)
