"""Parse daily inventory reports."""

from dataclasses import replace

from pyspark.sql import DataFrame

from tillhouse.functions.stock import TOTAL_INBOUND
from tillhouse.functions.text import clean_text, safe_int
from tillhouse.schemas import INVENTORY_COLUMNS, QUANTITY_COLUMNS
from tillhouse.sources.parsed import ParsedFiles
from tillhouse.sources.tsv import read_tsv_records

# Maps each column to its source header; a quantity such as `reserved_quantity` maps to `afn-reserved-quantity`.
INVENTORY_HEADERS = {
    "sku": "sku",
    "asin": "asin",
    "fnsku": "fnsku",
    "product_name": "product-name",
    "condition_type": "condition",
    **{
        name: "afn-" + name.replace("_", "-")
        for name in (*QUANTITY_COLUMNS, "total_quantity")
    },
}


def parse_inventory_files(files_df: DataFrame) -> ParsedFiles:
    """Parse cleaned, typed inventory rows. Records without a SKU are dropped; non-integer quantities become null."""
    cleaners = {"string": clean_text, "int": safe_int}
    column_exprs = [
        f"{cleaners[INVENTORY_COLUMNS[name]](f'cells[{i}]')} AS {name}"
        for i, name in enumerate(INVENTORY_HEADERS)
    ]
    parsed = read_tsv_records(files_df, INVENTORY_HEADERS.values())
    lines_df = parsed.lines.selectExpr(
        "* EXCEPT (names, cells)", "report_date AS snapshot_date", *column_exprs
    ).selectExpr("*", f"{TOTAL_INBOUND} AS total_inbound_quantity")
    return replace(parsed, lines=lines_df, is_row="sku IS NOT NULL")
