"""Parse weekly sales and traffic reports: one JSON document per file, gzipped or plain.

Each file is validated in the task that reads it, before its elements are exploded, so accepting or rejecting a whole
file requires no shuffle.
"""

from pyspark.sql import DataFrame, SparkSession

from tillhouse.functions.dates import week_end
from tillhouse.functions.documents import TEXT, parse_document
from tillhouse.functions.payloads import decompress_payload
from tillhouse.functions.sql import evaluate_once
from tillhouse.schemas import SALES_METRICS
from tillhouse.sources.folders import read_folder
from tillhouse.sources.parsed import (
    REJECTED_PAYLOAD_EXPR,
    ParsedFiles,
    ensure_parallelism,
)

# Maps each column to its JSON path within a report element.
ELEMENT_FIELDS = {
    "child_asin": "childAsin",
    "parent_asin": "parentAsin",
    "sku": "sku",
    "sessions": "trafficByAsin.sessions",
    "page_views": "trafficByAsin.pageViews",
    "buy_box_percentage": "trafficByAsin.buyBoxPercentage",
    "unit_session_percentage": "trafficByAsin.unitSessionPercentage",
    "units_ordered": "salesByAsin.unitsOrdered",
    "ordered_product_sales_amount": "salesByAsin.orderedProductSales.amount",
    "ordered_product_sales_currency": "salesByAsin.orderedProductSales.currencyCode",
}


def _build_report_schema() -> dict:
    element_schema = {}
    for column, path in ELEMENT_FIELDS.items():
        *parent_fields, name = path.split(".")
        node = element_schema
        for parent_field in parent_fields:
            node = node.setdefault(parent_field, {})
        node[name] = SALES_METRICS.get(column, TEXT)
    return {"salesAndTrafficByAsin": [element_schema]}


def read_sales_reports(files_df: DataFrame) -> DataFrame:
    """Add each file's `reason`, `rows_parsed` and typed `elements`.

    `reason` is the first error found: 'bad_gzip', 'bad_json' (syntax, encoding or structure) or 'bad_value' (a metric
    that is non-numeric or overflows its column type). Missing fields and JSON nulls are allowed.
    """
    parse_expr = parse_document(
        "try_validate_utf8(string(content))", _build_report_schema()
    )
    return (
        ensure_parallelism(files_df)
        .withColumn("content", decompress_payload("payload"))
        .selectExpr("*", "content IS NULL AS is_cut")
        .selectExpr("* EXCEPT (content)", f"{evaluate_once(parse_expr)} AS report")
        .selectExpr(
            "* EXCEPT (report, is_cut)",
            "report.document.salesAndTrafficByAsin AS elements",
            "IF(is_cut, 'bad_gzip', replace(report.fault, 'wrong_shape', 'bad_json')) AS reason",
            "IF(reason IS NULL, coalesce(array_size(elements), 0L), NULL) AS rows_parsed",
        )
    )


def flatten_sales_reports(reports_df: DataFrame) -> ParsedFiles:
    """Explode each accepted report into one row per element, with a zero-based `row_pos`. No element is dropped."""
    lines_df = (
        reports_df.selectExpr("* EXCEPT (payload)", REJECTED_PAYLOAD_EXPR)
        .selectExpr(
            "* EXCEPT (elements)",
            "posexplode_outer(IF(reason IS NULL, elements, NULL)) AS (row_pos, element)",
        )
        .selectExpr(
            "* EXCEPT (element)",
            *(f"element.{path} AS {name}" for name, path in ELEMENT_FIELDS.items()),
        )
    )
    return ParsedFiles(
        lines_df, tuple(name for name in reports_df.columns if name != "elements")
    )


def parse_sales_files(files_df: DataFrame) -> ParsedFiles:
    """Parse landed files into sales rows for the requested week (`report_date`). Dates in the payload are ignored."""
    dated_df = files_df.selectExpr(
        "*", "report_date AS start_date", f"{week_end('report_date')} AS end_date"
    )
    return flatten_sales_reports(read_sales_reports(dated_df))


def read_sales_folder(spark: SparkSession, folder: str) -> ParsedFiles:
    """Read sales rows from all files under a folder, regardless of name. `s3_key` is the file's relative path."""
    return flatten_sales_reports(read_sales_reports(read_folder(spark, folder)))
