"""Parse listings reports, which map the seller's SKUs to ASINs."""

from dataclasses import replace

from pyspark.sql import DataFrame

from tillhouse.functions.sql import literal
from tillhouse.functions.text import clean_text
from tillhouse.sources.parsed import ParsedFiles
from tillhouse.sources.tsv import read_tsv_records

# Maps each column to its source header.
LISTINGS_HEADERS = {
    "sku": "seller-sku",
    "asin": "asin1",
    "item_name": "item-name",
    "status": "status",
    "condition_type": "item-condition",
}


def parse_listings_files(files: DataFrame) -> ParsedFiles:
    """Clean listing rows, each with its whole untrimmed record as JSON in `raw_response`.

    Records without a SKU are dropped; those without an ASIN, and all statuses, stay.
    """
    column_exprs = [
        f"{clean_text(f'record[{literal(header)}]')} AS {name}"
        for name, header in LISTINGS_HEADERS.items()
    ]
    parsed = read_tsv_records(files)
    lines_df = parsed.lines.selectExpr(
        "* EXCEPT (names, cells)", "map_from_arrays(names, cells) AS record"
    ).selectExpr("* EXCEPT (record)", *column_exprs, "to_json(record) AS raw_response")
    return replace(parsed, lines=lines_df, is_row="sku IS NOT NULL")
