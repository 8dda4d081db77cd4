"""Build and parse archive keys. The key is the only record of which request produced a file.

sales      {prefix}{marketplace}/{yyyy/MM/dd}/amazon_sales_traffic_{marketplace}_{start}_{end}.json[.gz]
inventory  {prefix}{marketplace}/{yyyy/MM/dd}/inventory_{marketplace}_{report_id}.tsv
listings   {prefix}{marketplace}/{yyyy/MM/dd}/listings_{marketplace}_{report_id}.tsv
catalog    {prefix}{marketplace}/{asin}.json
"""

from pyspark.sql import DataFrame

from tillhouse.feeds import CATALOG, FEEDS, SALES
from tillhouse.functions.dates import week_end
from tillhouse.functions.payloads import is_gzip

_SALES_FILE_PREFIX = "amazon_sales_traffic"
_LENIENT_DATE_PATTERN = r"(\d{4}-\d\d?-\d\d?)"

# Sales files may be nested deeper than usual; only the marketplace folder and the dates in the file name are used.
_SALES_KEY_PATTERN = rf"^(?:[^/]*+/){{6,}}+{_SALES_FILE_PREFIX}_[^_/]*_{_LENIENT_DATE_PATTERN}_{_LENIENT_DATE_PATTERN}\.json(?:\.gz)?\z"
_TSV_KEY_PATTERN = r"^[^/]*/[^/]*/([^/]+)/(\d{4}/\d\d/\d\d)/([a-z]+)_\1_([^/]+)\.tsv\z"
_CATALOG_KEY_PATTERN = r"^(?:[^/]*/){3}([^/]+)\.json\z"


def report_key() -> str:
    """Return the archive key for a `report_files` row, or null for an unknown feed."""
    prefix_cases = " ".join(
        f"WHEN '{feed.name}' THEN '{feed.prefix}'" for feed in FEEDS if feed != CATALOG
    )
    sales_filename = f"""format_string('{_SALES_FILE_PREFIX}_%s_%s_%s.json%s',
        marketplace, string(report_date), string({week_end("report_date")}), IF({is_gzip("payload")}, '.gz', ''))"""
    tsv_filename = "format_string('%s_%s_%s.tsv', feed, marketplace, report_id)"
    return f"""concat(CASE feed {prefix_cases} END, marketplace, '/', replace(string(report_date), '-', '/'), '/',
        IF(feed = '{SALES.name}', {sales_filename}, {tsv_filename}))"""


def catalog_key() -> str:
    """Return the archive key for a `catalog_responses` row."""
    return f"concat('{CATALOG.prefix}', marketplace, '/', asin, '.json')"


def feed_from_key(key: str) -> str:
    """Return the name of the feed whose prefix matches the key, or null if none does."""
    return "CASE {} END".format(
        " ".join(f"WHEN startswith({key}, '{f.prefix}') THEN '{f.name}'" for f in FEEDS)
    )


def synthetic_report_id(key: str) -> str:
    """Return a synthetic report ID for an archived sales file, whose key does not contain the real ID."""
    return f"concat('s3:', replace(substring_index({key}, '/', -1), '.json.gz', ''))"


def _extract_group(pattern: str, group_index: int) -> str:
    return f"regexp_extract(s3_key, r'{pattern}', {group_index})"


def _extract_date_group(pattern: str, group_index: int) -> str:
    return (
        f"try_cast(replace({_extract_group(pattern, group_index)}, '/', '-') AS date)"
    )


def with_key_parts(objects_df: DataFrame) -> DataFrame:
    """Add columns parsed from `s3_key`: feed, is_valid, marketplace, start_date, end_date, report_id and asin.

    If a key does not match its feed's layout, `is_valid` is false and all parsed columns except `feed` are null.
    """
    is_sales = f"feed = '{SALES.name}'"
    is_catalog = f"feed = '{CATALOG.name}'"
    folder_date_case = f"WHEN feed = {_extract_group(_TSV_KEY_PATTERN, 3)} THEN {_extract_date_group(_TSV_KEY_PATTERN, 2)}"
    column_exprs = {
        "marketplace": "split_part(s3_key, '/', 3)",
        "start_date": f"CASE WHEN {is_sales} THEN {_extract_date_group(_SALES_KEY_PATTERN, 1)} {folder_date_case} END",
        "end_date": f"CASE WHEN {is_sales} THEN {_extract_date_group(_SALES_KEY_PATTERN, 2)} {folder_date_case} END",
        "report_id": f"""CASE WHEN {is_sales} THEN {synthetic_report_id("s3_key")}
            WHEN NOT {is_catalog} THEN {_extract_group(_TSV_KEY_PATTERN, 4)} END""",
        "asin": f"CASE WHEN {is_catalog} THEN {_extract_group(_CATALOG_KEY_PATTERN, 1)} END",
    }
    is_valid = f"marketplace != '' AND IF({is_catalog}, asin != '', year(start_date) > 0 AND year(end_date) > 0)"
    return (
        objects_df.selectExpr("*", f"{feed_from_key('s3_key')} AS feed")
        .selectExpr(
            "*",
            *(f"{expr} AS {name}" for name, expr in column_exprs.items()),
            f"({is_valid}) IS TRUE AS is_valid",
        )
        .selectExpr(
            f"* EXCEPT ({', '.join(column_exprs)})",
            *(f"IF(is_valid, {name}, NULL) AS {name}" for name in column_exprs),
        )
    )
