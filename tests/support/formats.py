"""Reference parsers for the file formats and archive key layouts, written for clarity rather than speed."""

import gzip
import json
import re
import zlib
from datetime import date
from decimal import ROUND_HALF_UP, Decimal

SALES_SCHEMA = {
    "salesAndTrafficByAsin": [
        {
            **dict.fromkeys(["childAsin", "parentAsin", "sku"], str),
            "salesByAsin": {"orderedProductSales": {"currencyCode": str}},
            "trafficByAsin": {},
        }
    ]
}
CATALOG_SCHEMA = {
    "summaries": [dict.fromkeys(["itemName", "brand", "productType"], str)],
    "relationships": [
        {
            "type": str,
            "identifiers": {"asin": str},
            "parentAsin": str,
            "childAsins": [str],
        }
    ],
    "attributes": dict.fromkeys(["color", "size", "variationTheme"], [{"value": str}]),
}
FEED_PREFIXES = {
    "sales": "amazon/GET_SALES_AND_TRAFFIC_REPORT/",
    "inventory": "amazon/GET_FBA_MYI_ALL_INVENTORY_DATA/",
    "listings": "amazon/GET_MERCHANT_LISTINGS_ALL_DATA/",
    "catalog": "amazon/catalog/",
}
INVENTORY_TEXT_COLUMNS = {
    "sku": "sku",
    "asin": "asin",
    "fnsku": "fnsku",
    "product_name": "product-name",
}
INVENTORY_TEXT_COLUMNS |= {"condition_type": "condition"}
INVENTORY_QUANTITY_COLUMNS = {
    f"{kind.replace('-', '_')}_quantity": f"afn-{kind}-quantity"
    for kind in "fulfillable reserved inbound-working inbound-shipped inbound-receiving unsellable total".split()
}
LISTING_TEXT_COLUMNS = {
    "sku": "seller-sku",
    "asin": "asin1",
    "item_name": "item-name",
    "status": "status",
}
LISTING_TEXT_COLUMNS |= {"condition_type": "item-condition"}


def decompress_payload(payload: bytes) -> bytes | None:
    try:
        return gzip.decompress(payload) if payload[:2] == b"\x1f\x8b" else payload
    except (OSError, EOFError, zlib.error):
        return None


def _matches_schema(value, schema) -> bool:
    if value is None:
        return True
    if isinstance(schema, dict):
        return isinstance(value, dict) and all(
            _matches_schema(value.get(name), field_schema)
            for name, field_schema in schema.items()
        )
    if isinstance(schema, list):
        return isinstance(value, list) and all(
            _matches_schema(item, schema[0]) for item in value
        )
    return isinstance(value, str)


def document(content: bytes, schema: dict) -> dict | None:
    try:
        value = json.loads(
            content.decode(), parse_float=Decimal, parse_int=Decimal, parse_constant=int
        )
    except ValueError:
        return None
    return value if _matches_schema(value, schema) else None


def get_nested(value, *path):
    for key in path:
        value = None if not value else value[0] if key == 0 else value.get(key)
    return value


def _parse_metric(value, precision: int | None = None):
    """Cast to a 32-bit integer, or to decimal(precision, 2) if given. Raise ArithmeticError if the cast fails."""
    if value is None:
        return None
    if isinstance(value, str) and re.fullmatch(
        r"-?(0|[1-9][0-9]*)(\.[0-9]+)?([eE][+-]?[0-9]+)?", value
    ):
        value = Decimal(value)
    if not isinstance(value, Decimal):
        raise ArithmeticError
    value = value.quantize(Decimal("0.01" if precision else 1), ROUND_HALF_UP)
    if not (
        abs(value) < 10 ** (precision - 2) if precision else -(2**31) <= value < 2**31
    ):
        raise ArithmeticError
    return value if precision else int(value)


def parse_sales_report(payload: bytes) -> tuple[str | None, list[dict]]:
    """Return the rejection reason (None for a valid file) and the parsed rows."""
    content = decompress_payload(payload)
    if content is None:
        return "bad_gzip", []
    report = document(content, SALES_SCHEMA)
    if report is None:
        return "bad_json", []
    try:
        return None, [
            {
                "row_pos": position,
                "child_asin": get_nested(entry, "childAsin"),
                "parent_asin": get_nested(entry, "parentAsin"),
                "sku": get_nested(entry, "sku"),
                "sessions": _parse_metric(
                    get_nested(entry, "trafficByAsin", "sessions")
                ),
                "page_views": _parse_metric(
                    get_nested(entry, "trafficByAsin", "pageViews")
                ),
                "buy_box_percentage": _parse_metric(
                    get_nested(entry, "trafficByAsin", "buyBoxPercentage"), 6
                ),
                "unit_session_percentage": _parse_metric(
                    get_nested(entry, "trafficByAsin", "unitSessionPercentage"), 6
                ),
                "units_ordered": _parse_metric(
                    get_nested(entry, "salesByAsin", "unitsOrdered")
                ),
                "ordered_product_sales_amount": _parse_metric(
                    get_nested(entry, "salesByAsin", "orderedProductSales", "amount"),
                    14,
                ),
                "ordered_product_sales_currency": get_nested(
                    entry, "salesByAsin", "orderedProductSales", "currencyCode"
                ),
            }
            for position, entry in enumerate(report.get("salesAndTrafficByAsin") or [])
        ]
    except ArithmeticError:
        return "bad_value", []


def parse_catalog_item(content: bytes) -> dict:
    item = document(content, CATALOG_SCHEMA)
    parents = [
        (
            get_nested(relation, "identifiers", "asin")
            if relation.get("type") == "VARIATION_PARENT"
            else relation["parentAsin"]
        )
        for relation in filter(None, get_nested(item, "relationships") or [])
        if relation.get("type") == "VARIATION_PARENT"
        or (relation.get("parentAsin") and relation.get("childAsins") is None)
    ]
    return {
        "readable": item is not None,
        "parent_asin": get_nested(parents, 0),
        "title": get_nested(item, "summaries", 0, "itemName"),
        "brand": get_nested(item, "summaries", 0, "brand"),
        "product_type": get_nested(item, "summaries", 0, "productType"),
        "color": get_nested(item, "attributes", "color", 0, "value"),
        "item_size": get_nested(item, "attributes", "size", 0, "value"),
        "variation_theme": get_nested(item, "attributes", "variationTheme", 0, "value"),
    }


def parse_tsv_table(payload: bytes) -> list[list[str]] | None:
    """Parse a TSV file character by character; return all records including the header, or None if unreadable."""
    content = decompress_payload(payload)
    if content is None:
        return None
    text = content.decode("utf-8", "replace").removeprefix("\ufeff")
    table = []
    cells = [""]
    record_start = 0
    cell_start = 0
    in_quotes = False
    i = 0
    while i < len(text):
        step = 2 if text[i : i + 2] == ('""' if in_quotes else "\r\n") else 1
        char = text[i + step - 1]
        if char == '"' and step == 1 and (in_quotes or i == cell_start):
            in_quotes = not in_quotes
        elif in_quotes or char not in "\t\n":
            cells[-1] += char
        elif char == "\t":
            cells, cell_start = [*cells, ""], i + 1
        else:
            table += [cells] if i > record_start else []
            cells = [""]
            record_start = i + step
            cell_start = i + step
        i += step
    return table + ([cells] if i > record_start else [])


def parse_tsv_records(payload: bytes) -> list[dict]:
    header, *records = parse_tsv_table(payload) or [[]]
    return [dict(zip(header, cells + [None] * len(header))) for cells in records]


def cleaned(cell: str | None) -> str | None:
    return (cell or "").strip() or None


def quantity(cell: str | None) -> int | None:
    match = re.fullmatch("[+-]?[0-9]+", cleaned(cell) or "")
    return int(match[0]) if match and -(2**31) <= int(match[0]) < 2**31 else None


def with_inventory_totals(row: dict) -> dict:
    inbound = [
        row[name]
        for name in INVENTORY_QUANTITY_COLUMNS
        if name.startswith("inbound") and row[name] is not None
    ]
    available = max(
        (row["fulfillable_quantity"] or 0) - (row["reserved_quantity"] or 0), 0
    )
    return row | {
        "total_inbound_quantity": sum(inbound) if inbound else None,
        "available_quantity": available,
    }


def stock_rows(payload: bytes) -> list[dict]:
    return [
        with_inventory_totals(
            {
                name: quantity(record.get(header))
                for name, header in INVENTORY_QUANTITY_COLUMNS.items()
            }
        )
        | {
            name: cleaned(record.get(header))
            for name, header in INVENTORY_TEXT_COLUMNS.items()
        }
        | {"row_pos": position}
        for position, record in enumerate(parse_tsv_records(payload))
        if cleaned(record.get("sku"))
    ]


def listing_rows(payload: bytes) -> list[dict]:
    return [
        {
            name: cleaned(record.get(header))
            for name, header in LISTING_TEXT_COLUMNS.items()
        }
        | {"row_pos": position, "raw_response": json.dumps(record)}
        for position, record in enumerate(parse_tsv_records(payload))
        if cleaned(record.get("seller-sku"))
    ]


def _parse_date(text: str, pattern: str) -> date:
    match = re.fullmatch(pattern, text, re.ASCII)
    return date(*map(int, match.groups() if match else (0, 0, 0)))


def _parse_key_segments(feed: str | None, segments: list[str]) -> dict | None:
    filename = segments[-1]
    if (
        feed == "catalog"
        and len(segments) == 4
        and filename.endswith(".json")
        and filename != ".json"
    ):
        return {"asin": filename.removesuffix(".json")}
    if (
        feed == "sales"
        and len(segments) >= 7
        and filename.endswith((".json", ".json.gz"))
    ):
        *prefix_parts, _, start, end = (
            filename.removesuffix(".gz").removesuffix(".json").split("_")
        )
        start, end = (
            _parse_date(text, r"(\d{4})-(\d\d?)-(\d\d?)") for text in (start, end)
        )
        if prefix_parts == ["amazon", "sales", "traffic"]:
            return {
                "start_date": start,
                "end_date": end,
                "report_id": "s3:" + filename.replace(".json.gz", ""),
            }
    if feed in ("inventory", "listings") and len(segments) == 7:
        day = _parse_date("/".join(segments[3:6]), r"(\d{4})/(\d\d)/(\d\d)")
        if match := re.fullmatch(
            f"{feed}_{re.escape(segments[2])}_(.+)[.]tsv", filename, re.DOTALL
        ):
            return {"start_date": day, "end_date": day, "report_id": match[1]}
    return None


def parse_archive_key(key: str) -> dict:
    feed = next(
        (feed for feed, prefix in FEED_PREFIXES.items() if key.startswith(prefix)), None
    )
    defaults = dict.fromkeys(
        ["marketplace", "start_date", "end_date", "report_id", "asin"]
    ) | {"feed": feed}
    segments = key.split("/")
    try:
        parsed = _parse_key_segments(feed, segments)
    except ValueError:
        parsed = None
    if parsed and segments[2]:
        return defaults | parsed | {"is_valid": True, "marketplace": segments[2]}
    return defaults | {"is_valid": False}
