"""Parse catalog documents, which contain one JSON object per product."""

from pyspark.sql import DataFrame

from tillhouse.functions.documents import TEXT, first_array_value, parse_document
from tillhouse.functions.sql import evaluate_once
from tillhouse.sources.parsed import ensure_parallelism

ITEM_SCHEMA = {
    "summaries": [{"itemName": TEXT, "brand": TEXT, "productType": TEXT}],
    "relationships": [
        {
            "type": TEXT,
            "identifiers": {"asin": TEXT},
            "parentAsin": TEXT,
            "childAsins": [TEXT],
        }
    ],
    "attributes": {
        "color": [{"value": TEXT}],
        "size": [{"value": TEXT}],
        "variationTheme": [{"value": TEXT}],
    },
}

# Maps each attribute to its source array and the field to read from that array's first element.
FIRST_VALUE_PATHS = {
    "title": ("summaries", "itemName"),
    "brand": ("summaries", "brand"),
    "product_type": ("summaries", "productType"),
    "color": ("attributes.color", "value"),
    "item_size": ("attributes.size", "value"),
    "variation_theme": ("attributes.variationTheme", "value"),
}


def resolve_parent_asin(relationships: str) -> str:
    """Return a SQL expression for the ASIN in the first parent relationship.

    A parent relationship either has type 'VARIATION_PARENT', even if its ASIN is missing, or has a non-empty
    `parentAsin` and no `childAsins` list.
    """
    is_variation_parent = "link.type = 'VARIATION_PARENT'"
    parent_links = f"filter({relationships}, link -> {is_variation_parent} OR (link.childAsins IS NULL AND link.parentAsin != ''))"
    return f"get(transform({parent_links}, link -> IF({is_variation_parent}, link.identifiers.asin, link.parentAsin)), 0)"


def parse_catalog_items(responses: DataFrame) -> DataFrame:
    """Parse each `payload` and add `readable`, `reason` and the seven product attribute columns.

    If a payload cannot be parsed, the attributes are null and `reason` is 'bad_json', or 'wrong_shape' for a JSON
    object that does not match the schema.
    """
    parse_expr = evaluate_once(
        parse_document("try_validate_utf8(payload)", ITEM_SCHEMA)
    )
    attribute_exprs = [
        f"{first_array_value(f'item.{array}', field)} AS {name}"
        for name, (array, field) in FIRST_VALUE_PATHS.items()
    ]
    return (
        ensure_parallelism(responses)
        .selectExpr("*", f"{parse_expr} AS parsed")
        .selectExpr(
            "* EXCEPT (parsed)",
            "parsed.fault AS reason",
            "nvl2(reason, NULL, parsed.document) AS item",
        )
        .selectExpr(
            "* EXCEPT (item)",
            "reason IS NULL AS readable",
            f"{resolve_parent_asin('item.relationships')} AS parent_asin",
            *attribute_exprs,
        )
    )
