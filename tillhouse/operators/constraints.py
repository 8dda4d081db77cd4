"""The not-null, range, uniqueness and foreign key rules that a database would enforce and files do not."""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from functools import partial, reduce

from pyspark.sql import DataFrame

from tillhouse.functions.sql import comma_separated, literal, aliased_columns
from tillhouse.schemas import (
    JOB_KEY,
    PRODUCT_KEY,
    SALES_REPORT_KEY,
    SALES_WEEK_KEY,
    SKU_KEY,
    SNAPSHOT_KEY,
)
from tillhouse.scratch import materialize


@dataclass(frozen=True)
class Check:
    """A SQL condition on each row. As in a CHECK constraint, only false breaks it; null does not."""

    name: str
    table: str
    condition: str


@dataclass(frozen=True)
class Unique:
    """A key that no two rows share. All rows of a repeated key break it; keys containing a null never collide."""

    name: str
    table: str
    key: tuple[str, ...]


Rule = Check | Unique

WAREHOUSE_RULES = (
    Check("sales_document", "stg_sales", "report_document_id IS NOT NULL"),
    Unique("sales_report_key", "stg_sales", SALES_REPORT_KEY),
    Unique("sales_week_key", "stg_sales", SALES_WEEK_KEY),
    Unique("fact_week_key", "fct_sales", SALES_WEEK_KEY),
    Unique("inventory_key", "stg_inventory", SNAPSHOT_KEY),
    Check("inventory_range", "stg_inventory", "fulfillable_quantity >= 0"),
    Unique("product_sku_key", "dim_product", SKU_KEY),
)
_REQUIRED_COLUMNS = {
    "stg_sales": ("report_id", "marketplace", "start_date", "end_date", "loaded_at"),
    "stg_inventory": (*SNAPSHOT_KEY, "loaded_at"),
    "stg_listings": (*SKU_KEY, "loaded_at", "updated_at"),
    "dim_product": ("product_id", *PRODUCT_KEY),
    "fct_inventory": (*SNAPSHOT_KEY, "loaded_at"),
    "job_log": (
        "source_system",
        "report_type",
        "marketplace",
        "request_status",
        "created_at",
        "updated_at",
    ),
}
# The rules above are those that deliveries tend to break. The rest only a faulty export or writer could.
ALL_RULES = (
    *WAREHOUSE_RULES,
    Unique("listing_key", "stg_listings", SKU_KEY),
    Unique("product_key", "dim_product", PRODUCT_KEY),
    Unique("inventory_fact_key", "fct_inventory", SNAPSHOT_KEY),
    Unique("job_key", "job_log", JOB_KEY),
    *(
        Check(
            f"{table}_required",
            table,
            " AND ".join(f"{column} IS NOT NULL" for column in columns),
        )
        for table, columns in _REQUIRED_COLUMNS.items()
    ),
)


def _find_duplicate_keys(
    tables: Mapping[str, DataFrame], rules: Sequence[Unique]
) -> DataFrame:
    """The repeated keys of all rules. Written down, their size is known, so few of them need no shuffle of the rows."""
    counted = (
        tables[rule.table]
        .groupBy(*rule.key)
        .count()
        .selectExpr("*", f"{literal(rule.name)} AS rule_name")
        for rule in rules
    )
    stacked = reduce(partial(DataFrame.unionByName, allowMissingColumns=True), counted)
    return materialize(stacked.filter("count > 1"), "repeated-keys")


def find_violations(
    tables: Mapping[str, DataFrame], rules: Sequence[Rule]
) -> DataFrame:
    """`rule_name`, `marketplace` and the whole `record` as JSON, for every row and rule that it breaks."""
    unique = [rule for rule in rules if isinstance(rule, Unique)]
    repeated = _find_duplicate_keys(tables, unique) if unique else None

    def violators(rule: Rule) -> DataFrame:
        rows = tables[rule.table]
        name = literal(rule.name)
        if isinstance(rule, Unique):
            broken = rows.join(
                repeated.filter(f"rule_name = {name}"), list(rule.key), "left_semi"
            )
        else:
            broken = rows.filter(f"NOT ({rule.condition})")
        return broken.selectExpr(
            f"{name} AS rule_name", "marketplace", "to_json(struct(*)) AS record"
        )

    return reduce(DataFrame.union, map(violators, rules))


def violation_counts(
    tables: Mapping[str, DataFrame], rules: Sequence[Rule], found: DataFrame
) -> DataFrame:
    """Rows checked and rows in violation, for each rule and each marketplace of its table."""

    def checked(table: str) -> DataFrame:
        names = comma_separated(
            literal(rule.name) for rule in rules if rule.table == table
        )
        sizes = tables[table].groupBy("marketplace").count()
        return sizes.selectExpr(
            f"explode(array({names})) AS rule_name",
            "marketplace",
            "count AS rows_checked",
        )

    key = ["rule_name", "marketplace"]
    sizes = reduce(
        DataFrame.union, map(checked, dict.fromkeys(rule.table for rule in rules))
    )
    return sizes.join(found.groupBy(*key).count(), key, "left").selectExpr(
        *key, "rows_checked", "coalesce(count, 0) AS rows_violating"
    )


def key_findings(
    tables: Mapping[str, DataFrame], keys: Mapping[str, Sequence[str]]
) -> DataFrame:
    """`table_name`, `marketplace`, `finding` and the `record` as JSON, for each row whose key is shared or has a null.

    The finding is 'repeated' or 'null_key', or 'hidden_repeat' for both: a repeat that no uniqueness rule would see.
    """
    # Inside an array, nulls equal each other.
    keyed = {
        name: rows.selectExpr(
            f"{literal(name)} AS table_name",
            f"array({comma_separated(f'string({column})' for column in keys[name])}) AS key",
            "struct(*) AS record",
        )
        for name, rows in tables.items()
    }
    every_key = reduce(
        DataFrame.union, (rows.select("table_name", "key") for rows in keyed.values())
    )
    shared = materialize(
        every_key.groupBy("table_name", "key").count().filter("count > 1"),
        "repeated-keys",
    )
    has_null = "exists(key, part -> part IS NULL)"
    finding = f"IF({has_null}, nvl2(count, 'hidden_repeat', 'null_key'), nvl2(count, 'repeated', NULL)) AS finding"
    found = (
        rows.join(
            shared.filter(f"table_name = {literal(name)}").drop("table_name"),
            "key",
            "left",
        )
        .selectExpr(
            "table_name", "record.marketplace", finding, "to_json(record) AS record"
        )
        .filter("finding IS NOT NULL")
        for name, rows in keyed.items()
    )
    return reduce(DataFrame.union, found)


def key_finding_counts(tables: Mapping[str, DataFrame], found: DataFrame) -> DataFrame:
    """Rows checked and rows with each finding, per table and marketplace. A hidden repeat is a null key too."""
    checked = (
        rows.selectExpr(f"{literal(name)}", "marketplace", "'checked'")
        for name, rows in tables.items()
    )
    counts = aliased_columns(
        rows_checked="count_if(finding = 'checked')",
        null_key_rows="count_if(finding IN ('null_key', 'hidden_repeat'))",
        repeated_rows="count_if(finding = 'repeated')",
        hidden_repeat_rows="count_if(finding = 'hidden_repeat')",
    )
    entries = reduce(
        DataFrame.union, checked, found.select("table_name", "marketplace", "finding")
    )
    return entries.groupBy("table_name", "marketplace").agg(*counts)


def orphan_product_ids(
    tables: Mapping[str, DataFrame], products: DataFrame
) -> DataFrame:
    """The product ids in each table that the dimension lacks, with their row counts. Null is unresolved, no orphan."""
    used = (
        rows.filter("product_id IS NOT NULL").selectExpr(
            f"{literal(name)} AS table_name", "marketplace", "product_id"
        )
        for name, rows in tables.items()
    )
    counts = (
        reduce(DataFrame.union, used)
        .groupBy("table_name", "marketplace", "product_id")
        .count()
    )
    return counts.join(products, "product_id", "left_anti").selectExpr(
        "table_name", "marketplace", "product_id", "count AS row_count"
    )
