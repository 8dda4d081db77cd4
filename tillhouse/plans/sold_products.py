"""Materialize every ASIN in sales staging with its latest parent, so that jobs need not rescan the full history."""

import json
from collections.abc import Collection
from datetime import date

from pyspark.sql import DataFrame

from tillhouse.operators.identity import latest_parents
from tillhouse.schemas import SOLD_PRODUCT_KEY, SOLD_PRODUCTS, STG_SALES
from tillhouse.sources.warehouse import Table, TableVersion, Warehouse


def _list_staging_parts(staging_version: TableVersion) -> list[str]:
    """Return an entry describing any adopted data and its replaced dates, followed by staging's partition folders."""
    return [
        json.dumps([staging_version.adopted, staging_version.replaced_dates]),
        *staging_version.folders,
    ]


def _partition_weeks(folders: Collection[str]) -> list[date]:
    return TableVersion(folders=list(folders)).dates_beyond([])


def _find_changed_weeks(
    staging: Table, sold_table: Table, staging_parts: list[str]
) -> list[date] | None:
    """Return the weeks written or dropped since `sold_table` was built, or None if a full refresh is required.

    Staging is almost always append-only. If the rows for a product's latest week were removed, any other week could now
    be its latest.
    """
    built_from = sold_table.version().built_from
    if not built_from or built_from[0] != staging_parts[0]:
        return None
    if rewritten_weeks := _partition_weeks(set(built_from) - set(staging_parts)):
        affected_df = sold_table.read().filter(staging.on_dates(rewritten_weeks))
        if not affected_df.join(
            staging.read(rewritten_weeks),
            [*SOLD_PRODUCT_KEY, "start_date"],
            "left_anti",
        ).isEmpty():
            return None
    return _partition_weeks(set(built_from) ^ set(staging_parts))


def sold_products(warehouse: Warehouse) -> DataFrame:
    """Incrementally refresh and return the table. The result always equals `latest_parents` over all of sales staging.

    The table tracks the folders it was built from, so it reads only changed weeks and stays correct regardless of which
    job wrote them.
    """
    staging = warehouse[STG_SALES]
    sold_table = warehouse[SOLD_PRODUCTS].create()
    staging_parts = _list_staging_parts(staging.version())
    weeks = _find_changed_weeks(staging, sold_table, staging_parts)
    if weeks != []:
        unchanged_df = sold_table.read().filter(f"NOT {staging.on_dates(weeks)}")
        sold_table.replace(
            latest_parents(
                unchanged_df.union(staging.read(weeks).select(*unchanged_df.columns))
            ),
            built_from=staging_parts,
        )
    return sold_table.read()
