"""Load daily inventory reports into staging and the inventory fact table."""

from collections.abc import Collection
from dataclasses import dataclass
from datetime import date, datetime

from pyspark.sql import DataFrame

from tillhouse.feeds import INVENTORY
from tillhouse.functions.sql import as_utc, literal
from tillhouse.operators.facts import inventory_facts
from tillhouse.operators.marketplaces import (
    Marketplaces,
    marketplace_outcomes,
    collect_if_small,
    filter_marketplaces,
)
from tillhouse.operators.merges import last_per_key, upsert
from tillhouse.plans.archiving import FILE_STATS_AGGREGATES, FileStats
from tillhouse.plans.loading import StagingResult, audited_load, insert_if_absent
from tillhouse.plans.overlap import WriteBarrier, open_gate
from tillhouse.reports.inventory import summarize_inventory
from tillhouse.schemas import DIM_PRODUCT, FCT_INVENTORY, SNAPSHOT_KEY, STG_INVENTORY
from tillhouse.scratch import materialize_observed
from tillhouse.sources.inputs import get_landed_reports
from tillhouse.sources.inventory_reports import parse_inventory_files
from tillhouse.sources.warehouse import Warehouse


@dataclass(frozen=True)
class InventoryLoad:
    """Result of a daily load. `fact` holds that day's inventory fact rows after the load."""

    staged: StagingResult
    fact: DataFrame
    requested: Marketplaces

    @property
    def marketplaces(self) -> DataFrame:
        """An `ok` flag per marketplace, true if it has a readable file, even one with no rows."""
        return marketplace_outcomes(
            self.requested, self.staged.verdicts.filter("reason IS NULL")
        )

    @property
    def stock_totals(self) -> DataFrame:
        return summarize_inventory(self.fact)


def stage_inventory(
    warehouse: Warehouse,
    files: DataFrame,
    run_at: datetime,
    gate: WriteBarrier = open_gate,
    collect_marketplaces: bool = False,
) -> StagingResult:
    """Insert rows whose snapshot date and SKU are not yet staged, keeping each day's first report per SKU."""
    lazy_parsed = parse_inventory_files(files)
    gate()
    parsed = lazy_parsed.materialized("snapshot_date", names=collect_marketplaces)
    return insert_if_absent(
        warehouse, STG_INVENTORY, parsed, run_at, parsed.tally.dates
    )


def build_inventory_fact(
    warehouse: Warehouse,
    run_at: datetime,
    days: Collection[date] | None = None,
    marketplaces: Marketplaces | None = None,
) -> None:
    """Upsert the staged snapshots for `days` into the fact table, leaving other partitions untouched.

    `days` defaults to all staged days plus any on which the fact table has duplicate keys. Deduplication keeps the most
    recently loaded row.
    """
    staged = warehouse[STG_INVENTORY].read(days)
    fact = warehouse[FCT_INVENTORY]
    if marketplaces is not None:
        staged = filter_marketplaces(staged, marketplaces)
    if days is None:
        duplicate_keys = fact.read().groupBy(*SNAPSHOT_KEY).count().filter("count > 1")
        days = fact.dates_of(
            staged.select("snapshot_date").union(duplicate_keys.select("snapshot_date"))
        )
    existing = last_per_key(fact.read(days), SNAPSHOT_KEY, ["loaded_at", "id"])
    updates = inventory_facts(staged, warehouse[DIM_PRODUCT].read(), run_at)
    fact.replace(
        upsert(existing, updates, SNAPSHOT_KEY, keep=["id"]),
        days,
        one_date=len(days) == 1,
    )


def ingest_inventory(
    warehouse: Warehouse,
    report_files: DataFrame,
    marketplaces: Marketplaces,
    run_at: datetime,
    snapshot_date: date | None = None,
) -> InventoryLoad:
    """Stage one day's reports (default: the UTC run date) and rebuild its facts for the marketplaces that loaded."""
    warehouse.require(STG_INVENTORY, DIM_PRODUCT, FCT_INVENTORY)
    day, marketplaces = snapshot_date or as_utc(run_at).date(), collect_if_small(
        marketplaces
    )
    landed = get_landed_reports(report_files, INVENTORY).filter(
        f"report_date = {literal(day)}"
    )
    files, metrics = materialize_observed(
        filter_marketplaces(landed, marketplaces), "landed", **FILE_STATS_AGGREGATES
    )

    def stage_and_build(gate: WriteBarrier) -> StagingResult:
        staged = stage_inventory(
            warehouse, files, run_at, gate, not isinstance(marketplaces, DataFrame)
        )
        build_inventory_fact(warehouse, run_at, [day], staged.succeeded)
        return staged

    staged = audited_load(
        warehouse, INVENTORY, files, FileStats(**vars(metrics)), run_at, stage_and_build
    )
    return InventoryLoad(staged, warehouse[FCT_INVENTORY].read([day]), marketplaces)
