"""The weekly (Monday) pipeline: sales, inventory, catalog, optionally listings, and then the sales fact table."""

import logging
from collections.abc import Callable
from dataclasses import dataclass, field
from datetime import date, datetime
from functools import partial, reduce
from typing import Any

from pyspark.sql import DataFrame

from tillhouse.functions.sql import as_utc, literal, aliased_columns
from tillhouse.operators.marketplaces import (
    Marketplaces,
    marketplace_table,
    collect_if_small,
)
from tillhouse.plans.catalog import refresh_catalog
from tillhouse.plans.inventory import ingest_inventory
from tillhouse.plans.listings import refresh_listings
from tillhouse.plans.overlap import Milestone, run_concurrently, submit_action
from tillhouse.plans.sales import SalesLoad, ingest_sales
from tillhouse.plans.sales_fact import (
    UPDATE_COUNTS,
    FactUpdate,
    build_sales_fact,
    with_default_flags,
)
from tillhouse.reports.jobs import aggregate_step_statuses
from tillhouse.reports.sales import summarize_sales
from tillhouse.schemas import FCT_INVENTORY, FCT_SALES
from tillhouse.sources.warehouse import Warehouse

logger = logging.getLogger(__name__)


@dataclass
class WeeklyRun:
    """Result of a weekly run. `outcomes` holds `marketplace` and `ok` per step; `errors` holds raised exceptions."""

    warehouse: Warehouse
    day: date
    outcomes: dict[str, DataFrame] = field(default_factory=dict)
    errors: dict[str, Exception] = field(default_factory=dict)
    fact_update: FactUpdate | None = None

    @property
    def steps(self) -> DataFrame:
        """Each step's status ('success', 'partial' or 'failed'), with the marketplaces that succeeded and failed."""
        step_dfs = (
            df.selectExpr(f"{literal(step)} AS step", "*")
            for step, df in self.outcomes.items()
        )
        return aggregate_step_statuses(reduce(DataFrame.union, step_dfs), "step")

    def step_failed(self, step: str) -> bool:
        """Return whether the step failed for every marketplace."""
        return self.outcomes[step].filter("ok").isEmpty()

    def failed(self) -> bool:
        """Return whether any step failed completely. A partial failure does not fail the run."""
        return any(map(self.step_failed, self.outcomes))

    @property
    def summary(self) -> DataFrame:
        """Per-marketplace sales totals, counts of fact rows changed by this run, and the run date's inventory row count."""
        fact_df = (
            self.fact_update.fact
            if self.fact_update
            else with_default_flags(self.warehouse[FCT_SALES].read())
        )
        sales_df = summarize_sales(
            fact_df, **UPDATE_COUNTS, rows_with_product="count(product_id)"
        )
        inventory_df = self.warehouse[FCT_INVENTORY].read([self.day])
        inventory_counts_df = inventory_df.groupBy("marketplace").agg(
            *aliased_columns(inventory_rows="count(*)")
        )
        return sales_df.join(inventory_counts_df, "marketplace", "left").fillna(
            0, "inventory_rows"
        )


def weekly_refresh(
    warehouse: Warehouse,
    report_files: DataFrame,
    catalog_responses: DataFrame,
    marketplaces: Marketplaces,
    run_at: datetime,
    listings: bool = False,
) -> WeeklyRun:
    """Run the weekly steps in dependency order. An exception in one step does not stop downstream steps.

    Each step starts as soon as its input tables are final: the catalog refresh overlaps with the sales load's log write,
    and the fact build overlaps with the identity map write. The fact table is written only after that write finishes.

    If sales failed for every marketplace, the fact table gets no new rows but is still repaired. If `listings` is false,
    new products have no SKU until the listings refresh is run.
    """
    run, marketplaces = WeeklyRun(warehouse, as_utc(run_at).date()), collect_if_small(
        marketplaces
    )
    marketplaces_df = marketplace_table(warehouse.spark, marketplaces)

    def run_step(
        name: str, job: Callable, *input_dfs: DataFrame, by_marketplace: bool = False
    ) -> Any:
        """Run a job on the given inputs and record its outcome. Return its result, or None if it raised."""
        try:
            result = (
                job(warehouse, *input_dfs, marketplaces, run_at)
                if input_dfs
                else job(warehouse, run_at)
            )
        except Exception as error:
            logger.exception("The %s step failed; going on with the next.", name)
            run.outcomes[name], run.errors[name] = (
                marketplaces_df.selectExpr("*", "false AS ok"),
                error,
            )
            return None
        run.outcomes[name] = (
            result.marketplaces
            if by_marketplace
            else marketplaces_df.selectExpr("*", "true AS ok")
        )
        return result

    def load_sales() -> SalesLoad | None:
        with sales_staged:
            return run_step(
                "sales",
                partial(ingest_sales, upkeep=[sales_staged.reach]),
                report_files,
                by_marketplace=True,
            )

    def refresh_products() -> None:
        with dimension_written:
            sales_staged.wait()
            callbacks = [] if listings else [dimension_written.reach]
            run_step(
                "catalog", partial(refresh_catalog, upkeep=callbacks), catalog_responses
            )
            if listings:
                inventory_future.result()
                run_step(
                    "listings", refresh_listings, report_files, by_marketplace=True
                )

    def build_fact() -> None:
        dimension_written.wait()
        sales_load = sales_future.result()
        has_sales = sales_load is not None and sales_load.succeeded
        run.fact_update = run_step(
            "sales_fact",
            partial(build_sales_fact, insert=has_sales, gate=products_future.result),
        )

    sales_staged = Milestone()
    dimension_written = Milestone()
    sales_future = submit_action(warehouse.spark, load_sales)
    # Inventory joins to products on SKU, which the catalog refresh never sets or changes, so they can run concurrently.
    inventory_future = submit_action(
        warehouse.spark,
        partial(
            run_step, "inventory", ingest_inventory, report_files, by_marketplace=True
        ),
    )
    products_future = submit_action(warehouse.spark, refresh_products)
    run_concurrently(
        warehouse.spark,
        sales_future.result,
        inventory_future.result,
        products_future.result,
        build_fact,
    )
    return run
