"""Generate purchase orders from the restock plan: one per marketplace, supplier and order date."""

from dataclasses import dataclass
from datetime import date

from pyspark.sql import DataFrame

from tillhouse.functions.sql import comma_separated, literal, aliased_columns
from tillhouse.models.restock import DEFAULT_POLICY, RestockPolicy, restock_plan
from tillhouse.operators.facts import weekly_sales
from tillhouse.operators.joins import skew_join
from tillhouse.operators.terms import TERM_COLUMNS, terms_as_of
from tillhouse.schemas import (
    ORDER_KEY,
    PURCHASE_ORDER_LINES,
    PURCHASE_ORDERS,
    SKU_KEY,
    STG_INVENTORY,
    STG_SALES,
)
from tillhouse.scratch import materialize
from tillhouse.sources.warehouse import Warehouse

ORDER_TOTALS = {
    "order_lines": "count(*)",
    "uncosted_lines": "count_if(unit_cost IS NULL)",
    "order_cost": "sum(line_cost)",
}


@dataclass(frozen=True)
class PurchasePlan:
    """The restock `plan`, with one row per SKU and its supplier terms, and the written `orders` and their `lines`."""

    plan: DataFrame
    orders: DataFrame
    lines: DataFrame

    @property
    def by_sku(self) -> DataFrame:
        """Each plan row joined to its order line and order totals, which are null if there is nothing to order."""
        lines = self.lines.select(
            *SKU_KEY, "quantity", "line_cost", "expected_date", "order_id"
        )
        lines_with_totals = skew_join(
            lines, self.orders.select("order_id", *ORDER_TOTALS), ["order_id"], SKU_KEY
        )
        return self.plan.join(
            lines_with_totals.select(*lines.columns, *ORDER_TOTALS),
            list(SKU_KEY),
            "left",
        )


def order_lines(plan: DataFrame, plan_date: date) -> DataFrame:
    """Build costed order lines for rows with a positive `planned_quantity`, raised to the minimum order quantity.

    A supplier's minimum alone never triggers an order. `order_id` depends only on the plan date and the order key, so
    reruns produce the same ids. SKUs without a supplier share an order. `expected_date` is null if it would exceed
    `date.max`.
    """
    arrival_in_range_sql = f"lead_days <= datediff({literal(date.max)}, order_date)"
    return plan.filter("planned_quantity > 0").selectExpr(
        "*",
        f"{literal(plan_date)} AS plan_date",
        "greatest(planned_quantity, min_order_quantity) AS quantity",
        "quantity * unit_cost AS line_cost",
        f"IF({arrival_in_range_sql}, order_date + lead_days, NULL) AS expected_date",
        f"concat('PO-{plan_date:%Y%m%d}-', left(sha2(to_json(struct({comma_separated(ORDER_KEY)})), 256), 32)) AS order_id",
    )


def plan_purchases(
    warehouse: Warehouse,
    supply_terms: DataFrame,
    plan_date: date,
    policy: RestockPolicy = DEFAULT_POLICY,
) -> PurchasePlan:
    """Plan restocking using the supplier terms in effect on `plan_date`, and overwrite that date's orders.

    Lines are written first and orders are aggregated from them, so retrying an interrupted run repairs both tables.
    """
    warehouse.require(STG_SALES, STG_INVENTORY)
    inventory = warehouse[STG_INVENTORY].read()
    sales_by_week = weekly_sales(warehouse[STG_SALES].read())
    plan = restock_plan(
        inventory,
        sales_by_week,
        terms_as_of(supply_terms, plan_date),
        plan_date,
        policy,
    )
    plan = materialize(
        plan.selectExpr(
            *SKU_KEY, *TERM_COLUMNS, "order_date", "order_quantity AS planned_quantity"
        ),
        "plan",
    )
    lines = (
        warehouse[PURCHASE_ORDER_LINES]
        .create()
        .replace(order_lines(plan, plan_date), [plan_date], one_date=True)
    )
    orders = lines.groupBy("order_id", "plan_date", *ORDER_KEY).agg(
        *aliased_columns(**ORDER_TOTALS)
    )
    return PurchasePlan(
        plan,
        warehouse[PURCHASE_ORDERS].create().replace(orders, [plan_date], one_date=True),
        lines,
    )
