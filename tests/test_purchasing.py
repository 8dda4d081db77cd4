"""Tests for purchase orders built from the restock plan and quotes, and for margins based on the effective quote."""

from datetime import date, timedelta
from decimal import Decimal
from operator import itemgetter

import pytest

from tests.support.brute_force import filled, group_by_key, last_by_key, sku_key, total
from tests.support.odd_tables import LAST_WEEK, NOW
from tests.support.tables import (
    assert_same_rows,
    create_df,
    read_tables,
    to_dicts,
    to_sorted_tuples,
    write_tables,
)
from tillhouse.plans.purchasing import order_lines, plan_purchases
from tillhouse.queries.predictions import PLAN_DATE, purchase_orders, restock_plan
from tillhouse.queries.sales import weekly_gross_margin
from tillhouse.schemas import PURCHASE_ORDER_LINES, PURCHASE_ORDERS, SUPPLY_TERMS

order_key = itemgetter("marketplace", "supplier_name", "order_date")
LINE_COLUMNS = (
    "quantity",
    "line_cost",
    "expected_date",
    "order_lines",
    "uncosted_lines",
    "order_cost",
)


def expected_orders(
    plan: list[dict], quotes: list[dict], as_of_date: date
) -> list[dict]:
    terms = last_by_key(
        [quote for quote in quotes if quote["valid_from"] <= as_of_date],
        sku_key,
        itemgetter("valid_from", "id"),
    )
    rows = []
    for plan_row in plan:
        quote = terms.get(sku_key(plan_row), {})
        assert plan_row["lead_days"] == (max(quote.get("lead_days") or 0, 0) or 14)
        row = (
            plan_row
            | dict.fromkeys(LINE_COLUMNS)
            | {"planned_quantity": plan_row["order_quantity"]}
        )
        rows.append(
            row
            | {
                name: quote.get(name)
                for name in ("supplier_name", "min_order_quantity", "unit_cost")
            }
        )
    for lines in group_by_key(
        [row for row in rows if row["planned_quantity"] > 0], order_key
    ).values():
        for line in lines:
            line["quantity"] = max(
                line["planned_quantity"], line["min_order_quantity"] or 0
            )
            line["line_cost"] = (
                None
                if line["unit_cost"] is None
                else line["quantity"] * line["unit_cost"]
            )
            if line["lead_days"] <= (date.max - line["order_date"]).days:
                line["expected_date"] = line["order_date"] + timedelta(
                    line["lead_days"]
                )
        for line in lines:
            line["order_lines"], line["order_cost"] = len(lines), total(
                lines, "line_cost"
            )
            line["uncosted_lines"] = len(lines) - filled(lines, "unit_cost")
    return rows


@pytest.mark.parametrize(
    ("tables", "day"), [("odd", NOW.date()), ("sample", PLAN_DATE)]
)
def test_orders_match_restock_plan_and_supply_terms(request, spark, tables, day):
    folder = request.getfixturevalue(tables)
    rows = to_dicts(purchase_orders(spark, folder, day))
    expected = expected_orders(
        to_dicts(restock_plan(spark, folder, day)),
        read_tables(folder).supply_terms,
        day,
    )
    assert_same_rows(rows, expected, ignore=["order_id"])
    assert all((row["order_id"] is None) == (row["quantity"] is None) for row in rows)
    orders = {(order_key(row), row["order_id"]) for row in rows if row["order_id"]}
    assert (
        1
        < len(orders)
        == len(dict(orders))
        == len({order_id for _, order_id in orders})
    )


def test_order_lines_handle_missing_and_extreme_terms(spark):
    schema = "sku string, supplier_name string, lead_days int, min_order_quantity int, unit_cost decimal(10,2)"
    rows = [
        ("huge", "", 2**31 - 1, None, Decimal("99999999.99"), 2**62),
        ("none needed", "Acme", 3, 500, Decimal(1), 0),
        ("no supplier", None, 3, 50, None, 7),
    ]
    plan = create_df(spark, f"{schema}, planned_quantity bigint", rows)
    lines = order_lines(
        plan.selectExpr(
            "*", "'US' AS marketplace", f"DATE '{PLAN_DATE}' AS order_date"
        ),
        PLAN_DATE,
    )
    assert to_sorted_tuples(
        lines, "sku", "quantity", "string(line_cost)", "expected_date"
    ) == [
        ("huge", 2**62, "{}.{:02}".format(*divmod(2**62 * 9999999999, 100)), None),
        ("no supplier", 50, None, PLAN_DATE + timedelta(3)),
    ]
    assert lines.select("order_id").distinct().count() == 2


def test_plan_purchases_is_idempotent(warehouse, inputs):
    first_run = plan_purchases(warehouse, inputs[SUPPLY_TERMS], NOW.date())
    plan_purchases(warehouse, inputs[SUPPLY_TERMS].repartition(3), NOW.date())
    assert not first_run.orders.isEmpty()
    assert_same_rows(warehouse[PURCHASE_ORDERS].read(), first_run.orders)
    assert_same_rows(warehouse[PURCHASE_ORDER_LINES].read(), first_run.lines)


def test_margin_uses_only_effective_quote_and_requires_marketplace_currency(
    spark, tmp_path
):
    weeks = [LAST_WEEK + timedelta(weeks=n) for n in range(5)]
    base_row = {"marketplace": "CA"}
    sales_rows = [
        base_row
        | {"start_date": week, "child_asin": "A", "sku": "reported", "units_ordered": 2}
        | {
            "ordered_product_sales_amount": Decimal(10),
            "ordered_product_sales_currency": currency,
        }
        for week, currency in zip(weeks, ["CAD", "CAD", "CAD", "USD", "CAD"])
    ]
    quotes = [
        (weeks[1], 9),
        (weeks[1], 1),
        (weeks[1] + timedelta(1), 3),
        (weeks[4], None),
    ]
    tables = {
        "stg_sales": sales_rows,
        "marketplaces": [base_row | {"country": "CA"}],
        "dim_product": [
            base_row | {"product_id": n, "asin": "A", "sku": sku}
            for n, sku in enumerate("ST")
        ],
        "supply_terms": [
            base_row | {"id": n, "sku": "S", "valid_from": day, "unit_cost": cost}
            for n, (day, cost) in enumerate(quotes)
        ],
    }
    margins = to_sorted_tuples(
        weekly_gross_margin(spark, write_tables(tmp_path, tables)),
        "start_date",
        "cost",
        "margin",
    )
    assert [row[1:] for row in margins] == [
        (None, None),
        (2, 8),
        (6, 4),
        (6, None),
        (None, None),
    ]
