"""Accuracy tests for approximate queries and models, evaluated on held-out data."""

import itertools
import math
from bisect import bisect_left, bisect_right
from datetime import date, timedelta
from decimal import Decimal
from operator import itemgetter

import numpy as np
import pytest

from tests.support.brute_force import (
    AMOUNT,
    first_by_key,
    group_by_key,
    last_by_key,
    product_key,
    sku_key,
    sales_product_key,
    staging_order,
    total,
    week_key,
)
from tests.support.formats import with_inventory_totals
from tests.support.odd_tables import LAST_WEEK, NOW
from tests.support.tables import (
    assert_same_rows,
    read_tables,
    to_dicts,
    to_sorted_tuples,
    write_tables,
)
from tillhouse.models.restock import restock_plan
from tillhouse.operators.terms import terms_as_of
from tillhouse.queries import predictions, sales
from tillhouse.queries.common import weekly
from tillhouse.reports.sales import approx_active_asins
from tillhouse.schemas import STG_INVENTORY, SUPPLY_TERMS
from tillhouse.sources.inputs import Inputs

FIRST_FORECAST_WEEK = date(2026, 2, 8)
RISK_DAY = date(2026, 3, 6)


@pytest.fixture(params=["odd", "sample"])
def folder(request) -> str:
    return request.getfixturevalue(request.param)


def expected_weekly_rows(folder: str) -> list[dict]:
    with_asin = [
        row for row in read_tables(folder).stg_sales if row["child_asin"] is not None
    ]
    return first_by_key(with_asin, week_key, staging_order)


def make_sales_rows(series: dict[str, list], last_week: date, **columns) -> list[dict]:
    """Build staging rows from each ASIN's series of weekly units, ending in `last_week`."""
    observations = [
        (asin, age, units)
        for asin, values in series.items()
        for age, units in enumerate(reversed(values))
    ]
    return [
        {
            "id": n,
            "marketplace": "US",
            "child_asin": asin,
            "units_ordered": units,
            "report_id": "R",
            "loaded_at": NOW,
        }
        | {
            "start_date": last_week - timedelta(weeks=age),
            "end_date": last_week - timedelta(weeks=age, days=-6),
        }
        | columns
        for n, (asin, age, units) in enumerate(observations)
    ]


def test_approx_active_asins_is_exact_at_low_cardinality(spark, folder):
    sales_rows = [
        r
        for r in read_tables(folder).stg_sales
        if r["child_asin"] is not None and (r["units_ordered"] or 0) > 0
    ]
    asins_by_group = {}
    for row in sales_rows:
        month = row["start_date"].replace(day=1)
        for group in ((month, row["marketplace"]), (month, None), (None, None)):
            asins_by_group.setdefault(group, set()).add(row["child_asin"])
    estimates = {
        (month, marketplace): n
        for month, marketplace, n in to_sorted_tuples(
            sales.approx_active_asins(spark, folder)
        )
    }
    assert estimates == {group: len(asins) for group, asins in asins_by_group.items()}


def test_approx_active_asins_is_accurate_at_high_cardinality_and_ignores_duplicates(
    spark,
):
    df = spark.range(200_000).selectExpr(
        "string(id) AS child_asin",
        "1 AS units_ordered",
        "DATE '2026-03-01' AS start_date",
        "'US' AS marketplace",
    )
    estimates = to_sorted_tuples(approx_active_asins(df), "active_asins")
    assert all(n == pytest.approx(200_000, rel=0.03) for (n,) in estimates)
    assert (
        to_sorted_tuples(
            approx_active_asins(df.union(df).repartition(3)), "active_asins"
        )
        == estimates
    )


def test_conversion_quantiles_are_within_one_percent_rank_error(spark, folder):
    product_types = {
        product_key(product): product["product_type"]
        for product in read_tables(folder).dim_product
    }
    with_sessions = [
        r
        for r in expected_weekly_rows(folder)
        if (r["sessions"] or 0) > 0 and r["unit_session_percentage"] is not None
    ]
    groups = group_by_key(
        with_sessions,
        lambda r: (
            product_types.get(sales_product_key(r)),
            r["start_date"].replace(day=1),
        ),
    )
    result = to_dicts(sales.approx_conversion_quantiles(spark, folder))
    assert len(result) == len(groups)
    for row in result:
        values = sorted(
            r["unit_session_percentage"]
            for r in groups[row["product_type"], row["sales_month"]]
        )
        assert row["n"] == len(values) and row["p50"] <= row["p90"] <= row["p99"]
        for column, quantile in (("p50", 0.5), ("p90", 0.9), ("p99", 0.99)):
            ranks = range(
                bisect_left(values, row[column]) + 1,
                bisect_right(values, row[column]) + 1,
            )
            assert any(
                abs(rank - quantile * len(values)) <= 0.01 * len(values) + 1
                for rank in ranks
            )


def test_every_recent_product_gets_four_finite_forecasts(spark, folder):
    recent_products = {
        sales_product_key(r)
        for r in expected_weekly_rows(folder)
        if 0 < (FIRST_FORECAST_WEEK - r["start_date"]).days <= 28
    }
    forecasts = to_sorted_tuples(predictions.forecast_weekly_units(spark, folder))
    weeks = [FIRST_FORECAST_WEEK + timedelta(weeks=n) for n in range(4)]
    assert [row[:3] for row in forecasts] == [
        (*product, week) for product in sorted(recent_products) for week in weeks
    ]
    assert all(0 <= row[3] < math.inf for row in forecasts)


def test_forecast_beats_naive_baseline_without_data_leakage(spark, sample, tmp_path):
    actuals = [
        row for row in expected_weekly_rows(sample) if row["units_ordered"] is not None
    ]
    last_observed = last_by_key(
        [row for row in actuals if row["start_date"] < FIRST_FORECAST_WEEK],
        sales_product_key,
        itemgetter("start_date"),
    )
    result = predictions.forecast_weekly_units(spark, sample)
    forecasts = {week_key(row): row["forecast_units"] for row in to_dicts(result)}
    holdout = [row for row in actuals if week_key(row) in forecasts]
    error = sum(abs(row["units_ordered"] - forecasts[week_key(row)]) for row in holdout)
    naive_error = sum(
        abs(
            row["units_ordered"]
            - last_observed.get(sales_product_key(row), {}).get("units_ordered", 0)
        )
        for row in holdout
    )
    print(
        f"forecast error is {error / naive_error:.3f} of the last value's, over {len(holdout)} weeks"
    )
    assert error < naive_error

    history = [
        row
        for row in reversed(read_tables(sample).stg_sales)
        if row["start_date"] < FIRST_FORECAST_WEEK
    ]
    history_only_result = predictions.forecast_weekly_units(
        spark, write_tables(tmp_path, {"stg_sales": history})
    )
    assert to_sorted_tuples(history_only_result) == to_sorted_tuples(result)


def test_forecast_captures_shared_seasonality_but_not_single_product_spike(
    spark, tmp_path
):
    seasonal_units = [10] * 20 + [10, 20, 10, 10] + [10] * 48
    series = {f"A{n}": seasonal_units for n in range(40)} | {
        "spiked": [*seasonal_units[:-2], 500, None],
        "unknown": [None],
    }
    folder = write_tables(
        tmp_path,
        {"stg_sales": make_sales_rows(series, FIRST_FORECAST_WEEK - timedelta(7))},
    )
    forecasts = group_by_key(
        to_sorted_tuples(predictions.forecast_weekly_units(spark, folder)),
        itemgetter(1),
    )
    assert [row[3] for row in forecasts["A0"]] == pytest.approx(
        [10, 20, 10, 10], rel=0.02
    )
    assert forecasts["spiked"][0][3] < 14 and forecasts["unknown"][0][3] == 0


def test_seasonality_weight_increases_gradually_with_product_count(spark, tmp_path):
    def get_peak_forecast(num_products: int) -> float:
        series = {f"A{n}": [10] * 21 + [20] + [10] * 50 for n in range(num_products)}
        folder = write_tables(
            tmp_path / str(num_products),
            {"stg_sales": make_sales_rows(series, FIRST_FORECAST_WEEK - timedelta(7))},
        )
        return (
            predictions.forecast_weekly_units(spark, folder)
            .selectExpr("max(forecast_units)")
            .first()[0]
        )

    peak_8, peak_29, peak_30 = map(get_peak_forecast, (8, 29, 30))
    assert 12 < peak_8 < peak_29 < peak_30 < peak_29 + 0.1 < 20


def test_every_in_stock_sku_gets_a_risk_score(spark, folder):
    snapshots = [
        with_inventory_totals(row)
        for row in read_tables(folder).stg_inventory
        if row["snapshot_date"] == RISK_DAY
    ]
    risks = to_dicts(predictions.stockout_risk(spark, folder))
    assert_same_rows(
        risks, [row for row in snapshots if row["available_quantity"]], ignore=["risk"]
    )
    assert all(0 <= row["risk"] <= 1 for row in risks)


def test_risk_predicts_stockouts_without_data_leakage(spark, sample, tmp_path):
    tables = read_tables(sample)
    result = predictions.stockout_risk(spark, sample)
    next_week = [
        row
        for row in tables.stg_inventory
        if 0 < (row["snapshot_date"] - RISK_DAY).days <= 7
    ]
    stockout_skus = {
        sku_key(row)
        for row in next_week
        if not with_inventory_totals(row)["available_quantity"]
    }
    risks = to_dicts(result)
    scores = np.array([row["risk"] for row in risks])
    labels = np.array([sku_key(row) in stockout_skus for row in risks])
    auc = (np.sign(scores[labels][:, None] - scores[~labels]).mean() + 1) / 2
    print(
        f"AUC {auc:.3f}; mean risk {scores.mean():.3f} against {labels.mean():.3f} of {len(labels)} SKUs"
    )
    assert auc >= 0.7 and abs(scores.mean() - labels.mean()) <= 0.1

    history = {
        "stg_inventory": [
            row
            for row in reversed(tables.stg_inventory)
            if row["snapshot_date"] <= RISK_DAY
        ],
        "stg_sales": [row for row in tables.stg_sales if row["end_date"] <= RISK_DAY],
    }
    assert_same_rows(
        predictions.stockout_risk(spark, write_tables(tmp_path, history)), risks
    )


@pytest.mark.parametrize(
    "later_stock", [[5, 5], [0, 0], [0, 5]], ids=["none", "all", "half"]
)
def test_risk_equals_base_rate_when_features_are_uninformative(
    spark, tmp_path, later_stock
):
    stock_levels = [
        (str(sku), *level)
        for sku, later_units in enumerate(later_stock)
        for level in ((9, 5), (5, later_units), (0, 5))
    ]
    snapshots = [
        {
            "id": n,
            "marketplace": "US",
            "sku": sku,
            "snapshot_date": RISK_DAY - timedelta(age),
        }
        | {"fulfillable_quantity": units}
        for n, (sku, age, units) in enumerate(stock_levels)
    ]
    risks = to_sorted_tuples(
        predictions.stockout_risk(
            spark, write_tables(tmp_path, {"stg_inventory": snapshots})
        ),
        "risk",
    )
    assert risks == [(pytest.approx((later_stock.count(0) + 0.5) / 3, abs=0.01),)] * 2


def test_restock_plan_orders_by_stock_position(spark, tmp_path):
    stock = {
        "low": ("A", 10, 0),
        "on_its_way": ("B", 10, 400),
        "ample": ("C", 9000, 0),
        "unsold": (None, 0, 0),
    }
    stock |= {"twin_1": ("D", 0, 0), "twin_2": ("D", 0, 0), "idle": ("E", 0, 0)}
    snapshots = [
        {
            "id": n,
            "snapshot_date": NOW.date() - timedelta(1),
            "marketplace": "US",
            "sku": sku,
            "asin": asin,
        }
        | {"fulfillable_quantity": units, "inbound_shipped_quantity": inbound}
        for n, (sku, (asin, units, inbound)) in enumerate(stock.items())
    ]
    snapshots.append(
        snapshots[2]
        | {"id": 99, "snapshot_date": NOW.date(), "fulfillable_quantity": None}
    )
    series = dict.fromkeys("ABCD", [70] * 10) | {"E": [0] * 10}
    tables = {
        "stg_inventory": snapshots,
        "stg_sales": make_sales_rows(series, LAST_WEEK),
    }
    plan = predictions.restock_plan(spark, write_tables(tmp_path, tables), NOW.date())
    # At 10 units a day, the reorder point is 140 of lead-time demand plus 20 of safety stock, and an order adds 280.
    assert to_sorted_tuples(
        plan, "sku", "daily_demand", "action", "order_date", "order_quantity"
    ) == [
        ("ample", 10, "enough_stock", None, 0),
        ("idle", 0, "no_demand", None, 0),
        ("low", 10, "order_now", NOW.date(), 440),
        ("on_its_way", 10, "order_later", NOW.date() + timedelta(24), 280),
        ("twin_1", 5, "order_now", NOW.date(), 224),
        ("twin_2", 5, "order_now", NOW.date(), 224),
        ("unsold", None, "unknown_demand", None, 0),
    ]


def test_restock_plan_orders_sold_out_sku_despite_stale_sales_reports(spark, tmp_path):
    snapshot = {
        "id": 1,
        "snapshot_date": NOW.date(),
        "marketplace": "US",
        "sku": "S",
        "asin": "A",
        "fulfillable_quantity": 0,
    }
    tables = {
        "stg_inventory": [snapshot],
        "stg_sales": make_sales_rows({"A": [700] * 30}, LAST_WEEK - timedelta(weeks=5)),
    }
    plan = predictions.restock_plan(spark, write_tables(tmp_path, tables), NOW.date())
    assert to_sorted_tuples(
        plan, "daily_demand", "evidence_age_days", "action", "order_quantity > 4200"
    ) == [(100, 37, "order_now", True)]


def test_restock_plan_infers_demand_from_inventory_when_sales_reports_are_stale(
    spark, tmp_path
):
    snapshots = [
        {
            "id": n,
            "snapshot_date": NOW.date() - timedelta(age),
            "marketplace": "US",
            "sku": asin,
            "asin": asin,
        }
        | {"fulfillable_quantity": 50 + daily_units * age}
        for n, (age, (asin, daily_units)) in enumerate(
            itertools.product(range(20), {"selling": 10, "still": 0}.items())
        )
    ]
    sales_rows = make_sales_rows(
        dict.fromkeys(["selling", "still"], [70] * 10), LAST_WEEK - timedelta(weeks=8)
    )
    folder = write_tables(
        tmp_path, {"stg_inventory": snapshots, "stg_sales": sales_rows}
    )
    plan = predictions.restock_plan(spark, folder, NOW.date())
    assert to_sorted_tuples(plan, "sku", "action") == [
        ("selling", "order_now"),
        ("still", "enough_stock"),
    ]


def test_restock_plan_covers_every_sku_once(spark, folder):
    plan = to_dicts(predictions.restock_plan(spark, folder, NOW.date()))
    assert sorted(map(sku_key, plan)) == sorted(
        set(map(sku_key, read_tables(folder).stg_inventory))
    )
    for row in plan:
        assert (
            (row["order_quantity"] > 0)
            == row["action"].startswith("order")
            == (row["order_date"] is not None)
        )
        if (
            row["daily_demand"]
            and not row["available_quantity"] + row["inbound_quantity"]
        ):
            assert row["action"] == "order_now"


def test_restock_plan_backtest_flags_skus_that_later_sold_out(spark, sample):
    run_at = NOW - timedelta(weeks=2)
    snapshots = read_tables(sample).stg_inventory
    stockout_skus = {
        sku_key(r)
        for r in snapshots
        if r["snapshot_date"] > run_at.date() and r["fulfillable_quantity"] == 0
    }
    # Without quotes, every SKU uses the default lead time, which matches the two-week backtest window.
    inputs = Inputs(spark, sample)
    empty_terms = terms_as_of(inputs[SUPPLY_TERMS].limit(0), run_at.date())
    plan = restock_plan(
        inputs[STG_INVENTORY], weekly(inputs), empty_terms, run_at.date()
    )
    plan = plan.filter("available_quantity > 0 AND inbound_quantity = 0")
    rows_by_label = group_by_key(
        to_dicts(plan), lambda row: sku_key(row) in stockout_skus
    )
    recall, false_positive_rate = (
        np.mean([row["action"] == "order_now" for row in rows_by_label[label]])
        for label in (True, False)
    )
    print(
        f"'order_now' for {recall:.3f} of the SKUs that sold out within the lead time, and {false_positive_rate:.3f} of others"
    )
    assert recall >= 0.7 and false_positive_rate <= recall / 2


def test_every_title_outside_training_set_gets_a_known_type(spark, folder):
    with_title = [p for p in read_tables(folder).dim_product if p["title"] is not None]
    labeled = [p for p in with_title if p["product_type"] is not None]
    training_labels = {
        p["product_id"]: p["product_type"] for p in labeled if p["product_id"] % 5
    }
    expected = [
        p | {"held_out": p["product_type"] is not None}
        for p in with_title
        if p["product_id"] not in training_labels
    ]
    predicted = to_dicts(predictions.predict_product_type(spark, folder))
    assert_same_rows(predicted, expected, ignore=["predicted_type"])
    assert {row["predicted_type"] for row in predicted} <= set(training_labels.values())


def test_held_out_types_are_predicted_from_titles_alone(spark, sample, tmp_path):
    products = read_tables(sample).dim_product
    result = to_sorted_tuples(predictions.predict_product_type(spark, sample))
    product_types = {p["product_id"]: p["product_type"] for p in products}
    is_correct = [
        predicted == product_types[product_id]
        for product_id, held_out, predicted in result
        if held_out
    ]
    print(f"{np.mean(is_correct):.3f} of {len(is_correct)} held-out types are right")
    assert np.mean(is_correct) >= 0.7

    uppercased = [
        p | {"title": p["title"] and p["title"].encode().upper().decode()}
        for p in products
    ]
    masked = [
        (
            p | {"product_type": "?"}
            if p["product_type"] and p["product_id"] % 5 == 0
            else p
        )
        for p in uppercased
    ]
    assert (
        to_sorted_tuples(
            predictions.predict_product_type(
                spark, write_tables(tmp_path, {"dim_product": masked})
            )
        )
        == result
    )


def test_segment_features_use_lifetime_totals(spark, folder):
    expected = []
    for rows in group_by_key(expected_weekly_rows(folder), sales_product_key).values():
        sessions, units, revenue = (
            total(rows, name, 0) for name in ("sessions", "units_ordered", AMOUNT)
        )
        if min(sessions, units, revenue) > 0:
            ratios = {
                "sessions": sessions / len(rows),
                "conversion": units / sessions,
                "price": revenue / units,
            }
            expected.append(
                rows[0]
                | {f"log_{name}": math.log(value) for name, value in ratios.items()}
            )
    assert_same_rows(
        predictions.product_segments(spark, folder), expected, ignore=["segment"]
    )


@pytest.fixture
def two_tight_bunches(tmp_path) -> str:
    series = {f"A{n}": [10 ** (4 + n % 2 * 2) + n * 100 ** (n % 2)] for n in range(120)}
    return write_tables(
        tmp_path,
        {
            "stg_sales": make_sales_rows(
                series, LAST_WEEK, sessions=5, **{AMOUNT: Decimal(9)}
            )
        },
    )


@pytest.fixture
def one_bunch_and_far_outliers(tmp_path) -> str:
    log_features = (
        np.random.default_rng(0).normal(0, 0.008, (5000, 3))
        + np.array([5.0] + [0.42] * 70 + [0] * 4929)[:, None]
    )
    rows = make_sales_rows({f"A{n}": [0] for n in range(5000)}, LAST_WEEK)
    for row, (traffic, conversion, price) in zip(rows, np.exp(log_features).tolist()):
        units = round(10_000 * traffic * conversion)
        row |= {
            "sessions": round(100_000 * traffic),
            "units_ordered": units,
            AMOUNT: Decimal(round(units * price)),
        }
    return write_tables(tmp_path, {"stg_sales": rows})


@pytest.mark.parametrize(
    "tables", ["sample", "two_tight_bunches", "one_bunch_and_far_outliers"]
)
def test_segments_are_compact_and_reproducible(spark, request, tables, settings):
    folder = request.getfixturevalue(tables)
    result = to_sorted_tuples(predictions.product_segments(spark, folder))
    points, segments = np.array([row[2:5] for row in result]), np.array(
        [row[5] for row in result]
    )
    points = (points - points.mean(axis=0)) / np.maximum(points.std(axis=0), 1e-9)
    assert set(segments) == set(range(6))
    squared_distances = np.array(
        [
            ((points - points[segments == n].mean(axis=0)) ** 2).sum(axis=1)
            for n in range(6)
        ]
    )
    nearest_centroid_rate = (squared_distances.argmin(axis=0) == segments).mean()
    unexplained_variance = (
        np.choose(segments, squared_distances).sum() / (points**2).sum()
    )
    print(
        f"{nearest_centroid_rate:.3f} are nearest to their own segment, and {unexplained_variance:.3f} of the variance is left"
    )
    assert nearest_centroid_rate >= 0.95 and unexplained_variance <= 0.5

    settings(
        {"spark.sql.shuffle.partitions": "3", "spark.sql.adaptive.enabled": "false"}
    )
    assert to_sorted_tuples(predictions.product_segments(spark, folder)) == result


def test_elasticity_is_estimated_only_when_prices_vary_by_over_five_percent(
    spark, tmp_path
):
    series = {
        "elastic": [(10, 400), (20, 100)] * 4,
        "flat": [(20, 7), (22, 7)] * 4,
        "narrow": [(20, 7), (21, 3)] * 4,
    }
    rows = make_sales_rows(series, LAST_WEEK, sessions=1000)
    for row in rows:
        price, units = row["units_ordered"]
        row |= {"units_ordered": units, AMOUNT: Decimal(price * units)}
    result = predictions.price_elasticity(
        spark, write_tables(tmp_path, {"stg_sales": rows})
    )
    assert to_sorted_tuples(result, "child_asin", "elasticity") == [
        ("elastic", pytest.approx(-2)),
        ("flat", 0),
    ]
