"""Weekly demand per product: an exponentially weighted level with outliers clipped, times a global seasonal factor."""

from dataclasses import dataclass
from datetime import date
from statistics import median

from pyspark.sql import DataFrame, Row

from tillhouse.functions.numbers import median_of_sorted
from tillhouse.functions.sql import (
    comma_separated,
    literal,
    aliased_columns,
    evaluate_once,
)
from tillhouse.schemas import SOLD_PRODUCT_KEY
from tillhouse.scratch import materialize

# Weight of a week relative to the following one. Low-volume products are dominated by Poisson noise, so they are
# averaged over a longer history; a change in a high-volume product indicates a real level shift.
WEEKLY_DECAY = "0.3D + 0.55D / (1 + middle / 30)"


@dataclass(frozen=True)
class ForecastSettings:
    # Values are clipped to a band around the median of this many most recent weeks.
    recent_weeks: int = 8
    # When estimating seasonality, a product's weekly units are capped at this multiple of its mean.
    max_lift: float = 3.0
    # Product count at which a week's deviation is shrunk by half. More products mean less shrinkage.
    doubt_products: float = 6.0
    # A week is seasonal if its shrunk deviation from the surrounding half year exceeds this threshold.
    seasonal_departure: float = 0.2


def _seasonal_factors(
    series: DataFrame, settings: ForecastSettings
) -> dict[int, float]:
    """Return each seasonal week's demand factor, keyed by age in days. Only one row per calendar week is collected.

    Products are weighted by the square root of their mean, so one best seller's promotion is not taken for seasonality.
    """
    # Sum in integer thousandths so the result does not depend on summation order.
    lift = f"least(units / mean, {settings.max_lift}D)"
    weighted_sum, total_weight = (
        f"sum(bigint({value} * sqrt(mean) * 1000))" for value in (lift, "1")
    )
    weeks = (
        series.filter("mean > 0")
        .selectExpr("mean", "inline(weeks)")
        .groupBy("age")
        .agg(
            *aliased_columns(
                products="count(*)", lift=f"{weighted_sum} / {total_weight}"
            )
        )
        .filter("lift > 0")
        .collect()
    )

    def estimate_deviation(week: Row) -> float:
        baseline = median(
            other.lift for other in weeks if abs(other.age - week.age) <= 91
        )
        return (week.lift / baseline - 1) / (
            1 + (settings.doubt_products / week.products) ** 2
        )

    return {
        week.age: 1 + deviation
        for week in weeks
        if abs(deviation := estimate_deviation(week)) > settings.seasonal_departure
    }


def _level_and_sd_sql() -> str:
    """Build SQL for the exponentially weighted mean and standard deviation of the `adjusted` weeks.

    Values are first clipped to a band around the recent median, `middle`.
    """
    # Allow for Poisson noise plus plausible drift in the level.
    band = "(2 * sqrt(middle + 1) + middle / 2)"
    weighted = f"""transform(adjusted, week -> struct(
        pow({WEEKLY_DECAY}, (week.age - adjusted[0].age) / 7) AS w,
        least(greatest(week.units, middle - {band}), middle + {band}) AS x))"""
    return f"""aggregate({weighted}, struct(0D AS w, 0D AS wx, 0D AS wxx),
        (s, p) -> struct(s.w + p.w AS w, s.wx + p.w * p.x AS wx, s.wxx + p.w * p.x * p.x AS wxx),
        s -> struct(IF(s.w > 0, s.wx / s.w, 0) AS level,
                    IF(s.w > 0, sqrt(abs(s.wxx / s.w - pow(s.wx / s.w, 2))), 0) AS weekly_sd))"""


def demand_forecast(
    weekly: DataFrame,
    first_week: date,
    horizon: int = 4,
    settings: ForecastSettings = ForecastSettings(),
) -> DataFrame:
    """Compute `forecast_units` and `weekly_sd` for `horizon` weeks from `first_week`, using earlier weeks only.

    Every previously reported product gets a forecast. `last_week` is its latest reported week, and `last_known_week` is
    its latest week with non-null units. Null units and missing weeks are treated as unknown, not zero. Products with no
    known weeks get a forecast of 0.
    """
    start = literal(first_week)
    units = "greatest(units, 0)"
    non_null_filter = "FILTER (WHERE units IS NOT NULL)"
    history_aggs = aliased_columns(
        last_week="max(start_date)",
        last_known_week=f"max(start_date) {non_null_filter}",
        mean=f"avg({units}) {non_null_filter}",
        weeks=f"sort_array(collect_list(struct(datediff({start}, start_date) AS age, {units} AS units)) {non_null_filter})",
    )
    series = materialize(
        weekly.filter(f"start_date < {start}")
        .groupBy(*SOLD_PRODUCT_KEY)
        .agg(*history_aggs),
        "demand",
    )
    factors = comma_separated(
        f"{age}, {factor}D"
        for age, factor in _seasonal_factors(series, settings).items()
    )
    seasonal_map = f"CAST(map({factors}) AS map<int, double>)"
    product_columns = (*SOLD_PRODUCT_KEY, "last_week", "last_known_week")

    deseasonalized = f"transform(weeks, w -> struct(w.age AS age, w.units / coalesce({seasonal_map}[w.age], 1) AS units))"
    return (
        series.selectExpr(*product_columns, f"{deseasonalized} AS adjusted")
        .selectExpr(
            "*",
            f"sort_array(slice(adjusted.units, 1, {settings.recent_weeks})) AS recent",
        )
        .selectExpr("*", f"{median_of_sorted('recent')} AS middle")
        .selectExpr(*product_columns, f"{evaluate_once(_level_and_sd_sql())} AS demand")
        .selectExpr("*", f"explode(sequence(0, {7 * (horizon - 1)}, 7)) AS days_ahead")
        .selectExpr(
            *product_columns,
            f"{start} + days_ahead AS start_date",
            f"demand.level * coalesce({seasonal_map}[364 - days_ahead], 1) AS forecast_units",
            "demand.weekly_sd",
        )
    )
