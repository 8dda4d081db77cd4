"""Per-product elasticity of conversion rate with respect to the price actually paid."""

from pyspark.sql import DataFrame

from tillhouse.functions.sql import aliased_columns
from tillhouse.schemas import SOLD_PRODUCT_KEY


def price_elasticity(
    weekly: DataFrame, min_weeks: int = 8, min_price_range_pct: int = 5
) -> DataFrame:
    """Regress log conversion on log price by least squares, for products with enough weeks and price variation.

    An `elasticity` of -2 means that a 1% price increase lowers the conversion rate by about 2%.
    """
    price = "double(revenue) / units"
    regression_args = f"ln(units / sessions), ln({price})"
    # Cross-multiply to compare prices exactly, since list prices can be exactly 5% apart.
    has_price_variation = f"high.revenue * low.units * 100 > low.revenue * high.units * {100 + min_price_range_pct}"
    return (
        weekly.filter("units > 0 AND revenue > 0 AND sessions > 0")
        .groupBy(*SOLD_PRODUCT_KEY)
        .agg(
            *aliased_columns(
                weeks="count(*)",
                slope=f"regr_slope({regression_args})",
                intercept=f"regr_intercept({regression_args})",
                low=f"struct(min_by(revenue, {price}) AS revenue, min_by(units, {price}) AS units)",
                high=f"struct(max_by(revenue, {price}) AS revenue, max_by(units, {price}) AS units)",
            )
        )
        .filter(f"weeks >= {min_weeks} AND {has_price_variation}")
        .selectExpr(
            *SOLD_PRODUCT_KEY,
            "weeks",
            "IF(abs(slope) <= 1e-9, 0, slope) AS elasticity",
            "intercept",
        )
    )
