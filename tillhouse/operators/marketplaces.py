"""Filter data to a job's marketplaces and report results per marketplace."""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession

from tillhouse.functions.dates import full_weeks, week_end
from tillhouse.functions.sql import comma_separated, literal, aliased_columns
from tillhouse.operators.joins import skew_join

# A short list of names, or a DataFrame of any size with a `marketplace` column.
Marketplaces = Sequence[str] | DataFrame
# Maximum number of marketplace names to collect to the driver.
MAX_NAMES = 2000


def _to_sql_list(marketplaces: Sequence[str]) -> str:
    return comma_separated(
        map(
            literal,
            (
                [marketplaces]
                if isinstance(marketplaces, str)
                else dict.fromkeys(marketplaces)
            ),
        )
    )


def marketplace_table(spark: SparkSession, marketplaces: Marketplaces) -> DataFrame:
    """Return the marketplaces as a single-column DataFrame."""
    if isinstance(marketplaces, DataFrame):
        return marketplaces.select("marketplace")
    return spark.range(1).selectExpr(
        f"explode(CAST(array({_to_sql_list(marketplaces)}) AS array<string>)) AS marketplace"
    )


def collect_if_small(marketplaces: Marketplaces) -> Marketplaces:
    """Collect a small DataFrame into a list of names, and return any other input unchanged.

    This saves later steps from having to scan, measure or join it.
    """
    if not isinstance(marketplaces, DataFrame):
        return marketplaces
    first_rows = marketplaces.select("marketplace").take(MAX_NAMES + 1)
    return (
        marketplaces
        if len(first_rows) > MAX_NAMES
        else [name for (name,) in first_rows if name is not None]
    )


def filter_marketplaces(rows: DataFrame, marketplaces: Marketplaces) -> DataFrame:
    """Filter rows to the given marketplaces, using a pushed-down predicate for a few and a semi-join for many."""
    marketplaces = collect_if_small(marketplaces)
    if isinstance(marketplaces, DataFrame):
        salt_columns = [
            name
            for name, dtype in rows.dtypes
            if dtype != "binary" and "<" not in dtype
        ]
        return skew_join(
            rows,
            marketplaces.select("marketplace"),
            ["marketplace"],
            salt_columns,
            "left_semi",
        )
    return rows.filter(
        f"marketplace IN ({_to_sql_list(marketplaces)})" if marketplaces else "false"
    )


def marketplace_outcomes(marketplaces: Marketplaces, successes: DataFrame) -> DataFrame:
    """Return each `marketplace` with an `ok` flag that is true if it has any row in `successes`."""
    expected = marketplace_table(successes.sparkSession, marketplaces).selectExpr(
        "marketplace", "false AS ok"
    )
    combined = expected.union(successes.selectExpr("marketplace", "true"))
    return combined.groupBy("marketplace").agg(*aliased_columns(ok="bool_or(ok)"))


def week_calendar(marketplaces: DataFrame, first_day: date, today: date) -> DataFrame:
    """Return one row per marketplace and full week from `first_day` until `today`."""
    weeks = f"explode({full_weeks(literal(first_day), literal(today))}) AS start_date"
    return marketplaces.selectExpr("marketplace", weeks).selectExpr(
        "*", f"{week_end('start_date')} AS end_date"
    )


def missing_weeks(calendar: DataFrame, staged_sales: DataFrame) -> DataFrame:
    """Return the calendar weeks with no staged rows. Any row, even one without data, marks its week as loaded."""
    week_key = ["marketplace", "start_date", "end_date"]
    return calendar.join(
        staged_sales.select(*week_key).distinct(), week_key, "left_anti"
    )
