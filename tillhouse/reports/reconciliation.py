"""Reconciliation between the archive, staging tables, fact table and job log.

The two sides of a comparison are unioned and aggregated together. This takes one shuffle instead of the three needed
to deduplicate each side and join them, and null ASINs match without a null-safe join.
"""

from pyspark.sql import DataFrame

from tillhouse.feeds import INVENTORY, SALES
from tillhouse.functions.numbers import cast_money, sum_or_zero
from tillhouse.functions.sql import comma_separated, aliased_columns
from tillhouse.operators.facts import STAGING_ORDER
from tillhouse.reports.jobs import REQUEST_KEY
from tillhouse.schemas import SALES_WEEK_KEY
from tillhouse.sources.archive import SALES_REPLAY_ORDER

_AMOUNT_COLUMN = "ordered_product_sales_amount"


def reconcile_replay_with_staging(
    archived_rows: DataFrame, staged_sales: DataFrame
) -> DataFrame:
    """For each archived week, count the products that match, differ, or exist only in the replay or only in staging."""
    metrics_struct = f"struct(parent_asin, sessions, page_views, units_ordered, {_AMOUNT_COLUMN}) AS figures"
    replayed_rows = archived_rows.selectExpr(
        *SALES_WEEK_KEY,
        f"struct({comma_separated(SALES_REPLAY_ORDER)}, {metrics_struct}) AS replayed",
    )
    staged_rows = staged_sales.selectExpr(
        *SALES_WEEK_KEY,
        f"struct({comma_separated(STAGING_ORDER)}, {metrics_struct}) AS staged",
    )
    return (
        replayed_rows.unionByName(staged_rows, allowMissingColumns=True)
        .groupBy(*SALES_WEEK_KEY)
        .agg(
            *aliased_columns(
                replayed="min(replayed).figures", staged="min(staged).figures"
            )
        )
        .groupBy("marketplace", "start_date")
        .agg(
            *aliased_columns(
                matching="count_if(replayed = staged)",
                differing="count_if(replayed != staged)",
                only_replayed="count_if(staged IS NULL)",
                only_staged="count_if(replayed IS NULL)",
            )
        )
        .filter("matching + differing + only_replayed > 0")
    )


def reconcile_sales_fact(staged_sales: DataFrame, sales_fact: DataFrame) -> DataFrame:
    """Compare weekly row counts and revenue between staging and the sales fact table.

    `verdict` is the first that applies of 'not_loaded', 'not_staged', 'repeated' (a duplicated product), 'differs'
    and 'equal'.
    """
    staged_rows = staged_sales.selectExpr(
        *SALES_WEEK_KEY,
        f"struct({comma_separated(STAGING_ORDER)}, {_AMOUNT_COLUMN} AS amount) AS staged",
    )
    fact_rows = sales_fact.selectExpr(
        *SALES_WEEK_KEY, "true AS in_fact", f"{_AMOUNT_COLUMN} AS amount"
    )
    return (
        staged_rows.unionByName(fact_rows, allowMissingColumns=True)
        .groupBy(*SALES_WEEK_KEY)
        .agg(
            *aliased_columns(
                staged="min(staged)", copies="count(in_fact)", amount="sum(amount)"
            )
        )
        .groupBy("marketplace", "start_date")
        .agg(
            *aliased_columns(
                staged_rows="count(staged)",
                staged_revenue=cast_money(sum_or_zero("staged.amount")),
                fact_rows="sum(copies)",
                fact_revenue=cast_money(sum_or_zero("amount")),
                surplus_rows="sum(greatest(copies - 1, 0))",
            )
        )
        .selectExpr(
            "*",
            """CASE WHEN fact_rows = 0 THEN 'not_loaded'
                    WHEN staged_rows = 0 THEN 'not_staged'
                    WHEN surplus_rows > 0 THEN 'repeated'
                    WHEN staged_rows != fact_rows OR staged_revenue != fact_revenue THEN 'differs'
                    ELSE 'equal' END AS verdict""",
        )
    )


def reconcile_logged_row_counts(
    events: DataFrame, staged_sales: DataFrame, staged_inventory: DataFrame
) -> DataFrame:
    """Compare the row count in each report's latest 'completed' event with its row count in staging."""
    sales_keys, inventory_keys = (
        df.selectExpr(
            f"'{feed.report_type}' AS report_type", "marketplace", "report_id"
        )
        for feed, df in ((SALES, staged_sales), (INVENTORY, staged_inventory))
    )
    return (
        events.filter("request_status = 'completed' AND report_id IS NOT NULL")
        .filter(f"report_type IN ('{SALES.report_type}', '{INVENTORY.report_type}')")
        .groupBy(*REQUEST_KEY)
        .agg(*aliased_columns(logged_rows="max_by(row_count, seq)"))
        .join(
            sales_keys.union(inventory_keys).groupBy(*REQUEST_KEY).count(),
            list(REQUEST_KEY),
            "left",
        )
        .selectExpr(
            "* EXCEPT (count)",
            "coalesce(count, 0) AS staged_rows",
            "logged_rows <=> staged_rows AS agrees",
        )
    )


def find_sales_restatements(staged_sales: DataFrame) -> DataFrame:
    """Return product weeks whose latest staged metrics differ from the first version, which the fact table retains."""
    metrics = {
        "units": "units_ordered",
        "amount": _AMOUNT_COLUMN,
        "sessions": "sessions",
    }
    version_struct = f"struct({comma_separated([*STAGING_ORDER, *(f'{column} AS {name}' for name, column in metrics.items())])})"
    return (
        staged_sales.filter("child_asin IS NOT NULL")
        .groupBy(*SALES_WEEK_KEY)
        .agg(
            *aliased_columns(
                versions="count(*)",
                first=f"min({version_struct})",
                last=f"max({version_struct})",
            )
        )
        .filter(
            " OR ".join(
                f"first.{name} IS DISTINCT FROM last.{name}" for name in metrics
            )
        )
        .selectExpr(
            "marketplace",
            "start_date",
            "child_asin",
            "versions",
            *(
                f"{version}.{name} AS {version}_{name}"
                for name in ("report_id", *metrics)
                for version in ("first", "last")
            ),
        )
    )
