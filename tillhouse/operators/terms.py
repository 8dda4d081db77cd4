"""Point-in-time lookups of supplier terms.

A SKU's terms on a given day come from its latest quote, ordered by `valid_from` and `id`, that is valid by that day.
The whole quote applies, including nulls. Each SKU's quotes are collected into one array, bounded at one entry per
day, so an as-of join becomes a plain lookup and never fans out rows.
"""

from datetime import date

from pyspark.sql import DataFrame

from tillhouse.functions.sql import comma_separated, literal, aliased_columns
from tillhouse.operators.merges import last_per_key
from tillhouse.schemas import SKU_KEY

TERM_COLUMNS = ("supplier_name", "lead_days", "min_order_quantity", "unit_cost")


def quote_histories(supply_terms: DataFrame, *term_columns: str) -> DataFrame:
    """Return one row per SKU with a `quotes` array: the given columns of each day's latest quote, newest first."""
    daily_quotes = last_per_key(supply_terms, [*SKU_KEY, "valid_from"], ["id"])
    sorted_quotes_sql = f"sort_array(collect_list(struct(valid_from, {comma_separated(term_columns)})), false)"
    return daily_quotes.groupBy(*SKU_KEY).agg(
        *aliased_columns(quotes=sorted_quotes_sql)
    )


def quote_as_of(date_sql: str) -> str:
    """Return a SQL expression for the element of `quotes` in effect on a date, or null if there is none."""
    return f"get(filter(quotes, quote -> quote.valid_from <= {date_sql}), 0)"


def terms_as_of(supply_terms: DataFrame, as_of_date: date) -> DataFrame:
    """Return one row per SKU that has terms in effect on `as_of_date`."""
    valid_quotes = supply_terms.filter(f"valid_from <= {literal(as_of_date)}")
    return last_per_key(valid_quotes, SKU_KEY, ["valid_from", "id"]).select(
        *SKU_KEY, *TERM_COLUMNS
    )
