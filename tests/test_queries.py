"""Compare every exact query with its SQL or brute-force reference on realistic, edge-case and empty tables."""

import inspect
from concurrent.futures import ThreadPoolExecutor

import pytest

from tests.support import brute_force
from tests.support.layouts import RESULT_COLUMNS
from tests.support.tables import assert_same_rows, read_tables, to_dicts, run_sql
from tillhouse.queries import all_queries

QUERIES = all_queries()
SQL_STATEMENTS = {
    name: getattr(inspect.getmodule(query), f"{name.upper()}_SQL", None)
    for name, query in QUERIES.items()
}
# These are tested for accuracy in test_models.py, or build on such a query and are tested in test_purchasing.py.
APPROXIMATE_QUERIES = {
    "approx_active_asins",
    "approx_conversion_quantiles",
    "forecast_weekly_units",
    "predict_product_type",
    "product_segments",
    "purchase_orders",
    "restock_plan",
    "stockout_risk",
}
ID_ASSIGNING_QUERIES = {
    "assign_surrogate_keys",
    "build_dim_product",
    "refresh_catalog",
    "replay_product_identity",
    "stream_product_dimension",
}


@pytest.fixture(scope="module")
def results(request, spark):
    """Run all selected queries concurrently and yield their futures, as one small query would leave most cores idle."""

    def run_query(name: str, folder: str):
        return QUERIES[name](spark, folder).toArrow()

    cases = [
        item.callspec.params
        for item in request.session.items
        if item.module is request.module
    ]
    pool = ThreadPoolExecutor(5)
    yield {
        (p["name"], p["tables"]): pool.submit(
            run_query, p["name"], request.getfixturevalue(p["tables"])
        )
        for p in cases
    }
    pool.shutdown(cancel_futures=True)


def mask_new_ids(rows: list[dict], expected: list[dict]) -> list[dict]:
    """Assert that new product IDs are unique and replace them with a placeholder, since any unused ID is valid."""
    known_ids = {None, *(row["product_id"] for row in expected)}
    new_ids = [row["product_id"] for row in rows if row["product_id"] not in known_ids]
    assert len(new_ids) == len(set(new_ids))
    return [
        (
            row
            if row["product_id"] in known_ids
            else row | {"product_id": brute_force.NEW_ID}
        )
        for row in rows
    ]


def assert_matches_reference(name: str, folder: str, result) -> None:
    rows = to_dicts(result)
    if SQL_STATEMENTS[name]:
        expected = run_sql(folder, SQL_STATEMENTS[name])
        assert not expected or result.column_names == list(expected[0])
    else:
        expected = list(getattr(brute_force, name)(read_tables(folder)))
    expected_columns = None if SQL_STATEMENTS[name] else RESULT_COLUMNS[name].split()
    assert_same_rows(
        mask_new_ids(rows, expected) if name in ID_ASSIGNING_QUERIES else rows,
        expected,
        layout=expected_columns,
    )


@pytest.mark.parametrize("tables", ["odd", "sample", "empty"])
@pytest.mark.parametrize(
    "name", [name for name in QUERIES if name not in APPROXIMATE_QUERIES]
)
def test_query_matches_sql_or_brute_force_reference(request, results, name, tables):
    assert_matches_reference(
        name, request.getfixturevalue(tables), results[name, tables].result()
    )


@pytest.mark.parametrize("tables", ["empty"])
@pytest.mark.parametrize("name", sorted(APPROXIMATE_QUERIES))
def test_approximate_queries_handle_empty_input(results, name, tables):
    grand_total = [{"sales_month": None, "marketplace": None, "active_asins": 0}]
    assert to_dicts(results[name, tables].result()) == (
        grand_total if name == "approx_active_asins" else []
    )
