"""Test that query results are unchanged when shuffle files are repeatedly lost during a run."""

import pytest

from tests.support.losses import assert_fault_tolerant
from tillhouse.queries import products, sales_loads


@pytest.mark.parametrize(
    "query",
    [
        sales_loads.backfill_sales,
        sales_loads.build_sales_fact,
        products.refresh_catalog,
    ],
)
def test_shuffle_file_loss_does_not_change_results(spark, odd, query):
    assert_fault_tolerant(spark, query, odd)
