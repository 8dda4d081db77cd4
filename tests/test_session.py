import pytest

from tillhouse.session import get_page_size_settings


@pytest.mark.parametrize(
    ("heap", "page"),
    [("512m", "1m"), ("8g", "1m"), ("9G", "2m"), ("64gb", "8m"), ("1t", "128m")],
)
def test_selects_smallest_page_size_that_can_address_heap(heap, page):
    assert get_page_size_settings(
        {"spark.master": "local[*]", "spark.driver.memory": heap}
    ) == {"spark.buffer.pageSize": page}


@pytest.mark.parametrize("master", ["yarn", "local-cluster[2,1,1024]", ""])
def test_page_size_is_not_overridden_outside_local_mode(master):
    assert (
        get_page_size_settings({"spark.master": master, "spark.driver.memory": "8g"})
        == {}
    )


def test_page_size_is_not_overridden_when_heap_size_is_unknown():
    assert get_page_size_settings({"spark.master": "local"}) == {}


def test_values_larger_than_page_size_can_be_sorted_and_grouped(spark):
    assert spark.conf.get("spark.buffer.pageSize") == "1m"
    texts_df = spark.range(6).selectExpr("repeat(string(id % 2), 3000000) AS text")
    counts_df = (
        texts_df.groupBy("text")
        .count()
        .orderBy("text")
        .selectExpr("left(text, 1)", "length(text)", "count")
    )
    assert [tuple(row) for row in counts_df.collect()] == [
        ("0", 3_000_000, 3),
        ("1", 3_000_000, 3),
    ]
