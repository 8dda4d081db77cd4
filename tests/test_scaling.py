"""Tests for the physical plan properties needed to handle large and skewed inputs."""

import re
from fractions import Fraction
from random import Random
from unittest.mock import patch

import numpy as np
import pytest

from tests.support.tables import create_df, to_sorted_tuples
from tillhouse.functions.documents import parse_document
from tillhouse.operators import joins, marketplaces, similarity
from tillhouse.operators.joins import skew_join, look_up
from tillhouse.operators.merges import first_per_key
from tillhouse.queries import archive, parsing, products, sales, sales_loads


def get_executed_plan(df) -> str:
    """Execute the DataFrame and return its final physical plan."""
    df.collect()
    return (
        df._jdf.queryExecution()
        .executedPlan()
        .toString()
        .partition("== Initial Plan ==")[0]
    )


@pytest.fixture(autouse=True)
def whole_plans(settings):
    settings(
        {
            "spark.sql.maxMetadataStringLength": "10000",
            "spark.sql.debug.maxToStringFields": "1000",
        }
    )


@pytest.fixture
def skewed(spark):
    """Return a skewed DataFrame in which a third of the rows have key 0."""
    return spark.range(300_000, numPartitions=12).selectExpr(
        "id", "IF(id % 3 = 0, 0, id) AS key"
    )


def test_first_per_key_applies_partial_group_limit_before_shuffle(skewed):
    plan = get_executed_plan(first_per_key(skewed, ["key"], ["id"]).filter("id < 10"))
    assert re.search(
        r"Exchange hashpartitioning\(key.*\n.*WindowGroupLimit.*Partial", plan
    )


@pytest.fixture
def plain_shuffles(settings):
    """Disable automatic broadcast joins and adaptive query execution, including its skew handling."""
    settings(
        {
            "spark.sql.adaptive.enabled": "false",
            "spark.sql.autoBroadcastJoinThreshold": "-1",
            "spark.sql.shuffle.partitions": "32",
        }
    )


def test_skew_join_splits_hot_key_without_adaptive_execution(skewed, plain_shuffles):
    with patch.object(joins, "BROADCAST_BYTES", 1000):
        joined_df = skew_join(skewed, skewed.select("key").distinct(), ["key"], ["id"])
    partition_sizes = [
        n
        for _, n in joined_df.selectExpr("spark_partition_id() AS task")
        .groupBy("task")
        .count()
        .collect()
    ]
    assert (
        sum(partition_sizes) == 300_000
        and len(partition_sizes) == 32
        and max(partition_sizes) < 25_000
    )


def test_skew_join_broadcasts_small_side_without_shuffle(spark, skewed, plain_shuffles):
    plan = get_executed_plan(
        skew_join(skewed, spark.range(1, 9).toDF("key"), ["key"], ["id"])
    )
    assert "BroadcastHashJoin" in plan and "hashpartitioning" not in plan


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_salting_preserves_join_results(spark, how):
    left_df = create_df(
        spark,
        "key string, id int",
        [*(("hot", n % 9) for n in range(20)), *[(None, None)] * 15, ("x", 1)],
    )
    right_df = create_df(
        spark,
        "key string, value int",
        [("hot", 1), ("hot", 2), (None, 3), ("unused", 4)],
    )
    with patch.object(joins, "BROADCAST_BYTES", 0):
        assert to_sorted_tuples(
            skew_join(left_df, right_df, ["key"], ["id"], how)
        ) == to_sorted_tuples(left_df.join(right_df, "key", how))
        assert skew_join(left_df.limit(0), right_df, ["key"], ["id"], how).isEmpty()


@pytest.mark.parametrize(
    "query",
    [
        products.product_overview,
        products.refresh_catalog,
        products.refresh_listings,
        sales_loads.backfill_sales,
        sales_loads.build_sales_fact,
        sales_loads.ingest_sales,
    ],
)
def test_salting_preserves_job_results(spark, odd, query):
    with patch.object(joins, "BROADCAST_BYTES", 0), patch.object(
        marketplaces, "MAX_NAMES", 0
    ):
        salted_rows = to_sorted_tuples(query(spark, odd))
    assert salted_rows and salted_rows == to_sorted_tuples(query(spark, odd))


def test_lookup_too_large_to_broadcast_splits_hot_key(skewed, settings):
    settings(
        {
            "spark.sql.shuffle.partitions": "32",
            "spark.sql.autoBroadcastJoinThreshold": "1k",
            "spark.sql.adaptive.autoBroadcastJoinThreshold": "1k",
            "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "50k",
            "spark.sql.adaptive.advisoryPartitionSizeInBytes": "50k",
        }
    )
    joined_df = look_up(skewed, skewed.groupBy("key").count(), ["key"]).selectExpr(
        "sum(id + count)"
    )
    assert "skew=true" in get_executed_plan(joined_df)


def test_near_duplicate_titles_avoid_all_pairs_comparison(spark):
    titles_df = spark.range(1000).selectExpr(
        "id",
        "'US' AS marketplace",
        "id AS label",
        "split('soft red cotton tee with print ' || id, ' ') AS words",
    )
    with patch.object(similarity, "_best", wraps=similarity._best) as best_match_spy:
        assert (
            similarity.find_best_matches(titles_df, titles_df, Fraction(3, 5))
            .filter("label = match")
            .count()
            == 1000
        )
    assert all(
        call.args[0].select("id", "their_id").distinct().count() <= 2000
        for call in best_match_spy.call_args_list
    )


def test_candidate_pairs_per_common_word_title_do_not_grow_with_input_size(spark):
    def measure_pairs_per_title(count: int) -> float:
        rng = Random(count)
        schema = "id int, marketplace string, label int, words array<string>"
        names, titles = (
            [rng.sample(range(24), 8) for _ in range(count)] for _ in range(2)
        )
        input_dfs = (
            create_df(
                spark,
                schema,
                [(n, "US", n, [*map(str, words)]) for n, words in enumerate(side)],
            )
            for side in (names, titles)
        )
        with patch.object(
            similarity, "_best", wraps=similarity._best
        ) as best_match_spy:
            matches = to_sorted_tuples(
                similarity.find_best_matches(*input_dfs, Fraction(3, 5)),
                "label",
                "match",
            )
        overlaps = np.eye(24)[names].sum(axis=1) @ np.eye(24)[titles].sum(axis=1).T
        assert matches == [
            (n, row.argmax()) for n, row in enumerate(overlaps) if row.max() >= 6
        ]
        return best_match_spy.call_args.args[0].count() / count

    small_input_ratio = measure_pairs_per_title(1000)
    large_input_ratio = measure_pairs_per_title(4000)
    print(
        f"{small_input_ratio:.1f} pairs per title among 1,000, and {large_input_ratio:.1f} among 4,000"
    )
    assert large_input_ratio <= small_input_ratio


def test_top_products_applies_partial_group_limit_before_shuffle(spark, odd):
    assert re.search(
        r"WindowGroupLimit \[marketplace.*, 10, Partial",
        get_executed_plan(sales.top_products(spark, odd)),
    )


@pytest.mark.parametrize(
    ("query", "parser", "python_steps"),
    [
        (parsing.flatten_sales_traffic, "from_json", 1),
        (archive.reconcile_replay_with_staging, "from_json", 1),
        (parsing.normalize_inventory, "makeValid", 1),
        (parsing.resolve_parent_asin, "from_json", 0),
    ],
)
def test_payload_is_decompressed_and_parsed_once(
    spark, odd, query, parser, python_steps
):
    plan = get_executed_plan(query(spark, odd))
    parser_branches = parse_document("text", {}).count(parser) or 1
    assert (plan.count(parser), plan.count("EvalPython")) == (
        parser_branches,
        python_steps,
    )


def test_filters_are_pushed_down_to_scan(spark, odd):
    assert "EqualTo(feed,sales)" in get_executed_plan(
        parsing.flatten_sales_traffic(spark, odd)
    )
    assert "StringStartsWith(s3_key,amazon/GET_SALES" in get_executed_plan(
        archive.latest_raw_files(spark, odd)
    )
    assert "EqualTo(marketplace,US)" in get_executed_plan(
        sales_loads.select_slice(spark, odd, "US")
    )


def test_unused_columns_are_pruned(spark, odd, tmp_path):
    assert "payload" not in get_executed_plan(
        sales_loads.skip_completed_jobs(spark, odd)
    )
    assert "file_checksum" not in get_executed_plan(
        sales.weekly_sales_trend(spark, odd)
    )
    (tmp_path / "file").touch()
    assert "fetch" not in get_executed_plan(
        archive.list_raw_files(spark, odd, archive_folder=str(tmp_path))
    )
