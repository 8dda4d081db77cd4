import itertools
from fractions import Fraction
from random import Random
from unittest.mock import patch

import pytest

from tests.support.tables import create_df, to_sorted_tuples
from tillhouse.operators import graphs
from tillhouse.operators.identity import DuplicateProductIdError, assign_product_ids
from tillhouse.operators.merges import last_per_key, rows_to_insert, upsert
from tillhouse.operators.ordered import OrderingSpec
from tillhouse.operators.similarity import find_best_matches

PRODUCT_SCHEMA = "marketplace string, asin string, product_id bigint, is_new boolean"


def test_inserts_only_first_row_per_new_key(spark):
    schema = "report string, asin string, position int"
    target = create_df(spark, schema, [("r1", None, 9), ("r1", "A", 9)])
    source = create_df(
        spark,
        schema,
        [
            ("r1", None, 0),
            ("r1", "a", 1),
            ("r2", None, 3),
            ("r2", None, 2),
            ("r1", "A", 4),
        ],
    )
    assert to_sorted_tuples(
        rows_to_insert(target, source, ["report", "asin"], ["position"])
    ) == [("r1", "a", 1), ("r2", None, 2)]
    assert to_sorted_tuples(
        last_per_key(source, ["report"], ["position"]), "position"
    ) == [(3,), (4,)]


def test_upsert_overwrites_with_nulls_and_preserves_specified_columns(spark):
    target = create_df(
        spark,
        "key int, brand string, since int, sku string",
        [(1, "old", 1, "S1"), (2, "idle", 1, "S2")],
    )
    source = create_df(
        spark, "key int, brand string, since int", [(1, None, 2), (3, "new", 2)]
    )
    assert to_sorted_tuples(upsert(target, source, ["key"], keep=["since"])) == [
        (1, None, 1, "S1", False),
        (2, "idle", 1, "S2", False),
        (3, "new", 2, None, True),
    ]


def product_ids(spark, rows, partitions=1) -> dict:
    return dict(
        to_sorted_tuples(
            assign_product_ids(
                create_df(spark, PRODUCT_SCHEMA, rows).repartition(partitions)
            ),
            "asin",
            "product_id",
        )
    )


def test_new_ids_do_not_depend_on_order_or_partitioning(spark):
    rows = [("US", "old", 7, False)] + [("US", f"A{n}", None, True) for n in range(50)]
    ids = product_ids(spark, rows)
    assert ids == product_ids(spark, rows[::-1], partitions=5)
    assert ids["old"] == 7 and len(set(ids.values()) - {None}) == len(rows)


def test_new_product_gets_different_id_on_collision(spark):
    new_product = ("US", "new", None, True)
    colliding_id = product_ids(spark, [new_product])["new"]
    ids = product_ids(spark, [new_product, ("US", "old", colliding_id, False)])
    assert ids["old"] == colliding_id != ids["new"]


def test_duplicate_existing_product_ids_raise_error(spark):
    with pytest.raises(DuplicateProductIdError, match="share the id 7"):
        product_ids(spark, [("US", "A", 7, False), ("CA", "A", 7, False)])


def test_running_sums_lag_and_lead_span_slice_boundaries(spark, settings):
    settings(
        {
            "spark.sql.shuffle.partitions": "8",
            "spark.sql.adaptive.coalescePartitions.enabled": "false",
        }
    )
    rng = Random(5)
    names = ["hot"] * 50 + ["b"] * 10 + ["c"] * 10 + ["b1", "b2", "c1"]
    rows = [(rng.choice(names), n, rng.choice([None, 1, 2, -7])) for n in range(400)]
    ordering = OrderingSpec(("name",), ("n",))
    sliced_df = ordering.sliced(
        create_df(spark, "name string, n int, x int", rng.sample(rows, len(rows)))
    )
    assert sliced_df.filter("name = 'hot'").select("slice").distinct().count() > 3

    expected = []
    for name in {row[0] for row in rows}:
        positions, values = zip(*(row[1:] for row in rows if row[0] == name))
        running_sums = list(itertools.accumulate(value or 0 for value in values))
        expected += zip(
            positions,
            running_sums,
            itertools.repeat(running_sums[-1]),
            (None, *values),
            (*values[1:], None),
        )
    result = ordering.scan(
        sliced_df, sums={"so_far": "coalesce(x, 0)"}, neighbours=["x"]
    )
    assert to_sorted_tuples(
        result, "n", "so_far", "so_far_total", "previous_x", "next_x"
    ) == sorted(expected)


@pytest.fixture
def passes():
    """Spy on `materialize` to count the passes that a graph algorithm writes."""
    with patch.object(
        graphs, "materialize", wraps=graphs.materialize
    ) as materialize_spy:
        yield materialize_spy


def test_connected_components_converges_quickly_on_long_chain_and_star(spark, passes):
    chain = Random(2).sample(range(300), 300)
    edges = [("US", max(pair), min(pair)) for pair in itertools.pairwise(chain)]
    edges += [("US", 2000, n) for n in range(1000, 1200)] + [("CA", 5, 4)] * 2
    components = graphs.connected_components(
        create_df(spark, "marketplace string, high int, low int", edges)
    )
    expected = [("CA", 5, 4), *(("US", n, 0) for n in range(1, 300))]
    assert to_sorted_tuples(components) == expected + [
        ("US", n, 1000) for n in (*range(1001, 1200), 2000)
    ]
    assert passes.call_count <= 12


def test_find_roots_resolves_chains_and_flags_cycles(spark, passes):
    chain = [("US", n, n - 1) for n in range(1, 101)]
    parent_by_node = {
        500: 501,
        501: 502,
        502: 500,
        503: 500,
        600: 600,
        601: 600,
        700: None,
    }
    edges = (
        chain
        + [("US", node, parent) for node, parent in parent_by_node.items()]
        + [("CA", 1, 500)]
    )
    roots = graphs.find_roots(
        create_df(spark, "marketplace string, node int, parent int", edges)
    )
    assert to_sorted_tuples(roots) == [
        ("CA", 1, 500, 1),
        *(("US", n, 0, n) for n in range(1, 101)),
        *(("US", n, None, None) for n in range(500, 504)),
        ("US", 600, 600, 0),
        ("US", 601, 600, 1),
        ("US", 700, 700, 0),
    ]
    assert passes.call_count <= 10


@pytest.mark.parametrize(
    "threshold", [Fraction(3, 5), Fraction(1, 3), Fraction(1)], ids=str
)
def test_best_matches_equal_all_pairs_comparison(spark, threshold):
    rng = Random(7)
    vocabulary = [f"w{n}" for n in range(120)]

    def sample_words(count: int) -> set:
        return set(rng.choices(vocabulary, [1 / n for n in range(1, 121)], k=count))

    titles = [
        sample_words(rng.choice([0, 1, 2, 3, 5, 9, 30, 45, 90])) for _ in range(400)
    ]
    names = [
        {word for word in title if rng.random() < 0.8} | sample_words(rng.randrange(3))
        for title in titles
    ]
    schema = "id int, marketplace string, label int, words array<string>"
    queries, candidates = (
        create_df(
            spark,
            schema,
            [
                (n, "US" if n % 5 else "CA", n, sorted(words))
                for n, words in enumerate(word_sets)
            ],
        )
        for word_sets in (names, titles)
    )
    expected = []
    for n, name in enumerate(names):
        candidate_ids = [m for m in range(len(titles)) if bool(m % 5) == bool(n % 5)]
        neg_similarity, match = min(
            (-Fraction(len(name & titles[m]), len(name | titles[m]) or 1), m)
            for m in candidate_ids
        )
        expected += (
            [(n, match, float(-neg_similarity))] if -neg_similarity >= threshold else []
        )
    assert len(expected) > 40
    assert (
        to_sorted_tuples(
            find_best_matches(queries, candidates, threshold),
            "label",
            "match",
            "similarity",
        )
        == expected
    )
