import math
from collections import Counter

import numpy as np
import pytest

from tests.llm.support import (
    collect_multiset,
    min_component_ids,
    stored,
    table,
    with_conflicting_columns,
)
from tillhouse.llm import queries, range_join
from tillhouse.llm.range_join import RangeJoinConfig, find_near_vectors

VECTOR_SCHEMA = "vec_id long, embedding array<double>"
INVALID_VECTORS = [
    None,
    [],
    [0.0, 0.0, -0.0],
    [1.0, None, 0.0],
    [1.0, math.nan, 0.0],
    [math.inf, 0.0, 0.0],
    [1.0, -math.inf, 0.0],
]


def brute_force_clusters(rows: list[tuple], min_cosine: float) -> Counter:
    ids, edges = [vec_id for vec_id, _ in rows], []
    valid_vectors = {
        n: v
        for n, (_, v) in enumerate(rows)
        if v and None not in v and all(map(math.isfinite, v)) and any(v)
    }
    for dimensions in set(map(len, valid_vectors.values())):
        indices = [
            n for n, vector in valid_vectors.items() if len(vector) == dimensions
        ]
        unit_vectors = np.array(
            [
                np.divide(valid_vectors[n], math.hypot(*valid_vectors[n]))
                for n in indices
            ]
        )
        edges += [
            (indices[a], indices[b])
            for a, b in np.argwhere(unit_vectors @ unit_vectors.T >= min_cosine)
            if a != b
        ]
    degrees = Counter(src for src, _ in edges)
    component_ids = min_component_ids(ids, edges)
    return Counter(
        (vec_id, degrees[n], component_id, vec_id == component_id)
        for n, (vec_id, component_id) in enumerate(zip(ids, component_ids))
    )


@pytest.mark.parametrize(
    ("dimensions", "join"),
    [
        (3, RangeJoinConfig(0.997, cell_vectors=30)),
        (6, RangeJoinConfig(0.95, block_values=600)),
        (16, RangeJoinConfig(0.7)),
    ],
    ids=["many cells", "many tiles", "wide radius"],
)
def test_neighbor_counts_and_clusters_match_brute_force(spark, dimensions, join):
    rng = np.random.default_rng(dimensions)
    random_vectors = rng.normal(size=(1500, dimensions)) * rng.uniform(
        0.1, 10, (1500, 1)
    )
    vectors = [
        *random_vectors.tolist(),
        *(random_vectors[0] + rng.normal(0, 0.02, (300, dimensions))).tolist(),
        *INVALID_VECTORS * 2,
    ]
    vectors += [vectors[1]] * 100 + [
        [1e200, 1e200],
        [1e-200, 1e-200],
        [2.0],
        [3.0],
        [-1.0],
    ]
    rows = list(zip(rng.permutation(len(vectors)).tolist(), vectors))
    rows += [rows[2], (None, vectors[3]), (None, [5.0, -9.0]), (rows[4][0], vectors[5])]
    clusters_df = find_near_vectors(
        with_conflicting_columns(table(spark, VECTOR_SCHEMA, rows)), join
    )
    assert collect_multiset(clusters_df) == brute_force_clusters(rows, join.min_cosine)


def test_dense_cluster_is_counted_without_materializing_pairs(spark):
    vectors = 1 + np.random.default_rng(0).normal(0, 0.01, (12_000, 8))
    clusters_df = find_near_vectors(
        table(spark, VECTOR_SCHEMA, enumerate(vectors.tolist()))
    )
    assert collect_multiset(clusters_df, "n_links", "component_id") == {
        (11_999, 0): 12_000
    }


def partition_random_vectors(spark, dimensions: int, config: RangeJoinConfig):
    vectors = np.random.default_rng(1).normal(size=(2000, dimensions)).tolist()
    vectors_df = table(
        spark, "identity long, embedding array<double>", enumerate(vectors)
    )
    return range_join._assign_cells(
        vectors_df, range_join._sample_pivots(vectors_df, config), config.radius
    )


def test_only_vectors_near_cell_boundary_are_replicated(spark):
    assert (
        partition_random_vectors(spark, 3, RangeJoinConfig(0.999))
        .selectExpr("avg(size(visits))")
        .first()[0]
        < 0.2
    )


def test_replication_between_cells_is_unidirectional(spark):
    cell_pairs_df = (
        partition_random_vectors(spark, 64, RangeJoinConfig())
        .selectExpr("home", "explode(visits)")
        .distinct()
    )
    cell_pairs = set(map(tuple, cell_pairs_df.collect()))
    assert cell_pairs and not cell_pairs & {
        (target_cell, home_cell) for home_cell, target_cell in cell_pairs
    }


def test_empty_input_returns_no_clusters(spark):
    assert find_near_vectors(table(spark, VECTOR_SCHEMA, [])).isEmpty()


def test_query_matches_brute_force_on_sample_data(spark, sample):
    rows = [(row["vec_id"], row["embedding"]) for row in stored(sample, "embeddings")]
    assert collect_multiset(
        queries.embedding_groups(spark, sample)
    ) == brute_force_clusters(rows, 0.95)
