"""Cluster embeddings with an exact range join on cosine similarity.

On the unit sphere, a cosine threshold is equivalent to a distance r. Each vector is assigned to the Voronoi cell of its
nearest pivot, its home cell. If two matching vectors are in different cells, the segment between them crosses the
hyperplane bisecting the two pivots, so by the triangle inequality both are within r of it. Vectors that close to a
boundary are replicated to the neighbouring cell, in one direction only. Each cell is then joined independently, and no
pair is compared twice.

Large cells are split into tiles of bounded size. A tile emits neighbour counts and a spanning forest rather than all
pairs. For uniformly distributed high-dimensional vectors, pivots prune little and the cost approaches a cross join.
"""

import itertools
import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tillhouse.functions.sql import aliased_columns
from tillhouse.llm import arrays
from tillhouse.llm.frames import MAX_BROADCAST_KEYS, id_from_row_key, row_key
from tillhouse.llm.tiles import assign_tiles, map_tiles, union_pairs
from tillhouse.operators.graphs import connected_components
from tillhouse.scratch import materialize, materialized_briefly

MIN_PIVOTS, MAX_PIVOTS = 8, 4096
# Vectors are compared in chunks of STEP x STEP.
STEP = 1024
# Tolerances that exceed the rounding error of the float32 prefilter and the cell boundary test, respectively.
SCREEN_SLACK, BOUNDARY_SLACK = 1e-3, 1e-6
IS_VALID_EMBEDDING = (
    "forall(embedding, x -> abs(x) < double('inf')) AND exists(embedding, x -> x != 0)"
)
CELL_KEY = ("length", "cell")


@dataclass(frozen=True)
class RangeJoinConfig:
    min_cosine: float = 0.95
    # Target number of vectors per sampled pivot.
    cell_vectors: int = 32_768
    # Approximate maximum number of vector components on each side of a tile.
    block_values: int = 1 << 22

    @property
    def radius(self) -> float:
        return math.sqrt(max(2 - 2 * self.min_cosine, 0))


def _to_scaled_matrix(embeddings: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return equal-length vectors as rows, with their squared norms. Exact power-of-two scaling prevents overflow."""
    vectors = embeddings.flatten().to_numpy().astype(float).reshape(len(embeddings), -1)
    vectors = np.ldexp(
        vectors, -np.frexp(np.abs(vectors).max(axis=1, keepdims=True))[1]
    )
    return vectors, (vectors * vectors).sum(axis=1)


def _unit_vectors(embeddings: pa.Array) -> np.ndarray:
    vectors, sq_norms = _to_scaled_matrix(embeddings)
    return vectors / np.sqrt(sq_norms)[:, None]


def _group_by_length(rows: pa.RecordBatch) -> Iterator[tuple[int, pa.RecordBatch]]:
    lengths = rows["embedding"].value_lengths().to_numpy()
    return (
        (length, rows.filter(lengths == length))
        for length in np.unique(lengths).tolist()
    )


def _sample_pivots(rows: DataFrame, config: RangeJoinConfig) -> dict[int, np.ndarray]:
    """Sample at most `MAX_PIVOTS` rows and return their distinct unit vectors, keyed by embedding length."""
    n_pivots = min(max(rows.count() // config.cell_vectors, MIN_PIVOTS), MAX_PIVOTS)
    sample = (
        rows.orderBy(F.xxhash64("identity"))
        .limit(n_pivots)
        .select("embedding")
        .toArrow()
        .combine_chunks()
    )
    by_length = itertools.chain.from_iterable(
        map(_group_by_length, sample.to_batches())
    )
    return {
        length: np.unique(_unit_vectors(batch["embedding"]), axis=0)
        for length, batch in by_length
    }


def _should_replicate(home: np.ndarray, cell: np.ndarray) -> np.ndarray:
    """Return whether `home` replicates to `cell`. Parity sets the direction, so a cell receives from half the rest."""
    return np.where((home + cell) % 2, home < cell, home > cell)


def _assign_cells(
    vectors: DataFrame, pivots: dict[int, np.ndarray], radius: float
) -> DataFrame:
    """Add each vector's `home` cell and replica cells (`visits`). Embedding lengths without a pivot get one cell."""

    def assign_chunk(rows: pa.RecordBatch, centres: np.ndarray) -> pa.RecordBatch:
        cosines = _unit_vectors(rows["embedding"]) @ centres.T
        home = cosines.argmax(axis=1)
        # The distance to two pivots' bisecting hyperplane is the cosine difference divided by the pivot distance.
        pivot_distances = np.sqrt(np.maximum(2 - 2 * centres[home] @ centres.T, 0))
        replicate = (
            cosines.max(axis=1, keepdims=True) - cosines
            <= pivot_distances * radius + BOUNDARY_SLACK
        )
        replicate &= _should_replicate(home[:, None], np.arange(len(centres)))
        replicas = arrays.make_list_array(
            np.nonzero(replicate)[1], arrays.lengths_to_offsets(replicate.sum(axis=1))
        )
        return rows.append_column("home", pa.array(home)).append_column(
            "visits", replicas
        )

    def assign_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for length, rows in itertools.chain.from_iterable(
            map(_group_by_length, batches)
        ):
            for start in range(0, len(rows), STEP):
                yield assign_chunk(
                    rows.slice(start, STEP), pivots.get(length, np.eye(1, length))
                )

    cell_schema = StructType.fromDDL("home long, visits array<long>")
    return vectors.mapInArrow(
        assign_partition, StructType([*vectors.schema, *cell_schema])
    )


def _explode_cell_members(assigned: DataFrame) -> DataFrame:
    """Emit a row for each vector's home cell, where it is compared with all members, and one per replica cell."""
    return assigned.selectExpr(
        "*", "explode(array_append(visits, home)) AS cell"
    ).selectExpr(
        "* EXCEPT (home, visits)",
        "home = cell AS is_active",
        "size(embedding) AS length",
        "length AS weight",
    )


def _join_tile(tile: pa.RecordBatch, min_cosine: float) -> pa.Table:
    """Return the matching row count (`links`) and tile-local component `root` of each vector matched in the tile."""
    left_block = tile["first"][0].as_py()
    right_block = tile["second"][0].as_py()
    blocks = tile["block"].to_numpy()
    copies = tile["copies"].to_numpy()
    vectors, sq_norms = _to_scaled_matrix(tile["embedding"])
    unit_f32 = (vectors / np.sqrt(sq_norms)[:, None]).astype(np.float32)
    links = np.zeros(len(tile), np.int64)
    roots = np.arange(len(tile))

    def split_block(block: int) -> list[np.ndarray]:
        rows = np.flatnonzero(blocks == block)
        return [rows[start : start + STEP] for start in range(0, len(rows), STEP)]

    for left, right in itertools.product(
        split_block(left_block), split_block(right_block)
    ):
        if left_block == right_block and left[0] > right[0]:
            continue
        candidates = unit_f32[left] @ unit_f32[right].T >= min_cosine - SCREEN_SLACK
        if left_block == right_block and left[0] == right[0]:
            candidates = np.triu(candidates, 1)
        if not candidates.any():
            continue
        rows, columns = candidates.any(axis=1), candidates.any(axis=0)
        left = left[rows]
        right = right[columns]
        candidates = candidates[rows][:, columns]
        cosines = (
            vectors[left]
            @ vectors[right].T
            / np.sqrt(np.outer(sq_norms[left], sq_norms[right]))
        )
        is_match = candidates & (cosines >= min_cosine)
        links[left] += is_match @ copies[right]
        links[right] += copies[left] @ is_match
        rows, columns = np.nonzero(is_match & (roots[left, None] != roots[right]))
        union_pairs(roots, left[rows], right[columns])
    return pa.table(
        {"node": tile["node"], "links": links, "root": tile["node"].take(roots)}
    ).filter(links > 0)


def find_near_vectors(
    embeddings: DataFrame, config: RangeJoinConfig = RangeJoinConfig()
) -> DataFrame:
    """Return `vec_id`, `n_links`, `component_id` and `kept` for each `(vec_id, embedding)` row.

    Two rows are linked if their cosine similarity, in double precision, is at least `config.min_cosine`. Null vectors,
    zero vectors and vectors with a null or non-finite component never match, nor do vectors of different lengths. Rows
    with a duplicate id or vector are counted separately. `component_id` is the minimum id in the connected component,
    and is null only if all of its ids are null. Other columns are ignored.
    """
    rows = embeddings.selectExpr(
        "vec_id", f"IF({IS_VALID_EMBEDDING}, embedding, NULL) AS embedding"
    )
    rows = rows.select(row_key("vec_id", "embedding").alias("identity"), "embedding")
    valid = rows.dropna(subset="embedding")
    distinct = valid.groupBy("embedding").agg(
        *aliased_columns(node="min(identity)", copies="count(*)")
    )

    node_type = distinct.schema["node"].dataType.simpleString()
    with materialized_briefly(
        _assign_cells(distinct, _sample_pivots(valid, config), config.radius),
        "placed-vectors",
    ) as assigned:
        tiled = assign_tiles(
            _explode_cell_members(assigned), CELL_KEY, config.block_values
        )
        join_fn = partial(_join_tile, min_cosine=config.min_cosine)
        matches = materialize(
            map_tiles(
                tiled,
                CELL_KEY,
                join_fn,
                f"node {node_type}, links long, root {node_type}",
            ),
            "tile-links",
        )
        duplicates = materialize(
            assigned.filter("copies > 1").select(*distinct.columns), "repeated-vectors"
        )
    edges = matches.filter("node != root").selectExpr(
        "greatest(node, root) AS high", "least(node, root) AS low"
    )
    components = connected_components(edges, MAX_BROADCAST_KEYS)
    degrees = matches.groupBy("node").agg(*aliased_columns(links="sum(links)"))
    linked_nodes = materialize(degrees.join(components, "node", "left"), "vector-links")

    rows = rows.join(duplicates, "embedding", "left")
    rows = rows.withColumn("node", F.coalesce("node", "identity")).join(
        linked_nodes, "node", "left"
    )
    vec_id = id_from_row_key(F.col("identity"))
    min_id = id_from_row_key(F.coalesce("component", "node"))
    n_links = F.expr("coalesce(links, 0) + coalesce(copies - 1, 0) AS n_links")
    return rows.select(
        vec_id.alias("vec_id"),
        n_links,
        min_id.alias("component_id"),
        vec_id.eqNullSafe(min_id).alias("kept"),
    )
