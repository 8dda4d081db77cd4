"""Exact pairwise comparison within groups of any size, using bounded tiles that emit a spanning forest, not pairs."""

from collections.abc import Callable, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.types import StructType

from tillhouse.functions.sql import aliased_columns
from tillhouse.llm.frames import broadcast_if_small
from tillhouse.scratch import materialize


def assign_tiles(
    members: DataFrame, group: Sequence[str], block_weight: int
) -> DataFrame:
    """Expand each `(*group, node, weight, is_active)` member into one row per tile it belongs to.

    Each group's active and inactive members are hash-partitioned separately into blocks of about `block_weight`. A tile
    pairs its `first` block, which is always active, with a `second` block. Two members are therefore compared exactly
    once if either is active, and never otherwise.
    """
    block_count_sql = (
        f"int(ceil(sum(IF({{}}, least(weight, {block_weight}), 0)) / {block_weight}))"
    )
    block_counts = members.groupBy(*group).agg(
        *aliased_columns(
            active=block_count_sql.format("is_active"),
            passive=block_count_sql.format("NOT is_active"),
        )
    )
    return (
        members.join(
            broadcast_if_small(
                materialize(block_counts.filter("active > 0"), "blocks")
            ),
            list(group),
        )
        .selectExpr(
            "*",
            "IF(is_active, pmod(hash(node), active), active + pmod(hash(node), greatest(passive, 1))) AS block",
            "explode(sequence(0, IF(is_active, active + passive, active) - 1)) AS partner",
        )
        .selectExpr(
            "*", "least(block, partner) AS first", "greatest(block, partner) AS second"
        )
        .drop("weight", "is_active", "active", "passive", "partner")
    )


def map_tiles(
    dealt: DataFrame,
    group: Sequence[str],
    work: Callable[[pa.RecordBatch], pa.Table],
    columns: str | StructType,
) -> DataFrame:
    def process_tile(tile: pa.Table) -> pa.Table:
        return work(tile.combine_chunks().to_batches()[0])

    return dealt.groupBy(*group, "first", "second").applyInArrow(process_tile, columns)


def union_pairs(roots: np.ndarray, left: np.ndarray, right: np.ndarray) -> None:
    """Union each pair's sets in place, then compress paths so every entry points to the lowest index in its set."""
    while (unmerged := roots[left] != roots[right]).any():
        left = roots[left[unmerged]]
        right = roots[right[unmerged]]
        np.minimum.at(roots, np.maximum(left, right), np.minimum(left, right))
        while (roots[roots] != roots).any():
            roots[:] = roots[roots]
