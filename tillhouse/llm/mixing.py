"""Mix data sources with temperature sampling.

A source's weight is its token share raised to an exponent and then normalised: 1 preserves the corpus distribution, and
0 weights all sources equally. Each source fills its share of the token budget over one or more epochs. Its documents
are hashed into blocks, and each epoch visits the blocks in a different order until the budget is exhausted.

Building the sampling plan shuffles only token counts. The texts are read twice: to count tokens and to apply the plan.
"""

import math
from collections.abc import Callable
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillhouse.llm.arrays import word_counts
from tillhouse.llm.frames import annotate, broadcast_if_small
from tillhouse.operators.ordered import OrderingSpec
from tillhouse.scratch import materialize, materialized_briefly

RESULT_COLUMNS = ("n_tokens", "weight", "epoch", "position")


@dataclass(frozen=True)
class MixTarget:
    # Target entropy of the weights, in bits. By default it is interpolated by `flattening` between the corpus entropy
    # (0) and the entropy of uniform weights (1).
    entropy: float | None = None
    flattening: float = 0.75
    # Maximum number of epochs over any source. Takes precedence over the entropy target.
    max_epochs: float = 4.0
    # Total token budget of the mix. Defaults to the corpus token count.
    budget: int | None = None


def _bisect_exponent(predicate: Callable[[float], bool]) -> float:
    """Binary search for the smallest exponent in [0, 1] that satisfies a monotonic predicate, or 1 if none does."""
    if predicate(0.0):
        return 0.0
    low, high = 0.0, 1.0
    for _ in range(50):
        mid = (low + high) / 2
        low, high = (low, mid) if predicate(mid) else (mid, high)
    return high


def choose_exponent(
    sizes: np.ndarray, source_counts: np.ndarray, target: MixTarget
) -> float:
    """Return the exponent that meets the target, where `source_counts[i]` sources have `sizes[i]` tokens each.

    Both the entropy and the number of epochs over the smallest source decrease as the exponent increases.
    """
    total_tokens = sizes @ source_counts
    budget = total_tokens if target.budget is None else target.budget
    if budget > target.max_epochs * total_tokens:
        raise ValueError(
            f"{budget} tokens cannot be drawn from {total_tokens} in {target.max_epochs} epochs."
        )

    def weights(exponent: float) -> np.ndarray:
        return sizes**exponent / (sizes**exponent @ source_counts)

    def entropy(exponent: float) -> float:
        return -(weights(exponent) * np.log2(weights(exponent))) @ source_counts

    target_entropy = target.entropy
    if target_entropy is None:
        target_entropy = entropy(1.0) + target.flattening * (
            math.log2(source_counts.sum()) - entropy(1.0)
        )
    return max(
        _bisect_exponent(lambda exponent: entropy(exponent) <= target_entropy + 1e-12),
        _bisect_exponent(
            lambda exponent: (budget * weights(exponent) / sizes).max()
            <= target.max_epochs
        ),
    )


def _compute_source_budgets(blocks: DataFrame, target: MixTarget) -> DataFrame:
    """Compute the `size`, `weight` and `budget` of each source with at least one token."""
    sources = (
        blocks.groupBy("source_key")
        .agg(F.sum("tokens").alias("size"))
        .filter("size > 0")
    )
    # Safe to collect: T tokens allow fewer than sqrt(2 T) distinct sizes, regardless of the number of sources.
    histogram = sources.groupBy("size").count().toArrow().sort_by("size")
    sizes = histogram["size"].to_numpy()
    counts = histogram["count"].to_numpy()
    exponent = choose_exponent(sizes, counts, target) if len(sizes) else 1.0
    weight = F.pow("size", F.lit(exponent)) / float(sizes**exponent @ counts or 1)
    budget = int(sizes @ counts) if target.budget is None else target.budget
    return sources.withColumns(
        {"weight": weight, "budget": F.round(weight * budget).cast("long")}
    )


def _schedule_blocks(blocks: DataFrame, budgets: DataFrame, seed: int) -> DataFrame:
    """Return one row per scheduled block and epoch, with its token offset (`before`) and remaining budget (`room`)."""
    epochs = budgets.filter("budget > 0").selectExpr(
        "*", "explode(sequence(0, int((budget - 1) DIV size))) AS epoch"
    )
    sort_key = F.xxhash64(F.lit(seed), "source_key", "epoch", "block")
    running_tokens = F.sum("tokens").over(
        Window.partitionBy("source_key", "epoch").orderBy(sort_key, "block")
    )
    offset = F.col("epoch") * F.col("size") + running_tokens - F.col("tokens")
    schedule = (
        blocks.join(epochs, "source_key")
        .withColumn("before", offset)
        .withColumn("room", F.expr("budget - before"))
    )
    return schedule.filter("room > 0 OR room = tokens")


def _find_cutoff_draws(doc_sizes: DataFrame, schedule: DataFrame) -> DataFrame:
    """Find the `draw` of the last document that fits the budget in each source's single partially used block."""
    partial_blocks = schedule.filter("room < tokens").select(
        "source_key", "block", "room"
    )
    block_docs = doc_sizes.join(
        broadcast_if_small(partial_blocks), ["source_key", "block"]
    )
    draws = block_docs.groupBy("source_key", "room", "draw").agg(
        F.sum("n_tokens").alias("n_tokens")
    )
    by_draw = OrderingSpec(("source_key",), ("draw",))
    running_totals = by_draw.scan(by_draw.sliced(draws), sums={"filled": "n_tokens"})
    return (
        running_totals.filter("filled <= room")
        .groupBy("source_key")
        .agg(F.max("draw").alias("last_draw"))
    )


def mix_sources(
    documents: DataFrame,
    target: MixTarget = MixTarget(),
    count_tokens: Callable[[pa.Array], np.ndarray] = word_counts,
    blocks_per_source: int = 256,
    seed: int = 0,
) -> DataFrame:
    """Resample `(doc_id, text, source)` rows to match the target mix. Each row appears zero or more times.

    Adds `n_tokens`, the source's `weight`, the `epoch` of each occurrence, and a `position` from 0 to 1. Sorting by
    `position` interleaves the sources evenly. A source never exceeds its budget, and any shortfall is smaller than its
    next document. `count_tokens` maps an array of texts to token counts and counts words by default.

    Null is treated as a separate source. Documents with no tokens are sampled along with their block, and a source with
    only such documents gets no weight. Rows with the same id, text and source are kept or dropped together. Empty input
    produces empty output, and existing columns with the same names as the four result columns are overwritten.
    """
    rows = documents.drop(*RESULT_COLUMNS).select(
        F.struct("*").alias("row"),
        "text",
        F.coalesce(F.unhex(F.md5(F.col("source").cast("string"))), F.lit(b"")).alias(
            "source_key"
        ),
        F.xxhash64(F.lit(seed), "doc_id", "text").alias("draw"),
    )
    rows = rows.withColumn("block", F.pmod("draw", F.lit(blocks_per_source)))
    rows = annotate(
        rows, lambda texts: {"n_tokens": count_tokens(texts)}, "n_tokens long"
    ).drop("text")

    with materialized_briefly(rows.drop("row"), "document-sizes") as doc_sizes:
        blocks = materialize(
            doc_sizes.groupBy("source_key", "block").agg(
                F.sum("n_tokens").alias("tokens")
            ),
            "mix-blocks",
        )
        schedule = materialize(
            _schedule_blocks(blocks, _compute_source_budgets(blocks, target), seed),
            "mix-schedule",
        )
        plan = materialize(
            schedule.join(
                _find_cutoff_draws(doc_sizes, schedule), "source_key", "left"
            ),
            "mix-plan",
        )

    sampled = rows.join(broadcast_if_small(plan), ["source_key", "block"]).filter(
        "room >= tokens OR draw <= last_draw"
    )
    block_fraction = F.pmod(F.xxhash64("draw", "epoch"), F.lit(1 << 30)) / (1 << 30)
    position = (F.col("before") + block_fraction * F.least("tokens", "room")) / F.col(
        "budget"
    )
    return sampled.withColumn("position", position).select("row.*", *RESULT_COLUMNS)
