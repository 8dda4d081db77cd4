"""Running sums, lag and lead over groups of any size.

A regular window processes each group in a single task. Here, rows are first range-partitioned by the sort order into
slices of roughly equal size. Windows run within each slice, and values that cross slice boundaries are computed from
summary rows. Each slice has at most two summary rows, so the broadcast size is bounded by the number of shuffle
partitions rather than the data volume.
"""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillhouse.functions.sql import comma_separated, aliased_columns
from tillhouse.scratch import materialize


@dataclass(frozen=True)
class OrderingSpec:
    """A window spec that groups by the non-null `key` columns and sorts by the ascending SQL expressions in `order`."""

    key: tuple[str, ...]
    order: tuple[str, ...]

    def sliced(self, df: DataFrame) -> DataFrame:
        """Range-partition the rows and add the `slice` column for `scan`. Filtering afterwards needs no reslicing.

        Range boundaries are sampled, so the result is materialized to give all consumers the same slices.
        """
        partitioned = df.repartitionByRange(*self.key, *map(F.expr, self.order))
        return materialize(
            partitioned.selectExpr("*", "spark_partition_id() AS slice"), "slices"
        )

    def scan(
        self,
        sliced_df: DataFrame,
        sums: Mapping[str, str] | None = None,
        neighbours: Sequence[str] = (),
    ) -> DataFrame:
        """Add running sums and lag/lead values.

        Each `name: value` in `sums` adds `name`, the running sum including the current row, and `name_total`, the
        group total. Each column in `neighbours` adds `previous_<column>` and `next_<column>`.
        """
        partition_by = f"PARTITION BY {comma_separated(self.key)}"
        sort_key = f"struct({comma_separated(self.order)})"
        across_slices = f"OVER ({partition_by} ORDER BY slice)"
        in_slice = f"{partition_by}, slice ORDER BY {comma_separated(self.order)}"
        summary_exprs, outputs = {}, {}
        for name, value in (sums or {}).items():
            summary_exprs[f"_before_{name}"] = (
                f"sum(sum({value})) {across_slices} - sum({value})"
            )
            summary_exprs[f"_total_{name}"] = f"sum(sum({value})) OVER ({partition_by})"
            outputs[name] = (
                f"coalesce(_before_{name}, 0) + sum({value}) OVER ({in_slice} ROWS UNBOUNDED PRECEDING)"
            )
            outputs[f"{name}_total"] = (
                f"coalesce(_total_{name}, sum({value}) OVER ({partition_by}, slice))"
            )
        for column in neighbours:
            summary_exprs[f"_before_{column}"] = (
                f"lag(max_by({column}, {sort_key})) {across_slices}"
            )
            summary_exprs[f"_after_{column}"] = (
                f"lead(min_by({column}, {sort_key})) {across_slices}"
            )
            outputs[f"previous_{column}"] = (
                f"lag({column}, 1, _before_{column}) OVER ({in_slice})"
            )
            outputs[f"next_{column}"] = (
                f"lead({column}, 1, _after_{column}) OVER ({in_slice})"
            )
        summaries = (
            self._at_cuts(sliced_df)
            .groupBy(*self.key, "slice")
            .agg(*aliased_columns(**summary_exprs))
        )
        joined = sliced_df.join(F.broadcast(summaries), [*self.key, "slice"], "left")
        return joined.select("*", *aliased_columns(**outputs)).drop(*summary_exprs)

    def _at_cuts(self, sliced_df: DataFrame) -> DataFrame:
        """Return the rows of each slice's first and last group, the only groups that can span slice boundaries."""
        group_key = f"struct({comma_separated(self.key)})"
        bounds = sliced_df.groupBy("slice").agg(
            *aliased_columns(ends=f"array(min({group_key}), max({group_key}))")
        )
        return sliced_df.join(
            F.broadcast(bounds.selectExpr("slice", "inline(ends)")),
            [*self.key, "slice"],
            "left_semi",
        )


def top_ranked(
    df: DataFrame, order_by: tuple[str, ...], limit: int, rank_column: str
) -> DataFrame:
    """Return the first `limit` rows by the ascending SQL expressions in `order_by`, ranked from 1 in `rank_column`."""
    top_rows = df.orderBy(*map(F.expr, order_by)).limit(limit)
    sorted_records = f"sort_array(collect_list(struct({comma_separated(order_by)}, struct(*) AS record)))"
    return top_rows.selectExpr(f"posexplode({sorted_records})").selectExpr(
        f"pos + 1 AS {rank_column}", "col.record.*"
    )
