"""Helpers for starting streaming queries and merging their micro-batches into warehouse tables."""

from collections.abc import Callable, Collection, Iterable
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tillhouse.functions.sql import comma_separated
from tillhouse.operators.merges import first_per_key, rows_to_insert
from tillhouse.scratch import temporary_scratch
from tillhouse.sources.warehouse import Table


def start(
    stream_df: DataFrame,
    table: Table,
    process_batch: Callable[[DataFrame], object],
    interval: str | None,
    output_mode: str = "append",
) -> StreamingQuery:
    """Start a streaming query that calls `process_batch` on each micro-batch.

    The query triggers every `interval`, such as '5 minutes'; without one, it processes the available data and stops.
    The checkpoint is stored under the table path, so restarting the job resumes it. Scratch files are removed after
    each batch.
    """

    def process_batch_with_cleanup(batch_df: DataFrame, _batch_id: int) -> None:
        with temporary_scratch(stream_df.sparkSession):
            process_batch(batch_df)

    trigger_options = (
        {"processingTime": interval} if interval else {"availableNow": True}
    )
    return (
        stream_df.writeStream.foreachBatch(process_batch_with_cleanup)
        .outputMode(output_mode)
        .option("checkpointLocation", f"{table.path}/_stream")
        .trigger(**trigger_options)
        .start()
    )


def upsert_streaming_aggregate(
    aggregate_df: DataFrame, table: Table, interval: str | None
) -> StreamingQuery:
    """Upsert a streaming aggregate into the table. Each micro-batch writes only the groups that changed."""
    return start(aggregate_df, table, table.upsert, interval, "update")


def upsert_first_by_key(
    table: Table, source_df: DataFrame, order_by: Iterable[str], dates: Collection[date]
) -> None:
    """Merge `source_df` into the table, keeping the first row per key by `order_by` regardless of arrival order.

    `dates` are the partitions that may contain these keys. They are rewritten only if an incoming row sorts before the
    stored row for its key; usually the batch is just appended.
    """
    key_cols = table.spec.key
    target_df = table.read(dates)
    sort_key = f"struct({comma_separated(order_by)})"
    target_keys_df = target_df.selectExpr(
        *(f"{name} AS held_{name}" for name in key_cols), f"{sort_key} AS held_place"
    )
    precedes_target = " AND ".join(
        [*(f"{name} <=> held_{name}" for name in key_cols), f"{sort_key} < held_place"]
    )
    if source_df.join(
        target_keys_df.hint("merge"), F.expr(precedes_target), "left_semi"
    ).isEmpty():
        table.append(
            rows_to_insert(target_df, source_df, key_cols, order_by),
            one_date=len(dates) == 1,
        )
    else:
        table.replace(
            first_per_key(
                target_df.unionByName(source_df, allowMissingColumns=True),
                key_cols,
                order_by,
            ),
            dates,
        )
