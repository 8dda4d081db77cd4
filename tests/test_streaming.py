import os
from collections import Counter
from datetime import timedelta
from random import Random

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from tests.support.odd_tables import NOW
from tests.support.tables import (
    read_archive_files,
    to_arrow_table,
    assert_same_rows,
    read_tables,
    to_sorted_tuples,
)
from tillhouse import schemas
from tillhouse.operators.job_log import LOG_COLUMNS
from tillhouse.plans.job_log import read_log
from tillhouse.plans.setup import adopt_tables
from tillhouse.sources.inputs import Inputs
from tillhouse.sources.warehouse import Table, Warehouse
from tillhouse.streaming import loads, monitors, totals

# Maps each streaming job to its source table, followed by its output tables.
JOBS = {
    loads.stream_sales: (schemas.REPORT_FILES, schemas.STG_SALES, schemas.QUARANTINE),
    loads.stream_inventory: (
        schemas.REPORT_FILES,
        schemas.FCT_INVENTORY,
        schemas.QUARANTINE,
    ),
    loads.stream_catalog: (
        schemas.CATALOG_RESPONSES,
        schemas.DIM_PRODUCT,
        schemas.QUARANTINE,
    ),
    totals.stream_current_stock: (schemas.STG_INVENTORY, totals.CURRENT_STOCK),
    totals.stream_weekly_totals: (schemas.STG_SALES, totals.WEEKLY_TOTALS),
    monitors.stream_job_log: (schemas.JOB_EVENTS, schemas.JOB_LOG),
    monitors.stream_failure_rates: (schemas.JOB_EVENTS, monitors.FAILURE_RATES),
    monitors.stream_overdue_requests: (schemas.JOB_EVENTS, monitors.OPEN_REQUESTS),
}


def read_table_contents(warehouse, spec):
    return read_log(warehouse) if spec == schemas.JOB_LOG else warehouse[spec].read()


@pytest.fixture
def deliver(spark, tmp_path):
    """Return a function that adds a Parquet file to a streaming source and returns the stream.

    Each file's modification time is 30 days earlier than the previous file's.
    """

    def add_file(spec, rows):
        folder = tmp_path / "landing" / f"{spec.name}.parquet"
        folder.mkdir(parents=True, exist_ok=True)
        file_index = len(list(folder.iterdir()))
        pq.write_table(to_arrow_table(spec, rows), folder / f"{file_index}.parquet")
        os.utime(
            folder / f"{file_index}.parquet",
            (0, (NOW - timedelta(30 * file_index)).timestamp()),
        )
        return Inputs(spark, str(folder.parent)).stream(spec, files_per_batch=1)

    return add_file


@pytest.mark.parametrize("job", JOBS, ids=lambda job: job.__name__)
def test_result_is_independent_of_order_batching_and_restarts(
    spark, job, inputs, odd, deliver, tmp_path, monkeypatch
):
    source_spec, *output_specs = JOBS[job]
    baseline, incremental = (
        adopt_tables(Warehouse(spark, f"{tmp_path}/{n}"), inputs, schemas.DIM_PRODUCT)
        for n in range(2)
    )
    job(baseline, inputs.stream(source_spec)).awaitTermination()

    rows = list(getattr(read_tables(odd), source_spec.name))
    Random(4).shuffle(rows)
    job(incremental, deliver(source_spec, rows[::3])).awaitTermination()
    deliver(source_spec, rows[1::3])
    stream_df = deliver(source_spec, rows[2::3])

    original_commit = Table._commit
    commit_counts = Counter()

    def crash_after_first_commit(table, version):
        original_commit(table, version)
        commit_counts[table.spec.name] += 1
        if table.spec == output_specs[0] and commit_counts[table.spec.name] == 1:
            raise OSError("crashed before the batch was marked as done")

    monkeypatch.setattr(Table, "_commit", crash_after_first_commit)
    with pytest.raises(StreamingQueryException, match="crashed"):
        job(incremental, stream_df).awaitTermination()
    resumed_query = job(incremental, stream_df)
    resumed_query.awaitTermination()

    assert [progress.batchId for progress in resumed_query.recentProgress] == [1, 2]
    ignored_columns = ["loaded_at"] if source_spec == schemas.REPORT_FILES else []
    for spec in output_specs:
        assert not baseline[spec].read().isEmpty()
        assert_same_rows(
            read_table_contents(incremental, spec),
            read_table_contents(baseline, spec),
            ignore=ignored_columns,
        )
    assert read_archive_files(incremental) == read_archive_files(baseline)
    assert bool(read_archive_files(baseline)) == (schemas.QUARANTINE in output_specs)


@pytest.mark.parametrize(
    ("job", "kept", "news"),
    [
        (
            loads.stream_catalog,
            (schemas.STG_CATALOG, schemas.DIM_PRODUCT),
            {"asin": "new", "payload": "{}"},
        ),
        (totals.stream_current_stock, (totals.CURRENT_STOCK,), {"sku": "new"}),
    ],
    ids=["catalog", "stock"],
)
def test_single_row_batch_writes_one_row(
    spark, job, kept, news, warehouse, odd, deliver
):
    source_spec = JOBS[job][0]
    rows = getattr(read_tables(odd), source_spec.name)
    job(warehouse, deliver(source_spec, rows)).awaitTermination()
    files_before = {
        file for spec in kept for file in warehouse[spec].read().inputFiles()
    }
    job(warehouse, deliver(source_spec, [rows[0] | news])).awaitTermination()
    for spec in kept:
        assert (
            spark.read.parquet(
                *set(warehouse[spec].read().inputFiles()) - files_before
            ).count()
            == 1
        )


def test_job_log_is_compacted_after_batch_threshold(
    empty_warehouse, warehouse, odd, deliver
):
    events = read_tables(odd).job_events
    *_, stream_df = (deliver(schemas.JOB_EVENTS, events[n::3]) for n in range(3))
    monitors.stream_job_log(
        empty_warehouse, stream_df, compact_after=2
    ).awaitTermination()
    assert_same_rows(
        empty_warehouse[schemas.JOB_LOG].read().selectExpr(*LOG_COLUMNS),
        read_log(warehouse),
    )


def test_overdue_alert_fires_on_event_time_and_clears_on_late_response(
    empty_warehouse, deliver
):
    def get_alerts_after_event(report_id, status, minutes):
        event = {
            "report_type": "T",
            "marketplace": "US",
            "report_id": report_id,
            "request_status": status,
        }
        stream_df = deliver(
            schemas.JOB_EVENTS, [event | {"event_ts": NOW + timedelta(minutes=minutes)}]
        )
        monitors.stream_overdue_requests(empty_warehouse, stream_df).awaitTermination()
        return to_sorted_tuples(monitors.overdue_requests(empty_warehouse), "report_id")

    assert get_alerts_after_event("R1", "requested", 0) == []
    assert get_alerts_after_event(None, "failed", 15) == []
    assert get_alerts_after_event(None, "failed", 15.001) == [("R1",)]
    assert get_alerts_after_event("R1", "downloaded", 15) == []
