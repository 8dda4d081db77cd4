"""Tests that recurring jobs process new data incrementally and match the results of a full refresh."""

import json
import threading
from datetime import date, timedelta
from pathlib import Path
from unittest.mock import PropertyMock, patch

import pytest
from pyspark.sql import Observation

from tests.support.loads import (
    TRUNCATED_GZIP,
    VALID_PAYLOAD,
    SimulatedCrash,
    landed,
    table_calls,
)
from tests.support.odd_tables import LAST_WEEK, NOW
from tests.support.tables import assert_same_rows, create_df, to_sorted_tuples
from tillhouse import scratch
from tillhouse.feeds import INVENTORY, SALES
from tillhouse.operators.identity import latest_parents
from tillhouse.plans import (
    catalog,
    inventory,
    job_log,
    listings,
    loading,
    sales,
    sales_fact,
    weekly,
)
from tillhouse.plans.overlap import Milestone, run_concurrently
from tillhouse.plans.setup import create_tables
from tillhouse.plans.sold_products import sold_products
from tillhouse.schemas import (
    CATALOG_RESPONSES,
    DIM_PRODUCT,
    FCT_SALES,
    IDENTITY_MAP,
    JOB_EVENTS,
    JOB_LOG,
    MARKETPLACES,
    REPORT_FILES,
    STG_CATALOG,
    STG_LISTINGS,
    STG_SALES,
)
from tillhouse.sources.inputs import get_landed_reports

WEEKS = [LAST_WEEK - timedelta(weeks=n) for n in range(4)]


def test_incremental_catalog_refresh_reads_only_newly_staged_weeks(
    spark, warehouse, inputs
):
    def refresh_and_get_weeks_read() -> list:
        with table_calls("read") as reads:
            catalog.refresh_catalog(warehouse, inputs[CATALOG_RESPONSES], ["US"], NOW)
        return reads.get(STG_SALES.name, [])

    assert refresh_and_get_weeks_read() == [(None,)]
    week = LAST_WEEK + timedelta(weeks=1)
    report = json.dumps(
        {
            "salesAndTrafficByAsin": [
                {"childAsin": asin, "parentAsin": "NEW"} for asin in ("A1", "fresh")
            ]
        }
    )
    sales.stage_sales(
        warehouse,
        get_landed_reports(
            landed(spark, ("US", "later", report.encode()), day=week), SALES
        ),
        NOW,
    )
    assert (
        refresh_and_get_weeks_read() == [([week],)]
        and refresh_and_get_weeks_read() == []
    )
    assert to_sorted_tuples(
        warehouse[IDENTITY_MAP].read().filter("parent_asin = 'NEW'"), "child_asin"
    ) == [("A1",), ("fresh",)]
    assert_same_rows(
        sold_products(warehouse), latest_parents(warehouse[STG_SALES].read())
    )


def test_sold_products_reflect_late_overwritten_and_dropped_weeks(
    spark, empty_warehouse
):
    staging_table = empty_warehouse[STG_SALES].create()

    def write_and_get_parents(
        replaced_weeks: list[date], *records: tuple[int, str, str | None]
    ) -> tuple[dict, bool]:
        """Write `(age in weeks, ASIN, parent)` rows; return each ASIN's parent and whether a full scan was needed."""
        rows = [
            {
                "marketplace": "US",
                "start_date": WEEKS[age],
                "child_asin": asin,
                "parent_asin": parent,
            }
            for age, asin, parent in records
        ]
        staging_table.replace(create_df(spark, STG_SALES, rows), replaced_weeks)
        with table_calls("read") as reads:
            parents = dict(
                to_sorted_tuples(
                    sold_products(empty_warehouse), "child_asin", "parent_asin"
                )
            )
        return parents, (None,) in reads[STG_SALES.name]

    assert write_and_get_parents(
        [], (2, "A", "old"), (1, "A", None), (1, "B", "q")
    ) == ({"A": None, "B": "q"}, True)
    assert write_and_get_parents(
        [], (3, "A", "older"), (3, "C", "c"), (1, "B", "p")
    ) == ({"A": None, "B": "p", "C": "c"}, False)
    assert write_and_get_parents(WEEKS[1:2], (1, "A", "x"), (1, "B", "z")) == (
        {"A": "x", "B": "z", "C": "c"},
        False,
    )
    assert write_and_get_parents(WEEKS[1:2]) == ({"A": "old", "C": "c"}, True)


class Listings:
    """Test harness that seeds a warehouse with 50 listed, sold products and loads `{sku: asin}` reports one by one."""

    def __init__(self, warehouse):
        self.warehouse = create_tables(warehouse)
        self.reports = []
        self.add_products(range(50))
        self.refresh({f"S{n:02}": f"A{n}" for n in range(51)})

    def add_products(self, product_ids) -> None:
        rows = [
            {
                "product_id": n,
                "marketplace": "US",
                "asin": f"A{n}",
                "child_asin": f"A{n}",
            }
            for n in product_ids
        ]
        for spec in (DIM_PRODUCT, IDENTITY_MAP):
            self.warehouse[spec].replace(
                self.warehouse[spec]
                .read()
                .union(create_df(self.warehouse.spark, spec, rows))
            )

    def refresh(self, asin_by_sku: dict[str, str] | None = None) -> dict[str, list]:
        """Refresh listings and return the SKUs written to the staging, dimension and identity map tables."""
        if asin_by_sku:
            lines = ["seller-sku\tasin1", *map("\t".join, asin_by_sku.items())]
            self.reports.append(
                ("US", f"R{len(self.reports)}", "\n".join(lines).encode())
            )
        files_df = landed(self.warehouse.spark, *self.reports, feed="listings")
        with table_calls("_write") as self.writes:
            listings.refresh_listings(
                self.warehouse, files_df, ["US"], NOW + timedelta(len(self.reports))
            )
        written_tables = (
            spec.name
            for spec in (STG_LISTINGS, DIM_PRODUCT, IDENTITY_MAP)
            if spec.name in self.writes
        )
        return {
            name: [
                sku
                for df, *_ in self.writes[name]
                for (sku,) in to_sorted_tuples(df, "sku")
            ]
            for name in written_tables
        }


def test_listings_refresh_writes_only_reported_skus_and_propagates_only_changes(
    empty_warehouse,
):
    harness = Listings(empty_warehouse)
    assert harness.refresh() == {}
    assert harness.refresh({"S03": "A3", "T04": "A4"}) == {
        "stg_listings": ["S03", "T04"]
    }
    leaf_nodes = (
        harness.writes["stg_listings"][0][0]
        ._jdf.queryExecution()
        .sparkPlan()
        .collectLeaves()
    )
    scan_schemas = [
        leaf_nodes.apply(n).schema().simpleString() for n in range(leaf_nodes.size())
    ]
    assert [
        schema
        for schema in scan_schemas
        if "loaded_at" in schema and "raw_response" not in schema
    ]
    assert not [
        schema
        for schema in scan_schemas
        if "raw_response" in schema and "row_pos" not in schema
    ]

    # Remapping S04 makes A4 fall back to its other SKU (T04), even though neither A4 nor T04 is in the report.
    with patch.object(
        listings, "with_listed_skus", wraps=listings.with_listed_skus
    ) as sku_lookup_spy:
        written_skus = harness.refresh({"S04": "A1"})
    assert written_skus == {
        "stg_listings": ["S04"],
        "dim_product": ["T04"],
        "identity_map": ["T04"],
    }
    assert to_sorted_tuples(sku_lookup_spy.call_args.args[0], "asin") == [
        ("A1",),
        ("A4",),
    ]
    remapped_df = empty_warehouse[STG_LISTINGS].read().filter("sku = 'S04'")
    assert to_sorted_tuples(remapped_df, "asin", "datediff(updated_at, loaded_at)") == [
        ("A1", 2)
    ]


def test_skus_are_backfilled_after_crash_and_after_write_by_another_job(
    empty_warehouse,
):
    harness = Listings(empty_warehouse)
    with patch.object(
        listings, "backfill_identity_sku", side_effect=SimulatedCrash
    ), pytest.raises(SimulatedCrash):
        harness.refresh({"R07": "A7"})
    assert harness.refresh() == {"stg_listings": ["R07"], "identity_map": ["R07"]}
    harness.add_products([50])
    assert harness.refresh() == {"dim_product": ["S50"], "identity_map": ["S50"]}


def test_logging_loads_and_merging_events_do_not_read_job_log(
    spark, empty_warehouse, inputs
):
    events_df = inputs[JOB_EVENTS]
    job_log.merge_events(empty_warehouse, events_df)
    single_event_df = events_df.dropna(subset=["report_id", "document_id"]).limit(1)
    files_df = get_landed_reports(
        landed(spark, ("US", "new", VALID_PAYLOAD), feed="inventory"), INVENTORY
    )
    with table_calls("read") as reads:
        job_log.log_downloaded(empty_warehouse, INVENTORY, files_df, NOW)
    assert list(reads) == ["job_log_mark"]
    with table_calls("_write") as writes:
        job_log.merge_events(empty_warehouse, single_event_df.union(single_event_df))
    ((written_df, *_),) = writes["job_log"]
    assert written_df.count() == 1 and written_df.inputFiles() == events_df.inputFiles()


def test_job_log_watermark_is_reread_only_after_it_advances(
    spark, empty_warehouse, inputs
):
    files_df = get_landed_reports(
        landed(spark, ("US", "new", VALID_PAYLOAD), feed="inventory"), INVENTORY
    )

    def log_load() -> tuple[list[str], int]:
        """Log a load and return the tables read and the `seq` of the load's latest event."""
        with table_calls("read") as reads:
            job_log.log_downloaded(empty_warehouse, INVENTORY, files_df, NOW)
        load_log_df = empty_warehouse[JOB_LOG].read().filter("report_id = 'new'")
        return list(reads), load_log_df.selectExpr("max(seq)").first()[0]

    assert log_load()[1] == -(2**63)
    for seq in (7, 2**63 - 1):
        event_df = (
            inputs[JOB_EVENTS].limit(1).selectExpr("* EXCEPT (seq)", f"{seq}L AS seq")
        )
        job_log.merge_events(empty_warehouse, event_df)
        assert log_load() == (["job_log_mark"], seq) and log_load() == ([], seq)


def test_weekly_refresh_stays_within_spark_job_budget(spark, warehouse, inputs):
    sc = spark.sparkContext
    input_dfs = (inputs[REPORT_FILES], inputs[CATALOG_RESPONSES], inputs[MARKETPLACES])
    sc.setLocalProperty("spark.jobGroup.id", "weekly")
    try:
        assert not weekly.weekly_refresh(warehouse, *input_dfs, NOW).errors
    finally:
        sc.setLocalProperty("spark.jobGroup.id", None)
    assert 50 < len(sc.statusTracker().getJobIdsForGroup("weekly")) <= 108


def test_milestone_unblocks_waiters_or_propagates_error():
    with Milestone() as reached_on_exit:
        pass
    with pytest.raises(SimulatedCrash), Milestone() as reached_before_crash:
        reached_before_crash.reach()
        raise SimulatedCrash
    with pytest.raises(SimulatedCrash), Milestone() as never_reached:
        raise SimulatedCrash
    reached_on_exit.wait()
    reached_before_crash.wait()
    with pytest.raises(SimulatedCrash):
        never_reached.wait()


def test_weekly_steps_start_once_their_input_tables_are_final(
    warehouse, inputs, monkeypatch
):
    def block_step(module, step_name: str, until: str) -> None:
        """Block the end of one step until the next one starts, which times out unless the two run concurrently."""
        next_started = threading.Event()
        blocked_step = getattr(module, step_name)
        next_step = getattr(weekly, until)

        def wait_then_run(*args):
            assert next_started.wait(60), f"{until} waited for {step_name}"
            return blocked_step(*args)

        monkeypatch.setattr(module, step_name, wait_then_run)
        monkeypatch.setattr(
            weekly,
            until,
            lambda *args, **kwargs: next_started.set() or next_step(*args, **kwargs),
        )

    block_step(loading, "log_outcomes", until="refresh_catalog")
    block_step(catalog, "build_identity_map", until="build_sales_fact")
    run = weekly.weekly_refresh(
        warehouse,
        inputs[REPORT_FILES],
        inputs[CATALOG_RESPONSES],
        inputs[MARKETPLACES],
        NOW,
    )
    assert not run.errors and not run.fact_update.counts.isEmpty()

    # The fact table was built from the final staging and dimension tables, so rebuilding it writes nothing.
    with table_calls("_write") as writes:
        rebuild = sales_fact.build_sales_fact(warehouse, NOW)
    assert not writes and rebuild.counts.isEmpty()
    assert_same_rows(rebuild.fact.select(*FCT_SALES.columns), run.fact_update.fact)


def test_downstream_steps_do_not_run_after_sales_load_crashes(warehouse, inputs):
    with patch.object(weekly, "ingest_sales", side_effect=SimulatedCrash), table_calls(
        "_write"
    ) as writes:
        with patch.object(weekly, "ingest_inventory"), pytest.raises(SimulatedCrash):
            weekly.weekly_refresh(
                warehouse, inputs[REPORT_FILES], inputs[CATALOG_RESPONSES], ["US"], NOW
            )
    assert not writes


def test_catalog_documents_are_staged_only_after_archiving_and_only_once(
    spark, warehouse
):
    response = {
        "response_id": 1,
        "marketplace": "US",
        "asin": "A1",
        "fetched_at": NOW,
        "payload": "{}",
    }
    responses_df = create_df(spark, CATALOG_RESPONSES, [response])
    with patch.object(
        catalog, "archive_files", side_effect=SimulatedCrash
    ), pytest.raises(SimulatedCrash):
        catalog.refresh_catalog(warehouse, responses_df, ["US"], NOW)
    assert warehouse[STG_CATALOG].read().isEmpty()

    for extra_tables in ({"archive_manifest", "stg_catalog"}, set()):
        with table_calls("_write") as writes:
            refresh = catalog.refresh_catalog(warehouse, responses_df, ["US"], NOW)
        assert set(writes) == {"dim_product", "identity_map", *extra_tables}
        assert to_sorted_tuples(refresh.fetches, "loaded", "failed") == [(1, 0)]


@pytest.mark.parametrize("max_names", [0, 10])
def test_inventory_load_observes_marketplaces_only_within_limit(
    spark, empty_warehouse, max_names
):
    files_df = landed(
        spark,
        ("US", "R1", b"sku\nS1"),
        ("CA", "R2", TRUNCATED_GZIP),
        feed="inventory",
        day=NOW.date(),
    )
    marketplaces_df = create_df(spark, "marketplace string", [("US",), ("CA",)])
    with patch("tillhouse.operators.marketplaces.MAX_NAMES", max_names):
        load = inventory.ingest_inventory(
            create_tables(empty_warehouse), files_df, marketplaces_df, NOW
        )
    assert load.staged.tally.marketplaces == (["US"] if max_names else None)
    assert to_sorted_tuples(load.fact, "marketplace", "sku") == [("US", "S1")]


@pytest.mark.parametrize("count", [0, 5])
def test_write_returns_aggregates_even_if_observation_event_is_lost(spark, count):
    df = spark.range(count).groupBy("id").count().selectExpr("DATE '2026-03-08' AS day")
    aggregates = {"n": "count(*)", "days": "collect_set(day)"}
    expected = {"n": count, "days": [LAST_WEEK][:count]}
    with patch.object(
        type(df), "agg", side_effect=AssertionError("the files were read back")
    ):
        assert (
            vars(scratch.materialize_observed(df, "days", **aggregates)[1]) == expected
        )
    with patch.object(Observation, "get", PropertyMock(return_value={})):
        assert (
            vars(scratch.materialize_observed(df, "days", **aggregates)[1]) == expected
        )


def test_temporary_scratch_deletes_only_its_own_files(spark):
    def write_scratch_file() -> Path:
        return Path(
            scratch.materialize(spark.range(1), "numbers")
            .inputFiles()[0]
            .removeprefix("file:")
        )

    existing_file = write_scratch_file()
    with scratch.temporary_scratch(spark):
        temp_files = run_concurrently(spark, write_scratch_file, write_scratch_file)
        assert all(file.exists() for file in temp_files)
    assert [
        file.exists() for file in (existing_file, *temp_files, write_scratch_file())
    ] == [True, False, False, True]
