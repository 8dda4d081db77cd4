"""Test job side effects (archiving, logging, quarantine), idempotency, restarts and failure handling."""

import gzip
import hashlib
from datetime import date, timedelta
from unittest.mock import patch

import pytest
from pyspark.errors import PythonException

from tests.support import brute_force
from tests.support.loads import (
    MALFORMED_PAYLOAD,
    TRUNCATED_GZIP,
    VALID_PAYLOAD,
    SimulatedCrash,
    landed,
)
from tests.support.odd_tables import LAST_WEEK, NOW
from tests.support.tables import (
    read_archive_files,
    assert_same_rows,
    create_df,
    read_tables,
    to_dicts,
    run_sql,
    to_sorted_tuples,
    write_tables,
    get_archive_mtimes,
)
from tillhouse import schemas
from tillhouse.feeds import SALES
from tillhouse.operators.constraints import ALL_RULES
from tillhouse.plans import (
    catalog,
    inventory,
    listings,
    loading,
    quality,
    recovery,
    sales,
    sales_fact,
    weekly,
)
from tillhouse.plans.archiving import archive_files
from tillhouse.plans.job_log import merge_events, read_log
from tillhouse.plans.setup import adopt_tables, create_tables
from tillhouse.queries.inventory import BUILD_INVENTORY_FACT_SQL, build_inventory_fact
from tillhouse.queries.products import (
    BACKFILL_DIM_SKU_SQL,
    backfill_dim_sku,
    build_dim_product,
    upsert_listings,
)
from tillhouse.queries.sales import WEEKLY_GROSS_MARGIN_SQL, weekly_gross_margin
from tillhouse.queries.upkeep import PUBLISH_TO_DATABASE_SQL, publish_to_database
from tillhouse.schemas import CATALOG_RESPONSES, MARKETPLACES, REPORT_FILES, STG_SALES
from tillhouse.sources.archive import to_report_files, read_archive
from tillhouse.sources.inputs import Inputs, get_landed_reports
from tillhouse.sources.warehouse import MissingTableError, Table, Warehouse

DATA_TABLES = (
    *schemas.EXPORTED_TABLES,
    schemas.STG_CATALOG,
    schemas.QUARANTINE,
    schemas.ARCHIVE_MANIFEST,
)


def run_weekly_refresh(warehouse, inputs, **options):
    tables = (inputs[REPORT_FILES], inputs[CATALOG_RESPONSES], inputs[MARKETPLACES])
    return weekly.weekly_refresh(warehouse, *tables, NOW, **options)


@pytest.fixture(scope="module")
def finished_week(spark, odd, tmp_path_factory):
    warehouse = Warehouse(spark, str(tmp_path_factory.mktemp("week")))
    inputs = Inputs(spark, odd)
    return run_weekly_refresh(
        adopt_tables(warehouse, inputs, *schemas.EXPORTED_TABLES, schemas.JOB_LOG),
        inputs,
    )


@pytest.mark.parametrize("job", [sales.ingest_sales, sales.backfill_sales])
def test_load_fails_before_archiving_when_staging_table_is_missing(
    spark, empty_warehouse, job
):
    with pytest.raises(MissingTableError, match="stg_sales"):
        job(empty_warehouse, landed(spark, ("US", "R1", VALID_PAYLOAD)), ["US"], NOW)
    assert read_archive_files(empty_warehouse) == {}


def test_marketplace_failure_does_not_block_other_marketplaces(spark, empty_warehouse):
    warehouse = create_tables(empty_warehouse)
    files_df = landed(
        spark,
        ("US", "R1", MALFORMED_PAYLOAD),
        ("US", "R1", VALID_PAYLOAD),
        ("CA", "R2", MALFORMED_PAYLOAD),
        ("MX", "R3", VALID_PAYLOAD),
    )
    result = sales.ingest_sales(warehouse, files_df, ["US", "CA", "BR"], NOW)
    assert to_sorted_tuples(result.marketplaces) == [
        ("BR", False),
        ("CA", False),
        ("US", True),
    ]
    assert to_sorted_tuples(
        read_log(warehouse), "report_id", "request_status", "row_count", "error_message"
    ) == [
        ("R1", "completed", 2, None),
        ("R2", "failed", None, "bad_json"),
    ]
    history = to_sorted_tuples(
        warehouse[schemas.JOB_LOG].read(marketplace="US"), "step", "request_status"
    )
    assert [status for _, status in history] == ["downloaded", "completed"]
    assert to_sorted_tuples(
        warehouse[schemas.QUARANTINE].read(), "file_id", "payload"
    ) == [(0, MALFORMED_PAYLOAD), (2, MALFORMED_PAYLOAD)]
    assert sorted(read_archive_files(warehouse).values()) == [
        MALFORMED_PAYLOAD,
        VALID_PAYLOAD,
    ]


def test_retrying_old_file_does_not_overwrite_newer_archived_file(
    spark, empty_warehouse
):
    warehouse = create_tables(empty_warehouse)
    files_df = landed(
        spark, ("US", "R1", MALFORMED_PAYLOAD), ("US", "R2", VALID_PAYLOAD)
    )
    sales.ingest_sales(warehouse, files_df, ["US"], NOW)
    retry_result = sales.ingest_sales(warehouse, files_df, ["US"], NOW)
    assert to_sorted_tuples(retry_result.files, "report_id", "outcome") == [
        ("R1", "failed"),
        ("R2", "skipped"),
    ]
    assert list(read_archive_files(warehouse).values()) == [VALID_PAYLOAD]


def test_dry_run_skips_staging_and_does_not_block_later_load(spark, empty_warehouse):
    warehouse = create_tables(empty_warehouse)
    files_df = landed(spark, ("US", "R1", VALID_PAYLOAD))
    dry_run_result = sales.ingest_sales(warehouse, files_df, ["US"], NOW, dry_run=True)
    assert to_sorted_tuples(dry_run_result.marketplaces) == [("US", True)]
    assert warehouse[STG_SALES].read().isEmpty() and list(
        read_archive_files(warehouse).values()
    ) == [VALID_PAYLOAD]
    assert (
        sales.ingest_sales(warehouse, files_df, ["US"], NOW).staged.inserted.count()
        == 2
    )


def test_backfill_rerun_processes_only_missing_weeks(spark, empty_warehouse):
    warehouse = create_tables(empty_warehouse)
    files_df = landed(
        spark,
        ("US", "R1", VALID_PAYLOAD),
        ("CA", "R2", MALFORMED_PAYLOAD),
        ("MX", "R3", b"{}"),
    )

    def run_backfill() -> dict:
        weeks_df = sales.backfill_sales(
            warehouse,
            files_df,
            ["US", "CA", "MX", "BR"],
            NOW,
            first_day=date(2026, 3, 2),
        )
        return dict(to_sorted_tuples(weeks_df, "marketplace", "outcome"))

    assert run_backfill() == {
        "US": "loaded",
        "CA": "failed",
        "MX": "loaded",
        "BR": "no_file",
    }
    assert run_backfill() == {
        "US": "skipped",
        "CA": "failed",
        "MX": "loaded",
        "BR": "no_file",
    }
    assert warehouse[STG_SALES].read().count() == 2


def test_sales_fact_processes_only_weeks_staged_since_last_build(
    spark, empty_warehouse
):
    warehouse = create_tables(empty_warehouse)
    earlier_week = LAST_WEEK - timedelta(weeks=30)

    def stage_and_build(week: date, insert: bool = True) -> list:
        sales.stage_sales(
            warehouse,
            get_landed_reports(
                landed(spark, ("US", str(week), VALID_PAYLOAD), day=week), SALES
            ),
            NOW,
        )
        with patch.object(
            sales_fact, "new_sales_facts", wraps=sales_fact.new_sales_facts
        ) as new_facts_spy:
            sales_fact.build_sales_fact(warehouse, NOW, insert)
        return [
            warehouse[STG_SALES].dates_of(call.args[0])
            for call in new_facts_spy.call_args_list
        ]

    assert stage_and_build(LAST_WEEK) == [[LAST_WEEK]]
    assert stage_and_build(earlier_week, insert=False) == []
    assert stage_and_build(LAST_WEEK) == [[earlier_week]]
    fact_table = warehouse[schemas.FCT_SALES]
    fact_table.replace(fact_table.read([]), [LAST_WEEK])
    assert stage_and_build(LAST_WEEK) == [[earlier_week, LAST_WEEK]]
    assert fact_table.read().count() == 4


def test_inventory_load_logs_jobs_and_preserves_other_snapshot_dates(spark, warehouse):
    fact_table = warehouse[schemas.FCT_INVENTORY]
    today = NOW.date()
    other_date_rows = to_dicts(fact_table.read().filter(f"snapshot_date != '{today}'"))
    payload = b"sku\tafn-fulfillable-quantity\nS1\t5\nS2\t\nS1\t9"
    files_df = landed(
        spark,
        ("MX", "M", payload),
        ("BR", "B", TRUNCATED_GZIP),
        ("UK", "U", b""),
        feed="inventory",
        day=today,
    )
    result = inventory.ingest_inventory(warehouse, files_df, ["MX", "BR", "UK"], NOW)
    assert to_sorted_tuples(result.marketplaces) == [
        ("BR", False),
        ("MX", True),
        ("UK", True),
    ]
    assert to_sorted_tuples(
        result.stock_totals.filter("marketplace = 'MX'"), "skus", "total_available"
    ) == [(2, 5)]
    assert to_sorted_tuples(
        read_log(warehouse).filter("document_id = 'D'"),
        "marketplace",
        "request_status",
        "row_count",
    ) == [
        ("BR", "failed", None),
        ("MX", "completed", 2),
        ("UK", "completed", 0),
    ]
    assert_same_rows(
        fact_table.read().filter(f"snapshot_date != '{today}'"), other_date_rows
    )


def test_listings_sku_update_is_idempotent_and_requires_readable_file(
    spark, warehouse, inputs
):
    def refresh_and_count_updates(files_df) -> int:
        coverage_df = listings.refresh_listings(
            warehouse, files_df, ["US", "CA"], NOW
        ).coverage
        return coverage_df.selectExpr("sum(dim_updated + map_updated)").first()[0]

    assert (
        refresh_and_count_updates(
            landed(spark, ("US", "R1", TRUNCATED_GZIP), feed="listings")
        )
        == 0
    )
    assert refresh_and_count_updates(inputs[REPORT_FILES]) > 0
    staged_rows = to_dicts(warehouse[schemas.STG_LISTINGS].read())
    assert refresh_and_count_updates(inputs[REPORT_FILES]) == 0
    assert_same_rows(warehouse[schemas.STG_LISTINGS].read(), staged_rows)


def test_catalog_refresh_counts_loaded_and_failed_asins(spark, warehouse):
    documents = [("A1", "{}"), ("A1", "{"), ("A2", "{"), ("never sold", "{}")]
    rows = [
        {
            "response_id": n,
            "marketplace": "US",
            "asin": asin,
            "fetched_at": NOW,
            "payload": payload,
        }
        for n, (asin, payload) in enumerate(documents)
    ]
    result = catalog.refresh_catalog(
        warehouse, create_df(spark, CATALOG_RESPONSES, rows), ["US"], NOW
    )
    assert to_sorted_tuples(result.fetches) == [("US", 1, 1, 10)]
    assert to_sorted_tuples(
        warehouse[schemas.STG_CATALOG].read(), "asin", "raw_response"
    ) == [("A1", "{}")]
    assert to_sorted_tuples(warehouse[schemas.QUARANTINE].read(), "file_id") == [
        (1,),
        (2,),
    ]
    assert set(read_archive_files(warehouse)) == {
        "amazon/catalog/US/A1.json",
        "amazon/catalog/US/A2.json",
    }


def test_partial_step_does_not_fail_weekly_refresh(finished_week):
    assert to_sorted_tuples(
        finished_week.steps, "step", "step_status", "failed_list"
    ) == [
        ("catalog", "success", ""),
        ("inventory", "partial", "idle"),
        ("sales", "partial", "idle"),
        ("sales_fact", "success", ""),
    ]
    assert not finished_week.failed()


def test_archive_keeps_latest_file_per_key(finished_week):
    manifest_df = finished_week.warehouse[schemas.ARCHIVE_MANIFEST].read()
    manifest_rows = to_sorted_tuples(
        manifest_df, "landed_at", "file_id", "s3_key", "file_checksum"
    )
    archived_checksums = {
        key: hashlib.sha256(content).hexdigest()
        for key, content in read_archive_files(finished_week.warehouse).items()
    }
    assert archived_checksums == {key: checksum for *_, key, checksum in manifest_rows}
    assert len(manifest_rows) > len(archived_checksums)


def test_weekly_refresh_rerun_after_crash_matches_uninterrupted_run(
    warehouse, inputs, finished_week
):
    # Crash between staging the reports and logging their outcomes, then between the dimension and identity map builds.
    for module, step in ((loading, "log_outcomes"), (catalog, "build_identity_map")):
        with patch.object(module, step, side_effect=SimulatedCrash), pytest.raises(
            SimulatedCrash
        ):
            run_weekly_refresh(warehouse, inputs)
    assert_same_rows(
        run_weekly_refresh(warehouse, inputs).summary, finished_week.summary
    )
    assert run_weekly_refresh(warehouse, inputs).fact_update.counts.isEmpty()

    for spec in DATA_TABLES:
        assert_same_rows(warehouse[spec].read(), finished_week.warehouse[spec].read())
    assert_same_rows(
        read_log(warehouse), read_log(finished_week.warehouse), ignore=["log_id"]
    )
    assert read_archive_files(warehouse) == read_archive_files(finished_week.warehouse)


def test_sales_fact_is_repaired_without_inserts_after_failed_steps(
    spark, warehouse, inputs, monkeypatch
):
    def raise_disk_full(*_, **kwargs):
        raise OSError("no space left")

    monkeypatch.setattr(sales, "stage_sales", raise_disk_full)
    result = weekly.weekly_refresh(
        warehouse,
        landed(spark, ("US", "R1", VALID_PAYLOAD)),
        inputs[CATALOG_RESPONSES],
        ["US"],
        NOW,
    )
    expected_statuses = {
        "sales": "failed",
        "inventory": "failed",
        "catalog": "success",
        "sales_fact": "success",
    }
    assert (
        dict(to_sorted_tuples(result.steps, "step", "step_status")) == expected_statuses
    )
    assert result.failed() and list(result.errors) == ["sales"]
    assert to_sorted_tuples(
        result.fact_update.counts, "sum(rows_inserted)", "sum(rows_repaired) > 0"
    ) == [(0, True)]
    log_df = read_log(warehouse).filter("document_id = 'D'")
    assert to_sorted_tuples(log_df, "request_status", "error_message") == [
        ("failed", "OSError: no space left")
    ]


def test_archive_replay_reproduces_staged_sales(spark, empty_warehouse, tmp_path):
    source_warehouse = create_tables(empty_warehouse)
    replay_warehouse = Warehouse(spark, str(tmp_path / "replayed"))
    assert not recovery.replay_sales(
        replay_warehouse, source_warehouse.archive_folder, NOW
    ).succeeded()
    sales.ingest_sales(
        source_warehouse,
        landed(spark, ("US", "R1", VALID_PAYLOAD), ("CA", "R2", VALID_PAYLOAD)),
        ["US", "CA"],
        NOW,
    )
    assert recovery.replay_sales(
        replay_warehouse, source_warehouse.archive_folder, NOW, plain_files=True
    ).succeeded()
    assert_same_rows(
        replay_warehouse[STG_SALES].read().select(*schemas.SALES_COLUMNS),
        source_warehouse[STG_SALES].read(),
    )


def test_raw_files_load_as_landed_reports_with_manifest_ids(spark, empty_warehouse):
    warehouse = create_tables(empty_warehouse)
    files_df = landed(spark, ("US", "R1", VALID_PAYLOAD), ("CA", "R2", VALID_PAYLOAD))
    archive_files(warehouse, get_landed_reports(files_df, SALES))
    manifest_df = warehouse[schemas.ARCHIVE_MANIFEST].read(marketplace="US")
    raw_files_df = to_report_files(
        read_archive(spark, warehouse.archive_folder), manifest_df
    )
    assert raw_files_df.dtypes == files_df.dtypes
    sales.ingest_sales(warehouse, raw_files_df, ["US", "CA"], NOW)
    assert to_sorted_tuples(
        read_log(warehouse), "report_id", "document_id", "row_count"
    ) == [
        ("R1", "D", 2),
        (
            "s3:amazon_sales_traffic_CA_2026-03-08_2026-03-14.json",
            hashlib.sha256(VALID_PAYLOAD).hexdigest(),
            2,
        ),
    ]


def test_rebuild_is_idempotent_and_quarantines_failed_files(
    empty_warehouse, inputs, odd
):
    recovery.rebuild_warehouse(empty_warehouse, inputs[schemas.ARCHIVE_OBJECTS], NOW)
    snapshots = [
        (spec, empty_warehouse[spec].read())
        for spec in DATA_TABLES
        if spec != schemas.ARCHIVE_MANIFEST
    ]
    recovery.rebuild_warehouse(empty_warehouse, inputs[schemas.ARCHIVE_OBJECTS], NOW)
    for spec, snapshot_df in snapshots:
        assert_same_rows(empty_warehouse[spec].read(), snapshot_df)
    quarantined_df = (
        empty_warehouse[schemas.QUARANTINE]
        .read()
        .filter("feed = 'sales'")
        .select("s3_key", "reason", "payload")
    )
    assert_same_rows(
        quarantined_df,
        [
            file
            for file in brute_force.get_replayed_files(read_tables(odd))
            if file["reason"]
        ],
    )


def test_merge_events_handles_out_of_order_and_duplicate_batches(
    empty_warehouse, warehouse, inputs
):
    for batch_filter in (
        "seq > 500",
        "seq <= 200",
        "seq BETWEEN 100 AND 600",
        "seq <= 200",
    ):
        merged_df = merge_events(
            empty_warehouse, inputs[schemas.JOB_EVENTS].filter(batch_filter)
        )
    assert_same_rows(merged_df, read_log(warehouse))


def test_constraint_violations_are_stored_with_rule_name(spark, empty_warehouse):
    warehouse = create_tables(empty_warehouse)
    products = [
        {"product_id": n, "marketplace": "US", "sku": sku}
        for n, sku in enumerate(["", "", None, None, "S"])
    ]
    warehouse[schemas.DIM_PRODUCT].append(
        create_df(spark, schemas.DIM_PRODUCT, products)
    )
    assert to_sorted_tuples(quality.check_constraints(warehouse)) == [
        ("product_sku_key", "US", 5, 2)
    ]
    violations_df = warehouse[schemas.CONSTRAINT_VIOLATIONS].read()
    assert to_sorted_tuples(
        violations_df, "rule_name", "get_json_object(record, '$.product_id')"
    ) == [
        ("product_sku_key", "0"),
        ("product_sku_key", "1"),
    ]


def test_all_rules_and_key_audit_detect_duplicate_listings(spark, empty_warehouse):
    warehouse = create_tables(empty_warehouse)
    base_row = {"marketplace": "US", "loaded_at": NOW, "updated_at": NOW}
    rows = [
        base_row | {"id": n, "sku": sku}
        for n, sku in enumerate(["S", "S", "s", None, None])
    ]
    warehouse[schemas.STG_LISTINGS].append(create_df(spark, schemas.STG_LISTINGS, rows))
    violation_counts_df = quality.check_constraints(warehouse, ALL_RULES)
    assert to_sorted_tuples(violation_counts_df, "rule_name", "rows_violating") == [
        ("listing_key", 2),
        ("stg_listings_required", 2),
    ]
    assert to_sorted_tuples(quality.audit_natural_keys(warehouse)) == [
        ("stg_listings", "US", 5, 2, 2, 2)
    ]
    findings = to_sorted_tuples(
        warehouse[schemas.KEY_FINDINGS].read(),
        "get_json_object(record, '$.id')",
        "finding",
    )
    assert findings == [
        ("0", "repeated"),
        ("1", "repeated"),
        ("3", "hidden_repeat"),
        ("4", "hidden_repeat"),
    ]


def test_merges_handle_tables_with_duplicate_keys(spark, odd, tmp_path):
    tables = dict(vars(read_tables(odd)))
    for name in ("stg_listings", "stg_inventory", "fct_inventory", "dim_product"):
        rows, id_column = tables[name], "product_id" if name == "dim_product" else "id"
        key_columns = next(
            spec.key for spec in schemas.EXPORTED_TABLES if spec.name == name
        )
        tables[name] = rows + [
            a | {c: b[c] for c in key_columns} | {id_column: 5000 + a[id_column]}
            for a, b in zip(rows, rows[9:])
        ]
    tables["stg_inventory"] = [
        row for row in tables["stg_inventory"] if row["snapshot_date"] < NOW.date()
    ]
    folder = write_tables(tmp_path, tables)
    assert_same_rows(
        upsert_listings(spark, folder), brute_force.upsert_listings(read_tables(folder))
    )
    assert_same_rows(
        build_inventory_fact(spark, folder), run_sql(folder, BUILD_INVENTORY_FACT_SQL)
    )
    assert_same_rows(
        publish_to_database(spark, folder), run_sql(folder, PUBLISH_TO_DATABASE_SQL)
    )
    assert_same_rows(
        backfill_dim_sku(spark, folder), run_sql(folder, BACKFILL_DIM_SKU_SQL)
    )
    assert_same_rows(
        weekly_gross_margin(spark, folder), run_sql(folder, WEEKLY_GROSS_MARGIN_SQL)
    )
    assert build_dim_product(spark, folder).filter("NOT is_new").count() == len(
        tables["dim_product"]
    )


def test_long_report_id_round_trips_through_load_and_replay(
    spark, empty_warehouse, tmp_path
):
    report_ids = ["R" * 250, "short"]
    files_df = landed(
        spark,
        *(("US", r, f"sku\n{r}".encode()) for r in report_ids),
        feed="inventory",
        day=NOW.date(),
    )
    inventory.ingest_inventory(create_tables(empty_warehouse), files_df, ["US"], NOW)
    result = recovery.replay_inventory(
        Warehouse(spark, f"{tmp_path}/replayed"), empty_warehouse.archive_folder, NOW
    )
    assert to_sorted_tuples(result.inserted, "report_id", "sku") == list(
        zip(report_ids, report_ids)
    )


def test_failed_archive_write_is_not_recorded_in_manifest(
    spark, empty_warehouse, tmp_path
):
    files_df = get_landed_reports(landed(spark, ("US", "R1", VALID_PAYLOAD)), SALES)
    (tmp_path / "no folder").touch()
    with pytest.raises(PythonException, match="Not a directory"):
        archive_files(
            Warehouse(spark, empty_warehouse.root, f"{tmp_path}/no folder"), files_df
        )
    assert empty_warehouse[schemas.ARCHIVE_MANIFEST].read().isEmpty()
    archive_files(empty_warehouse, files_df)
    assert list(read_archive_files(empty_warehouse).values()) == [VALID_PAYLOAD]


def test_sales_replay_does_not_list_catalog_folder(spark, empty_warehouse, tmp_path):
    archive_files(
        empty_warehouse,
        get_landed_reports(
            landed(spark, ("US", "R1", gzip.compress(VALID_PAYLOAD))), SALES
        ),
    )
    # Listing this fake entry would fail because the sidecar file that holds its key is missing.
    invalid_entry = tmp_path / "empty/archive/amazon/catalog" / f"{'0' * 64}.escaped"
    invalid_entry.parent.mkdir()
    invalid_entry.touch()
    assert recovery.replay_sales(
        empty_warehouse, empty_warehouse.archive_folder, NOW
    ).succeeded()


def test_catalog_refresh_archives_before_parsing_and_skips_staged_responses(
    warehouse, inputs
):
    def refresh_and_get_parsed(*marketplaces: str) -> list:
        with patch.object(
            catalog, "parse_catalog_items", wraps=catalog.parse_catalog_items
        ) as parse_spy:
            catalog.refresh_catalog(
                warehouse, inputs[CATALOG_RESPONSES], marketplaces, NOW
            )
        return to_sorted_tuples(
            catalog.parse_catalog_items(parse_spy.call_args.args[0]),
            "marketplace",
            "readable",
        )

    with patch.object(
        catalog, "parse_catalog_items", side_effect=SimulatedCrash
    ), pytest.raises(SimulatedCrash):
        catalog.refresh_catalog(warehouse, inputs[CATALOG_RESPONSES], ["CA"], NOW)
    archive_mtimes = get_archive_mtimes(warehouse)
    assert archive_mtimes and set(refresh_and_get_parsed("CA")) == {
        ("CA", False),
        ("CA", True),
    }
    staging_version = warehouse[schemas.STG_CATALOG].version()
    assert ("CA", True) not in refresh_and_get_parsed("CA")
    assert (
        get_archive_mtimes(warehouse) == archive_mtimes
        and warehouse[schemas.STG_CATALOG].version() == staging_version
    )


def test_listings_refresh_skips_already_processed_files(spark, empty_warehouse):
    warehouse = create_tables(empty_warehouse)
    reports = [("US", f"R{n}", b"seller-sku\tstatus\nS\t%d" % n) for n in range(3)]

    def refresh_and_get_parsed_ids(landed_ids: str) -> list:
        files_df = landed(spark, *reports, feed="listings").filter(
            f"file_id IN ({landed_ids})"
        )
        with patch.object(
            listings, "parse_listings_files", wraps=listings.parse_listings_files
        ) as parse_spy:
            assert to_sorted_tuples(
                listings.refresh_listings(warehouse, files_df, ["US"], NOW).marketplaces
            ) == [("US", True)]
        return [
            file_id
            for call in parse_spy.call_args_list
            for (file_id,) in to_sorted_tuples(call.args[0], "file_id")
        ]

    assert [refresh_and_get_parsed_ids(ids) for ids in ("0, 2", "0, 2", "0, 1, 2")] == [
        [0, 2],
        [],
        [1, 2],
    ]
    assert to_sorted_tuples(warehouse[schemas.STG_LISTINGS].read(), "status") == [
        ("2",)
    ]


def test_stage_sales_prunes_unrelated_week_partitions(spark, empty_warehouse):
    warehouse = create_tables(empty_warehouse)
    weeks = [LAST_WEEK - timedelta(weeks=n) for n in range(3)]

    def stage_and_get_scanned_weeks(report_id: str, week: date) -> set[str]:
        with patch.object(
            Table, "_scan", autospec=True, side_effect=Table._scan
        ) as scan_spy:
            sales.stage_sales(
                warehouse,
                get_landed_reports(
                    landed(spark, ("US", report_id, VALID_PAYLOAD), day=week), SALES
                ),
                NOW,
            )
        return {
            folder[-10:]
            for call in scan_spy.call_args_list
            if call.args[0].spec == STG_SALES
            for folder in call.args[1]
        }

    assert [
        stage_and_get_scanned_weeks(report_id, week)
        for report_id, week in zip("ZMA", weeks)
    ] == [{str(week)} for week in weeks]
    assert (
        stage_and_get_scanned_weeks("Z", weeks[1]) == set(map(str, weeks[:2]))
        and warehouse[STG_SALES].read().count() == 6
    )


def test_late_arriving_sku_rewrites_only_rows_missing_sku(spark, empty_warehouse):
    warehouse = create_tables(empty_warehouse)
    sales.stage_sales(
        warehouse,
        get_landed_reports(landed(spark, ("US", "R1", VALID_PAYLOAD)), SALES),
        NOW,
    )

    def build_and_list_fact_files(*asins: str) -> set[str]:
        products = [
            {"product_id": n, "marketplace": "US", "asin": asin, "sku": asin}
            for n, asin in enumerate(asins)
        ]
        warehouse[schemas.DIM_PRODUCT].replace(
            create_df(spark, schemas.DIM_PRODUCT, products)
        )
        with patch.object(
            sales_fact, "repair_sales_facts", wraps=sales_fact.repair_sales_facts
        ) as repair_spy:
            sales_fact.build_sales_fact(warehouse, NOW)
        assert repair_spy.call_count == 1 and repair_spy.call_args.args[0].count() < 2
        return set(warehouse[schemas.FCT_SALES].read().inputFiles())

    assert (
        len(build_and_list_fact_files("A1") & build_and_list_fact_files("A1", "A2"))
        == 1
    )
    assert to_sorted_tuples(warehouse[schemas.FCT_SALES].read(), "sku") == [
        ("A1",),
        ("A2",),
    ]


def test_load_and_fetcher_event_sequence_numbers_do_not_collide(spark, empty_warehouse):
    def merge_fetcher_event(seq: int, report_id: str, status: str) -> dict:
        event = {
            "seq": seq,
            "event_ts": NOW,
            "source_system": "amazon_sp_api",
            "report_type": SALES.report_type,
        }
        event |= {
            "marketplace": "US",
            "report_id": report_id,
            "document_id": "D",
            "request_status": status,
        }
        log_rows = to_sorted_tuples(
            merge_events(warehouse, create_df(spark, schemas.JOB_EVENTS, [event])),
            "log_id",
            "report_id",
            "request_status",
        )
        assert len({log_id for log_id, *_ in log_rows}) == len(log_rows)
        return dict(row[1:] for row in log_rows)

    warehouse = create_tables(empty_warehouse)
    merge_fetcher_event(5, "R0", "downloaded")
    sales.ingest_sales(
        warehouse,
        landed(spark, ("US", "R1", VALID_PAYLOAD), ("US", "R2", VALID_PAYLOAD)),
        ["US"],
        NOW,
    )
    assert merge_fetcher_event(6, "R3", "downloaded")["R1"] == "completed"
    assert merge_fetcher_event(4, "R1", "downloaded")["R1"] == "completed"
    assert merge_fetcher_event(7, "R1", "failed")["R1"] == "failed"


def test_interrupted_restatement_records_replaced_rows_exactly_once(warehouse):
    fact_table = warehouse[schemas.FCT_SALES]
    original_df = warehouse[schemas.FCT_SALES].read()
    with patch.object(fact_table, "replace", side_effect=SimulatedCrash), pytest.raises(
        SimulatedCrash
    ):
        sales_fact.restate_sales_fact(warehouse, NOW)
    unchanged_df = (
        sales_fact.restate_sales_fact(warehouse, NOW)
        .filter("correction IS NULL")
        .drop("correction")
    )
    assert (
        sales_fact.restate_sales_fact(warehouse, NOW)
        .filter("correction IS NOT NULL")
        .isEmpty()
    )
    replaced_df = warehouse[schemas.REPLACED_SALES].read()
    assert set(to_sorted_tuples(replaced_df, "correction")) == {
        ("doubled",),
        ("restated",),
    }
    assert_same_rows(
        unchanged_df.union(replaced_df.select(*original_df.columns)), original_df
    )
