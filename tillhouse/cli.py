"""Run warehouse jobs and reports. Exits with code 1 if a job fails outright, so a scheduler can alert on it."""

import argparse
import inspect
from collections.abc import Callable, Sequence
from dataclasses import dataclass
from datetime import date, datetime, timezone
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession

from tillhouse import feeds, schemas
from tillhouse.operators.constraints import ALL_RULES
from tillhouse.plans import (
    catalog,
    inventory,
    job_log,
    listings,
    publishing,
    purchasing,
    quality,
    raw_files,
    recovery,
    sales,
    sales_fact,
    setup,
    weekly,
)
from tillhouse.queries import all_queries
from tillhouse.reports import archive, jobs
from tillhouse.session import build_session
from tillhouse.sources.archive import (
    to_catalog_responses,
    to_report_files,
    read_archive,
)
from tillhouse.sources.database import database_from_url
from tillhouse.sources.inputs import Inputs
from tillhouse.sources.warehouse import MissingTableError, Warehouse
from tillhouse.streaming import loads, monitors, totals

STREAMS = {
    "sales": (loads.stream_sales, schemas.REPORT_FILES),
    "inventory": (loads.stream_inventory, schemas.REPORT_FILES),
    "catalog": (loads.stream_catalog, schemas.CATALOG_RESPONSES),
    "current-stock": (totals.stream_current_stock, schemas.STG_INVENTORY),
    "weekly-totals": (totals.stream_weekly_totals, schemas.STG_SALES),
    "job-log": (monitors.stream_job_log, schemas.JOB_EVENTS),
    "failure-rates": (monitors.stream_failure_rates, schemas.JOB_EVENTS),
    "overdue-requests": (monitors.stream_overdue_requests, schemas.JOB_EVENTS),
}
PUBLISHED_TABLES = {spec.name: spec for spec in publishing.DASHBOARD_TABLES}

OPTIONS = {
    "--warehouse": {"required": True, "help": "the warehouse's folder"},
    "--inputs": {"required": True, "help": "the folder with the input tables"},
    "--raw-files": {
        "action": "store_true",
        "help": "--inputs holds raw files in the archive's layout, not tables",
    },
    "--manifest": {
        "help": "a Parquet table with the s3_key, report_id and document_id of raw files"
    },
    "--archive": {
        "help": "the raw archive's folder (default: 'archive' in the warehouse)"
    },
    "--marketplace": {
        "action": "append",
        "help": "may be repeated (default: all in the marketplaces table)",
    },
    "--run-at": {
        "type": datetime.fromisoformat,
        "help": "an ISO time, UTC unless it has an offset (default: now)",
    },
    "--export": {
        "help": "a folder with the tables of an existing warehouse, to take over"
    },
    "--dry-run": {
        "action": "store_true",
        "help": "archive and log the files, but stage nothing",
    },
    "--since": {
        "type": date.fromisoformat,
        "default": sales.HISTORY_START,
        "help": "the first day of the history",
    },
    "--day": {
        "type": date.fromisoformat,
        "help": "the snapshot day (default: the run's UTC day)",
    },
    "--plan-date": {
        "type": date.fromisoformat,
        "help": "the day to plan from (default: today in UTC)",
    },
    "--listings": {"action": "store_true", "help": "also refresh the listings"},
    "--plain-files": {
        "action": "store_true",
        "help": "also replay reports that were archived uncompressed",
    },
    "--database": {"required": True, "help": "postgresql://... or sqlite:<path>"},
    "--table": {
        "action": "append",
        "choices": PUBLISHED_TABLES,
        "help": "may be repeated (default: all four)",
    },
    "--connections": {
        "type": int,
        "help": "how many tasks write to the database at once",
    },
    "--interval": {
        "help": "keep running with a batch this often, such as '5 minutes' (default: catch up and stop)"
    },
    "--output": {"help": "a new folder to write the whole result to as Parquet"},
    "--set": {
        "action": "append",
        "default": [],
        "metavar": "NAME=VALUE",
        "help": "an argument of the query",
    },
    "stream": {"choices": STREAMS},
    "statement": {"help": "Spark SQL, in which the tables go by their names"},
    "query": {"help": "a name from list-queries"},
}


@dataclass(frozen=True)
class Run:
    """The Spark session and the resources resolved from the command-line options."""

    options: argparse.Namespace

    @cached_property
    def spark(self) -> SparkSession:
        return SparkSession.getActiveSession() or build_session()

    @cached_property
    def warehouse(self) -> Warehouse:
        return Warehouse(
            self.spark, self.options.warehouse, getattr(self.options, "archive", None)
        )

    @property
    def inputs(self) -> Inputs:
        return Inputs(self.spark, self.options.inputs)

    @property
    def marketplaces(self) -> Sequence[str] | DataFrame:
        if self.options.raw_files and not self.options.marketplace:
            raise SystemExit(
                "With --raw-files, name the marketplaces with --marketplace."
            )
        return self.options.marketplace or self.inputs[schemas.MARKETPLACES]

    @cached_property
    def run_at(self) -> datetime:
        return self.options.run_at or datetime.now(timezone.utc)

    @property
    def manifest(self) -> DataFrame | None:
        return (
            self.spark.read.parquet(self.options.manifest)
            if self.options.manifest
            else None
        )

    def report_files(self, *selected_feeds: feeds.Feed) -> DataFrame:
        if not self.options.raw_files:
            return self.inputs[schemas.REPORT_FILES]
        return to_report_files(
            read_archive(self.spark, self.options.inputs, *selected_feeds),
            self.manifest,
        )

    def catalog_responses(self) -> DataFrame:
        if not self.options.raw_files:
            return self.inputs[schemas.CATALOG_RESPONSES]
        return to_catalog_responses(
            read_archive(self.spark, self.options.inputs, feeds.CATALOG)
        )

    def load(self, job: Callable, *input_dfs: DataFrame, **kwargs):
        """Run a load job with the arguments common to all loads: warehouse, inputs, marketplaces and run time."""
        return job(self.warehouse, *input_dfs, self.marketplaces, self.run_at, **kwargs)

    def replay(self, job: Callable):
        return job(
            self.warehouse,
            self.warehouse.archive_folder,
            self.run_at,
            self.options.plain_files,
        )

    def show(self, *dfs: DataFrame) -> None:
        for df in dfs:
            df.orderBy(df.columns[0]).show(self.options.rows, truncate=100)

    def deliver(self, df: DataFrame) -> None:
        if self.options.output:
            df.write.parquet(self.options.output)
        else:
            df.show(self.options.rows, truncate=100)


# A command returns False to signal failure.
COMMANDS: dict[Callable[[Run], bool | None], tuple[str, ...]] = {}
LOAD_OPTIONS = (
    "--warehouse",
    "--inputs",
    "--raw-files",
    "--manifest",
    "--archive",
    "--marketplace",
    "--run-at",
)
REPLAY_OPTIONS = ("--warehouse", "--archive", "--run-at", "--plain-files")


def command(*options: str) -> Callable:
    def register(func: Callable[[Run], bool | None]) -> Callable[[Run], bool | None]:
        COMMANDS[func] = options
        return func

    return register


def _any_succeeded(status_df: DataFrame) -> bool:
    return not status_df.filter("ok").isEmpty()


@command("--warehouse", "--export")
def set_up(run: Run) -> None:
    """Create any missing warehouse tables."""
    exported_tables = (
        Inputs(run.spark, run.options.export) if run.options.export else None
    )
    run.show(setup.table_sizes(setup.create_tables(run.warehouse, exported_tables)))


@command(*LOAD_OPTIONS, "--listings")
def weekly_refresh(run: Run) -> bool:
    """Load sales, inventory and catalog data, then build the sales fact table."""
    reports_df = run.report_files(feeds.SALES, feeds.INVENTORY, feeds.LISTINGS)
    result = run.load(
        weekly.weekly_refresh,
        reports_df,
        run.catalog_responses(),
        listings=run.options.listings,
    )
    run.show(result.steps, result.summary)
    return not result.failed()


@command(*LOAD_OPTIONS, "--dry-run")
def ingest_sales(run: Run) -> bool:
    """Load the last full week of sales."""
    result = run.load(
        sales.ingest_sales, run.report_files(feeds.SALES), dry_run=run.options.dry_run
    )
    run.show(result.files, result.marketplaces)
    return _any_succeeded(result.marketplaces)


@command(*LOAD_OPTIONS, "--since")
def backfill_sales(run: Run) -> None:
    """Load every week of sales that is not staged yet."""
    weeks_df = run.load(
        sales.backfill_sales, run.report_files(feeds.SALES), first_day=run.options.since
    )
    run.show(weeks_df.groupBy("outcome").count(), weeks_df.filter("outcome = 'failed'"))


@command("--warehouse", "--inputs", "--manifest", "--run-at")
def ingest_sales_files(run: Run) -> bool:
    """Stage new raw sales files for all weeks under --inputs; fails if no file has ever been loaded."""
    files_df = raw_files.ingest_sales_files(
        run.warehouse, run.options.inputs, run.manifest, run.run_at
    ).file_counts()
    run.show(
        files_df.select("s3_key", "report_id", "reason", "rows_parsed", "rows_inserted")
    )
    return raw_files.has_staged_sales_files(run.warehouse)


@command("--warehouse", "--inputs", "--run-at", "--interval")
def ingest_new_files(run: Run) -> None:
    """Stage new and modified raw files for all four feeds under --inputs, once or every --interval."""
    if run.options.interval:
        loads.watch_folder(
            run.warehouse, run.options.inputs, run.options.interval
        ).awaitTermination()
    else:
        files_df = raw_files.ingest_new_files(
            run.warehouse, run.options.inputs, run.run_at
        )
        run.show(
            files_df.groupBy("feed", "loaded").count(),
            files_df.filter("NOT loaded").select("s3_key", "reason"),
        )


@command(*LOAD_OPTIONS, "--day")
def ingest_inventory(run: Run) -> bool:
    """Load one day's inventory reports and build the inventory fact table for that day."""
    result = run.load(
        inventory.ingest_inventory,
        run.report_files(feeds.INVENTORY),
        snapshot_date=run.options.day,
    )
    run.show(result.marketplaces, result.stock_totals)
    return _any_succeeded(result.marketplaces)


@command(*LOAD_OPTIONS)
def refresh_catalog(run: Run) -> None:
    """Update the product dimension and identity map from catalog documents."""
    result = run.load(catalog.refresh_catalog, run.catalog_responses())
    run.show(result.fetches, result.failures, result.resolution)


@command(*LOAD_OPTIONS)
def refresh_listings(run: Run) -> bool:
    """Load listings and update product SKUs."""
    result = run.load(listings.refresh_listings, run.report_files(feeds.LISTINGS))
    run.show(result.marketplaces, result.coverage)
    return _any_succeeded(result.marketplaces)


@command("--warehouse", "--run-at")
def build_sales_fact(run: Run) -> None:
    """Update the sales fact table from staging and the product dimension."""
    run.show(sales_fact.build_sales_fact(run.warehouse, run.run_at).counts)


@command("--warehouse", "--run-at")
def restate_sales_fact(run: Run) -> None:
    """Apply restatements to the sales fact table and fix double-counted weeks, retaining the superseded rows."""
    fact_df = sales_fact.restate_sales_fact(run.warehouse, run.run_at)
    run.show(
        fact_df.filter("correction IS NOT NULL")
        .groupBy("marketplace", "correction")
        .count()
    )


@command("--warehouse", "--inputs", "--plan-date")
def plan_purchases(run: Run) -> None:
    """Write purchase orders for the restock plan, using the supply terms in --inputs."""
    plan_date = run.options.plan_date or datetime.now(timezone.utc).date()
    run.show(
        purchasing.plan_purchases(
            run.warehouse, run.inputs[schemas.SUPPLY_TERMS], plan_date
        ).orders
    )


@command(*REPLAY_OPTIONS)
def replay_sales(run: Run) -> bool:
    """Rebuild sales staging from the archive; fails if there are no files or any cannot be loaded."""
    result = run.replay(recovery.replay_sales)
    run.show(result.summary, result.failures)
    return result.succeeded()


@command(*REPLAY_OPTIONS)
def rebuild_warehouse(run: Run) -> bool:
    """Rebuild all tables from the archive; fails if the result contains no sales."""
    summary_df = run.replay(recovery.rebuild_warehouse)
    run.show(summary_df)
    return not summary_df.isEmpty()


@command("--warehouse", "--archive")
def audit_archive(run: Run) -> bool:
    """Count archived files and show the latest ones; fails if the archive is empty."""
    objects_df = read_archive(run.spark, run.warehouse.archive_folder, *feeds.FEEDS)
    file_counts_df = archive.archive_audit(objects_df)
    run.show(file_counts_df, archive.get_latest_raw_files(objects_df))
    return not file_counts_df.filter("has_files").isEmpty()


@command("--warehouse", "--run-at")
def diagnose(run: Run) -> None:
    """Summarize load activity and failures for the last 24 hours."""
    recent_jobs_df = jobs.get_recent_jobs(job_log.read_log(run.warehouse), run.run_at)
    run.show(
        jobs.summarize_job_activity(recent_jobs_df),
        jobs.summarize_job_failures(recent_jobs_df),
    )


@command("--warehouse")
def check_constraints(run: Run) -> bool:
    """Check data quality constraints; fails if any row violates one."""
    violations_df = quality.check_constraints(run.warehouse, ALL_RULES).filter(
        "rows_violating > 0"
    )
    run.show(violations_df)
    return violations_df.isEmpty()


@command("--warehouse")
def audit_keys(run: Run) -> bool:
    """Check natural keys for duplicates and nulls; fails if a key with no null columns is duplicated."""
    counts_df = quality.audit_natural_keys(run.warehouse)
    run.show(counts_df.filter("null_key_rows + repeated_rows > 0"))
    return counts_df.filter("repeated_rows > 0").isEmpty()


@command("--warehouse", "--database", "--table", "--connections")
def publish(run: Run) -> None:
    """Publish changes to the product dimension, identity map and both fact tables to a relational database."""
    specs = [PUBLISHED_TABLES[name] for name in run.options.table or PUBLISHED_TABLES]
    publishing.publish(
        run.warehouse,
        database_from_url(run.options.database, run.options.connections),
        specs,
    )


@command("stream", "--warehouse", "--inputs", "--interval")
def stream(run: Run) -> None:
    """Start or resume a streaming job."""
    start_stream, source_spec = STREAMS[run.options.stream]
    start_stream(
        run.warehouse, run.inputs.stream(source_spec), run.options.interval
    ).awaitTermination()


@command()
def list_queries(_run: Run) -> None:
    """List the built-in queries and their descriptions."""
    for name, query_func in sorted(all_queries().items()):
        print(f"{name:30} {query_func.__doc__.splitlines()[0]}")


def _parse_query_arguments(query_func: Callable, assignments: Sequence[str]) -> dict:
    """Parse NAME=VALUE strings into keyword arguments for a query's optional parameters."""
    param_types = {
        p.name: p.annotation
        for p in inspect.signature(query_func).parameters.values()
        if p.default != p.empty
    }
    parsers = {
        datetime: datetime.fromisoformat,
        date: date.fromisoformat,
        date | None: date.fromisoformat,
    }
    raw_args = dict(assignment.partition("=")[::2] for assignment in assignments)
    if not raw_args.keys() <= param_types.keys():
        raise SystemExit(
            f"This query takes: {', '.join(param_types) or 'no arguments'}"
        )
    return {
        name: parsers.get(param_types[name], str)(value)
        for name, value in raw_args.items()
    }


@command("query", "--inputs", "--set", "--output")
def query(run: Run) -> None:
    """Run a built-in query against a folder of tables."""
    queries = all_queries()
    if run.options.query not in queries:
        raise SystemExit(f"Unknown query. Choose from: {', '.join(sorted(queries))}")
    query_func = queries[run.options.query]
    run.deliver(
        query_func(
            run.spark,
            run.options.inputs,
            **_parse_query_arguments(query_func, run.options.set),
        )
    )


@command("statement", "--warehouse", "--output")
def sql(run: Run) -> None:
    """Run a SQL query against the warehouse tables."""
    setup.register_views(run.warehouse)
    run.deliver(run.spark.sql(run.options.statement))


@command("--warehouse", "--inputs")
def export(run: Run) -> None:
    """Export warehouse tables for the built-in queries, to a folder that does not already contain them."""
    setup.export_tables(run.warehouse, run.inputs)


def main(argv: Sequence[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="tillhouse", description=__doc__)
    parser.add_argument(
        "--rows", type=int, default=50, help="how many rows of each report to print"
    )
    subparsers = parser.add_subparsers(required=True, metavar="command")
    for func, options in COMMANDS.items():
        subparser = subparsers.add_parser(
            func.__name__.replace("_", "-"), help=func.__doc__
        )
        subparser.set_defaults(function=func)
        for option in options:
            subparser.add_argument(option, **OPTIONS[option])
    options = parser.parse_args(argv)
    try:
        return int(options.function(Run(options)) is False)
    except (MissingTableError, FileNotFoundError) as error:
        raise SystemExit(str(error)) from None
