"""Command-line interface: ``python -m segmentry <command> --warehouse <folder> ...``.

The exit status is 1 when a check, quality gate, audit or freshness rule fails, so that a
scheduler can react, and 2 when the arguments or inputs are invalid.
"""

import argparse
import importlib
import inspect
import json
import logging
from collections.abc import Callable, Sequence
from pathlib import Path

from pyspark.sql import DataFrame

from segmentry.analytics.experiments import measure_lift
from segmentry.audiences import explorer
from segmentry.audiences.exports import (
    DeltaExport,
    export_audience,
    export_mart,
    load_audience,
)
from segmentry.compliance.erasure import ErasureManager
from segmentry.functions.timestamps import to_midnight, to_moment
from segmentry.learning.propensity import backtest_churn, score_active_customers
from segmentry.learning.scorecards import StoredModel
from segmentry.operators.staging import stage
from segmentry.plans.backfill import MetricsHistory
from segmentry.plans.build import BuildResult, build, resume
from segmentry.plans.daily import run_daily
from segmentry.plans.incremental import ActivityStore
from segmentry.plans.marts import DATED_MART
from segmentry.plans.models import (
    MODELS,
    TABLE_NAMES,
    publish_views,
    read_staging_tables,
)
from segmentry.plans.rules import Rules
from segmentry.quality.drift import check_drift
from segmentry.quality.findings import Findings
from segmentry.quality.freshness import check_freshness
from segmentry.quality.quarantine import Quarantine
from segmentry.quality.report import check_stored_tables
from segmentry.quality.rule_audit import audit_stored_mart
from segmentry.schemas import SEGMENTS
from segmentry.session import build_session, materialize
from segmentry.sources.csv_files import read_csv
from segmentry.sources.extract import read_extract
from segmentry.sources.landing import RECORD_TIME_COLUMNS, load_lines, read_lines
from segmentry.sources.raw import load_source_files, read_raw_tables
from segmentry.sources.warehouse import FEATURES, REPORTING, Warehouse
from segmentry.streaming.launch import STREAM_JOBS, start_stream_job
from segmentry.streaming.timeliness import Timeliness

JOB_PACKAGES = (
    "sources",
    "operators",
    "plans",
    "quality",
    "audiences",
    "compliance",
    "analytics",
    "learning",
)

Arguments = argparse.Namespace


def discover_jobs() -> dict[str, Callable[..., DataFrame]]:
    """Return the public ``(spark, data_dir)`` functions in the ``jobs`` modules, keyed by name."""
    modules = (
        importlib.import_module(f"segmentry.{package}.jobs") for package in JOB_PACKAGES
    )
    return {
        name: job
        for module in modules
        for name, job in inspect.getmembers(module, inspect.isfunction)
        if job.__module__ == module.__name__ and not name.startswith("_")
    }


def load_command(warehouse: Warehouse, args: Arguments) -> None:
    """Replace the raw tables with the five CSV sources."""
    load_source_files(warehouse, args.sources)


def land_command(warehouse: Warehouse, args: Arguments) -> None:
    """Load new CSV files line by line, quarantining malformed lines."""
    receipts_df = load_lines(
        warehouse, read_lines(warehouse.spark, args.files, args.source)
    )
    receipts_df.groupBy("source_name", "verdict").count().show(truncate=False)


def build_command(warehouse: Warehouse, args: Arguments) -> bool:
    """Build, merge, publish and check the models."""
    option_names = ("as_of", "clock", "select", "allowed_percent", "rules")
    options = {name: getattr(args, name) for name in option_names}
    return _print_build(build(warehouse, source_folder=args.sources, **options))


def daily_command(warehouse: Warehouse, args: Arguments) -> bool:
    """Ingest new CSV files and refresh staging, metrics and the configured-date mart."""
    return _print_build(run_daily(warehouse, args.landing, args.as_of))


def resume_command(warehouse: Warehouse, args: Arguments) -> bool:
    """Resume an interrupted build."""
    return _print_build(resume(warehouse))


def publish_command(warehouse: Warehouse, args: Arguments) -> None:
    """Publish the four shared views over the stored tables."""
    publish_views(warehouse)


def check_command(warehouse: Warehouse, args: Arguments) -> bool:
    """Run data quality checks on all or selected stored tables."""
    return _print_findings(check_stored_tables(warehouse, args.clock, args.select))


def freshness_command(warehouse: Warehouse, args: Arguments) -> bool:
    """Check the freshness of the loaded sources."""
    return _print_findings(check_freshness(read_raw_tables(warehouse), args.clock))


def audit_command(warehouse: Warehouse, args: Arguments) -> bool:
    """Audit the configured-date mart against the expected segment rules and store the findings."""
    audit = audit_stored_mart(
        warehouse, read_staging_tables(warehouse), intended=args.rules or Rules()
    )
    for flag_name, finding, customer_count in audit.rows:
        print(f"{flag_name} {finding}: {customer_count} customers")
    return audit.failed


def drift_command(warehouse: Warehouse, args: Arguments) -> bool:
    """Check each metric and segment for distribution drift between two as-of dates."""
    return _print_findings(
        check_drift(read_staging_tables(warehouse), args.old, args.new, args.limit)
    )


def lift_command(warehouse: Warehouse, args: Arguments) -> None:
    """Write treatment vs. control lift to the holdout_lift report and print the exclusions."""
    assignments_df = warehouse.spark.read.parquet(args.assignments)
    lift = measure_lift(
        assignments_df, read_staging_tables(warehouse), args.cutoff, args.period_days
    )
    warehouse.replace(REPORTING, "holdout_lift", lift.effects)
    lift.left_out.show()


def erase_command(warehouse: Warehouse, args: Arguments) -> None:
    """Permanently erase customers; print the receipt and any paths still containing their rows."""
    erasure_manager = ErasureManager(warehouse)
    erasure_manager.erase(
        read_csv(warehouse.spark, args.ids, {"customer_id": "string"})
    ).show(50, False)
    for path in erasure_manager.remnants():
        print(path)


def quarantine_command(warehouse: Warehouse, args: Arguments) -> None:
    """Split the staging tables into valid and quarantined rows."""
    quarantine = Quarantine(warehouse)
    quarantine.replace(read_staging_tables(warehouse))
    quarantine.summary().orderBy("table_name", "outcome").show(50, truncate=False)


def sync_command(warehouse: Warehouse, args: Arguments) -> None:
    """Refresh the configured-date mart, removing customers who are no longer eligible."""
    change_log_df = DATED_MART.sync(
        warehouse, read_staging_tables(warehouse), args.as_of
    )
    change_log_df.groupBy("action").count().show()


def ingest_command(warehouse: Warehouse, args: Arguments) -> None:
    """Add a batch of events and interactions to the daily activity store and refresh the mart."""
    store = ActivityStore(warehouse)
    batch = stage(read_extract(warehouse.spark, args.delivery))
    if not store.apply(args.id, batch.events, batch.interactions):
        print(f"delivery {args.id} had been added before")
    store.refresh_mart(read_staging_tables(warehouse), args.as_of)


def backfill_command(warehouse: Warehouse, args: Arguments) -> None:
    """Backfill the daily metrics history for a date range."""
    history = MetricsHistory(warehouse)
    staged = read_staging_tables(warehouse)
    written_dates = history.backfill(staged, args.first, args.last, args.only_missing)
    print(f"{len(written_dates)} dates written")


def explore_command(warehouse: Warehouse, args: Arguments) -> None:
    """Summarise a filtered audience from a mart export, falling back to a preview if none exists."""
    audience = load_audience(
        warehouse.spark, args.export, read_raw_tables(warehouse), args.as_of
    )
    print(f"{audience.origin}, data through {audience.data_through}")
    customers_df = materialize(audience.customers)
    audience_filter = _build_audience_filter(args)
    explorer.get_facet_values(customers_df).show(truncate=False)
    explorer.segment_reach(customers_df).show(truncate=False)
    explorer.audience_kpis(audience_filter.apply(customers_df)).orderBy(
        "segment_name"
    ).show(truncate=False)
    explorer.get_audience_records(customers_df, audience_filter).show()


def export_command(warehouse: Warehouse, args: Arguments) -> None:
    """Export a filtered audience from the configured-date mart and print the output path."""
    mart_df = warehouse.read(FEATURES, DATED_MART.name)
    print(export_audience(mart_df, _build_audience_filter(args), args.to).folder.path)


def export_mart_command(warehouse: Warehouse, args: Arguments) -> None:
    """Export the full configured-date mart for the explorer and print the output path."""
    print(export_mart(warehouse.read(FEATURES, DATED_MART.name), args.to).folder.path)


def export_changes_command(warehouse: Warehouse, args: Arguments) -> None:
    """Export segment membership changes since the last export and print the output path."""
    delta_export = DeltaExport(warehouse.spark, args.to)
    delta_export.export(warehouse.read(FEATURES, DATED_MART.name))
    print(delta_export.location(delta_export.last_delivery))


def train_churn_command(warehouse: Warehouse, args: Arguments) -> None:
    """Train and save the churn model, and backtest it on the 30 days from the as-of date."""
    model = StoredModel(warehouse, "churn")
    backtest_churn(read_staging_tables(warehouse), args.as_of, model)
    print(model.quality())


def score_churn_command(warehouse: Warehouse, args: Arguments) -> None:
    """Score active customers with the saved churn model and write the churn_scores report."""
    model = StoredModel(warehouse, "churn")
    scores_df = score_active_customers(
        read_staging_tables(warehouse), args.as_of, model
    )
    warehouse.replace(REPORTING, "churn_scores", scores_df)


def stream_command(warehouse: Warehouse, args: Arguments) -> None:
    """Run a streaming job over the files that land in <feeds>/<source>."""
    timeliness = Timeliness(args.lateness_days, args.clock)
    query = start_stream_job(
        args.job, warehouse, args.feeds, args.interval, args.as_of, timeliness
    )
    query.awaitTermination()


def run_command(warehouse: Warehouse, args: Arguments) -> None:
    """Run a built-in job on a directory of Parquet sources and store its result as a report."""
    result_df = discover_jobs()[args.job](warehouse.spark, args.data)
    warehouse.replace(REPORTING, args.job, result_df).show()


def superseded_command(warehouse: Warehouse, args: Arguments) -> None:
    """List the directories no longer referenced by any table."""
    for path in warehouse.superseded():
        print(path)


def make_parser() -> argparse.ArgumentParser:
    """Build a parser with one subcommand per handler, using its docstring as the help text."""
    parser = argparse.ArgumentParser(
        "segmentry", description="Audience segmentation on Spark."
    )
    subparsers = parser.add_subparsers(required=True, metavar="command")

    def add_command(name: str, handler: Callable) -> Callable:
        help_text = inspect.getdoc(handler)
        subparser = subparsers.add_parser(name, help=help_text, description=help_text)
        subparser.add_argument(
            "--warehouse", required=True, help="the folder that holds the tables"
        )
        subparser.add_argument(
            "--namespace", default="segmentry", help="prefix of the catalog databases"
        )
        subparser.set_defaults(handler=handler)
        return subparser.add_argument

    def add_filter_options(add_option: Callable) -> Callable:
        add_option("--segment", choices=SEGMENTS)
        add_option("--plans", nargs="*")
        add_option("--statuses", nargs="*")
        add_option("--min-open-rate", type=float, default=0.0)
        return add_option

    date_kwargs = {"type": to_midnight, "metavar": "YYYY-MM-DD"}
    clock_kwargs = {
        "type": to_moment,
        "help": "pin the clock to this time instead of reading it",
    }
    rules_kwargs = {
        "type": _read_rules,
        "help": "JSON: thresholds, purpose_codes, added_segments",
    }

    add_command("load", load_command)(
        "--sources", required=True, help="folder of the CSV sources"
    )

    add_option = add_command("land", land_command)
    add_option("--source", required=True, choices=RECORD_TIME_COLUMNS)
    add_option("--files", required=True, help="folder of the delivered files")

    add_option = add_command("build", build_command)
    add_option("--sources", help="load this folder of CSV sources first")
    add_option("--as-of", required=True, **date_kwargs)
    add_option("--clock", **clock_kwargs)
    add_option("--rules", **rules_kwargs)
    add_option(
        "--select",
        nargs="+",
        choices=MODELS,
        metavar="MODEL",
        help="build only these models",
    )
    add_option(
        "--gate",
        dest="allowed_percent",
        nargs="?",
        type=float,
        const=0.0,
        metavar="PERCENT",
        help="skip what depends on a model with more failing rows than this (default 0)",
    )

    add_option = add_command("daily", daily_command)
    add_option(
        "--landing",
        required=True,
        help="folder with a subfolder of CSV files per source",
    )
    add_option("--as-of", required=True, **date_kwargs)

    add_command("resume", resume_command)
    add_command("publish", publish_command)

    add_option = add_command("check", check_command)
    add_option("--clock", **clock_kwargs)
    add_option(
        "--select", nargs="+", choices=TABLE_NAMES, default=TABLE_NAMES, metavar="MODEL"
    )

    add_command("freshness", freshness_command)("--clock", **clock_kwargs)
    add_command("audit", audit_command)("--rules", **rules_kwargs)

    add_option = add_command("drift", drift_command)
    add_option("--old", required=True, **date_kwargs)
    add_option("--new", required=True, **date_kwargs)
    add_option(
        "--limit",
        type=float,
        default=0.1,
        help="the greatest stability index that passes",
    )

    add_option = add_command("lift", lift_command)
    add_option(
        "--assignments", required=True, help="Parquet table of the campaigns' groups"
    )
    add_option(
        "--cutoff",
        required=True,
        help="leave out groups drawn after this date",
        **date_kwargs,
    )
    add_option("--period-days", type=int, default=14)

    add_command("erase", erase_command)(
        "--ids", required=True, help="CSV with a column customer_id"
    )
    add_command("quarantine", quarantine_command)
    add_command("sync", sync_command)("--as-of", required=True, **date_kwargs)

    add_option = add_command("ingest", ingest_command)
    add_option(
        "--delivery", required=True, help="folder with both logs as <source>.parquet"
    )
    add_option(
        "--id", required=True, help="a name by which the delivery is recognised again"
    )
    add_option("--as-of", required=True, **date_kwargs)

    add_option = add_command("backfill", backfill_command)
    add_option("--first", required=True, **date_kwargs)
    add_option("--last", required=True, **date_kwargs)
    add_option(
        "--only-missing",
        action="store_true",
        help="leave the dates that are already stored",
    )

    add_option = add_filter_options(add_command("explore", explore_command))
    add_option(
        "--export", required=True, help="where to look for an export of the mart"
    )
    add_option("--as-of", required=True, help="the date of the preview", **date_kwargs)

    output_kwargs = {"required": True, "help": "the export's folder"}
    add_filter_options(add_command("export", export_command))("--to", **output_kwargs)
    add_command("export-mart", export_mart_command)("--to", **output_kwargs)
    add_command("export-changes", export_changes_command)("--to", **output_kwargs)

    add_command("train-churn", train_churn_command)(
        "--as-of", required=True, **date_kwargs
    )
    add_command("score-churn", score_churn_command)(
        "--as-of", required=True, **date_kwargs
    )

    add_option = add_command("stream", stream_command)
    add_option("job", choices=STREAM_JOBS)
    add_option(
        "--feeds", required=True, help="folder with a subfolder of files per source"
    )
    add_option(
        "--interval",
        help='keep running, with a batch every so often, such as "1 minute"',
    )
    add_option("--as-of", **date_kwargs)
    add_option("--lateness-days", type=int, default=Timeliness.lateness_days)
    add_option("--clock", **clock_kwargs)

    add_option = add_command("run", run_command)
    add_option(
        "job",
        choices=sorted(discover_jobs()),
        metavar="JOB",
        help="one of: %(choices)s",
    )
    add_option("--data", required=True, help="folder of <source>.parquet tables")

    add_command("superseded", superseded_command)
    return parser


def main(argv: Sequence[str] | None = None) -> int:
    """Run one command and return its exit status."""
    parser = make_parser()
    args = parser.parse_args(argv)
    logging.basicConfig(format="%(name)s: %(message)s")
    logging.getLogger("segmentry").setLevel(logging.INFO)
    try:
        failed = args.handler(
            Warehouse(build_session(), args.warehouse, args.namespace), args
        )
    except (ValueError, FileNotFoundError) as exc:
        parser.error(str(exc))
    return 1 if failed else 0


def _read_rules(path: str) -> Rules:
    try:
        return Rules(**json.loads(Path(path).read_text(encoding="utf-8")))
    except (OSError, TypeError, ValueError) as exc:
        raise argparse.ArgumentTypeError(str(exc)) from exc


def _build_audience_filter(args: Arguments) -> explorer.AudienceFilter:
    return explorer.AudienceFilter(
        args.segment, args.plans, args.statuses, args.min_open_rate
    )


def _print_build(result: BuildResult) -> bool:
    for name, outcome in result.outcomes.items():
        print(f"{outcome.status:8}{name}")
    for row in result.failed_checks:
        print(
            f"{row.check_name} on {row.table_name}.{row.column_name}: {row.failures} failures"
        )
    return result.failed


def _print_findings(findings: Findings) -> bool:
    findings.table.show(len(findings.rows), truncate=False)
    return findings.failed
