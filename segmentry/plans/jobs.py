"""Predefined build jobs that run on a folder of Parquet sources.

Each job writes its tables to a scratch warehouse and returns rows read back from it.
"""

from dataclasses import astuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from segmentry.functions.timestamps import TimestampLike, get_current_time, to_midnight
from segmentry.job_inputs import (
    landing_lines,
    load_next_staged_extract,
    load_staged_extract,
)
from segmentry.operators.frames import create_literal_df, union_all
from segmentry.operators.staging import stage
from segmentry.plans.backfill import MetricsHistory
from segmentry.plans.build import build, build_with_quality_gates
from segmentry.plans.daily import DAILY_MODELS, run_daily_pipeline
from segmentry.plans.marts import DATED_MART, LIVE_MART, Mart, find_stale_rows
from segmentry.plans.models import (
    VIEW_NAMES,
    publish_views,
    replace_staging_table,
    read_models,
)
from segmentry.plans.rules import Rules
from segmentry.plans.subscriptions import SubscriptionHistory
from segmentry.reporting_dates import (
    AS_OF,
    CLOCK,
    DAILY_AS_OF,
    EXTRACT_DATES,
    FIRST_CLOCK,
    HISTORY_DATES,
    NEXT_AS_OF,
    PREVIOUS_MONTH_END,
)
from segmentry.schemas import MARKETING_PURPOSES, MART_COLUMNS, SEGMENT_FLAGS
from segmentry.session import run_concurrently
from segmentry.sources.extract import read_extract, read_next_extract
from segmentry.sources.raw import replace_raw_tables
from segmentry.sources.warehouse import FEATURES, SHARED, Warehouse

MARKETING_RULES = Rules(
    thresholds={"high_value_engagement": 3, "high_value_open_rate": 0.20},
    purpose_codes=MARKETING_PURPOSES,
    added_segments={"support_heavy": "support_tickets_last_90_days >= 2"},
)


def stage_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the customer staging table, lowercasing the plan and status."""
    return _build_staging_table(spark, data_dir, "customers")


def stage_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the product event staging table, lowercasing the event type."""
    return _build_staging_table(spark, data_dir, "product_events")


def stage_interactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the campaign interaction staging table, lowercasing the channel and funnel stage."""
    return _build_staging_table(spark, data_dir, "campaign_interactions")


def stage_consents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the consent staging table, normalising customer ids to match the other tables."""
    return _build_staging_table(spark, data_dir, "consent_registry")


def stage_purposes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the staging table for the consent purpose lookup."""
    return _build_staging_table(spark, data_dir, "consent_purpose_code")


def metrics_as_of(
    spark: SparkSession, data_dir: str, as_of: TimestampLike = AS_OF
) -> DataFrame:
    """Compute every customer's rolling metrics as of the given date."""
    staged = load_staged_extract(spark, data_dir)
    return DATED_MART.replace_metrics(
        Warehouse.scratch(spark), staged, to_midnight(as_of)
    )


def metrics_live(
    spark: SparkSession, data_dir: str, clock: TimestampLike | None = CLOCK
) -> DataFrame:
    """Compute every customer's rolling metrics at ``clock``; ``None`` uses the current time."""
    staged = load_staged_extract(spark, data_dir)
    return LIVE_MART.replace_metrics(
        Warehouse.scratch(spark), staged, get_current_time(spark, clock)
    )


def segments_as_of(
    spark: SparkSession, data_dir: str, as_of: TimestampLike = AS_OF
) -> DataFrame:
    """Build the main mart: eligible customers with metrics and segment flags as of a date."""
    staged = load_staged_extract(spark, data_dir)
    return DATED_MART.merge(Warehouse.scratch(spark), staged, to_midnight(as_of))


def segments_live(
    spark: SparkSession, data_dir: str, clock: TimestampLike | None = CLOCK
) -> DataFrame:
    """Build the live mart at ``clock``; ``None`` uses the current time."""
    staged = load_staged_extract(spark, data_dir)
    return LIVE_MART.merge(
        Warehouse.scratch(spark), staged, get_current_time(spark, clock)
    )


def mart_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the as-of mart from the first extract, then upsert the next extract's results."""
    warehouse = Warehouse.scratch(spark)
    DATED_MART.merge(warehouse, load_staged_extract(spark, data_dir), AS_OF)
    return DATED_MART.merge(
        warehouse, load_next_staged_extract(spark, data_dir), NEXT_AS_OF
    )


def mart_upsert_live(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the live mart after two scheduled runs, each on the data available at run time."""
    warehouse = Warehouse.scratch(spark)
    runs = {
        FIRST_CLOCK: read_extract(spark, data_dir).logged_until(FIRST_CLOCK),
        CLOCK: read_next_extract(spark, data_dir),
    }
    for clock, sources in runs.items():
        staged = stage(sources)
        metrics = LIVE_MART.replace_metrics(warehouse, staged, clock)
        LIVE_MART.merge(warehouse, staged, clock, metrics)
    return warehouse.read(FEATURES, LIVE_MART.name)


def mart_sync(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sync the mart to the next extract, deleting ineligible customers; return the change log."""
    warehouse = Warehouse.scratch(spark)
    DATED_MART.merge(warehouse, load_staged_extract(spark, data_dir), AS_OF)
    change_log = DATED_MART.sync(
        warehouse, load_next_staged_extract(spark, data_dir), NEXT_AS_OF
    )
    return change_log.select("customer_id", "action", "as_of_timestamp", *SEGMENT_FLAGS)


def stale_mart_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report customers left in the mart after an upsert who are no longer eligible, and why."""
    customers = load_next_staged_extract(spark, data_dir).customers
    return find_stale_rows(mart_upsert(spark, data_dir), customers, NEXT_AS_OF)


def shared_views(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build both metrics tables and both marts, and return the union of their shared views."""
    warehouse = Warehouse.scratch(spark)
    staged = load_staged_extract(spark, data_dir)
    as_of_by_mart = {DATED_MART: AS_OF, LIVE_MART: CLOCK}

    def build_mart(mart: Mart) -> None:
        metrics = mart.replace_metrics(warehouse, staged, as_of_by_mart[mart])
        mart.merge(warehouse, staged, as_of_by_mart[mart], metrics)

    run_concurrently(spark, build_mart, as_of_by_mart)
    publish_views(warehouse)
    views = read_models(warehouse, VIEW_NAMES)
    combined = union_all(
        df.withColumn("view_name", F.lit(name)) for name, df in views.items()
    )
    return combined.select("view_name", *MART_COLUMNS)


def gated_build(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each model's outcome in quality-gated builds with 0% and 2% failure thresholds."""

    def run_build(allowed_percent: int) -> list[tuple]:
        warehouse = Warehouse.scratch(spark)
        sources = read_extract(spark, data_dir)
        result = build_with_quality_gates(
            warehouse, sources, allowed_percent, as_of=AS_OF, clock=CLOCK
        )
        return [
            (allowed_percent, name, *astuple(o)) for name, o in result.outcomes.items()
        ]

    strict, tolerant = run_concurrently(spark, run_build, (0, 2))
    schema = {
        "allowed_percent": "int",
        "model_name": "string",
        "status": "string",
        "row_count": "bigint",
        "failed_checks": "bigint",
    }
    return create_literal_df(spark, strict + tolerant, schema)


def dated_build(
    spark: SparkSession, data_dir: str, as_of: TimestampLike = PREVIOUS_MONTH_END
) -> DataFrame:
    """Return the as-of mart after rebuilding only it and its metrics for a different date."""
    warehouse = Warehouse.scratch(spark)
    sources = read_extract(spark, data_dir)
    dated_models = [DATED_MART.metrics_name, DATED_MART.name]
    build(
        warehouse, sources, as_of=AS_OF, clock=CLOCK, select=DAILY_MODELS, check=False
    )
    build(warehouse, as_of=as_of, clock=CLOCK, select=dated_models)
    return warehouse.read(FEATURES, DATED_MART.name)


def landing_to_mart(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the mart from the next extract, then run the daily pipeline on the landing files."""
    warehouse = Warehouse.scratch(spark)
    raw_tables = replace_raw_tables(warehouse, read_next_extract(spark, data_dir))
    DATED_MART.merge(warehouse, stage(raw_tables), NEXT_AS_OF)
    run_daily_pipeline(
        warehouse, landing_lines(spark, data_dir), DAILY_AS_OF, check=False
    )
    return warehouse.read(FEATURES, DATED_MART.name)


def mart_rule_change(
    spark: SparkSession, data_dir: str, rules: Rules = MARKETING_RULES
) -> DataFrame:
    """Return the mart's shared view after rebuilding only the mart with different rules."""
    warehouse = Warehouse.scratch(spark)
    view = f"shared_{DATED_MART.name}"
    sources = read_extract(spark, data_dir)
    build(warehouse, sources, as_of=AS_OF, select=[*DAILY_MODELS, view], check=False)
    build(warehouse, as_of=AS_OF, select=[DATED_MART.name], rules=rules, check=False)
    return warehouse.read(SHARED, view)


def metrics_backfill(
    spark: SparkSession,
    data_dir: str,
    dates: tuple[TimestampLike, TimestampLike] = HISTORY_DATES,
) -> DataFrame:
    """Backfill daily customer metrics for a date range and read them from the history table."""
    history = MetricsHistory(Warehouse.scratch(spark))
    history.backfill(load_staged_extract(spark, data_dir), *dates)
    return history.read(*dates)


def subscription_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build each customer's plan and status history from the two extracts."""
    history = SubscriptionHistory(Warehouse.scratch(spark))
    first_date, second_date = EXTRACT_DATES
    history.record(load_staged_extract(spark, data_dir).customers, first_date)
    return history.record(
        load_next_staged_extract(spark, data_dir).customers, second_date
    )


def _build_staging_table(spark: SparkSession, data_dir: str, source: str) -> DataFrame:
    return replace_staging_table(
        Warehouse.scratch(spark), read_extract(spark, data_dir), source
    )
