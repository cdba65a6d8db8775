"""Predefined data quality jobs that run on a directory of Parquet sources."""

from pyspark.sql import DataFrame, SparkSession

from segmentry.functions.timestamps import TimestampLike
from segmentry.job_inputs import load_staged_extract
from segmentry.operators.segments import preview_segments
from segmentry.operators.staging import stage
from segmentry.plans.build import build
from segmentry.plans.marts import DATED_MART, LIVE_MART
from segmentry.plans.models import METRICS_MODELS, TABLE_NAMES, build_ephemeral_models
from segmentry.quality.audits import find_flag_mismatches, find_out_of_range_metrics
from segmentry.quality.checks import (
    ACCEPTED_VALUES,
    RELATIONSHIPS,
    UNIQUE,
    Tables,
    list_null_rows,
    list_violations,
)
from segmentry.quality.drift import check_drift
from segmentry.quality.freshness import check_freshness
from segmentry.quality.quarantine import Quarantine
from segmentry.quality.report import check_stored_tables
from segmentry.reporting_dates import AS_OF, CLOCK, DRIFT_AS_OF, FRESHNESS_CLOCK
from segmentry.sources.extract import read_extract
from segmentry.sources.warehouse import Warehouse


def dq_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the tables, run all 40 checks on the stored data and count failures per check."""
    warehouse = Warehouse.scratch(spark)
    sources = read_extract(spark, data_dir)
    build(warehouse, sources, as_of=AS_OF, clock=CLOCK, select=TABLE_NAMES, check=False)
    return check_stored_tables(warehouse, CLOCK).table


def dq_freshness(
    spark: SparkSession, data_dir: str, clock: TimestampLike | None = FRESHNESS_CLOCK
) -> DataFrame:
    """Report the freshness of each timestamped source. ``clock=None`` uses the current time."""
    return check_freshness(read_extract(spark, data_dir), clock).table


def dq_unique(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return duplicate key values."""
    return list_violations(_build_models(spark, data_dir), UNIQUE, "key_value")


def dq_not_null(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return rows with a null in a required column."""
    return list_null_rows(_build_models(spark, data_dir))


def dq_relationships(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return customer ids and purpose codes with no matching row in the parent table."""
    return list_violations(
        _build_models(spark, data_dir), RELATIONSHIPS, "orphan_value"
    )


def dq_accepted_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return values that are not in their column's accepted set."""
    return list_violations(_build_models(spark, data_dir), ACCEPTED_VALUES, "bad_value")


def dq_metric_ranges(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return customers with an out-of-range metric in either metrics table."""
    tables = _build_models(spark, data_dir)
    return find_out_of_range_metrics(
        {model.name: tables[model.name] for model in METRICS_MODELS}
    )


def dq_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split the staged sources into valid and quarantined rows, and count rows per outcome."""
    quarantine = Quarantine(Warehouse.scratch(spark))
    quarantine.replace(stage(read_extract(spark, data_dir)))
    return quarantine.summary()


def variant_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return flag mismatches between the live, dated and preview variants at one timestamp."""
    sources = read_extract(spark, data_dir)
    models = build_ephemeral_models(sources, as_of=AS_OF, clock=AS_OF)
    return find_flag_mismatches(
        {
            "live": models[LIVE_MART.name],
            "as_of": models[DATED_MART.name],
            "preview": preview_segments(sources, AS_OF),
        }
    )


def metric_drift(
    spark: SparkSession,
    data_dir: str,
    old: TimestampLike = AS_OF,
    new: TimestampLike = DRIFT_AS_OF,
) -> DataFrame:
    """Report distribution drift for each metric and segment between two as-of dates."""
    return check_drift(load_staged_extract(spark, data_dir), old, new).table


def _build_models(spark: SparkSession, data_dir: str) -> Tables:
    return build_ephemeral_models(read_extract(spark, data_dir), AS_OF, CLOCK)
