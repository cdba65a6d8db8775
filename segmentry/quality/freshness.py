"""Freshness checks for timestamped sources."""

from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from segmentry.functions.timestamps import (
    TimestampLike,
    get_current_time,
    seconds_between,
    timestamp,
)
from segmentry.operators.frames import union_all
from segmentry.quality.findings import Findings
from segmentry.schemas import TIME_COLUMNS
from segmentry.session import materialize
from segmentry.sources.extract import Extract

WARN_AFTER = timedelta(hours=24)
ERROR_AFTER = timedelta(hours=48)


def compute_source_freshness(
    sources: Extract,
    now: TimestampLike,
    warn_after: timedelta = WARN_AFTER,
    error_after: timedelta = ERROR_AFTER,
) -> DataFrame:
    """Return the age of each log's latest record, with a pass, warn or error status.

    A log with no timestamped records gets the error status.
    """
    latest_df = union_all(
        sources[source].selectExpr(
            f"'{source}' AS source_name", f"max({column}) AS latest_ts"
        )
        for source, column in TIME_COLUMNS.items()
    )
    age = F.col("age_seconds")
    status = (
        F.when(age <= warn_after.total_seconds(), "pass")
        .when(age <= error_after.total_seconds(), "warn")
        .otherwise("error")
    )
    elapsed_seconds = seconds_between(F.col("latest_ts"), timestamp(now)).cast("double")
    return latest_df.withColumn("age_seconds", elapsed_seconds).withColumn(
        "status", status
    )


def check_freshness(sources: Extract, clock: TimestampLike | None = None) -> Findings:
    """Check all sources against one reference time, failing if any has the error status."""
    freshness_df = materialize(
        compute_source_freshness(
            sources, get_current_time(sources.events.sparkSession, clock)
        )
    )
    rows = sorted(
        freshness_df.collect(),
        key=lambda row: list(TIME_COLUMNS).index(row.source_name),
    )
    return Findings(freshness_df, rows, any(row.status == "error" for row in rows))
