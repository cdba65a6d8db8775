"""Normalize the event and campaign logs to a common activity schema.

An activity DataFrame has ``customer_id``, ``ts`` and the ``MEASURES``. The measures are
additive counts, so a row can represent a single log record or a daily aggregate,
and the batch, incremental, backfill and streaming jobs share one calculation.
"""

from datetime import timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from segmentry.functions.timestamps import TimestampLike, to_moment
from segmentry.schemas import LOG_DATE, LOG_MONTH

MEASURES = ("events", "logins", "tickets", "delivered", "opened")


def prune_dates_before(
    df: DataFrame, anchor: TimestampLike, days: int | None
) -> DataFrame:
    """Prune dates more than ``days`` before ``anchor`` from the scan, if a date column exists.

    Spark can skip Parquet files using a date filter, but not a ``timestamp_ntz`` filter.
    Callers must still apply their own exact time window.
    """
    if days is None:
        return df
    cutoff = to_moment(anchor).date() - timedelta(days=days)
    for column, start in {LOG_DATE: cutoff, LOG_MONTH: cutoff.replace(day=1)}.items():
        if column in df.columns:
            df = df.filter(F.col(column) >= start)
    return df


def event_activity(events: DataFrame) -> DataFrame:
    """Convert product events with a non-null customer id and timestamp to activity rows."""
    return _select_activity(
        events,
        "event_ts",
        events="true",
        logins="event_type = 'login'",
        tickets="event_type = 'support_ticket'",
    )


def campaign_activity(interactions: DataFrame) -> DataFrame:
    """Convert deliveries and opens with a non-null customer id and timestamp to activity rows."""
    return _select_activity(
        interactions.filter("interaction_type IN ('delivered', 'opened')"),
        "interaction_ts",
        delivered="interaction_type = 'delivered'",
        opened="interaction_type = 'opened'",
    )


def union_activity(events: DataFrame, interactions: DataFrame) -> DataFrame:
    """Union event and campaign activity so that all metrics share one shuffle."""
    return event_activity(events).union(campaign_activity(interactions))


def aggregate_by_day(activity: DataFrame, day: Column | None = None) -> DataFrame:
    """Aggregate activity to at most two rows per customer and date.

    A window ending at midnight includes that instant but not the rest of the day, so
    midnight rows are aggregated separately. Metrics as of any midnight then match those
    from the full logs. Pass ``day`` to bucket dates that do not need to be distinguished.
    """
    day = F.to_date("ts") if day is None else day
    at_midnight = F.expr("ts = CAST(to_date(ts) AS timestamp_ntz)")
    totals = [F.expr(f"sum({measure}) AS {measure}") for measure in MEASURES]
    return (
        activity.groupBy(
            "customer_id", day.alias("day"), at_midnight.alias("at_midnight")
        )
        .agg(F.max("ts").alias("ts"), *totals)
        .drop("day", "at_midnight")
    )


def _select_activity(df: DataFrame, ts_col: str, /, **conditions: str) -> DataFrame:
    counts = [
        f"IF({conditions.get(name, 'false')}, 1L, 0L) AS {name}" for name in MEASURES
    ]
    valid_df = df.filter(f"customer_id IS NOT NULL AND {ts_col} IS NOT NULL")
    return valid_df.selectExpr("customer_id", f"{ts_col} AS ts", *counts)
