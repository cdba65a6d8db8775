"""Streaming jobs that detect gaps in customer activity: visits and dormancy.

Both use session windows with a watermark, so only open sessions are kept in state.
Results are exact as long as every row arrives within the lateness ``Timeliness``
allows. A later row is still counted if its own session window would be open, though
it cannot merge into a closed session; otherwise it is quarantined.
"""

from abc import abstractmethod
from datetime import date, timedelta

from pyspark.sql import DataFrame, GroupedData
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from segmentry.functions.timestamps import TimestampLike, to_midnight, watermark_time
from segmentry.operators.frames import create_literal_df, union_all
from segmentry.operators.segments import Thresholds
from segmentry.operators.staging import stage_events
from segmentry.session import cached, setting
from segmentry.sources.warehouse import Warehouse
from segmentry.streaming.base import write_once
from segmentry.streaming.timeliness import (
    IN_THE_FUTURE,
    TOO_LATE,
    ClosingJob,
    Timeliness,
)

# Merges sessions within each partition before the shuffle, reducing skew from high-volume accounts.
_MERGE_BEFORE_SHUFFLE = (
    "spark.sql.streaming.sessionWindow.merge.sessions.in.local.partition"
)

# When disabled, Spark uses the same watermark to close sessions and to drop late rows.
_LAGGING_WATERMARK = "spark.sql.streaming.statefulOperator.allowMultiple"


class SessionWindowJob(ClosingJob):
    """Base class for jobs that append each closed session window to a table exactly once.

    The watermark advances on events from any customer, or when the input is declared complete.
    If the source limits files per batch, let the job catch up before declaring it complete.

    Attributes:
        time: SQL expression that derives the event time from ``ts``.
        gap: inactivity gap after which a session ends.
        grace: extra time a session stays open beyond the allowed lateness.
    """

    columns: dict[str, str]
    time: str
    gap: timedelta
    grace: timedelta

    def start(self, events_df: DataFrame) -> StreamingQuery:
        timestamped_df = self._timed(events_df)
        sessions = (
            timestamped_df.filter("time IS NOT NULL")
            .withWatermark("time", _format_interval(self._delay))
            .groupBy(
                "customer_id", F.session_window("time", _format_interval(self.gap))
            )
        )
        closed_sessions_df = self._summarise(sessions).select(
            F.struct(*self.columns).alias("closed")
        )
        with (
            setting(self.spark, _MERGE_BEFORE_SHUFFLE, "true"),
            setting(self.spark, _LAGGING_WATERMARK, "false"),
        ):
            return self._launch_batches(
                union_all([timestamped_df, closed_sessions_df]), self._take
            )

    def read(self) -> DataFrame:
        if not self.table.exists():
            return create_literal_df(self.spark, [], self.columns)
        return self.table.read()

    def declare_complete(self, cutoff: TimestampLike) -> None:
        """Declare that all events up to the end of the ``cutoff`` date have landed.

        The next batch closes the sessions that ended by then, without waiting for late rows.
        """
        self._declare(to_midnight(cutoff).date(), extra_days=0)

    def declare_ended(self) -> None:
        """Declare that the stream has ended permanently, so the next batch closes all sessions."""
        self._declare(date.max, extra_days=1)

    def _declare(self, cutoff: date, extra_days: int) -> None:
        declarations_folder = self._folder("_declarations")
        file_name = f"{cutoff}_{extra_days}.json"
        if not declarations_folder.has(file_name):
            declarations_folder.write_json(
                file_name, {"through": str(cutoff), "extra_days": extra_days}
            )

    @property
    def _delay(self) -> timedelta:
        return timedelta(days=self.limits.lateness_days) + self.grace

    @abstractmethod
    def _summarise(self, sessions: GroupedData) -> DataFrame:
        """Aggregate the sessions this job reports into its output ``columns``."""

    def _timed(self, events_df: DataFrame) -> DataFrame:
        """Add the ``time`` column used for watermarking, which is null for future-dated events.

        Each completeness declaration becomes a heartbeat row with no customer or ``ts``,
        timestamped far enough ahead to advance the watermark to the end of the declared date.
        """
        declarations_df = self.spark.readStream.schema(
            "through date, extra_days int"
        ).json(self._folder("_declarations").create().path)
        heartbeats_df = declarations_df.selectExpr(
            f"(through + extra_days + {self.limits.lateness_days + 1})::timestamp_ntz AS time"
        )
        is_not_future = ~self.limits.is_in_the_future(F.col("ts"))
        timestamped_df = (
            stage_events(events_df)
            .selectExpr("event_id", "customer_id", "event_type", "event_ts AS ts")
            .filter("customer_id IS NOT NULL AND ts IS NOT NULL")
            .withColumn("time", F.when(is_not_future, F.expr(self.time)))
        )
        return union_all([timestamped_df, heartbeats_df]).withColumn(
            "time", watermark_time(F.col("time"))
        )

    def _take(self, batch_df: DataFrame, batch_id: int) -> None:
        """Write a micro-batch's closed sessions and quarantine late or future-dated events."""
        max_event_millis = self.set_aside.current().notes.get("newest_millis", 0)
        is_late = (
            F.col("time") + self.gap
            <= F.timestamp_millis(F.lit(max_event_millis)) - self._delay
        )
        rejection_reason = F.when(F.isnull("time"), IN_THE_FUTURE).when(
            is_late, TOO_LATE
        )
        with cached(batch_df):
            write_once(
                self.table,
                batch_df.filter("closed IS NOT NULL").select("closed.*"),
                batch_id,
            )
            rejected_df = batch_df.withColumn("reason", rejection_reason).dropna(
                subset=["ts", "reason"]
            )
            max_event_millis = max(
                max_event_millis,
                batch_df.agg(F.max(F.unix_millis("time"))).first()[0] or 0,
            )
            metadata = {"newest_millis": max_event_millis}
            write_once(
                self.set_aside, rejected_df.drop("time", "closed"), batch_id, metadata
            )


class Visits(SessionWindowJob):
    """Groups each customer's events into visits, which end after 30 minutes of inactivity."""

    name = "visits"
    columns = {
        "customer_id": "string",
        "session_start": "timestamp_ntz",
        "session_end": "timestamp_ntz",
        "event_count": "bigint",
        "login_count": "bigint",
    }
    time = "ts"
    gap = timedelta(minutes=30)
    # Keep a visit open for an event that arrives exactly at the lateness limit.
    grace = timedelta(seconds=1)

    def _summarise(self, sessions: GroupedData) -> DataFrame:
        return sessions.agg(
            F.expr("min(ts) AS session_start"),
            F.expr("max(ts) AS session_end"),
            F.expr("count(ts) AS event_count"),
            F.expr("count_if(event_type = 'login') AS login_count"),
        ).filter("event_count > 0")


class DormancyAlerts(SessionWindowJob):
    """Emits an alert whenever a customer has no events for 30 days after their last active date.

    Alerts do not wait for the customer's next event. If ``until`` is set, alerts
    due after that date are not emitted.
    """

    name = "dormancy_alerts"
    columns = {
        "customer_id": "string",
        "last_active_date": "date",
        "dormant_on": "date",
    }
    time = "to_date(ts)::timestamp_ntz"
    # A date is complete once the latest event date is a full day past the allowed lateness.
    grace = timedelta(days=1)

    def __init__(
        self,
        warehouse: Warehouse,
        until: TimestampLike | None = None,
        quiet_days: int = Thresholds.dormant_from_days,
        interval: str | None = None,
        limits: Timeliness = Timeliness(),
    ):
        super().__init__(warehouse, interval, limits)
        self.until = until and to_midnight(until).date()
        self.gap = timedelta(days=quiet_days)

    def _summarise(self, sessions: GroupedData) -> DataFrame:
        alerts_df = (
            sessions.agg(F.expr("to_date(max(ts)) AS last_active_date"))
            .filter("last_active_date IS NOT NULL")
            .withColumn("dormant_on", F.date_add("last_active_date", self.gap.days))
        )
        return (
            alerts_df.filter(F.col("dormant_on") <= self.until)
            if self.until
            else alerts_df
        )


def _format_interval(duration: timedelta) -> str:
    return f"{duration.total_seconds():.0f} seconds"
