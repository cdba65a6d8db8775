"""Follow-up triggers for messages that were delivered but not opened in time."""

from collections.abc import Sequence
from datetime import date, datetime, timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from segmentry.functions.timestamps import TimestampLike, timestamp, to_moment
from segmentry.operators.frames import create_literal_df
from segmentry.operators.messages import (
    MESSAGE_KEYS,
    RESPONSE_HOURS,
    deliveries_and_opens,
    delivery_outcomes,
)
from segmentry.operators.staging import stage_interactions
from segmentry.session import cached
from segmentry.sources.folders import Folder
from segmentry.sources.tables import Table
from segmentry.sources.warehouse import Warehouse
from segmentry.streaming.base import write_once
from segmentry.streaming.timeliness import (
    IN_THE_FUTURE,
    TOO_LATE,
    ClosingJob,
    Timeliness,
)

_RESPONSE_WINDOW = timedelta(hours=RESPONSE_HOURS)
_TRIGGER_COLUMNS = {
    **dict.fromkeys(MESSAGE_KEYS, "string"),
    "delivered_ts": "timestamp_ntz",
    "due_ts": "timestamp_ntz",
}


class _Backlog(Table):
    """Pending rows partitioned by date, with reads pruned to ``first`` through ``last``.

    Only those partitions are read, so earlier ones are dropped during compaction.
    """

    def __init__(self, folder: Folder, first: date, last: date):
        super().__init__(folder)
        self._first = f"day={first}"
        self._last = f"day={last}"

    def write_part(
        self, rows: DataFrame, partition_by: Sequence[str] = (), prefix: str = "rows"
    ) -> str:
        return super().write_part(
            rows.withColumn("day", F.to_date("ts")), ["day"], prefix
        )

    def read_parts(self, parts: Sequence[str], schema: StructType | str) -> DataFrame:
        partitions = [
            (part, day) for part in parts for day in self.folder.child(part).names()
        ]
        paths_in_range = [
            f"{part}/{day}"
            for part, day in partitions
            if self._first <= day <= self._last
        ]
        return super().read_parts(paths_in_range, schema)


class UnopenedDeliveries(ClosingJob):
    """Emits one follow-up trigger per delivery that is not opened within 72 hours.

    A stream-stream join would match every delivery of a high-volume account with
    every one of its opens. Instead, recent deliveries and opens are buffered in a table,
    and each delivery is evaluated once, when its due time is older than the allowed
    lateness. If ``until`` is set, deliveries due after that time are not evaluated.
    """

    name = "unopened_deliveries"

    def __init__(
        self,
        warehouse: Warehouse,
        until: TimestampLike | None = None,
        interval: str | None = None,
        limits: Timeliness = Timeliness(),
    ):
        super().__init__(warehouse, interval, limits)
        self.until = datetime.max if until is None else to_moment(until)

    @property
    def settled_through(self) -> datetime | None:
        """The due time up to which all deliveries have been evaluated."""
        watermark = self.table.current().notes.get("settled_through")
        return watermark and to_moment(watermark)

    def start(self, interactions_df: DataFrame) -> StreamingQuery:
        responses_df = deliveries_and_opens(stage_interactions(interactions_df))
        return self._launch_batches(responses_df, self._take)

    def settle(self, cutoff: TimestampLike) -> None:
        """Evaluate the deliveries due by ``cutoff``, assuming all earlier rows have arrived.

        The running job calls this automatically; call it between runs once the input has ended.
        """
        watermark = self.settled_through
        cutoff = min(to_moment(cutoff), self.until)
        if not self._waiting().exists() or (watermark and cutoff <= watermark):
            return
        ts, cutoff_ts = F.col("ts"), timestamp(cutoff)
        pending_df = (
            self._waiting(cutoff.date())
            .read()
            .filter(self._is_unsettled() & (ts <= cutoff_ts))
        )
        unopened_df = (
            delivery_outcomes(pending_df)
            .filter("NOT opened")
            .select(
                *MESSAGE_KEYS,
                ts.alias("delivered_ts"),
                (ts + _RESPONSE_WINDOW).alias("due_ts"),
            )
            .filter(F.col("due_ts") <= cutoff_ts)
        )
        self.table.append(unopened_df, {"settled_through": cutoff.isoformat()})

    def read(self) -> DataFrame:
        if not self.table.exists():
            return create_literal_df(self.spark, [], _TRIGGER_COLUMNS)
        return self.table.read()

    def _take(self, batch_df: DataFrame, batch_id: int) -> None:
        is_future = self.limits.is_in_the_future(F.col("ts"))
        rejection_reason = F.when(is_future, IN_THE_FUTURE).when(
            ~self._is_unsettled(), TOO_LATE
        )
        with cached(batch_df.withColumn("reason", rejection_reason)) as classified_df:
            on_time_df = classified_df.filter("reason IS NULL").drop("reason")
            write_once(
                self.set_aside, classified_df.filter("reason IS NOT NULL"), batch_id
            )
            write_once(self._waiting(), on_time_df, batch_id)
            max_event_ts = on_time_df.agg(F.max("ts")).first()[0]
        if max_event_ts:
            self.settle(
                max_event_ts - timedelta(days=self.limits.lateness_days, microseconds=1)
            )

    def _waiting(self, last: date = date.max) -> _Backlog:
        watermark = self.settled_through
        first = (watermark - _RESPONSE_WINDOW).date() if watermark else date.min
        return _Backlog(self._folder("_waiting"), first, last)

    def _is_unsettled(self) -> Column:
        """Return a filter for deliveries not yet evaluated and the opens that could match them."""
        watermark = self.settled_through
        return (
            F.col("ts") > timestamp(watermark - _RESPONSE_WINDOW)
            if watermark
            else F.lit(True)
        )
