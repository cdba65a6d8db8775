"""Backfill a point-in-time daily history of customer metrics."""

from collections.abc import Iterator, Sequence
from datetime import date, timedelta
from math import ceil

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from segmentry.functions.timestamps import TimestampLike, days, timestamp, to_midnight
from segmentry.operators.activity import (
    union_activity,
    aggregate_by_day,
    prune_dates_before,
)
from segmentry.operators.metrics import (
    CAMPAIGN_DAYS,
    TICKET_DAYS,
    compute_metrics_at_anchors,
    append_customer_rows,
)
from segmentry.operators.profiles import DATED_PROFILE
from segmentry.sources.extract import Extract
from segmentry.sources.warehouse import FEATURES, Warehouse

# Maximum dates computed per scan of the logs. An interrupted backfill loses at most one batch.
DATES_PER_PASS = 31

# Approximate upper limit on the (customer, date) aggregates held by one task.
ROWS_PER_TASK = 500_000

_PARTITION_COLUMN = "as_of_date"


def estimate_history_partitions(
    staged: Extract, first: TimestampLike, last: TimestampLike
) -> int:
    """Estimate the number of shuffle partitions for computing a daily history.

    Spark sizes partitions by shuffle bytes, which poorly predict the output row count here.
    Small histories are spread over idle cores, down to a tenth of the usual task size.
    """
    base_partitions = (
        staged.customers.count() * len(_date_range(first, last)) / ROWS_PER_TASK
    )
    cores = staged.customers.sparkSession.sparkContext.defaultParallelism
    return ceil(max(1, base_partitions, min(cores, 10 * base_partitions)))


def compute_daily_metrics(
    staged: Extract, first: TimestampLike, last: TimestampLike
) -> DataFrame:
    """Compute every customer's metrics as of each midnight from ``first`` to ``last``.

    The logs are scanned once and aggregated by day. Daily rows are exploded only after
    the final shuffle, and only to later as-of dates, so no future data leaks in.
    """
    start = timestamp(to_midnight(first))
    end = timestamp(to_midnight(last))
    ts = F.col("ts")
    interactions = prune_dates_before(staged.interactions, first, CAMPAIGN_DAYS)
    activity = union_activity(staged.events, interactions).filter(
        (ts <= end) & ((F.col("events") > 0) | (ts >= start - days(CAMPAIGN_DAYS)))
    )

    # Events before every lookback window only affect recency, so one row per customer is enough.
    tickets_in_window = F.when(
        ts >= start - days(TICKET_DAYS), F.col("tickets")
    ).otherwise(0)
    needs_daily_grain = F.expr("events = 0 OR tickets > 0") | (
        ts >= start - days(DATED_PROFILE.login_days)
    )
    daily = aggregate_by_day(
        activity.withColumn("tickets", tickets_in_window),
        F.when(needs_daily_grain, F.to_date(ts)),
    )

    with_customers = append_customer_rows(
        daily, staged.customers.select("customer_id").distinct()
    )
    repartitioned = with_customers.repartition(
        estimate_history_partitions(staged, first, last), "customer_id"
    )
    return compute_metrics_at_anchors(
        repartitioned, _date_range(first, last), past_only=True
    )


class MetricsHistory:
    """The daily metrics history table, partitioned by date."""

    def __init__(self, warehouse: Warehouse):
        self.table = warehouse.table(FEATURES, "customer_metrics_history")

    def dates(self) -> list[date]:
        """Return the stored partition dates in ascending order."""
        return sorted(map(_parse_partition_date, self.table.current().parts))

    def read(
        self, first: TimestampLike = date.min, last: TimestampLike = date.max
    ) -> DataFrame:
        """Read an inclusive date range, pruning other partitions before listing files."""
        first, last = to_midnight(first).date(), to_midnight(last).date()
        parts = self.table.current().parts
        return self.table.read(
            [part for part in parts if first <= _parse_partition_date(part) <= last]
        )

    def backfill(
        self,
        staged: Extract,
        first: TimestampLike,
        last: TimestampLike,
        only_missing: bool = False,
    ) -> list[date]:
        """Compute and overwrite only the partitions in a date range, and return their dates.

        ``only_missing`` skips existing partitions, which resumes an interrupted backfill.
        """
        skipped_dates = set(self.dates() if only_missing else ())
        pending_dates = [
            day for day in _date_range(first, last) if day not in skipped_dates
        ]
        for start, end in _batch_date_ranges(pending_dates):
            self._replace_dates(compute_daily_metrics(staged, start, end), start, end)
        return pending_dates

    def _replace_dates(self, metrics: DataFrame, first: date, last: date) -> None:
        base = self.table.current()
        with_date = metrics.withColumn(_PARTITION_COLUMN, F.to_date("as_of_timestamp"))
        output_dir = self.table.write_part(with_date, [_PARTITION_COLUMN])
        names = self.table.folder.child(output_dir).names()
        new_parts = [
            f"{output_dir}/{name}"
            for name in names
            if name.startswith(_PARTITION_COLUMN)
        ]
        retained_parts = [
            part
            for part in base.parts
            if not first <= _parse_partition_date(part) <= last
        ]
        self.table.commit(base, retained_parts + new_parts, metrics.schema, None)


def _date_range(first: TimestampLike, last: TimestampLike) -> list[date]:
    first, last = to_midnight(first).date(), to_midnight(last).date()
    if first > last:
        raise ValueError(f"the range starts on {first}, after its end on {last}")
    return [first + timedelta(days=offset) for offset in range((last - first).days + 1)]


def _parse_partition_date(part: str) -> date:
    return date.fromisoformat(part.rsplit("=", 1)[1])


def _batch_date_ranges(dates: Sequence[date]) -> Iterator[tuple[date, date]]:
    """Split sorted dates into contiguous ranges of at most ``DATES_PER_PASS`` days."""
    start = 0
    for position, day in enumerate(dates, start=1):
        is_range_end = position == len(dates) or (dates[position] - day).days > 1
        if is_range_end or position - start == DATES_PER_PASS:
            yield dates[start], day
            start = position
