"""The mart for a configured as-of date, updated from the event and interaction streams."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from segmentry.functions.timestamps import TimestampLike, to_midnight
from segmentry.operators.activity import union_activity
from segmentry.operators.consent import eligible_customers
from segmentry.operators.frames import create_literal_df
from segmentry.operators.metrics import (
    finalize_metrics,
    compute_metrics_from_activity,
    compute_window_totals,
)
from segmentry.operators.segments import assemble_mart, segment_rules
from segmentry.operators.staging import stage, stage_events, stage_interactions
from segmentry.session import cached
from segmentry.sources.extract import Extract
from segmentry.sources.tables import IncrementalTable, Table
from segmentry.sources.warehouse import Warehouse
from segmentry.streaming.base import StreamJob, write_once


class SegmentsMart(StreamJob):
    """Maintain a mart that matches a batch build over all rows received, after each micro-batch.

    The streaming state is one fixed-size row of window totals per customer. Each
    micro-batch updates the totals and upserts mart rows for the affected customers only.
    """

    name = "customer_segments"

    def __init__(
        self, warehouse: Warehouse, as_of: TimestampLike, interval: str | None = None
    ):
        super().__init__(warehouse, interval)
        self.as_of = to_midnight(as_of)
        self.table = IncrementalTable(self._folder(), ["customer_id"], _get_latest_rows)
        self._metrics = IncrementalTable(
            self._folder("_metrics"), ["customer_id"], _get_latest_rows
        )
        self._eligible = Table(self._folder("_eligible"))

    def start(
        self, events: DataFrame, interactions: DataFrame, extract: Extract
    ) -> StreamingQuery:
        """Consume both streams. Eligibility is recomputed from ``extract`` on every start."""
        stored_as_of = self.table.current().notes.get("as_of")
        if stored_as_of not in (None, self.as_of.isoformat()):
            raise ValueError(
                f"this mart's totals are as of {stored_as_of}; use another warehouse"
            )
        activity = union_activity(
            stage_events(events), stage_interactions(interactions)
        )
        self._admit(
            extract,
            no_activity=create_literal_df(self.spark, [], dict(activity.dtypes)),
        )
        metrics = finalize_metrics(compute_window_totals(activity, self.as_of))
        return self._launch_batches(metrics, self._take, mode="update")

    def read(self) -> DataFrame:
        return self.table.read().drop("batch_id")

    def _admit(self, extract: Extract, no_activity: DataFrame) -> None:
        """Rebuild the mart with one row per eligible customer, using their current metrics."""
        self._eligible.replace(eligible_customers(stage(extract)))
        defaults = compute_metrics_from_activity(
            self._eligible.read(), no_activity, self.as_of
        )
        metrics = _with_batch_id(defaults, -1)
        if self._metrics.exists():
            metrics = _get_latest_rows(metrics.union(self._metrics.read()))
        self.table.replace(self._rows(metrics), {"as_of": self.as_of.isoformat()})

    def _take(self, updates: DataFrame, batch_id: int) -> None:
        # Caching also updates the state store when a batch is replayed and the writes are skipped.
        with cached(_with_batch_id(updates, batch_id)) as metrics:
            write_once(self._metrics, metrics, batch_id)
            write_once(self.table, self._rows(metrics), batch_id)

    def _rows(self, metrics: DataFrame) -> DataFrame:
        return assemble_mart(
            self._eligible.read(), metrics, segment_rules(self.as_of), "inner"
        )


def _with_batch_id(metrics: DataFrame, batch_id: int) -> DataFrame:
    return metrics.withColumn("batch_id", F.lit(batch_id).cast("bigint"))


def _get_latest_rows(rows: DataFrame) -> DataFrame:
    latest = F.max_by(F.struct(*rows.columns), "batch_id").alias("latest")
    return rows.groupBy("customer_id").agg(latest).select("latest.*")
