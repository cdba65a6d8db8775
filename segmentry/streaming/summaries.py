"""Streaming jobs that aggregate incrementally across micro-batches.

Late rows must never be dropped, so a state store would have to retain every
key indefinitely. These jobs use no state store: each micro-batch is aggregated
independently and merged into the stored table, which is their only state.
"""

from abc import abstractmethod

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from segmentry.functions.text import quoted_list
from segmentry.functions.timestamps import hour_start
from segmentry.operators.consent import filter_known_consents
from segmentry.operators.frames import union_all
from segmentry.operators.staging import (
    STAGERS,
    stage_consents,
    stage_events,
    stage_interactions,
)
from segmentry.plans.models import staging_name
from segmentry.quality.checks import ACCEPTED_VALUES, UNIQUE, get_checks
from segmentry.schemas import (
    FUNNEL_STAGES,
    MARKETING_PURPOSES,
    SOURCE_COLUMNS,
    TIME_COLUMNS,
)
from segmentry.session import materialize
from segmentry.sources.tables import IncrementalTable, Table
from segmentry.sources.warehouse import Warehouse
from segmentry.streaming.base import StreamJob, write_once


class SummaryJob(StreamJob):
    """Base class for jobs that maintain one table of running aggregates."""

    keys: tuple[str, ...]

    def __init__(self, warehouse: Warehouse, interval: str | None = None):
        super().__init__(warehouse, interval)
        self.table = IncrementalTable(self._folder(), self.keys, self.fold)

    @staticmethod
    @abstractmethod
    def fold(df: DataFrame) -> DataFrame:
        """Aggregate a DataFrame with the table's schema to one row per key."""

    def read(self) -> DataFrame:
        return self.table.read()

    def _take(self, batch: DataFrame, batch_id: int) -> None:
        write_once(self.table, batch, batch_id)


class HourlyFunnel(SummaryJob):
    """Maintain funnel counts per hour, campaign and channel."""

    name = "campaign_hourly"
    keys = ("hour_start", "campaign_id", "channel")

    def start(self, interactions: DataFrame) -> StreamingQuery:
        stage_counts = (
            stage_interactions(interactions)
            .filter("interaction_ts IS NOT NULL")
            .select(
                hour_start(F.col("interaction_ts")).alias("hour_start"),
                "campaign_id",
                "channel",
                *(
                    F.expr(f"IF(interaction_type = '{s}', 1L, 0L) AS {s}")
                    for s in FUNNEL_STAGES
                ),
            )
        )
        return self._launch_batches(stage_counts, self._take)

    @staticmethod
    def fold(df: DataFrame) -> DataFrame:
        totals = [F.expr(f"sum({stage}) AS {stage}") for stage in FUNNEL_STAGES]
        return df.groupBy(*HourlyFunnel.keys).agg(*totals)


class ConsentState(SummaryJob):
    """Track each customer's consented purposes and first and last consent timestamps.

    Row size is bounded by the number of purposes in the lookup table.
    """

    name = "consent_state"
    keys = ("customer_id",)

    def start(self, consents: DataFrame, purposes: DataFrame) -> StreamingQuery:
        grants = (
            filter_known_consents(stage_consents(consents), purposes)
            .filter("customer_id IS NOT NULL")
            .selectExpr(
                "customer_id",
                "array(purpose_code) AS purposes",
                "consent_ts AS first_consent_ts",
                "consent_ts AS last_consent_ts",
            )
        )
        return self._launch_batches(grants, self._take)

    @staticmethod
    def fold(df: DataFrame) -> DataFrame:
        return (
            df.withColumn("purpose_code", F.explode("purposes"))
            .groupBy("customer_id")
            .agg(
                F.expr("sort_array(collect_set(purpose_code)) AS purposes"),
                F.expr("min(first_consent_ts) AS first_consent_ts"),
                F.expr("max(last_consent_ts) AS last_consent_ts"),
            )
        )

    def read(self) -> DataFrame:
        marketing_purposes = f"array({quoted_list(MARKETING_PURPOSES)})"
        return self.table.read().selectExpr(
            "customer_id",
            "bigint(size(purposes)) AS purpose_count",
            f"arrays_overlap(purposes, {marketing_purposes}) AS has_marketing_consent",
            "first_consent_ts",
            "last_consent_ts",
        )


class EventDedup(SummaryJob):
    """Deduplicate events by id, recording the number of occurrences in ``copies``.

    The earliest event is kept regardless of arrival order. Rows with a null id are quarantined.
    """

    name = "unique_events"
    keys = ("event_id",)

    # Keep the first duplicate when ordered by these columns, ascending with nulls last.
    PRECEDENCE = ("event_ts", "customer_id", "event_type", "event_properties")

    def __init__(self, warehouse: Warehouse, interval: str | None = None):
        super().__init__(warehouse, interval)
        self.quarantine = Table(self._folder("_quarantine"))

    def start(self, events: DataFrame) -> StreamingQuery:
        return self._launch_batches(stage_events(events), self._take)

    @staticmethod
    def fold(df: DataFrame) -> DataFrame:
        sort_fields = ", ".join(
            f"{c} IS NULL AS lacks_{c}, {c}" for c in EventDedup.PRECEDENCE
        )
        key, *value_columns = SOURCE_COLUMNS["product_events"]
        return (
            df.groupBy(key)
            .agg(
                F.expr(f"min(struct({sort_fields})) AS kept"),
                F.expr("sum(copies) AS copies"),
            )
            .select(key, *(f"kept.{column}" for column in value_columns), "copies")
        )

    def _take(self, batch: DataFrame, batch_id: int) -> None:
        write_once(self.quarantine, batch.filter("event_id IS NULL"), batch_id)
        valid_events = batch.filter("event_id IS NOT NULL").selectExpr(
            "*", "1L AS copies"
        )
        write_once(self.table, valid_events, batch_id)


class QualityMonitor(SummaryJob):
    """Track data quality counters and the latest timestamp per source and date."""

    name = "quality_monitor"
    keys = ("source_name", "log_date")

    COUNTERS = ("row_count", "null_ids", "null_customers", "orphans", "bad_values")

    def start(
        self, events: DataFrame, interactions: DataFrame, customers: DataFrame
    ) -> StreamingQuery:
        known_ids = materialize(
            customers.selectExpr("customer_id", "true AS is_known").distinct()
        )

        def write(batch: DataFrame, batch_id: int) -> None:
            self._take(self._count(batch, known_ids), batch_id)

        logs = {"product_events": events, "campaign_interactions": interactions}
        return self._launch_batches(
            union_all(self._judge(*log) for log in logs.items()), write
        )

    @staticmethod
    def fold(df: DataFrame) -> DataFrame:
        totals = [
            F.expr(f"sum({counter}) AS {counter}")
            for counter in QualityMonitor.COUNTERS
        ]
        return df.groupBy(*QualityMonitor.keys).agg(
            *totals, F.max("latest_ts").alias("latest_ts")
        )

    @staticmethod
    def _judge(source: str, df: DataFrame) -> DataFrame:
        """Flag row-level violations of the source's declared checks."""
        tables = [staging_name(source)]
        (unique_check,) = get_checks(tables, UNIQUE)
        has_bad_value = " OR ".join(
            check.suspicion for check in get_checks(tables, ACCEPTED_VALUES)
        )
        return STAGERS[source](df).selectExpr(
            f"'{source}' AS source_name",
            "customer_id",
            f"{TIME_COLUMNS[source]} AS ts",
            f"{unique_check.column} IS NULL AS lacks_id",
            f"{has_bad_value} AS has_bad_value",
        )

    @staticmethod
    def _count(flagged_df: DataFrame, known_ids: DataFrame) -> DataFrame:
        """Compute counters per customer and date, aggregating before the join to reduce skew."""
        return (
            flagged_df.groupBy(
                "source_name", F.to_date("ts").alias("log_date"), "customer_id"
            )
            .agg(
                F.expr("count(*) AS row_count"),
                F.expr("count_if(lacks_id) AS null_ids"),
                F.expr("count_if(customer_id IS NULL) AS null_customers"),
                F.expr("count_if(has_bad_value) AS bad_values"),
                F.expr("max(ts) AS latest_ts"),
            )
            .join(known_ids, "customer_id", "left")
            .withColumn(
                "orphans", F.expr("IF(is_known, 0, row_count - null_customers)")
            )
            .drop("customer_id", "is_known")
        )
