"""Maintain the metrics tables and marts across runs."""

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from segmentry.functions.timestamps import TimestampLike, timestamp
from segmentry.operators.consent import eligible_customers
from segmentry.operators.customers import rejected_customers
from segmentry.operators.merging import changes, require_unique_key, upsert
from segmentry.operators.metrics import compute_customer_metrics
from segmentry.operators.profiles import DATED_PROFILE, LIVE_PROFILE, MetricsProfile
from segmentry.operators.segments import IS_ACTIVE, assemble_mart
from segmentry.plans.rules import Rules
from segmentry.schemas import SEGMENT_FLAGS
from segmentry.sources.extract import Extract
from segmentry.sources.warehouse import FEATURES, QUALITY, Warehouse

MERGE_KEY = "customer_id"


@dataclass(frozen=True)
class Mart:
    """A mart table, its metrics table, and the metrics profile used to compute both."""

    name: str
    metrics_name: str
    profile: MetricsProfile

    @property
    def rejects_name(self) -> str:
        """Name of the quality table holding the customer rows rejected by the last run."""
        return f"{self.name}_rejects"

    def rules(self, warehouse: Warehouse) -> Rules:
        """Return the rules that the stored mart was built with."""
        return Rules(
            **warehouse.table(FEATURES, self.name).current().notes.get("rules", {})
        )

    def rows(
        self,
        staged: Extract,
        as_of: TimestampLike,
        metrics: DataFrame | None = None,
        rules: Rules = Rules(),
    ) -> DataFrame:
        """Compute one run's mart rows from ``metrics`` if given, otherwise from the logs."""
        if metrics is None:
            metrics = compute_customer_metrics(staged, as_of, self.profile)
        eligible = eligible_customers(staged, rules.purpose_codes)
        return assemble_mart(eligible, metrics, rules.conditions(as_of, self.profile))

    def replace_metrics(
        self, warehouse: Warehouse, staged: Extract, as_of: TimestampLike
    ) -> DataFrame:
        """Overwrite the metrics table and return it."""
        metrics = compute_customer_metrics(staged, as_of, self.profile)
        return warehouse.replace(FEATURES, self.metrics_name, metrics)

    def merge(
        self,
        warehouse: Warehouse,
        staged: Extract,
        as_of: TimestampLike,
        metrics: DataFrame | None = None,
        rules: Rules | None = None,
    ) -> DataFrame:
        """Upsert one run's rows by customer id, write the rejected rows, and return the mart.

        The first run creates the table. Upserts never delete: a customer who becomes
        ineligible keeps their last row. Use ``sync`` to delete those rows.

        The stored rules apply unless different ``rules`` are passed. A rule change
        triggers a full refresh, so no rows computed with the old rules remain.
        """
        table = warehouse.table(FEATURES, self.name)
        stored_rules = self.rules(warehouse)
        rules = rules or stored_rules
        merged = self.rows(staged, as_of, metrics, rules)
        if table.exists() and rules.as_note() == stored_rules.as_note():
            merged = upsert(table.read(), merged, MERGE_KEY)
        elif metrics is not None:
            # Rows computed directly from the logs have a unique key by construction.
            merged = require_unique_key(merged, MERGE_KEY)
        rejects = rejected_customers(staged.customers)
        warehouse.replace_together(
            {(FEATURES, self.name): merged, (QUALITY, self.rejects_name): rejects},
            {"rules": rules.as_note()},
        )
        return table.read()

    def sync(
        self, warehouse: Warehouse, staged: Extract, as_of: TimestampLike
    ) -> DataFrame:
        """Sync the mart to one run's rows, deleting unmatched rows, and return the change log.

        The log is written first, then committed as the mart's ``change_log``
        atomically with the new rows, so the two stay consistent.
        """
        table = warehouse.table(FEATURES, self.name)
        source_df = self.rows(staged, as_of, rules=self.rules(warehouse))
        target_df = table.read() if table.exists() else source_df.filter("false")
        changes_df = changes(
            target_df, source_df, MERGE_KEY, ignoring=["as_of_timestamp"]
        )
        part = table.write_part(changes_df)
        synced_df = (
            table.read_parts([part], changes_df.schema)
            .filter("action != 'delete'")
            .drop("action")
        )
        metadata = {
            "side_part": part,
            "change_log_schema": changes_df.schema.jsonValue(),
        }
        warehouse.replace(FEATURES, self.name, synced_df, metadata)
        return self.change_log(warehouse)

    def change_log(self, warehouse: Warehouse) -> DataFrame:
        """Return the action and stored values for each customer from the last ``sync``."""
        table = warehouse.table(FEATURES, self.name)
        metadata = table.current().notes
        if "side_part" not in metadata:
            raise FileNotFoundError(f"{self.name} has never been synced")
        schema = StructType.fromJson(metadata["change_log_schema"])
        return table.read_parts([metadata["side_part"]], schema)


DATED_MART = Mart(
    "fct_customer_segments_date", "int_customer_metrics_date", DATED_PROFILE
)
LIVE_MART = Mart("fct_customer_segments", "int_customer_metrics", LIVE_PROFILE)


def find_stale_rows(
    mart: DataFrame, customers: DataFrame, last_run: TimestampLike
) -> DataFrame:
    """Return customers whose mart row predates the last run, with the reason they were excluded.

    ``customers`` is that run's staged customer table. ``segment_count`` is the
    number of segment flags still set on the stale row.
    """
    customer_stats = customers.groupBy(MERGE_KEY).agg(
        F.expr("count(*) AS row_count"), F.expr(f"bool_or({IS_ACTIVE}) AS is_active")
    )
    return (
        mart.filter(F.col("as_of_timestamp") < timestamp(last_run))
        .join(customer_stats, MERGE_KEY, "left")
        .selectExpr(
            MERGE_KEY,
            "as_of_timestamp",
            """CASE WHEN row_count IS NULL THEN 'gone'
                    WHEN row_count > 1 THEN 'repeated_id'
                    WHEN is_active IS NOT TRUE THEN 'not_active'
                    ELSE 'no_consent' END AS reason""",
            " + ".join(f"int({flag})" for flag in SEGMENT_FLAGS) + " AS segment_count",
        )
    )
