"""Update metrics incrementally from log batches, reading each batch only once."""

from collections.abc import Sequence

from pyspark.sql import DataFrame

from segmentry.functions.timestamps import TimestampLike, to_midnight
from segmentry.operators.activity import union_activity, aggregate_by_day
from segmentry.operators.metrics import compute_metrics_at_anchors, append_customer_rows
from segmentry.plans.marts import DATED_MART
from segmentry.sources.blocklist import Blocklist
from segmentry.sources.extract import Extract
from segmentry.sources.warehouse import FEATURES, Warehouse


class ActivityStore:
    """Daily activity aggregates per customer, sufficient to compute metrics for any date.

    Daily counts are additive, so batches may arrive out of order and
    late-arriving rows update the totals for their event date.
    """

    def __init__(self, warehouse: Warehouse):
        self.warehouse = warehouse
        self.table = warehouse.table(FEATURES, "daily_activity")

    @property
    def deliveries(self) -> list[str]:
        """Ids of the batches applied so far."""
        return self.table.current().notes.get("deliveries", [])

    def apply(self, batch_id: str, events: DataFrame, interactions: DataFrame) -> bool:
        """Aggregate and append a batch of staged log rows. Return ``False`` if already applied.

        The batch id is committed atomically with the counts, so a retried or
        accidentally replayed batch is counted only once.
        """
        if batch_id in self.deliveries:
            return False
        metadata = {"deliveries": [*self.deliveries, batch_id]}
        daily_activity = aggregate_by_day(union_activity(events, interactions))
        self.table.append(Blocklist(self.warehouse).screen(daily_activity), metadata)
        return True

    def metrics(
        self, customers: DataFrame, dates: Sequence[TimestampLike]
    ) -> DataFrame:
        """Compute every customer's metrics as of each of ``dates`` from the stored aggregates."""
        daily_activity = append_customer_rows(self.table.read(), customers)
        return compute_metrics_at_anchors(
            daily_activity, sorted(set(map(to_midnight, dates)))
        )

    def refresh_mart(self, staged: Extract, as_of: TimestampLike) -> DataFrame:
        """Overwrite the as-of metrics and upsert into their mart, without reading either log."""
        metrics = self.metrics(staged.customers, [as_of])
        stored_metrics = self.warehouse.replace(
            FEATURES, DATED_MART.metrics_name, metrics
        )
        return DATED_MART.merge(self.warehouse, staged, as_of, stored_metrics)
