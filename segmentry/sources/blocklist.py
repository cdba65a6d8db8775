"""The ids of erased customers, which every load keeps out of the warehouse."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from segmentry.functions.text import padded_customer_id, trimmed_customer_id
from segmentry.sources.tables import BROADCAST_KEYS
from segmentry.sources.warehouse import PRIVACY, Warehouse


def candidate_customer_ids(raw_id: Column, source: str) -> list[Column]:
    """Return the customer IDs that a raw ID from ``source`` may resolve to."""
    if source != "consent_registry":
        return [raw_id]
    return [trimmed_customer_id(raw_id), padded_customer_id(F.trim(raw_id))]


class Blocklist:
    """A table of erased customer IDs, broadcast when small enough to avoid shuffling the input."""

    def __init__(self, warehouse: Warehouse):
        self.table = warehouse.table(PRIVACY, "erased_customers")

    def screen(self, rows: DataFrame, source: str = "customers") -> DataFrame:
        """Filter blocklisted customers out of a batch or streaming DataFrame.

        Customer IDs are expected in the raw format of ``source``.
        """
        if "customer_id" not in rows.columns or not self.table.exists():
            return rows
        flagged_df = self.mark(
            rows, candidate_customer_ids(F.col("customer_id"), source)
        )
        return flagged_df.filter("NOT is_erased").drop("is_erased")

    def mark(self, rows: DataFrame, ids: list[Column]) -> DataFrame:
        """Add an ``is_erased`` column that is true when any of ``ids`` is blocklisted."""
        rows = rows.withColumn("is_erased", F.lit(False))
        if not self.table.exists():
            return rows
        erased_ids = self.table.read().toDF("listed")
        if erased_ids.count() <= BROADCAST_KEYS:
            erased_ids = F.broadcast(erased_ids)
        for candidate_id in ids:
            rows = (
                rows.join(erased_ids, candidate_id == F.col("listed"), "left")
                .withColumn("is_erased", F.expr("is_erased OR listed IS NOT NULL"))
                .drop("listed")
            )
        return rows
