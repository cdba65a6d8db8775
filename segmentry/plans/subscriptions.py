"""SCD Type 2 history of subscription plans and statuses, built from current-state extracts."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from segmentry.functions.timestamps import TimestampLike, to_midnight
from segmentry.operators.customers import collapse_by_id
from segmentry.operators.frames import create_literal_df, union_all
from segmentry.sources.warehouse import FEATURES, Warehouse

_TABLE_NAME = "subscription_history"
_COLUMNS = {
    "customer_id": "string",
    "subscription_plan": "string",
    "subscription_status": "string",
    "valid_from": "date",
    "valid_to": "date",
}
_TRACKED_COLUMNS = ("subscription_plan", "subscription_status")


class SubscriptionHistory:
    """SCD Type 2 table with one row per customer and period of unchanged plan and status.

    ``valid_from`` is inclusive. ``valid_to`` is exclusive, and null for the current
    record. Both are the dates of the extracts in which the change was observed.
    """

    def __init__(self, warehouse: Warehouse):
        self.warehouse = warehouse
        self._table = warehouse.table(FEATURES, _TABLE_NAME)

    def read(self) -> DataFrame:
        if not self._table.exists():
            return create_literal_df(self.warehouse.spark, [], _COLUMNS)
        return self._table.read()

    def on(self, as_of: TimestampLike) -> DataFrame:
        """Return each customer's plan and status as known on the given date."""
        as_of = f"DATE '{to_midnight(as_of).date()}'"
        valid_df = self.read().filter(
            f"valid_from <= {as_of} AND (valid_to <= {as_of}) IS NOT TRUE"
        )
        return valid_df.select("customer_id", *_TRACKED_COLUMNS)

    def record(self, customers_df: DataFrame, extracted_on: TimestampLike) -> DataFrame:
        """Merge a staged extract and return the history. Each extract date is applied only once.

        Customers missing from the extract have their current record closed. Customers with
        duplicate ids are left unchanged, since none of the duplicates can be trusted.
        """
        extract_date = to_midnight(extracted_on).date().isoformat()
        watermark = self._table.current().notes.get("extracted_on", "")
        if extract_date < watermark:
            raise ValueError(
                f"the history already reaches {watermark}, which is after {extract_date}"
            )
        if extract_date == watermark:
            return self.read()
        history_df = _apply_scd2_snapshot(
            self.read(), customers_df, f"DATE '{extract_date}'"
        )
        return self.warehouse.replace(
            FEATURES, _TABLE_NAME, history_df, {"extracted_on": extract_date}
        )


def _apply_scd2_snapshot(
    history_df: DataFrame, customers_df: DataFrame, date_sql: str
) -> DataFrame:
    tracked_struct = F.struct(*_TRACKED_COLUMNS)
    current_df = history_df.filter("valid_to IS NULL").select(
        "*", tracked_struct.alias("old")
    )
    snapshot_df = collapse_by_id(
        customers_df.select("customer_id", tracked_struct.alias("new"))
    )
    periods_df = (
        current_df.join(snapshot_df, "customer_id", "full")
        .withColumn(
            "moved", F.expr("nvl(row_count, 1) = 1 AND old IS DISTINCT FROM new")
        )
        .selectExpr(
            "customer_id",
            f"""stack(2, old, valid_from, IF(moved, {date_sql}, NULL), IF(moved, new, NULL), {date_sql}, NULL)
                AS (subscription, valid_from, valid_to)""",
        )
        .filter("subscription IS NOT NULL")
        .select("customer_id", "subscription.*", "valid_from", "valid_to")
    )
    return union_all([history_df.filter("valid_to IS NOT NULL"), periods_df])
