"""Erase customers from the stored sources and models, and record an audit receipt.

Tables are rewritten without the erased customers' rows. As with any write, previous versions
stay on disk until a retention job deletes them, so their paths are also reported.
"""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from segmentry.functions.text import ID_PREFIX
from segmentry.operators.frames import create_literal_df
from segmentry.plans.models import MART_MODELS, METRICS_MODELS, staging_name
from segmentry.session import run_concurrently
from segmentry.sources.blocklist import Blocklist, candidate_customer_ids
from segmentry.sources.landing import (
    RECEIPTS,
    RECORD_TIME_COLUMNS,
    redact_erased_records,
    receipt_customer_ids,
)
from segmentry.sources.warehouse import LANDING, PRIVACY, RAW, STAGING, Warehouse

TableRef = tuple[str, str]

ERASURE_TABLES = (
    *((LANDING, name) for name in (RECEIPTS, *RECORD_TIME_COLUMNS)),
    *((RAW, source) for source in RECORD_TIME_COLUMNS),
    *((STAGING, staging_name(source)) for source in RECORD_TIME_COLUMNS),
    *((model.layer, model.name) for model in METRICS_MODELS + MART_MODELS),
)

_RECEIPT_COLUMNS = {
    "layer": "string",
    "table_name": "string",
    "rows_erased": "bigint",
    "rows_left": "bigint",
    "customers_left": "bigint",
}


@dataclass(frozen=True)
class ErasureManager:
    """Manages customer data erasure for a warehouse."""

    warehouse: Warehouse

    def erase(self, customers_df: DataFrame) -> DataFrame:
        """Permanently erase the given ``customer_id`` values, then store and return the receipt.

        The IDs are blocklisted first, which excludes them from all future loads. Each table
        records its erased row count in the same commit as the rewrite, so a retry after an
        interruption completes the erasure and its receipt covers both attempts.
        """
        blocklist = Blocklist(self.warehouse).table
        metadata = blocklist.current().notes
        erasure_id = metadata.get("erasure", 0) + metadata.get("finished", True)
        ids_df = customers_df.select("customer_id").dropna()
        ids_df = ids_df.union(blocklist.read()) if blocklist.exists() else ids_df
        blocklist.replace(ids_df.distinct(), {"erasure": erasure_id, "finished": False})

        existing_tables = [
            table_ref
            for table_ref in ERASURE_TABLES
            if self.warehouse.table(*table_ref).exists()
        ]
        rows = run_concurrently(
            self.warehouse.spark,
            lambda ref: self._clear(ref, erasure_id),
            existing_tables,
        )
        receipt_df = create_literal_df(self.warehouse.spark, rows, _RECEIPT_COLUMNS)
        receipt_df = self.warehouse.replace(
            PRIVACY, f"receipt_{erasure_id}", receipt_df
        )
        blocklist.note(finished=True)
        return receipt_df

    def remnants(self) -> list[str]:
        """Return the directories that still contain rows of erased customers.

        These are previous versions of any table, which can be deleted, and current
        versions of reports, history tables and streaming outputs, which must be rebuilt.
        """
        residual_paths = []
        for table_ref in self.warehouse.places():
            table = self.warehouse.table(*table_ref)
            if table_ref[0] == PRIVACY or not table.exists():
                continue
            df = table.read()
            if "customer_id" in df.columns or table_ref == (LANDING, RECEIPTS):
                reader = self.warehouse.spark.read.schema(df.schema)
                for name in table.folder.names():
                    path = f"{table.folder.path}/{name}"
                    if not name.startswith("_") and self._count_in(
                        reader.parquet(path), table_ref
                    ):
                        residual_paths.append(path)
        return residual_paths

    def _clear(self, table_ref: TableRef, erasure_id: int) -> tuple:
        table = self.warehouse.table(*table_ref)
        metadata = table.current().notes
        rows_erased = (
            metadata["rows_erased"] if metadata.get("erasure") == erasure_id else 0
        )
        if match_count := self._count_in(table.read(), table_ref):
            rows_erased += match_count
            flagged_df = Blocklist(self.warehouse).mark(
                table.read(), _candidate_id_columns(table_ref)
            )
            retained_df = flagged_df.filter("NOT is_erased").drop("is_erased")
            metadata = {"erasure": erasure_id, "rows_erased": rows_erased}
            if table_ref[0] == LANDING:
                table.replace(
                    (
                        redact_erased_records(flagged_df)
                        if table_ref[1] == RECEIPTS
                        else retained_df
                    ),
                    metadata,
                )
            else:
                self.warehouse.replace(*table_ref, retained_df, metadata)
        elif rows_erased and table_ref[0] != LANDING:
            self.warehouse.enter_in_catalog(*table_ref)
        id_col = (
            receipt_customer_ids()[0]
            if table_ref == (LANDING, RECEIPTS)
            else "customer_id"
        )
        return (
            *table_ref,
            rows_erased,
            *table.read().agg(F.count("*"), F.count_distinct(id_col)).first(),
        )

    def _count_in(self, df: DataFrame, table_ref: TableRef) -> int:
        return (
            Blocklist(self.warehouse)
            .mark(df, _candidate_id_columns(table_ref))
            .filter("is_erased")
            .count()
        )


def _candidate_id_columns(table_ref: TableRef) -> list[Column]:
    """Return a table's candidate customer ID expressions to match against the blocklist."""
    if table_ref == (LANDING, RECEIPTS):
        return receipt_customer_ids()
    if table_ref == (STAGING, staging_name("consent_registry")):
        return candidate_customer_ids(
            F.substr("customer_id", F.lit(len(ID_PREFIX) + 1)), "consent_registry"
        )
    return candidate_customer_ids(F.col("customer_id"), table_ref[1])
