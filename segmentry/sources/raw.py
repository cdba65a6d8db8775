"""Raw source tables: each source's latest full extract plus the files landed since."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from segmentry.schemas import SOURCE_COLUMNS
from segmentry.sources.blocklist import Blocklist
from segmentry.sources.csv_files import read_csv
from segmentry.sources.extract import Extract
from segmentry.sources.folders import Folder
from segmentry.sources.landing import (
    RECEIPTS,
    RECORD_TIME_COLUMNS,
    last_load,
    select_loaded_records,
)
from segmentry.sources.warehouse import LANDING, RAW, Warehouse


def load_source_files(warehouse: Warehouse, source_folder: str) -> Extract:
    """Replace the five raw tables with the CSV files in ``source_folder``.

    Each source is either a ``<source>.csv`` file or a ``<source>`` folder of files. If
    any source cannot be read, the load fails and all five tables are left unchanged.
    """
    folder = Folder(warehouse.spark, source_folder)

    def read_source(source: str) -> DataFrame:
        return read_csv(
            warehouse.spark,
            _resolve_source_path(folder, source),
            SOURCE_COLUMNS[source],
        )

    return replace_raw_tables(warehouse, Extract(read_source))


def replace_raw_tables(warehouse: Warehouse, sources: Extract) -> Extract:
    """Write a full extract, excluding erased customers. It supersedes all files landed so far."""
    blocklist = Blocklist(warehouse)
    warehouse.replace_together(
        {(RAW, source): blocklist.screen(df, source) for source, df in sources.items()},
        {"last_load": last_load(warehouse.table(LANDING, RECEIPTS))},
    )
    return read_raw_tables(warehouse)


def read_raw_tables(warehouse: Warehouse) -> Extract:
    """Read each source's latest full extract with subsequent incremental loads applied.

    Landed log and consent rows are appended. Landed customers are upserted: the latest
    record by load number, file name and line position replaces all rows with the same ID.
    """
    receipts = warehouse.table(LANDING, RECEIPTS)

    def read_source(source: str) -> DataFrame:
        table = warehouse.table(RAW, source)
        if source not in RECORD_TIME_COLUMNS or last_load(receipts) == last_load(table):
            return table.read()
        landed_df = receipts.read().filter(F.col("load_number") > last_load(table))
        if source == "customers":
            return _upsert_landed_customers(table.read(), landed_df)
        return (
            table.read()
            .select(*SOURCE_COLUMNS[source])
            .union(select_loaded_records(landed_df, source))
        )

    return Extract(read_source)


def get_raw_version(warehouse: Warehouse, source: str) -> str:
    """Return a version that changes whenever a source's rows in ``read_raw_tables`` may change."""
    table_ids = [(RAW, source), (LANDING, RECEIPTS)]
    return "+".join(
        str(warehouse.table(*table_id).current().number) for table_id in table_ids
    )


def _upsert_landed_customers(existing_df: DataFrame, landed_df: DataFrame) -> DataFrame:
    latest_df = (
        landed_df.filter("customers.customer_id IS NOT NULL")
        .groupBy("customers.customer_id")
        .agg(
            F.expr(
                "max_by(customers, (load_number, file_name, line_no, line_id)) AS latest"
            )
        )
        .select("latest.*")
    )
    null_id_df = select_loaded_records(landed_df, "customers").filter(
        "customer_id IS NULL"
    )
    return (
        existing_df.join(latest_df, "customer_id", "left_anti")
        .union(latest_df)
        .union(null_id_df)
    )


def _resolve_source_path(folder: Folder, source: str) -> str:
    for name in (f"{source}.csv", source):
        if folder.has(name):
            return f"{folder.path}/{name}"
    raise FileNotFoundError(
        f"{folder.path} has neither {source}.csv nor a folder {source}"
    )
