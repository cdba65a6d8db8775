"""Load incoming CSV files line by line, so one malformed line does not fail the whole load.

The input is a DataFrame with ``source_name``, ``file_name``, ``line_no`` and
``line_text`` columns; ``read_lines`` builds one from a folder of files.
"""

from collections.abc import Callable, Collection

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from segmentry.functions.parsing import (
    csv_text,
    tokenize_csv_line,
    is_fully_tokenized,
    parse_typed_value,
)
from segmentry.operators.frames import union_all
from segmentry.operators.skew import salted_join
from segmentry.schemas import SOURCE_COLUMNS, TIME_COLUMNS
from segmentry.session import materialize, run_concurrently
from segmentry.sources.blocklist import Blocklist, candidate_customer_ids
from segmentry.sources.folders import Folder
from segmentry.sources.tables import Table
from segmentry.sources.warehouse import LANDING, Warehouse

# Maps each file-based source to its record date or timestamp column.
RECORD_TIME_COLUMNS = {"customers": "signup_date", **TIME_COLUMNS}

RECEIPTS = "receipts"
QUARANTINE = "quarantined_lines"
LOADED_FILES = "loaded_files"

TEXT_OPTIONS = {"lineSep": "\n", "recursiveFileLookup": True}

_FILE_KEYS = ("source_name", "file_name")


def classify_lines(
    lines_df: DataFrame, sources: Collection[str] = tuple(RECORD_TIME_COLUMNS)
) -> DataFrame:
    """Add a ``verdict`` column: unknown_source, header, blank, malformed or loaded.

    Also adds one struct column per source, named after it, with the parsed record of loaded lines.
    """
    text = F.col("line_text")
    tokens = F.col("_tokens")
    source_name = F.col("source_name")
    record_columns, matches_schema = {}, F.lit(False)
    for source in sources:
        columns = SOURCE_COLUMNS[source]
        fields = {
            name: F.get("_fields", position) for position, name in enumerate(columns)
        }
        record = F.struct(
            *(
                parse_typed_value(fields[n], dtype).alias(n)
                for n, dtype in columns.items()
            )
        )
        record_columns[source] = F.when(source_name == source, record)

        is_valid = (source_name == source) & (F.size(tokens) == len(columns))
        for name in (name for name, dtype in columns.items() if dtype != "string"):
            is_valid &= fields[name].isNull() | F.col(source)[name].isNotNull()
        matches_schema |= is_valid
    verdict = (
        F.when(~source_name.isin(*sources), "unknown_source")
        .when(F.col("line_no") == 1, "header")
        .when(text == "", "blank")
        .when(is_fully_tokenized(tokens, text) & matches_schema, "loaded")
        .otherwise("malformed")
    )
    loaded_records = [
        F.expr(f"IF(verdict = 'loaded', {source}, NULL) AS {source}")
        for source in sources
    ]
    return (
        lines_df.withColumn("_tokens", tokenize_csv_line(text))
        .withColumn("_fields", F.transform(tokens, csv_text))
        .withColumns(record_columns)
        .withColumn("verdict", verdict)
        .select(*lines_df.columns, "verdict", *loaded_records)
    )


def select_loaded_records(classified_df: DataFrame, source: str) -> DataFrame:
    """Return the parsed records from one source's loaded lines."""
    return classified_df.filter(
        f"verdict = 'loaded' AND source_name = '{source}'"
    ).select(f"{source}.*")


def select_rejected_lines(classified_df: DataFrame) -> DataFrame:
    """Return malformed and unknown-source lines with their source, file and line number."""
    rejected_df = classified_df.filter("verdict IN ('malformed', 'unknown_source')")
    return rejected_df.select(*_FILE_KEYS, "line_no", "line_text", "verdict")


def load_lines(warehouse: Warehouse, lines_df: DataFrame) -> DataFrame:
    """Load new files and return an audit row for every line ingested so far.

    Files are identified by name and content hash, so a modified file with an existing
    name is loaded as a new file. Records of erased customers get the verdict ``erased``.

    Lines are parsed once, into the receipts table. The typed tables, the quarantine
    table and the loaded files table are derived from it. Each tracks the last load it
    processed, so an interrupted load is completed by the next run. The result has the
    input columns except ``line_text``, the ``verdict``, and the ``customer_id`` and
    ``record_ts`` of loaded lines.
    """
    receipts = warehouse.table(LANDING, RECEIPTS)
    _sync_derived_tables(warehouse, receipts)
    if "line_id" not in lines_df.columns:
        lines_df = lines_df.withColumn("line_id", F.lit(None).cast("bigint"))
    new_lines_df = _filter_new_files(lines_df, warehouse.table(LANDING, LOADED_FILES))
    load_number = last_load(receipts) + 1
    unparsed_text_sql = "IF(verdict = 'loaded', NULL, line_text)"
    classified_df = classify_lines(new_lines_df).withColumns(
        {"line_text": F.expr(unparsed_text_sql), "load_number": F.lit(load_number)}
    )
    flagged_df = Blocklist(warehouse).mark(classified_df, receipt_customer_ids())
    receipts.append(redact_erased_records(flagged_df), {"last_load": load_number})
    _sync_derived_tables(warehouse, receipts)

    summary_columns = {
        "customer_id": _coalesce_across_sources(lambda source: f"{source}.customer_id"),
        "record_ts": _coalesce_across_sources(
            lambda source: f"CAST({source}.{RECORD_TIME_COLUMNS[source]} AS timestamp_ntz)"
        ),
    }
    return (
        receipts.read()
        .withColumns(summary_columns)
        .drop("line_text", *RECORD_TIME_COLUMNS)
    )


def last_load(table: Table) -> int:
    """Return the number of the last load reflected in the table, or 0 if there is none."""
    return table.current().notes.get("last_load", 0)


def receipt_customer_ids() -> list[Column]:
    """Return the candidate customer ID expressions for a row in the receipts table."""
    trimmed_id, padded_id = candidate_customer_ids(
        F.col("consent_registry.customer_id"), "consent_registry"
    )
    raw_id = _coalesce_across_sources(lambda source: f"{source}.customer_id")
    return [F.coalesce(trimmed_id, raw_id), F.coalesce(padded_id, raw_id)]


def redact_erased_records(flagged_df: DataFrame) -> DataFrame:
    """Null out records flagged ``is_erased``, keeping their receipt rows for auditing."""
    redacted_columns = {
        source: F.expr(f"IF(is_erased, NULL, {source})")
        for source in RECORD_TIME_COLUMNS
    }
    verdict = F.expr("IF(is_erased, 'erased', verdict)")
    return flagged_df.withColumns({**redacted_columns, "verdict": verdict}).drop(
        "is_erased"
    )


def read_landing_folder(spark: SparkSession, folder: str) -> DataFrame:
    """Read the files in every ``<folder>/<source>`` subfolder as numbered lines."""
    sources = [
        name
        for name in Folder(spark, folder).names()
        if not name.startswith(("_", "."))
    ]
    if not sources:
        raise FileNotFoundError(f"{folder} has no folder of delivered files")
    return union_all(
        read_lines(spark, f"{folder}/{source}", source) for source in sources
    )


def read_lines(spark: SparkSession, folder: str, source: str) -> DataFrame:
    """Read all files under ``folder`` as numbered lines tagged with ``source``."""
    return add_line_numbers(
        add_file_metadata(spark.read.options(**TEXT_OPTIONS).text(folder), source)
    )


def add_file_metadata(text_df: DataFrame, source: str) -> DataFrame:
    """Add the source name, file path and split offset to batch or streaming text lines."""
    return text_df.select(
        F.lit(source).alias("source_name"),
        F.col("_metadata.file_path").alias("file_name"),
        F.col("_metadata.file_block_start").alias("split_start"),
        F.regexp_replace("value", r"\r\z", "").alias("line_text"),
    )


def add_line_numbers(lines_df: DataFrame) -> DataFrame:
    """Number the lines from ``add_file_metadata`` within each file, across all its splits."""
    indexed_df = lines_df.withColumn("stamp", F.monotonically_increasing_id())
    cumulative_line_count = F.sum("size").over(
        Window.partitionBy("file_name").orderBy("split_start")
    )
    split_offsets_df = (
        lines_df.groupBy("file_name", "split_start")
        .agg(F.count("*").alias("size"))
        .withColumn("before", cumulative_line_count - F.col("size"))
    )
    split_line_no = F.row_number().over(
        Window.partitionBy("file_name", "split_start").orderBy("stamp")
    )
    return indexed_df.join(split_offsets_df, ["file_name", "split_start"]).select(
        *_FILE_KEYS, (F.col("before") + split_line_no).alias("line_no"), "line_text"
    )


def _filter_new_files(lines_df: DataFrame, loaded_files: Table) -> DataFrame:
    """Keep the lines of files that have not been loaded yet and add each file's ``digest``."""
    digest = F.sum(F.xxhash64("line_no", "line_text").cast("decimal(28)")).alias(
        "digest"
    )
    files_df = lines_df.groupBy(*_FILE_KEYS).agg(digest, F.count("*").alias("count"))
    if loaded_files.exists():
        files_df = files_df.join(
            loaded_files.read(), [*_FILE_KEYS, "digest"], "left_anti"
        )
    files_df = materialize(files_df)
    return salted_join(lines_df, files_df.drop("count"), _FILE_KEYS, sizes=files_df)


def _sync_derived_tables(warehouse: Warehouse, receipts: Table) -> None:
    """Append any unprocessed loads to each table derived from the receipts table."""
    latest_load = last_load(receipts)

    def sync_table(name: str) -> None:
        table = warehouse.table(LANDING, name)
        if last_load(table) < latest_load:
            unprocessed_df = receipts.read().filter(
                F.col("load_number") > last_load(table)
            )
            table.append(
                _select_rows_for_table(name, unprocessed_df), {"last_load": latest_load}
            )

    if latest_load:
        run_concurrently(
            warehouse.spark,
            sync_table,
            [*RECORD_TIME_COLUMNS, QUARANTINE, LOADED_FILES],
        )


def _select_rows_for_table(table_name: str, classified_df: DataFrame) -> DataFrame:
    if table_name == QUARANTINE:
        return select_rejected_lines(classified_df)
    if table_name == LOADED_FILES:
        return classified_df.groupBy(*_FILE_KEYS, "digest").agg(
            F.expr("count(*) AS line_count"),
            F.expr("count_if(verdict = 'loaded') AS loaded_count"),
        )
    return select_loaded_records(classified_df, table_name)


def _coalesce_across_sources(build_expr: Callable[[str], str]) -> Column:
    return F.coalesce(*(F.expr(build_expr(source)) for source in RECORD_TIME_COLUMNS))
