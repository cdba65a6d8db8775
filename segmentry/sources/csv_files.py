"""Read and write UTF-8 CSV files with headers, preserving values on a round trip.

Quoting follows RFC 4180, whitespace is preserved and an empty field means null, so
the empty string is the only value that does not round-trip.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from segmentry.schemas import to_ddl
from segmentry.sources.folders import Folder

# Spark's CSV reader uses one task per file, since a field may contain line breaks. That is faster
# up to this size; a source with a larger file is read in splits, with identical results.
BYTES_PER_TASK = 256 << 20

_DIALECT = {
    "header": True,
    "encoding": "UTF-8",
    "escape": '"',
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
    "dateFormat": "yyyy-MM-dd",
}
_WRITE_OPTIONS = {
    **_DIALECT,
    "timestampNTZFormat": "yyyy-MM-dd HH:mm:ss.SSSSSS",
    "emptyValue": "",
    # Split large partitions across files, since small files are faster to read back.
    "maxRecordsPerFile": 200_000,
}
_GZIP_OPTIONS = {"compression": "gzip", "zlib.compress.level": "BEST_SPEED"}
_READ_OPTIONS = {
    **_DIALECT,
    "timestampNTZFormat": "yyyy-MM-dd HH:mm:ss[.SSSSSS]",
    "multiLine": True,
    "mode": "FAILFAST",
    "enforceSchema": False,
    "unescapedQuoteHandling": "RAISE_ERROR",
}


def write_csv(
    rows: DataFrame,
    path: str,
    partition_by: Sequence[str] = (),
    compressed: bool = False,
) -> None:
    """Write CSV files with headers to a new folder, gzipped (``.gz``) if ``compressed``."""
    options = _WRITE_OPTIONS | (_GZIP_OPTIONS if compressed else {})
    rows.write.partitionBy(*partition_by).options(**options).csv(path)


def read_csv(spark: SparkSession, path: str, columns: Mapping[str, str]) -> DataFrame:
    """Read a CSV file or folder. A header mismatch or a malformed value fails the job."""
    if Folder(spark, path).size_of() > BYTES_PER_TASK:
        file_sizes = spark.read.format("binaryFile").load(path).select("length")
        if not file_sizes.filter(F.col("length") > BYTES_PER_TASK).isEmpty():
            return _read_multiline_csv(spark, path, columns)
    return spark.read.schema(to_ddl(columns)).options(**_READ_OPTIONS).csv(path)


def _read_multiline_csv(
    spark: SparkSession, path: str, columns: Mapping[str, str]
) -> DataFrame:
    """Read lines in parallel and reassemble multiline records.

    Quotes come in pairs, so a multiline record runs from one line with an odd quote count to
    the next. Counting those lines per split shows which splits start inside a quoted field.
    """
    text_df = spark.read.text(path, lineSep="\n")
    partition_columns = text_df.columns[1:]
    data_columns = {
        name: data_type
        for name, data_type in columns.items()
        if name not in partition_columns
    }
    lines = text_df.selectExpr(
        "*",
        "_metadata.file_path AS file",
        "_metadata.file_block_start AS split",
        """(octet_length(value) - octet_length(replace(value, '"'))) % 2 AS odd""",
    )
    file_window = Window.partitionBy("file").orderBy("split")
    splits = (
        lines.groupBy("file", "split")
        .agg(F.sum("odd").alias("odd"))
        .select(
            "file",
            "split",
            (F.sum("odd").over(file_window) - F.col("odd")).alias("odd_before"),
        )
    )
    split_window = Window.partitionBy("file", "split").orderBy("stamp")
    lines = (
        lines.withColumn("stamp", F.monotonically_increasing_id())
        .join(splits, ["file", "split"])
        .withColumn("place", F.row_number().over(split_window))
        .withColumn("odd_so_far", F.col("odd_before") + F.sum("odd").over(split_window))
    )
    # Key single-line records by split and position, and multiline records by their index in the file.
    is_single_line = "odd = 0 AND odd_so_far % 2 = 0"
    record_key = f"IF({is_single_line}, array(split, place), array(-1, (odd_so_far + 1) DIV 2)) AS record"
    record_text = (
        "array_join(sort_array(collect_list((split, place, value))).value, '\\n')"
    )
    records = lines.groupBy("file", *partition_columns, F.expr(record_key)).agg(
        F.regexp_replace(F.expr(record_text), r"\r\z", "").alias("value"),
        F.sum("odd").alias("odd"),
    )

    value = F.col("value")
    is_header = F.expr("record = array(0L, 1L)")
    header_mismatch = (
        F.lower(F.replace(value, F.lit('"'))) != ",".join(data_columns).lower()
    )
    is_malformed = (is_header & header_mismatch) | (F.col("odd") == 1)
    error_message = F.format_string("wrong header or unclosed quote in %s", "file")
    is_data = F.when(is_malformed, F.raise_error(error_message)).otherwise(
        ~is_header & (value != "")
    )
    options = {name: str(setting) for name, setting in _READ_OPTIONS.items()}
    parsed_df = records.filter(is_data).withColumn(
        "parsed", F.from_csv(value, to_ddl(data_columns), options)
    )
    typed_columns = [F.col(name).cast(data_type) for name, data_type in columns.items()]
    return parsed_df.select("parsed.*", *partition_columns).select(typed_columns)
