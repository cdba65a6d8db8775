"""Column profiling, used to verify that a load did not drop or alter data."""

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from segmentry.operators.frames import create_literal_df, count_total_rows, union_all
from segmentry.session import bounded_tasks, materialize

# Each task holds the distinct values of all its columns in memory, at many times the size on disk.
BYTES_PER_TASK = 8 << 20


def profile_columns(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Return row, null and exact distinct counts per column, plus total characters for strings."""
    columns = [(table, *column) for table, df in tables.items() for column in df.dtypes]

    def build_stack_expr(index: int, name: str, dtype: str) -> str:
        """Put dates and timestamps in a separate column, since casting them to string is slow."""
        if dtype in ("date", "timestamp_ntz"):
            return f"{index}, string(NULL), `{name}`::timestamp_ntz"
        return f"{index}, string(`{name}`), NULL::timestamp_ntz"

    def unpivot_table(table: str) -> DataFrame:
        exprs = [
            build_stack_expr(index, *column)
            for index, (column_table, *column) in enumerate(columns)
            if column_table == table
        ]
        return tables[table].selectExpr(
            f"stack({len(exprs)}, {', '.join(exprs)}) AS (number, text, ts)"
        )

    stats_df = (
        union_all(map(unpivot_table, tables))
        .groupBy("number", "text", "ts")
        .agg(F.count("*").alias("copies"))
        .groupBy("number")
        .agg(
            F.expr("sum(copies) AS row_count"),
            F.expr("sum(IF(text IS NULL AND ts IS NULL, copies, 0)) AS null_count"),
            F.expr("count(text) + count(ts) AS distinct_count"),
            F.expr("sum(copies * length(text)) AS total_chars"),
        )
    )
    with bounded_tasks(
        stats_df.sparkSession, BYTES_PER_TASK, count_total_rows(tables.values())
    ):
        stats_df = materialize(stats_df)
    metadata_df = create_literal_df(
        stats_df.sparkSession,
        [(index, *column) for index, column in enumerate(columns)],
        {
            "number": "int",
            "table_name": "string",
            "column_name": "string",
            "kind": "string",
        },
    )
    return (
        metadata_df.join(stats_df, "number", "left")
        .fillna(0)
        .withColumn("total_chars", F.expr("IF(kind = 'string', total_chars, NULL)"))
        .drop("number", "kind")
    )
