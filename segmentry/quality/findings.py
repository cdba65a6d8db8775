"""Result type for data quality checks."""

from dataclasses import dataclass

from pyspark.sql import DataFrame, Row


@dataclass(frozen=True)
class Findings:
    """A quality report as a DataFrame and a small list of collected rows, with a failure flag."""

    table: DataFrame
    rows: list[Row]
    failed: bool
