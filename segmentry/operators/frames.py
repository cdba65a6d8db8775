"""Helpers for creating and combining DataFrames."""

import json
from collections.abc import Callable, Iterable, Iterator, Mapping, Sequence
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from segmentry.schemas import to_ddl


class LazyDataFrames(Mapping[str, DataFrame]):
    """Mapping of names to DataFrames, each loaded on first access."""

    def __init__(self, names: Iterable[str], loader: Callable[[str], DataFrame]):
        self._frames: dict[str, DataFrame | None] = dict.fromkeys(names)
        self._open_frame = loader

    def __getitem__(self, name: str) -> DataFrame:
        if self._frames[name] is None:
            self._frames[name] = self._open_frame(name)
        return self._frames[name]

    def __iter__(self) -> Iterator[str]:
        return iter(self._frames)

    def __len__(self) -> int:
        return len(self._frames)


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with nulls."""
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs)


def count_total_rows(dfs: Iterable[DataFrame]) -> int:
    """Count the rows across all DataFrames in a single job."""
    return union_all(df.select() for df in dfs).count()


def create_literal_df(
    spark: SparkSession, rows: Iterable[Sequence], schema: Mapping[str, str]
) -> DataFrame:
    """Create a small DataFrame as a query plan literal, so reading it starts no Python worker."""
    payload = json.dumps(
        [dict(zip(schema, row, strict=True)) for row in rows], default=str
    )
    parsed = F.from_json(
        F.lit(payload), f"array<struct<{to_ddl(schema)}>>", {"mode": "FAILFAST"}
    )
    return spark.range(1, numPartitions=1).select(F.inline(parsed))


def append_null_row(df: DataFrame) -> DataFrame:
    """Append an all-null row so that downstream reports show zeros for empty input."""
    return union_all([df, df.sparkSession.range(1, numPartitions=1).select()])
