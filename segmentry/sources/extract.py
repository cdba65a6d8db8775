"""A container and readers for the five source tables."""

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from segmentry.functions.timestamps import TimestampLike, timestamp
from segmentry.operators.frames import LazyDataFrames
from segmentry.schemas import SOURCE_COLUMNS, TIME_COLUMNS, to_ddl

# Sources delivered as full snapshots, and append-only log sources.
_SNAPSHOT_SOURCES = ("customers", "consent_registry")
LOG_SOURCES = ("product_events", "campaign_interactions")


class Extract(LazyDataFrames):
    """Raw or staged source tables, keyed by source name."""

    def __init__(self, load_table: Callable[[str], DataFrame]):
        super().__init__(SOURCE_COLUMNS, load_table)

    @classmethod
    def of(cls, **tables: DataFrame) -> "Extract":
        """Create an extract from DataFrames keyed by source name."""
        return cls(tables.__getitem__)

    @property
    def customers(self) -> DataFrame:
        return self["customers"]

    @property
    def events(self) -> DataFrame:
        return self["product_events"]

    @property
    def interactions(self) -> DataFrame:
        return self["campaign_interactions"]

    @property
    def consents(self) -> DataFrame:
        return self["consent_registry"]

    @property
    def purposes(self) -> DataFrame:
        return self["consent_purpose_code"]

    def logged_until(self, cutoff: TimestampLike) -> "Extract":
        """Return the extract with only the events and interactions at or before ``cutoff``."""

        def filter_source(source: str) -> DataFrame:
            if source not in LOG_SOURCES:
                return self[source]
            return self[source].filter(F.col(TIME_COLUMNS[source]) <= timestamp(cutoff))

        return Extract(filter_source)


def read_extract(spark: SparkSession, data_dir: str) -> Extract:
    """Read the raw sources from ``<data_dir>/<source>.parquet`` with their declared schemas."""
    return Extract(
        lambda source: _read_source(spark, source, f"{data_dir}/{source}.parquet")
    )


def read_next_extract(spark: SparkSession, data_dir: str) -> Extract:
    """Read the raw sources, taking the later profiles and consent from ``<source>_next.parquet``."""

    def load_table(source: str) -> DataFrame:
        suffix = "_next" if source in _SNAPSHOT_SOURCES else ""
        return _read_source(spark, source, f"{data_dir}/{source}{suffix}.parquet")

    return Extract(load_table)


def _read_source(spark: SparkSession, source: str, path: str) -> DataFrame:
    return spark.read.schema(to_ddl(SOURCE_COLUMNS[source])).parquet(path)
