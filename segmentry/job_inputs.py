"""Input loaders for the built-in jobs, reading from a directory of Parquet sources."""

from pyspark.sql import DataFrame, SparkSession

from segmentry.operators.segments import customer_segments
from segmentry.operators.staging import stage
from segmentry.reporting_dates import AS_OF, NEXT_AS_OF
from segmentry.schemas import ASSIGNMENT_COLUMNS, LINE_COLUMNS, to_ddl
from segmentry.sources.extract import Extract, read_extract, read_next_extract


def load_staged_extract(spark: SparkSession, data_dir: str) -> Extract:
    """Read and stage the initial extract."""
    return stage(read_extract(spark, data_dir))


def load_next_staged_extract(spark: SparkSession, data_dir: str) -> Extract:
    """Read and stage the next extract."""
    return stage(read_next_extract(spark, data_dir))


def landing_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the raw lines of landing files that have not been ingested yet."""
    return spark.read.schema(to_ddl(LINE_COLUMNS)).parquet(
        f"{data_dir}/landing_lines.parquet"
    )


def holdout_assignments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the stored treatment and control assignments for each campaign."""
    path = f"{data_dir}/holdout_assignments.parquet"
    return spark.read.schema(to_ddl(ASSIGNMENT_COLUMNS)).parquet(path)


def current_mart(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the segment mart at the configured ``AS_OF`` date for downstream reporting jobs."""
    return customer_segments(load_staged_extract(spark, data_dir), AS_OF)


def build_next_mart(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the segment mart from the next extract at ``NEXT_AS_OF``."""
    return customer_segments(load_next_staged_extract(spark, data_dir), NEXT_AS_OF)
