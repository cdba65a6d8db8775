"""Predefined ingestion jobs that run on a folder of Parquet sources."""

from pyspark.sql import DataFrame, SparkSession

from segmentry.job_inputs import landing_lines
from segmentry.sources.landing import load_lines
from segmentry.sources.warehouse import Warehouse


def landing_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the landing files into typed tables and return the load status of each line."""
    load_results = load_lines(Warehouse.scratch(spark), landing_lines(spark, data_dir))
    return load_results.select(
        "line_id", "source_name", "verdict", "customer_id", "record_ts"
    )
