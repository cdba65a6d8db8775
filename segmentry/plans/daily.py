"""Daily pipeline: ingest new files, stage them, compute metrics and upsert into the mart."""

from pyspark.sql import DataFrame

from segmentry.functions.timestamps import TimestampLike, to_midnight
from segmentry.plans.build import BuildResult, build
from segmentry.plans.marts import DATED_MART
from segmentry.plans.models import STAGING_MODELS
from segmentry.sources.landing import load_lines, read_landing_folder
from segmentry.sources.warehouse import Warehouse

DAILY_MODELS = (
    *(model.name for model in STAGING_MODELS),
    DATED_MART.metrics_name,
    DATED_MART.name,
)


def run_daily(
    warehouse: Warehouse, landing_folder: str, as_of: TimestampLike, check: bool = True
) -> BuildResult:
    """Call ``run_daily_pipeline`` on the CSV files under ``<landing_folder>/<source>``."""
    lines = read_landing_folder(warehouse.spark, landing_folder)
    return run_daily_pipeline(warehouse, lines, as_of, check)


def run_daily_pipeline(
    warehouse: Warehouse, lines: DataFrame, as_of: TimestampLike, check: bool = True
) -> BuildResult:
    """Ingest landing file lines, rebuild the staging tables, and upsert into the as-of mart.

    The run is idempotent: each file is loaded once and later steps read only stored data,
    so retrying after an interruption or with the same files never double-counts a row.
    """
    as_of = to_midnight(as_of)
    load_lines(warehouse, lines)
    return build(warehouse, as_of=as_of, select=DAILY_MODELS, check=check)
