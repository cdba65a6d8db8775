"""Model definitions: five staging tables, two metrics tables, two marts and four views."""

from collections.abc import Callable, Iterable
from contextlib import AbstractContextManager
from dataclasses import dataclass
from datetime import datetime
from functools import cache, partial
from operator import getitem

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from segmentry.functions.timestamps import TimestampLike
from segmentry.operators.frames import LazyDataFrames
from segmentry.operators.metrics import metrics_of_variants
from segmentry.operators.staging import STAGERS, stage
from segmentry.plans.marts import DATED_MART, LIVE_MART, Mart
from segmentry.plans.rules import Rules
from segmentry.schemas import LOG_MONTH, TIME_COLUMNS
from segmentry.session import bounded_tasks
from segmentry.sources.blocklist import Blocklist
from segmentry.sources.extract import LOG_SOURCES, Extract
from segmentry.sources.warehouse import FEATURES, SHARED, STAGING, Warehouse

# Each task holds aggregation state for every customer in its log partition. Smaller partitions
# would use less memory, but make partial aggregation before the shuffle less effective.
BYTES_PER_TASK = 64 << 20


@dataclass(frozen=True)
class BuildContext:
    """Inputs and settings shared by all models in a build."""

    warehouse: Warehouse
    sources: Extract
    as_of: datetime
    clock: datetime
    rules: Rules | None = None

    def anchor(self, mart: Mart) -> datetime:
        return self.clock if mart is LIVE_MART else self.as_of


@dataclass(frozen=True)
class Model:
    """A warehouse table or view, with its upstream dependencies and write function."""

    name: str
    layer: str
    materialization: str
    needs: tuple[str, ...]
    write: Callable[[BuildContext], object]

    def read(self, warehouse: Warehouse) -> DataFrame:
        return warehouse.read(self.layer, self.name)


def staging_name(source: str) -> str:
    """Return the staging table name for a source."""
    return f"stg_{source}"


def replace_staging_table(
    warehouse: Warehouse, sources: Extract, source: str
) -> DataFrame:
    """Overwrite a source's staging table, excluding erased customers, and return its rows."""
    staged_df = STAGERS[source](Blocklist(warehouse).screen(sources[source], source))
    if source in LOG_SOURCES:
        month = F.trunc(F.to_date(TIME_COLUMNS[source]), "month")
        staged_df = staged_df.withColumn(LOG_MONTH, month)
    return warehouse.replace(STAGING, staging_name(source), staged_df).drop(LOG_MONTH)


def read_staging_tables(warehouse: Warehouse) -> Extract:
    """Return the current staging tables as an ``Extract``."""
    return Extract(lambda source: warehouse.read(STAGING, staging_name(source)))


def _staging_model(source: str) -> Model:
    def write(context: BuildContext) -> None:
        replace_staging_table(context.warehouse, context.sources, source)

    return Model(staging_name(source), STAGING, "table", (), write)


def _size_tasks_for(customers_df: DataFrame) -> AbstractContextManager[None]:
    return bounded_tasks(
        customers_df.sparkSession, BYTES_PER_TASK, customers_df.count()
    )


def _metrics_model(mart: Mart) -> Model:
    def write(context: BuildContext) -> None:
        staged = read_staging_tables(context.warehouse)
        with _size_tasks_for(staged.customers):
            mart.replace_metrics(context.warehouse, staged, context.anchor(mart))

    upstream = map(
        staging_name, ("customers", "product_events", "campaign_interactions")
    )
    return Model(mart.metrics_name, FEATURES, "table", tuple(upstream), write)


def _mart_model(mart: Mart) -> Model:
    def write(context: BuildContext) -> None:
        metrics_df = context.warehouse.read(FEATURES, mart.metrics_name)
        staged = read_staging_tables(context.warehouse)
        with _size_tasks_for(staged.customers):
            mart.merge(
                context.warehouse,
                staged,
                context.anchor(mart),
                metrics_df,
                context.rules,
            )

    upstream = map(
        staging_name, ("customers", "consent_registry", "consent_purpose_code")
    )
    return Model(
        mart.name, FEATURES, "incremental", (*upstream, mart.metrics_name), write
    )


def _view_model(table: Model) -> Model:
    name = f"shared_{table.name}"

    def write(context: BuildContext) -> None:
        context.warehouse.publish_view(name, table.layer, table.name)

    return Model(name, SHARED, "view", (table.name,), write)


STAGING_MODELS = tuple(map(_staging_model, STAGERS))
METRICS_MODELS = tuple(map(_metrics_model, (LIVE_MART, DATED_MART)))
MART_MODELS = tuple(map(_mart_model, (LIVE_MART, DATED_MART)))
VIEW_MODELS = tuple(map(_view_model, METRICS_MODELS + MART_MODELS))

# Models depend only on earlier levels, so models within a level can be built concurrently.
LEVELS = (STAGING_MODELS, METRICS_MODELS, MART_MODELS, VIEW_MODELS)
MODELS = {model.name: model for level in LEVELS for model in level}
TABLE_NAMES = tuple(name for name, model in MODELS.items() if model.layer != SHARED)
VIEW_NAMES = tuple(model.name for model in VIEW_MODELS)


def publish_views(warehouse: Warehouse) -> None:
    """Create or replace the four shared views without rebuilding the underlying tables."""
    for view in VIEW_MODELS:
        warehouse.publish_view(view.name, FEATURES, *view.needs)


def read_models(
    warehouse: Warehouse, names: Iterable[str] = TABLE_NAMES
) -> dict[str, DataFrame]:
    """Read built models from the warehouse, keyed by name."""
    return {name: MODELS[name].read(warehouse) for name in names}


def build_ephemeral_models(
    sources: Extract, as_of: TimestampLike, clock: TimestampLike
) -> LazyDataFrames:
    """Return the nine tables an initial build would produce, without using a warehouse.

    Both metrics tables and both marts are computed from a single scan of the logs.
    """
    staged = stage(sources)
    anchors = {LIVE_MART: clock, DATED_MART: as_of}
    variants = {mart.profile: anchor for mart, anchor in anchors.items()}
    get_metrics_by_profile = cache(partial(metrics_of_variants, staged, variants))

    def get_metrics(mart: Mart) -> DataFrame:
        return get_metrics_by_profile()[mart.profile]

    def build_mart(mart: Mart) -> DataFrame:
        return mart.rows(staged, anchors[mart], get_metrics(mart))

    builders = {
        staging_name(source): partial(getitem, staged, source) for source in STAGERS
    }
    for mart in anchors:
        builders |= {
            mart.metrics_name: partial(get_metrics, mart),
            mart.name: partial(build_mart, mart),
        }
    return LazyDataFrames(builders, lambda name: builders[name]())
