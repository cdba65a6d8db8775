"""Audience job entry points that read from a folder of Parquet sources."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from segmentry.audiences import activation, explorer, exports, households
from segmentry.audiences.explorer import AudienceFilter
from segmentry.job_inputs import current_mart, build_next_mart, load_staged_extract
from segmentry.operators.segments import flag_all_customers
from segmentry.plans.jobs import mart_upsert
from segmentry.reporting_dates import AS_OF
from segmentry.schemas import OPEN_RATE, PLANS, SEGMENT_FLAGS
from segmentry.session import create_scratch_folder
from segmentry.sources.extract import read_extract
from segmentry.sources.warehouse import REPORTING, Warehouse

UPGRADE_CAMPAIGN = AudienceFilter(
    "upgrade_candidate", ("basic", "standard"), ("active",), 0.25
)
RESPONSIVE_SUBSCRIBERS = AudienceFilter(
    plans=PLANS, statuses=("active",), min_open_rate=0.10
)


def export_or_compute(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the explorer's audience before and after exporting the upserted mart."""
    raw = read_extract(spark, data_dir)
    export_path = _export_path(spark)

    def load_snapshot() -> DataFrame:
        audience = exports.load_audience(spark, export_path, raw, AS_OF)
        data_through = audience.data_through and audience.data_through.isoformat()
        return audience.customers.select(
            F.lit(audience.origin).alias("origin"),
            "customer_id",
            F.lit(data_through).cast("timestamp_ntz").alias("data_through"),
            "as_of_timestamp",
            "email",
            *explorer.FACETS,
            "logins_last_30_days",
            "active_days_last_14_days",
            OPEN_RATE,
            *SEGMENT_FLAGS,
        )

    before_export = load_snapshot()
    exports.export_mart(mart_upsert(spark, data_dir), export_path)
    return before_export.union(load_snapshot())


def audience_export_csv(
    spark: SparkSession, data_dir: str, chosen: AudienceFilter = UPGRADE_CAMPAIGN
) -> DataFrame:
    """Export a filtered audience as CSV and read it back."""
    mart = current_mart(spark, data_dir)
    return exports.export_audience(mart, chosen, _export_path(spark)).read()


def audience_records(
    spark: SparkSession, data_dir: str, chosen: AudienceFilter = AudienceFilter()
) -> DataFrame:
    """Return the audience's display columns, using the explorer's initial filters by default."""
    return explorer.get_audience_records(current_mart(spark, data_dir), chosen)


def audience_kpis(
    spark: SparkSession, data_dir: str, chosen: AudienceFilter = RESPONSIVE_SUBSCRIBERS
) -> DataFrame:
    """Compute KPIs for a filtered audience, overall and per segment."""
    return explorer.audience_kpis(chosen.apply(current_mart(spark, data_dir)))


def audience_kpi_cube(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the KPI reporting table for every segment, plan and open rate threshold."""
    cube = explorer.build_kpi_cube(current_mart(spark, data_dir))
    return Warehouse.scratch(spark).replace(REPORTING, "audience_kpi_cube", cube)


def segment_reach(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the eligible customers in each segment."""
    return explorer.segment_reach(current_mart(spark, data_dir))


def audience_facets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the plans and statuses available for filtering the eligible audience."""
    return explorer.get_facet_values(current_mart(spark, data_dir))


def channel_audiences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export send lists as CSV partitioned by segment and channel, and read them back."""
    channel_lists = activation.build_channel_lists(
        current_mart(spark, data_dir), load_staged_extract(spark, data_dir)
    )
    export = exports.export_channel_lists(channel_lists, _export_path(spark))
    return export.read().select(channel_lists.columns)


def send_plan(spark: SparkSession, data_dir: str, weekly_cap: int = 2) -> DataFrame:
    """Select one message per customer and flag those suppressed by the frequency cap."""
    staged = load_staged_extract(spark, data_dir)
    # Bypass the mart because it excludes churned customers. Consent is still checked per channel.
    targets = flag_all_customers(staged, AS_OF).filter(
        "is_eligible OR is_winback_target"
    )
    channel_lists = activation.build_channel_lists(targets, staged)
    return activation.build_send_plan(
        channel_lists, staged.interactions, AS_OF, weekly_cap
    )


def audience_delta_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run an initial export, then export and return the next extract's additions and removals."""
    delta_export = exports.DeltaExport(spark, _export_path(spark))
    delta_export.export(current_mart(spark, data_dir))
    return delta_export.export(build_next_mart(spark, data_dir))


def audience_holdout(
    spark: SparkSession, data_dir: str, seed: int = 1, control_share: float = 0.10
) -> DataFrame:
    """Split each segment into treatment and control groups and store the assignments."""
    assignments = activation.assign_holdout(
        current_mart(spark, data_dir), seed, control_share
    )
    metadata = {"seed": seed, "control_share": control_share}
    return Warehouse.scratch(spark).replace(
        REPORTING, "audience_holdout", assignments, metadata
    )


def contact_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster accounts by shared email addresses and phone numbers."""
    return households.cluster_by_contact(read_extract(spark, data_dir).customers)


def household_audience(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate each segment to one account per household, preferring contactable accounts."""
    staged = load_staged_extract(spark, data_dir)
    clusters = households.resolve_households(staged.customers)
    channels = activation.get_contactable_channels(staged)
    return households.build_household_audience(
        current_mart(spark, data_dir), clusters, channels
    )


def _export_path(spark: SparkSession) -> str:
    return create_scratch_folder(spark).child("export").path
