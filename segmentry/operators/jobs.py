"""Segmentation jobs that read a directory of Parquet sources and return unsaved DataFrames."""

from pyspark.sql import DataFrame, SparkSession

from segmentry.functions.timestamps import TimestampLike, to_midnight
from segmentry.job_inputs import load_next_staged_extract, load_staged_extract
from segmentry.operators import customers
from segmentry.operators.activity import campaign_activity
from segmentry.operators.consent import (
    holders,
    filter_known_consents,
    filter_marketing_consents,
)
from segmentry.operators.metrics import (
    compute_customer_metrics,
    compute_window_totals,
    append_customer_rows,
)
from segmentry.operators.profiles import PREVIEW_PROFILE
from segmentry.operators.segments import (
    flag_all_customers,
    preview_segments,
    winback_targets,
)
from segmentry.operators.staging import stage_consents
from segmentry.reporting_dates import AS_OF
from segmentry.sources.extract import read_extract


def metrics_preview(
    spark: SparkSession, data_dir: str, as_of: TimestampLike = AS_OF
) -> DataFrame:
    """Compute the audience explorer's preview metrics from the raw sources."""
    return compute_customer_metrics(
        read_extract(spark, data_dir), to_midnight(as_of), PREVIEW_PROFILE
    )


def segments_preview(
    spark: SparkSession, data_dir: str, as_of: TimestampLike = AS_OF
) -> DataFrame:
    """Compute segment flags for all customers from raw sources, using only marketing consent."""
    return preview_segments(read_extract(spark, data_dir), to_midnight(as_of))


def segment_flags(
    spark: SparkSession, data_dir: str, as_of: TimestampLike = AS_OF
) -> DataFrame:
    """Return metrics, eligibility and flags for all customers, including those not in the mart."""
    return flag_all_customers(load_staged_extract(spark, data_dir), to_midnight(as_of))


def segment_winback(
    spark: SparkSession, data_dir: str, as_of: TimestampLike = AS_OF
) -> DataFrame:
    """Return recently churned customers who still open messages, with a consent flag."""
    return winback_targets(load_staged_extract(spark, data_dir), to_midnight(as_of))


def campaign_counts(
    spark: SparkSession, data_dir: str, as_of: TimestampLike = AS_OF
) -> DataFrame:
    """Return the delivery and open counts used to compute each customer's open rate."""
    staged = load_staged_extract(spark, data_dir)
    activity_df = append_customer_rows(
        campaign_activity(staged.interactions), staged.customers
    )
    totals_df = compute_window_totals(activity_df, to_midnight(as_of))
    return totals_df.filter("is_listed").select(
        "customer_id", "delivered_last_60_days", "opened_last_60_days"
    )


def stage_consents_padded(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stage consent records with the zero-padded IDs that the audience explorer joins on."""
    return stage_consents(read_extract(spark, data_dir).consents, pad_ids=True)


def consent_any_purpose(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return customer IDs with consent for any known purpose, as required by the marts."""
    staged = load_staged_extract(spark, data_dir)
    return holders(filter_known_consents(staged.consents, staged.purposes))


def consent_marketing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return customer IDs with consent for a marketing purpose, as required by the preview."""
    return holders(filter_marketing_consents(stage_consents_padded(spark, data_dir)))


def rejected_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the null and duplicate customer IDs excluded from all marts."""
    return customers.rejected_customers(read_extract(spark, data_dir).customers)


def profile_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return signups, removals, and plan, status and contact changes between the two extracts."""
    old_extract = load_staged_extract(spark, data_dir)
    new_extract = load_next_staged_extract(spark, data_dir)
    return customers.profile_changes(old_extract.customers, new_extract.customers)
