"""Reporting jobs that read from a directory of Parquet sources."""

from pyspark.sql import DataFrame, SparkSession

from segmentry.analytics import (
    campaigns,
    definitions,
    estimates,
    journeys,
    product,
    segments,
)
from segmentry.analytics.experiments import measure_lift
from segmentry.analytics.survival import estimate_survival_curves
from segmentry.functions.timestamps import TimestampLike
from segmentry.job_inputs import (
    current_mart,
    holdout_assignments,
    load_next_staged_extract,
    load_staged_extract,
)
from segmentry.operators.consent import eligible_customers
from segmentry.operators.customers import upgrade_outcomes
from segmentry.operators.metrics import compute_customer_metrics
from segmentry.plans.backfill import compute_daily_metrics, estimate_history_partitions
from segmentry.reporting_dates import AS_OF, HISTORY_DATES
from segmentry.sources.warehouse import REPORTING, Warehouse


def segment_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count customers for each combination of segment flags."""
    return segments.segment_overlap(current_mart(spark, data_dir))


def threshold_sweep(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the high-value segment size over a grid of login and open-rate thresholds."""
    return segments.sweep_high_value_thresholds(current_mart(spark, data_dir))


def segments_as_intended(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute three segments from their business definitions instead of the marts' proxies."""
    return definitions.flag_all_customers(load_staged_extract(spark, data_dir), AS_OF)


def segment_spells(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each eligible customer's segment entry and exit dates during the month."""
    staged = load_staged_extract(spark, data_dir)
    start_date, end_date = HISTORY_DATES
    history = compute_daily_metrics(staged, start_date, end_date)

    # Co-partition the profiles with the history so the join does not reshuffle the history.
    num_partitions = estimate_history_partitions(staged, start_date, end_date)
    eligible = eligible_customers(staged).repartition(num_partitions, "customer_id")
    return segments.segment_spells(eligible.hint("shuffle_hash"), history, end_date)


def segment_response(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each segment's members who were active, opened, upgraded or churned in follow-up."""
    next_customers = load_next_staged_extract(spark, data_dir).customers
    return segments.segment_response(
        load_staged_extract(spark, data_dir), next_customers, AS_OF
    )


def campaign_funnel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the funnel from sent to unsubscribed per campaign and channel, with subtotals."""
    return campaigns.campaign_funnel(load_staged_extract(spark, data_dir).interactions)


def matched_open_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute open rates and median time to open by matching opens to deliveries."""
    return campaigns.compute_matched_open_rates(
        load_staged_extract(spark, data_dir).interactions
    )


def click_attribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Attribute stream starts to the last campaign click in the preceding seven days."""
    staged = load_staged_extract(spark, data_dir)
    return campaigns.attribute_to_last_click(staged.events, staged.interactions)


def campaign_reach_cover(spark: SparkSession, data_dir: str) -> DataFrame:
    """Greedily select up to ten campaigns that add the most unique openers."""
    return campaigns.select_campaigns_by_reach(
        load_staged_extract(spark, data_dir).interactions
    )


def channel_removal_effect(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each channel's removal effect on the probability of a plan upgrade."""
    staged = load_staged_extract(spark, data_dir)
    outcomes = upgrade_outcomes(
        staged.customers, load_next_staged_extract(spark, data_dir).customers
    )
    return journeys.compute_removal_effects(
        journeys.count_journey_transitions(outcomes, staged.interactions)
    )


def holdout_lift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure each campaign's lift over its control group and persist the exclusion counts."""
    staged = load_staged_extract(spark, data_dir)
    lift = measure_lift(holdout_assignments(spark, data_dir), staged, AS_OF)
    Warehouse.scratch(spark).replace(REPORTING, "holdout_left_out", lift.left_out)
    return lift.effects


def subscription_survival(
    spark: SparkSession, data_dir: str, as_of: TimestampLike = AS_OF
) -> DataFrame:
    """Estimate the subscription survival curve for each plan."""
    return estimate_survival_curves(
        load_staged_extract(spark, data_dir).customers, as_of
    )


def weekly_activity_flows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count weekly active customers (new, retained and returned) and lapsed customers."""
    return product.compute_weekly_activity_flows(
        load_staged_extract(spark, data_dir).events
    )


def cohort_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the retention rate of each monthly signup cohort by months since signup."""
    staged = load_staged_extract(spark, data_dir)
    return product.cohort_retention(staged.customers, staged.events)


def feature_usage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute product feature usage per plan."""
    staged = load_staged_extract(spark, data_dir)
    return product.compute_feature_usage(staged.customers, staged.events)


def approx_active_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate daily and rolling active customers from stored daily sketches."""
    sketches = estimates.DailyActiveSketches(Warehouse.scratch(spark))
    sketches.add(load_staged_extract(spark, data_dir).events)
    return sketches.rolling()


def approx_campaign_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate reach and customer overlap for every pair of campaigns."""
    return estimates.estimate_campaign_overlap(
        load_staged_extract(spark, data_dir).interactions
    )


def approx_metric_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate quantiles of the customer metrics per plan."""
    staged = load_staged_extract(spark, data_dir)
    return estimates.estimate_metric_quantiles(
        staged.customers, compute_customer_metrics(staged, AS_OF)
    )


def approx_heavy_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find customers who each account for at least 0.2% of all events."""
    return estimates.find_heavy_hitters(load_staged_extract(spark, data_dir).events)
