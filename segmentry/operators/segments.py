"""Rules for the five marketing segments and the marts built from them."""

from collections.abc import Mapping
from dataclasses import dataclass
from datetime import timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from segmentry.functions.measures import explode_segment_flags
from segmentry.functions.timestamps import TimestampLike, to_moment
from segmentry.operators.activity import campaign_activity
from segmentry.operators.consent import (
    eligible_customers,
    filter_known_consents,
    with_consent_flag,
    filter_marketing_consents,
)
from segmentry.operators.customers import unique_customers
from segmentry.operators.metrics import (
    compute_customer_metrics,
    compute_metrics_from_activity,
)
from segmentry.operators.profiles import DATED_PROFILE, PREVIEW_PROFILE, MetricsProfile
from segmentry.operators.staging import stage_consents
from segmentry.schemas import MART_CUSTOMER_COLUMNS, OPEN_RATE
from segmentry.sources.extract import Extract

IS_ACTIVE = "subscription_status = 'active'"


@dataclass(frozen=True)
class Thresholds:
    """Thresholds for the segment rules. The marts use the defaults."""

    high_value_engagement: int = 5
    high_value_open_rate: float = 0.30
    dormant_from_days: int = 30
    dormant_to_days: int = 60
    upgrade_logins: int = 10
    winback_days: int = 90
    winback_open_rate: float = 0.20
    declining_ratio: float = 0.50


def segment_rules(
    anchor: TimestampLike,
    profile: MetricsProfile = DATED_PROFILE,
    limits: Thresholds = Thresholds(),
    in_scope: str = IS_ACTIVE,
) -> dict[str, Column]:
    """Build each segment's predicate on customer attributes and metrics (null when unknown).

    Segments may overlap. All except winback apply only to customers matching ``in_scope``.
    """
    churned_since = to_moment(anchor).date() - timedelta(days=limits.winback_days)
    conditions = {
        "high_value_engaged": (
            in_scope,
            "subscription_plan = 'premium'",
            f"{profile.engagement_metric} >= {limits.high_value_engagement}",
            f"{OPEN_RATE} > {limits.high_value_open_rate}",
        ),
        "at_risk_dormant": (
            in_scope,
            f"days_since_last_activity >= {limits.dormant_from_days}",
            f"days_since_last_activity <= {limits.dormant_to_days}",
        ),
        "upgrade_candidate": (
            in_scope,
            "subscription_plan IN ('basic', 'standard')",
            f"logins_last_30_days >= {limits.upgrade_logins}",
            "support_tickets_last_90_days = 0",
        ),
        "winback_target": (
            "subscription_status = 'churned'",
            f"status_change_date >= DATE '{churned_since}'",
            f"{OPEN_RATE} > {limits.winback_open_rate}",
        ),
        "engagement_declining": (
            in_scope,
            "active_days_prior_14_days > 0",
            f"active_days_last_14_days < active_days_prior_14_days * {limits.declining_ratio}D",
        ),
    }
    return {
        segment: F.expr(" AND ".join(predicates))
        for segment, predicates in conditions.items()
    }


def with_segment_flags(
    customers_df: DataFrame, rules: Mapping[str, Column]
) -> DataFrame:
    """Add an ``is_<segment>`` column per rule, treating null results as false."""
    flags = {f"is_{name}": rule.eqNullSafe(True) for name, rule in rules.items()}
    return customers_df.withColumns(flags)


def assemble_mart(
    eligible_df: DataFrame,
    metrics_df: DataFrame,
    rules: Mapping[str, Column],
    how: str = "left",
) -> DataFrame:
    """Build mart rows for eligible customers. An inner join keeps only those in ``metrics_df``."""
    joined_df = eligible_df.select(*MART_CUSTOMER_COLUMNS).join(
        metrics_df, "customer_id", how
    )
    return with_segment_flags(joined_df.withColumn("is_eligible", F.lit(True)), rules)


def customer_segments(
    staged: Extract, anchor: TimestampLike, profile: MetricsProfile = DATED_PROFILE
) -> DataFrame:
    """Build the mart of eligible customers with their metrics and segment flags.

    Only active customers are eligible, so the winback flag is never true here;
    use ``winback_targets`` for that segment.
    """
    metrics_df = compute_customer_metrics(staged, anchor, profile)
    return assemble_mart(
        eligible_customers(staged), metrics_df, segment_rules(anchor, profile)
    )


def flag_all_customers(
    staged: Extract, anchor: TimestampLike, profile: MetricsProfile = DATED_PROFILE
) -> DataFrame:
    """Build mart rows without the eligibility filter. A segment flag does not imply consent."""
    customers_df = unique_customers(staged.customers).select(*MART_CUSTOMER_COLUMNS)
    customer_metrics_df = customers_df.join(
        compute_customer_metrics(staged, anchor, profile), "customer_id"
    )
    eligibility_df = _with_eligibility(
        customer_metrics_df, filter_known_consents(staged.consents, staged.purposes)
    )
    return with_segment_flags(eligibility_df, segment_rules(anchor, profile))


def preview_segments(raw: Extract, anchor: TimestampLike) -> DataFrame:
    """Compute the audience explorer's segment flags for all customers from the raw sources.

    Labels are compared without normalization, consent IDs are zero-padded, and only
    marketing consent makes a customer eligible.
    """
    metrics_df = compute_customer_metrics(raw, anchor, PREVIEW_PROFILE)
    customer_metrics_df = unique_customers(raw.customers).join(
        metrics_df, "customer_id"
    )
    consents_df = filter_marketing_consents(stage_consents(raw.consents, pad_ids=True))
    rules = segment_rules(anchor, PREVIEW_PROFILE, in_scope="is_eligible")
    return with_segment_flags(
        _with_eligibility(customer_metrics_df, consents_df), rules
    )


def winback_targets(staged: Extract, anchor: TimestampLike) -> DataFrame:
    """Return recently churned customers who still open messages, with a consent flag."""
    metrics_df = compute_metrics_from_activity(
        staged.customers, campaign_activity(staged.interactions), anchor
    )
    targets_df = (
        unique_customers(staged.customers)
        .join(metrics_df, "customer_id")
        .filter(segment_rules(anchor)["winback_target"])
        .select(
            "customer_id", "email", "subscription_plan", "status_change_date", OPEN_RATE
        )
    )
    return with_consent_flag(
        targets_df,
        filter_known_consents(staged.consents, staged.purposes),
        "has_consent",
    )


def explode_memberships(mart_df: DataFrame, *columns: str) -> DataFrame:
    """Return one row per true flag, with ``segment_name``, ``customer_id`` and ``columns``."""
    return (
        mart_df.select(explode_segment_flags(), "customer_id", *columns)
        .filter("is_member")
        .drop("is_member")
    )


def _with_eligibility(customers_df: DataFrame, consents_df: DataFrame) -> DataFrame:
    flagged_df = with_consent_flag(customers_df, consents_df, "is_eligible")
    return flagged_df.withColumn(
        "is_eligible", F.expr(f"is_eligible AND ({IS_ACTIVE}) IS TRUE")
    )
