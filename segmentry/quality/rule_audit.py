"""Audit a stored mart against the agreed business rules for each segment.

The rules are deliberately reimplemented here. An audit that reused the code which
sets the flags could detect stale rows, but never an incorrect rule.
"""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from segmentry.functions.timestamps import TimestampLike, get_current_time, timestamp
from segmentry.plans.marts import DATED_MART, Mart
from segmentry.plans.rules import Rules
from segmentry.quality.findings import Findings
from segmentry.schemas import OPEN_RATE
from segmentry.sources.extract import Extract
from segmentry.sources.warehouse import FEATURES, QUALITY, Warehouse

EXPECTED_THRESHOLDS = {
    "high_value_engagement": 5,
    "high_value_open_rate": 0.30,
    "dormant_from_days": 30,
    "dormant_to_days": 60,
    "upgrade_logins": 10,
    "winback_days": 90,
    "winback_open_rate": 0.20,
    "declining_ratio": 0.50,
}


def expected_flags(
    clock: TimestampLike | None, overrides: Mapping[str, float]
) -> dict[str, Column]:
    """Return an expression for each flag's expected value, null where a row is inconclusive.

    Args:
        clock: the run time of a live mart; ``None`` if the rows have an ``as_of_timestamp``.
        overrides: thresholds that intentionally differ from the defaults.
    """
    thresholds = EXPECTED_THRESHOLDS | dict(overrides)
    as_of_date = F.to_date("as_of_timestamp" if clock is None else timestamp(clock))
    status, plan, open_rate = map(
        F.col, ("subscription_status", "subscription_plan", OPEN_RATE)
    )
    recent_days = F.col("active_days_last_14_days")
    prior_days = F.col("active_days_prior_14_days")
    engagement = F.col("logins_last_14_days") if clock is None else recent_days
    inactive_days = F.col("days_since_last_activity")
    is_active = status == "active"
    return {
        "is_high_value_engaged": is_active
        & (plan == "premium")
        & (engagement >= thresholds["high_value_engagement"])
        & (open_rate > thresholds["high_value_open_rate"]),
        "is_at_risk_dormant": is_active
        & inactive_days.between(
            thresholds["dormant_from_days"], thresholds["dormant_to_days"]
        ),
        "is_upgrade_candidate": is_active
        & plan.isin("basic", "standard")
        & (F.col("logins_last_30_days") >= thresholds["upgrade_logins"])
        & (F.col("support_tickets_last_90_days") == 0),
        "is_winback_target": (status == "churned")
        & (F.datediff(as_of_date, "status_change_date") <= thresholds["winback_days"])
        & (open_rate > thresholds["winback_open_rate"]),
        "is_engagement_declining": is_active
        & (prior_days > 0)
        & (recent_days < prior_days * thresholds["declining_ratio"]),
    }


def find_rule_violations(
    mart_df: DataFrame,
    staged: Extract,
    clock: TimestampLike | None = None,
    intended: Rules = Rules(),
) -> DataFrame:
    """Return ``customer_id``, ``flag_name`` and ``finding`` (wrongly_set or missed) per mismatch.

    Eligibility is derived from the staged profiles and consent, so the audit also
    detects customers missing from the mart; no other flag is checked for them.
    """
    flag_rules = expected_flags(clock, intended.thresholds)
    flag_rules |= {
        f"is_{name}": F.expr(rule) for name, rule in intended.added_segments.items()
    }
    expected = {name: F.col("is_stored") & rule for name, rule in flag_rules.items()}
    expected["is_eligible"] = F.col("is_entitled")
    comparisons = [
        F.struct(
            F.lit(name).alias("flag_name"),
            F.col(name).eqNullSafe(True).alias("stored"),
            rule.eqNullSafe(True).alias("due"),
        )
        for name, rule in expected.items()
    ]
    return (
        mart_df.withColumn("is_stored", F.lit(True))
        .join(_expected_eligibility(staged, intended), "customer_id", "full")
        .select("customer_id", F.inline(F.array(*comparisons)))
        .filter("stored != due")
        .selectExpr(
            "customer_id", "flag_name", "IF(stored, 'wrongly_set', 'missed') AS finding"
        )
    )


def audit_stored_mart(
    warehouse: Warehouse,
    staged: Extract,
    mart: Mart = DATED_MART,
    clock: TimestampLike | None = None,
    intended: Rules = Rules(),
) -> Findings:
    """Audit a mart without modifying it, store the findings and count them by flag and type."""
    mart_df = warehouse.read(FEATURES, mart.name)
    clock = (
        None
        if "as_of_timestamp" in mart_df.columns
        else get_current_time(warehouse.spark, clock)
    )
    findings = find_rule_violations(mart_df, staged, clock, intended)
    stored_findings = warehouse.replace(QUALITY, f"{mart.name}_rule_findings", findings)
    counts = sorted(stored_findings.groupBy("flag_name", "finding").count().collect())
    return Findings(stored_findings, counts, failed=bool(counts))


def _expected_eligibility(staged: Extract, intended: Rules) -> DataFrame:
    purposes = staged.purposes
    if intended.purpose_codes is not None:
        purposes = purposes.filter(F.col("purpose_code").isin(*intended.purpose_codes))
    consented_ids = (
        staged.consents.join(purposes, "purpose_code").select("customer_id").distinct()
    )
    return (
        staged.customers.groupBy("customer_id")
        .agg(
            F.expr(
                "count(*) = 1 AND bool_and(subscription_status = 'active') AS is_entitled"
            )
        )
        .join(consented_ids, "customer_id")
    )
