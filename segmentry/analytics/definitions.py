"""Exact business definitions of three segments that the marts approximate with proxies.

The marts count logins instead of distinct login days, use the last event of any
type instead of lapsed logins, and measure a churned customer's current open rate
instead of their pre-churn open rate.
"""

from datetime import timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from segmentry.functions.measures import rate
from segmentry.functions.timestamps import TimestampLike, timestamp, to_midnight
from segmentry.operators.activity import union_activity, aggregate_by_day
from segmentry.operators.customers import unique_customers
from segmentry.operators.metrics import CAMPAIGN_DAYS, RECENT_DAYS
from segmentry.operators.segments import IS_ACTIVE, Thresholds, with_segment_flags
from segmentry.sources.extract import Extract

_PROFILE_COLUMNS = (
    "customer_id",
    "subscription_plan",
    "subscription_status",
    "status_change_date",
)


def flag_all_customers(
    staged: Extract, as_of: TimestampLike, thresholds: Thresholds = Thresholds()
) -> DataFrame:
    """Compute high-value, dormant and winback flags per unique customer, regardless of consent."""
    as_of = to_midnight(as_of)

    def lookback_filter(
        start_days_ago: int, end_days_ago: int = 0, column: str = "ts"
    ) -> str:
        start, end = (
            as_of - timedelta(days=offset) for offset in (start_days_ago, end_days_ago)
        )
        return f"{column} BETWEEN TIMESTAMP_NTZ '{start}' AND TIMESTAMP_NTZ '{end}'"

    def sum_if(measure: str, condition: str) -> Column:
        return F.expr(f"sum(IF({condition}, {measure}, 0))")

    def open_rate(condition: str) -> Column:
        return rate(sum_if("opened", condition), sum_if("delivered", condition))

    activity_filter = (
        f"(events > 0 AND {lookback_filter(max(thresholds.dormant_to_days, RECENT_DAYS))})"
        f" OR (events = 0 AND {lookback_filter(thresholds.winback_days + CAMPAIGN_DAYS)})"
    )
    daily_activity = aggregate_by_day(
        union_activity(staged.events, staged.interactions).filter(activity_filter)
    )

    pre_churn_filter = f"datediff(status_change_date, ts) BETWEEN 1 AND {CAMPAIGN_DAYS}"
    login_bit = f"IF(logins > 0 AND {lookback_filter(RECENT_DAYS)}, shiftleft(1L, datediff(anchor, ts)), 0L)"
    login_days = F.expr(f"bit_count(bit_or({login_bit}))")
    customer_metrics = (
        unique_customers(staged.customers.select(*_PROFILE_COLUMNS))
        .join(daily_activity, "customer_id", "left")
        .withColumn("anchor", timestamp(as_of))
        .groupBy(*_PROFILE_COLUMNS)
        .agg(
            login_days.alias("login_days"),
            sum_if(
                "events",
                lookback_filter(
                    thresholds.dormant_to_days, thresholds.dormant_from_days
                ),
            ).alias("earlier"),
            open_rate(lookback_filter(CAMPAIGN_DAYS)).alias("open_rate"),
            open_rate(pre_churn_filter).alias("parting_open_rate"),
        )
    )
    rules = {
        "high_value_engaged": f"""{IS_ACTIVE} AND subscription_plan = 'premium'
            AND login_days >= {thresholds.high_value_engagement}
            AND open_rate > {thresholds.high_value_open_rate}""",
        "at_risk_dormant": f"{IS_ACTIVE} AND login_days = 0 AND earlier > 0",
        "winback_target": f"""subscription_status = 'churned'
            AND {lookback_filter(thresholds.winback_days, column="CAST(status_change_date AS timestamp_ntz)")}
            AND parting_open_rate > {thresholds.winback_open_rate}""",
    }
    flagged = with_segment_flags(
        customer_metrics, {name: F.expr(rule) for name, rule in rules.items()}
    )
    return flagged.select("customer_id", *(f"is_{name}" for name in rules))
