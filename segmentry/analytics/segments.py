"""Segment analytics: overlap, membership history, threshold sensitivity and predictive value."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from segmentry.functions.measures import is_upgrade, explode_segment_flags
from segmentry.functions.timestamps import TimestampLike, days, timestamp
from segmentry.operators.activity import union_activity
from segmentry.operators.customers import later_profiles
from segmentry.operators.frames import append_null_row
from segmentry.operators.segments import (
    assemble_mart,
    customer_segments,
    explode_memberships,
    segment_rules,
)
from segmentry.schemas import OPEN_RATE, SEGMENT_FLAGS
from segmentry.sources.extract import Extract


def segment_overlap(mart: DataFrame) -> DataFrame:
    """Compute customer count and audience share for each observed combination of segment flags."""
    combinations = mart.groupBy(*SEGMENT_FLAGS).agg(
        F.count("*").alias("customer_count")
    )

    # Five flags yield at most 32 rows, so collect them with the total to avoid a second mart scan.
    return (
        combinations.selectExpr(
            "collect_list(struct(*)) AS rows", "sum(customer_count) AS total"
        )
        .selectExpr("inline(rows)", "total")
        .selectExpr(*combinations.columns, "customer_count / total AS audience_share")
    )


def sweep_high_value_thresholds(
    mart: DataFrame,
    login_thresholds: Sequence[int] = range(1, 11),
    open_percent_thresholds: Sequence[int] = (10, 20, 30, 40, 50),
) -> DataFrame:
    """Compute the high-value segment size and members gained and lost per threshold pair.

    Customers are first bucketed by the thresholds they meet, so the parameter grid
    expands a few aggregated rows instead of every customer.
    """
    when_clauses = " ".join(
        f"WHEN {OPEN_RATE} > {percent} / 100 THEN {percent}"
        for percent in sorted(open_percent_thresholds, reverse=True)
    )
    bucket_counts = (
        mart.filter("subscription_plan = 'premium'")
        .groupBy(
            F.expr(f"least(logins_last_14_days, {max(login_thresholds)}) AS logins"),
            F.expr(f"CASE {when_clauses} END AS percent_passed"),
            F.col("is_high_value_engaged").alias("is_member"),
        )
        .agg(F.count("*").alias("customers"))
    )
    qualifies = F.expr(
        "(logins >= min_logins AND percent_passed >= open_percent) IS TRUE"
    )
    return (
        append_null_row(bucket_counts)
        .withColumn("min_logins", F.explode(F.lit(list(login_thresholds))))
        .withColumn("open_percent", F.explode(F.lit(list(open_percent_thresholds))))
        .withColumn("qualifies", qualifies)
        .groupBy("min_logins", "open_percent")
        .agg(
            F.expr("sum(IF(qualifies, customers, 0)) AS customer_count"),
            F.expr("sum(IF(qualifies AND NOT is_member, customers, 0)) AS gained"),
            F.expr("sum(IF(is_member AND NOT qualifies, customers, 0)) AS lost"),
        )
    )


def segment_spells(
    eligible: DataFrame, history: DataFrame, end_date: TimestampLike
) -> DataFrame:
    """Compute contiguous date ranges of membership (spells) per customer and segment.

    ``history`` holds daily metrics through ``end_date``. Segment rules are applied
    to those metrics using the customers' current profiles. ``left_on`` is null for
    ongoing spells.
    """
    daily_mart = assemble_mart(eligible, history, segment_rules(end_date), how="inner")

    # Gaps and islands: a partition has one row per date, so date minus rank is constant per spell.
    rank = F.row_number().over(
        Window.partitionBy("customer_id", "segment_name").orderBy("day")
    )
    last_day = F.max("day")
    return (
        explode_memberships(
            daily_mart.withColumn("day", F.to_date("as_of_timestamp")), "day"
        )
        .withColumn("spell", F.date_sub("day", rank))
        .groupBy("customer_id", "segment_name", "spell")
        .agg(
            F.min("day").alias("entered_on"),
            F.when(last_day < F.to_date(timestamp(end_date)), last_day + 1).alias(
                "left_on"
            ),
            F.count("*").alias("days_in"),
        )
        .drop("spell")
    )


def segment_response(
    staged: Extract,
    next_customers: DataFrame,
    as_of: TimestampLike,
    follow_up_days: int = 14,
) -> DataFrame:
    """Count each segment's members who were active, opened, upgraded or churned in follow-up.

    Membership is computed only from logs up to ``as_of`` to prevent data leakage
    from the follow-up period.
    """
    start, ts = timestamp(as_of), F.col("ts")
    follow_up_activity = (
        union_activity(staged.events, staged.interactions)
        .filter((ts > start) & (ts <= start + days(follow_up_days)))
        .groupBy("customer_id")
        .agg(
            F.expr("max(events) > 0 AS active_after"),
            F.expr("max(opened) > 0 AS opened_after"),
        )
    )
    outcomes = {
        "members": F.lit(True),
        "active_after": F.col("active_after"),
        "opened_after": F.col("opened_after"),
        "upgraded": is_upgrade(F.col("subscription_plan"), F.col("next_plan")),
        "churned": F.col("next_status") == "churned",
    }
    outcome_counts = (
        customer_segments(staged.logged_until(as_of), as_of)
        .join(follow_up_activity, "customer_id", "left")
        .join(later_profiles(next_customers), "customer_id", "left")
        .groupBy(*SEGMENT_FLAGS)
        .agg(*(F.count_if(outcome).alias(name) for name, outcome in outcomes.items()))
    )
    return (
        append_null_row(outcome_counts)
        .select("*", explode_segment_flags(with_all=True))
        .groupBy("segment_name")
        .agg(
            *(
                F.expr(f"sum(IF(is_member, nvl({name}, 0), 0)) AS {name}")
                for name in outcomes
            )
        )
    )
