"""Product analytics: weekly activity flows, cohort retention and feature usage."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from segmentry.functions.parsing import get_json_string_field
from segmentry.operators.activity import event_activity
from segmentry.operators.customers import unique_customers
from segmentry.operators.skew import salted_join
from segmentry.session import materialize


def compute_weekly_activity_flows(events: DataFrame) -> DataFrame:
    """Count weekly active customers (new, retained and returned) and lapsed customers.

    Weeks start on Monday, and every week from the first event to the last has a row.
    """
    # Each customer's window partition has at most one row per week.
    previous_active_week = F.lag("week_start").over(
        Window.partitionBy("customer_id").orderBy("week_start")
    )
    weekly_counts = materialize(
        event_activity(events)
        .selectExpr("customer_id", "trunc(to_date(ts), 'week') AS week_start")
        .distinct()
        .withColumn("days_away", F.datediff("week_start", previous_active_week))
        .groupBy("week_start")
        .agg(
            F.expr("count(*) AS active_count"),
            F.expr("count_if(days_away IS NULL) AS new_count"),
            F.expr("count_if(days_away = 7) AS retained_count"),
            F.expr("count_if(days_away > 7) AS returned_count"),
        )
    )
    calendar = weekly_counts.selectExpr(
        "explode(sequence(min(week_start), max(week_start), INTERVAL 7 DAYS)) AS week_start"
    )
    previous_week_counts = weekly_counts.selectExpr(
        "week_start + 7 AS week_start", "active_count AS active_before"
    )
    return (
        calendar.join(weekly_counts, "week_start", "left")
        .join(previous_week_counts, "week_start", "left")
        .fillna(0)
        .selectExpr(
            *weekly_counts.columns, "active_before - retained_count AS lapsed_count"
        )
    )


def cohort_retention(customers: DataFrame, events: DataFrame) -> DataFrame:
    """Compute the retention rate of each monthly signup cohort by months since signup."""
    cohort_members = unique_customers(
        customers.selectExpr(
            "customer_id", "trunc(signup_date, 'month') AS cohort_month"
        )
    ).filter("cohort_month IS NOT NULL")
    active_months = (
        event_activity(events)
        .selectExpr("customer_id", "year(ts) * 12 + month(ts) AS month_number")
        .distinct()
    )
    cohort_sizes = cohort_members.groupBy("cohort_month").agg(
        F.count("*").alias("cohort_size")
    )
    months_since_signup = F.expr(
        "month_number - year(cohort_month) * 12 - month(cohort_month) AS months_since"
    )
    return (
        cohort_members.join(active_months, "customer_id")
        .groupBy("cohort_month", months_since_signup)
        .agg(F.count("*").alias("active_count"))
        .filter("months_since >= 0")
        .join(cohort_sizes, "cohort_month")
        .selectExpr(
            "cohort_month",
            "months_since",
            "cohort_size",
            "active_count",
            "active_count / cohort_size AS retention",
        )
    )


def compute_feature_usage(customers: DataFrame, events: DataFrame) -> DataFrame:
    """Count usage events and distinct customers per plan and product feature.

    The feature is parsed from the event's JSON properties and is null if missing or malformed.
    """
    feature_events = events.filter(
        "event_type = 'feature_use' AND customer_id IS NOT NULL"
    )
    feature = get_json_string_field(F.col("event_properties"), "feature")
    per_customer = feature_events.groupBy("customer_id", feature.alias("feature")).agg(
        F.count("*").alias("uses")
    )
    plans = unique_customers(customers.select("customer_id", "subscription_plan"))
    per_feature = materialize(
        salted_join(
            per_customer,
            plans,
            ["customer_id"],
            sizes=feature_events.groupBy("customer_id").count(),
        )
        .groupBy(F.struct("subscription_plan").alias("plan"), "feature")
        .agg(F.sum("uses").alias("use_count"), F.count("*").alias("customer_count"))
    )

    # The plan is wrapped in a struct to make the join key null-safe.
    plan_totals = per_feature.groupBy("plan").agg(F.sum("use_count").alias("plan_uses"))
    return per_feature.join(plan_totals, "plan").selectExpr(
        "plan.subscription_plan",
        "feature",
        "use_count",
        "customer_count",
        "use_count / plan_uses AS plan_share",
    )
