"""Subscription survival analysis, treating ongoing subscriptions as right-censored."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from segmentry.functions.timestamps import TimestampLike, to_midnight
from segmentry.operators.customers import unique_customers


def estimate_survival_curves(customers: DataFrame, as_of: TimestampLike) -> DataFrame:
    """Compute the Kaplan-Meier estimate per plan at each observed tenure in days.

    Subscriptions that have not churned by ``as_of`` are censored at that date. Churned
    customers with a null or pre-signup churn date are excluded. Rows are aggregated by
    plan and tenure before the window functions run.
    """
    as_of_date = F.lit(to_midnight(as_of).date())
    signup_date = F.col("signup_date")
    change_date = F.col("status_change_date")
    is_churned = F.col("subscription_status").eqNullSafe("churned")
    has_ended = is_churned & (change_date <= as_of_date)
    tenure = F.datediff(
        F.when(has_ended, change_date).otherwise(as_of_date), signup_date
    ).alias("tenure_days")
    subscriptions = customers.drop("email", "phone_number")
    tenure_counts = (
        unique_customers(subscriptions)
        .filter(
            (signup_date <= as_of_date) & (~is_churned | (change_date >= signup_date))
        )
        .groupBy("subscription_plan", tenure)
        .agg(F.count("*").alias("ended"), F.count_if(has_ended).alias("churned_count"))
    )
    plan_window = Window.partitionBy("subscription_plan")
    at_risk = F.sum("ended").over(plan_window.orderBy(F.desc("tenure_days")))
    survival = F.product(F.expr("1 - churned_count / at_risk")).over(
        plan_window.orderBy("tenure_days")
    )
    return tenure_counts.withColumn("at_risk", at_risk).select(
        "subscription_plan",
        "tenure_days",
        "at_risk",
        "churned_count",
        F.expr("ended - churned_count AS censored_count"),
        survival.alias("survival"),
    )
