"""Campaign lift measurement from randomized treatment and control groups."""

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from segmentry.functions.text import fold_case
from segmentry.functions.timestamps import TimestampLike, days, timestamp
from segmentry.operators.frames import union_all
from segmentry.session import materialize
from segmentry.sources.extract import Extract

ARMS = ("treatment", "control")

# Half-width of a 95% confidence interval, in standard errors.
_Z_SCORE_95 = "1.96D"


@dataclass(frozen=True)
class LiftResult:
    """Lift per experiment and outcome (``effects``) and exclusions per reason (``left_out``)."""

    effects: DataFrame
    left_out: DataFrame


def measure_lift(
    assignments: DataFrame,
    staged: Extract,
    cutoff: TimestampLike,
    period_days: int = 14,
    experiment: str = "campaign_id",
    start: TimestampLike | None = None,
) -> LiftResult:
    """Measure lift in active days, any activity and unsubscribes over the post-assignment period.

    This is an intention-to-treat analysis: members count from their earliest assignment, whether
    or not they were messaged. Incomplete rows, rows with an unknown arm, and members who are in
    both arms or started after ``cutoff`` are excluded. A confidence interval requires at least
    two members in each arm.

    Args:
        assignments: DataFrame with the ``experiment`` column, ``customer_id``, ``arm`` and,
            unless ``start`` is given, ``assigned_ts``. For stored segment holdouts, pass
            ``experiment="segment_name"`` and a ``start``.
    """
    if period_days < 1:
        raise ValueError("the period must be a day at least")
    if start is not None:
        assignments = assignments.withColumn("assigned_ts", timestamp(start))
    validated = materialize(_validate_assignments(assignments, experiment, cutoff))
    exclusion_counts = (
        validated.filter("reason IS NOT NULL")
        .groupBy("reason")
        .agg(F.count("*").alias("member_count"), F.sum("row_count").alias("row_count"))
    )
    outcomes = _compute_outcomes(
        validated.filter("reason IS NULL"), staged, period_days
    )
    return LiftResult(
        _compare_arms(outcomes).withColumnRenamed("experiment", experiment),
        exclusion_counts,
    )


def _validate_assignments(
    assignments: DataFrame, experiment: str, cutoff: TimestampLike
) -> DataFrame:
    row_exclusion_reason = F.expr(
        """CASE WHEN experiment IS NULL OR customer_id IS NULL OR arm IS NULL
                     OR assigned_ts IS NULL THEN 'incomplete'
                WHEN arm NOT IN ('treatment', 'control') THEN 'other_arm' END"""
    )
    member_exclusion_reason = F.when(F.col("in_both"), "both_arms").when(
        F.col("start") > timestamp(cutoff), "unfinished"
    )
    return (
        assignments.withColumns(
            {"experiment": F.col(experiment), "arm": fold_case("arm", ARMS)}
        )
        .groupBy("experiment", "customer_id", row_exclusion_reason.alias("reason"))
        .agg(
            F.expr("count(*) AS row_count"),
            F.expr("min(assigned_ts) AS start"),
            F.expr("bool_or(arm = 'treatment') AS is_treated"),
            F.expr(
                "bool_or(arm = 'treatment') AND bool_or(arm = 'control') AS in_both"
            ),
        )
        .withColumn("reason", F.coalesce("reason", member_exclusion_reason))
    )


def _compute_outcomes(
    members: DataFrame, staged: Extract, period_days: int
) -> DataFrame:
    """Compute each member's three outcomes in long format (``outcome_name``, ``value``).

    Logs are pre-aggregated to the first and last timestamp per customer and date, which is
    enough to tell whether that date has activity within the period. Dates are binned for the
    range join, and a period spans at most two bins.
    """
    unsubscribes = staged.interactions.filter("interaction_type = 'unsubscribed'")
    activity_logs = [
        staged.events.selectExpr("customer_id", "event_ts AS ts", "true AS is_event"),
        unsubscribes.selectExpr(
            "customer_id", "interaction_ts AS ts", "false AS is_event"
        ),
    ]
    date_bin_sql = f"floor(unix_date(to_date({{}})) / {period_days})".format
    daily_activity = (
        union_all(activity_logs)
        .groupBy("customer_id", "is_event", F.to_date("ts"))
        .agg(F.min("ts").alias("first_ts"), F.max("ts").alias("last_ts"))
        .withColumn("block", F.expr(date_bin_sql("first_ts")))
    )
    start = F.col("start")
    is_event = F.col("is_event")
    in_period = (F.col("last_ts") >= start) & (
        F.col("first_ts") < start + days(period_days)
    )
    return (
        members.withColumn("block", F.expr(date_bin_sql("start")))
        .withColumn("block", F.expr("explode(array(block, block + 1))"))
        .join(daily_activity, ["customer_id", "block"], "left")
        .groupBy("experiment", "customer_id", "is_treated")
        .agg(
            F.count_if(in_period & is_event).alias("active_days"),
            F.count_if(in_period & ~is_event).alias("unsubscribe_days"),
        )
        .selectExpr(
            "experiment",
            "is_treated",
            """stack(3, 'active_days', active_days, 'active', least(active_days, 1),
                        'unsubscribed', least(unsubscribe_days, 1)) AS (outcome_name, value)""",
        )
    )


def _compare_arms(outcomes: DataFrame) -> DataFrame:
    arm_exprs = dict(
        zip(ARMS, ("IF(is_treated, value, NULL)", "IF(is_treated, NULL, value)"))
    )
    variance = " + ".join(
        f"try_divide(var_samp({expr}), count({expr}))" for expr in arm_exprs.values()
    )
    return (
        outcomes.groupBy("experiment", "outcome_name")
        .agg(
            *(
                F.expr(f"count({expr}) AS {arm}_size")
                for arm, expr in arm_exprs.items()
            ),
            *(F.expr(f"avg({expr}) AS {arm}_mean") for arm, expr in arm_exprs.items()),
            F.expr(f"{_Z_SCORE_95} * sqrt({variance}) AS margin"),
        )
        .withColumn("lift", F.expr("treatment_mean - control_mean"))
        .withColumns(
            {"lift_low": F.expr("lift - margin"), "lift_high": F.expr("lift + margin")}
        )
        .drop("margin")
    )
