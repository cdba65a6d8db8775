"""Business logic audits. Each returns its violations, so an empty result means it passed."""

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from segmentry.functions.text import quoted_list
from segmentry.functions.timestamps import TimestampLike
from segmentry.operators.frames import union_all
from segmentry.operators.metrics import RECENT_DAYS
from segmentry.operators.segments import explode_memberships
from segmentry.plans.rules import Rules
from segmentry.quality.rule_audit import expected_flags
from segmentry.schemas import OPEN_RATE, SEGMENT_FLAGS

# Inclusive upper bound for each count and rate, or None if unbounded. The lower bound is always 0.
UPPER_BOUNDS = {
    "logins_last_30_days": None,
    "logins_last_14_days": None,
    "support_tickets_last_90_days": None,
    "active_days_last_14_days": RECENT_DAYS,
    "active_days_prior_14_days": RECENT_DAYS,
    OPEN_RATE: 1,
}


def find_out_of_range_metrics(metrics_tables: Mapping[str, DataFrame]) -> DataFrame:
    """Return ``model_name`` and ``customer_id`` for rows with an out-of-range count or rate.

    Valid input can also be flagged: a 14-day window with inclusive bounds spans 15
    dates, and opens are not matched to deliveries, so the open rate can exceed 1.
    """

    def find_table_violations(name: str, metrics_df: DataFrame) -> DataFrame:
        conditions = [
            f"{column} < 0" if bound is None else f"{column} NOT BETWEEN 0 AND {bound}"
            for column, bound in UPPER_BOUNDS.items()
            if column in metrics_df.columns
        ]
        return metrics_df.filter(" OR ".join(conditions)).select(
            F.lit(name).alias("model_name"), "customer_id"
        )

    return union_all(
        find_table_violations(name, df) for name, df in metrics_tables.items()
    )


def find_false_positive_flags(
    mart_df: DataFrame, clock: TimestampLike, expected_rules: Rules = Rules()
) -> DataFrame:
    """Return ``customer_id`` and ``segment_name`` for flags set on rows that fail the rule.

    Validates the live mart against the expected rules rather than the rules it was built with.
    Null counts and rates are treated as 0. A rule that still evaluates to null passes.
    """
    rules = expected_flags(clock, expected_rules.thresholds)
    false_positives = {flag: F.col(flag) & ~rule for flag, rule in rules.items()}
    filled_df = mart_df.fillna(
        0, [column for column in UPPER_BOUNDS if column in mart_df.columns]
    )
    return explode_memberships(filled_df.withColumns(false_positives)).select(
        "customer_id", "segment_name"
    )


def find_churned_high_value(mart_df: DataFrame) -> DataFrame:
    """Return churned customers who are flagged as high-value engaged."""
    return mart_df.filter(
        "subscription_status = 'churned' AND is_high_value_engaged"
    ).select("customer_id", "subscription_status", "is_high_value_engaged")


def find_flag_mismatches(variants: Mapping[str, DataFrame]) -> DataFrame:
    """Return flags that differ across segmentation variants, with a ``<variant>_value`` for each.

    If a customer is missing from a variant, all their flags are treated as false in that variant.
    """
    flags = ("is_eligible", *SEGMENT_FLAGS)
    bitmask = " + ".join(
        f"IF({flag}, {1 << position}, 0)" for position, flag in enumerate(flags)
    )
    bitmask_dfs = [
        df.selectExpr("customer_id", f"{bitmask} AS {name}")
        for name, df in variants.items()
    ]
    combined_df = (
        union_all(bitmask_dfs)
        .groupBy("customer_id")
        .agg(*(F.expr(f"nvl(bit_or({name}), 0) AS {name}") for name in variants))
    )
    value_columns = ", ".join(f"{name}_value" for name in variants)
    return (
        combined_df.selectExpr(
            "*", f"posexplode(array({quoted_list(flags)})) AS (position, flag_name)"
        )
        .selectExpr(
            "customer_id",
            "flag_name",
            *(f"bit_get({name}, position) = 1 AS {name}_value" for name in variants),
        )
        .filter(f"greatest({value_columns}) != least({value_columns})")
    )
