"""Point-in-time customer engagement features, computed as of a cutoff."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from segmentry.functions.timestamps import TimestampLike, timestamp, to_midnight
from segmentry.operators.activity import union_activity
from segmentry.sources.extract import Extract

# Inclusive ranges of days before the cutoff; day 1 is the day before the cutoff.
_LOOKBACK_WINDOWS = ((1, 7), (8, 14), (15, 28), (29, 56))

_AGGREGATES = {
    "active_bits": "bit_or(IF(events > 0 AND age <= 56, shiftleft(1L, age - 1), 0L))",
    "quiet_days": "min(IF(events > 0, age, NULL))",
    "events_14": "sum(IF(age <= 14, events, 0))",
    "events_90": "sum(IF(age <= 90, events, 0))",
    "logins_30": "sum(IF(age <= 30, logins, 0))",
    "tickets_30": "sum(IF(age <= 30, tickets, 0))",
    "tickets_90": "sum(IF(age <= 90, tickets, 0))",
    "delivered": "sum(delivered)",
    "opened": "sum(opened)",
}
_COUNT_COLUMNS = (
    "events_14",
    "events_90",
    "logins_30",
    "tickets_30",
    "tickets_90",
    "delivered",
)

FEATURES = {
    **{
        f"log_active_days_{first}_to_{last}": (
            f"log1p(bit_count(active_bits & {(1 << last) - (1 << first - 1)}L))"
        )
        for first, last in _LOOKBACK_WINDOWS
    },
    **{f"log_{column}": f"log1p({column})" for column in _COUNT_COLUMNS},
    "log_quiet_days": "ln(coalesce(quiet_days, greatest(datediff(cutoff, signup_date), 1)))",
    "is_silent": "double(events_90 = 0)",
    "recent_share": "(events_14 + 0.5D) / (events_90 + 3)",
    "ticket_share": "tickets_90 / (events_90 + 3)",
    "open_rate": "least((opened + 1) / (delivered + 3), 1D)",
    "is_basic": "double(subscription_plan <=> 'basic')",
    "is_premium": "double(subscription_plan <=> 'premium')",
    "log_tenure_days": "log1p(greatest(datediff(cutoff, signup_date), 0))",
}


def explode_cutoffs(df: DataFrame, cutoffs: Sequence[TimestampLike]) -> DataFrame:
    """Replicate each row once per cutoff, adding a ``cutoff`` column."""
    cutoff_array = F.array(*(timestamp(to_midnight(cutoff)) for cutoff in cutoffs))
    return df.withColumn("cutoff", F.explode(cutoff_array))


def with_engagement_features(
    customers: DataFrame, staged: Extract, cutoffs: Sequence[TimestampLike]
) -> DataFrame:
    """Return one row per customer and ``cutoff``, with ``FEATURES`` as of that midnight.

    ``customers`` must be deduplicated. Features use the plan, the signup date and log
    rows strictly before the cutoff. Customers with no events count as inactive since
    signup. All cutoffs are computed in a single pass over the logs.
    """
    aggregates = (
        explode_cutoffs(union_activity(staged.events, staged.interactions), cutoffs)
        .filter("ts < cutoff")
        .withColumn("age", F.datediff("cutoff", "ts"))
        .groupBy("customer_id", "cutoff")
        .agg(*(F.expr(f"{expr} AS {name}") for name, expr in _AGGREGATES.items()))
    )
    return (
        explode_cutoffs(customers, cutoffs)
        .join(aggregates, ["customer_id", "cutoff"], "left")
        .fillna(0, [name for name in _AGGREGATES if name != "quiet_days"])
        .selectExpr(
            *customers.columns,
            "cutoff",
            *(f"{expr} AS {name}" for name, expr in FEATURES.items()),
        )
    )
