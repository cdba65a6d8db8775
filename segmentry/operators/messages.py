"""Funnel tracking for campaign messages.

The log has no message ID, so interactions are grouped by customer,
campaign and channel, then matched by timestamp.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame

from segmentry.functions.text import quoted_list
from segmentry.operators.timeline import as_of_self_join

MESSAGE_KEYS = ("customer_id", "campaign_id", "channel")

# Attribution window: an open up to this many hours after a delivery counts as a response.
RESPONSE_HOURS = 72


def steps(
    interactions_df: DataFrame, *stages: str, required: Sequence[str] = MESSAGE_KEYS
) -> DataFrame:
    """Select staged interactions in ``stages`` with non-null timestamp and ``required`` columns.

    The interaction type and timestamp are returned as ``stage`` and ``ts``.
    """
    not_null_filter = " AND ".join(
        f"{column} IS NOT NULL" for column in (*required, "interaction_ts")
    )
    filtered_df = interactions_df.filter(
        f"interaction_type IN ({quoted_list(stages)}) AND {not_null_filter}"
    )
    return filtered_df.selectExpr(
        "interaction_id",
        *MESSAGE_KEYS,
        "interaction_type AS stage",
        "interaction_ts AS ts",
    )


def deliveries_and_opens(interactions_df: DataFrame) -> DataFrame:
    """Return message keys, ``stage`` and ``ts`` for deliveries and opens where none is null."""
    return steps(interactions_df, "delivered", "opened").drop("interaction_id")


def delivery_outcomes(responses_df: DataFrame) -> DataFrame:
    """Return distinct deliveries from ``deliveries_and_opens`` output, with an ``opened`` flag."""
    return (
        as_of_self_join(responses_df, MESSAGE_KEYS, "stage = 'opened'", forward=True)
        .filter("stage = 'delivered'")
        .selectExpr(
            *MESSAGE_KEYS,
            "ts",
            f"(mark.ts <= ts + INTERVAL {RESPONSE_HOURS} HOURS) IS TRUE AS opened",
        )
    )
