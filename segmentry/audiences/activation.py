"""Campaign activation for segments: send lists, send plans and control groups."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from segmentry.functions.timestamps import TimestampLike, days, timestamp
from segmentry.operators.customers import unique_customers
from segmentry.operators.frames import union_all
from segmentry.operators.messages import steps
from segmentry.operators.segments import explode_memberships
from segmentry.schemas import CHANNEL_PURPOSES
from segmentry.sources.extract import Extract

# Customer contact column for each direct channel.
CONTACT_COLUMNS = {"email": "email", "sms": "phone_number"}

# Retention takes priority over upselling.
SEGMENT_PRIORITY = (
    "winback_target",
    "at_risk_dormant",
    "engagement_declining",
    "upgrade_candidate",
    "high_value_engaged",
)

_HASH_HEX_DIGITS = 12


def get_contactable_channels(staged: Extract) -> DataFrame:
    """Return ``customer_id``, ``channel`` and ``contact`` for each contactable channel.

    A channel is contactable if the customer has a non-blank contact, has consented
    to the channel's purpose and has never unsubscribed from the channel.
    """
    grants = staged.consents.filter(
        F.col("purpose_code").isin(*CHANNEL_PURPOSES.values())
    )
    unsubscribes = staged.interactions.filter("interaction_type = 'unsubscribed'")
    permission_flags = [
        F.expr(
            f"count_if(purpose_code = '{purpose}') > 0 AND count_if(channel = '{channel}') = 0"
        ).alias(f"allows_{channel}")
        for channel, purpose in CHANNEL_PURPOSES.items()
    ]
    permissions = (
        union_all([grants, unsubscribes]).groupBy("customer_id").agg(*permission_flags)
    )
    stack_args = ", ".join(
        f"'{channel}', trim({column}), allows_{channel}"
        for channel, column in CONTACT_COLUMNS.items()
    )
    return (
        unique_customers(staged.customers)
        .join(permissions, "customer_id")
        .selectExpr(
            "customer_id",
            f"stack({len(CONTACT_COLUMNS)}, {stack_args}) AS (channel, contact, is_allowed)",
        )
        .filter("is_allowed AND contact != ''")
        .drop("is_allowed")
    )


def build_channel_lists(mart: DataFrame, staged: Extract) -> DataFrame:
    """Return one row per segment member and contactable channel."""
    recipients = explode_memberships(mart).join(
        get_contactable_channels(staged), "customer_id"
    )
    return recipients.select("segment_name", "channel", "customer_id", "contact")


def build_send_plan(
    channel_lists: DataFrame,
    interactions: DataFrame,
    send_time: TimestampLike,
    weekly_cap: int = 2,
    priority: Sequence[str] = SEGMENT_PRIORITY,
) -> DataFrame:
    """Select one message per customer to avoid duplicate sends from overlapping segments.

    The customer's first segment in ``priority`` is used, with email preferred over
    SMS. ``recent_sends`` counts sends on all channels in the seven days up to
    ``send_time``. Customers who have reached ``weekly_cap`` are flagged ``is_held_back``.
    """
    ts, send_ts = F.col("ts"), timestamp(send_time)
    recent_sends = (
        steps(interactions, "sent", required=["customer_id"])
        .filter((ts > send_ts - days(7)) & (ts <= send_ts))
        .groupBy("customer_id")
        .agg(F.count("*").alias("recent_sends"))
    )
    sort_key = F.struct(
        F.array_position(F.lit(list(priority)), F.col("segment_name")),
        F.array_position(F.lit(list(CONTACT_COLUMNS)), F.col("channel")),
    )
    return (
        channel_lists.filter(F.col("segment_name").isin(*priority))
        .groupBy("customer_id")
        .agg(
            F.min_by(F.struct("segment_name", "channel", "contact"), sort_key).alias(
                "message"
            )
        )
        .join(recent_sends, "customer_id", "left")
        .fillna(0)
        .select("customer_id", "message.*", "recent_sends")
        .withColumn("is_held_back", F.col("recent_sends") >= weekly_cap)
    )


def holdout_arm(customer_id: Column, seed: int, control_share: float) -> Column:
    """Return a column that assigns each customer to the control or treatment group.

    The arm depends only on a hash of the seed and customer id, so it is stable across
    segments and runs, and any tool with MD5 can reproduce it.
    """
    if not 0 <= control_share <= 1:
        raise ValueError("control_share must lie between 0 and 1")
    digest = F.md5(F.concat(F.lit(f"{seed}:"), customer_id))
    hash_value = F.conv(F.substring(digest, 1, _HASH_HEX_DIGITS), 16, 10).cast("bigint")
    is_control = hash_value < int(control_share * 16**_HASH_HEX_DIGITS)
    return F.when(is_control, "control").otherwise("treatment")


def assign_holdout(
    mart: DataFrame, seed: int = 1, control_share: float = 0.10
) -> DataFrame:
    """Assign a holdout ``arm`` to each segment member."""
    arm = holdout_arm(F.col("customer_id"), seed, control_share)
    return explode_memberships(mart).withColumn("arm", arm)
