"""Compliance audits of sent messages."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from segmentry.functions.timestamps import days
from segmentry.operators.consent import filter_marketing_consents
from segmentry.operators.messages import MESSAGE_KEYS, steps
from segmentry.operators.skew import salted_join, repeat_rows
from segmentry.operators.timeline import compute_peak_load, as_of_self_join
from segmentry.session import materialize
from segmentry.sources.extract import Extract


def find_noncompliant_sends(staged: Extract) -> DataFrame:
    """Return sends without prior marketing consent or after an unsubscribe on the same channel.

    Grants with a null timestamp are ignored, and a later grant does not override an unsubscribe.
    """
    interactions_df = steps(
        staged.interactions, "sent", "unsubscribed", required=["customer_id"]
    )
    is_unsubscribe = "stage = 'unsubscribed' AND channel IS NOT NULL"
    joined_df = as_of_self_join(
        interactions_df, ["customer_id", "channel"], is_unsubscribe, inclusive=False
    )
    first_consents_df = (
        filter_marketing_consents(staged.consents)
        .groupBy("customer_id")
        .agg(F.min("consent_ts").alias("first_consent_ts"))
    )
    flagged_sends_df = salted_join(
        joined_df.filter("stage = 'sent'"),
        first_consents_df,
        ["customer_id"],
        "left",
        sizes=materialize(interactions_df.groupBy("customer_id").count()),
    ).selectExpr(
        "interaction_id",
        *MESSAGE_KEYS,
        "ts AS sent_ts",
        "(first_consent_ts <= ts) IS NOT TRUE AS lacks_consent",
        "mark.ts AS unsubscribed_ts",
        "copies",
    )
    return repeat_rows(
        flagged_sends_df.filter("lacks_consent OR unsubscribed_ts IS NOT NULL"),
        "copies",
    )


def contact_pressure(interactions_df: DataFrame, window_days: int = 7) -> DataFrame:
    """Return each customer's total sends, rolling-window peak and earliest peak timestamp."""
    sends_df = steps(interactions_df, "sent", required=["customer_id"])
    peaks_df = compute_peak_load(sends_df, ["customer_id"], days(window_days))
    return peaks_df.withColumnsRenamed(
        {"total": "send_count", "peak": f"peak_{window_days}_day_sends"}
    )
