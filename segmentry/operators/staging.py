"""Staging: normalise categorical values and consent ids, leaving other values unchanged.

Rows are never dropped and categorical values are never trimmed, so the data quality
checks still see every defect in the input. Supports both batch and streaming DataFrames.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from segmentry.functions.text import fold_case, padded_customer_id, trimmed_customer_id
from segmentry.schemas import (
    CHANNELS,
    EVENT_TYPES,
    FUNNEL_STAGES,
    LOG_DATE,
    PLANS,
    SOURCE_COLUMNS,
    STATUSES,
)
from segmentry.sources.extract import Extract


def stage_customers(customers: DataFrame) -> DataFrame:
    """Stage customers, lowercasing the subscription plan and status."""
    return _lowercase_labels(
        customers, "customers", subscription_plan=PLANS, subscription_status=STATUSES
    )


def stage_events(events: DataFrame) -> DataFrame:
    """Stage product events, lowercasing the event type."""
    return _lowercase_labels(events, "product_events", event_type=EVENT_TYPES)


def stage_interactions(interactions: DataFrame) -> DataFrame:
    """Stage campaign interactions, lowercasing the channel and funnel stage."""
    return _lowercase_labels(
        interactions,
        "campaign_interactions",
        channel=CHANNELS,
        interaction_type=FUNNEL_STAGES,
    )


def stage_consents(consents: DataFrame, pad_ids: bool = False) -> DataFrame:
    """Stage consent records, converting customer ids to the format the other tables use.

    The registry's raw ids are trimmed for the marts and zero-padded for the preview.
    """
    to_customer_id = padded_customer_id if pad_ids else trimmed_customer_id
    return _conform_to_schema(
        consents, "consent_registry", customer_id=to_customer_id("customer_id")
    )


def stage_purposes(purposes: DataFrame) -> DataFrame:
    """Stage the consent purpose lookup table, with its key column first."""
    return purposes.select("purpose_code", "name", "legal_ground")


STAGERS = {
    "customers": stage_customers,
    "product_events": stage_events,
    "campaign_interactions": stage_interactions,
    "consent_registry": stage_consents,
    "consent_purpose_code": stage_purposes,
}


def stage(raw: Extract) -> Extract:
    """Stage all five sources."""
    return Extract(lambda source: STAGERS[source](raw[source]))


def _lowercase_labels(
    rows: DataFrame, source: str, **known_values: Sequence[str]
) -> DataFrame:
    lowercased = {
        name: fold_case(name, values) for name, values in known_values.items()
    }
    return _conform_to_schema(rows, source, **lowercased)


def _conform_to_schema(rows: DataFrame, source: str, **overrides: Column) -> DataFrame:
    """Select the source's columns, casting those not in ``overrides``, plus any log date."""
    columns = [
        (
            overrides[name].alias(name)
            if name in overrides
            else F.expr(f"{name}::{dtype} AS {name}")
        )
        for name, dtype in SOURCE_COLUMNS[source].items()
    ]
    return rows.select([*columns, LOG_DATE] if LOG_DATE in rows.columns else columns)
