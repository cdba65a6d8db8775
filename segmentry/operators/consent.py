"""Consent filters and customer eligibility for the data marts."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from segmentry.operators.customers import unique_customers
from segmentry.schemas import MARKETING_PURPOSES
from segmentry.sources.extract import Extract


def filter_known_consents(consents: DataFrame, purposes: DataFrame) -> DataFrame:
    """Return consent rows whose purpose is in the lookup table.

    No join hint is used: Spark broadcasts the lookup automatically while it is small enough.
    """
    return consents.join(purposes.select("purpose_code"), "purpose_code", "left_semi")


def filter_marketing_consents(
    consents: DataFrame, codes: Sequence[str] = MARKETING_PURPOSES
) -> DataFrame:
    """Return consent rows for any of the given marketing purpose codes."""
    return consents.filter(F.col("purpose_code").isin(*codes))


def holders(consents: DataFrame) -> DataFrame:
    """Return the distinct non-null customer ids in ``consents``."""
    return consents.select("customer_id").filter("customer_id IS NOT NULL").distinct()


def with_consent_flag(
    customers: DataFrame, consents: DataFrame, flag_col: str
) -> DataFrame:
    """Add a boolean ``flag_col`` indicating whether the customer has a row in ``consents``."""
    flags = holders(consents).withColumn(flag_col, F.lit(True))
    return customers.join(flags, "customer_id", "left").fillna({flag_col: False})


def eligible_customers(
    staged: Extract, purpose_codes: Sequence[str] | None = None
) -> DataFrame:
    """Return active customers with a unique id and a consent record, regardless of its date.

    By default any purpose in the lookup table qualifies, including non-marketing
    purposes. Pass ``purpose_codes`` to require consent for one of those codes.
    """
    consents = filter_known_consents(staged.consents, staged.purposes)
    if purpose_codes is not None:
        consents = filter_marketing_consents(consents, purpose_codes)
    active = unique_customers(staged.customers).filter("subscription_status = 'active'")
    return active.join(holders(consents), "customer_id", "left_semi")
