"""Reports on the consent registry."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from segmentry.functions.measures import rate
from segmentry.functions.text import (
    padded_customer_id,
    quoted_list,
    trimmed_customer_id,
)
from segmentry.operators.consent import (
    filter_known_consents,
    with_consent_flag,
    filter_marketing_consents,
)
from segmentry.operators.customers import unique_customers
from segmentry.operators.frames import union_all
from segmentry.operators.segments import IS_ACTIVE
from segmentry.schemas import MARKETING_PURPOSES
from segmentry.sources.extract import Extract

IS_MARKETING = f"purpose_code IN ({quoted_list(MARKETING_PURPOSES)})"


def eligibility_reasons(staged: Extract) -> DataFrame:
    """Return each customer's targeting eligibility, reason code and consent flags.

    The marts accept any known purpose, so ``non_marketing_only`` flags customers
    who are included without marketing consent.
    """
    customers_df = _with_active_flag(staged.customers)
    known_consents_df = filter_known_consents(staged.consents, staged.purposes)
    customers_df = with_consent_flag(customers_df, known_consents_df, "has_any_consent")
    customers_df = with_consent_flag(
        customers_df,
        filter_marketing_consents(staged.consents),
        "has_marketing_consent",
    )
    return customers_df.selectExpr(
        "*",
        "is_active AND has_any_consent AS is_eligible",
        """CASE WHEN NOT is_active THEN 'not_active'
                WHEN NOT has_any_consent THEN 'no_consent'
                WHEN NOT has_marketing_consent THEN 'non_marketing_only'
                ELSE 'marketing' END AS reason""",
    )


def audit_consent_ids(raw: Extract) -> DataFrame:
    """Report whether each raw consent ID matches a customer by trimming, padding, both or neither."""
    consent_ids_df = (
        raw.consents.filter("customer_id IS NOT NULL")
        .groupBy(F.col("customer_id").alias("raw_id"))
        .agg(F.count("*").alias("row_count"))
        .withColumns(
            {
                "trimmed_id": trimmed_customer_id("raw_id"),
                "padded_id": padded_customer_id("raw_id"),
            }
        )
    )
    customer_ids_df = (
        raw.customers.select("customer_id").distinct().withColumn("found", F.lit(True))
    )
    return (
        consent_ids_df.join(
            customer_ids_df.toDF("trimmed_id", "by_trim"), "trimmed_id", "left"
        )
        .join(customer_ids_df.toDF("padded_id", "by_pad"), "padded_id", "left")
        .selectExpr(
            *consent_ids_df.columns,
            """CASE WHEN by_trim AND by_pad THEN 'both'
                    WHEN by_trim THEN 'trim_only'
                    WHEN by_pad THEN 'pad_only'
                    ELSE 'neither' END AS matched_by""",
        )
    )


def consent_coverage(staged: Extract) -> DataFrame:
    """Return grant counts, customer counts and active-customer coverage per known purpose."""
    customers_df = _with_active_flag(staged.customers)
    purpose_counts_df = (
        staged.consents.groupBy("customer_id", "purpose_code")
        .agg(F.count("*").alias("grants"))
        .join(customers_df, "customer_id", "left")
        .groupBy("purpose_code")
        .agg(
            F.expr("sum(grants) AS grant_rows"),
            F.expr("count(is_active) AS customer_count"),
            F.expr("count_if(is_active) AS active_count"),
        )
    )
    total_active = customers_df.selectExpr("count_if(is_active)").scalar()
    return (
        staged.purposes.select("purpose_code", "legal_ground")
        .join(purpose_counts_df, "purpose_code", "left")
        .fillna(0)
        .withColumn("active_coverage", rate("active_count", total_active))
    )


def consent_changes(old_df: DataFrame, new_df: DataFrame) -> DataFrame:
    """Return grants and withdrawals between two staged extracts; a deleted row is a withdrawal.

    ``keeps_marketing`` indicates whether the customer has any marketing consent in ``new_df``.
    """
    consent_status_df = (
        union_all(
            [
                old_df.withColumn("is_new", F.lit(False)),
                new_df.withColumn("is_new", F.lit(True)),
            ]
        )
        .filter("customer_id IS NOT NULL AND purpose_code IS NOT NULL")
        .groupBy("customer_id", "purpose_code")
        .agg(
            F.expr("bool_or(NOT is_new) AS was_held"),
            F.expr("bool_or(is_new) AS is_held"),
            F.expr("max(consent_ts) AS last_consent_ts"),
        )
    )

    # After aggregation, each customer has one row per purpose regardless of grant count.
    keeps_marketing = F.max(F.expr(f"is_held AND {IS_MARKETING}")).over(
        Window.partitionBy("customer_id")
    )
    return (
        consent_status_df.filter(f"was_held != is_held OR {IS_MARKETING}")
        .withColumn("keeps_marketing", keeps_marketing)
        .filter("was_held != is_held")
        .selectExpr(
            "customer_id",
            "purpose_code",
            "IF(is_held, 'granted', 'withdrawn') AS change_type",
            "last_consent_ts",
            "keeps_marketing",
        )
    )


def _with_active_flag(customers_df: DataFrame) -> DataFrame:
    flagged_df = customers_df.selectExpr(
        "customer_id", f"({IS_ACTIVE}) IS TRUE AS is_active"
    )
    return unique_customers(flagged_df)
