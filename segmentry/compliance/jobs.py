"""Built-in compliance jobs that run on a directory of Parquet sources."""

from pyspark.sql import DataFrame, SparkSession

from segmentry.compliance import consent, sends
from segmentry.compliance.erasure import ErasureManager
from segmentry.job_inputs import load_next_staged_extract, load_staged_extract
from segmentry.plans.build import build
from segmentry.reporting_dates import AS_OF, CLOCK
from segmentry.sources.extract import read_extract, read_next_extract
from segmentry.sources.raw import replace_raw_tables
from segmentry.sources.warehouse import Warehouse


def eligibility_reasons(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each customer's targeting eligibility and reason code."""
    return consent.eligibility_reasons(load_staged_extract(spark, data_dir))


def consent_id_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report whether each raw consent ID matches a customer by trimming, padding, both or neither."""
    return consent.audit_consent_ids(read_extract(spark, data_dir))


def consent_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the share of active customers covered by each consent purpose."""
    return consent.consent_coverage(load_staged_extract(spark, data_dir))


def consent_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return new grants and withdrawals between the two consent extracts."""
    old_extract = load_staged_extract(spark, data_dir)
    new_extract = load_next_staged_extract(spark, data_dir)
    return consent.consent_changes(old_extract.consents, new_extract.consents)


def send_compliance_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return messages sent without marketing consent or after an unsubscribe."""
    return sends.find_noncompliant_sends(load_staged_extract(spark, data_dir))


def contact_pressure(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each customer's peak send count over a rolling seven-day window."""
    return sends.contact_pressure(load_staged_extract(spark, data_dir).interactions)


def customer_erasure(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a warehouse, erase customers missing from the next extract and return the receipt."""
    warehouse = Warehouse.scratch(spark)
    sources = read_extract(spark, data_dir)
    replace_raw_tables(warehouse, sources)
    build(warehouse, as_of=AS_OF, clock=CLOCK, check=False)
    next_ids_df = (
        read_next_extract(spark, data_dir).customers.select("customer_id").distinct()
    )
    deleted_ids_df = (
        sources.customers.select("customer_id").distinct().subtract(next_ids_df)
    )
    return ErasureManager(warehouse).erase(deleted_ids_df).drop("layer")
