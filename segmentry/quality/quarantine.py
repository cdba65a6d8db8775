"""Split staged sources into valid rows and quarantined rows that fail a staging check."""

from dataclasses import replace

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from segmentry.operators.customers import unique_customers
from segmentry.operators.frames import union_all
from segmentry.operators.skew import salted_join
from segmentry.plans.models import staging_name
from segmentry.quality.checks import (
    ACCEPTED_VALUES,
    RELATIONSHIPS,
    UNIQUE,
    get_checks,
    find_violations,
)
from segmentry.session import run_concurrently
from segmentry.sources.extract import Extract
from segmentry.sources.tables import Table
from segmentry.sources.warehouse import QUALITY, Warehouse

VALIDATED_SOURCES = (
    "customers",
    "product_events",
    "campaign_interactions",
    "consent_registry",
)

_VALID_CUSTOMERS = "kept_customers"

# Checks that cannot be evaluated row by row. Customer foreign keys must match a valid customer.
_TABLE_WIDE_CHECKS = [
    (
        replace(check, parent=_VALID_CUSTOMERS)
        if check.parent == staging_name("customers")
        else check
    )
    for check in get_checks(map(staging_name, VALIDATED_SOURCES))
    if check.kind in (UNIQUE, RELATIONSHIPS)
]


def find_invalid_keys(staged: Extract) -> DataFrame:
    """Find duplicate keys and orphaned foreign keys across all validated sources in one pass.

    The result is materialized so that Spark knows its size when planning the joins in ``screen``.
    """
    tables = {staging_name(source): df for source, df in staged.items()}
    tables[_VALID_CUSTOMERS] = unique_customers(staged.customers.select("customer_id"))
    return find_violations(tables, _TABLE_WIDE_CHECKS)


def screen(df: DataFrame, source: str, invalid_keys_df: DataFrame) -> DataFrame:
    """Label each staged row of a source with the first matching validation ``outcome``.

    In priority order: null_key, repeated_key (all rows sharing the key), null_reference,
    orphan, bad_value and kept. Rows that reference a quarantined customer are orphans.
    """
    table, flagged_df = staging_name(source), df
    conditions_by_outcome = {
        "null_key": [],
        "repeated_key": [],
        "null_reference": [],
        "orphan": [],
    }
    for index, check in enumerate(_TABLE_WIDE_CHECKS):
        if check.table != table:
            continue
        violations_df = invalid_keys_df.filter(f"number = {index}").withColumnRenamed(
            "value", check.column
        )
        if check.kind == UNIQUE:
            null_outcome = "null_key"
            violation_outcome = "repeated_key"
            key_counts_df = violations_df.withColumnRenamed("row_count", "count")
        else:
            null_outcome = "null_reference"
            violation_outcome = "orphan"
            key_counts_df = df.groupBy(check.column).count()
        failure_flags_df = violations_df.selectExpr(
            check.column, f"true AS fails_{index}"
        )
        flagged_df = salted_join(
            flagged_df, failure_flags_df, [check.column], "left", key_counts_df
        )
        conditions_by_outcome[null_outcome].append(f"{check.column} IS NULL")
        conditions_by_outcome[violation_outcome].append(f"fails_{index}")
    conditions_by_outcome["bad_value"] = [
        check.suspicion for check in get_checks([table], ACCEPTED_VALUES)
    ]
    when_clauses = [
        f"WHEN {condition} THEN '{outcome}'"
        for outcome, conditions in conditions_by_outcome.items()
        for condition in conditions
    ]
    return flagged_df.selectExpr(
        *df.columns, f"CASE {' '.join(when_clauses)} ELSE 'kept' END AS outcome"
    )


class Quarantine:
    """Storage for each source's valid and quarantined rows.

    Both are stored in one table partitioned by outcome, so they are written in a
    single pass and overwritten together, and reading one never scans the other.
    """

    def __init__(self, warehouse: Warehouse):
        self.warehouse = warehouse

    def replace(self, staged: Extract) -> None:
        """Validate the four sources and overwrite the stored results."""
        invalid_keys_df = find_invalid_keys(staged)

        def write(source: str) -> None:
            validated_df = screen(staged[source], source, invalid_keys_df)
            self._table(source).replace(validated_df, partition_by=["outcome"])

        run_concurrently(self.warehouse.spark, write, VALIDATED_SOURCES)

    def kept(self, source: str) -> DataFrame:
        return self._table(source).read().filter("outcome = 'kept'").drop("outcome")

    def quarantined(self, source: str) -> DataFrame:
        """Return the rows that failed validation, with all columns and their ``outcome``."""
        return self._table(source).read().filter("outcome != 'kept'")

    def summary(self) -> DataFrame:
        """Return ``row_count`` by ``table_name`` and ``outcome``."""
        outcomes_df = union_all(
            self._table(source)
            .read()
            .selectExpr(f"'{source}' AS table_name", "outcome")
            for source in VALIDATED_SOURCES
        )
        return outcomes_df.groupBy("table_name", "outcome").agg(
            F.count("*").alias("row_count")
        )

    def _table(self, source: str) -> Table:
        return self.warehouse.table(QUALITY, f"screened_{source}")
