"""Column checks: unique, not null, relationships and accepted values.

Regardless of the number of checks, each table is scanned once and all checks
share a single shuffle: each row is unpivoted into candidate violations, which
are then counted by check and value.
"""

from collections import defaultdict
from collections.abc import Iterable, Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from segmentry.functions.text import quoted, quoted_list
from segmentry.operators.frames import count_total_rows, union_all
from segmentry.plans.marts import DATED_MART, LIVE_MART
from segmentry.plans.models import staging_name
from segmentry.schemas import (
    CHANNELS,
    EVENT_TYPES,
    FUNNEL_STAGES,
    LEGAL_GROUNDS,
    PLANS,
    STATUSES,
    TIME_COLUMNS,
)
from segmentry.session import bounded_tasks, materialize

UNIQUE = "unique"
NOT_NULL = "not_null"
RELATIONSHIPS = "relationships"
ACCEPTED_VALUES = "accepted_values"

# Each task holds every key it reads in memory, at many times the size on disk.
BYTES_PER_TASK = 16 << 20

Tables = Mapping[str, DataFrame]


@dataclass(frozen=True)
class Check:
    """A constraint on a single column. Nulls pass every check except ``not_null``.

    Attributes:
        parent: the referenced table of a relationships check, matched on the same column name.
        accepted: the exact values allowed by an accepted values check.
    """

    table: str
    kind: str
    column: str
    parent: str | None = None
    accepted: tuple[str, ...] = ()

    @property
    def suspicion(self) -> str:
        """Row-level SQL predicate that selects candidate violations of this check."""
        if self.kind == NOT_NULL:
            return f"{self.column} IS NULL"
        if self.kind == ACCEPTED_VALUES:
            return f"({self.column} NOT IN ({quoted_list(self.accepted)})) IS TRUE"
        return f"{self.column} IS NOT NULL"


def key(table: str, column: str) -> tuple[Check, ...]:
    """Return the unique and not-null checks for a primary key column."""
    return Check(table, UNIQUE, column), Check(table, NOT_NULL, column)


def foreign_key_checks(table: str, column: str, parent: str) -> tuple[Check, ...]:
    """Return the not-null and relationships checks for a foreign key to ``parent``."""
    return Check(table, NOT_NULL, column), Check(
        table, RELATIONSHIPS, column, parent=parent
    )


def accepted_values_check(table: str, column: str, accepted: Iterable[str]) -> Check:
    """Return a check that restricts a column to the accepted values."""
    return Check(table, ACCEPTED_VALUES, column, accepted=tuple(accepted))


def _mart_checks(mart_name: str) -> tuple[Check, ...]:
    return (
        *key(mart_name, "customer_id"),
        accepted_values_check(mart_name, "subscription_plan", PLANS),
        accepted_values_check(mart_name, "subscription_status", STATUSES),
        Check(mart_name, NOT_NULL, "is_eligible"),
    )


_CUSTOMERS = staging_name("customers")
_EVENTS = staging_name("product_events")
_INTERACTIONS = staging_name("campaign_interactions")
_CONSENTS = staging_name("consent_registry")
_PURPOSES = staging_name("consent_purpose_code")

CHECKS = (
    *key(_CUSTOMERS, "customer_id"),
    *key(_EVENTS, "event_id"),
    *foreign_key_checks(_EVENTS, "customer_id", _CUSTOMERS),
    accepted_values_check(_EVENTS, "event_type", EVENT_TYPES),
    *key(_INTERACTIONS, "interaction_id"),
    *foreign_key_checks(_INTERACTIONS, "customer_id", _CUSTOMERS),
    accepted_values_check(_INTERACTIONS, "channel", CHANNELS),
    accepted_values_check(_INTERACTIONS, "interaction_type", FUNNEL_STAGES),
    *foreign_key_checks(_CONSENTS, "customer_id", _CUSTOMERS),
    *foreign_key_checks(_CONSENTS, "purpose_code", _PURPOSES),
    *key(_PURPOSES, "purpose_code"),
    accepted_values_check(_PURPOSES, "legal_ground", LEGAL_GROUNDS),
    *key(LIVE_MART.metrics_name, "customer_id"),
    *key(DATED_MART.metrics_name, "customer_id"),
    Check(DATED_MART.metrics_name, NOT_NULL, "as_of_timestamp"),
    *_mart_checks(LIVE_MART.name),
    Check(LIVE_MART.name, NOT_NULL, "email"),
    *_mart_checks(DATED_MART.name),
    Check(DATED_MART.name, NOT_NULL, "as_of_timestamp"),
)


def get_checks(table_names: Iterable[str], kind: str | None = None) -> list[Check]:
    """Return the checks declared for the given tables, optionally filtered by kind."""
    names = set(table_names)
    return [
        check for check in CHECKS if check.table in names and kind in (None, check.kind)
    ]


def get_required_tables(checks: Iterable[Check]) -> set[str]:
    """Return the names of the tables needed to run ``checks``."""
    return {name for check in checks for name in (check.table, check.parent) if name}


def find_violations(tables: Tables, checks: Sequence[Check]) -> DataFrame:
    """Return violations as ``number`` (the index in ``checks``), ``value`` and ``row_count``.

    Parent keys are unioned in with zero weight and mark their value as matched, so relationships
    checks need no join and hot keys are partially aggregated before the shuffle.
    The result is computed eagerly with a bounded task size and read back from scratch storage.
    """
    exprs_by_table = defaultdict(list)
    for index, check in enumerate(checks):
        index_and_value = f"{index}, string({check.column})"
        exprs_by_table[check.table].append(f"{index_and_value}, 1, {check.suspicion}")
        if check.parent:
            exprs_by_table[check.parent].append(
                f"{index_and_value}, 0, {check.suspicion}"
            )
    candidates_df = union_all(
        tables[name].selectExpr(
            f"stack({len(exprs)}, {', '.join(exprs)}) AS (number, value, weight, matters)"
        )
        for name, exprs in exprs_by_table.items()
    )
    max_row_counts = ", ".join("1" if check.kind == UNIQUE else "0" for check in checks)
    violations_df = (
        candidates_df.filter("matters")
        .groupBy("number", "value")
        .agg(
            F.expr("sum(weight) AS row_count"), F.expr("min(weight) = 0 AS has_parent")
        )
        .filter(f"NOT has_parent AND row_count > array({max_row_counts})[number]")
        .drop("has_parent")
    )
    row_count = count_total_rows(tables[name] for name in exprs_by_table)
    with bounded_tasks(violations_df.sparkSession, BYTES_PER_TASK, row_count):
        return materialize(violations_df)


def list_violations(tables: Tables, kind: str, value_alias: str) -> DataFrame:
    """Return ``table_name``, ``column_name``, value and ``row_count`` for ``kind`` violations."""
    checks = get_checks(tables, kind)
    return find_violations(tables, checks).selectExpr(
        f"array({quoted_list(check.table for check in checks)})[number] AS table_name",
        f"array({quoted_list(check.column for check in checks)})[number] AS column_name",
        f"value AS {value_alias}",
        "row_count",
    )


def list_null_rows(tables: Tables) -> DataFrame:
    """Return not-null violations, with one row per record and null column.

    ``record_id`` is the table's first column and ``record_ts`` is the event time for log tables.
    """

    def find_null_rows(name: str, checks: Sequence[Check]) -> DataFrame:
        df = tables[name]
        ts_expr = next(
            (column for column in TIME_COLUMNS.values() if column in df.columns), "NULL"
        )
        stack_args = ", ".join(
            f"{quoted(check.column)}, {check.suspicion}" for check in checks
        )
        return df.filter(" OR ".join(check.suspicion for check in checks)).selectExpr(
            f"{quoted(name)} AS table_name",
            f"stack({len(checks)}, {stack_args}) AS (column_name, is_missing)",
            f"{df.columns[0]} AS record_id",
            f"CAST({ts_expr} AS timestamp_ntz) AS record_ts",
        )

    checks_by_table = {name: get_checks([name], NOT_NULL) for name in tables}
    candidates_df = union_all(
        find_null_rows(name, checks)
        for name, checks in checks_by_table.items()
        if checks
    )
    return candidates_df.filter("is_missing").drop("is_missing")
