"""Build a data quality report with one pass/fail row per check and audit."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F

from segmentry.functions.text import quoted_list
from segmentry.functions.timestamps import TimestampLike, get_current_time
from segmentry.operators.frames import create_literal_df, union_all
from segmentry.plans.marts import DATED_MART, LIVE_MART
from segmentry.plans.models import TABLE_NAMES, read_models
from segmentry.plans.rules import Rules
from segmentry.quality.audits import (
    find_churned_high_value,
    find_out_of_range_metrics,
    find_false_positive_flags,
)
from segmentry.quality.checks import (
    ACCEPTED_VALUES,
    UNIQUE,
    Check,
    Tables,
    get_checks,
    find_violations,
    get_required_tables,
)
from segmentry.quality.findings import Findings
from segmentry.sources.warehouse import QUALITY, Warehouse

REPORT_TABLE = "check_report"
REPORT_COLUMNS = {
    "table_name": "string",
    "check_name": "string",
    "column_name": "string",
    "failures": "bigint",
    "status": "string",
}

_STATUS = "IF(failures = 0, 'pass', 'fail') AS status"


def build_column_report(tables: Tables, checks: Sequence[Check]) -> DataFrame:
    """Return one report row per column check.

    Unique and accepted-values checks count distinct failing values; the others count rows.
    """
    violations = find_violations(tables, checks).select("number", "row_count")
    check_indexes = violations.sparkSession.range(len(checks), numPartitions=1).toDF(
        "number"
    )
    is_value_check = f"check_name IN ({quoted_list([UNIQUE, ACCEPTED_VALUES])})"

    def check_attribute_sql(attribute: str) -> str:
        return f"array({quoted_list(getattr(check, attribute) for check in checks)})[number]"

    return (
        union_all([violations, check_indexes])
        .groupBy("number")
        .agg(
            F.expr("count(row_count) AS bad_values"),
            F.expr("nvl(sum(row_count), 0) AS bad_rows"),
        )
        .selectExpr(
            f"{check_attribute_sql('table')} AS table_name",
            f"{check_attribute_sql('kind')} AS check_name",
            f"{check_attribute_sql('column')} AS column_name",
            f"IF({is_value_check}, bad_values, bad_rows) AS failures",
            _STATUS,
        )
    )


def build_full_report(
    tables: Tables,
    clock: TimestampLike,
    table_names: Sequence[str] = TABLE_NAMES,
    intended: Rules = Rules(),
) -> DataFrame:
    """Build a report of the column checks and audits that apply to ``table_names``."""
    audits = {}
    metric_tables = [
        mart.metrics_name
        for mart in (LIVE_MART, DATED_MART)
        if mart.metrics_name in table_names
    ]
    if metric_tables:
        violations = find_out_of_range_metrics(
            {name: tables[name] for name in metric_tables}
        )
        audits[metric_tables[0], "metric_ranges"] = violations
    if LIVE_MART.name in table_names:
        mart_df = tables[LIVE_MART.name]
        audits[LIVE_MART.name, "segment_rules"] = find_false_positive_flags(
            mart_df, clock, intended
        )
        audits[LIVE_MART.name, "exclusive_segments"] = find_churned_high_value(mart_df)
    audit_reports = [
        violations.selectExpr("count(*) AS failures").selectExpr(
            f"'{table}' AS table_name",
            f"'{audit}' AS check_name",
            "'*' AS column_name",
            "failures",
            _STATUS,
        )
        for (table, audit), violations in audits.items()
    ]
    return union_all(
        [build_column_report(tables, get_checks(table_names)), *audit_reports]
    )


def check_stored_tables(
    warehouse: Warehouse,
    clock: TimestampLike | None = None,
    table_names: Sequence[str] = TABLE_NAMES,
) -> Findings:
    """Validate the stored tables without rebuilding them, and write the report."""
    tables = read_models(warehouse, get_required_tables(get_checks(table_names)))
    clock = get_current_time(warehouse.spark, clock)
    report = build_full_report(tables, clock, table_names, LIVE_MART.rules(warehouse))
    stored_report = warehouse.replace(QUALITY, REPORT_TABLE, report)
    rows = sorted(stored_report.collect())
    return Findings(stored_report, rows, any(row.failures for row in rows))


def store_report(warehouse: Warehouse, rows: Sequence[Row]) -> DataFrame:
    """Overwrite the stored report with rows collected from individual checks."""
    report = create_literal_df(warehouse.spark, sorted(rows), REPORT_COLUMNS)
    return warehouse.replace(QUALITY, REPORT_TABLE, report)
