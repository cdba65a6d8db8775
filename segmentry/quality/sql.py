"""Reference DuckDB SQL for each quality check. Tests compare the Spark jobs against it."""

from collections.abc import Iterable

from segmentry.operators import sql as core
from segmentry.quality.checks import (
    ACCEPTED_VALUES,
    CHECKS,
    NOT_NULL,
    RELATIONSHIPS,
    UNIQUE,
    Check,
)
from segmentry.quality.drift import METRICS
from segmentry.reporting_dates import AS_OF, CLOCK, DRIFT_AS_OF, FRESHNESS_CLOCK
from segmentry.schemas import (
    CHANNELS,
    EVENT_TYPES,
    FUNNEL_STAGES,
    SEGMENT_FLAGS,
    TIME_COLUMNS,
)

MODEL_TABLES = {
    "stg_customers": core.STAGED_CUSTOMERS,
    "stg_product_events": core.STAGED_EVENTS,
    "stg_campaign_interactions": core.STAGED_INTERACTIONS,
    "stg_consent_registry": core.STAGED_CONSENTS,
    "stg_consent_purpose_code": core.STAGED_PURPOSES,
    "int_customer_metrics": core.LIVE_METRICS,
    "int_customer_metrics_date": core.DATED_METRICS,
    "fct_customer_segments": core.LIVE_SEGMENTS,
    "fct_customer_segments_date": core.DATED_SEGMENTS,
}
WITH_MODELS = "WITH " + ", ".join(
    f"{name} AS ({query})" for name, query in MODEL_TABLES.items()
)

# Record ID and timestamp columns by table. Other tables use customer_id and no timestamp.
_RECORD_COLUMNS = {
    "stg_product_events": ("event_id", "event_ts"),
    "stg_campaign_interactions": ("interaction_id", "interaction_ts"),
    "stg_consent_registry": ("customer_id", "consent_ts"),
    "stg_consent_purpose_code": ("purpose_code", "NULL"),
}


def union_all(queries: Iterable[str]) -> str:
    return "\nUNION ALL ".join(queries)


def _violations_sql(check: Check) -> str:
    table, column = check.table, check.column
    select_prefix = f"SELECT '{table}' AS table_name, '{column}' AS column_name"
    if check.kind == NOT_NULL:
        record_id, record_ts = _RECORD_COLUMNS.get(table, ("customer_id", "NULL"))
        return f"""{select_prefix}, {record_id} AS record_id, {record_ts}::TIMESTAMP AS record_ts
            FROM {table} WHERE {column} IS NULL"""
    alias, violation_condition = {
        UNIQUE: ("key_value", "count(*) > 1"),
        ACCEPTED_VALUES: ("bad_value", f"{column} NOT IN {check.accepted}"),
        RELATIONSHIPS: (
            "orphan_value",
            f"{column} NOT IN (SELECT {column} FROM {check.parent} WHERE {column} IS NOT NULL)",
        ),
    }[check.kind]
    return f"""{select_prefix}, {column} AS {alias}, count(*) AS row_count
        FROM {table} WHERE {column} IS NOT NULL GROUP BY {column} HAVING {violation_condition}"""


def _all_violations_sql(kind: str) -> str:
    return f"{WITH_MODELS} {union_all(_violations_sql(c) for c in CHECKS if c.kind == kind)}"


def _failure_count_sql(check: Check) -> str:
    count_expr = (
        "coalesce(sum(row_count), 0)::BIGINT"
        if check.kind == RELATIONSHIPS
        else "count(*)"
    )
    return f"""SELECT '{check.table}' AS table_name, '{check.kind}' AS check_name,
        '{check.column}' AS column_name, {count_expr} AS failures FROM ({_violations_sql(check)})"""


def false_positive_flags_sql(mart_sql: str) -> str:
    is_active = "subscription_status = 'active'"
    open_rate = "coalesce(campaign_open_rate_last_60_days, 0)"
    recent_days, prior_days = (
        f"coalesce(active_days_{period}_14_days, 0)" for period in ("last", "prior")
    )
    rules = {
        "high_value_engaged": [
            is_active,
            "subscription_plan = 'premium'",
            f"{recent_days} >= 5",
            f"{open_rate} > 0.3",
        ],
        "at_risk_dormant": [is_active, "days_since_last_activity BETWEEN 30 AND 60"],
        "upgrade_candidate": [
            is_active,
            "subscription_plan IN ('basic', 'standard')",
            "coalesce(logins_last_30_days, 0) >= 10",
            "coalesce(support_tickets_last_90_days, 0) = 0",
        ],
        "winback_target": [
            "subscription_status = 'churned'",
            f"status_change_date >= DATE '{CLOCK.date()}' - 90",
            f"{open_rate} > 0.2",
        ],
        "engagement_declining": [
            is_active,
            f"{prior_days} > 0",
            f"2 * {recent_days} < {prior_days}",
        ],
    }
    return f"WITH audited AS ({mart_sql}) " + union_all(
        f"""SELECT customer_id, '{segment}' AS segment_name FROM audited
            WHERE is_{segment} AND NOT ({" AND ".join(conditions)})"""
        for segment, conditions in rules.items()
    )


def churned_high_value_sql(mart_sql: str) -> str:
    return f"""
SELECT customer_id, subscription_status, is_high_value_engaged FROM ({mart_sql})
WHERE subscription_status = 'churned' AND is_high_value_engaged"""


DUPLICATE_KEYS = _all_violations_sql(UNIQUE)
NULL_ROWS = _all_violations_sql(NOT_NULL)
ORPHAN_VALUES = _all_violations_sql(RELATIONSHIPS)
INVALID_VALUES = _all_violations_sql(ACCEPTED_VALUES)
COLUMN_FAILURES = union_all(map(_failure_count_sql, CHECKS))

_OUT_OF_RANGE = union_all(
    f"""SELECT '{model}' AS model_name, customer_id FROM {model}
        WHERE least(*COLUMNS('^logins|^support|^active|rate')) < 0
            OR greatest(active_days_last_14_days, active_days_prior_14_days) > 14
            OR campaign_open_rate_last_60_days > 1"""
    for model in ("int_customer_metrics", "int_customer_metrics_date")
)
METRICS_OUT_OF_RANGE = f"{WITH_MODELS} {_OUT_OF_RANGE}"

CHECK_REPORT = f"""
{WITH_MODELS}
SELECT *, CASE WHEN failures = 0 THEN 'pass' ELSE 'fail' END AS status FROM (
    {COLUMN_FAILURES}
    UNION ALL SELECT 'int_customer_metrics', 'metric_ranges', '*', count(*) FROM ({_OUT_OF_RANGE})
    UNION ALL SELECT 'fct_customer_segments', 'segment_rules', '*', count(*)
        FROM ({false_positive_flags_sql("FROM fct_customer_segments")})
    UNION ALL SELECT 'fct_customer_segments', 'exclusive_segments', '*', count(*)
        FROM ({churned_high_value_sql("FROM fct_customer_segments")})
)"""

_LATEST_TIMESTAMPS = union_all(
    f"SELECT '{source}' AS source_name, max({column}) AS latest_ts FROM {source}"
    for source, column in TIME_COLUMNS.items()
)
SOURCE_FRESHNESS = f"""
SELECT *, (epoch_us(TIMESTAMP '{FRESHNESS_CLOCK}') - epoch_us(latest_ts)) / 1e6 AS age_seconds,
    CASE WHEN age_seconds IS NULL OR age_seconds > 48 * 3600 THEN 'error'
         WHEN age_seconds > 24 * 3600 THEN 'warn' ELSE 'pass' END AS status
FROM ({_LATEST_TIMESTAMPS})"""


def _key_violation_cases(key: str) -> str:
    return f"""WHEN {key} IS NULL THEN 'null_key'
        WHEN count(*) OVER (PARTITION BY {key}) > 1 THEN 'repeated_key'"""


_CUSTOMER_VIOLATION_CASES = """WHEN customer_id IS NULL THEN 'null_reference'
        WHEN customer_id NOT IN (FROM kept) THEN 'orphan'"""

VALIDATION_OUTCOMES = f"""
WITH kept AS (SELECT customer_id FROM ({core.UNIQUE_CUSTOMERS}))
SELECT table_name, coalesce(fault, 'kept') AS outcome, count(*) AS row_count FROM (
    SELECT 'customers' AS table_name, CASE {_key_violation_cases("customer_id")} END AS fault FROM customers
    UNION ALL
    SELECT 'product_events', CASE {_key_violation_cases("event_id")} {_CUSTOMER_VIOLATION_CASES}
        WHEN event_type NOT IN {EVENT_TYPES} THEN 'bad_value' END
    FROM ({core.STAGED_EVENTS})
    UNION ALL
    SELECT 'campaign_interactions', CASE {_key_violation_cases("interaction_id")} {_CUSTOMER_VIOLATION_CASES}
        WHEN channel NOT IN {CHANNELS} OR interaction_type NOT IN {FUNNEL_STAGES}
        THEN 'bad_value' END
    FROM ({core.STAGED_INTERACTIONS})
    UNION ALL
    SELECT 'consent_registry', CASE WHEN purpose_code IS NULL THEN 'null_reference'
        {_CUSTOMER_VIOLATION_CASES}
        WHEN purpose_code NOT IN (SELECT purpose_code FROM consent_purpose_code) THEN 'orphan' END
    FROM ({core.STAGED_CONSENTS})
) GROUP BY ALL"""

_FLAG_VALUES = union_all(
    f"""SELECT customer_id, '{flag}' AS flag_name, coalesce(live.{flag}, false) AS live_value,
            coalesce(dated.{flag}, false) AS as_of_value, preview.{flag} AS preview_value
        FROM preview LEFT JOIN live USING (customer_id) LEFT JOIN dated USING (customer_id)"""
    for flag in ("is_eligible", *SEGMENT_FLAGS)
)
FLAG_MISMATCHES = f"""
WITH live AS ({core.mart(AS_OF, live=True)}), dated AS ({core.DATED_SEGMENTS}),
    preview AS ({core.PREVIEW_SEGMENTS})
SELECT * FROM ({_FLAG_VALUES}) WHERE live_value != as_of_value OR live_value != preview_value"""

_DRIFT_VALUES = union_all(
    f"""SELECT '{side}' AS side, unnest({list(measures)}) AS measure_name,
        unnest([{", ".join(f"{name}::DOUBLE" for name in measures)}]) AS x
    FROM ({build_query(as_of, past_only=True)})"""
    for side, as_of in {"old": AS_OF, "new": DRIFT_AS_OF}.items()
    for measures, build_query in ((METRICS, core.metrics), (SEGMENT_FLAGS, core.mart))
)

METRIC_DRIFT = f"""
WITH seen AS ({_DRIFT_VALUES}), sizes AS (
    SELECT measure_name,
        count(*) FILTER (side = 'old') AS old_rows, count(*) FILTER (side = 'new') AS new_rows,
        count(*) FILTER (side = 'old' AND x IS NULL) AS old_nulls,
        count(*) FILTER (side = 'new' AND x IS NULL) AS new_nulls,
        avg(x) FILTER (side = 'old') AS old_mean, avg(x) FILTER (side = 'new') AS new_mean
    FROM (SELECT unnest({[*METRICS, *SEGMENT_FLAGS]}) AS measure_name)
    LEFT JOIN seen USING (measure_name) GROUP BY ALL
), cuts AS (
    SELECT DISTINCT measure_name, x AS cut FROM (
        SELECT *, row_number() OVER (PARTITION BY measure_name ORDER BY x) AS place,
            count(*) OVER (PARTITION BY measure_name) AS n
        FROM seen WHERE side = 'old' AND x IS NOT NULL
    ), range(1, 10) deciles(k)
    WHERE place = ceil(k * n / 10)
), shares AS (
    SELECT measure_name,
        greatest(count(*) FILTER (side = 'old') / old_rows, 0.0001) AS o,
        greatest(count(*) FILTER (side = 'new') / new_rows, 0.0001) AS n
    FROM (
        SELECT *, CASE WHEN x IS NULL OR measure_name IN {SEGMENT_FLAGS} THEN x ELSE (
            SELECT count(*) FROM cuts WHERE cuts.measure_name = seen.measure_name AND cut < x
        ) END AS bin
        FROM seen
    ) JOIN sizes USING (measure_name)
    GROUP BY measure_name, old_rows, new_rows, bin
), gaps AS (
    SELECT measure_name, abs(count(*) FILTER (side = 'old') OVER rising / old_rows
        - count(*) FILTER (side = 'new') OVER rising / new_rows) AS gap
    FROM seen JOIN sizes USING (measure_name)
    WINDOW rising AS (PARTITION BY measure_name ORDER BY x NULLS FIRST)
)
SELECT *, coalesce(psi > 0.1, true) AS drifted
FROM sizes
LEFT JOIN (SELECT measure_name, max(gap) AS ks_distance FROM gaps GROUP BY ALL) USING (measure_name)
LEFT JOIN (SELECT measure_name, sum((n - o) * ln(n / o)) AS psi FROM shares GROUP BY ALL)
    USING (measure_name)"""
