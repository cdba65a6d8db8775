"""DuckDB reference queries for build outputs, used by the tests to verify the Spark jobs."""

from datetime import datetime

from segmentry.operators import sql as core
from segmentry.plans.models import MODELS
from segmentry.quality.sql import COLUMN_FAILURES, WITH_MODELS, union_all
from segmentry.reporting_dates import (
    CLOCK,
    DAILY_AS_OF,
    FIRST_CLOCK,
    NEXT_AS_OF,
    PREVIOUS_MONTH_END,
)
from segmentry.schemas import SEGMENT_FLAGS, SOURCE_COLUMNS
from segmentry.sources.sql import build_parsed_lines_query

FEATURE_TABLES = (
    "int_customer_metrics",
    "int_customer_metrics_date",
    "fct_customer_segments",
    "fct_customer_segments_date",
)


def _merged(first_run_sql: str, second_run_sql: str) -> str:
    return f"""
WITH second_run AS ({second_run_sql})
SELECT * FROM second_run
UNION ALL SELECT * FROM ({first_run_sql}) ANTI JOIN second_run USING (customer_id)"""


MERGED_DATED_MART = _merged(core.DATED_SEGMENTS, core.NEXT_DATED_SEGMENTS)
MERGED_LIVE_MART = _merged(
    core.mart(FIRST_CLOCK, live=True, past_only=True),
    core.with_next_extract(core.mart(CLOCK, live=True)),
)
MONTH_END_MART = core.mart(PREVIOUS_MONTH_END)

MART_UNDER_MARKETING_RULES = f"""
SELECT * REPLACE (
        coalesce(subscription_plan = 'premium' AND logins_last_14_days >= 3
            AND campaign_open_rate_last_60_days > 0.20, false) AS is_high_value_engaged
    ),
    support_tickets_last_90_days >= 2 AS is_support_heavy
FROM ({core.DATED_SEGMENTS})
WHERE customer_id IN (
    SELECT customer_id FROM ({core.STAGED_CONSENTS}) JOIN consent_purpose_code USING (purpose_code)
    WHERE purpose_code IN {core.MARKETING}
)"""


def _loaded_rows_sql(source: str) -> str:
    columns = ", ".join(SOURCE_COLUMNS[source])
    return f"SELECT {columns} FROM ({build_parsed_lines_query(source)}) WHERE verdict = 'loaded'"


_MART_FROM_LOADED_SOURCES = f"""
WITH landed_customers AS (
    {_loaded_rows_sql("customers")}
    QUALIFY 1 = row_number() OVER (
        PARTITION BY customer_id ORDER BY file_name DESC, line_no DESC, line_id DESC
    )
), customers AS (
    FROM landed_customers
    UNION ALL FROM customers_next ANTI JOIN landed_customers USING (customer_id)
), product_events AS (
    FROM main.product_events UNION ALL {_loaded_rows_sql("product_events")}
), campaign_interactions AS (
    FROM main.campaign_interactions UNION ALL {_loaded_rows_sql("campaign_interactions")}
), consent_registry AS (
    FROM consent_registry_next UNION ALL {_loaded_rows_sql("consent_registry")}
)
SELECT * FROM ({core.mart(DAILY_AS_OF)})"""

MART_AFTER_DAILY_RUN = _merged(core.NEXT_DATED_SEGMENTS, _MART_FROM_LOADED_SOURCES)

SYNC_LOG = f"""
WITH earlier AS ({core.DATED_SEGMENTS}), later AS ({core.NEXT_DATED_SEGMENTS}),
same AS (
    SELECT * EXCLUDE (as_of_timestamp) FROM earlier
    INTERSECT SELECT * EXCLUDE (as_of_timestamp) FROM later
)
SELECT customer_id,
    CASE WHEN earlier.is_eligible IS NULL THEN 'insert' WHEN later.is_eligible IS NULL THEN 'delete'
         WHEN same.is_eligible THEN 'unchanged' ELSE 'update' END AS action,
    later.as_of_timestamp, {", ".join(f"later.{flag}" for flag in SEGMENT_FLAGS)}
FROM earlier FULL JOIN later USING (customer_id) LEFT JOIN same USING (customer_id)"""

STALE_ROWS = f"""
WITH listed AS (
    SELECT customer_id, count(*) AS copies, min(lower(subscription_status)) AS status
    FROM customers_next GROUP BY customer_id
)
SELECT customer_id, as_of_timestamp,
    CASE WHEN copies IS NULL THEN 'gone' WHEN copies > 1 THEN 'repeated_id'
         WHEN status IS DISTINCT FROM 'active' THEN 'not_active' ELSE 'no_consent' END AS reason,
    {" + ".join(f"{flag}::INTEGER" for flag in SEGMENT_FLAGS)} AS segment_count
FROM ({MERGED_DATED_MART}) LEFT JOIN listed USING (customer_id)
WHERE as_of_timestamp < TIMESTAMP '{NEXT_AS_OF}'"""

SHARED_VIEW_ROWS = WITH_MODELS + "\nUNION ALL BY NAME".join(
    f" SELECT 'shared_{table}' AS view_name, * FROM {table}"
    for table in reversed(FEATURE_TABLES)
)

METRICS_HISTORY = union_all(
    f"SELECT * FROM ({core.metrics(datetime(2025, 6, day), past_only=True)})"
    for day in range(1, 31)
)

_SUBSCRIPTION_COLUMNS = "customer_id, subscription_plan, subscription_status"

SUBSCRIPTION_HISTORY = f"""
WITH earlier AS (SELECT {_SUBSCRIPTION_COLUMNS} FROM ({core.UNIQUE_CUSTOMERS})), later AS (
    SELECT {_SUBSCRIPTION_COLUMNS} FROM ({core.UNIQUE_NEXT_CUSTOMERS})
    UNION ALL
    FROM earlier
    WHERE customer_id IN (SELECT customer_id FROM customers_next GROUP BY ALL HAVING count(*) > 1)
)
SELECT *, DATE '2025-07-02' AS valid_from, DATE '2025-07-14' AS valid_to
FROM (FROM earlier EXCEPT FROM later)
UNION ALL SELECT *, DATE '2025-07-02', NULL FROM (FROM earlier INTERSECT FROM later)
UNION ALL SELECT *, DATE '2025-07-14', NULL FROM (FROM later EXCEPT FROM earlier)"""


def _get_upstream_models(name: str) -> set[str]:
    return {
        model
        for dep in MODELS[name].needs
        for model in (dep, *_get_upstream_models(dep))
    }


_MODEL_SIZES = union_all(
    f"""SELECT '{name}' AS model_name, {sorted(_get_upstream_models(name))}::VARCHAR[] AS upstream,
        count(*) AS size FROM {name.removeprefix("shared_")}"""
    for name in MODELS
)
GATED_OUTCOMES = f"""
{WITH_MODELS}, judged AS (
    SELECT allowed_percent, model_name, upstream, size,
        count(*) FILTER (failures * 100 > allowed_percent * size) AS breaches
    FROM (SELECT unnest([0, 2]) AS allowed_percent, * FROM ({_MODEL_SIZES}))
    LEFT JOIN ({COLUMN_FAILURES}) ON table_name = model_name
    GROUP BY ALL
)
SELECT allowed_percent, model_name,
    CASE WHEN is_blocked THEN 'skipped' WHEN breaches > 0 THEN 'failed' ELSE 'passed' END AS status,
    CASE WHEN NOT is_blocked THEN size END AS row_count,
    CASE WHEN NOT is_blocked THEN breaches END AS failed_checks
FROM (
    SELECT *, EXISTS (
        FROM judged other WHERE other.allowed_percent = own.allowed_percent
            AND other.breaches > 0 AND list_contains(own.upstream, other.model_name)
    ) AS is_blocked
    FROM judged own
)"""
