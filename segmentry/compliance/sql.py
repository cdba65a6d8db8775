"""DuckDB reference queries used by the tests to validate the Spark compliance jobs."""

from segmentry.operators import sql as core

_SENDS = f"""
SELECT * FROM ({core.STAGED_INTERACTIONS})
WHERE interaction_type = 'sent' AND customer_id IS NOT NULL AND interaction_ts IS NOT NULL"""

ELIGIBILITY_REASONS = f"""
SELECT *, is_active AND has_any_consent AS is_eligible,
    CASE WHEN NOT is_active THEN 'not_active' WHEN NOT has_any_consent THEN 'no_consent'
         WHEN NOT has_marketing_consent THEN 'non_marketing_only' ELSE 'marketing' END AS reason
FROM (
    SELECT customer_id, coalesce(subscription_status = 'active', false) AS is_active,
        customer_id IN ({core.ANY_CONSENT}) AS has_any_consent,
        EXISTS (
            FROM ({core.STAGED_CONSENTS}) grants
            WHERE grants.customer_id = own.customer_id AND purpose_code IN {core.MARKETING}
        ) AS has_marketing_consent
    FROM ({core.UNIQUE_CUSTOMERS}) own
)"""

CONSENT_ID_MATCHES = f"""
WITH known AS (SELECT customer_id FROM customers WHERE customer_id IS NOT NULL)
SELECT *,
    CASE WHEN trimmed_id IN (FROM known) AND padded_id IN (FROM known) THEN 'both'
         WHEN trimmed_id IN (FROM known) THEN 'trim_only'
         WHEN padded_id IN (FROM known) THEN 'pad_only' ELSE 'neither' END AS matched_by
FROM (
    SELECT customer_id AS raw_id, count(*) AS row_count,
        {core.TRIMMED_ID} AS trimmed_id, {core.PADDED_ID} AS padded_id
    FROM consent_registry WHERE customer_id IS NOT NULL GROUP BY customer_id
)"""

CONSENT_COVERAGE = f"""
WITH known AS ({core.UNIQUE_CUSTOMERS}), held AS (
    SELECT purposes.purpose_code, legal_ground, count(grants.purpose_code) AS grant_rows,
        count(DISTINCT known.customer_id) AS customer_count,
        count(DISTINCT known.customer_id) FILTER (subscription_status = 'active') AS active_count
    FROM consent_purpose_code purposes
    LEFT JOIN ({core.STAGED_CONSENTS}) grants ON grants.purpose_code = purposes.purpose_code
    LEFT JOIN known ON known.customer_id = grants.customer_id
    GROUP BY ALL
)
SELECT *, coalesce(active_count
    / (SELECT nullif(count(*), 0) FROM known WHERE subscription_status = 'active'), 0)
    AS active_coverage
FROM held"""


def _latest_consents_sql(table: str) -> str:
    return f"""
SELECT customer_id, purpose_code, max(consent_ts) AS last_consent_ts
FROM ({core.staged_consents_sql(table)})
WHERE customer_id IS NOT NULL AND purpose_code IS NOT NULL GROUP BY ALL"""


CONSENT_CHANGES = f"""
WITH earlier AS ({_latest_consents_sql("consent_registry")}), later AS ({_latest_consents_sql("consent_registry_next")})
SELECT customer_id, purpose_code, change_type, last_consent_ts,
    customer_id IN (SELECT customer_id FROM later WHERE purpose_code IN {core.MARKETING})
        AS keeps_marketing
FROM (
    SELECT *, 'withdrawn' AS change_type
    FROM earlier ANTI JOIN later USING (customer_id, purpose_code)
    UNION ALL SELECT *, 'granted' FROM later ANTI JOIN earlier USING (customer_id, purpose_code)
)"""

NONCOMPLIANT_SENDS = f"""
SELECT * FROM (
    SELECT interaction_id, customer_id, campaign_id, channel, interaction_ts AS sent_ts,
        NOT EXISTS (
            FROM ({core.STAGED_CONSENTS}) grants
            WHERE grants.customer_id = sends.customer_id AND purpose_code IN {core.MARKETING}
                AND consent_ts <= sends.interaction_ts
        ) AS lacks_consent,
        (
            SELECT max(stops.interaction_ts) FROM ({core.STAGED_INTERACTIONS}) stops
            WHERE stops.interaction_type = 'unsubscribed' AND stops.customer_id = sends.customer_id
                AND stops.channel = sends.channel AND stops.interaction_ts < sends.interaction_ts
        ) AS unsubscribed_ts
    FROM ({_SENDS}) sends
) WHERE lacks_consent OR unsubscribed_ts IS NOT NULL"""

CONTACT_PRESSURE = f"""
SELECT customer_id, count(*) AS send_count, max(pressure) AS peak_7_day_sends,
    first(interaction_ts ORDER BY pressure DESC, interaction_ts) AS peak_ts
FROM (
    SELECT *, count(*) OVER (
        PARTITION BY customer_id ORDER BY epoch_us(interaction_ts)
        RANGE BETWEEN {7 * 86_400_000_000 - 1} PRECEDING AND CURRENT ROW
    ) AS pressure
    FROM ({_SENDS})
) GROUP BY customer_id"""


def _receipt_row_sql(table_name: str, source_sql: str, *id_exprs: str) -> str:
    """Build the query for a table's receipt row, matching on ``id_exprs`` (default: customer_id)."""
    erase_condition = " OR ".join(
        f"({id_expr}) IN (FROM departed)" for id_expr in id_exprs or ["customer_id"]
    )
    return f"""
SELECT '{table_name}' AS table_name, count(*) FILTER (goes) AS rows_erased,
    count(*) FILTER (NOT goes) AS rows_left,
    count(DISTINCT customer_id) FILTER (NOT goes) AS customers_left
FROM (SELECT customer_id, coalesce({erase_condition}, false) AS goes FROM ({source_sql}))"""


_BARE_ID = "trim(consent_registry.customer_id, ' ') AS bare"
_CONSENT_IDS = (
    "'CUST_' || bare",
    "'CUST_' || repeat('0', greatest(6 - length(bare), 0)) || bare",
)
_ERASURE_SOURCES = {
    **{
        prefix + source: (f"FROM {source}",)
        for prefix in ("", "stg_")
        for source in ("customers", "product_events", "campaign_interactions")
    },
    "consent_registry": (f"SELECT *, {_BARE_ID} FROM consent_registry", *_CONSENT_IDS),
    "stg_consent_registry": (
        f"SELECT {core.TRIMMED_ID} AS customer_id, {_BARE_ID} FROM consent_registry",
        *_CONSENT_IDS,
    ),
    "int_customer_metrics": (core.LIVE_METRICS,),
    "int_customer_metrics_date": (core.DATED_METRICS,),
    "fct_customer_segments": (core.LIVE_SEGMENTS,),
    "fct_customer_segments_date": (core.DATED_SEGMENTS,),
}

ERASURE_RECEIPT = """
WITH departed AS (
    SELECT customer_id FROM customers WHERE customer_id IS NOT NULL
    EXCEPT SELECT customer_id FROM customers_next
)""" + " UNION ALL".join(
    _receipt_row_sql(table_name, *args) for table_name, args in _ERASURE_SOURCES.items()
)
