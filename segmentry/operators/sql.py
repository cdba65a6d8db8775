"""DuckDB SQL reference implementation of the segmentation logic, used to test the Spark jobs."""

from datetime import datetime

from segmentry.reporting_dates import AS_OF, CLOCK, NEXT_AS_OF
from segmentry.schemas import SEGMENTS

MARKETING = "('PP_011', 'PP_012', 'PP_013', 'PP_014')"
TRIMMED_ID = "'CUST_' || trim(customer_id, ' ')"
PADDED_ID = (
    "'CUST_' || repeat('0', greatest(6 - length(customer_id), 0)) || customer_id"
)


def staged_customers_sql(table: str = "customers") -> str:
    return f"""
SELECT * REPLACE (lower(subscription_plan) AS subscription_plan,
                  lower(subscription_status) AS subscription_status)
FROM {table}"""


def unique_customers_sql(customers_query: str) -> str:
    return f"""
SELECT * FROM ({customers_query}) WHERE customer_id IS NOT NULL
QUALIFY count(*) OVER (PARTITION BY customer_id) = 1"""


def staged_consents_sql(table: str = "consent_registry") -> str:
    return f"SELECT {TRIMMED_ID} AS customer_id, purpose_code, consent_ts FROM {table}"


def any_consent_sql(table: str = "consent_registry") -> str:
    return f"""
SELECT DISTINCT customer_id FROM ({staged_consents_sql(table)})
WHERE customer_id IS NOT NULL AND purpose_code IN (SELECT purpose_code FROM consent_purpose_code)"""


def memberships_sql(mart_query: str) -> str:
    """Build a query that returns each mart row once per true flag, with a ``segment_name``."""
    segment_name_exprs = ", ".join(
        f"CASE WHEN is_{segment} THEN '{segment}' END" for segment in SEGMENTS
    )
    return f"""
SELECT * FROM (SELECT unnest([{segment_name_exprs}]) AS segment_name, * FROM ({mart_query}))
WHERE segment_name IS NOT NULL"""


STAGED_CUSTOMERS = staged_customers_sql()
STAGED_EVENTS = "SELECT * REPLACE (lower(event_type) AS event_type) FROM product_events"
STAGED_INTERACTIONS = """
SELECT * REPLACE (lower(channel) AS channel, lower(interaction_type) AS interaction_type)
FROM campaign_interactions"""
STAGED_CONSENTS = staged_consents_sql()
STAGED_PURPOSES = "SELECT purpose_code, name, legal_ground FROM consent_purpose_code"
PADDED_CONSENTS = f"""
SELECT {PADDED_ID} AS customer_id, purpose_code, consent_ts FROM consent_registry"""

UNIQUE_CUSTOMERS = unique_customers_sql(STAGED_CUSTOMERS)
UNIQUE_NEXT_CUSTOMERS = unique_customers_sql(staged_customers_sql("customers_next"))
ANY_CONSENT = any_consent_sql()
PADDED_MARKETING_CONSENT = f"""
SELECT DISTINCT customer_id FROM ({PADDED_CONSENTS})
WHERE customer_id IS NOT NULL AND purpose_code IN {MARKETING}"""


def metrics(anchor: datetime, live: bool = False, past_only: bool = False) -> str:
    """Build the metrics query as of ``anchor``. With ``past_only``, exclude later log rows."""
    anchor_literal = f"TIMESTAMP '{anchor}'"
    cutoff_filter = f"ts <= {anchor_literal}" if past_only else "true"

    def in_last_days(length: int) -> str:
        return f"ts >= {anchor_literal} - INTERVAL {length} DAY" + (
            "" if live else f" AND ts <= {anchor_literal}"
        )

    query = f"""
WITH used AS (
    SELECT customer_id, max(ts) AS latest,
        count(*) FILTER (event_type = 'login' AND {in_last_days(30)}) AS logins_30,
        count(*) FILTER (event_type = 'login' AND {in_last_days(14)}) AS logins_14,
        count(*) FILTER (event_type = 'support_ticket' AND {in_last_days(90)}) AS tickets,
        count(DISTINCT ts::DATE) FILTER ({in_last_days(14)}) AS recent_days,
        count(DISTINCT ts::DATE)
            FILTER (ts >= {anchor_literal} - INTERVAL 28 DAY AND ts < {anchor_literal} - INTERVAL 14 DAY) AS prior_days
    FROM (SELECT *, event_ts AS ts FROM ({STAGED_EVENTS})) WHERE {cutoff_filter} GROUP BY customer_id
), reached AS (
    SELECT customer_id, count(*) FILTER (interaction_type = 'opened')
        / nullif(count(*) FILTER (interaction_type = 'delivered'), 0) AS rate
    FROM (SELECT *, interaction_ts AS ts FROM ({STAGED_INTERACTIONS}))
    WHERE {cutoff_filter} AND {in_last_days(60)} GROUP BY customer_id
)
SELECT customer_id, {anchor_literal} AS as_of_timestamp,
    coalesce(logins_30, 0) AS logins_last_30_days,
    coalesce(logins_14, 0) AS logins_last_14_days,
    (CAST({anchor_literal} AS DATE) - latest::DATE)::INTEGER AS days_since_last_activity,
    coalesce(tickets, 0) AS support_tickets_last_90_days,
    coalesce(recent_days, 0) AS active_days_last_14_days,
    coalesce(prior_days, 0) AS active_days_prior_14_days,
    coalesce(rate, 0) AS campaign_open_rate_last_60_days,
    round((coalesce(rate, 0) * 100)::VARCHAR::DECIMAL(38, 20), 2)::DOUBLE
        AS campaign_open_rate_last_60_days_percentage
FROM (SELECT DISTINCT customer_id FROM customers WHERE customer_id IS NOT NULL)
LEFT JOIN used USING (customer_id) LEFT JOIN reached USING (customer_id)"""
    if live:
        return f"SELECT * EXCLUDE (as_of_timestamp, logins_last_14_days) FROM ({query})"
    return query


def segment_flags_sql(
    anchor: datetime, in_scope: str, engagement_metric: str = "logins_last_14_days"
) -> str:
    """Build the SELECT list for the five segment flags."""
    return f"""
    coalesce({in_scope} AND subscription_plan = 'premium' AND {engagement_metric} >= 5
        AND campaign_open_rate_last_60_days > 0.30, false) AS is_high_value_engaged,
    coalesce({in_scope} AND days_since_last_activity BETWEEN 30 AND 60, false)
        AS is_at_risk_dormant,
    coalesce({in_scope} AND subscription_plan IN ('basic', 'standard')
        AND logins_last_30_days >= 10 AND support_tickets_last_90_days = 0, false)
        AS is_upgrade_candidate,
    coalesce(subscription_status = 'churned' AND status_change_date >= DATE '{anchor.date()}' - 90
        AND campaign_open_rate_last_60_days > 0.20, false) AS is_winback_target,
    coalesce({in_scope} AND 2 * active_days_last_14_days < active_days_prior_14_days, false)
        AS is_engagement_declining"""


def flagged_customers_sql(
    anchor: datetime, live: bool = False, past_only: bool = False
) -> str:
    """Build a query that returns the mart columns for every customer with a unique ID."""
    engagement_metric = "active_days_last_14_days" if live else "logins_last_14_days"
    return f"""
SELECT customer_id, email, subscription_plan, subscription_status, signup_date, status_change_date,
    measured.* EXCLUDE (customer_id),
    coalesce(subscription_status = 'active' AND customer_id IN ({ANY_CONSENT}), false)
        AS is_eligible,
    {segment_flags_sql(anchor, "subscription_status = 'active'", engagement_metric)}
FROM ({UNIQUE_CUSTOMERS}) JOIN ({metrics(anchor, live, past_only)}) measured USING (customer_id)"""


def mart(anchor: datetime, live: bool = False, past_only: bool = False) -> str:
    return f"SELECT * FROM ({flagged_customers_sql(anchor, live, past_only)}) WHERE is_eligible"


def with_next_extract(query: str) -> str:
    """Wrap ``query`` so that it reads customers and consents from the next extract."""
    return f"""
WITH customers AS (FROM customers_next), consent_registry AS (FROM consent_registry_next)
SELECT * FROM ({query})"""


DATED_METRICS = metrics(AS_OF)
LIVE_METRICS = metrics(CLOCK, live=True)
ALL_CUSTOMERS_FLAGGED = flagged_customers_sql(AS_OF)
DATED_SEGMENTS = mart(AS_OF)
LIVE_SEGMENTS = mart(CLOCK, live=True)
NEXT_DATED_SEGMENTS = with_next_extract(mart(NEXT_AS_OF))

AT = f"TIMESTAMP '{AS_OF}'"

PREVIEW_METRICS = f"""
WITH used AS (
    SELECT customer_id, max(event_ts) AS latest,
        count(*) FILTER (event_type = 'login') AS logins,
        count(*) FILTER (event_type = 'login' AND is_recent) AS recent_logins,
        count(*) FILTER (event_type = 'support_ticket') AS tickets,
        count(DISTINCT event_ts::DATE) FILTER (is_recent) AS recent_days,
        count(DISTINCT event_ts::DATE)
            FILTER (event_ts >= {AT} - INTERVAL 28 DAY AND NOT is_recent) AS prior_days
    FROM (SELECT *, event_ts >= {AT} - INTERVAL 14 DAY AS is_recent FROM product_events)
    WHERE event_ts BETWEEN {AT} - INTERVAL 90 DAY AND {AT} GROUP BY customer_id
), reached AS (
    SELECT customer_id, count(*) FILTER (interaction_type = 'opened')
        / nullif(count(*) FILTER (interaction_type = 'delivered'), 0) AS rate
    FROM campaign_interactions
    WHERE interaction_ts BETWEEN {AT} - INTERVAL 60 DAY AND {AT} GROUP BY customer_id
)
SELECT customer_id, {AT} AS as_of_timestamp,
    coalesce(logins, 0) AS logins_last_30_days,
    coalesce(recent_logins, 0) AS logins_last_14_days,
    coalesce((epoch_us({AT}) - epoch_us(latest)) // 86400000000, 999)::INTEGER
        AS days_since_last_activity,
    coalesce(tickets, 0) AS support_tickets_last_90_days,
    coalesce(recent_days, 0) AS active_days_last_14_days,
    coalesce(prior_days, 0) AS active_days_prior_14_days,
    coalesce(rate, 0) AS campaign_open_rate_last_60_days
FROM (SELECT DISTINCT customer_id FROM customers WHERE customer_id IS NOT NULL)
LEFT JOIN used USING (customer_id) LEFT JOIN reached USING (customer_id)"""

PREVIEW_SEGMENTS = f"""
SELECT *, {segment_flags_sql(AS_OF, "is_eligible")}
FROM (
    SELECT *, coalesce(subscription_status = 'active'
        AND customer_id IN ({PADDED_MARKETING_CONSENT}), false) AS is_eligible
    FROM ({unique_customers_sql("FROM customers")}) JOIN ({PREVIEW_METRICS}) USING (customer_id)
)"""

WINBACK_TARGETS = f"""
SELECT customer_id, email, subscription_plan, status_change_date, campaign_open_rate_last_60_days,
    customer_id IN ({ANY_CONSENT}) AS has_consent
FROM ({ALL_CUSTOMERS_FLAGGED}) WHERE is_winback_target"""

CAMPAIGN_COUNTS = f"""
SELECT customer_id,
    count(*) FILTER (interaction_type = 'delivered') AS delivered_last_60_days,
    count(*) FILTER (interaction_type = 'opened') AS opened_last_60_days
FROM (SELECT DISTINCT customer_id FROM customers WHERE customer_id IS NOT NULL)
LEFT JOIN (
    FROM ({STAGED_INTERACTIONS}) WHERE interaction_ts BETWEEN {AT} - INTERVAL 60 DAY AND {AT}
) USING (customer_id)
GROUP BY customer_id"""

REJECTED_CUSTOMERS = """
SELECT customer_id, CASE WHEN customer_id IS NULL THEN 'null_id' ELSE 'repeated_id' END AS reason,
    count(*) AS row_count
FROM customers GROUP BY customer_id HAVING customer_id IS NULL OR count(*) > 1"""

PROFILE_CHANGES = f"""
WITH repeated AS (
    SELECT customer_id FROM customers GROUP BY ALL HAVING count(customer_id) > 1
    UNION SELECT customer_id FROM customers_next GROUP BY ALL HAVING count(customer_id) > 1
)
SELECT coalesce(a.customer_id, b.customer_id) AS customer_id,
    CASE WHEN a.customer_id IS NULL THEN 'added' WHEN b.customer_id IS NULL THEN 'removed'
         ELSE 'changed' END AS change_type,
    a.subscription_plan AS old_plan, b.subscription_plan AS new_plan,
    a.subscription_status AS old_status, b.subscription_status AS new_status,
    change_type = 'changed' AND (a.email IS DISTINCT FROM b.email
        OR a.phone_number IS DISTINCT FROM b.phone_number) AS contact_changed
FROM ({UNIQUE_CUSTOMERS}) a FULL JOIN ({UNIQUE_NEXT_CUSTOMERS}) b ON a.customer_id = b.customer_id
WHERE coalesce(a.customer_id, b.customer_id) NOT IN (FROM repeated) AND a IS DISTINCT FROM b"""
