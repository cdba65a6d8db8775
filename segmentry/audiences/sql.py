"""DuckDB reference queries used by the tests to validate the Spark audience jobs."""

from segmentry.audiences.activation import SEGMENT_PRIORITY
from segmentry.operators import sql as core
from segmentry.plans.sql import MERGED_DATED_MART
from segmentry.schemas import OPEN_RATE, SEGMENT_FLAGS, SEGMENT_LABELS, SEGMENTS

FLAGS = ", ".join(SEGMENT_FLAGS)
SEGMENT_NAMES = f"SELECT unnest({['all', *SEGMENTS]}) AS segment_name"

_WITH_MART = f"WITH mart AS ({core.DATED_SEGMENTS})"
_MEMBERS = core.memberships_sql("FROM mart")
MEMBERS_AND_ALL = f"{_MEMBERS} UNION ALL SELECT 'all', * FROM mart"

_KPIS = f"""
    count(customer_id) AS audience_size,
    coalesce(avg({OPEN_RATE}), 0) AS avg_open_rate,
    coalesce(avg((members.subscription_plan = 'premium')::INTEGER), 0) AS premium_share,
    coalesce(avg(active_days_last_14_days), 0) AS avg_active_days"""

_CSV_ROUND_TRIP = """REPLACE (nullif(email, '') AS email,
    nullif(subscription_plan, '') AS subscription_plan)"""

_EXPLORER_COLUMNS = f"""as_of_timestamp, email, subscription_plan, subscription_status,
    logins_last_30_days, active_days_last_14_days, {OPEN_RATE}, {FLAGS}"""

PREVIEW_THEN_EXPORT = f"""
SELECT 'preview' AS origin, customer_id, {core.AT} AS data_through, {_EXPLORER_COLUMNS}
FROM ({core.PREVIEW_SEGMENTS}) WHERE is_eligible
UNION ALL
SELECT 'export', customer_id, max(as_of_timestamp) OVER (), {_EXPLORER_COLUMNS}
FROM (SELECT * {_CSV_ROUND_TRIP} FROM ({MERGED_DATED_MART}))"""

UPGRADE_CAMPAIGN_EXPORT = f"""
{_WITH_MART}
SELECT * {_CSV_ROUND_TRIP} FROM mart
WHERE is_upgrade_candidate AND subscription_plan IN ('basic', 'standard')
    AND subscription_status = 'active' AND {OPEN_RATE} >= 0.25"""

AUDIENCE_RECORDS = f"""
{_WITH_MART}
SELECT customer_id, email, subscription_plan, subscription_status, {OPEN_RATE},
    logins_last_30_days, active_days_last_14_days, {FLAGS}
FROM mart WHERE subscription_plan IS NOT NULL"""

AUDIENCE_KPIS = f"""
{_WITH_MART}
SELECT segment_name, {_KPIS}
FROM ({SEGMENT_NAMES}) LEFT JOIN (
    FROM ({MEMBERS_AND_ALL})
    WHERE subscription_plan IN ('basic', 'standard', 'premium') AND {OPEN_RATE} >= 0.10
) members USING (segment_name)
GROUP BY segment_name"""

KPI_CUBE = f"""
{_WITH_MART}, settings AS (
    FROM ({SEGMENT_NAMES}), (SELECT subscription_plan FROM mart UNION SELECT NULL),
        (SELECT unnest(range(0, 101, 5))::INTEGER AS min_open_percent)
)
SELECT settings.*, {_KPIS}
FROM settings LEFT JOIN ({MEMBERS_AND_ALL}) members
    ON members.segment_name = settings.segment_name AND {OPEN_RATE} >= min_open_percent / 100
    AND members.subscription_plan = coalesce(settings.subscription_plan, members.subscription_plan)
GROUP BY ALL"""

SEGMENT_REACH = _WITH_MART + " UNION ALL".join(
    f" SELECT '{label}' AS segment_label, count(*) AS customer_count FROM mart WHERE is_{segment}"
    for segment, label in SEGMENT_LABELS.items()
)

FACET_VALUES = f"""
{_WITH_MART}
SELECT *, (row_number() OVER (PARTITION BY facet ORDER BY facet_value))::INTEGER AS sort_position
FROM (
    SELECT 'subscription_plan' AS facet, subscription_plan AS facet_value FROM mart
    UNION SELECT 'subscription_status', subscription_status FROM mart
) WHERE facet_value IS NOT NULL"""

_CHANNEL_LISTS_FROM_MART = f"""contacts AS (
    SELECT customer_id, 'email' AS channel, 'PP_012' AS purpose_code, trim(email, ' ') AS contact
    FROM customers
    UNION ALL SELECT customer_id, 'sms', 'PP_013', trim(phone_number, ' ') FROM customers
)
SELECT segment_name, channel, customer_id, contact
FROM ({_MEMBERS}) JOIN contacts USING (customer_id)
SEMI JOIN ({core.STAGED_CONSENTS}) USING (customer_id, purpose_code)
ANTI JOIN (FROM ({core.STAGED_INTERACTIONS}) WHERE interaction_type = 'unsubscribed')
    USING (customer_id, channel)
WHERE contact != ''"""

CHANNEL_LISTS = f"{_WITH_MART}, {_CHANNEL_LISTS_FROM_MART}"

_LISTS_WITH_WINBACK = f"""
WITH mart AS (FROM ({core.ALL_CUSTOMERS_FLAGGED}) WHERE is_eligible OR is_winback_target),
{_CHANNEL_LISTS_FROM_MART}"""

SEND_PLAN = f"""
SELECT customer_id, segment_name, channel, contact,
    coalesce(sends, 0) AS recent_sends, recent_sends >= 2 AS is_held_back
FROM (
    SELECT DISTINCT ON (customer_id) * FROM ({_LISTS_WITH_WINBACK})
    ORDER BY list_position({list(SEGMENT_PRIORITY)}, segment_name), channel
) LEFT JOIN (
    SELECT customer_id, count(*) AS sends FROM ({core.STAGED_INTERACTIONS})
    WHERE interaction_type = 'sent'
        AND interaction_ts > {core.AT} - INTERVAL 7 DAY AND interaction_ts <= {core.AT}
    GROUP BY customer_id
) USING (customer_id)"""

MEMBERSHIP_CHANGES = f"""
WITH earlier AS ({core.memberships_sql(core.DATED_SEGMENTS)}),
    later AS ({core.memberships_sql(core.NEXT_DATED_SEGMENTS)})
SELECT segment_name, customer_id, 'add' AS action, email
FROM later ANTI JOIN earlier USING (segment_name, customer_id)
UNION ALL
SELECT segment_name, customer_id, 'remove', email
FROM earlier ANTI JOIN later USING (segment_name, customer_id)"""

HOLDOUT_ARMS = f"""
{_WITH_MART}
SELECT segment_name, customer_id,
    CASE WHEN left(md5('1:' || customer_id), 12) < '199999999999' THEN 'control'
         ELSE 'treatment' END AS arm
FROM ({_MEMBERS})"""

_CONTACTS = """
SELECT *, count(DISTINCT customer_id) OVER (PARTITION BY contact) AS holders
FROM (
    SELECT customer_id, unnest([
        'email ' || nullif(lower(trim(email, ' ')), ''),
        'phone ' || nullif(regexp_replace(phone_number, '[^0-9]', '', 'g'), '')
    ]) AS contact
    FROM customers WHERE customer_id IS NOT NULL
)"""


def _clusters_sql(link_condition: str) -> str:
    return f"""
WITH RECURSIVE contacts AS ({_CONTACTS}), links AS (
    SELECT DISTINCT a.customer_id AS one, b.customer_id AS other
    FROM contacts a JOIN contacts b USING (contact, holders) WHERE {link_condition}
), reached (customer_id, origin) AS (
    SELECT customer_id, customer_id FROM contacts
    UNION
    SELECT other, origin FROM reached JOIN links ON one = customer_id WHERE origin < other
)
SELECT *, count(*) OVER (PARTITION BY cluster_id) AS cluster_size
FROM (SELECT customer_id, min(origin) AS cluster_id FROM reached GROUP BY customer_id)"""


CONTACT_CLUSTERS = _clusters_sql("true")

HOUSEHOLD_AUDIENCE = f"""
WITH members AS (
    SELECT *, customer_id IN (SELECT customer_id FROM ({CHANNEL_LISTS})) AS has_channel,
        customer_id IN (
            SELECT customer_id FROM ({_CONTACTS}) WHERE holders > 10 AND contact IS NOT NULL
        ) AS is_at_business
    FROM ({core.memberships_sql(core.DATED_SEGMENTS)})
)
SELECT segment_name, cluster_id,
    first(customer_id ORDER BY has_channel DESC, {OPEN_RATE} DESC, customer_id) AS customer_id,
    count(*) AS member_count, bool_or(has_channel) AS is_contactable,
    bool_or(is_at_business) AS has_business_contact
FROM members JOIN ({_clusters_sql("holders <= 10")}) USING (customer_id)
GROUP BY segment_name, cluster_id"""
