"""DuckDB reference SQL for the exact reports, used by the tests to validate the Spark jobs."""

from segmentry.audiences.sql import FLAGS, MEMBERS_AND_ALL, SEGMENT_NAMES
from segmentry.operators import sql as core
from segmentry.operators.sql import AT
from segmentry.plans.sql import METRICS_HISTORY
from segmentry.reporting_dates import AS_OF
from segmentry.schemas import CHANNELS, FUNNEL_STAGES, OPEN_RATE, PLANS

FUNNEL_COUNTS = ", ".join(
    f"count(*) FILTER (interaction_type = '{stage}') AS {stage}"
    for stage in FUNNEL_STAGES
)
DATED_EVENTS = f"""
SELECT * FROM ({core.STAGED_EVENTS}) WHERE customer_id IS NOT NULL AND event_ts IS NOT NULL"""


def funnel_stage_sql(stage: str) -> str:
    """Return SQL for the distinct rows of a funnel stage, excluding rows with nulls."""
    return f"""
SELECT * FROM (
    SELECT DISTINCT customer_id, campaign_id, channel, interaction_ts AS ts
    FROM ({core.STAGED_INTERACTIONS}) WHERE interaction_type = '{stage}'
) WHERE COLUMNS(*) IS NOT NULL"""


def is_upgrade(old_alias: str, new_alias: str) -> str:
    return f"""coalesce(list_position({list(PLANS)}, {new_alias}.subscription_plan)
        > list_position({list(PLANS)}, {old_alias}.subscription_plan), false)"""


SEGMENT_OVERLAP = f"""
SELECT {FLAGS}, count(*) AS customer_count, count(*) / sum(count(*)) OVER () AS audience_share
FROM ({core.DATED_SEGMENTS}) GROUP BY {FLAGS}"""

HIGH_VALUE_SWEEP = f"""
SELECT min_logins, open_percent, count(*) FILTER (qualifies) AS customer_count,
    count(*) FILTER (qualifies AND NOT is_high_value_engaged) AS gained,
    count(*) FILTER (is_high_value_engaged AND NOT qualifies) AS lost
FROM (
    SELECT *, logins_last_14_days >= min_logins AND {OPEN_RATE} > open_percent / 100 AS qualifies
    FROM (
        FROM (SELECT unnest(range(1, 11))::INTEGER AS min_logins),
            (SELECT unnest([10, 20, 30, 40, 50]) AS open_percent)
    ) LEFT JOIN ({core.DATED_SEGMENTS}) ON subscription_plan = 'premium'
) GROUP BY ALL"""

SEGMENT_SPELLS = f"""
WITH daily AS (
    SELECT customer_id, as_of_timestamp::DATE AS day, {core.segment_flags_sql(AS_OF, "true")}
    FROM ({METRICS_HISTORY}) JOIN (
        SELECT customer_id, subscription_plan, subscription_status, status_change_date
        FROM ({core.DATED_SEGMENTS})
    ) USING (customer_id)
), entries AS (
    SELECT *, day - 1 IS DISTINCT FROM lag(day) OVER own AS is_entry
    FROM ({core.memberships_sql("FROM daily")})
    WINDOW own AS (PARTITION BY customer_id, segment_name ORDER BY day)
)
SELECT customer_id, segment_name, entered_on,
    nullif(max(day), DATE '{AS_OF.date()}') + 1 AS left_on, count(*) AS days_in
FROM (
    SELECT *, max(day) FILTER (is_entry)
        OVER (PARTITION BY customer_id, segment_name ORDER BY day) AS entered_on
    FROM entries
) GROUP BY ALL"""


def _customer_open_rate_sql(time_filter: str) -> str:
    return f"""(
        SELECT count(*) FILTER (interaction_type = 'opened')
            / nullif(count(*) FILTER (interaction_type = 'delivered'), 0)
        FROM ({core.STAGED_INTERACTIONS}) steps
        WHERE steps.customer_id = own.customer_id AND {time_filter})"""


_CUSTOMER_EVENTS = (
    f"FROM ({DATED_EVENTS}) events WHERE events.customer_id = own.customer_id"
)
_BEFORE_CHURN = (
    "interaction_ts >= changed - INTERVAL 60 DAY AND interaction_ts < changed"
)

SEGMENTS_AS_DEFINED = f"""
SELECT customer_id,
    coalesce(subscription_status = 'active' AND subscription_plan = 'premium' AND login_days >= 5
        AND {_customer_open_rate_sql(f"interaction_ts BETWEEN {AT} - INTERVAL 60 DAY AND {AT}")} > 0.30,
        false) AS is_high_value_engaged,
    coalesce(subscription_status = 'active' AND login_days = 0 AND EXISTS (
        {_CUSTOMER_EVENTS} AND event_ts BETWEEN {AT} - INTERVAL 60 DAY AND {AT} - INTERVAL 30 DAY
    ), false) AS is_at_risk_dormant,
    coalesce(subscription_status = 'churned' AND changed BETWEEN {AT} - INTERVAL 90 DAY AND {AT}
        AND {_customer_open_rate_sql(_BEFORE_CHURN)} > 0.20, false) AS is_winback_target
FROM (
    SELECT *, status_change_date::TIMESTAMP AS changed, (
        SELECT count(DISTINCT event_ts::DATE) {_CUSTOMER_EVENTS}
            AND event_type = 'login' AND event_ts BETWEEN {AT} - INTERVAL 14 DAY AND {AT}
    ) AS login_days
    FROM ({core.UNIQUE_CUSTOMERS}) own
) own"""

SEGMENT_RESPONSE = f"""
WITH mart AS ({core.mart(AS_OF, past_only=True)})
SELECT segment_name, count(own.customer_id) AS members,
    count(*) FILTER (own.customer_id IN (
        SELECT customer_id FROM product_events
        WHERE event_ts > {AT} AND event_ts <= {AT} + INTERVAL 14 DAY
    )) AS active_after,
    count(*) FILTER (own.customer_id IN (
        SELECT customer_id FROM ({core.STAGED_INTERACTIONS}) WHERE interaction_type = 'opened'
            AND interaction_ts > {AT} AND interaction_ts <= {AT} + INTERVAL 14 DAY
    )) AS opened_after,
    count(*) FILTER ({is_upgrade("own", "later")}) AS upgraded,
    count(*) FILTER (later.subscription_status = 'churned') AS churned
FROM ({SEGMENT_NAMES}) LEFT JOIN ({MEMBERS_AND_ALL}) own USING (segment_name)
LEFT JOIN ({core.UNIQUE_NEXT_CUSTOMERS}) later ON later.customer_id = own.customer_id
GROUP BY segment_name"""

CAMPAIGN_FUNNEL = f"""
SELECT *, coalesce(opened / nullif(delivered, 0), 0) AS open_rate,
    coalesce(clicked / nullif(delivered, 0), 0) AS click_rate
FROM (
    SELECT CASE grouping(campaign_id, channel) WHEN 0 THEN 'campaign_channel'
            WHEN 1 THEN 'campaign' WHEN 2 THEN 'channel' ELSE 'total' END AS grain,
        campaign_id, channel, {FUNNEL_COUNTS},
        count(DISTINCT customer_id) FILTER (interaction_type = 'delivered') AS customers_reached
    FROM ({core.STAGED_INTERACTIONS}) GROUP BY CUBE (campaign_id, channel) HAVING count(*) > 0
)"""

MATCHED_OPEN_RATES = f"""
WITH deliveries AS ({funnel_stage_sql("delivered")}), opens AS (
    SELECT opens.*, deliveries.ts AS delivered_ts
    FROM ({funnel_stage_sql("opened")}) opens
    ASOF LEFT JOIN deliveries USING (customer_id, campaign_id, channel, ts)
)
SELECT campaign_id, channel,
    count(*) FILTER (kind = 'delivery') AS deliveries,
    count(*) FILTER (kind = 'first open') AS opened_deliveries,
    count(*) FILTER (kind = 'stray open') AS unmatched_opens,
    coalesce(count(wait) / nullif(count(*) FILTER (kind = 'delivery'), 0), 0) AS open_rate,
    median(wait / 1e6) AS median_seconds_to_open
FROM (
    SELECT campaign_id, channel, 'delivery' AS kind, NULL AS wait FROM deliveries
    UNION ALL SELECT campaign_id, channel, 'stray open', NULL FROM opens WHERE delivered_ts IS NULL
    UNION ALL
    SELECT campaign_id, channel, 'first open', epoch_us(min(ts)) - epoch_us(delivered_ts)
    FROM opens WHERE delivered_ts IS NOT NULL
    GROUP BY customer_id, campaign_id, channel, delivered_ts
) GROUP BY campaign_id, channel"""

LAST_CLICK_ATTRIBUTION = f"""
WITH clicks AS (
    FROM ({funnel_stage_sql("clicked")})
    QUALIFY row_number() OVER (PARTITION BY customer_id, ts ORDER BY campaign_id, channel) = 1
)
SELECT campaign_id, channel, count(*) AS stream_starts,
    count(DISTINCT starts.customer_id) AS customer_count
FROM (FROM ({DATED_EVENTS}) WHERE event_type = 'stream_start') starts
ASOF JOIN clicks ON starts.customer_id = clicks.customer_id AND event_ts >= ts
WHERE ts >= event_ts - INTERVAL 7 DAY
GROUP BY campaign_id, channel"""


def _greedy_pick_sql(number: int) -> str:
    return f"""
pick_{number} AS MATERIALIZED (
    SELECT {number} AS pick_number, campaign_id, count(*) AS added_customers
    FROM left_{number - 1} GROUP BY campaign_id ORDER BY added_customers DESC, campaign_id LIMIT 1
), left_{number} AS MATERIALIZED (
    FROM left_{number - 1} WHERE customer_id NOT IN (
        SELECT customer_id FROM left_{number - 1} JOIN pick_{number} USING (campaign_id))
)"""


GREEDY_REACH_COVER = f"""
WITH left_0 AS MATERIALIZED (
    SELECT DISTINCT customer_id, campaign_id FROM ({core.STAGED_INTERACTIONS})
    WHERE interaction_type = 'opened' AND customer_id IS NOT NULL AND campaign_id IS NOT NULL
), {", ".join(map(_greedy_pick_sql, range(1, 11)))}
SELECT *, (sum(added_customers) OVER (ORDER BY pick_number))::BIGINT AS covered_customers
FROM ({" UNION ALL ".join(f"SELECT * FROM pick_{number}" for number in range(1, 11))})"""

JOURNEY_MOVES = f"""
WITH journeys AS (
    SELECT ['start'] || coalesce(channels, [])
        || [CASE WHEN {is_upgrade("own", "later")} THEN 'upgraded' ELSE 'lost' END] AS states
    FROM ({core.UNIQUE_CUSTOMERS}) own JOIN ({core.UNIQUE_NEXT_CUSTOMERS}) later USING (customer_id)
    LEFT JOIN (
        SELECT customer_id, list(channel ORDER BY interaction_ts, channel) AS channels
        FROM (
            SELECT DISTINCT customer_id, interaction_ts, channel FROM ({core.STAGED_INTERACTIONS})
            WHERE interaction_type = 'opened' AND interaction_ts IS NOT NULL
                AND channel IN {CHANNELS}
        ) GROUP BY customer_id
    ) USING (customer_id)
    WHERE own.subscription_plan IN ('basic', 'standard')
)
SELECT from_state, to_state, count(*) AS moves
FROM (SELECT unnest(states[:-2]) AS from_state, unnest(states[2:]) AS to_state FROM journeys)
GROUP BY ALL"""

WEEKLY_ACTIVITY_FLOWS = f"""
WITH weeks AS (
    SELECT DISTINCT customer_id, date_trunc('week', event_ts)::DATE AS week_start
    FROM ({DATED_EVENTS})
), states AS (
    SELECT week_start,
        CASE WHEN first_week IS NULL THEN 'lapsed' WHEN was_active THEN 'retained'
             WHEN first_week = week_start THEN 'new' ELSE 'returned' END AS state
    FROM (SELECT *, min(week_start) OVER (PARTITION BY customer_id) AS first_week FROM weeks)
    FULL JOIN (SELECT customer_id, week_start + 7 AS week_start, true AS was_active FROM weeks)
        USING (customer_id, week_start)
)
SELECT week_start, count(*) FILTER (state != 'lapsed') AS active_count,
    count(*) FILTER (state = 'new') AS new_count,
    count(*) FILTER (state = 'retained') AS retained_count,
    count(*) FILTER (state = 'returned') AS returned_count,
    count(*) FILTER (state = 'lapsed') AS lapsed_count
FROM (
    SELECT unnest(generate_series(min(week_start), max(week_start), INTERVAL 7 DAY))::DATE
        AS week_start
    FROM weeks
) LEFT JOIN states USING (week_start)
GROUP BY week_start"""

COHORT_RETENTION = f"""
WITH members AS (
    SELECT *, count(*) OVER (PARTITION BY cohort_month) AS cohort_size
    FROM (
        SELECT customer_id, date_trunc('month', signup_date)::DATE AS cohort_month
        FROM ({core.UNIQUE_CUSTOMERS})
    )
)
SELECT *, active_count / cohort_size AS retention FROM (
    SELECT cohort_month, date_diff('month', cohort_month, event_ts::DATE)::INTEGER AS months_since,
        cohort_size, count(DISTINCT customer_id) AS active_count
    FROM members JOIN product_events USING (customer_id) GROUP BY ALL
) WHERE months_since >= 0"""

FEATURE_USAGE = f"""
SELECT subscription_plan, feature, count(*) AS use_count,
    count(DISTINCT customer_id) AS customer_count,
    count(*) / sum(count(*)) OVER (PARTITION BY subscription_plan) AS plan_share
FROM (
    SELECT customer_id, CASE WHEN json_valid(event_properties) THEN event_properties END AS valid,
        CASE WHEN json_type(valid, '$.feature') = 'VARCHAR'
             THEN json_extract_string(valid, '$.feature') END AS feature
    FROM ({core.STAGED_EVENTS}) WHERE event_type = 'feature_use'
) JOIN ({core.UNIQUE_CUSTOMERS}) USING (customer_id)
GROUP BY subscription_plan, feature"""

HEAVY_CUSTOMERS = """
SELECT customer_id, count(*) AS estimated_events, (sum(count(*)) OVER ())::BIGINT AS total_events
FROM product_events WHERE customer_id IS NOT NULL GROUP BY customer_id
QUALIFY estimated_events * 500 >= total_events"""

CAMPAIGN_LIFT = f"""
WITH members AS (
    SELECT campaign_id, customer_id, min(lower(arm)) AS own_arm, min(assigned_ts) AS began
    FROM holdout_assignments
    WHERE COLUMNS(*) IS NOT NULL AND lower(arm) IN ('treatment', 'control')
    GROUP BY ALL HAVING count(DISTINCT lower(arm)) = 1 AND began <= {AT}
), followed AS (
    SELECT *, (
        SELECT count(DISTINCT event_ts::DATE) FROM product_events
        WHERE customer_id = members.customer_id
            AND event_ts >= began AND event_ts < began + INTERVAL 14 DAY
    ) AS active_days, EXISTS (
        FROM ({core.STAGED_INTERACTIONS})
        WHERE customer_id = members.customer_id AND interaction_type = 'unsubscribed'
            AND interaction_ts >= began AND interaction_ts < began + INTERVAL 14 DAY
    ) AS unsubscribed
    FROM members
), arms AS (
    SELECT campaign_id, outcome_name, own_arm,
        count(*) AS size, avg(outcome) AS mean, var_samp(outcome) / count(*) AS variance
    FROM (
        SELECT *, unnest(['active_days', 'active', 'unsubscribed']) AS outcome_name,
            unnest([active_days, (active_days > 0)::BIGINT, unsubscribed::BIGINT]) AS outcome
        FROM followed
    )
    GROUP BY ALL
)
SELECT campaign_id, outcome_name,
    coalesce(t.size, 0) AS treatment_size, coalesce(c.size, 0) AS control_size,
    t.mean AS treatment_mean, c.mean AS control_mean, t.mean - c.mean AS lift,
    lift - 1.96 * sqrt(t.variance + c.variance) AS lift_low,
    lift + 1.96 * sqrt(t.variance + c.variance) AS lift_high
FROM (FROM arms WHERE own_arm = 'treatment') t
FULL JOIN (FROM arms WHERE own_arm = 'control') c USING (campaign_id, outcome_name)"""

SURVIVAL_CURVES = f"""
WITH spans AS (
    SELECT subscription_plan,
        coalesce(subscription_status = 'churned' AND status_change_date <= {AT}, false) AS churns,
        (IF(churns, status_change_date, {AT}::DATE) - signup_date)::INTEGER AS tenure_days
    FROM ({core.UNIQUE_CUSTOMERS})
    WHERE signup_date <= {AT}
        AND (subscription_status IS DISTINCT FROM 'churned' OR status_change_date >= signup_date)
), steps AS (
    SELECT subscription_plan, tenure_days, (
        SELECT count(*) FROM spans other WHERE other.tenure_days >= own.tenure_days
            AND other.subscription_plan IS NOT DISTINCT FROM own.subscription_plan
    ) AS at_risk,
        count(*) FILTER (churns) AS churned_count, count(*) FILTER (NOT churns) AS censored_count
    FROM spans own GROUP BY subscription_plan, tenure_days
)
SELECT *, product(1 - churned_count / at_risk)
    OVER (PARTITION BY subscription_plan ORDER BY tenure_days) AS survival
FROM steps"""
