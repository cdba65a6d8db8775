"""DuckDB reference queries for testing the propensity models' populations and labels."""

from segmentry.analytics.sql import is_upgrade, funnel_stage_sql
from segmentry.operators import sql as core

CHURN_LABELS = f"""
SELECT customer_id,
    subscription_status = 'churned' AND status_change_date < DATE '2025-05-31' + 30 AS churned
FROM ({core.UNIQUE_CUSTOMERS})
WHERE signup_date < DATE '2025-05-31' AND (subscription_status = 'active'
    OR subscription_status = 'churned' AND status_change_date >= DATE '2025-05-31')"""

UPGRADE_LABELS = f"""
SELECT customer_id, customer_id[-1] IN ('0', '1', '2') AS held_out,
    {is_upgrade("own", "later")} AS upgraded
FROM ({core.UNIQUE_CUSTOMERS}) own JOIN ({core.UNIQUE_NEXT_CUSTOMERS}) later USING (customer_id)
WHERE own.subscription_status = 'active' AND own.subscription_plan IN ('basic', 'standard')"""

DELIVERY_OUTCOMES = f"""
SELECT customer_id, campaign_id, channel, ts AS delivered_ts, EXISTS (
    FROM ({funnel_stage_sql("opened")}) opens
    WHERE opens.customer_id = own.customer_id AND opens.campaign_id = own.campaign_id
        AND opens.channel = own.channel AND opens.ts BETWEEN own.ts AND own.ts + INTERVAL 72 HOUR
) AS opened
FROM ({funnel_stage_sql("delivered")}) own"""

OPEN_LABELS = f"""
SELECT * FROM ({DELIVERY_OUTCOMES})
WHERE delivered_ts >= TIMESTAMP '2025-06-01' AND delivered_ts < TIMESTAMP '2025-07-11'"""
