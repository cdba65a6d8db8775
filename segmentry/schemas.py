"""Source and mart schemas, and the allowed values of their enumerated columns."""

from collections.abc import Mapping

# Column names and types of the five sources, in file order.
SOURCE_COLUMNS = {
    "customers": {
        "customer_id": "string",
        "email": "string",
        "phone_number": "string",
        "signup_date": "date",
        "subscription_plan": "string",
        "subscription_status": "string",
        "status_change_date": "date",
    },
    "product_events": {
        "event_id": "string",
        "customer_id": "string",
        "event_type": "string",
        "event_ts": "timestamp_ntz",
        "event_properties": "string",
    },
    "campaign_interactions": {
        "interaction_id": "string",
        "customer_id": "string",
        "campaign_id": "string",
        "channel": "string",
        "interaction_type": "string",
        "interaction_ts": "timestamp_ntz",
    },
    "consent_registry": {
        "customer_id": "string",
        "purpose_code": "string",
        "consent_ts": "timestamp_ntz",
    },
    "consent_purpose_code": {
        "name": "string",
        "purpose_code": "string",
        "legal_ground": "string",
    },
}

# Schema of landed CSV files awaiting ingestion, one row per line.
LINE_COLUMNS = {
    "line_id": "bigint",
    "source_name": "string",
    "file_name": "string",
    "line_no": "bigint",
    "line_text": "string",
}

# Event-time column of each log source.
TIME_COLUMNS = {
    "product_events": "event_ts",
    "campaign_interactions": "interaction_ts",
    "consent_registry": "consent_ts",
}

# Optional log column holding the event date, usually used as the partition column.
LOG_DATE = "log_date"

# Partition column of the staged logs: the first day of the event month. Late-arriving rows span
# few months, so a task writes few files, and a 60-day window still prunes to three partitions.
LOG_MONTH = "log_month"

# Schema of the stored treatment and control assignments for campaigns.
ASSIGNMENT_COLUMNS = {
    "campaign_id": "string",
    "customer_id": "string",
    "arm": "string",
    "assigned_ts": "timestamp_ntz",
}

# Allowed values of the enumerated columns. Plans are in ascending price order.
PLANS = ("basic", "standard", "premium")
STATUSES = ("active", "churned", "paused")
EVENT_TYPES = ("login", "stream_start", "feature_use", "support_ticket")
CHANNELS = ("email", "push", "sms", "paid_social")
FUNNEL_STAGES = ("sent", "delivered", "opened", "clicked", "unsubscribed")
LEGAL_GROUNDS = (
    "Legal Obligation",
    "Performance of contract",
    "Legitimate interest",
    "Consent",
)

# Consent purposes that cover marketing, and the purpose required by each direct channel.
MARKETING_PURPOSES = ("PP_011", "PP_012", "PP_013", "PP_014")
CHANNEL_PURPOSES = {"email": "PP_012", "sms": "PP_013"}

# The five segments and their display labels. A segment's flag is "is_" plus its name.
SEGMENT_LABELS = {
    "high_value_engaged": "High-value engaged",
    "at_risk_dormant": "At-risk dormant",
    "upgrade_candidate": "Upgrade candidate",
    "winback_target": "Winback target",
    "engagement_declining": "Engagement declining",
}
SEGMENTS = tuple(SEGMENT_LABELS)
SEGMENT_FLAGS = tuple(f"is_{segment}" for segment in SEGMENTS)

OPEN_RATE = "campaign_open_rate_last_60_days"
OPEN_PERCENTAGE = "campaign_open_rate_last_60_days_percentage"

# Every metric column, in table order. Each profile publishes a subset.
METRIC_COLUMNS = {
    "as_of_timestamp": "timestamp_ntz",
    "logins_last_30_days": "bigint",
    "logins_last_14_days": "bigint",
    "days_since_last_activity": "int",
    "support_tickets_last_90_days": "bigint",
    "active_days_last_14_days": "bigint",
    "active_days_prior_14_days": "bigint",
    OPEN_RATE: "double",
    OPEN_PERCENTAGE: "double",
}

# Customer columns included in a mart, in table order.
MART_CUSTOMER_COLUMNS = (
    "customer_id",
    "email",
    "subscription_plan",
    "subscription_status",
    "signup_date",
    "status_change_date",
)

# Full schema of the dated mart, also used for its exports.
MART_COLUMNS = {
    **{name: SOURCE_COLUMNS["customers"][name] for name in MART_CUSTOMER_COLUMNS},
    **METRIC_COLUMNS,
    **dict.fromkeys(("is_eligible", *SEGMENT_FLAGS), "boolean"),
}


def to_ddl(columns: Mapping[str, str]) -> str:
    """Convert column names and types to a DDL schema string for Spark's readers."""
    return ", ".join(f"{name} {data_type}" for name, data_type in columns.items())
