"""Message open propensity, and the best channel and send hour for each customer."""

from collections.abc import Collection, Mapping
from datetime import datetime, timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from segmentry.audiences.activation import get_contactable_channels
from segmentry.functions.text import quoted_list
from segmentry.functions.timestamps import TimestampLike, timestamp, to_midnight
from segmentry.learning.scorecards import Quality, Scorecard, StoredModel
from segmentry.operators.activity import union_activity
from segmentry.operators.consent import eligible_customers
from segmentry.operators.frames import union_all
from segmentry.operators.messages import (
    MESSAGE_KEYS,
    RESPONSE_HOURS,
    deliveries_and_opens,
    delivery_outcomes,
)
from segmentry.operators.skew import salted_join
from segmentry.schemas import CHANNEL_PURPOSES, CHANNELS
from segmentry.session import materialize
from segmentry.sources.extract import Extract

_STAGES = ("delivered", "opened")
_CAMPAIGN_COUNTS = {
    f"campaign_{stage}": f"interaction_type = '{stage}'" for stage in _STAGES
}
_CUSTOMER_COUNTS = {
    **{f"all_{stage}": f"interaction_type = '{stage}'" for stage in _STAGES},
    **{
        f"{channel}_{stage}": f"interaction_type = '{stage}' AND channel = '{channel}'"
        for stage in _STAGES
        for channel in CHANNELS
    },
}

# Smooth sparse histories towards a prior open rate, weighted by these message pseudo-counts.
_PRIOR_RATE = "0.35D"
_PRIOR_MESSAGES = 4
_PRIOR_CAMPAIGN_MESSAGES = 30

# Send-hour weights, in units of opens, for the global hourly prior and for one product event.
_PRIOR_OPENS = 12
_EVENT_WEIGHT = 0.25


def _channel_count_sql(stage: str) -> str:
    cases = " ".join(f"WHEN '{channel}' THEN {channel}_{stage}" for channel in CHANNELS)
    return f"(CASE channel {cases} ELSE 0 END)"


def _smoothed_rate_sql(opened: str, delivered: str, prior: str, weight: int) -> str:
    return f"((least({opened}, {delivered}) + {weight} * {prior}) / ({delivered} + {weight}))"


def _log_odds_sql(probability: str) -> str:
    return f"ln({probability} / (1 - {probability}))"


_CUSTOMER_OPEN_RATE = _smoothed_rate_sql(
    "all_opened", "all_delivered", _PRIOR_RATE, _PRIOR_MESSAGES
)

CUSTOMER_FEATURES = {
    "customer_odds": _log_odds_sql(_CUSTOMER_OPEN_RATE),
    "channel_odds": _log_odds_sql(
        _smoothed_rate_sql(
            _channel_count_sql("opened"),
            _channel_count_sql("delivered"),
            _CUSTOMER_OPEN_RATE,
            _PRIOR_MESSAGES,
        )
    ),
    "log_deliveries": "log1p(all_delivered)",
    **{f"is_{channel}": f"double(channel = '{channel}')" for channel in CHANNELS},
}
MESSAGE_FEATURES = {
    **CUSTOMER_FEATURES,
    "campaign_odds": _log_odds_sql(
        _smoothed_rate_sql(
            "campaign_opened",
            "campaign_delivered",
            _PRIOR_RATE,
            _PRIOR_CAMPAIGN_MESSAGES,
        )
    ),
}


def backtest_opens(
    interactions: DataFrame,
    split_date: TimestampLike,
    end: TimestampLike,
    model: StoredModel,
) -> DataFrame:
    """Train on interactions before ``split_date`` and score deliveries from then until ``end``.

    Features are the delivery's channel and its customer and campaign history through the
    previous day. Returns the deliveries with ``opened`` and ``open_score``.
    """
    daily_counts = _compute_daily_counts(interactions)
    examples = _build_customer_examples(interactions, daily_counts).filter(
        F.col("ts") < timestamp(end)
    )
    enriched = _with_history(examples, daily_counts, "campaign_id", _CAMPAIGN_COUNTS)
    scored = _train_and_score(
        enriched, MESSAGE_FEATURES, to_midnight(split_date), model
    )
    return scored.withColumnsRenamed({"ts": "delivered_ts", "score": "open_score"})


def predict_next_best_contact(
    staged: Extract, as_of: TimestampLike, model: StoredModel
) -> DataFrame:
    """Predict the channel and hour most likely to get a response from each eligible customer.

    The best channel is the allowed channel with the highest open probability, or
    null if none is allowed. The open model is trained on interactions before ``as_of``
    and evaluated on the rest. The best hour is the customer's peak hour for opens
    and product events, smoothed towards the global hourly distribution when
    their own history is sparse.
    """
    as_of = to_midnight(as_of)
    examples = _build_customer_examples(
        staged.interactions, _compute_daily_counts(staged.interactions)
    )
    _train_and_score(examples, CUSTOMER_FEATURES, as_of, model)

    eligible = materialize(eligible_customers(staged).select("customer_id"))
    as_of_extract = staged.logged_until(as_of)
    history = as_of_extract.interactions.groupBy("customer_id").agg(
        *_conditional_counts(_CUSTOMER_COUNTS)
    )
    open_probability = model.scorecard().probability().alias("open_probability")
    best_channels = (
        _get_allowed_channels(staged, eligible)
        .join(history, "customer_id", "left")
        .fillna(0)
        .selectExpr("customer_id", "channel", *_alias_expressions(CUSTOMER_FEATURES))
        .groupBy("customer_id")
        .agg(F.max(F.struct(open_probability, "channel")).alias("best"))
    )
    return (
        _with_best_hour(eligible, as_of_extract)
        .join(best_channels, "customer_id", "left")
        .selectExpr(
            "customer_id",
            "best.channel AS best_channel",
            "best.open_probability",
            "best_hour",
            "hour_share",
        )
    )


def _compute_daily_counts(interactions: DataFrame) -> DataFrame:
    """Compute daily delivery and open counts per customer and per campaign in a single pass."""
    dated_interactions = interactions.filter(
        f"interaction_type IN ({quoted_list(_STAGES)}) AND interaction_ts IS NOT NULL"
    ).withColumn("day", F.to_date("interaction_ts"))
    grouping_sets = [["customer_id", "day"], ["campaign_id", "day"]]
    counts = _conditional_counts(
        {"count": "true", **_CUSTOMER_COUNTS, **_CAMPAIGN_COUNTS}
    )
    return materialize(
        dated_interactions.groupingSets(
            grouping_sets, "customer_id", "campaign_id", "day"
        ).agg(*counts)
    )


def _build_customer_examples(
    interactions: DataFrame, daily_counts: DataFrame
) -> DataFrame:
    """Return labelled deliveries with their ``day`` and the customer's counts before that day."""
    outcomes = delivery_outcomes(deliveries_and_opens(interactions))
    dated_outcomes = outcomes.withColumn("day", F.to_date("ts"))
    return _with_history(dated_outcomes, daily_counts, "customer_id", _CUSTOMER_COUNTS)


def _with_history(
    df: DataFrame, daily_counts: DataFrame, key: str, count_cols: Collection[str]
) -> DataFrame:
    """Add cumulative counts per ``key`` over all prior days, windowing over daily aggregates."""
    key_counts = daily_counts.filter(F.col(key).isNotNull()).select(
        key, "day", "count", *count_cols
    )
    prior_days = (
        Window.partitionBy(key)
        .orderBy("day")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    history = key_counts.withColumns(
        {name: F.sum(name).over(prior_days) for name in count_cols}
    )
    return salted_join(
        df, history.drop("count").fillna(0), [key, "day"], sizes=key_counts
    )


def _train_and_score(
    deliveries: DataFrame,
    features: Mapping[str, str],
    split_date: datetime,
    model: StoredModel,
) -> DataFrame:
    """Train on deliveries whose response window ends before ``split_date``; score from then on."""
    examples = materialize(
        deliveries.selectExpr(
            *MESSAGE_KEYS, "ts", "opened", *_alias_expressions(features)
        )
    )
    has_final_label = F.col("ts") < timestamp(
        split_date - timedelta(hours=RESPONSE_HOURS)
    )
    model.save(
        Scorecard.fit(examples.filter(has_final_label), list(features), "opened")
    )
    scored = examples.filter(F.col("ts") >= timestamp(split_date)).select(
        *MESSAGE_KEYS, "ts", "opened", model.scorecard().probability().alias("score")
    )
    model.report(Quality.of(scored, "score", "opened"))
    return scored


def _get_allowed_channels(staged: Extract, customers: DataFrame) -> DataFrame:
    """Return customer-channel pairs with no unsubscribe and with consent where required."""
    consent_exempt_channels = [
        channel for channel in CHANNELS if channel not in CHANNEL_PURPOSES
    ]
    unsubscribed = staged.interactions.filter("interaction_type = 'unsubscribed'")
    join_keys = ["customer_id", "channel"]
    exempt_pairs = customers.withColumn(
        "channel", F.explode(F.lit(consent_exempt_channels))
    ).join(unsubscribed.select(join_keys).distinct(), join_keys, "left_anti")
    return union_all([exempt_pairs, get_contactable_channels(staged).select(join_keys)])


def _with_best_hour(customers: DataFrame, as_of_extract: Extract) -> DataFrame:
    """Return each customer's ``best_hour`` and its share of smoothed activity, ``hour_share``."""
    hours = range(24)
    hourly_activity = materialize(
        union_activity(as_of_extract.events, as_of_extract.interactions)
        .filter("events + opened > 0")
        .selectExpr(
            "customer_id",
            "hour(ts) AS hour",
            f"opened + {_EVENT_WEIGHT}D * events AS weight",
        )
        .groupBy("customer_id")
        .agg(
            *(
                F.expr(f"sum(IF(hour = {hour}, weight, 0)) AS hour_{hour}")
                for hour in hours
            )
        )
    )
    global_totals = hourly_activity.selectExpr(
        *(f"nvl(sum(hour_{hour}), 0) + 1" for hour in hours)
    ).first()
    smoothed_sql = ", ".join(
        f"nvl(hour_{hour}, 0) + {_PRIOR_OPENS * global_totals[hour] / sum(global_totals)!r}D"
        for hour in hours
    )
    return (
        customers.join(hourly_activity, "customer_id", "left")
        .selectExpr("customer_id", f"array({smoothed_sql}) AS hours")
        .selectExpr(
            "customer_id",
            "int(array_position(hours, array_max(hours))) - 1 AS best_hour",
            "array_max(hours) / aggregate(hours, 0D, (total, part) -> total + part) AS hour_share",
        )
    )


def _conditional_counts(conditions: Mapping[str, str]) -> list[Column]:
    return [
        F.expr(f"count_if({condition}) AS {name}")
        for name, condition in conditions.items()
    ]


def _alias_expressions(expressions: Mapping[str, str]) -> list[str]:
    return [f"{expression} AS {name}" for name, expression in expressions.items()]
