"""Churn and upgrade propensity models."""

from datetime import timedelta

from pyspark.sql import DataFrame

from segmentry.functions.timestamps import TimestampLike, timestamp_sql, to_midnight
from segmentry.learning.engagement import FEATURES, with_engagement_features
from segmentry.learning.scorecards import Quality, Scorecard, StoredModel
from segmentry.operators.customers import unique_customers, upgrade_outcomes
from segmentry.operators.segments import IS_ACTIVE
from segmentry.session import materialize
from segmentry.sources.extract import Extract

CHURN_HORIZON_DAYS = 30


def backtest_churn(
    staged: Extract, cutoff: TimestampLike, model: StoredModel
) -> DataFrame:
    """Train a 30-day churn model and score subscribers as of ``cutoff``.

    The model is trained one horizon earlier, so the training and test label windows do not
    overlap. Returns ``customer_id``, the ``churned`` label and ``churn_score``.
    """
    cutoff = to_midnight(cutoff)
    cutoffs = [cutoff - timedelta(days=CHURN_HORIZON_DAYS), cutoff]
    churned_since_cutoff = (
        "subscription_status = 'churned' AND status_change_date >= to_date(cutoff)"
    )
    within_horizon = f"datediff(status_change_date, cutoff) < {CHURN_HORIZON_DAYS}"
    examples = materialize(
        with_engagement_features(unique_customers(staged.customers), staged, cutoffs)
        .filter(
            f"signup_date < to_date(cutoff) AND ({IS_ACTIVE} OR {churned_since_cutoff})"
        )
        .selectExpr(
            "customer_id",
            f"cutoff = {timestamp_sql(cutoff)} AS held_out",
            f"{churned_since_cutoff} AND {within_horizon} AS churned",
            *FEATURES,
        )
    )
    scored = _train_and_score(examples, "churned", "churn_score", model)
    return scored.filter("held_out").drop("held_out")


def backtest_upgrades(
    staged: Extract,
    next_customers: DataFrame,
    cutoff: TimestampLike,
    model: StoredModel,
) -> DataFrame:
    """Train a model of which active basic and standard customers upgrade by the next extract.

    Customers whose id ends in 0, 1 or 2 are excluded from training. Returns the
    ``held_out`` flag, the ``upgraded`` label and ``upgrade_score`` for all candidates.
    """
    candidates = upgrade_outcomes(staged.customers, next_customers).filter(IS_ACTIVE)
    examples = materialize(
        with_engagement_features(candidates, staged, [cutoff]).selectExpr(
            "customer_id",
            "right(customer_id, 1) IN ('0', '1', '2') AS held_out",
            "upgraded",
            *FEATURES,
        )
    )
    return _train_and_score(examples, "upgraded", "upgrade_score", model)


def score_active_customers(
    staged: Extract, cutoff: TimestampLike, model: StoredModel
) -> DataFrame:
    """Score active customers as of ``cutoff`` with a stored churn or upgrade model."""
    active_customers = unique_customers(staged.customers).filter(IS_ACTIVE)
    score = model.scorecard().probability().alias("score")
    return with_engagement_features(active_customers, staged, [cutoff]).select(
        "customer_id", score
    )


def _train_and_score(
    examples: DataFrame, label_col: str, score_col: str, model: StoredModel
) -> DataFrame:
    model.save(
        Scorecard.fit(examples.filter("NOT held_out"), list(FEATURES), label_col)
    )
    scored = examples.select(
        "customer_id",
        "held_out",
        label_col,
        model.scorecard().probability().alias(score_col),
    )
    model.report(Quality.of(scored.filter("held_out"), score_col, label_col))
    return scored
