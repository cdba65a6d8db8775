"""Uplift modelling for customer reactivation campaigns.

The logs contain no randomised experiment, so historical data is used instead. Inactive
customers are split into treatment (messaged) and control (not messaged) groups. A reactivation
model is fitted to each, and uplift is the difference in their predictions (a T-learner, see
Kuenzel et al., PNAS 2019). The estimate is causal only to the extent that the features
explain treatment assignment, so validate it with a holdout before relying on it.
"""

from dataclasses import dataclass
from datetime import datetime, timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from segmentry.functions.timestamps import TimestampLike, timestamp, to_midnight
from segmentry.learning.engagement import FEATURES, with_engagement_features
from segmentry.learning.scorecards import Scorecard, StoredModel
from segmentry.operators.activity import union_activity
from segmentry.operators.customers import unique_customers
from segmentry.operators.segments import flag_all_customers, explode_memberships
from segmentry.session import materialize, run_concurrently
from segmentry.sources.extract import Extract

# A delivery in the first CONTACT_DAYS of a period counts as treatment. Only customers still
# inactive after that window are compared; the outcome is any event in the rest of the period.
# This prevents an event that precedes a message from being attributed to it.
CONTACT_DAYS = 7
PERIOD_DAYS = 14

TARGET_SEGMENTS = ("at_risk_dormant", "winback_target")

_PREDICTORS = [*FEATURES, "had_churned"]


@dataclass(frozen=True)
class UpliftModel:
    """Reactivation models for treatment and control, plus a treatment propensity model."""

    if_contacted: Scorecard
    if_left_alone: Scorecard
    contact_chance: Scorecard

    @classmethod
    def fit(cls, examples: DataFrame) -> "UpliftModel":
        tasks = [
            (examples.filter("contacted"), _PREDICTORS, "returned"),
            (examples.filter("NOT contacted"), _PREDICTORS, "returned"),
            (examples, _PREDICTORS, "contacted"),
        ]
        return cls(
            *run_concurrently(
                examples.sparkSession, lambda task: Scorecard.fit(*task), tasks
            )
        )

    @classmethod
    def load(cls, model: StoredModel) -> "UpliftModel":
        return cls(
            **{name: Scorecard(**params) for name, params in model.parameters().items()}
        )

    def apply(self, customers: DataFrame) -> DataFrame:
        probabilities = {
            name: scorecard.probability() for name, scorecard in vars(self).items()
        }
        return customers.withColumns(probabilities).withColumn(
            "uplift", F.expr("if_contacted - if_left_alone")
        )


@dataclass(frozen=True)
class Effects:
    """Doubly robust average treatment effect estimates, overall and for persuadable customers."""

    rows: int
    effect: float | None
    standard_error: float | None
    persuadable_rows: int
    persuadable_effect: float | None
    persuadable_standard_error: float | None

    @property
    def is_confirmed(self) -> bool:
        """Whether the effect on persuadable customers is over two standard errors above zero."""
        std_error = self.persuadable_standard_error
        return std_error is not None and self.persuadable_effect > 2 * std_error

    @classmethod
    def of(cls, scored: DataFrame) -> "Effects":
        effects = scored.selectExpr(
            "is_persuadable",
            "least(greatest(contact_chance, 0.02D), 0.98D) AS chance",
            """uplift + IF(contacted, (int(returned) - if_contacted) / chance,
                                      (if_left_alone - int(returned)) / (1 - chance)) AS effect""",
        )
        agg_exprs = [
            agg_expr
            for effect_expr in ("effect", "IF(is_persuadable, effect, NULL)")
            for agg_expr in (
                f"count({effect_expr})",
                f"avg({effect_expr})",
                f"try_divide(stddev({effect_expr}), sqrt(count({effect_expr})))",
            )
        ]
        return cls(*effects.selectExpr(*agg_exprs).first())


def estimate_uplift(
    staged: Extract, as_of: TimestampLike, model: StoredModel, min_uplift: float = 0.02
) -> DataFrame:
    """Estimate uplift for customers who are dormant or winback targets at ``as_of``.

    Returns ``segment_name``, the reactivation probabilities ``if_contacted`` and
    ``if_left_alone``, ``uplift``, and ``is_persuadable`` (uplift of at least ``min_uplift``).
    Two fitted models always differ somewhat, so act on that flag only when
    ``effect_confirmed`` shows a significant effect on those customers in the holdout period.
    The latest period is held out; the model is trained on all other periods the log covers.
    """
    as_of = to_midnight(as_of)
    as_of_extract = staged.logged_until(as_of)
    period_starts = _get_period_starts(as_of_extract.events, as_of)
    panel = materialize(_build_panel(as_of_extract, period_starts))

    cutoff = F.col("cutoff")
    is_inactive = F.expr("log_events_14 = 0 AND NOT came_early")
    model.save(
        UpliftModel.fit(
            panel.filter(is_inactive & (cutoff < timestamp(period_starts[1])))
        )
    )
    scored = UpliftModel.load(model).apply(panel)
    scored = scored.withColumn("is_persuadable", F.col("uplift") >= min_uplift)
    effects = Effects.of(
        scored.filter(is_inactive & (cutoff == timestamp(period_starts[1])))
    )
    model.report(effects)

    memberships = explode_memberships(flag_all_customers(as_of_extract, as_of))
    return (
        memberships.filter(F.col("segment_name").isin(*TARGET_SEGMENTS))
        .join(scored.filter(cutoff == timestamp(as_of)), "customer_id")
        .select(
            "customer_id",
            "segment_name",
            "if_contacted",
            "if_left_alone",
            "uplift",
            "is_persuadable",
            F.lit(effects.is_confirmed).alias("effect_confirmed"),
        )
    )


def _get_period_starts(events: DataFrame, as_of: datetime) -> list[datetime]:
    """Return ``as_of`` and the start of the latest period and of each usable earlier period.

    A period is usable if both it and the preceding period have events. Otherwise, the start
    of the log or a gap in it would make every customer appear inactive.
    """
    period_offset = F.ceil(F.datediff(timestamp(as_of), "event_ts") / PERIOD_DAYS)
    logged_offsets = {
        offset for (offset,) in events.select(period_offset).distinct().collect()
    }
    selected_offsets = {0, 1} | {
        offset for offset in logged_offsets if offset + 1 in logged_offsets
    }
    return [
        as_of - timedelta(days=PERIOD_DAYS * offset)
        for offset in sorted(selected_offsets)
    ]


def _build_panel(staged: Extract, period_starts: list[datetime]) -> DataFrame:
    """Build one row per customer and period with period-start features, treatment and outcome."""
    ts = F.col("ts")
    cutoff = F.col("cutoff")
    latest_start = timestamp(max(period_starts))
    day_of_period = F.pmod(F.datediff(ts, latest_start), F.lit(PERIOD_DAYS))
    outcomes = (
        union_activity(staged.events, staged.interactions)
        .withColumn("is_early", day_of_period < CONTACT_DAYS)
        .groupBy(
            "customer_id",
            F.date_sub(ts, day_of_period).cast("timestamp_ntz").alias("cutoff"),
        )
        .agg(
            F.expr("bool_or(is_early AND delivered > 0) AS contacted"),
            F.expr("bool_or(is_early AND events > 0) AS came_early"),
            F.expr("bool_or(NOT is_early AND events > 0) AS returned"),
        )
    )
    had_signed_up = F.expr("(signup_date >= to_date(cutoff)) IS NOT TRUE")
    had_churned = (
        "subscription_status = 'churned' AND status_change_date < to_date(cutoff)"
    )
    return (
        with_engagement_features(
            unique_customers(staged.customers), staged, period_starts
        )
        .filter(had_signed_up | (cutoff == latest_start))
        .join(outcomes, ["customer_id", "cutoff"], "left")
        .fillna(False)
        .withColumn("had_churned", F.expr(f"double(({had_churned}) IS TRUE)"))
        .select(
            "customer_id", "cutoff", "contacted", "came_early", "returned", *_PREDICTORS
        )
    )
