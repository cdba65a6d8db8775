"""Test lift, drift and survival with injected effects, no-effect cases and hand-computed values."""

import math
import random
from datetime import date

import pytest

from segmentry.analytics.experiments import measure_lift
from segmentry.analytics.survival import estimate_survival_curves
from segmentry.audiences.activation import assign_holdout
from segmentry.operators.staging import stage
from segmentry.quality.drift import check_drift, compare_distributions
from segmentry.schemas import ASSIGNMENT_COLUMNS, OPEN_RATE, to_ddl
from tests.samples import (
    ANCHOR,
    TICK,
    ago,
    to_multiset,
    customer,
    customer_id,
    make_event,
    make_extract,
    make_df,
    make_interaction,
    make_mart_rows,
)


def test_lift_is_significant_only_for_injected_effect(spark):
    rng = random.Random(1)
    assignments = []
    events = []
    for campaign, days, effect in (("works", 60, 0.3), ("does nothing", 30, 0)):
        for number in range(1_000):
            is_treated = rng.random() < 0.7
            arm = "treatment" if is_treated else "control"
            assignments.append((campaign, customer_id(number), arm, ago(days)))
            if rng.random() < 0.2 + effect * is_treated:
                events.append(
                    make_event(number, "login", ago(days - rng.uniform(0, 14)))
                )
    assignments_df = make_df(spark, to_ddl(ASSIGNMENT_COLUMNS), assignments)
    effects_df = measure_lift(
        assignments_df, stage(make_extract(spark, events=events)), ANCHOR
    ).effects
    lift_by_campaign = {
        row.campaign_id: row
        for row in effects_df.filter("outcome_name = 'active'").collect()
    }
    assert (
        0
        < lift_by_campaign["works"].lift_low
        < 0.3
        < lift_by_campaign["works"].lift_high
    )
    assert (
        lift_by_campaign["does nothing"].lift_low
        < 0
        < lift_by_campaign["does nothing"].lift_high
    )


def test_lift_reports_excluded_assignments(spark):
    assignments = [
        ("c", "both", "Treatment", ago(20)),
        ("c", "both", "control", ago(19)),
        *[("c", "late", "control", ANCHOR + TICK)] * 2,
        ("c", "kept", "control", ANCHOR),
        ("c", "kept", "preview", ago(1)),
        ("c", "kept", "treatment", None),
    ]
    lift = measure_lift(
        make_df(spark, to_ddl(ASSIGNMENT_COLUMNS), assignments),
        make_extract(spark),
        ANCHOR,
    )
    assert to_multiset(lift.left_out) == to_multiset(
        [
            ("both_arms", 1, 2),
            ("unfinished", 1, 2),
            ("other_arm", 1, 1),
            ("incomplete", 1, 1),
        ]
    )
    assert to_multiset(lift.effects.drop("outcome_name")) == {
        ("c", 0, 1, None, 0.0, None, None, None): 3
    }


def test_lift_accepts_segment_holdout_assignments(spark):
    mart_df = make_mart_rows(
        spark, **{customer_id(n): {"is_at_risk_dormant": True} for n in range(40)}
    )
    start = ago(14.5)
    timestamps = [start - TICK, start, start + TICK, ago(0.5) - TICK, ago(0.5)]
    staged = stage(
        make_extract(
            spark,
            events=[make_event(n, None, ts) for n in range(40) for ts in timestamps],
        )
    )
    assignments_df = assign_holdout(mart_df, control_share=0.5)
    lift = measure_lift(
        assignments_df, staged, ANCHOR, experiment="segment_name", start=start
    )
    row = lift.effects.filter("outcome_name = 'active_days'").first()
    assert (row.segment_name, row.treatment_mean, row.control_mean) == (
        "at_risk_dormant",
        2,
        2,
    )


@pytest.mark.parametrize("feed_loses_opens", [False, True])
def test_drift_is_detected_only_when_open_events_are_missing(spark, feed_loses_opens):
    rng = random.Random(2)
    events = []
    interactions = []
    for number in range(1_000):
        events += [
            make_event(number, "login", ago(rng.uniform(0, 200))) for _ in range(20)
        ]
        for days in (rng.uniform(0, 130) for _ in range(8)):
            interactions.append(make_interaction(number, "delivered", ago(days)))
            if rng.random() < 0.4 and not (feed_loses_opens and days < 40):
                interactions.append(make_interaction(number, "opened", ago(days)))
    staged = stage(
        make_extract(spark, list(map(customer, range(1_000))), events, interactions)
    )
    result = check_drift(staged, ago(60), ANCHOR)
    assert result.failed == feed_loses_opens
    drifted_metrics = [row.measure_name for row in result.rows if row.drifted]
    assert drifted_metrics == ([OPEN_RATE] if feed_loses_opens else [])


def test_distribution_comparison_matches_hand_computed_values(spark):
    def make_sample_df(*values):
        return make_df(
            spark,
            "measure_name string, value double",
            [("x", value) for value in values],
        )

    comparison_df = compare_distributions(
        make_sample_df(None, 1, 1, 2),
        make_sample_df(1.5, 3),
        ["x", "unseen"],
        limit=0.1,
    )
    unseen_row, x_row = sorted(comparison_df.collect())
    bin_proportions = [(0.25, 0.0001), (0.5, 0.0001), (0.25, 0.5), (0.0001, 0.5)]
    expected_psi = sum(
        (new - old) * math.log(new / old) for old, new in bin_proportions
    )
    assert x_row[1:] == pytest.approx(
        (4, 2, 1, 0, 4 / 3, 2.25, 0.75, expected_psi, True)
    )
    assert unseen_row[1:] == (0, 0, 0, 0, None, None, None, None, True)


def test_survival_curve_matches_hand_computed_values(spark):
    def make_customer_row(number, signup_day, status, status_change_date=None):
        return (
            customer_id(number),
            None,
            None,
            date(2025, 6, signup_day),
            None,
            status,
            status_change_date,
        )

    customers = [
        make_customer_row(1, 1, "Churned", date(2025, 6, 3)),
        make_customer_row(2, 28, "paused", date(2025, 6, 29)),
        make_customer_row(3, 25, "churned", date(2025, 7, 1)),
        make_customer_row(4, 1, "churned", date(2025, 6, 30)),
        make_customer_row(5, 9, "churned", date(2025, 6, 8)),
        make_customer_row(6, 9, "churned"),
    ]
    curve_df = estimate_survival_curves(
        stage(make_extract(spark, customers)).customers, ANCHOR
    )
    assert to_multiset(curve_df) == to_multiset(
        [(None, 2, 4, 1, 1, 0.75), (None, 5, 2, 0, 1, 0.75), (None, 29, 1, 1, 0, 0.0)]
    )
