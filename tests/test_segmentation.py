"""Tests for customer metrics and segment rules. Each sample customer covers one edge case."""

from datetime import date, timedelta

import pytest

from segmentry.operators.consent import eligible_customers
from segmentry.operators.metrics import compute_customer_metrics
from segmentry.operators.profiles import DATED_PROFILE, LIVE_PROFILE, PREVIEW_PROFILE
from segmentry.operators.segments import (
    Thresholds,
    customer_segments,
    flag_all_customers,
    preview_segments,
    segment_rules,
    with_segment_flags,
)
from segmentry.operators.staging import stage
from segmentry.schemas import MARKETING_PURPOSES, MART_COLUMNS
from segmentry.session import setting
from tests.samples import (
    ANCHOR,
    TICK,
    ago,
    to_multiset,
    consent,
    customer,
    make_event,
    make_extract,
    make_interaction,
    parse_customer_number,
)


def make_interactions(customer_number, delivered, opened):
    interaction_types = ["delivered"] * delivered + ["opened"] * opened
    return [
        make_interaction(customer_number, interaction_type, ago(20))
        for interaction_type in interaction_types
    ]


@pytest.fixture(scope="module")
def raw(spark):
    plans = {1: "premium", 2: "premium", 4: "standard", 8: "standard", 10: "standard"}
    customers = [customer(n, plans.get(n, "basic")) for n in range(1, 12) if n != 6]
    customers.append(customer(6, "premium", "churned", date(2025, 4, 1)))
    events = [
        *[make_event(1, "login", ago(10, hours=-10))] * 5,
        *[make_event(2, "login", ago(days, hours=-10)) for days in range(6, 11)],
        *[make_event(3, "login", ago(76))] * 10,
        make_event(4, "feature_use", ago(29.5)),
        *[make_event(5, "login", ago(days)) for days in (46, -5)],
        *[make_event(8, "feature_use", ago(days)) for days in range(15)],
        *[
            make_event(9, "stream_start", ts)
            for ts in (ago(28), ago(20), ago(14) - TICK, ago(14))
        ],
        *[make_event(10, "login", ago(5)), make_event(11, "login", ago(5))] * 10,
        make_event(11, "support_ticket", ago(90)),
    ]
    interactions = (
        make_interactions(1, 10, 4)
        + make_interactions(2, 10, 3)
        + make_interactions(6, 4, 1)
        + make_interactions(8, 1, 2)
    )
    consents = [consent(n) for n in range(1, 12) if n not in (7, 10)]
    consents += [consent(7, "PP_001"), ("10", "PP_011", None)]
    return make_extract(spark, customers, events, interactions, consents)


def index_by_customer_number(df):
    return {parse_customer_number(row.customer_id): row for row in df.collect()}


def members(df):
    rows_by_customer = index_by_customer_number(df)
    flag_columns = [name for name in df.columns if name.startswith("is_")]
    return {
        flag[3:]: {n for n, row in rows_by_customer.items() if row[flag]}
        for flag in flag_columns
    }


EXPECTED_AS_OF_MEMBERS = {
    "eligible": {1, 2, 3, 4, 5, 7, 8, 9, 11},
    "high_value_engaged": {1},
    "at_risk_dormant": {4},
    "upgrade_candidate": {10},
    "winback_target": {6},
    "engagement_declining": {9},
}


def test_dated_metrics(raw):
    metrics = index_by_customer_number(compute_customer_metrics(stage(raw), ANCHOR))
    assert {row.as_of_timestamp for row in metrics.values()} == {ANCHOR}
    assert {
        customer_number: tuple(row[2:]) for customer_number, row in metrics.items()
    } == {
        1: (5, 5, 10, 0, 1, 0, 0.4, 40.0),
        2: (5, 5, 6, 0, 5, 0, 0.3, 30.0),
        3: (0, 0, 76, 0, 0, 0, 0.0, 0.0),
        4: (0, 0, 30, 0, 0, 0, 0.0, 0.0),
        5: (0, 0, -5, 0, 0, 0, 0.0, 0.0),
        6: (0, 0, None, 0, 0, 0, 0.25, 25.0),
        7: (0, 0, None, 0, 0, 0, 0.0, 0.0),
        8: (0, 0, 0, 0, 15, 0, 2.0, 200.0),
        9: (0, 0, 14, 0, 1, 3, 0.0, 0.0),
        10: (10, 10, 5, 0, 1, 0, 0.0, 0.0),
        11: (10, 10, 5, 1, 1, 0, 0.0, 0.0),
    }


def test_dated_flags(raw):
    assert (
        members(flag_all_customers(stage(raw), ANCHOR, DATED_PROFILE))
        == EXPECTED_AS_OF_MEMBERS
    )


def test_live_high_value_requires_active_days_not_logins(raw):
    flagged_df = flag_all_customers(stage(raw), ANCHOR, LIVE_PROFILE)
    assert members(flagged_df) == EXPECTED_AS_OF_MEMBERS | {"high_value_engaged": set()}


def test_preview_uses_90_day_lookback_and_full_elapsed_days(raw):
    metrics = index_by_customer_number(
        compute_customer_metrics(raw, ANCHOR, PREVIEW_PROFILE)
    )
    assert [metrics[n].logins_last_30_days for n in (3, 5)] == [10, 1]
    recency = [metrics[n].days_since_last_activity for n in (1, 2, 4, 5, 6, 7)]
    assert recency == [9, 5, 29, 46, 999, 999]


def test_preview_pads_ids_and_requires_marketing_consent(raw):
    assert members(preview_segments(raw, ANCHOR)) == EXPECTED_AS_OF_MEMBERS | {
        "eligible": {1, 2, 3, 4, 5, 8, 9, 10, 11},
        "at_risk_dormant": {5},
        "upgrade_candidate": {3, 10},
    }


def test_mart_matches_schema_and_contains_only_eligible_customers(raw):
    mart_df = customer_segments(stage(raw), ANCHOR)
    assert mart_df.dtypes == list(MART_COLUMNS.items())
    assert members(mart_df) == EXPECTED_AS_OF_MEMBERS | {
        "upgrade_candidate": set(),
        "winback_target": set(),
    }


def test_eligibility_can_require_marketing_consent(raw):
    marketing_eligible = index_by_customer_number(
        eligible_customers(stage(raw), MARKETING_PURPOSES)
    )
    assert set(marketing_eligible) == EXPECTED_AS_OF_MEMBERS["eligible"] - {7}


def test_thresholds_are_configurable(raw):
    rules = segment_rules(
        ANCHOR, limits=Thresholds(high_value_open_rate=0.29, dormant_to_days=80)
    )
    segment_members = members(
        with_segment_flags(customer_segments(stage(raw), ANCHOR), rules)
    )
    assert (
        segment_members["high_value_engaged"],
        segment_members["at_risk_dormant"],
    ) == ({1, 2}, {3, 4})


def test_live_windows_include_all_future_dates(spark):
    events = [
        make_event(1, "login", ANCHOR + timedelta(days=days))
        for days in range(-20, 200)
    ] * 2
    (row,) = compute_customer_metrics(
        make_extract(spark, [customer(1)], events), ANCHOR, LIVE_PROFILE
    ).collect()
    assert (row.active_days_last_14_days, row.active_days_prior_14_days) == (214, 6)


def test_preview_is_independent_of_session_time_zone(spark, raw):
    expected = to_multiset(preview_segments(raw, ANCHOR))
    with setting(spark, "spark.sql.session.timeZone", "Pacific/Kiritimati"):
        assert to_multiset(preview_segments(raw, ANCHOR)) == expected
