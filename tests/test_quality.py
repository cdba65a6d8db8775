"""Tests for data quality checks and audits, using deliberately invalid data."""

from collections import Counter

from segmentry.operators.staging import stage
from segmentry.quality.audits import (
    find_churned_high_value,
    find_out_of_range_metrics,
    find_false_positive_flags,
)
from segmentry.quality.checks import CHECKS
from segmentry.quality.freshness import check_freshness
from segmentry.quality.quarantine import Quarantine
from segmentry.schemas import OPEN_RATE, SEGMENT_FLAGS, SEGMENTS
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
    make_mart_rows,
)


def test_declared_check_counts_by_kind():
    counts_by_kind = Counter(check.kind for check in set(CHECKS))
    assert counts_by_kind == {
        "unique": 8,
        "not_null": 17,
        "relationships": 4,
        "accepted_values": 8,
    }


def test_range_check_flags_values_outside_inclusive_bounds(spark):
    metrics_df = make_mart_rows(
        spark,
        edge={
            "active_days_last_14_days": 14,
            OPEN_RATE: 1.0,
            "days_since_last_activity": -3,
        },
        days={"active_days_prior_14_days": 15},
        rate={OPEN_RATE: 1.000001},
        logins={"logins_last_14_days": -1},
    )
    violations_df = find_out_of_range_metrics(
        {"dated": metrics_df, "live": metrics_df.drop("logins_last_14_days")}
    )
    shared_violations = [
        (model, name) for model in ("dated", "live") for name in ("days", "rate")
    ]
    assert to_multiset(violations_df) == to_multiset(
        [*shared_violations, ("dated", "logins")]
    )


def test_only_flags_contradicted_by_data_are_false_positives(spark):
    all_flags = dict.fromkeys(SEGMENT_FLAGS, True)
    mart_df = make_mart_rows(
        spark,
        paused=all_flags | {"subscription_status": "paused"},
        unknown=all_flags,
        unflagged={"subscription_status": "paused"},
        dormant={
            "is_at_risk_dormant": True,
            "subscription_status": "active",
            "days_since_last_activity": 60,
        },
    )
    expected = [("paused", segment) for segment in SEGMENTS]
    expected += [
        ("unknown", segment) for segment in SEGMENTS if segment != "at_risk_dormant"
    ]
    assert to_multiset(find_false_positive_flags(mart_df, ANCHOR)) == to_multiset(
        expected
    )


def test_churned_customers_must_not_be_high_value(spark):
    mart_df = make_mart_rows(
        spark,
        wrong={"subscription_status": "churned", "is_high_value_engaged": True},
        unflagged={"subscription_status": "churned"},
        unknown={"is_high_value_engaged": True},
    )
    assert to_multiset(find_churned_high_value(mart_df)) == to_multiset(
        [("wrong", "churned", True)]
    )


def test_freshness_threshold_boundaries(spark):
    sources = make_extract(
        spark,
        events=[make_event(1, "login", ago(1))],
        interactions=[make_interaction(1, "sent", ago(2))],
        consents=[consent(1, ts=ago(-1))],
    )
    at_threshold = check_freshness(sources, ANCHOR)
    past_threshold = check_freshness(sources, ANCHOR + TICK)
    assert [row.status for row in at_threshold.rows] == ["pass", "warn", "pass"]
    assert [row.status for row in past_threshold.rows] == ["warn", "error", "pass"]
    assert past_threshold.failed and not at_threshold.failed


def test_freshness_reports_error_for_source_without_timestamps(spark):
    result = check_freshness(
        make_extract(spark, events=[make_event(1, "login", None)]), ANCHOR
    )
    assert {tuple(row[1:]) for row in result.table.collect()} == {(None, None, "error")}


def test_quarantine_preserves_full_rows_and_overwrites_on_rerun(spark, warehouse):
    outcomes = {
        make_event(1, "login", ANCHOR, "a", "{}"): "kept",
        make_event(1, None, None, "b"): "kept",
        make_event(None, "x", ANCHOR, None): "null_key",
        make_event(1, "login", ANCHOR, "c"): "repeated_key",
        make_event(None, "login", ANCHOR, "c"): "repeated_key",
        make_event(None, "x", ANCHOR, "d"): "null_reference",
        make_event(2, "x", ANCHOR, "e"): "orphan",
        make_event(1, "login ", ANCHOR, "f"): "bad_value",
    }
    quarantine = Quarantine(warehouse)
    quarantine.replace(
        stage(make_extract(spark, [customer(7)], [make_event(8, "login", ANCHOR)]))
    )
    quarantine.replace(
        stage(make_extract(spark, [customer(1), customer(2), customer(2)], outcomes))
    )
    valid_rows = [row for row, outcome in outcomes.items() if outcome == "kept"]
    quarantined_rows = [
        (*row, outcome) for row, outcome in outcomes.items() if outcome != "kept"
    ]
    assert to_multiset(quarantine.kept("product_events")) == to_multiset(valid_rows)
    assert to_multiset(quarantine.quarantined("product_events")) == to_multiset(
        quarantined_rows
    )
    assert to_multiset(quarantine.kept("customers")) == to_multiset([customer(1)])
