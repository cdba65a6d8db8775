"""Validate approximate aggregates and Markov attribution against reference calculations."""

import bisect
from collections import Counter, defaultdict
from itertools import combinations

import pytest

from segmentry.analytics import estimates, jobs, sql
from segmentry.operators.sql import DATED_METRICS, STAGED_INTERACTIONS, UNIQUE_CUSTOMERS
from segmentry.schemas import CHANNELS
from tests.comparing import connect_duckdb
from tests.samples import ANCHOR, ago, to_multiset, make_event, make_extract


@pytest.fixture(params=["sample", "awkward"])
def folder(request, data_root, awkward_dir):
    return f"{data_root}/sf0.1" if request.param == "sample" else awkward_dir


def sets_by_key(data_dir, query):
    members_by_key = defaultdict(set)
    for key, member in connect_duckdb(data_dir).sql(query).fetchall():
        members_by_key[key].add(member)
    return members_by_key


def test_rolling_active_customers_approximate_exact_counts(spark, folder):
    active_ids_by_date = sets_by_key(
        folder, f"SELECT DISTINCT event_ts::DATE, customer_id FROM ({sql.DATED_EVENTS})"
    )
    daily_event_counts = connect_duckdb(folder).sql(
        f"SELECT event_ts::DATE, count(*) FROM ({sql.DATED_EVENTS}) GROUP BY 1"
    )
    rows = jobs.approx_active_customers(spark, folder).collect()
    assert to_multiset(row[:2] for row in rows) == to_multiset(
        daily_event_counts.fetchall()
    )
    for row in rows:
        for window_days in (1, 14, 30, 90):
            window_id_sets = [
                ids
                for day, ids in active_ids_by_date.items()
                if 0 <= (row.activity_date - day).days < window_days
            ]
            assert row[f"active_{window_days}"] == pytest.approx(
                len(set().union(*window_id_sets)), rel=0.05, abs=2
            )


def test_daily_sketches_merge_late_events_and_support_range_queries(spark, warehouse):
    sketches = estimates.DailyActiveSketches(warehouse)
    sketches.add(
        make_extract(
            spark, events=[make_event(n, "login", ago(n % 2)) for n in range(10)]
        ).events
    )
    sketches.add(
        make_extract(
            spark, events=[make_event(n, "login", ago(1)) for n in (0, 1, 50)]
        ).events
    )
    date_ranges = [(ago(1), ago(1)), (ago(9), ANCHOR), (ago(9), ago(8))]
    assert [sketches.between(*date_range) for date_range in date_ranges] == [7, 11, 0]


def test_campaign_overlap_approximates_exact_counts(spark, folder):
    recipients = sets_by_key(
        folder,
        f"""SELECT campaign_id, customer_id FROM ({STAGED_INTERACTIONS})
            WHERE interaction_type = 'delivered' AND campaign_id || customer_id IS NOT NULL""",
    )
    rows = jobs.approx_campaign_overlap(spark, folder).collect()
    assert sorted(row[:2] for row in rows) == list(combinations(sorted(recipients), 2))
    for a, b, reach_a, reach_b, overlap in rows:
        assert (reach_a, reach_b) == pytest.approx(
            (len(recipients[a]), len(recipients[b])), rel=0.05
        )
        assert abs(overlap - len(recipients[a] & recipients[b])) <= 0.05 * len(
            recipients[a] | recipients[b]
        )


def test_campaign_overlap_is_accurate_beyond_sketch_capacity(spark):
    deliveries_df = spark.range(200_000).selectExpr(
        "string(IF(id < 100000, id, id - 30000)) AS customer_id",
        "IF(id < 100000, 'a', 'b') AS campaign_id",
        "'delivered' AS interaction_type",
    )
    (row,) = estimates.estimate_campaign_overlap(deliveries_df).collect()
    assert row[2:] == pytest.approx((100_000, 100_000, 30_000), rel=0.05)


def test_metric_quantiles_are_within_rank_error_bound(spark, folder):
    values_by_group = defaultdict(list)
    for metric in estimates.QUANTILE_METRICS:
        query = f"""SELECT subscription_plan, {metric} FROM ({UNIQUE_CUSTOMERS})
            JOIN ({DATED_METRICS}) USING (customer_id) WHERE {metric} IS NOT NULL ORDER BY 2"""
        for plan, value in connect_duckdb(folder).sql(query).fetchall():
            values_by_group[plan, metric].append(value)
    rows = jobs.approx_metric_quantiles(spark, folder).collect()
    assert Counter(row[:2] for row in rows) == dict.fromkeys(values_by_group, 6)
    for plan, metric, percentile, count, estimate in rows:
        sorted_values = values_by_group[plan, metric]
        ranks = range(
            bisect.bisect_left(sorted_values, estimate) + 1,
            bisect.bisect(sorted_values, estimate) + 1,
        )
        assert count == len(sorted_values)
        assert any(
            abs(rank - count * percentile / 100) <= 0.01 * count + 1 for rank in ranks
        )


def test_removal_effects_match_markov_chain_iteration(spark, folder):
    transitions = connect_duckdb(folder).sql(sql.JOURNEY_MOVES).fetchall()
    outgoing_counts = Counter()
    for source, _, count in transitions:
        outgoing_counts[source] += count

    def compute_upgrade_probability(removed_channel):
        state_probs = Counter(start=1.0)
        upgrade_prob = 0.0
        for _ in range(5_000):
            next_probs = Counter()
            for source, target, count in transitions:
                if target != removed_channel:
                    next_probs[target] += (
                        state_probs[source] * count / outgoing_counts[source]
                    )
            state_probs = next_probs
            upgrade_prob = upgrade_prob + next_probs["upgraded"]
        return upgrade_prob

    baseline_prob = compute_upgrade_probability(None)
    effects_by_channel = {
        row.channel: row[1:]
        for row in jobs.channel_removal_effect(spark, folder).collect()
    }
    assert baseline_prob > 0 and set(effects_by_channel) == set(CHANNELS)
    for channel, actual in effects_by_channel.items():
        prob_after_removal = compute_upgrade_probability(channel)
        assert actual == pytest.approx(
            (baseline_prob, prob_after_removal, 1 - prob_after_removal / baseline_prob),
            abs=1e-9,
        )
