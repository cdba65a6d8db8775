"""Tests for model populations, holdout accuracy and data leakage."""

import math
import random
from datetime import timedelta

import numpy as np
import pytest

from segmentry.job_inputs import load_next_staged_extract, load_staged_extract
from segmentry.learning import behaviour, jobs, propensity, responses, sql, uplift
from segmentry.learning.engagement import with_engagement_features
from segmentry.learning.scorecards import Quality, Scorecard, StoredModel
from segmentry.operators.customers import unique_customers
from segmentry.operators.sql import DATED_SEGMENTS
from segmentry.operators.staging import stage
from segmentry.sources.warehouse import Warehouse
from tests.comparing import assert_same_rows, connect_duckdb
from tests.samples import (
    ANCHOR,
    TICK,
    ago,
    to_multiset,
    consent,
    customer,
    make_event,
    make_extract,
    make_df,
    make_interaction,
    make_mart_rows,
    parse_customer_number,
)


@pytest.fixture
def model(warehouse):
    return StoredModel(warehouse, "model")


def area_under_roc(labels, scores):
    negatives = np.sort(scores[~labels])
    positives = scores[labels]
    doubled_ranks = np.searchsorted(negatives, positives) + np.searchsorted(
        negatives, positives, "right"
    )
    return doubled_ranks.mean() / 2 / len(negatives)


def load_features_and_labels(data_dir):
    """Return standardised feature vectors by mart customer ID and the set of high-value IDs."""
    columns = ", ".join(
        ("customer_id", "is_high_value_engaged", *behaviour.BEHAVIOUR_FEATURES)
    )
    rows = (
        connect_duckdb(data_dir)
        .sql(f"SELECT {columns} FROM ({DATED_SEGMENTS})")
        .fetchall()
    )
    features = np.log1p(np.array([row[2:] for row in rows], dtype=float))
    features = (features - features.mean(axis=0)) / features.std(axis=0)
    return dict(zip((row[0] for row in rows), features)), {
        row[0] for row in rows if row[1]
    }


@pytest.mark.parametrize(
    "job, labels, floor",
    [
        (jobs.churn_propensity, sql.CHURN_LABELS, 0.70),
        (jobs.upgrade_propensity, sql.UPGRADE_LABELS, 0.70),
        (jobs.open_propensity, sql.OPEN_LABELS, 0.65),
    ],
    ids=["churn", "upgrade", "open"],
)
def test_propensity_job_matches_sql_labels_and_meets_min_auc(
    spark, data_root, awkward_dir, job, labels, floor
):
    for data_dir in (awkward_dir, f"{data_root}/sf0.1"):
        scored = job(spark, data_dir).toArrow()
        *_, label_col, score_col = scored.column_names
        assert_same_rows(
            scored.drop_columns(score_col), connect_duckdb(data_dir), labels
        )
        assert all(0 <= value <= 1 for value in scored[score_col].to_pylist())
    holdout = (
        scored.filter(scored["held_out"])
        if "held_out" in scored.column_names
        else scored
    )
    assert (
        area_under_roc(holdout[label_col].to_numpy(), holdout[score_col].to_numpy())
        >= floor
    )


def test_engagement_features_ignore_logs_at_or_after_cutoff(spark, awkward_dir):
    staged = load_staged_extract(spark, awkward_dir)
    customers_df = unique_customers(staged.customers)
    before_cutoff = staged.logged_until(ago(30) - TICK)
    assert to_multiset(
        with_engagement_features(customers_df, staged, [ago(30)])
    ) == to_multiset(with_engagement_features(customers_df, before_cutoff, [ago(30)]))


def test_holdout_labels_do_not_leak_into_upgrade_model(spark, data_root, warehouse):
    data_dir = f"{data_root}/sf0.01"
    staged = load_staged_extract(spark, data_dir)
    next_customers_df = load_next_staged_extract(spark, data_dir).customers
    relabelled_df = next_customers_df.selectExpr(
        "customer_id",
        "subscription_status",
        "IF(customer_id RLIKE '[012]$', 'premium', subscription_plan) AS subscription_plan",
    )
    baseline_model = StoredModel(warehouse, "true")
    relabelled_model = StoredModel(warehouse, "altered")
    scored_df = propensity.backtest_upgrades(
        staged, next_customers_df, ANCHOR, baseline_model
    )
    propensity.backtest_upgrades(staged, relabelled_df, ANCHOR, relabelled_model)
    assert baseline_model.scorecard().weights == pytest.approx(
        relabelled_model.scorecard().weights, abs=1e-6
    )
    assert baseline_model.quality()["rows"] == scored_df.filter("held_out").count()

    reloaded_model = StoredModel(Warehouse(spark, warehouse.root.path), "true")
    reloaded_scores = to_multiset(
        propensity.score_active_customers(staged, ANCHOR, reloaded_model)
    )
    assert (
        to_multiset(scored_df.select("customer_id", "upgrade_score")) <= reloaded_scores
    )


def test_open_model_trains_only_on_data_before_split(spark, awkward_dir, warehouse):
    staged = load_staged_extract(spark, awkward_dir)
    full_model = StoredModel(warehouse, "whole")
    truncated_model = StoredModel(warehouse, "cut")
    responses.backtest_opens(staged.interactions, ago(28), ANCHOR, full_model)
    responses.backtest_opens(
        staged.logged_until(ago(28) - TICK).interactions,
        ago(28),
        ANCHOR,
        truncated_model,
    )
    assert full_model.scorecard().weights == pytest.approx(
        truncated_model.scorecard().weights, abs=1e-6
    )


def test_single_class_gives_base_rate_and_undefined_auc(spark):
    train_df = make_df(spark, "x double, y boolean", [(1.0, False)] * 8)
    scored_df = train_df.withColumn(
        "score", Scorecard.fit(train_df, ["x"], "y").probability()
    )
    assert scored_df.first().score == pytest.approx(0.1)
    assert Quality.of(scored_df, "score", "y").area_under_roc is None


def test_auc_counts_tied_scores_as_half(spark):
    rows = [(0.1, False), (0.5, False), (0.5, True), (0.9, True)]
    quality = Quality.of(make_df(spark, "score double, y boolean", rows), "score", "y")
    assert quality == Quality(4, 2, 0.875, pytest.approx(0.13))


def test_lookalikes_match_brute_force_nearest_seeds(spark, data_root):
    data_dir = f"{data_root}/sf0.01"
    features, seed_ids = load_features_and_labels(data_dir)
    rows = jobs.lookalike_audience(spark, data_dir).collect()
    assert sorted(row.customer_id for row in rows) == sorted(set(features) - seed_ids)
    for row in rows:
        distances = {
            seed_id: math.dist(features[row.customer_id], features[seed_id])
            for seed_id in seed_ids
        }
        assert row.distance == pytest.approx(distances[row.seed_id], abs=1e-9)
        assert row.distance == pytest.approx(min(distances.values()), abs=1e-9)
    ranked = sorted(rows, key=lambda row: (row.distance, row.customer_id))
    assert [row.is_lookalike for row in ranked] == [
        10 * n < len(rows) for n in range(len(rows))
    ]


def test_clusters_are_compact_and_report_centroid_distances(spark, data_root):
    data_dir = f"{data_root}/sf0.01"
    features, _ = load_features_and_labels(data_dir)
    rows = jobs.behaviour_clusters(spark, data_dir).collect()
    assert sorted(row.customer_id for row in rows) == sorted(features)
    feature_matrix = np.array([features[row.customer_id] for row in rows])
    cluster_ids = np.array([row.cluster_number for row in rows])
    centroids = np.array(
        [
            feature_matrix[cluster_ids == cluster_id].mean(axis=0)
            for cluster_id in range(5)
        ]
    )
    centroid_distances = np.linalg.norm(feature_matrix[:, None] - centroids, axis=2)
    assigned_distances = centroid_distances[np.arange(len(rows)), cluster_ids]
    assert [row.distance for row in rows] == pytest.approx(assigned_distances, abs=1e-9)
    assert (centroid_distances.argmin(axis=1) == cluster_ids).mean() >= 0.9
    assert (assigned_distances**2).sum() <= 0.5 * (feature_matrix**2).sum()


def test_identical_non_seed_customers_yield_one_cluster_and_no_lookalikes(spark, model):
    attributes = dict.fromkeys(behaviour.BEHAVIOUR_FEATURES, 3) | {
        "is_high_value_engaged": False
    }
    mart_df = make_mart_rows(spark, a=attributes, b=attributes)
    assert to_multiset(behaviour.cluster_customers(mart_df, model)) == to_multiset(
        [("a", 0, 0.0), ("b", 0, 0.0)]
    )
    assigned_df = behaviour.Clustering.load(model).assign(
        make_mart_rows(spark, c=attributes)
    )
    assert to_multiset(assigned_df) == to_multiset([("c", 0, 0.0)])
    assert behaviour.find_lookalikes(mart_df).count() == 0


def test_next_best_contact_learns_preferences_and_respects_consent_and_unsubscribes(
    spark, model
):
    def get_preferred_channel_and_hour(number):
        return ("email", 8) if number % 2 else ("push", 20)

    interactions = [make_interaction(2, "unsubscribed", ago(1), channel="push")]
    for number in range(1, 21):
        preferred_channel, hour = get_preferred_channel_and_hour(number)
        for days in range(-10, 100, 5):
            interactions += [
                make_interaction(number, "delivered", ago(days), channel="email"),
                make_interaction(number, "delivered", ago(days), channel="push"),
                make_interaction(
                    number, "opened", ago(days, hours=-hour), channel=preferred_channel
                ),
            ]
    consents = [
        consent(1, "PP_011"),
        *(consent(number, "PP_012") for number in range(2, 22)),
    ]
    staged = stage(
        make_extract(
            spark, [customer(n) for n in range(1, 23)], [], interactions, consents
        )
    )
    rows = responses.predict_next_best_contact(staged, ANCHOR, model).collect()
    predictions = {
        parse_customer_number(row.customer_id): (row.best_channel, row.best_hour)
        for row in rows
    }
    assert set(predictions) == set(range(1, 22))
    assert all(
        predictions[number] == get_preferred_channel_and_hour(number)
        for number in range(3, 21)
    )
    assert predictions[1][0] != "email" and predictions[2][0] != "push"
    assert model.quality()["area_under_roc"] > 0.95


def make_uplift_campaigns(spark, premium_uplift):
    """Simulate randomised contact that lifts the 15% return rate for premium customers only."""
    rng = random.Random(3)
    customers, events, interactions = [], [], []
    for number in range(1_500):
        plan = "premium" if number % 2 else "basic"
        customers.append(customer(number, plan))
        for start in (ago(days) for days in (56, 42, 28, 14)):
            contacted = rng.random() < 0.5
            if contacted:
                interactions.append(
                    make_interaction(number, "delivered", start + timedelta(days=1))
                )
            if rng.random() < 0.15 + premium_uplift * (contacted and plan == "premium"):
                events.append(make_event(number, "login", start + timedelta(days=9)))
    return stage(make_extract(spark, customers, events, interactions))


def test_uplift_identifies_persuadable_customers(spark, model):
    staged = make_uplift_campaigns(spark, premium_uplift=0.4)
    rows = uplift.estimate_uplift(staged, ANCHOR, model, min_uplift=0.2).collect()
    assert len(rows) > 100 and all(row.effect_confirmed for row in rows)
    assert (
        np.mean(
            [
                row.is_persuadable == parse_customer_number(row.customer_id) % 2
                for row in rows
            ]
        )
        > 0.95
    )
    assert model.quality()["persuadable_effect"] == pytest.approx(0.4, abs=0.12)


def test_uplift_is_not_confirmed_without_treatment_effect(spark, model):
    scored_df = uplift.estimate_uplift(
        make_uplift_campaigns(spark, premium_uplift=0), ANCHOR, model
    )
    assert {row.effect_confirmed for row in scored_df.collect()} == {False}


def test_uplift_is_not_confounded_by_pre_treatment_logins(spark, model):
    """Customers who return organically are messaged more often afterwards, which is not uplift."""
    rng = random.Random(4)
    events = []
    interactions = []
    for number in range(1_500):
        for start in (ago(days) for days in range(14, 99, 14)):
            returned_organically = rng.random() < 0.3
            if returned_organically:
                events += [
                    make_event(number, "login", start + timedelta(days=n))
                    for n in (1, 8)
                ]
            elif rng.random() < 0.1:
                events.append(make_event(number, "login", start + timedelta(days=9)))
            if rng.random() < (0.8 if returned_organically else 0.3):
                interactions.append(
                    make_interaction(number, "delivered", start + timedelta(days=6))
                )
    staged = stage(
        make_extract(spark, list(map(customer, range(1_500))), events, interactions)
    )
    scored_df = uplift.estimate_uplift(staged, ANCHOR, model)
    assert {row.effect_confirmed for row in scored_df.collect()} == {False}
    assert model.quality()["effect"] == pytest.approx(0, abs=0.06)


def test_uplift_uses_all_periods_covered_by_event_log(spark):
    times = [*(ago(days) for days in range(0, 181, 5)), ago(9_000), None]
    extract = make_extract(
        spark, events=[make_event(1, "login", ts) for ts in times]
    ).logged_until(ANCHOR)
    assert uplift._get_period_starts(extract.events, ANCHOR) == [
        ago(14 * n) for n in range(13)
    ]
