"""Compare the generic operators with brute-force reference implementations."""

import math
import random
import statistics
from collections import Counter
from datetime import timedelta
from fractions import Fraction
from itertools import pairwise

import pytest
from pyspark.sql import functions as F

from segmentry.functions.timestamps import days
from segmentry.operators import components, skew, timeline
from segmentry.operators.nearest import PointTree
from segmentry.operators.order_statistics import exact_medians, flag_smallest
from segmentry.session import setting
from tests.samples import DST_GAP_TIME, TICK, to_multiset, make_df

STEP_COLUMNS = "key string, ts timestamp_ntz, state string"


@pytest.fixture(autouse=True)
def as_on_a_cluster(spark, monkeypatch):
    """Lower the skew threshold and disable auto-broadcast and coalescing to mimic large inputs."""
    monkeypatch.setattr(skew, "ROWS_PER_LANE", 100)
    with (
        setting(spark, "spark.sql.autoBroadcastJoinThreshold", "-1"),
        setting(spark, "spark.sql.adaptive.coalescePartitions.enabled", "false"),
    ):
        yield


def generate_random_steps(seed, count):
    """Generate steps on or near hour boundaries for one hot key and three regular keys."""
    rng = random.Random(seed)
    start = DST_GAP_TIME.replace(minute=0) - timedelta(days=4)
    return [
        (
            rng.choice("aaaabcd"),
            start
            + timedelta(hours=12 * rng.randrange(30))
            + TICK * rng.choice([0, 0, 1, -1, 999]),
            rng.choice("xyz"),
        )
        for _ in range(count)
    ]


def make_partitioned_df(spark, schema, rows):
    return make_df(spark, schema, rows).repartition(3)


@pytest.mark.parametrize("inclusive", [True, False])
@pytest.mark.parametrize("forward", [True, False])
def test_as_of_self_join(spark, forward, inclusive):
    steps = generate_random_steps(1, 300)
    targets = [step for step in steps if step[2] != "y"]
    probe_counts = Counter(step for step in steps if step[2] == "y")

    def find_nearest(key, ts):
        key_targets = [
            (target_ts, state)
            for target_key, target_ts, state in targets
            if target_key == key
        ]
        gaps = [
            (target_ts - ts if forward else ts - target_ts, target_ts, state)
            for target_ts, state in key_targets
        ]
        candidates = [gap for gap in gaps if gap[0] >= (0 if inclusive else 1) * TICK]
        return min(candidates)[1:] if candidates else None

    joined_df = timeline.as_of_self_join(
        make_partitioned_df(spark, STEP_COLUMNS, steps),
        ["key"],
        "state != 'y'",
        ["state"],
        forward,
        inclusive,
    )
    expected = [
        (*probe, count, find_nearest(*probe[:2]))
        for probe, count in probe_counts.items()
    ]
    assert to_multiset(joined_df.filter("state = 'y'")) == to_multiset(expected)


def test_peak_load(spark):
    steps = generate_random_steps(3, 300)
    expected = []
    for key in "abcd":
        times = [ts for step_key, ts, _ in steps if step_key == key]
        window_counts = {
            t: sum(t - timedelta(days=2) < other <= t for other in times)
            for t in sorted(times)
        }
        expected.append(
            (
                key,
                len(times),
                max(window_counts.values()),
                max(window_counts, key=window_counts.get),
            )
        )
    assert to_multiset(
        timeline.compute_peak_load(
            make_partitioned_df(spark, STEP_COLUMNS, steps), ["key"], days(2)
        )
    ) == to_multiset(expected)


def test_transition_counts(spark):
    steps = generate_random_steps(4, 500)
    expected = Counter()
    for key in "abcd":
        states = [
            None,
            *(state for step_key, _, state in sorted(set(steps)) if step_key == key),
            None,
        ]
        expected.update((key, *transition) for transition in pairwise(states))
    result_df = timeline.count_transitions(
        make_partitioned_df(spark, STEP_COLUMNS, steps), ["key"]
    )
    totals = (
        result_df.groupBy("key", "from_state", "to_state").agg(F.sum("moves")).collect()
    )
    assert {tuple(row[:3]): row[3] for row in totals} == expected


def test_as_of_self_join_splits_hot_key_across_partitions(spark):
    df = spark.range(4_000).selectExpr(
        "'hot' AS key", "TIMESTAMP_NTZ '2025-01-01' + id * INTERVAL 1 MINUTE AS ts"
    )
    joined_df = timeline.as_of_self_join(df, ["key"], "minute(ts) = 0")
    partition_sizes = Counter(
        row[0] for row in joined_df.select(F.spark_partition_id(), "mark").collect()
    )
    assert max(partition_sizes.values()) < 1_200


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_salted_join_matches_unsalted_join(spark, how):
    keys = ["hot"] * 900 + ["stray"] * 250 + [None] * 250 + list("abc")
    skewed_df = make_partitioned_df(
        spark, "key string, n int", [(key, n % 7) for n, key in enumerate(keys)]
    )
    lookup_df = make_df(
        spark, "key string, fact int", [("hot", 1), ("hot", 2), ("a", 3), (None, 4)]
    )
    assert to_multiset(
        skew.salted_join(skewed_df, lookup_df, ["key"], how)
    ) == to_multiset(skewed_df.join(lookup_df, "key", how))


@pytest.mark.parametrize("hot_key", ["0", "NULL"])
def test_salted_join_splits_hot_key_across_partitions(spark, hot_key):
    skewed_df = spark.range(9_000).selectExpr(
        f"IF(id % 3 > 0, {hot_key}, id) AS key", "id"
    )
    lookup_df = spark.range(9_000).selectExpr("id AS key", "1 AS fact")
    joined_df = skew.salted_join(skewed_df, lookup_df, ["key"], "left")
    partition_sizes = Counter(
        row[0] for row in joined_df.select(F.spark_partition_id(), "fact").collect()
    )
    assert max(partition_sizes.values()) < 3_000


def test_repeat_rows(spark):
    df = make_df(spark, "key string, copies bigint", [("a", 1), ("b", 100), ("c", 250)])
    assert to_multiset(skew.repeat_rows(df, "copies")) == {
        ("a",): 1,
        ("b",): 100,
        ("c",): 250,
    }


def test_exact_medians(spark):
    rng = random.Random(7)
    groups = {
        "single": [5.0],
        "far apart": [0.0, 1e9],
        "tied": [1.0, 2.0, 2.0, 2.0, 3.0, 9.0],
        "one band": [1e6 + rng.random() for _ in range(100)],
        "wide": [round(rng.expovariate(0.01), 1) for _ in range(501)],
    }
    value_counts = [
        (key, *pair)
        for key, values in groups.items()
        for pair in Counter(values).items()
    ]
    result_df = exact_medians(
        make_partitioned_df(
            spark, "key string, value double, weight bigint", value_counts
        ),
        ["key"],
    )
    assert dict(result_df.collect()) == {
        key: statistics.median(values) for key, values in groups.items()
    }


@pytest.mark.parametrize(
    "share", [Fraction(0), Fraction(1, 10), Fraction(2, 3), Fraction(1)], ids=str
)
def test_flag_smallest(spark, share):
    rows = [(number % 4, f"id {number}") for number in range(101)]
    result_df = flag_smallest(
        make_partitioned_df(spark, "score int, id string", rows),
        ["score", "id"],
        share,
        "first",
    )
    expected_count = math.ceil(share * len(rows))
    assert to_multiset(result_df) == to_multiset(
        (*row, rank < expected_count) for rank, row in enumerate(sorted(rows))
    )


def test_connected_components(spark):
    rng = random.Random(8)
    nodes = rng.sample(range(1_000), 300)
    edges = [*pairwise(nodes[:120]), *((nodes[120], leaf) for leaf in nodes[121:170])]
    edges += [tuple(rng.choices(nodes[170:], k=2)) for _ in range(90)] + [
        (nodes[0], nodes[0])
    ]

    roots = {node: node for edge in edges for node in edge}
    while unmerged_edges := [(a, b) for a, b in edges if roots[a] != roots[b]]:
        for a, b in unmerged_edges:
            roots[a] = roots[b] = min(roots[a], roots[b])
    result_df = components.connected_components(
        make_partitioned_df(spark, "a int, b int", edges)
    )
    assert to_multiset(result_df) == to_multiset(
        (node, root) for node, root in roots.items() if node != root
    )


@pytest.mark.parametrize("leaf_size", [1, 30, 2_048])
def test_nearest_neighbour_search(spark, leaf_size):
    rng = random.Random(9)
    points = [tuple(rng.randint(-12, 12) / 4 for _ in range(3)) for _ in range(700)]
    targets = [
        (point, target_id) for target_id, point in enumerate(points[:150] + points[:10])
    ]
    queries = [*points[140:], (90.0, 0.0, -90.0)]
    tree = PointTree(
        make_partitioned_df(spark, "point array<double>, target_id int", targets),
        3,
        leaf_size,
    )
    result_df = tree.nearest(
        make_partitioned_df(spark, "point array<double>", zip(queries))
    )

    def find_nearest(query):
        return min(
            (math.sqrt(sum((a - b) ** 2 for a, b in zip(query, t))), n)
            for t, n in targets
        )

    assert {
        tuple(row.point): (row.distance, row.target_id) for row in result_df.collect()
    } == {query: find_nearest(query) for query in queries}


def test_nearest_neighbour_comparisons_scale_subquadratically(spark):
    def generate_points(count, seed):
        coordinates = F.array(*(F.randn(100 * (seed + axis)) for axis in range(5)))
        return (
            spark.range(count, numPartitions=4)
            .toDF("target_id")
            .withColumn("point", coordinates)
        )

    def count_comparisons(num_targets):
        tree = PointTree(generate_points(num_targets, 0), 5)
        tree.nearest(generate_points(num_targets // 4, 5))
        return sum(
            cells_df.agg(F.sum(F.size("children"))).first()[0] or 0
            for cells_df in tree.opened
        )

    assert count_comparisons(20_000) < 8 * count_comparisons(5_000)
