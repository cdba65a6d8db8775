import math

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from segmentry.llm.embedding_dedup import (
    RecallAudit,
    find_near_duplicate_vectors,
    build_neighbour_graph,
)
from segmentry.llm.neighbour_graph import NNDescent
from segmentry.session import materialize
from tests.llm.corpora import find_connected_components, with_clashing_columns
from tests.samples import to_multiset


def embeddings(spark, rows):
    ids = [row[0] for row in rows]
    vectors = [row[1] for row in rows]
    columns = [pa.array(ids, pa.int64()), pa.array(vectors, pa.list_(pa.float32()))]
    return with_clashing_columns(
        spark.createDataFrame(pa.table(columns, ["vec_id", "embedding"]))
    )


def make_nodes(spark, points):
    df = embeddings(spark, list(enumerate(points.tolist())))
    return materialize(
        df.selectExpr("embedding AS vector", "vec_id AS id", "1L AS copies")
    )


def generate_clusters(seed, specs, dimensions=32):
    """Generate points around random centres, one cluster per ``(size, noise stddev)`` spec."""
    rng = np.random.default_rng(seed)
    clusters = [
        rng.normal(size=dimensions) + rng.normal(0, s, (n, dimensions))
        for n, s in specs
    ]
    return rng.permutation(np.concatenate(clusters)).astype(np.float32)


def exact_adjacency_matrix(points):
    normalized = points.astype(float) / np.linalg.norm(
        points.astype(float), axis=1, keepdims=True
    )
    return (normalized @ normalized.T >= 0.9) & ~np.eye(len(points), dtype=bool)


def test_degrees_and_components_match_brute_force(spark):
    """Two clusters overflow the neighbour lists: one is dense, the other straddles the threshold."""
    points = generate_clusters(
        1, [(300, 0.1), (200, 0.25), (20, 0.15), *[(2, 0.15)] * 80, *[(1, 0)] * 500]
    )
    points = np.concatenate([points, points[:40], 3 * points[:5], points[[7] * 150]])
    adjacency = exact_adjacency_matrix(points)
    roots = find_connected_components(
        range(len(points)), np.argwhere(adjacency).tolist()
    )
    descent = NNDescent(most_neighbours=32, meeting_size=64)
    actual = find_near_duplicate_vectors(
        embeddings(spark, list(enumerate(points.tolist()))), descent
    )
    assert to_multiset(actual.drop("audited_recall")) == to_multiset(
        (n, degree, roots[n], roots[n] == n)
        for n, degree in enumerate(adjacency.sum(axis=1).tolist())
    )


def test_single_edge_connects_clusters_and_outliers(spark):
    """Two clusters on a circle are bridged by one point each, with outliers on the far side."""
    angles = np.radians([*[0] * 400, *[45] * 400, 10, 35, -10, -35])
    points = np.random.default_rng(5).normal(0, 0.002, (len(angles), 32))
    points[:, :2] += np.column_stack([np.cos(angles), np.sin(angles)])
    points = np.concatenate([points, points[-4:], points[-3:]]).astype(np.float32)
    adjacency = exact_adjacency_matrix(points)
    assert set(
        find_connected_components(
            range(len(points)), np.argwhere(adjacency).tolist()
        ).values()
    ) == {0}
    descent = NNDescent(most_neighbours=8, meeting_size=16)
    audit = RecallAudit(tables=1, attempts=1)
    df = embeddings(spark, list(enumerate(points.tolist())))
    assert to_multiset(find_near_duplicate_vectors(df, descent, audit)) == to_multiset(
        (n, degree, 0, n == 0, 1.0)
        for n, degree in enumerate(adjacency.sum(axis=1).tolist())
    )


def test_audit_detects_and_recovers_from_low_initial_recall(spark):
    points = generate_clusters(2, [(2, 0.3)] * 700)
    descent = NNDescent(meeting_size=32)
    audit = RecallAudit(tables=2, least_recall=0.95)
    graph, recall = build_neighbour_graph(make_nodes(spark, points), descent, audit)
    pairs = np.array(graph.select("id", F.explode(descent.links()["id"])).collect())
    adjacency = exact_adjacency_matrix(points)
    assert adjacency[tuple(pairs.T)].all()
    assert recall == pytest.approx(len(pairs) / adjacency.sum()) and recall >= 0.95


@pytest.mark.parametrize("crowd", [[], [(150, 0.05)]], ids=["alone", "beside a crowd"])
def test_audit_covers_rare_pairs_missing_from_initial_queries(spark, crowd):
    points = generate_clusters(4, [*[(2, 0.25)] * 6, *[(1, 0)] * 1_000, *crowd])
    adjacency = exact_adjacency_matrix(points)
    rare_nodes = adjacency.sum(axis=1) == 1
    ids = [n for (n,) in spark.range(len(points)).orderBy(F.xxhash64("id")).collect()]
    order = np.argsort(rare_nodes, kind="stable")[np.argsort(ids)]
    points, rare_nodes = points[order], np.flatnonzero(rare_nodes[order]).tolist()
    descent = NNDescent(meeting_size=16)
    audit = RecallAudit(queries=300, tables=1, attempts=1)
    graph, recall = build_neighbour_graph(make_nodes(spark, points), descent, audit)
    num_found = graph.filter(
        F.col("id").isin(rare_nodes) & (F.size(descent.links()) > 0)
    ).count()
    assert num_found < len(rare_nodes)
    assert recall <= num_found / len(rare_nodes) + 1e-9


@pytest.mark.parametrize(
    "size, planes", [(10**4, 6), (10**6, 12), (10**7, 16), (10**9, 22)]
)
def test_lsh_seeding_miss_rate_stays_bounded_as_size_grows(size, planes):
    collision_prob = (1 - math.acos(0.9) / math.pi) ** planes
    assert 0.005 < (1 - collision_prob) ** NNDescent().tables_for(size, 0.01) <= 0.01


def test_refinement_improves_recall_and_grows_full_neighbour_lists(spark):
    points = generate_clusters(3, [(20, 0.2)] * 30)
    descent = NNDescent(neighbours=4, meeting_size=16)
    graph = materialize(
        descent.seed(descent.start(make_nodes(spark, points)), len(points), range(3))
    )
    recalls = []
    for iteration in range(3):
        (num_edges,) = graph.agg(F.sum(F.size(descent.links()))).first()
        recalls.append(num_edges / exact_adjacency_matrix(points).sum())
        graph = materialize(descent.refine(graph, iteration))
    assert recalls[0] < 0.8 and recalls[-1] > 0.99


def test_edge_case_rows(spark):
    invalid = [None, [], [0.0, -0.0], [1.0, None], [1.0, math.nan], [math.inf, 1.0]] * 2
    rows = [(5, [1.0, 0.0]), (5, [1.0, 0.0]), (None, [1.0, 0.0]), (3, [1e30, -0.0])]
    rows += [
        (4, [1e-30, 1e-31]),
        (2, [1.0, 0.0, 0.0]),
        (1, [-1.0, 0.0]),
        *enumerate(invalid, 10),
    ]
    singletons = [(n, 0, n, True, 1.0) for n in (1, 2, *range(10, 22))]
    assert to_multiset(
        find_near_duplicate_vectors(embeddings(spark, rows))
    ) == to_multiset([*singletons, *((n, 2, 3, n == 3, 1.0) for n in (3, 4, 5))])


def test_empty_input(spark):
    assert find_near_duplicate_vectors(embeddings(spark, [])).collect() == []
