"""Near-duplicate embedding detection using a thresholded NN-descent graph with a recall audit."""

import logging
import math
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import count

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from segmentry.llm.neighbour_graph import NNDescent
from segmentry.llm.rows import deduplicate_by_key
from segmentry.llm.tiles import assign_tiles, explode_tile_pairs
from segmentry.llm.vectors import Vectors, group_by_vector_length
from segmentry.operators.components import connected_components
from segmentry.operators.skew import salted_join
from segmentry.session import materialize

_LOG = logging.getLogger(__name__)

_IS_VALID_VECTOR = """
    forall(vector, x -> coalesce(abs(x) < double('infinity'), false))
    AND exists(vector, x -> x != 0)
"""

# NN-descent has converged when a round adds at most this fraction of unsaturated nodes' links.
_MIN_GAIN = 0.001

# The first attempt uses at least this many LSH tables, and enough that a pair at the threshold
# shares no bucket with at most this probability.
_MIN_TABLES = 10
_SEEDING_MISS_RATE = 0.01

# Number of saturated components' centroids to broadcast at a time.
_CENTRES_PER_BLOCK = 2_000

# Margin for floating-point error in angle bounds, in radians.
_ANGLE_TOLERANCE = 1e-6


@dataclass(frozen=True)
class RecallAudit:
    """Settings for measuring recall and retrying when it is too low.

    Attributes:
        queries: approximate minimum number of vectors, sampled by id hash, to compare with
            all others. Further queries are sampled in blocks of this size.
        least_recall: minimum mean recall over the queries that have links. Low-degree and
            high-degree queries are evaluated separately, so that a large cluster of near
            duplicates cannot mask missed pairs.
        tables: number of LSH tables (sets of hyperplanes) that seed the first attempt; by default
            it grows with the input. Each further attempt, up to ``attempts``, doubles it.
        share: minimum fraction of all vectors to sample.
        witnesses: sampling continues until this many queries have a low degree, or no vectors
            remain. The rarer near duplicates are, the closer the audit gets to comparing all pairs.
    """

    queries: int = 2_000
    least_recall: float = 0.98
    tables: int | None = None
    attempts: int = 4
    share: float = 0.02
    witnesses: int = 100


def find_near_duplicate_vectors(
    embeddings: DataFrame,
    descent: NNDescent = NNDescent(),
    audit: RecallAudit = RecallAudit(),
) -> DataFrame:
    """Return ``vec_id``, ``n_links``, ``component_id``, ``kept`` and the run's ``audited_recall``.

    Two rows are linked if the search finds that their ``embedding`` cosine similarity meets the
    threshold; pairs below it are never linked. Each component is identified by its smallest id,
    which is the row kept. Identical vectors are searched as one node and all link to each other.
    If a neighbour list is saturated, all links of its component are computed exactly, both
    within the component and to any other vector.

    Vectors that are null, empty or zero, or have a null or non-finite element, get no links.
    Vectors of different lengths are never linked. Rows with a null id are dropped, the rest are
    deduplicated by id, and empty input gives empty output. An audit that finds no links reports
    a recall of 1 only after comparing all pairs.
    """
    vectors = embeddings.select(
        F.col("vec_id").cast("long"), F.col("embedding").alias("vector")
    )
    valid_vector = F.when(F.expr(_IS_VALID_VECTOR), F.col("vector"))
    vectors = deduplicate_by_key(vectors, "vec_id").withColumn("vector", valid_vector)
    nodes = materialize(
        vectors.filter("vector IS NOT NULL")
        .groupBy("vector")
        .agg(F.min("vec_id").alias("id"), F.count("*").alias("copies"))
    )
    graph, recall = build_neighbour_graph(nodes, descent, audit)
    sizes = nodes.selectExpr("vector", "copies AS `count`")
    summary = graph.select("vector", "copies", "root", "linked")
    return salted_join(vectors, summary, ["vector"], "left", sizes).select(
        "vec_id",
        F.expr("coalesce(linked + copies - 1, 0) AS n_links"),
        F.expr("coalesce(root, vec_id) AS component_id"),
        F.expr("coalesce(root, vec_id) = vec_id AS kept"),
        F.lit(recall).alias("audited_recall"),
    )


def build_neighbour_graph(
    nodes: DataFrame, descent: NNDescent, audit: RecallAudit
) -> tuple[DataFrame, float]:
    """Return the graph of distinct vectors (``id``, ``vector``, ``copies``) and its audited recall.

    Each node also gets its component ``root`` and the number of rows ``linked`` to it.
    """
    num_nodes = nodes.count()
    ground_truth = _sample_exact_degrees(nodes, num_nodes, descent, audit)
    tables = range(
        audit.tables
        or max(_MIN_TABLES, descent.tables_for(num_nodes, _SEEDING_MISS_RATE))
    )
    graph, rounds = descent.start(nodes), count()
    for _ in range(audit.attempts):
        graph = _run_nn_descent(
            materialize(descent.seed(graph, num_nodes, tables)), descent, rounds
        )
        summary = materialize(_summarise(graph, descent))
        node_recall = F.col("linked") / F.col("truly_linked")
        strata = [
            F.col("degree") < limit
            for limit in (descent.neighbours, descent.most_neighbours)
        ]
        recall_by_stratum = (
            summary.join(ground_truth, "id").groupBy(strata).agg(F.avg(node_recall))
        )
        recall = min((mean for *_, mean in recall_by_stratum.collect()), default=1.0)
        if recall >= audit.least_recall:
            break
        tables = range(tables.stop, 2 * tables.stop)
    else:
        _LOG.warning("the neighbour graph has a recall of only %.3f", recall)
    return summary, recall


def _run_nn_descent(
    graph: DataFrame, descent: NNDescent, rounds: Iterator[int]
) -> DataFrame:
    """Refine the graph until convergence, measured against unsaturated neighbour lists only."""
    degree = F.size(descent.links())
    totals = F.sum(degree), F.sum(F.when(degree < descent.most_neighbours, degree))
    num_links = graph.agg(F.sum(degree)).first()[0] or 0
    while True:
        graph = materialize(descent.refine(graph, next(rounds)))
        prev_num_links = num_links
        num_links, num_unsaturated_links = graph.agg(*map(F.zeroifnull, totals)).first()
        if num_links - prev_num_links <= _MIN_GAIN * num_unsaturated_links:
            return graph


def _sample_exact_degrees(
    nodes: DataFrame, num_nodes: int, descent: NNDescent, audit: RecallAudit
) -> DataFrame:
    """Compute exact degrees for enough blocks of nodes to estimate recall on low-degree nodes."""
    num_blocks = max(math.ceil(num_nodes / audit.queries), 1)
    min_blocks = num_blocks * max(audit.share, audit.queries / max(num_nodes, 1))
    ground_truth = None
    is_low_degree = F.col("degree") < descent.neighbours
    for block in range(num_blocks):
        queries = nodes.filter(F.pmod(F.xxhash64("id"), num_blocks) == block)
        degrees = _compute_exact_degrees(nodes, queries, descent.threshold)
        ground_truth = materialize(
            degrees if ground_truth is None else ground_truth.union(degrees)
        )
        if (
            block + 1 >= min_blocks
            and ground_truth.filter(is_low_degree).count() >= audit.witnesses
        ):
            break
    return ground_truth


def _compute_exact_degrees(
    nodes: DataFrame, queries: DataFrame, threshold: float
) -> DataFrame:
    """Brute-force the ``degree`` and ``truly_linked`` row count of each query that has links."""
    queries = nodes.sparkSession.sparkContext.broadcast(queries.toArrow())

    def count_links(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        queries_by_length = dict(group_by_vector_length(queries.value))
        for batch in batches:
            for length, rows in group_by_vector_length(batch):
                if length in queries_by_length:
                    weights = np.column_stack(
                        [np.ones(len(rows), np.int64), rows["copies"]]
                    )
                    degrees, link_counts = (
                        Vectors(queries_by_length[length]["vector"])
                        .weigh_links(Vectors(rows["vector"]), weights, threshold)
                        .T.copy()
                    )
                    query_cols = {
                        name: queries_by_length[length][name].to_numpy()
                        for name in ("id", "copies")
                    }
                    result = pa.record_batch(
                        {**query_cols, "degree": degrees, "linked": link_counts}
                    )
                    yield result.filter(degrees > 0)

    counts_with_self_links = nodes.select("vector", "copies").mapInArrow(
        count_links, "id long, copies long, degree long, linked long"
    )
    degrees = counts_with_self_links.groupBy("id").agg(
        F.expr("sum(degree) - 1 AS degree"),
        F.expr("sum(linked) - max(copies) AS truly_linked"),
    )
    return degrees.filter("degree > 0")


def _summarise(graph: DataFrame, descent: NNDescent) -> DataFrame:
    """Add each node's component ``root`` and the number of rows ``linked`` to it."""
    edges = graph.select("id", "copies", F.explode(descent.links()).alias("other"))
    symmetrise_sql = "stack(2, id, other.id, other.copies, other.id, id, copies) AS (id, other, copies)"
    degrees = (
        edges.selectExpr(symmetrise_sql)
        .distinct()
        .groupBy("id")
        .agg(F.sum("copies").alias("listed"))
    )
    roots = connected_components(graph.select("id", F.explode("anchors"))).toDF(
        "id", "root"
    )
    nodes = materialize(
        graph.join(roots, "id", "left")
        .join(degrees, "id", "left")
        .withColumn("root", F.coalesce("root", "id"))
        .withColumn("saturated", F.size(descent.links()) >= descent.most_neighbours)
    )
    if nodes.filter("saturated").isEmpty():
        return nodes.selectExpr(*graph.columns, "root", "coalesce(listed, 0) AS linked")

    members, spheres = _find_dense_components(nodes)
    intra_counts = _count_intra_group_links(members, descent)
    cross_links = materialize(
        _link_across_groups(
            members, _find_candidate_groups(nodes, spheres, descent), descent
        )
    )
    cross_counts = cross_links.groupBy("id").agg(F.sum("crossing").alias("crossing"))
    merged_roots = connected_components(cross_links.select("group", "root")).toDF(
        "root", "merged"
    )
    return (
        salted_join(nodes, merged_roots, ["root"], "left")
        .join(intra_counts, "id", "left")
        .join(cross_counts, "id", "left")
        .selectExpr(
            *graph.columns,
            "coalesce(merged, root) AS root",
            "coalesce(counted, listed, 0) + coalesce(crossing, 0) AS linked",
        )
    )


def _find_dense_components(nodes: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Return the members and bounding spheres of components with a saturated neighbour list.

    A sphere's ``centre`` is the centroid of its ``group``, and its ``radius`` is the largest
    ``angle`` between the centre and a member.
    """
    dense_groups = (
        nodes.groupBy(F.col("root").alias("group"))
        .agg(F.count("*").alias("count"), F.max("saturated").alias("dense"))
        .filter("dense")
    )
    members = nodes.selectExpr("root AS `group`", "id", "vector", "copies")
    members = materialize(
        salted_join(members, dense_groups, ["group"], "left_semi", dense_groups)
    )
    centres = materialize(
        members.select("group", F.posexplode("vector"))
        .groupBy("group", "pos")
        .agg(F.avg("col").alias("mean"), F.count("*").alias("count"))
        .groupBy("group")
        .agg(
            F.expr("array_sort(collect_list((pos, mean))).mean AS vector"),
            F.max("count").alias("count"),
        )
        # The bounds hold for any centre, so fall back to all ones if the mean has no direction.
        .withColumn(
            "centre",
            F.expr(f"IF({_IS_VALID_VECTOR}, vector, array_repeat(1D, size(vector)))"),
        )
        .drop("vector")
    )

    def compute_angles(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for _, rows in group_by_vector_length(batch):
                vectors = Vectors(rows["vector"])
                centre = Vectors(rows["centre"])
                cosines = (vectors.values * centre.values).sum(axis=1) / (
                    vectors.norms * centre.norms
                )
                angles = pa.array(np.arccos(cosines.clip(-1, 1)))
                yield rows.drop_columns(["centre", "count"]).append_column(
                    "angle", angles
                )

    members = materialize(
        salted_join(members, centres, ["group"], sizes=centres).mapInArrow(
            compute_angles, f"{members.schema.toDDL()}, angle double"
        )
    )
    radii = members.groupBy("group").agg(F.max("angle").alias("radius"))
    return members, materialize(centres.join(radii, "group"))


def _count_intra_group_links(members: DataFrame, descent: NNDescent) -> DataFrame:
    """Count the rows linked to each member within its own group, without emitting pairs.

    By the triangle inequality, members within half the threshold angle of their centre are
    all linked to each other. Only the remaining pairs are compared, in tiles.
    """
    threshold = descent.threshold
    is_core = F.col("angle") <= math.acos(threshold) / 2 - _ANGLE_TOLERANCE
    members = members.withColumns({"settled": is_core, "weight": F.lit(1)})

    def count_links(tile_pair: pa.Table) -> pa.Table:
        in_low = tile_pair["tile"].to_numpy() == tile_pair["low"].to_numpy()
        in_high = tile_pair["tile"].to_numpy() == tile_pair["high"].to_numpy()
        link_counts = np.zeros(len(tile_pair), np.int64)
        if in_low.any() and in_high.any():
            low, high = (
                Vectors(tile_pair["vector"].filter(mask)) for mask in (in_low, in_high)
            )
            copies = tile_pair["copies"].to_numpy()
            link_counts[in_low] = low.weigh_links(high, copies[in_high], threshold)
            link_counts[in_high] = high.weigh_links(low, copies[in_low], threshold)
        return pa.table({"id": tile_pair["id"], "counted": link_counts})

    pairwise_counts = (
        explode_tile_pairs(assign_tiles(members, "id", 2 * descent.meeting_size))
        .groupBy("group", "low", "high")
        .applyInArrow(count_links, "id long, counted long")
    )
    core_sizes = members.groupBy("group").agg(
        F.count("*").alias("count"), F.expr("sum(IF(settled, copies, 0)) AS core")
    )
    # Both the pairwise and the core counts include self-links, so subtract them here.
    implied_counts = salted_join(
        members.drop("vector"), core_sizes, ["group"], sizes=core_sizes
    ).selectExpr("id", "IF(settled, core, 0) - copies AS counted")
    return (
        pairwise_counts.union(implied_counts)
        .groupBy("id")
        .agg(F.sum("counted").alias("counted"))
    )


def _find_candidate_groups(
    nodes: DataFrame, spheres: DataFrame, descent: NNDescent
) -> DataFrame:
    """Pair each node with every other ``group`` whose bounding sphere cannot rule out a link.

    Nodes in a dense group are only paired with lower group ids, so no pair is compared twice.
    """
    max_angle = F.col("radius") + math.acos(descent.threshold) + _ANGLE_TOLERANCE
    min_cosine = (
        F.when(max_angle < math.pi, F.cos(max_angle))
        .otherwise(-2.0)
        .alias("least_cosine")
    )
    spheres = spheres.select("group", F.col("centre").alias("vector"), min_cosine)
    num_blocks = math.ceil(spheres.count() / _CENTRES_PER_BLOCK)
    candidates = None
    for block in range(num_blocks):
        matches = _match_nodes_to_spheres(
            nodes, spheres.filter(F.pmod(F.xxhash64("group"), num_blocks) == block)
        )
        candidates = materialize(
            matches if candidates is None else candidates.union(matches)
        )
    dense_groups = spheres.selectExpr("`group` AS root", "true AS dense")
    candidates = salted_join(candidates, dense_groups, ["root"], "left").filter(
        "dense IS NULL OR `group` < root"
    )
    return materialize(
        candidates.select("group", "id").join(
            nodes.select("id", "root", "vector", "copies"), "id"
        )
    )


def _match_nodes_to_spheres(nodes: DataFrame, spheres: DataFrame) -> DataFrame:
    """Pair each node with other groups where its similarity to the centre meets ``least_cosine``."""
    spheres = nodes.sparkSession.sparkContext.broadcast(spheres.toArrow())

    def find_matches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        spheres_by_length = dict(group_by_vector_length(spheres.value))
        for batch in batches:
            for length, rows in group_by_vector_length(batch):
                if length in spheres_by_length:
                    centres = Vectors(spheres_by_length[length]["vector"])
                    groups = spheres_by_length[length]["group"]
                    min_cosines = spheres_by_length[length]["least_cosine"].to_numpy()
                    for node_indices, centre_indices in Vectors(
                        rows["vector"]
                    ).reaching(centres, min_cosines):
                        group_ids = pa.array(groups.to_numpy()[centre_indices])
                        yield rows.select(["id", "root"]).take(
                            node_indices
                        ).append_column("group", group_ids)

    matches = nodes.select("id", "root", "vector").mapInArrow(
        find_matches, "id long, root long, `group` long"
    )
    return matches.filter("root != `group`")


def _link_across_groups(
    members: DataFrame, candidates: DataFrame, descent: NNDescent
) -> DataFrame:
    """Compare each group's members with its external candidates, one pair of tiles at a time.

    Returns one row per linked node per tile pair, with the ``group``, the node's own ``root``,
    and ``crossing``, the number of rows it links to in the other tile.
    """
    threshold = descent.threshold
    tile_size = 2 * descent.meeting_size
    rows = members.selectExpr("`group`", "id", "`group` AS root", "vector", "copies")
    rows = rows.unionByName(candidates).withColumn("home", F.expr("root = `group`"))
    sizes = materialize(
        rows.groupBy("group")
        .agg(
            F.count("*").alias("count"),
            F.expr(f"ceil(count_if(home) / {tile_size}) AS home_tiles"),
            F.expr(f"ceil(count_if(NOT home) / {tile_size}) AS away_tiles"),
        )
        .filter("away_tiles > 0")
    )

    def count_links(tile_pair: pa.Table) -> pa.Table:
        is_member = tile_pair["home"].to_numpy()
        copies = tile_pair["copies"].to_numpy()
        link_counts = np.zeros(len(tile_pair), np.int64)
        if is_member.any() and not is_member.all():
            member_vectors, candidate_vectors = (
                Vectors(tile_pair["vector"].filter(mask))
                for mask in (is_member, ~is_member)
            )
            link_counts[is_member] = member_vectors.weigh_links(
                candidate_vectors, copies[~is_member], threshold
            )
            if link_counts.any():
                link_counts[~is_member] = candidate_vectors.weigh_links(
                    member_vectors, copies[is_member], threshold
                )
        result = tile_pair.select(["group", "root", "id"]).append_column(
            "crossing", [link_counts]
        )
        return result.filter(link_counts > 0)

    format_tile_sql = (
        "explode(IF({0}, array(pmod(xxhash64(id), {1})), sequence(0L, {1} - 1)))".format
    )
    return (
        salted_join(rows, sizes, ["group"], sizes=sizes)
        .withColumn("home_tile", F.expr(format_tile_sql("home", "home_tiles")))
        .withColumn("away_tile", F.expr(format_tile_sql("NOT home", "away_tiles")))
        .groupBy("group", "home_tile", "away_tile")
        .applyInArrow(count_links, "`group` long, root long, id long, crossing long")
    )
