"""Approximate nearest-neighbour graph construction with NN-descent (Dong, Charikar and Li, WWW 2011).

A neighbour's neighbour is likely a neighbour. Each iteration assigns every node to its
neighbours' buckets, compares all pairs within a bucket (the local join), and keeps each node's
best candidates so far. The initial buckets come from random-hyperplane LSH.

Each node is a row with ``id``, ``vector``, ``copies``, ``neighbours`` (most similar first) and
``anchors``: a representative of its connected component in each bucket. Anchors preserve all
discovered connectivity, even when an edge does not fit in the neighbour list.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from segmentry.llm.arrays import lists, find_run_offsets
from segmentry.llm.vectors import Vectors, group_by_vector_length, label_components
from segmentry.operators.skew import MAX_HOT_KEYS

_NEIGHBOURS_TYPE = "array<struct<cosine double, id long, copies long>>"
_ROWS_PER_BATCH = 512


@dataclass(frozen=True)
class NNDescent:
    """Configuration and steps of the NN-descent search.

    Attributes:
        threshold: minimum cosine similarity for an edge between two vectors.
        neighbours: initial capacity of a neighbour list. It doubles whenever edges fill it.
        most_neighbours: maximum capacity of a neighbour list, at which the node is saturated.
        meeting_size: approximate number of nodes per local join. Larger buckets are
            salted into sub-buckets, with a different seed in every iteration.
    """

    threshold: float = 0.9
    neighbours: int = 8
    most_neighbours: int = 64
    meeting_size: int = 512

    def start(self, nodes: DataFrame) -> DataFrame:
        """Initialise each node with empty neighbour and anchor lists."""
        column_types = {"neighbours": _NEIGHBOURS_TYPE, "anchors": "array<long>"}
        return nodes.withColumns(
            {name: F.array().cast(dtype) for name, dtype in column_types.items()}
        )

    def links(self) -> Column:
        return F.filter(
            "neighbours", lambda neighbour: neighbour["cosine"] >= self.threshold
        )

    def tables_for(self, num_nodes: int, miss_prob: float) -> int:
        """Return the LSH table count that misses a pair at the threshold with at most ``miss_prob``."""
        collision_prob = (1 - math.acos(self.threshold) / math.pi) ** self._planes(
            num_nodes
        )
        return (
            math.ceil(math.log(miss_prob) / math.log1p(-collision_prob))
            if 0 < collision_prob < 1
            else 1
        )

    def seed(self, graph: DataFrame, num_nodes: int, tables: range) -> DataFrame:
        """Seed the neighbour lists from LSH buckets, using one set of hyperplanes per table."""
        num_planes = self._planes(num_nodes)

        def assign_lsh_buckets(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                for dim, rows in group_by_vector_length(batch):
                    values = Vectors(rows["vector"]).values
                    for table in tables:
                        rng = np.random.default_rng([table, dim])
                        sign_bits = values @ rng.normal(size=(dim, num_planes)) > 0
                        bucket_ids = sign_bits @ (
                            1 << np.arange(num_planes)
                        ) ^ rng.integers(1 << 62)
                        yield rows.append_column("place", pa.array(bucket_ids))

        nodes = self._travellers(graph)
        assignments = nodes.mapInArrow(
            assign_lsh_buckets, f"{nodes.schema.toDDL()}, place long"
        )
        return self._meet(graph, assignments, -tables.stop)

    def refine(self, graph: DataFrame, iteration: int) -> DataFrame:
        """Run one neighbours-of-neighbours iteration. Each node is also in its own bucket."""
        bucket_ids = F.explode(F.array_append("neighbours.id", F.col("id"))).alias(
            "place"
        )
        return self._meet(graph, self._travellers(graph, bucket_ids), iteration)

    def _planes(self, num_nodes: int) -> int:
        return math.ceil(math.log2(max(2 * num_nodes / self.meeting_size, 1)))

    def _room(self) -> Column:
        """Return the list capacity, doubled until it exceeds the edge count or hits the maximum."""
        doublings = F.length(F.bin(F.floor(F.size(self.links()) / self.neighbours)))
        grown_capacity = F.least(
            self.neighbours * F.pow(2, doublings), F.lit(self.most_neighbours)
        )
        is_full = F.size(self.links()) >= self.neighbours
        return F.when(is_full, grown_capacity).otherwise(self.neighbours).cast("int")

    def _travellers(self, graph: DataFrame, *extra_cols: Column) -> DataFrame:
        """Select the local join's input columns. ``bar`` is the minimum cosine for a candidate."""
        last_cosine = F.try_element_at("neighbours", self._room())["cosine"]
        min_cosine = F.coalesce(last_cosine, F.lit(-2)).alias("bar")
        return graph.select("id", "vector", "copies", min_cosine, *extra_cols)

    def _meet(self, graph: DataFrame, assignments: DataFrame, salt: int) -> DataFrame:
        hot_buckets = (
            assignments.groupBy("place")
            .agg(F.ceil(F.count("*") / self.meeting_size).alias("rooms"))
            .filter("rooms > 1")
            .orderBy(F.desc("rooms"), "place")
            .limit(MAX_HOT_KEYS)
        )
        candidates = (
            assignments.join(F.broadcast(hot_buckets), "place", "left")
            .withColumn("lot", F.xxhash64("id", "place", F.lit(salt)))
            .withColumn("room", F.expr("pmod(lot, coalesce(rooms, 1))"))
            .repartition("place", "room")
            .sortWithinPartitions("place", "room", "lot")
            .mapInArrow(
                self._local_joins, f"id long, offered {_NEIGHBOURS_TYPE}, anchor long"
            )
            .groupBy("id")
            .agg(
                F.flatten(F.collect_list("offered")).alias("offered"),
                F.collect_set("anchor").alias("anchored"),
            )
        )
        merged = F.expr(
            "sort_array(array_union(neighbours, coalesce(offered, array())), false)"
        )
        return (
            graph.join(candidates, "id", "left")
            .withColumn("neighbours", merged)
            .withColumn("neighbours", F.slice("neighbours", 1, self._room()))
            .withColumn(
                "anchors", F.expr("array_union(anchors, coalesce(anchored, array()))")
            )
            .select(graph.columns)
        )

    def _local_joins(
        self, batches: Iterator[pa.RecordBatch]
    ) -> Iterator[pa.RecordBatch]:
        """Run local joins on sorted rows a few buckets at a time, splitting only oversized ones."""
        pending = None
        for batch in batches:
            for start in range(0, len(batch), _ROWS_PER_BATCH):
                rows = batch.slice(start, _ROWS_PER_BATCH)
                rows = pa.concat_batches([pending, rows]) if pending else rows
                last_start = _find_bucket_offsets(rows)[-2]
                num_ready = (
                    last_start
                    if len(rows) - last_start <= 2 * self.meeting_size
                    else len(rows)
                )
                yield from (
                    self._offers(group)
                    for _, group in group_by_vector_length(rows.slice(0, num_ready))
                )
                pending = rows.slice(num_ready)
        if pending:
            yield from (
                self._offers(group) for _, group in group_by_vector_length(pending)
            )

    def _offers(self, rows: pa.RecordBatch) -> pa.RecordBatch:
        """Return each row's best candidate neighbours within its bucket, and its anchor if any."""
        vectors = Vectors(rows["vector"])
        min_cosines = rows["bar"].to_numpy()
        anchors, pairs = np.full(len(rows), -1), []
        for start, end in pairwise(_find_bucket_offsets(rows).tolist()):
            bucket = slice(start, end)
            cosines = vectors.cosines(bucket, vectors, bucket)
            np.fill_diagonal(cosines, -np.inf)
            adjacency = cosines >= self.threshold
            is_candidate = cosines >= min_cosines[bucket, None]
            if end - start > self.neighbours:
                k = np.clip(
                    adjacency.sum(axis=1), self.neighbours, self.most_neighbours
                )
                cutoff = np.take_along_axis(np.sort(cosines), -k[:, None], axis=1)
                is_candidate &= cosines >= cutoff
                is_candidate &= (cosines > cutoff) | (
                    np.cumsum(cosines == cutoff, 1) <= k[:, None]
                )
            if adjacency.any():
                anchors[bucket] = start + label_components(adjacency)
            pairs.append(start + np.argwhere(is_candidate))

        src, dst = np.concatenate(pairs).T
        fields = [
            vectors.paired(src, dst),
            rows["id"].take(dst),
            rows["copies"].take(dst),
        ]
        neighbours = pa.StructArray.from_arrays(fields, ["cosine", "id", "copies"])
        offsets = np.searchsorted(src, np.arange(len(rows) + 1))
        omit_anchor = (anchors < 0) | (anchors == np.arange(len(rows)))
        anchor_ids = rows["id"].take(pa.array(anchors, mask=omit_anchor))
        candidates = {
            "id": rows["id"],
            "offered": lists(neighbours, offsets),
            "anchor": anchor_ids,
        }
        return pa.record_batch(candidates).filter((np.diff(offsets) > 0) | ~omit_anchor)


def _find_bucket_offsets(rows: pa.RecordBatch) -> np.ndarray:
    return find_run_offsets(rows["place"].to_numpy(), rows["room"].to_numpy())
