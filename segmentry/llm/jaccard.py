"""Exact Jaccard similarity self-join on word shingles, using signature trees.

A single tree over the whole corpus cannot prune near its root, where every bit is set.
Spark therefore first groups the sets that share a rare shingle, which loses no matching
pairs, and each task then self-joins the signature tree of a group.

Words are split on ASCII whitespace, and A to Z are lowercased. Texts are not truncated.
A text with fewer words than the shingle width has a single shingle; a null text or one
with no words has no shingles and matches nothing. The similarity threshold is inclusive.
Rows with a null id are dropped, rows with the same id are deduplicated (see
``deduplicate_by_key``), and empty input produces empty output.
"""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from segmentry.llm import parcels
from segmentry.llm.arrays import splitmix64
from segmentry.llm.rows import (
    compact_partitions,
    deduplicate_by_key,
    select_texts,
    exclude_ids,
)
from segmentry.llm.shingles import build_shared_shingle_sets
from segmentry.llm.signature_tree import SignatureTree
from segmentry.llm.tiles import assign_tiles, explode_tile_pairs
from segmentry.operators.components import connected_components
from segmentry.operators.skew import salted_join
from segmentry.session import materialize

# A set uses one slot in a tile, plus one extra slot per this many shingles.
_SHINGLES_PER_SLOT = 1000

# In a multi-tile group, one in this many sets is also replicated to a second tile.
_PROBE_INTERVAL = 4


@dataclass(frozen=True)
class JaccardJoin:
    """Matches documents whose shingle sets satisfy ``100 * intersection >= percent * union``.

    Attributes:
        width: number of words per shingle.
        tile_places: approximate number of sets per tree. Like ``entries_per_task``,
            it limits task memory and does not affect the result.
    """

    width: int = 5
    percent: int = 75
    tile_places: int = 1000
    entries_per_task: int = parcels.ENTRIES_PER_TASK

    def __post_init__(self):
        if self.width < 1 or not 0 < self.percent <= 100:
            raise ValueError("width must be positive, and percent from 1 to 100")

    def components(self, documents: DataFrame) -> DataFrame:
        """Return ``doc_id``, ``n_shingles`` and ``component_id`` for each document.

        ``component_id`` is the smallest id in the connected component. Sets already known to
        be connected are not compared, so the cost of a large cluster of near duplicates is
        linear in its size, with one more pass per tile of sets not yet connected to it.
        """
        return self._components(deduplicate_by_key(select_texts(documents)))

    def drop_near_copies(self, documents: DataFrame) -> DataFrame:
        """Keep the document with the smallest id in each component, preserving all columns."""
        documents = deduplicate_by_key(documents)
        duplicates = self._components(select_texts(documents)).filter(
            "doc_id != component_id"
        )
        return exclude_ids(documents, duplicates)

    def pairs(self, documents: DataFrame) -> tuple[DataFrame, DataFrame]:
        """Return all matching pairs of distinct sets, and the document-to-set mapping.

        A set is identified by ``class_id``, the smallest id of the documents with that set.
        Pairs have ``first_id``, ``second_id`` (always the larger) and ``jaccard``; the mapping
        has ``doc_id``, ``n_shingles`` and ``class_id``.
        """
        doc_sets, distinct_sets, tiled = self._tiles(
            deduplicate_by_key(select_texts(documents))
        )
        percent = self.percent

        def find_similar_pairs(tile: pa.Table) -> pa.Table:
            tile, tree = _build_signature_tree(tile)
            ids = tile["class_id"].to_numpy()
            sizes = tile["n_shingles"].to_numpy()
            a, b, overlap = (
                np.array(list(tree.links(percent, ids)), np.int64).reshape(-1, 3).T
            )
            jaccard = overlap / (sizes[a] + sizes[b] - overlap)
            first = np.minimum(ids[a], ids[b])
            second = np.maximum(ids[a], ids[b])
            return pa.table(
                {"first_id": first, "second_id": second, "jaccard": jaccard}
            )

        similar_pairs = (
            _with_tokens(explode_tile_pairs(tiled), distinct_sets)
            .groupBy("group", "low", "high")
            .applyInArrow(
                find_similar_pairs, "first_id long, second_id long, jaccard double"
            )
        )
        return similar_pairs.distinct(), _label_documents(
            doc_sets, distinct_sets, "class_id"
        )

    def _components(self, texts: DataFrame) -> DataFrame:
        doc_sets, distinct_sets, tiled = self._tiles(texts)
        probes = tiled.filter(
            f"tiles > 1 AND pmod(hash(class_id), {_PROBE_INTERVAL}) = 0"
        )
        probes = probes.withColumn(
            "tile", F.expr("pmod(xxhash64(class_id, tile), tiles)")
        )
        singletons = tiled.union(probes).withColumn("root", F.col("class_id"))
        roots = connected_components(self._merges(singletons, distinct_sets, "tile"))

        multi_tile = tiled.filter("tiles > 1").select("group", "class_id", "weight")
        if not multi_tile.isEmpty():
            tile_pairs = explode_tile_pairs(
                self._settle_largest(_with_roots(multi_tile, roots))
            )
            roots = connected_components(
                roots.union(self._merges(tile_pairs, distinct_sets, "low", "high"))
            )
        set_components = _with_roots(distinct_sets, roots).withColumnRenamed(
            "root", "component_id"
        )
        return _label_documents(doc_sets, set_components, "component_id")

    def _tiles(self, texts: DataFrame) -> tuple[DataFrame, DataFrame, DataFrame]:
        """Return per-document sets, distinct candidate sets, and group and tile assignments."""
        doc_sets = build_shared_shingle_sets(
            texts, self.width, self.percent, self.entries_per_task
        )
        doc_sets = materialize(compact_partitions(doc_sets))
        distinct_sets = materialize(
            doc_sets.filter("set_key IS NOT NULL")
            .groupBy("set_key")
            .agg(
                F.min("doc_id").alias("class_id"),
                F.count("*").alias("count"),
                *(
                    F.first(name).alias(name)
                    for name in ("n_shingles", "tokens", "rarest")
                ),
            )
        )
        # Index each set in the size bands from that of its smallest possible match up to its own.
        # This length filter avoids comparing a long document with every short text it contains.
        band = "floor(log2({}) / 2)".format
        bands = f"sequence({band(f'n_shingles * {self.percent} / 100')}, {band('n_shingles')})"
        postings = distinct_sets.withColumn(
            "band", F.explode(F.expr(bands))
        ).selectExpr(
            "class_id",
            "band",
            f"1 + n_shingles DIV {_SHINGLES_PER_SLOT} AS weight",
            "explode(rarest) AS token",
        )
        # Near duplicates share many rare tokens. Group tokens by their minimum class_id so
        # that duplicates are compared a few times rather than once per token.
        token_groups = (
            postings.groupBy("token", "band")
            .agg(F.min("class_id").alias("group"), F.count("*").alias("count"))
            .filter("`count` > 1")
        )
        members = (
            salted_join(postings, token_groups, ["token", "band"], sizes=token_groups)
            .select("group", "class_id", "weight", F.lit(False).alias("settled"))
            .distinct()
        )
        tiled = assign_tiles(materialize(members), "class_id", self.tile_places)
        return doc_sets, distinct_sets, materialize(tiled)

    def _settle_largest(self, members: DataFrame) -> DataFrame:
        """Flag the members of each group's largest component as ``settled`` and reassign tiles."""
        largest = (
            members.groupBy("group", "root")
            .count()
            .groupBy("group")
            .agg(
                F.expr("max_by(root, (`count`, root)) AS largest"),
                F.expr("sum(`count`) AS `count`"),
            )
        )
        flagged = salted_join(members, largest, ["group"], sizes=largest).select(
            *members.columns, F.expr("root = largest AS settled")
        )
        return assign_tiles(materialize(flagged), "class_id", self.tile_places)

    def _merges(
        self, members: DataFrame, distinct_sets: DataFrame, *tile_keys: str
    ) -> DataFrame:
        """Return edges between the ``root`` values connected by matches within each tile."""
        percent = self.percent

        def merge_components(tile: pa.Table) -> pa.Table:
            tile, tree = _build_signature_tree(tile)
            initial_roots = tile["root"].to_numpy()
            roots = initial_roots.copy()
            for a, b, _ in tree.links(percent, roots):
                roots[roots == max(roots[a], roots[b])] = min(roots[a], roots[b])
            nodes, first_indices = np.unique(initial_roots, return_index=True)
            return pa.table({"node": nodes, "root": roots[first_indices]})

        tiles = _with_tokens(
            members.select("group", *tile_keys, "class_id", "root"), distinct_sets
        )
        return tiles.groupBy("group", *tile_keys).applyInArrow(
            merge_components, "node long, root long"
        )


def _build_signature_tree(tile: pa.Table) -> tuple[pa.Table, SignatureTree]:
    """Sort the tile by MinHash to cluster similar sets, and return it with its signature tree."""
    tokens = [
        parcels.deserialize_columns(blob, 1)[0] for blob in tile["tokens"].to_pylist()
    ]
    order = np.argsort([splitmix64(set_tokens).min() for set_tokens in tokens])
    tile = tile.take(order)
    return tile, SignatureTree(
        [tokens[row] for row in order], tile["n_shingles"].to_numpy()
    )


def _with_tokens(members: DataFrame, distinct_sets: DataFrame) -> DataFrame:
    return members.join(
        distinct_sets.select("class_id", "n_shingles", "tokens"), "class_id"
    )


def _with_roots(df: DataFrame, roots: DataFrame) -> DataFrame:
    joined = df.join(roots.withColumnRenamed("node", "class_id"), "class_id", "left")
    return joined.withColumn("root", F.coalesce("root", "class_id"))


def _label_documents(
    doc_sets: DataFrame, distinct_sets: DataFrame, label_col: str
) -> DataFrame:
    """Join each document to its set's ``label_col``, using ``doc_id`` if it cannot match."""
    documents = doc_sets.select("doc_id", "n_shingles", "set_key")
    labelled = salted_join(
        documents,
        distinct_sets.select("set_key", label_col),
        ["set_key"],
        "left",
        sizes=distinct_sets,
    )
    return labelled.select(
        "doc_id", "n_shingles", F.coalesce(label_col, "doc_id").alias(label_col)
    )
