"""Document scoring by cross-entropy difference (Moore and Lewis, 2010).

Two Dirichlet-smoothed bigram models share a vocabulary: one is fitted on a target corpus, the
other on a background corpus. Background counts are scaled to match the target's size, so both
models are smoothed equally. A document with lower cross-entropy under the target model than
under the background model resembles the target.

Every word and bigram in both corpora is counted, and the counts stay distributed. Texts are
split into two folds by hash and scored with the other fold's counts, so a document's own
counts never leak into its score.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from itertools import groupby, starmap
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from segmentry.llm import parcels
from segmentry.llm.arrays import (
    lookup_sorted,
    find_indices,
    find_run_offsets,
    offsets_to_run_ids,
    sum_runs,
    splitmix64,
    sum_by_key,
)
from segmentry.llm.rows import (
    compact_partitions,
    deduplicate_by_key,
    share,
    select_texts,
)
from segmentry.llm.words import ALPHANUMERIC, hash_words, rebatch_by_bytes, split_words
from segmentry.session import materialize, setting

# The most frequent words are "listed": they get ids of this many bits and are broadcast with their
# counts. Unlisted words are keyed by hash and counted in buckets. This does not affect results.
NUMBER_BITS = 18
_BOUNDARY, _UNLISTED, _FIRST_WORD = 0, 1, 2

# A bigram key packs the context followed by the word id. The context is the previous word's id
# if both words are listed, and a hash of the pair otherwise. Unigram keys are negative.
_HASHED_CONTEXT = 1 << 42

# Bigrams above this fraction of all occurrences are broadcast, which bounds the broadcast size.
_COMMON_SHARE = 2.0**-18

# One count table ("book") per fold and corpus: 2 * fold + 1 for the target, + 0 for the background.
_NUM_COUNT_TABLES = 4

# Losses are summed as integer multiples of this many bits, so sums are independent of order.
_LOSS_UNIT = 2.0**-14


class Tokens(NamedTuple):
    """Per-token row index, bigram key and unigram key (0 unless the word is unlisted)."""

    rows: np.ndarray
    bigrams: np.ndarray
    unlisted: np.ndarray

    @property
    def homes(self) -> np.ndarray:
        """Partition key per bigram. Co-locates an unlisted word's bigrams and unigram count."""
        return np.where(self.unlisted < 0, self.unlisted, self.bigrams)


@dataclass(frozen=True)
class Vocabulary:
    """Sorted hashes of the listed words, their ids, and the count of each id in each count table.

    ``size`` includes the distinct words of both corpora, the boundary token and an unknown token.
    """

    hashes: np.ndarray
    numbers: np.ndarray
    counts: np.ndarray
    size: int
    smoothing: float

    def tokens(self, texts: pa.Array) -> Tokens:
        """Tokenise each text into words plus a boundary token, also the first word's context."""
        words = split_words(texts, ALPHANUMERIC)
        hashes = hash_words(words.vocabulary).view(np.int64)
        word_ids = np.append(
            lookup_sorted(hashes, self.hashes, self.numbers, _UNLISTED), _BOUNDARY
        )
        hashes = np.append(hashes, 0)
        codes = np.insert(words.codes, words.bounds[1:], -1)
        prev_codes = np.roll(codes, 1)

        contexts = word_ids[prev_codes]
        is_unlisted = word_ids == _UNLISTED
        is_hashed = is_unlisted[codes] | is_unlisted[prev_codes]
        pair_hashes = (
            splitmix64(hashes[prev_codes[is_hashed]]).view(np.int64)
            ^ hashes[codes[is_hashed]]
        )
        contexts[is_hashed] = _HASHED_CONTEXT | pair_hashes % _HASHED_CONTEXT
        return Tokens(
            rows=offsets_to_run_ids(words.bounds + np.arange(len(words.bounds))),
            bigrams=contexts << NUMBER_BITS | word_ids[codes],
            unlisted=np.where(is_unlisted, hashes | -(1 << 56), 0)[codes],
        )

    def losses(
        self,
        queries: np.ndarray,
        unlisted: np.ndarray,
        keys: np.ndarray,
        counts: np.ndarray,
    ) -> np.ndarray:
        """Return each token's loss under the background model (row 0) and target model (row 1).

        Each query is ``2 * bigram + fold``. ``keys`` are sorted, each ``4 * key + table_id``.

        A token's probability is normalised by the previous word's count, which may be in another
        bucket. Since every token in a text is the context of exactly one token, normalising by
        the token's own count instead gives the same total loss for the text.
        """
        unique_queries, first_indices, inverse = np.unique(
            queries, return_index=True, return_inverse=True
        )
        lookup_keys = 2 * unique_queries + np.array([[0], [1]])
        unlisted = unlisted[first_indices]
        table_ids = lookup_keys % _NUM_COUNT_TABLES
        word_counts = self.counts[table_ids, unique_queries // 2 % (1 << NUMBER_BITS)]
        rare = np.flatnonzero(unlisted)
        word_counts[:, rare] = lookup_sorted(
            _NUM_COUNT_TABLES * unlisted[rare] + table_ids[:, rare], keys, counts, 0
        )

        totals = self.counts.sum(axis=1)
        scale = totals[table_ids[1]] / np.maximum(totals[table_ids], 1)
        unigram_probs = (word_counts * scale + 0.5) / (
            totals[table_ids] * scale + 0.5 * self.size
        )
        probs = (
            lookup_sorted(lookup_keys, keys, counts, 0) * scale
            + self.smoothing * unigram_probs
        )
        probs /= word_counts * scale + self.smoothing
        return np.rint(-np.log2(probs) / _LOSS_UNIT).astype(np.int32)[:, inverse]


@dataclass(frozen=True)
class MatchedModels:
    """Target and background models. ``shards`` holds their bigram counts, serialised per bucket."""

    vocabulary: Broadcast
    common: Broadcast
    shards: DataFrame
    buckets: int
    entries_per_task: int

    def score(self, documents: DataFrame) -> DataFrame:
        """Return ``doc_id``, ``n_tokens``, ``target_entropy``, ``background_entropy``, ``score``.

        Entropies are in bits per token. The score is the target entropy minus the background
        entropy, so lower means more similar to the target. Tokens are the lower-cased
        alphanumeric runs in the whole text plus an end-of-text token, which is the only token
        of a null or empty text. Identical texts get the same score. Rows with a null id are
        dropped, the rest are deduplicated by id, and empty input gives empty output.
        """
        vocabulary, common = self.vocabulary, self.common
        num_buckets = self.buckets
        entries_per_task = self.entries_per_task

        def build_queries(batch: pa.RecordBatch) -> tuple[np.ndarray, ...]:
            rows, bigrams, unlisted = tokens = vocabulary.value.tokens(batch["text"])
            ids = batch["doc_id"].to_numpy()[rows]
            # Common bigrams are broadcast to every task, so they can be partitioned by document id.
            is_common = find_indices(bigrams, common.value[0] // _NUM_COUNT_TABLES) >= 0
            other_folds = 1 - batch["fold"].to_numpy()[rows]
            bucket_ids = parcels.assign_buckets(
                np.where(is_common, ids, tokens.homes), num_buckets
            )
            return bucket_ids, ids, 2 * bigrams + other_folds, unlisted

        def emit_queries(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            query_batches = map(build_queries, rebatch_by_bytes(batches))
            return starmap(
                parcels.send, parcels.coalesce_batches(query_batches, entries_per_task)
            )

        def compute_partial_losses(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            keys, counts = common.value
            rows = (row for batch in batches for row in batch.to_pylist())
            for is_query, group in groupby(rows, lambda row: row["asks"]):
                decoded = (
                    parcels.deserialize_columns(row["parcel"], 3 if is_query else 2)
                    for row in group
                )
                if not is_query:
                    keys, counts = np.hstack([common.value, *decoded])
                    keys, first_indices = np.unique(keys, return_index=True)
                    counts = counts[first_indices]
                    continue
                for ids, queries, unlisted in parcels.coalesce_batches(
                    decoded, entries_per_task // 3
                ):
                    offsets = find_run_offsets(ids)
                    losses = vocabulary.value.losses(queries, unlisted, keys, counts)
                    sums = [sum_runs(row, offsets) for row in losses]
                    ids = ids[offsets[:-1]]
                    yield parcels.send(
                        parcels.assign_buckets(ids, num_buckets),
                        ids,
                        np.diff(offsets),
                        *sums,
                    )

        queries_df = _with_folds(
            deduplicate_by_key(select_texts(documents))
        ).mapInArrow(emit_queries, parcels.SCHEMA)
        per_token_sql = f"* {_LOSS_UNIT}D / n_tokens"
        return (
            queries_df.withColumn("asks", F.lit(True))
            .union(self.shards.withColumn("asks", F.lit(False)))
            .repartitionById(num_buckets, "bucket")
            .sortWithinPartitions("asks")
            .mapInArrow(compute_partial_losses, parcels.SCHEMA)
            .repartitionById(num_buckets, "bucket")
            .mapInArrow(
                _sum_by_document,
                "doc_id long, n_tokens long, background long, target long",
            )
            .selectExpr(
                "doc_id",
                "n_tokens",
                f"target {per_token_sql} AS target_entropy",
                f"background {per_token_sql} AS background_entropy",
                f"(target - background) {per_token_sql} AS score",
            )
        )


def fit_models(
    target: DataFrame,
    background: DataFrame,
    smoothing: float = 1000.0,
    entries_per_task: int = parcels.ENTRIES_PER_TASK,
) -> MatchedModels:
    """Fit the bigram models on every row of both corpora. With an empty target, every score is 0.

    Args:
        smoothing: strength of the Dirichlet prior, i.e. the context count at which the
            observed bigrams carry the same weight as the unigram distribution.
    """
    spark = background.sparkSession
    corpora = [
        _with_folds(select_texts(corpus)).selectExpr(
            "text", f"2 * fold + {corpus_id} AS book"
        )
        for corpus_id, corpus in enumerate([background, target])
    ]
    texts = corpora[0].union(corpora[1])
    local_vocabulary = _count_words(texts, smoothing)
    vocabulary = share(spark, local_vocabulary)
    total_tokens = int(local_vocabulary.counts.sum())
    num_buckets = parcels.choose_num_buckets(spark, total_tokens, entries_per_task)

    def extract_keys(batch: pa.RecordBatch) -> tuple[np.ndarray, np.ndarray]:
        tokens = vocabulary.value.tokens(batch["text"])
        table_ids = batch["book"].to_numpy()[tokens.rows]
        rare = np.flatnonzero(tokens.unlisted)
        keys = _NUM_COUNT_TABLES * np.append(tokens.bigrams, tokens.unlisted[rare])
        partition_keys = np.append(tokens.homes, tokens.unlisted[rare])
        return keys + np.append(table_ids, table_ids[rare]), parcels.assign_buckets(
            partition_keys, num_buckets
        )

    def count_keys(keys: np.ndarray, bucket_ids: np.ndarray) -> pa.RecordBatch:
        order = np.argsort(keys)
        offsets = find_run_offsets(keys[order])
        first_indices = order[offsets[:-1]]
        return parcels.send(
            bucket_ids[first_indices], keys[first_indices], np.diff(offsets)
        )

    def count_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return starmap(
            count_keys,
            parcels.coalesce_batches(
                map(extract_keys, rebatch_by_bytes(batches)), entries_per_task
            ),
        )

    def merge_counts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        bucket, entries = parcels.read_bucket(batches, 2)
        keys, counts = sum_by_key(*entries)
        yield parcels.send(np.full(len(keys), bucket), keys, counts)
        offsets = find_run_offsets(keys // _NUM_COUNT_TABLES)
        is_common = (sum_runs(counts, offsets) > 1 + total_tokens * _COMMON_SHARE)[
            offsets_to_run_ids(offsets)
        ]
        yield parcels.send(
            np.full(is_common.sum(), -1), keys[is_common], counts[is_common]
        )

    partial_counts = texts.mapInArrow(count_partition, parcels.SCHEMA).repartitionById(
        num_buckets, "bucket"
    )
    shards = _materialize_and_free_shuffle(
        compact_partitions(partial_counts.mapInArrow(merge_counts, parcels.SCHEMA))
    )
    common = parcels.read_entries(shards.filter("bucket < 0").toArrow().to_batches(), 2)
    common = spark.sparkContext.broadcast(common[:, np.argsort(common[0])])
    return MatchedModels(
        vocabulary, common, shards.filter("bucket >= 0"), num_buckets, entries_per_task
    )


def _materialize_and_free_shuffle(counts: DataFrame) -> DataFrame:
    """Call ``materialize`` and free the large shuffle without waiting for garbage collection."""
    cleanup_key = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
    with setting(counts.sparkSession, cleanup_key, "true"):
        return materialize(counts)


def _with_folds(texts: DataFrame) -> DataFrame:
    return texts.withColumn("fold", F.crc32("text") % 2)


def _count_words(texts: DataFrame, smoothing: float) -> Vocabulary:
    count_cols = [f"book_{table_id}" for table_id in range(_NUM_COUNT_TABLES)]

    def count_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Emit one row per distinct word in each batch, plus a null-word row for the boundary."""
        for batch in rebatch_by_bytes(batches):
            words = split_words(batch["text"], ALPHANUMERIC)
            table_ids = batch["book"].to_numpy()
            width = len(words.vocabulary) + 1
            flat_indices = (
                np.repeat(table_ids * width, np.diff(words.bounds)) + words.codes
            )
            counts = np.bincount(
                flat_indices, minlength=_NUM_COUNT_TABLES * width
            ).reshape(_NUM_COUNT_TABLES, width)
            counts[:, -1] = np.bincount(table_ids, minlength=_NUM_COUNT_TABLES)
            hashes = np.append(hash_words(words.vocabulary).view(np.int64), 0)
            word_hashes = pa.array(hashes, mask=np.arange(width) == width - 1)
            yield pa.record_batch([word_hashes, *counts], ["word", *count_cols])

    sums = [F.coalesce(F.sum(name), F.lit(0)).alias(name) for name in count_cols]
    partial_counts = texts.mapInArrow(
        count_partition, ", ".join(f"{name} long" for name in ["word", *count_cols])
    )
    word_counts = _materialize_and_free_shuffle(
        partial_counts.groupBy("word").agg(*sums)
    )
    total_count = F.expr(" + ".join(count_cols))
    words = word_counts.withColumn("in_all", total_count).filter("word IS NOT NULL")
    # Safe to collect: there are fewer than sqrt(2 * number of tokens) distinct counts.
    histogram = sorted(words.groupBy("in_all").count().collect(), reverse=True)
    top_words = words.filter(total_count >= _find_min_word_count(histogram)).toArrow()
    top_words = top_words.sort_by([("in_all", "descending"), ("word", "ascending")])
    counts = np.zeros((_NUM_COUNT_TABLES, _FIRST_WORD + len(top_words)), np.int64)
    counts[:, _FIRST_WORD:] = [top_words[name].to_numpy() for name in count_cols]
    for is_boundary, *totals in (
        word_counts.groupBy(F.col("word").isNull()).agg(*sums).collect()
    ):
        counts[:, _BOUNDARY if is_boundary else _UNLISTED] = totals
    counts[:, _UNLISTED] -= counts[:, _FIRST_WORD:].sum(axis=1)
    hashes = top_words["word"].to_numpy()
    size = _FIRST_WORD + sum(num_words for _, num_words in histogram)
    order = np.argsort(hashes)
    return Vocabulary(hashes[order], order + _FIRST_WORD, counts, size, smoothing)


def _find_min_word_count(histogram: list[tuple[int, int]]) -> int:
    """Return the lowest count cutoff that fits the id space, from descending (count, num_words)."""
    num_ids = _FIRST_WORD
    for occurrences, num_words in histogram:
        num_ids += num_words
        if num_ids > 1 << NUMBER_BITS:
            return occurrences + 1
    return 1


def _sum_by_document(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    totals = sum_by_key(*parcels.read_entries(batches, 4))
    yield pa.record_batch(list(totals), ["doc_id", "n_tokens", "background", "target"])
