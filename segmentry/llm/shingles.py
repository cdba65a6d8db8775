"""Per-document sets of word shingles, reduced to those shared with another document.

A shingle unique to one document counts towards that document's set size but not towards
any overlap. One global frequency count therefore rules out most documents as near-duplicates,
and ranks the shared shingles of the rest by ascending document frequency.

Shingles are identified by hash: 64 bits within a document, and 48 bits plus the bucket id
across documents. The probability that a collision inflates the overlap of two 1,000-word
documents by one is under one in a hundred million.
"""

from collections.abc import Iterator
from functools import partial
from itertools import pairwise, starmap

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from segmentry.llm import parcels
from segmentry.llm.arrays import (
    sizes_to_offsets,
    find_indices,
    concat_ranges,
    find_run_offsets,
    offsets_to_run_ids,
    splitmix64,
)
from segmentry.llm.rows import compact_partitions
from segmentry.llm.words import hash_words, rebatch_by_bytes, split_words
from segmentry.session import materialize

# The most common shingles are hot keys that would skew tasks, so they skip counting. They are found
# by sampling one in _PROBE_EVERY documents and kept in a capped list, which does not affect results.
_PROBE_EVERY = 256
_COMMON_SAMPLE_THRESHOLD = 4
MAX_COMMON_SHINGLES = 1 << 20

# An entry is a (document id, value) pair. A negative value is the bitwise complement of the set
# size, one below _COUNTED_FLAG is an uncounted hash, and any other is a token: the id of
# a shared shingle. A token's top byte increases with its document frequency.
_COUNTED_FLAG = 1 << 48
_RARITY_SHIFT = 56
_BUCKET_SHIFT = 32
_MAX_FREQUENCY_RANK = 127

_SHINGLE_SET_SCHEMA = pa.schema(
    {
        "doc_id": pa.int64(),
        "n_shingles": pa.int64(),
        "set_key": pa.binary(),
        "tokens": pa.binary(),
        "rarest": pa.list_(pa.int64()),
    }
)


def build_shared_shingle_sets(
    texts: DataFrame, shingle_size: int, percent: int, entries_per_task: int
) -> DataFrame:
    """Return ``doc_id``, ``n_shingles``, ``set_key``, ``tokens`` and ``rarest`` for each document.

    The last three are null if less than ``percent`` of the document's shingles are shared.
    Identical sets have the same ``set_key``. ``tokens`` holds the serialized shared shingles,
    rarest first. ``rarest`` is used for prefix filtering: two sets that meet the ``percent``
    similarity threshold always have one of these tokens in common.
    """
    spark = texts.sparkSession
    common_hashes, num_entries = _sample_shingle_stats(texts, shingle_size)
    common_hashes = spark.sparkContext.broadcast(common_hashes)
    buckets = parcels.choose_num_buckets(spark, num_entries, entries_per_task)

    def partition_shingles(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        entry_batches = (
            _build_bucket_entries(batch, shingle_size, common_hashes.value, buckets)
            for batch in rebatch_by_bytes(batches)
        )
        return starmap(
            parcels.send, parcels.coalesce_batches(entry_batches, entries_per_task)
        )

    return (
        texts.mapInArrow(partition_shingles, parcels.SCHEMA)
        .repartitionById(buckets, "bucket")
        .mapInArrow(partial(_assign_shared_tokens, buckets=buckets), parcels.SCHEMA)
        .repartitionById(buckets, "bucket")
        .mapInArrow(
            partial(_assemble_shingle_sets, percent=percent),
            "doc_id long, n_shingles long, set_key binary, tokens binary, rarest array<long>",
        )
    )


def hash_shingles(texts: pa.Array, shingle_size: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the row index and hash of each text's distinct shingles.

    A text with at least one word but fewer than ``shingle_size`` produces a single shingle.
    """
    words = split_words(texts)
    lengths = np.diff(words.bounds)
    starts = sizes_to_offsets(np.maximum(lengths, shingle_size))
    padded = np.zeros(starts[-1] + shingle_size, np.uint64)
    padded[concat_ranges(starts[:-1], lengths)] = hash_words(words.vocabulary)[
        words.codes
    ]
    window_hashes = padded[:-shingle_size]
    for shift in range(1, shingle_size):
        window_hashes = splitmix64(window_hashes) + padded[shift : shift - shingle_size]

    counts = np.maximum(lengths - shingle_size + 1, lengths > 0)
    hashes = window_hashes.view(np.int64)[concat_ranges(starts[:-1], counts)]
    offsets = sizes_to_offsets(counts)
    for start, end in pairwise(offsets.tolist()):
        hashes[start:end].sort()
    row_indices = offsets_to_run_ids(offsets)
    distinct_indices = find_run_offsets(row_indices, hashes)[:-1]
    return row_indices[distinct_indices], hashes[distinct_indices]


def _sample_shingle_stats(
    texts: DataFrame, shingle_size: int
) -> tuple[np.ndarray, int]:
    """Sample documents to find very common shingle hashes and estimate the total shingle count."""

    def hash_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in rebatch_by_bytes(batches):
            yield pa.record_batch(
                {"hash": hash_shingles(batch["text"], shingle_size)[1]}
            )

    sample_df = texts.filter(f"pmod(xxhash64(doc_id), {_PROBE_EVERY}) = 0")
    hashes_df = materialize(
        compact_partitions(sample_df.mapInArrow(hash_partition, "hash long"))
    )
    num_sampled = hashes_df.count()
    min_count = max(_COMMON_SAMPLE_THRESHOLD, num_sampled / MAX_COMMON_SHINGLES)
    common_df = hashes_df.groupBy("hash").count().filter(F.col("count") >= min_count)
    return np.sort(common_df.toArrow()["hash"].to_numpy()), num_sampled * _PROBE_EVERY


def _build_bucket_entries(
    part: pa.RecordBatch, shingle_size: int, common_hashes: np.ndarray, buckets: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return each entry's bucket, document id and value. Those that skip counting are bucketed by id."""
    doc_ids = part["doc_id"].to_numpy()
    row_indices, hashes = hash_shingles(part["text"], shingle_size)
    common_indices = find_indices(hashes, common_hashes)
    is_common = common_indices >= 0
    shingle_doc_ids = doc_ids[row_indices]
    values = np.where(
        is_common,
        _MAX_FREQUENCY_RANK << _RARITY_SHIFT | common_indices,
        hashes & (_COUNTED_FLAG - 1),
    )
    return (
        parcels.assign_buckets(
            np.append(np.where(is_common, shingle_doc_ids, hashes), doc_ids), buckets
        ),
        np.append(shingle_doc_ids, doc_ids),
        np.append(values, ~np.bincount(row_indices, minlength=len(doc_ids))),
    )


def _assign_shared_tokens(
    batches: Iterator[pa.RecordBatch], buckets: int
) -> Iterator[pa.RecordBatch]:
    """Replace one bucket's shared hashes with tokens, drop unique ones and rebucket by document id."""
    bucket, (doc_ids, values) = parcels.read_bucket(batches, 2)
    emit_mask = (values < 0) | (values >= _COUNTED_FLAG)

    order = np.argsort(values)
    offsets = find_run_offsets(values[order])
    shared_runs = np.flatnonzero(np.diff(offsets) > 1)
    shared_runs = shared_runs[~emit_mask[order[offsets[shared_runs]]]]
    doc_freqs = offsets[shared_runs + 1] - offsets[shared_runs]
    freq_ranks = np.minimum(4 * np.log2(doc_freqs), _MAX_FREQUENCY_RANK - 1).astype(
        np.int64
    )
    tokens = (
        freq_ranks << _RARITY_SHIFT
        | bucket << _BUCKET_SHIFT
        | np.arange(len(shared_runs))
    )

    indices = order[concat_ranges(offsets[shared_runs], doc_freqs)]
    values[indices], emit_mask[indices] = np.repeat(tokens, doc_freqs), True
    doc_ids = doc_ids[emit_mask]
    values = values[emit_mask]
    yield parcels.send(parcels.assign_buckets(doc_ids, buckets), doc_ids, values)


def _assemble_shingle_sets(
    batches: Iterator[pa.RecordBatch], percent: int
) -> Iterator[pa.RecordBatch]:
    """Aggregate one bucket's entries into one row per document."""
    doc_ids, values = parcels.read_entries(batches, 2)
    order = np.argsort(doc_ids)
    doc_ids, values = doc_ids[order], values[order]
    rows = []
    for start, end in pairwise(find_run_offsets(doc_ids).tolist()):
        entries = np.sort(values[start:end])
        num_shingles = ~int(entries[0])
        tokens = entries[1:]
        row = {"doc_id": doc_ids[start], "n_shingles": num_shingles}
        min_overlap = -(-num_shingles * percent // 100)
        if 0 < min_overlap <= len(tokens):
            # A set with a unique shingle cannot equal another, so its document id suffices as the key.
            all_shared = len(tokens) == num_shingles
            row["set_key"] = (
                xxhash.xxh3_128_digest(tokens)
                if all_shared
                else doc_ids[start].tobytes()
            )
            row["tokens"] = parcels.serialize_columns(tokens)
            row["rarest"] = tokens[: len(tokens) - min_overlap + 1]
        rows.append(row)
    yield pa.RecordBatch.from_pylist(rows, _SHINGLE_SET_SCHEMA)
