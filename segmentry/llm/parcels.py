"""Batched shuffling of one entry per corpus word, without the overhead of one row per word.

Each task partitions its entries, a few integers each, into numbered buckets and emits one
compressed row (a parcel) per bucket. Spark shuffles these rows into one partition per bucket.
"""

import math
from collections.abc import Iterable, Iterator, Sequence
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import SparkSession

from segmentry.llm.arrays import find_run_offsets, splitmix64

SCHEMA = "bucket int, parcel binary"

# Entries buffered per task, at about 100 bytes of working memory each. The average parcel holds
# ENTRIES_PER_TASK ** 2 / total corpus entries, so increase this for large corpora.
ENTRIES_PER_TASK = 1_500_000


def choose_num_buckets(
    spark: SparkSession, num_entries: int, entries_per_task: int
) -> int:
    """Return a bucket count that fits each bucket in a task, at least one per shuffle partition."""
    num_partitions = int(spark.conf.get("spark.sql.shuffle.partitions"))
    return max(num_partitions, math.ceil(num_entries / entries_per_task))


def assign_buckets(keys: np.ndarray, buckets: int) -> np.ndarray:
    bucket_ids = (
        (splitmix64(keys) >> np.uint64(32)) * np.uint64(buckets)
    ) >> np.uint64(32)
    return bucket_ids.astype(np.min_scalar_type(buckets))


def serialize_columns(*columns: np.ndarray) -> bytes:
    """Serialize 64-bit integer columns, grouping bytes by significance before compression."""
    byte_planes = (
        np.concatenate(columns, dtype="<i8").view(np.uint8).reshape(-1, 8).T.tobytes()
    )
    return len(byte_planes).to_bytes(8, "little") + pa.compress(
        byte_planes, "zstd", asbytes=True
    )


def deserialize_columns(payload: bytes, num_columns: int) -> np.ndarray:
    """Decode a ``serialize_columns`` payload into a matrix with one row per original column."""
    byte_planes = pa.decompress(
        payload[8:], int.from_bytes(payload[:8], "little"), "zstd"
    )
    values = np.stack(np.frombuffer(byte_planes, np.uint8).reshape(8, -1), axis=1)
    return values.view("<i8").reshape(num_columns, -1)


def send(buckets: np.ndarray, *columns: np.ndarray) -> pa.RecordBatch:
    """Serialize entries into one row per bucket, preserving input order within each bucket."""
    order = np.argsort(buckets, kind="stable")
    offsets = find_run_offsets(buckets[order])
    payloads = [
        serialize_columns(*(values[order[start:end]] for values in columns))
        for start, end in pairwise(offsets)
    ]
    bucket_ids = buckets[order[offsets[:-1]]].astype(np.int32)
    return pa.record_batch(
        {"bucket": bucket_ids, "parcel": pa.array(payloads, pa.binary())}
    )


def read_entries(batches: Iterable[pa.RecordBatch], num_columns: int) -> np.ndarray:
    """Deserialize all payloads and concatenate their entries into ``num_columns`` columns."""
    decoded = [
        deserialize_columns(payload, num_columns)
        for batch in batches
        for payload in batch["parcel"].to_pylist()
    ]
    return np.concatenate([np.empty((num_columns, 0), np.int64), *decoded], axis=1)


def read_bucket(
    batches: Iterable[pa.RecordBatch], num_columns: int
) -> tuple[int, np.ndarray]:
    """Return the bucket id (0 for empty input) and entries of a single bucket's batches."""
    batches = list(batches)
    return batches[0]["bucket"][0].as_py() if batches else 0, read_entries(
        batches, num_columns
    )


def coalesce_batches(
    batches: Iterable[Sequence[np.ndarray]], min_entries: int
) -> Iterator[list[np.ndarray]]:
    """Concatenate column batches until each has ``min_entries`` entries. The last may have fewer."""
    buffer, num_buffered = [], 0
    for batch in batches:
        buffer.append(batch)
        num_buffered += len(batch[0])
        if num_buffered >= min_entries:
            num_buffered = 0
            yield _flush_buffer(buffer)
    if num_buffered:
        yield _flush_buffer(buffer)


def _flush_buffer(buffer: list[Sequence[np.ndarray]]) -> list[np.ndarray]:
    """Concatenate and clear the buffered batches, so entries are not held twice during processing."""
    columns = [np.concatenate(chunks) for chunks in zip(*buffer)]
    buffer.clear()
    return columns
