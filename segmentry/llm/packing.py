"""Bin-pack document chunks into as few training sequences as possible.

Spark computes a histogram of chunk lengths, which has one entry per possible length
regardless of corpus size. A linear program converts the histogram into indexed slots.
Spark then indexes the chunks within each length and joins each chunk to its slot.
"""

from collections import Counter

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from segmentry.llm.configurations import Configuration, plan_sequences
from segmentry.llm.rows import pack_row_struct
from segmentry.session import materialize

# Chunks of each length are indexed in salt buckets (lanes) of about this size to avoid task skew.
PIECES_PER_LANE = 1000


def pack_pieces(chunks_df: DataFrame, capacity: int) -> DataFrame:
    """Assign each chunk a ``sequence_id`` and an ``offset`` in that sequence, contiguous from 0.

    Each chunk must have a ``length`` from 1 to ``capacity``; a null or out-of-range length
    raises ``ValueError``. Existing ``sequence_id`` and ``offset`` columns are replaced and
    all other columns are preserved. Duplicate rows each get their own slot, the assignment
    is deterministic, and empty input produces empty output.
    """
    chunks_df = chunks_df.drop("sequence_id", "offset")
    rows = materialize(
        pack_row_struct(chunks_df, "length").withColumn(
            "lot", F.xxhash64(F.to_json("row"))
        )
    )
    histogram = _compute_length_histogram(rows, capacity)
    # At most one row per configuration and length, so the size bound depends only on the capacity.
    slots_df = rows.sparkSession.createDataFrame(
        _build_slot_table(plan_sequences(histogram))
    )
    return (
        _number_by_length(rows, histogram)
        .join(F.broadcast(slots_df), "length")
        .filter("number >= first_number AND number < end_number")
        .selectExpr(
            "row.*",
            "first_sequence + (number - first_number) DIV copies AS sequence_id",
            "first_offset + (number - first_number) % copies * length AS offset",
        )
    )


def assemble_sequences(packed_df: DataFrame) -> DataFrame:
    """Return one row per ``sequence_id`` with ordered ``doc_ids``, ``lengths`` and concatenated ``ids``."""
    sorted_chunks = F.array_sort(
        F.collect_list(F.struct("offset", "doc_id", "length", "ids"))
    )
    return (
        packed_df.groupBy("sequence_id")
        .agg(sorted_chunks.alias("parts"))
        .selectExpr(
            "sequence_id",
            "parts.doc_id AS doc_ids",
            "parts.length AS lengths",
            "aggregate(parts.ids, X'', (before, ids) -> concat(before, ids)) AS ids",
        )
    )


def _compute_length_histogram(rows: DataFrame, capacity: int) -> np.ndarray:
    histogram = np.zeros(capacity + 1, np.int64)
    length_or_zero = F.when(
        F.col("length").between(1, capacity), F.col("length")
    ).otherwise(0)
    for length, chunk_count in rows.groupBy(length_or_zero).count().collect():
        histogram[length] = chunk_count
    if histogram[0]:
        raise ValueError(f"{histogram[0]} pieces have no length from 1 to {capacity}")
    return histogram


def _build_slot_table(plan: Counter[Configuration]) -> pa.Table:
    """Map each length's chunk index ranges to sequence ranges, with ``copies`` chunks per sequence."""
    slot_ranges = []
    next_index_by_length = Counter()
    sequence_id = 0
    for configuration, sequence_count in sorted(plan.items()):
        offset = 0
        for length, copies in Counter(configuration).items():
            start_index = next_index_by_length[length]
            next_index_by_length[length] += sequence_count * copies
            slot_ranges.append(
                (
                    length,
                    copies,
                    start_index,
                    next_index_by_length[length],
                    sequence_id,
                    offset,
                )
            )
            offset += copies * length
        sequence_id += sequence_count
    column_names = [
        "length",
        "copies",
        "first_number",
        "end_number",
        "first_sequence",
        "first_offset",
    ]
    return pa.table(
        list(np.array(slot_ranges, np.int64).reshape(-1, len(column_names)).T),
        column_names,
    )


def _number_by_length(rows: DataFrame, histogram: np.ndarray) -> DataFrame:
    """Add ``number``, a contiguous zero-based index among chunks of the same length."""
    num_buckets = F.lit(histogram // PIECES_PER_LANE + 1)[F.col("length").cast("int")]
    rows = rows.withColumn("lane", F.pmod("lot", num_buckets))
    running_total = F.sum("count").over(Window.partitionBy("length").orderBy("lane"))
    bucket_offsets_df = (
        rows.groupBy("length", "lane")
        .count()
        .withColumn("before", running_total - F.col("count"))
    )
    index_in_bucket = (
        F.row_number().over(Window.partitionBy("length", "lane").orderBy("lot")) - 1
    )
    return rows.join(bucket_offsets_df, ["length", "lane"]).withColumn(
        "number", F.col("before") + index_in_bucket
    )
