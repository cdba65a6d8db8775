"""Mix sources to target weights using entropy balancing (Hainmueller, 2012).

Among the sampling rates that meet each source's token target, those that minimise relative
entropy to sampling every document once are ``min(max_copies, exp(tilt * size))``, with one
exponential tilting parameter per source. The tilts are found by minimising a convex dual, and
the rates are then rounded to integer copy counts.

Short documents stay close to one copy and long documents absorb most of the adjustment,
so the mix drops and duplicates as few documents as possible.
"""

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from segmentry.llm.rows import (
    pack_row_struct,
    compact_partitions,
    deduplicate_by_key,
    text_or_empty,
)
from segmentry.llm.words import count_words, rebatch_by_bytes
from segmentry.operators.skew import salted_join
from segmentry.session import materialize

# Rates are rounded in hash buckets (``lane``) of about this many documents, so that a large
# source cannot overload a single task.
DOCUMENTS_PER_LANE = 1000

# A tilt has converged once the expected word count is within this relative tolerance,
# or half a word, of the target.
_TOLERANCE = 1e-6


def plan_mix(
    documents: DataFrame,
    weight: Column,
    volume: float = 1.0,
    max_copies: int = 2,
    seed: int = 0,
) -> DataFrame:
    """Compute the sampling plan, with one row per document.

    Returns ``doc_id``, ``size``, ``source_size``, ``target``, ``rate`` and ``copies``.

    ``size`` is the word count of the full text, split on ASCII whitespace. A budget of
    ``volume`` times the total size is divided by weight among any number of sources. Each is
    capped at ``max_copies`` times its own size, and the excess is redistributed to the others.

    Null is treated as a regular source. A document whose text is null or has no words gets one
    copy and contributes no words. Identical documents get the same rate, and rounding uses a
    hash of ``seed`` and the id, so results are deterministic. Rows with a null id are dropped,
    rows with the same id are deduplicated, and empty input produces empty output.

    Args:
        weight: non-negative expression over the columns ``source``, ``source_size`` and
            ``rank`` (the source name's zero-based rank in code point order, nulls last).
    """
    return _build_plan(deduplicate_by_key(documents), weight, volume, max_copies, seed)


def mix_documents(
    documents: DataFrame,
    weight: Column,
    volume: float = 1.0,
    max_copies: int = 2,
    seed: int = 0,
) -> DataFrame:
    """Replicate each document by its copy count from ``plan_mix``, preserving all columns."""
    documents = deduplicate_by_key(documents)
    plan = _build_plan(documents, weight, volume, max_copies, seed).filter("copies > 0")
    sampled = pack_row_struct(documents, "doc_id").join(
        plan.select("doc_id", "copies"), "doc_id"
    )
    return sampled.select(F.inline(F.array_repeat("row", F.col("copies"))))


def _build_plan(
    documents: DataFrame, weight: Column, volume: float, max_copies: int, seed: int
) -> DataFrame:
    # Wrap the source in a struct to make the join key null-safe.
    doc_sizes = materialize(compact_partitions(_with_sizes(documents))).withColumn(
        "key", F.struct("source")
    )
    size_histogram = materialize(
        doc_sizes.groupBy("key", "size").agg(F.count("*").alias("alike"))
    )
    totals = size_histogram.groupBy("key", "key.source").agg(
        F.expr("sum(alike) AS `count`"), F.expr("sum(alike * size) AS source_size")
    )
    weighted = _with_ranks(totals).withColumn("weight", weight.cast("double"))
    sources = weighted.select(
        "key",
        "count",
        "source_size",
        _compute_target_size(weighted, volume, max_copies),
    )
    source_tilts = _with_tilts(sources, size_histogram, max_copies)

    doc_rates = salted_join(
        doc_sizes, source_tilts, ["key"], sizes=source_tilts
    ).withColumns(
        {
            "rate": _sampling_rate(max_copies),
            "lane": F.pmod(
                F.hash("doc_id"), F.ceil(F.col("count") / DOCUMENTS_PER_LANE)
            ),
            "lot": (F.pmod(F.xxhash64("doc_id", F.lit(seed)), F.lit(2**52)) + 0.5)
            / 2**52,
        }
    )
    schema = "doc_id long, size long, source_size long, target double, rate double, copies int"
    return (
        doc_rates.drop("key")
        .groupBy("source", "lane")
        .applyInArrow(_round_bucket_rates, schema)
    )


def _with_sizes(documents: DataFrame) -> DataFrame:
    def add_word_counts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in rebatch_by_bytes(batches):
            sizes = pa.array(count_words(batch["text"]))
            yield batch.drop_columns(["text"]).append_column("size", sizes)

    return documents.select(
        F.col("doc_id").cast("long"),
        F.col("source").cast("string"),
        text_or_empty().alias("text"),
    ).mapInArrow(add_word_counts, "doc_id long, source string, size long")


def _with_ranks(sources: DataFrame) -> DataFrame:
    """Add a global ``rank`` using a distributed sort and per-partition row id offsets."""
    id_columns = {
        "part": F.spark_partition_id(),
        "stamp": F.monotonically_increasing_id(),
    }
    indexed = materialize(
        sources.orderBy(F.asc_nulls_last("source")).withColumns(id_columns)
    )
    partitions = sorted(
        indexed.groupBy("part").agg(F.min("stamp"), F.count("*")).collect()
    )
    offsets = np.zeros(partitions[-1].part + 1 if partitions else 1, np.int64)
    rows_before = 0
    for partition_id, first_row_id, n_rows in partitions:
        offsets[partition_id], rows_before = (
            first_row_id - rows_before,
            rows_before + n_rows,
        )
    return indexed.withColumn("rank", F.col("stamp") - F.lit(offsets)[F.col("part")])


def _compute_target_size(sources: DataFrame, volume: float, max_copies: int) -> Column:
    """Compute each source's target word count by water-filling.

    Increases the words per unit of weight until no additional source reaches its cap.
    """
    weight = F.col("weight")
    limit = max_copies * F.col("source_size")
    is_valid = ((weight >= 0) & (weight < math.inf)).eqNullSafe(True)
    total_words, n_invalid = (
        sources.agg(F.sum("source_size"), F.count_if(~is_valid)).fillna(0).first()
    )
    if n_invalid:
        raise ValueError("every source needs a weight of zero or more")
    level, prev_n_capped = 0.0, None
    while True:
        is_capped = limit <= level * weight
        sums = F.sum(F.when(is_capped, limit)), F.sum(F.when(~is_capped, weight))
        n_capped, capped_words, uncapped_weight = (
            sources.agg(F.count_if(is_capped), *sums).fillna(0).first()
        )
        if n_capped == prev_n_capped or not uncapped_weight:
            return F.least(level * weight, limit).alias("target")
        level = max(level, (volume * total_words - capped_words) / uncapped_weight)
        prev_n_capped = n_capped


def _sampling_rate(max_copies: int) -> Column:
    return F.expr(f"IF(size = 0, 1, least({max_copies}, exp(tilt * size)))")


def _with_tilts(
    sources: DataFrame, size_histogram: DataFrame, max_copies: int
) -> DataFrame:
    """Solve for each source's ``tilt`` using Newton's method on the dual.

    Each iteration computes the gradient and curvature in one aggregation. A document belongs to
    one source, so the Hessian is diagonal. Capping the rates makes the gradient non-smooth, so
    a step that leaves the bracketing interval falls back to bisection. Nonzero sizes are at
    least one, so the initial interval lies between 0 and the log of the mean rate.
    """
    initial_tilt = "IF(target = 0, double('-inf'), IF(target < {} * source_size, 0, double('inf')))"
    log_mean_rate = "ln(try_divide(target, source_size))"
    state = sources.selectExpr(
        "*",
        f"{initial_tilt.format(max_copies)} AS tilt",
        f"least({log_mean_rate}, 0) AS low",
        f"greatest({log_mean_rate}, 0) AS high",
    )
    while True:
        moments = (
            size_histogram.join(state, "key")
            .withColumn("rate", _sampling_rate(max_copies))
            .groupBy(state.columns)
            .agg(
                F.expr("sum(rate * size * alike) AS taken"),
                F.expr(
                    f"sum(IF(rate < {max_copies}, rate, 0) * size * size * alike) AS curvature"
                ),
            )
        )
        updates = {
            "is_solved": f"abs(taken - target) <= greatest({_TOLERANCE} * target, 0.5)",
            "low": "IF(taken < target, tilt, low)",
            "high": "IF(taken < target, high, tilt)",
            "newton": "tilt - ln(try_divide(taken, target)) * try_divide(taken, curvature)",
        }
        moments = materialize(
            moments.withColumns({name: F.expr(sql) for name, sql in updates.items()})
        )
        if moments.filter("NOT is_solved").isEmpty():
            return moments.select(*sources.columns, "tilt")
        next_tilt = "IF(is_solved, tilt, IF(newton BETWEEN low AND high, newton, (low + high) / 2))"
        state = moments.withColumn("tilt", F.expr(next_tilt)).select(state.columns)


def _round_bucket_rates(lane: pa.Table) -> pa.Table:
    """Round a bucket's rates to integer copy counts that approximate its expected word count.

    Documents are ranked by Pareto order sampling (Rosén, 1997), so the chance of being selected
    is roughly the fractional part of the rate. In that order, each gets an extra copy if it
    fits the remaining word budget. Finally, the single swap of two documents that minimises
    the remaining error is applied.
    """
    lane = lane.sort_by("lot")
    sizes = lane["size"].to_numpy()
    uniform_draws = lane["lot"].to_numpy()
    fractions, copies = np.modf(lane["rate"].to_numpy())
    odds = fractions * (1 - uniform_draws) / ((1 - fractions) * uniform_draws)
    remaining_words = math.fsum(fractions * sizes)
    sentinel = len(sizes)
    sizes = np.append(sizes, 0)
    copies = np.append(copies, 0)
    selected, skipped = [sentinel], [sentinel]
    for row in np.argsort(-odds, kind="stable")[: np.count_nonzero(odds)].tolist():
        fits = sizes[row] <= remaining_words
        (selected if fits else skipped).append(row)
        remaining_words -= sizes[row] * fits

    swap_errors = np.abs(remaining_words + sizes[selected, None] - sizes[skipped])
    swap_out, swap_in = np.unravel_index(swap_errors.argmin(), swap_errors.shape)
    selected[swap_out] = skipped[swap_in]
    copies[selected] += 1
    plan = lane.select(["doc_id", "size", "source_size", "target", "rate"])
    return plan.append_column("copies", [copies[:sentinel].astype(np.int32)])
