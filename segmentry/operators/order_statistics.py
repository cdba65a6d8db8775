"""Exact medians and ranks, computed without moving a whole group into a single partition."""

import math
from collections.abc import Sequence
from fractions import Fraction

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from segmentry.session import materialize

# Log-scale histogram bands, each with a width of about 0.1% of its value.
_BANDS_PER_E_FOLD = 1024


def exact_medians(value_counts_df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Compute the ``median`` per key, averaging the two middle values for even counts.

    ``value_counts_df`` has one row per key and distinct non-negative ``value``, with its
    ``weight``, and is scanned twice. A histogram locates the one or two narrow bands
    containing the middle values, and only the values in those bands are sorted.
    """
    keys = list(keys)
    banded_df = value_counts_df.withColumn(
        "band", F.expr(f"floor(log1p(value) * {_BANDS_PER_E_FOLD})")
    )
    key_window = Window.partitionBy(keys)
    contains_median = "2 * before <= total AND total <= 2 * (before + weight)"
    median_bands_df = (
        banded_df.groupBy(*keys, "band")
        .agg(F.sum("weight").alias("weight"))
        .withColumn(
            "before", F.sum("weight").over(key_window.orderBy("band")) - F.col("weight")
        )
        .withColumn("total", F.sum("weight").over(key_window))
        .filter(contains_median)
        .drop("weight")
    )
    cumulative_band_weight = F.sum("weight").over(
        Window.partitionBy(*keys, "band").orderBy("value")
    )
    return (
        banded_df.join(median_bands_df, [*keys, "band"])
        .withColumn(
            "before", F.col("before") + cumulative_band_weight - F.col("weight")
        )
        .filter(contains_median)
        .groupBy(keys)
        .agg(F.expr("double(min(value) + max(value)) / 2 AS median"))
    )


def flag_smallest(
    df: DataFrame, order_by: Sequence[str], fraction: Fraction, flag_column: str
) -> DataFrame:
    """Add ``flag_column``, true for the first ``fraction`` of rows in sort order, rounded up.

    Rows get monotonically increasing IDs after a distributed sort. The cutoff ID
    is then derived from the row count of each partition.
    """
    indexed_df = materialize(
        df.orderBy(*order_by).withColumns(
            {
                "_partition": F.spark_partition_id(),
                "_stamp": F.monotonically_increasing_id(),
            }
        )
    )
    partition_stats = (
        indexed_df.groupBy("_partition").agg(F.min("_stamp"), F.count("*")).collect()
    )
    remaining = math.ceil(
        fraction * sum(row_count for _, _, row_count in partition_stats)
    )
    cutoff_id = 0
    for _, first_id, row_count in sorted(partition_stats):
        if remaining > 0:
            cutoff_id = first_id + min(row_count, remaining)
        remaining -= row_count
    return indexed_df.select(
        *df.columns, (F.col("_stamp") < cutoff_id).alias(flag_column)
    )
