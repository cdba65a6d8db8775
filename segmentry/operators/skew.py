"""Helpers that mitigate data skew by spreading hot keys across tasks."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Keys with more rows than this are considered hot and are split into salt buckets.
ROWS_PER_LANE = 10_000

# Caps the hot key list because it is broadcast. A key beyond the cap accounts for less
# than 1 in 100,000 rows and is not salted.
MAX_HOT_KEYS = 100_000


def find_hot_keys(sizes: DataFrame) -> DataFrame:
    """Return the top hot keys in ``sizes`` (keys and their ``count``), with a broadcast hint."""
    keys = [name for name in sizes.columns if name != "count"]
    hot_keys_df = sizes.filter(f"`count` > {ROWS_PER_LANE}").orderBy(
        F.desc("count"), *keys
    )
    return F.broadcast(hot_keys_df.limit(MAX_HOT_KEYS))


def salted_join(
    rows: DataFrame,
    right_df: DataFrame,
    join_keys: Sequence[str],
    how: str = "inner",
    sizes: DataFrame | None = None,
) -> DataFrame:
    """Compute ``rows.join(right_df, join_keys, how)``, salting the hot keys in ``rows``.

    Each hot key's rows are spread across salt buckets, and matching ``right_df`` rows are
    replicated to every bucket. Null keys never match, so their salt is an unbounded hash.

    Args:
        how: an inner join or one of the left joins.
        sizes: some or all of ``join_keys`` and their row ``count``, for when that is cheaper
            than counting ``rows``. Inaccurate counts affect performance but not correctness.
    """
    if how not in ("inner", "left", "left_semi", "left_anti"):
        raise ValueError(f"a {how} join would return the copied facts several times")
    sizes = rows.groupBy(*join_keys).count() if sizes is None else sizes
    counted_keys = [key for key in join_keys if key in sizes.columns]
    max_salt_buckets = (
        int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions")) * 4
    )
    hot_keys_df = find_hot_keys(sizes.select(*counted_keys, "count")).selectExpr(
        *counted_keys,
        f"least(ceil(`count` / {ROWS_PER_LANE}), {max_salt_buckets}) AS _lanes",
    )

    # The input partition ID helps spread duplicate rows and is stable across task retries.
    row_hash = (
        f"xxhash64(spark_partition_id(), {', '.join(f'`{c}`' for c in rows.columns)})"
    )
    has_null_key = " OR ".join(f"{key} IS NULL" for key in join_keys)
    left_salt = f"IF({has_null_key}, {row_hash}, IF(_lanes IS NULL, 0, pmod({row_hash}, _lanes)))"
    right_salts = "explode(sequence(0L, coalesce(_lanes, 1L) - 1))"

    def add_salt(df: DataFrame, salt_expr: str) -> DataFrame:
        return (
            df.join(hot_keys_df, counted_keys, "left")
            .withColumn("_lane", F.expr(salt_expr))
            .drop("_lanes")
        )

    joined_df = add_salt(rows, left_salt).join(
        add_salt(right_df, right_salts), [*join_keys, "_lane"], how
    )
    right_columns = [
        name for name in joined_df.columns if name not in (*rows.columns, "_lane")
    ]
    return joined_df.select(*rows.columns, *right_columns)


def repeat_rows(rows: DataFrame, count_column: str) -> DataFrame:
    """Replicate each row by its ``count_column`` value, spreading large counts across tasks."""
    columns = [name for name in rows.columns if name != count_column]
    chunk_offsets = f"explode(sequence(0L, {count_column} - 1, {ROWS_PER_LANE}L))"
    copy_indices = (
        f"explode(sequence(1L, least({count_column} - _done, {ROWS_PER_LANE})))"
    )
    return (
        rows.withColumn("_done", F.expr(chunk_offsets))
        .repartition(*columns, "_done")
        .withColumn("_copy", F.expr(copy_indices))
        .select(columns)
    )
