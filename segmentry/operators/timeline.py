"""Skew-aware window operations over each key's event history.

A normal key is processed in one window partition. A single account can make up a large
share of a log, so hot keys are split into hourly slices to avoid sorting them in one task.
Each operator runs within the slices and then combines their partial aggregates, of which
a key has at most a few per hour.

All inputs must have the key columns and a non-null, timezone-naive timestamp ``ts``.
Hot keys are detected on the first key column.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from segmentry.functions.timestamps import EPOCH, epoch_hour, timestamp
from segmentry.operators.frames import union_all
from segmentry.operators.skew import find_hot_keys
from segmentry.session import materialize


def as_of_self_join(
    df: DataFrame,
    keys: Sequence[str],
    marker_condition: str,
    value_columns: Sequence[str] = (),
    forward: bool = False,
    inclusive: bool = True,
) -> DataFrame:
    """As-of join each row to its key's previous marker row, or to the next if ``forward``.

    Returns the distinct rows with ``copies``, their occurrence count, and ``mark``, a struct
    of the marker's ``ts`` and ``value_columns`` (null if unmatched). ``df`` is scanned once.

    Args:
        marker_condition: SQL predicate that selects the marker rows. A marker matches itself.
        value_columns: marker columns to include. Timestamp ties resolve to the smallest values.
        inclusive: whether a non-marker row can match a marker with the same timestamp.
    """
    direction = -1 if forward else 1
    sort_key = (F.col("ts") - timestamp(EPOCH)) * direction
    is_marker = F.expr(f"({marker_condition}) IS TRUE")
    deduped = materialize(df.groupBy(df.columns).agg(F.count("*").alias("copies")))
    hot_keys = _flag_hot_keys(deduped, keys)

    # The running minimum of this struct is the nearest marker.
    marker = F.when(
        is_marker, F.struct((-sort_key).alias("_farness"), "ts", *value_columns)
    )
    carryover = (
        _with_time_slice(deduped, hot_keys, direction, how="inner")
        .groupBy(*keys, "_slice")
        .agg(F.min(marker).alias("mark"))
        .withColumn("mark", F.min("mark").over(_preceding_slices_window(keys)))
        .filter("mark IS NOT NULL")
    )

    # Markers carried over from preceding slices have a null ts, so they sort first in a slice.
    running_window = (
        Window.partitionBy(*keys, "_slice")
        .orderBy(sort_key, is_marker.desc() if inclusive else is_marker.asc())
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    return (
        union_all(
            [
                _with_time_slice(
                    deduped.withColumn("mark", marker), hot_keys, direction
                ),
                carryover,
            ]
        )
        .withColumn("mark", F.min("mark").over(running_window))
        .filter("copies IS NOT NULL")
        .select(
            *df.columns, "copies", F.col("mark").dropFields("_farness").alias("mark")
        )
    )


def compute_peak_load(df: DataFrame, keys: Sequence[str], span: Column) -> DataFrame:
    """Return each key's ``total`` row count, ``peak`` count in any (t - span, t], and ``peak_ts``.

    Each row contributes +1 at its timestamp and -1 ``span`` later, so the
    sliding-window count is a running sum and needs no self-join.
    """
    ts, count = F.col("ts"), F.col("count")
    deltas = (
        df.groupBy(*keys, "ts")
        .count()
        .select(
            *keys, F.stack(F.lit(2), ts, count, ts + span, -count).alias("ts", "step")
        )
    )
    slice_window = Window.partitionBy(*keys, "_slice").orderBy("ts")
    slice_stats = (
        _with_time_slice(deltas, _flag_hot_keys(df, keys))
        .withColumn("rise", F.sum("step").over(slice_window))
        .groupBy(*keys, "_slice")
        .agg(
            F.expr("sum(step) AS step"),
            F.expr("sum(greatest(step, 0)) AS arrivals"),
            F.expr("min(struct(-rise AS depth, ts)) AS top"),
        )
    )
    return (
        slice_stats.withColumn(
            "opening", F.sum("step").over(_preceding_slices_window(keys))
        )
        .groupBy(*keys)
        .agg(
            F.expr("sum(arrivals) AS total"),
            F.expr(
                "min(struct(top.depth - nvl(opening, 0) AS depth, top.ts AS ts)) AS top"
            ),
        )
        .selectExpr(*keys, "total", "-top.depth AS peak", "top.ts AS peak_ts")
    )


def count_transitions(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Count ``state`` transitions in each key's deduplicated events.

    Events are ordered by timestamp, then state. Returns the keys, ``from_state``,
    ``to_state`` and ``moves``; a state pair may appear on several rows. A key's first
    transition has a null ``from_state`` and its last has a null ``to_state``.
    """
    slice_window = Window.partitionBy(*keys, "_slice").orderBy("ts", "state")
    slice_counts = (
        _with_time_slice(
            df.select(*keys, "ts", "state").distinct(), _flag_hot_keys(df, keys)
        )
        .withColumn("previous", F.lag("state").over(slice_window))
        .groupBy(*keys, "_slice", "previous", "state")
        .agg(F.count("*").alias("moves"), F.max("ts").alias("ts"))
    )
    event = F.struct("ts", "state")
    transitions = slice_counts.withColumns(
        {
            "previous": F.coalesce(
                "previous", F.max(event).over(_preceding_slices_window(keys))["state"]
            ),
            "is_last": event == F.max(event).over(Window.partitionBy(*keys)),
        }
    )
    return transitions.selectExpr(
        *keys,
        """stack(2, previous, state, moves, state, NULL, bigint(is_last))
           AS (from_state, to_state, moves)""",
    ).filter("moves > 0")


def _flag_hot_keys(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    return find_hot_keys(df.groupBy(keys[0]).count()).selectExpr(
        keys[0], "true AS _is_hot"
    )


def _with_time_slice(
    df: DataFrame, hot_keys: DataFrame, direction: int = 1, how: str = "left"
) -> DataFrame:
    """Add a ``_slice`` column: the epoch hour times ``direction`` for hot keys, otherwise 0."""
    hour = F.when(F.col("_is_hot"), epoch_hour(F.col("ts")) * direction).otherwise(0)
    return (
        df.join(hot_keys, hot_keys.columns[0], how)
        .withColumn("_slice", hour)
        .drop("_is_hot")
    )


def _preceding_slices_window(keys: Sequence[str]) -> WindowSpec:
    return (
        Window.partitionBy(*keys)
        .orderBy("_slice")
        .rangeBetween(Window.unboundedPreceding, -1)
    )
