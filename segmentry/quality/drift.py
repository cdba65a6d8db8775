"""Distribution drift detection for metrics and segments between two as-of dates.

A feed that stalls or drops one record type passes every row-level check, but shifts the metrics.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from segmentry.functions.timestamps import TimestampLike, timestamp, to_midnight
from segmentry.operators.activity import union_activity, prune_dates_before
from segmentry.operators.consent import eligible_customers
from segmentry.operators.frames import create_literal_df, union_all
from segmentry.operators.metrics import (
    CAMPAIGN_DAYS,
    compute_metrics_at_anchors,
    append_customer_rows,
)
from segmentry.operators.segments import assemble_mart, segment_rules
from segmentry.quality.findings import Findings
from segmentry.schemas import METRIC_COLUMNS, OPEN_PERCENTAGE, SEGMENT_FLAGS
from segmentry.session import materialize
from segmentry.sources.extract import Extract

METRICS = tuple(
    name for name in METRIC_COLUMNS if name not in ("as_of_timestamp", OPEN_PERCENTAGE)
)

_SIDES = ("old", "new")
_BINS = 10
_MIN_BIN_SHARE = "0.0001D"


def check_drift(
    staged: Extract,
    old_as_of: TimestampLike,
    new_as_of: TimestampLike,
    limit: float = 0.1,
) -> Findings:
    """Compare point-in-time snapshots at midnight on two dates, failing if any measure drifted.

    Metrics cover all customers and flags cover only eligible ones. The logs are scanned once.
    """
    anchors = dict(zip(_SIDES, map(to_midnight, (old_as_of, new_as_of)), strict=True))
    interactions_df = prune_dates_before(
        staged.interactions, min(anchors.values()), CAMPAIGN_DAYS
    )
    activity_df = append_customer_rows(
        union_activity(staged.events, interactions_df), staged.customers
    )
    snapshots_df = materialize(
        compute_metrics_at_anchors(
            activity_df, sorted({*anchors.values()}), past_only=True
        )
    )
    eligible_df = materialize(eligible_customers(staged))
    measures_by_side = {}
    for side, anchor in anchors.items():
        metrics_df = snapshots_df.filter(F.col("as_of_timestamp") == timestamp(anchor))
        mart_df = assemble_mart(eligible_df, metrics_df, segment_rules(anchor))
        measures_by_side[side] = _unpivot_measures(metrics_df, METRICS).union(
            _unpivot_measures(mart_df, SEGMENT_FLAGS)
        )
    report_df = materialize(
        compare_distributions(
            *measures_by_side.values(), (*METRICS, *SEGMENT_FLAGS), limit
        )
    )
    rows = sorted(report_df.collect())
    return Findings(report_df, rows, failed=any(row.drifted for row in rows))


def compare_distributions(
    old_df: DataFrame, new_df: DataFrame, measures: Sequence[str], limit: float
) -> DataFrame:
    """Return row counts, null counts, means, drift statistics and ``drifted`` for each measure.

    Both inputs have ``measure_name`` and ``value`` columns. They are first aggregated to counts
    per distinct value, so window functions never run over raw rows. ``ks_distance`` is the
    Kolmogorov-Smirnov statistic, with nulls sorted first. ``psi`` is the population stability
    index, binned by the deciles of ``old_df`` plus a null bin, or by value for flags.
    A measure has drifted if its PSI exceeds ``limit`` or either input has no rows for it.
    """
    measure_names_df = create_literal_df(
        old_df.sparkSession, zip(measures), {"measure_name": "string"}
    )
    counts_df = (
        union_all(
            [
                old_df.withColumn("old", F.lit(1)),
                new_df.withColumn("new", F.lit(1)),
                measure_names_df,
            ]
        )
        .groupBy("measure_name", "value")
        .agg(*(F.count(side).alias(side) for side in _SIDES))
    )
    measure_window = Window.partitionBy("measure_name")
    running_window = measure_window.orderBy("value")
    old_non_null_count = F.expr("IF(value IS NULL, 0, old)")
    is_decile_boundary = " OR ".join(
        f"({k} * known + {_BINS - 1}) DIV {_BINS} BETWEEN known_so_far - old + 1 AND known_so_far"
        for k in range(1, _BINS)
    )
    is_bin_end = (
        F.isnull("value")
        | F.col("measure_name").isin(*SEGMENT_FLAGS)
        | F.expr(is_decile_boundary)
    )
    bins_df = (
        counts_df.withColumns(
            {
                "known": F.sum(old_non_null_count).over(measure_window),
                "known_so_far": F.sum(old_non_null_count).over(running_window),
            }
            | {f"{side}_rows": F.sum(side).over(measure_window) for side in _SIDES}
            | {f"{side}_so_far": F.sum(side).over(running_window) for side in _SIDES}
        )
        .withColumn(
            "bin", F.count_if(is_bin_end).over(running_window) - is_bin_end.cast("int")
        )
        .groupBy("measure_name", "old_rows", "new_rows", "bin")
        .agg(
            *_exprs_per_side(
                "greatest(try_divide(sum({0}), {0}_rows), {1}) AS {0}_share",
                _MIN_BIN_SHARE,
            ),
            *_exprs_per_side("sum(IF(value IS NULL, {0}, 0)) AS {0}_nulls"),
            *_exprs_per_side("sum(value * {0}) AS {0}_total"),
            F.expr(
                "max(abs(try_divide(old_so_far, old_rows) - try_divide(new_so_far, new_rows)))"
            ).alias("gap"),
        )
    )
    psi = "IF(max(gap) IS NULL, NULL, sum((new_share - old_share) * ln(new_share / old_share)))"
    return (
        bins_df.groupBy("measure_name", "old_rows", "new_rows")
        .agg(
            *_exprs_per_side("sum({0}_nulls) AS {0}_nulls"),
            *_exprs_per_side(
                "try_divide(sum({0}_total), {0}_rows - sum({0}_nulls)) AS {0}_mean"
            ),
            F.max("gap").alias("ks_distance"),
            F.expr(psi).alias("psi"),
        )
        .withColumn("drifted", F.isnull("psi") | (F.col("psi") > limit))
    )


def _unpivot_measures(df: DataFrame, measures: Sequence[str]) -> DataFrame:
    stack_args = ", ".join(f"'{name}', double({name})" for name in measures)
    return df.selectExpr(
        f"stack({len(measures)}, {stack_args}) AS (measure_name, value)"
    )


def _exprs_per_side(template: str, *format_args: str) -> list[Column]:
    return [F.expr(template.format(side, *format_args)) for side in _SIDES]
