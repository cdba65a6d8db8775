"""Approximate analytics using small mergeable sketches to avoid shuffling every customer."""

import math
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from segmentry.functions.timestamps import TimestampLike, to_midnight
from segmentry.operators.activity import event_activity
from segmentry.operators.customers import unique_customers
from segmentry.schemas import OPEN_RATE
from segmentry.session import materialize
from segmentry.sources.tables import IncrementalTable
from segmentry.sources.warehouse import REPORTING, Warehouse

# Log2 of the sketch sizes. The standard errors are 0.8% (HLL) and 1.1% (theta).
HLL_LG_CONFIG_K = 14
THETA_LG_NOM_ENTRIES = 13

# The relative rank error of a quantile is at most 1 / QUANTILE_ACCURACY.
QUANTILE_ACCURACY = 1_000
QUANTILE_METRICS = (
    "logins_last_30_days",
    "days_since_last_activity",
    "active_days_last_14_days",
    OPEN_RATE,
)

# A large campaign has one sketch per input partition, so spread the merge over this many tasks.
_MERGE_BUCKETS = 256

# Approximate number of tiles per cluster core in the campaign self-join.
_TILES_PER_CORE = 4

# Ratio of hash buckets to the maximum possible number of heavy hitters.
_BUCKETS_PER_HEAVY_HITTER = 32


class DailyActiveSketches:
    """Daily HyperLogLog sketches of active customers, mergeable over any date range."""

    def __init__(self, warehouse: Warehouse):
        table_dir = warehouse.folder(REPORTING, "daily_actives")
        self.table = IncrementalTable(table_dir, ["activity_date"], self._merge)

    def add(self, events: DataFrame) -> None:
        """Add events from any dates to the sketches. Each event must be added only once."""
        self.table.append(
            event_activity(events)
            .groupBy(F.to_date("ts").alias("activity_date"))
            .agg(
                F.count("*").alias("event_count"),
                F.hll_sketch_agg(F.xxhash64("customer_id"), HLL_LG_CONFIG_K).alias(
                    "sketch"
                ),
            )
        )

    def between(self, start_date: TimestampLike, end_date: TimestampLike) -> int:
        """Estimate the number of distinct active customers in an inclusive date range."""
        start_date = to_midnight(start_date).date()
        end_date = to_midnight(end_date).date()
        in_range = F.col("activity_date").between(start_date, end_date)
        distinct_estimate = F.hll_sketch_estimate(F.hll_union_agg("sketch"))
        return self.table.read().filter(in_range).agg(distinct_estimate).first()[0]

    def rolling(self, window_days: Sequence[int] = (1, 14, 30, 90)) -> DataFrame:
        """Return the event count and trailing n-day ``active_<n>`` for each date with events."""
        estimates = [
            F.expr(
                f"hll_sketch_estimate(hll_union_agg(IF(age < {n}, sketch, NULL))) AS active_{n}"
            )
            for n in window_days
        ]
        return (
            self.table.read()
            .withColumn("age", F.expr(f"explode(sequence(0, {max(window_days) - 1}))"))
            .groupBy(F.expr("activity_date + age AS activity_date"))
            .agg(
                F.expr("max(IF(age = 0, event_count, NULL)) AS event_count"), *estimates
            )
            .filter("event_count IS NOT NULL")
        )

    @staticmethod
    def _merge(daily_sketches: DataFrame) -> DataFrame:
        return daily_sketches.groupBy("activity_date").agg(
            F.sum("event_count").alias("event_count"),
            F.hll_union_agg("sketch").alias("sketch"),
        )


def estimate_campaign_overlap(interactions: DataFrame) -> DataFrame:
    """Estimate reach and customer overlap for every pair of campaigns with deliveries.

    Interactions are aggregated to one theta sketch per campaign, avoiding a customer-level
    self-join. The sketch self-join is tiled to distribute it across the cluster.
    """
    sketches = materialize(
        interactions.filter(
            "interaction_type = 'delivered' AND customer_id IS NOT NULL AND campaign_id IS NOT NULL"
        )
        .withColumn("lane", F.spark_partition_id() % _MERGE_BUCKETS)
        .groupBy("campaign_id", "lane")
        .agg(
            F.theta_sketch_agg(F.xxhash64("customer_id"), THETA_LG_NOM_ENTRIES).alias(
                "sketch"
            )
        )
        .groupBy("campaign_id")
        .agg(F.theta_union_agg("sketch", THETA_LG_NOM_ENTRIES).alias("sketch"))
    )
    grid_size = math.isqrt(
        _TILES_PER_CORE * sketches.sparkSession.sparkContext.defaultParallelism
    )

    def build_join_side(suffix: str, other_suffix: str) -> DataFrame:
        replicated = sketches.selectExpr(
            f"campaign_id AS campaign_{suffix}",
            f"sketch AS sketch_{suffix}",
            f"theta_sketch_estimate(sketch) AS reach_{suffix}",
            f"pmod(hash(campaign_id), {grid_size}) AS tile_{suffix}",
            f"explode(sequence(0, {grid_size - 1})) AS tile_{other_suffix}",
        )
        return replicated.repartition(grid_size**2, "tile_a", "tile_b")

    return (
        build_join_side("a", "b")
        .join(build_join_side("b", "a").hint("merge"), ["tile_a", "tile_b"])
        .filter("campaign_a < campaign_b")
        .withColumn(
            "shared",
            F.theta_sketch_estimate(F.theta_intersection("sketch_a", "sketch_b")),
        )
        .selectExpr(
            "campaign_a",
            "campaign_b",
            "reach_a",
            "reach_b",
            "least(shared, reach_a, reach_b) AS shared_customers",
        )
    )


def estimate_metric_quantiles(
    customers: DataFrame,
    metrics: DataFrame,
    percentiles: Sequence[int] = (10, 25, 50, 75, 90, 99),
) -> DataFrame:
    """Estimate percentiles of the main metrics per plan. Each estimate is an observed value."""
    stack_args = ", ".join(f"'{name}', double({name})" for name in QUANTILE_METRICS)
    probabilities = [percentile / 100 for percentile in percentiles]
    return (
        unique_customers(customers.select("customer_id", "subscription_plan"))
        .join(metrics, "customer_id")
        .selectExpr(
            "subscription_plan",
            f"stack({len(QUANTILE_METRICS)}, {stack_args}) AS (metric_name, value)",
        )
        .filter("value IS NOT NULL")
        .groupBy("subscription_plan", "metric_name")
        .agg(
            F.count("*").alias("value_count"),
            F.percentile_approx("value", probabilities, QUANTILE_ACCURACY).alias(
                "estimates"
            ),
        )
        .select(
            "*",
            F.posexplode(F.lit(list(percentiles))).alias("position", "percent_point"),
        )
        .selectExpr(
            "subscription_plan",
            "metric_name",
            "percent_point",
            "value_count",
            "estimates[position] AS estimate",
        )
    )


def find_heavy_hitters(events: DataFrame, share_denominator: int = 500) -> DataFrame:
    """Return event counts for customers with at least ``1 / share_denominator`` of all events.

    The first pass counts events in a fixed number of hash buckets. A heavy hitter's bucket
    must also meet the threshold, so the second pass counts only the ids in those few
    buckets, and most ids are never shuffled. See Fang et al., "Computing Iceberg
    Queries Efficiently" (VLDB 1998).
    """
    bucketed_ids = events.filter("customer_id IS NOT NULL").selectExpr(
        "customer_id",
        f"pmod(xxhash64(customer_id), {share_denominator * _BUCKETS_PER_HEAVY_HITTER}) AS bucket",
    )
    bucket_counts = bucketed_ids.groupBy("bucket").count()
    meets_threshold = F.col("count") * share_denominator >= F.col("total_events")

    # At most ``share_denominator`` buckets can meet the threshold, which bounds the broadcast size.
    heavy_buckets = bucket_counts.withColumn(
        "total_events", bucket_counts.agg(F.sum("count")).scalar()
    ).filter(meets_threshold)
    return (
        bucketed_ids.join(F.broadcast(heavy_buckets.drop("count")), "bucket")
        .groupBy("customer_id", "total_events")
        .count()
        .filter(meets_threshold)
        .selectExpr("customer_id", "`count` AS estimated_events", "total_events")
    )
