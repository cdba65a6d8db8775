"""Campaign performance: funnels, matched open rates, click attribution and incremental reach."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from segmentry.functions.measures import funnel_counts, rate
from segmentry.functions.timestamps import days, seconds_between
from segmentry.operators.frames import create_literal_df, union_all
from segmentry.operators.messages import MESSAGE_KEYS, deliveries_and_opens, steps
from segmentry.operators.order_statistics import exact_medians
from segmentry.operators.timeline import as_of_self_join
from segmentry.schemas import FUNNEL_STAGES
from segmentry.session import materialize

_GROUP_KEYS = ["campaign_id", "channel"]


def campaign_funnel(interactions: DataFrame) -> DataFrame:
    """Compute funnel counts, reach and rates per campaign and channel, with subtotals.

    Interactions are pre-aggregated to one row per group and reached customer, then
    repartitioned by customer before being expanded to the four grains. This lets
    each grain count distinct customers without an additional shuffle.
    """
    reached_customer = F.expr(
        "IF(interaction_type = 'delivered', customer_id, NULL) AS reached"
    )
    grains_expr = """stack(4, 'campaign_channel', campaign_id, channel, 'campaign', campaign_id, NULL,
                         'channel', NULL, channel, 'total', NULL, NULL)
                AS (grain, campaign_id, channel)"""
    stage_totals = [F.expr(f"sum({stage}) AS {stage}") for stage in FUNNEL_STAGES]
    return (
        interactions.groupBy(*_GROUP_KEYS, reached_customer)
        .agg(*funnel_counts())
        .repartition("reached")
        .selectExpr(grains_expr, "reached", *FUNNEL_STAGES)
        .groupBy("grain", *_GROUP_KEYS, "reached")
        .agg(*stage_totals)
        .groupBy("grain", *_GROUP_KEYS)
        .agg(*stage_totals, F.count("reached").alias("customers_reached"))
        .withColumns(
            {
                "open_rate": rate("opened", "delivered"),
                "click_rate": rate("clicked", "delivered"),
            }
        )
    )


def compute_matched_open_rates(interactions: DataFrame) -> DataFrame:
    """Compute the open rate and median time to open per campaign and channel.

    Each open is matched to the latest delivery of the same message at or before it.
    Only the first open of a delivery counts, so the rate cannot exceed 1.
    """
    message_events = deliveries_and_opens(interactions)
    opened_ts = F.expr("IF(stage = 'opened', ts, NULL)")
    per_delivery = (
        as_of_self_join(message_events, MESSAGE_KEYS, "stage = 'delivered'")
        .groupBy(*MESSAGE_KEYS, F.col("mark.ts").alias("delivered_ts"))
        .agg(F.min(opened_ts).alias("first_open"), F.count(opened_ts).alias("opens"))
    )
    seconds_to_open = seconds_between(F.col("delivered_ts"), F.col("first_open"))
    latency_histogram = materialize(
        per_delivery.groupBy(*_GROUP_KEYS, seconds_to_open.alias("value")).agg(
            F.expr("count(delivered_ts) AS weight"),
            F.expr("sum(IF(delivered_ts IS NULL, opens, 0)) AS unmatched"),
        )
    )
    return (
        latency_histogram.groupBy(_GROUP_KEYS)
        .agg(
            F.expr("sum(weight) AS deliveries"),
            F.expr("sum(IF(value IS NULL, 0, weight)) AS opened_deliveries"),
            F.expr("sum(unmatched) AS unmatched_opens"),
        )
        .withColumn("open_rate", rate("opened_deliveries", "deliveries"))
        .join(
            exact_medians(latency_histogram.filter("value IS NOT NULL"), _GROUP_KEYS),
            _GROUP_KEYS,
            "left",
        )
        .withColumnRenamed("median", "median_seconds_to_open")
    )


def attribute_to_last_click(
    events: DataFrame, interactions: DataFrame, lookback_days: int = 7
) -> DataFrame:
    """Attribute stream starts to a campaign and channel by last click in the lookback window."""
    stream_starts = events.filter(
        "event_type = 'stream_start' AND customer_id IS NOT NULL AND event_ts IS NOT NULL"
    ).selectExpr("customer_id", "event_ts AS ts")
    clicks = steps(interactions, "clicked").drop("interaction_id")
    return (
        as_of_self_join(
            union_all([stream_starts, clicks]),
            ["customer_id"],
            "stage = 'clicked'",
            _GROUP_KEYS,
        )
        .filter(
            F.isnull("stage") & (F.col("mark.ts") >= F.col("ts") - days(lookback_days))
        )
        .groupBy("mark.campaign_id", "mark.channel")
        .agg(
            F.sum("copies").alias("stream_starts"),
            F.count_distinct("customer_id").alias("customer_count"),
        )
    )


def select_campaigns_by_reach(
    interactions: DataFrame, max_campaigns: int = 10
) -> DataFrame:
    """Greedily select the campaigns that add the most unique openers (maximum coverage).

    Interactions are aggregated once into the distinct sets of campaigns that customers
    opened. Set size is bounded by the number of campaigns, regardless of customer activity.
    Each iteration then scans those sets and shuffles one count per campaign.
    """
    campaign_sets = materialize(
        interactions.filter(
            "interaction_type = 'opened' AND customer_id IS NOT NULL AND campaign_id IS NOT NULL"
        )
        .groupBy("customer_id")
        .agg(F.sort_array(F.collect_set("campaign_id")).alias("campaigns"))
        .groupBy("campaigns")
        .agg(F.count("*").alias("customers"))
    )
    selected_rows, covered_customers = [], 0
    for pick_number in range(1, max_campaigns + 1):
        best = (
            campaign_sets.selectExpr("explode(campaigns) AS campaign_id", "customers")
            .groupBy("campaign_id")
            .agg(F.expr("sum(customers) AS added"))
            .orderBy(F.desc("added"), "campaign_id")
            .first()
        )
        if best is None:
            break
        covered_customers += best.added
        selected_rows.append(
            (pick_number, best.campaign_id, best.added, covered_customers)
        )
        campaign_sets = campaign_sets.filter(
            ~F.array_contains("campaigns", best.campaign_id)
        )
    schema = {
        "pick_number": "int",
        "campaign_id": "string",
        "added_customers": "bigint",
        "covered_customers": "bigint",
    }
    return create_literal_df(interactions.sparkSession, selected_rows, schema)
