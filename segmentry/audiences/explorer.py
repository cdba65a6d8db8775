"""Filtering and summarising the eligible audience."""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from segmentry.functions.measures import rate, explode_segment_flags
from segmentry.functions.text import quoted
from segmentry.operators.frames import append_null_row
from segmentry.schemas import OPEN_RATE, SEGMENT_FLAGS, SEGMENT_LABELS, SEGMENTS

FACETS = ("subscription_plan", "subscription_status")
DISPLAY_COLUMNS = (
    "customer_id",
    "email",
    *FACETS,
    OPEN_RATE,
    "logins_last_30_days",
    "active_days_last_14_days",
    *SEGMENT_FLAGS,
)

# Thresholds for the explorer's minimum open rate filter, in percent.
OPEN_PERCENT_STEPS = range(0, 101, 5)

# Additive aggregates, so KPIs can be rolled up across any set of groups.
_AGGREGATES = {
    "customers": "count(*)",
    "open_rates": f"sum({OPEN_RATE})",
    "premium_customers": "count_if(subscription_plan = 'premium')",
    "active_days": "sum(active_days_last_14_days)",
}


@dataclass(frozen=True)
class AudienceFilter:
    """Filter criteria for eligible customers.

    Null values never match. Leaving ``plans`` or ``statuses`` unset matches
    all non-null values, while an empty list matches no rows.
    """

    segment: str | None = None
    plans: Sequence[str] | None = None
    statuses: Sequence[str] | None = None
    min_open_rate: float = 0.0

    def __post_init__(self):
        if self.segment not in (None, *SEGMENTS):
            raise ValueError(
                f"unknown segment {self.segment!r}; choose from {SEGMENTS}"
            )

    def apply(self, customers: DataFrame) -> DataFrame:
        """Return the rows of a mart or preview that match this filter."""
        predicate = F.col("is_eligible") & (F.col(OPEN_RATE) >= self.min_open_rate)
        for facet, values in zip(FACETS, (self.plans, self.statuses), strict=True):
            predicate &= (
                F.isnotnull(facet)
                if values is None
                else F.col(facet).isin(list(values))
            )
        if self.segment:
            predicate &= F.col(f"is_{self.segment}")
        return customers.filter(predicate)


def get_audience_records(
    customers: DataFrame, audience_filter: AudienceFilter = AudienceFilter()
) -> DataFrame:
    """Filter customers and select the display columns present in the input."""
    return audience_filter.apply(customers).select(
        [c for c in DISPLAY_COLUMNS if c in customers.columns]
    )


def audience_kpis(audience: DataFrame) -> DataFrame:
    """Compute size, mean open rate, premium share and mean active days, overall and per segment.

    Always returns a row for "all" and for each segment, with zeros for empty groups.
    """
    return (
        _aggregate_totals(audience, *SEGMENT_FLAGS)
        .select("*", explode_segment_flags(with_all=True))
        .groupBy("segment_name")
        .agg(*_kpi_columns("is_member"))
    )


def build_kpi_cube(
    mart: DataFrame, thresholds: Sequence[int] = OPEN_PERCENT_STEPS
) -> DataFrame:
    """Compute audience KPIs for every segment, plan (null for all) and open rate threshold.

    Customers are pre-aggregated by the filter dimensions, so only the small aggregate
    is exploded across filter combinations. Empty combinations are included.
    """
    when_clauses = " ".join(
        f"WHEN {OPEN_RATE} >= {pct} / 100 THEN {pct}"
        for pct in sorted(thresholds, reverse=True)
    )
    group_totals = _aggregate_totals(
        mart.filter("subscription_plan IS NOT NULL"),
        F.col("subscription_plan").alias("plan"),
        F.expr(f"CASE {when_clauses} END AS percent_reached"),
        *SEGMENT_FLAGS,
    )
    return (
        group_totals.select("*", explode_segment_flags(with_all=True))
        .withColumn(
            "subscription_plan", F.expr("explode(array_distinct(array(plan, NULL)))")
        )
        .withColumn(
            "min_open_percent",
            F.expr(f"explode(array({', '.join(map(str, thresholds))}))"),
        )
        .groupBy("segment_name", "subscription_plan", "min_open_percent")
        .agg(*_kpi_columns("is_member AND percent_reached >= min_open_percent"))
    )


def segment_reach(mart: DataFrame) -> DataFrame:
    """Return ``customer_count`` per ``segment_label`` across all eligible customers, unfiltered."""
    counts = [F.expr(f"count_if(is_{segment}) AS {segment}") for segment in SEGMENTS]
    stack_args = ", ".join(
        f"{quoted(label)}, {segment}" for segment, label in SEGMENT_LABELS.items()
    )
    return (
        mart.filter("is_eligible")
        .agg(*counts)
        .selectExpr(
            f"stack({len(SEGMENTS)}, {stack_args}) AS (segment_label, customer_count)"
        )
    )


def get_facet_values(mart: DataFrame, facets: Sequence[str] = FACETS) -> DataFrame:
    """Return eligible customers' distinct non-null facet values, numbered in code point order."""
    position = F.row_number().over(Window.partitionBy("facet").orderBy("facet_value"))
    return (
        mart.filter("is_eligible")
        .unpivot([], list(facets), "facet", "facet_value")
        .filter("facet_value IS NOT NULL")
        .distinct()
        .withColumn("sort_position", position)
    )


def _aggregate_totals(customers: DataFrame, *group_keys: Column | str) -> DataFrame:
    totals = [F.expr(f"{agg_sql} AS {name}") for name, agg_sql in _AGGREGATES.items()]
    return append_null_row(customers.groupBy(*group_keys).agg(*totals))


def _kpi_columns(predicate: str) -> list[Column]:
    totals = {
        name: F.expr(f"sum(IF({predicate}, nvl({name}, 0), 0))") for name in _AGGREGATES
    }
    size = totals["customers"]
    return [
        size.alias("audience_size"),
        rate(totals["open_rates"], size).alias("avg_open_rate"),
        rate(totals["premium_customers"], size).alias("premium_share"),
        rate(totals["active_days"], size).alias("avg_active_days"),
    ]
