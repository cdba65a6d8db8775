"""Business metric expressions shared across reports."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from segmentry.functions.text import quoted_list
from segmentry.schemas import FUNNEL_STAGES, PLANS, SEGMENTS

ALL_SEGMENTS = "all"


def rate(numerator: Column | str, denominator: Column | str) -> Column:
    """Return ``numerator / denominator`` as a double, or 0 for null inputs or division by zero."""
    return F.coalesce(F.try_divide(numerator, denominator), F.lit(0.0))


def is_upgrade(old_plan: Column, new_plan: Column) -> Column:
    """Return whether the new plan is a higher tier. False if either plan is unknown or null."""
    plan_tiers = F.expr(f"array({quoted_list(PLANS)})")
    old_rank = F.array_position(plan_tiers, old_plan)
    new_rank = F.array_position(plan_tiers, new_plan)
    return F.coalesce((old_rank > 0) & (new_rank > old_rank), F.lit(False))


def funnel_counts() -> list[Column]:
    """Return aggregate expressions that count staged interactions at each funnel stage."""
    return [
        F.expr(f"count_if(interaction_type = '{stage}') AS {stage}")
        for stage in FUNNEL_STAGES
    ]


def explode_segment_flags(with_all: bool = False) -> Column:
    """Unpivot the five segment flags into ``(segment_name, is_member)`` rows.

    ``with_all`` adds a segment called "all" that includes every row.
    """
    pairs = [f"'{segment}', is_{segment} IS TRUE" for segment in SEGMENTS]
    if with_all:
        pairs.append(f"'{ALL_SEGMENTS}', true")
    return F.expr(
        f"stack({len(pairs)}, {', '.join(pairs)}) AS (segment_name, is_member)"
    )
