"""Rolling activity and campaign metrics per customer.

Every metric is a fixed-size aggregate, so the logs are partially aggregated before
their single shuffle and high-volume accounts do not skew it. For the same reason,
distinct active dates are tracked in a bitmap.
"""

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass
from datetime import timedelta
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from segmentry.functions.timestamps import (
    TimestampLike,
    timestamp,
    timestamp_sql,
    to_moment,
)
from segmentry.operators.activity import union_activity, prune_dates_before
from segmentry.operators.frames import union_all
from segmentry.operators.profiles import DATED_PROFILE, MetricsProfile
from segmentry.schemas import OPEN_PERCENTAGE, OPEN_RATE
from segmentry.session import materialize
from segmentry.sources.extract import Extract

# Window lengths in days.
RECENT_DAYS = 14
CAMPAIGN_DAYS = 60
TICKET_DAYS = 90

_DATES_PER_WORD = 64
_DATE_BIT = f"shiftleft(1L, pmod(unix_date(to_date(ts)), {_DATES_PER_WORD}))"
_MAXIMA = {
    "last_event_ts": "max(IF(events > 0, ts, NULL))",
    "is_listed": "max(ts IS NULL)",
}


def compute_customer_metrics(
    tables: Extract, anchor: TimestampLike, profile: MetricsProfile = DATED_PROFILE
) -> DataFrame:
    """Compute one row of metrics per distinct customer ID as of ``anchor``."""
    activity_df = union_activity(
        prune_dates_before(tables.events, anchor, profile.visible_days),
        prune_dates_before(tables.interactions, anchor, CAMPAIGN_DAYS),
    )
    return compute_metrics_from_activity(tables.customers, activity_df, anchor, profile)


def compute_metrics_from_activity(
    customers_df: DataFrame,
    activity_df: DataFrame,
    anchor: TimestampLike,
    profile: MetricsProfile = DATED_PROFILE,
) -> DataFrame:
    """Compute customer metrics from event-level activity or daily activity aggregates."""
    totals_df = compute_window_totals(
        append_customer_rows(activity_df, customers_df), anchor, profile
    )
    return finalize_metrics(totals_df.filter("is_listed"), profile)


def metrics_of_variants(
    tables: Extract, anchors: Mapping[MetricsProfile, TimestampLike]
) -> dict[MetricsProfile, DataFrame]:
    """Compute metrics for several profiles, each at its own anchor, in one pass over the logs."""
    if any(profile.visible_days for profile in anchors):
        raise ValueError("only profiles that see all events can share a pass")
    earliest_anchor = min(map(to_moment, anchors.values()))
    interactions_df = prune_dates_before(
        tables.interactions, earliest_anchor, CAMPAIGN_DAYS
    )
    activity_df = append_customer_rows(
        union_activity(tables.events, interactions_df), tables.customers
    )
    variants = [
        _WindowExpressions(partial(_days_before, anchor), profile, _DATE_BIT)
        for profile, anchor in anchors.items()
    ]
    count_exprs = {
        f"{name}_{index}": expr
        for index, windows in enumerate(variants)
        for name, expr in windows.counts().items()
    }
    filtered_df = activity_df.filter(
        " OR ".join(windows.in_sight() for windows in variants)
    )
    totals_df = materialize(
        _aggregate_by_bitmap_word(filtered_df, earliest_anchor, count_exprs).filter(
            "is_listed"
        )
    )

    def finalize_variant(index: int, windows: _WindowExpressions) -> DataFrame:
        variant_df = totals_df.withColumnsRenamed(
            {f"{name}_{index}": name for name in windows.counts()}
        )
        timestamped_df = variant_df.withColumn(
            "as_of_timestamp", F.expr(windows.edge(0))
        )
        return finalize_metrics(timestamped_df, windows.profile)

    return {
        windows.profile: finalize_variant(index, windows)
        for index, windows in enumerate(variants)
    }


def compute_metrics_at_anchors(
    activity_df: DataFrame, anchors: Sequence[TimestampLike], past_only: bool = False
) -> DataFrame:
    """Compute ``DATED_PROFILE`` metrics at several anchors in one pass over the activity.

    ``activity_df`` must include the placeholder rows from ``append_customer_rows``.
    With ``past_only``, recency also ignores events after each anchor. Every row
    is replicated per anchor, so aggregate the activity by day first.
    """
    window_lengths = {
        RECENT_DAYS,
        2 * RECENT_DAYS,
        DATED_PROFILE.login_days,
        CAMPAIGN_DAYS,
        TICKET_DAYS,
    }
    boundary_columns = {0: "as_of_timestamp"} | {
        n: f"since_{n}_days" for n in sorted(window_lengths)
    }

    def build_boundary_struct(anchor: TimestampLike) -> str:
        fields = (
            f"{_days_before(anchor, n)} AS {name}"
            for n, name in boundary_columns.items()
        )
        return f"struct({', '.join(fields)})"

    anchored_df = activity_df.selectExpr("*", f"{_DATE_BIT} AS date_bit").selectExpr(
        "*", f"inline(array({', '.join(map(build_boundary_struct, anchors))}))"
    )
    if past_only:
        anchored_df = anchored_df.filter("ts IS NULL OR ts <= as_of_timestamp")
    windows = _WindowExpressions(
        boundary_columns.__getitem__, DATED_PROFILE, "date_bit"
    )
    group_keys = ["customer_id", "as_of_timestamp"]
    totals_df = _aggregate_totals(
        anchored_df.filter(windows.in_sight()), group_keys, windows.counts() | _MAXIMA
    )
    return finalize_metrics(totals_df.filter("is_listed"))


def append_customer_rows(activity_df: DataFrame, customers_df: DataFrame) -> DataFrame:
    """Append a placeholder row with a null timestamp for each customer row that has an ID.

    The placeholders ensure that customers with no activity get totals, and mark known
    IDs as ``is_listed``, which avoids a join to the customer table.
    """
    return union_all(
        [
            activity_df,
            customers_df.filter("customer_id IS NOT NULL").select("customer_id"),
        ]
    )


def compute_window_totals(
    activity_df: DataFrame,
    anchor: TimestampLike,
    profile: MetricsProfile = DATED_PROFILE,
) -> DataFrame:
    """Compute per-customer window totals as of ``anchor`` from a batch or streaming DataFrame."""
    windows = _WindowExpressions(partial(_days_before, anchor), profile, _DATE_BIT)
    filtered_df = activity_df.filter(windows.in_sight())
    count_exprs = windows.counts()
    timestamp_exprs = {"as_of_timestamp": timestamp_sql(anchor)}
    if not profile.open_ended:
        return _aggregate_totals(
            filtered_df, ["customer_id"], timestamp_exprs | count_exprs | _MAXIMA
        )
    return _aggregate_by_bitmap_word(filtered_df, anchor, count_exprs).withColumn(
        "as_of_timestamp", timestamp(anchor)
    )


def finalize_metrics(
    totals_df: DataFrame, profile: MetricsProfile = DATED_PROFILE
) -> DataFrame:
    """Derive the profile's output columns from the window totals."""
    if profile.elapsed_recency:
        recency = "extract(DAY FROM as_of_timestamp - last_event_ts)"
    else:
        recency = "datediff(as_of_timestamp, last_event_ts)"
    if profile.recency_without_events is not None:
        recency = f"nvl({recency}, {profile.recency_without_events})"
    open_rate = "nvl(try_divide(opened_last_60_days, delivered_last_60_days), 0)"
    derived_exprs = {
        "days_since_last_activity": recency,
        OPEN_RATE: open_rate,
        OPEN_PERCENTAGE: f"round({open_rate} * 100, 2)",
    }
    columns = (
        f"{derived_exprs.get(name, name)} AS {name}" for name in profile.metric_columns
    )
    return totals_df.selectExpr("customer_id", *columns)


@dataclass(frozen=True)
class _WindowExpressions:
    """SQL builder for one anchor's windows. ``edge(n)`` is the anchor minus ``n`` days."""

    edge: Callable[[int], str]
    profile: MetricsProfile
    date_bit: str

    def counts(self) -> dict[str, str]:
        prior_window = (
            f"ts >= {self.edge(2 * RECENT_DAYS)} AND ts < {self.edge(RECENT_DAYS)}"
        )
        return {
            "logins_last_30_days": self._total("logins", self.profile.login_days),
            "logins_last_14_days": self._total("logins", RECENT_DAYS),
            "support_tickets_last_90_days": self._total("tickets", TICKET_DAYS),
            "active_days_last_14_days": self._active_dates(self._trailing(RECENT_DAYS)),
            "active_days_prior_14_days": self._active_dates(prior_window),
            "delivered_last_60_days": self._total("delivered", CAMPAIGN_DAYS),
            "opened_last_60_days": self._total("opened", CAMPAIGN_DAYS),
        }

    def in_sight(self) -> str:
        """Return a predicate for the rows that can affect a metric.

        Unless ``visible_days`` is set, recency uses all events, including those after the anchor.
        """
        event_filter = (
            self._trailing(self.profile.visible_days)
            if self.profile.visible_days
            else "true"
        )
        campaign_filter = f"events = 0 AND {self._trailing(CAMPAIGN_DAYS)}"
        return (
            f"events IS NULL OR (events > 0 AND {event_filter}) OR ({campaign_filter})"
        )

    def _trailing(self, length: int) -> str:
        lower_bound = f"ts >= {self.edge(length)}"
        return (
            lower_bound
            if self.profile.open_ended
            else f"{lower_bound} AND ts <= {self.edge(0)}"
        )

    def _total(self, measure: str, length: int) -> str:
        return f"sum(IF({self._trailing(length)}, {measure}, 0L))"

    def _active_dates(self, window_filter: str) -> str:
        return f"bigint(bit_count(bit_or(IF(events > 0 AND {window_filter}, {self.date_bit}, 0L))))"


def _days_before(anchor: TimestampLike, length: int) -> str:
    return timestamp_sql(to_moment(anchor) - timedelta(days=length))


def _aggregate_by_bitmap_word(
    activity_df: DataFrame, anchor: TimestampLike, count_exprs: dict[str, str]
) -> DataFrame:
    """Compute per-customer totals for open-ended windows that may exceed one bitmap word.

    Each 64-day range from the start of ``anchor``'s recent window uses a separate word.
    """
    window_start = _days_before(anchor, RECENT_DAYS)
    word_index = F.expr(
        f"greatest(datediff(ts, {window_start}), 0) DIV {_DATES_PER_WORD} AS word"
    )
    word_totals_df = _aggregate_totals(
        activity_df, ["customer_id", word_index], count_exprs | _MAXIMA
    )
    sum_exprs = {n: f"sum({n})" for n in count_exprs}
    max_exprs = {n: f"max({n})" for n in _MAXIMA}
    return _aggregate_totals(word_totals_df, ["customer_id"], sum_exprs | max_exprs)


def _aggregate_totals(
    df: DataFrame, group_keys: list[Column | str], agg_exprs: dict[str, str]
) -> DataFrame:
    return df.groupBy(group_keys).agg(
        *(F.expr(f"{sql} AS {name}") for name, sql in agg_exprs.items())
    )
