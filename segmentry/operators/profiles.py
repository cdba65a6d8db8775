"""Configuration profiles for the dated, live and preview customer metrics."""

from dataclasses import dataclass

from segmentry.schemas import METRIC_COLUMNS, OPEN_PERCENTAGE


@dataclass(frozen=True)
class MetricsProfile:
    """Settings that let all variants share one implementation of the metrics and rules.

    Attributes:
        open_ended: trailing windows have no upper bound, so rows after the anchor are included.
        visible_days: if set, limits events to a lookback of this many days ending at the anchor.
        login_days: the window length in days for ``logins_last_30_days``.
        elapsed_recency: recency counts whole 24-hour periods, not calendar dates.
        recency_without_events: the default recency for a customer with no events in range.
        engagement_metric: the metric used by the high-value rule.
        omits: metric columns excluded from the variant's output.
    """

    open_ended: bool = False
    visible_days: int | None = None
    login_days: int = 30
    elapsed_recency: bool = False
    recency_without_events: int | None = None
    engagement_metric: str = "logins_last_14_days"
    omits: tuple[str, ...] = ()

    @property
    def metric_columns(self) -> list[str]:
        return [name for name in METRIC_COLUMNS if name not in self.omits]


# Metrics as of a configured date. This is the default everywhere because it is reproducible.
DATED_PROFILE = MetricsProfile()

# Metrics as of the current time.
LIVE_PROFILE = MetricsProfile(
    open_ended=True,
    engagement_metric="active_days_last_14_days",
    omits=("as_of_timestamp", "logins_last_14_days"),
)

# Metrics for the audience explorer preview, computed from the raw sources.
PREVIEW_PROFILE = MetricsProfile(
    visible_days=90,
    login_days=90,
    elapsed_recency=True,
    recency_without_events=999,
    omits=(OPEN_PERCENTAGE,),
)
