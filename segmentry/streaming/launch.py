"""Start a streaming job by name, using the standard input directory layout."""

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from segmentry.functions.timestamps import TimestampLike
from segmentry.sources.blocklist import Blocklist
from segmentry.sources.raw import read_raw_tables
from segmentry.sources.warehouse import Warehouse
from segmentry.streaming.base import read_feed
from segmentry.streaming.followups import UnopenedDeliveries
from segmentry.streaming.gaps import DormancyAlerts, Visits
from segmentry.streaming.landing import LandedEvents
from segmentry.streaming.mart import SegmentsMart
from segmentry.streaming.summaries import (
    ConsentState,
    EventDedup,
    HourlyFunnel,
    QualityMonitor,
)
from segmentry.streaming.timeliness import Timeliness

STREAM_JOBS = tuple(
    job.name
    for job in (
        LandedEvents,
        EventDedup,
        SegmentsMart,
        HourlyFunnel,
        UnopenedDeliveries,
        ConsentState,
        QualityMonitor,
        Visits,
        DormancyAlerts,
    )
)

_EVENTS = "product_events"
_INTERACTIONS = "campaign_interactions"


def start_stream_job(
    name: str,
    warehouse: Warehouse,
    feeds_dir: str,
    interval: str | None = None,
    as_of: TimestampLike | None = None,
    limits: Timeliness = Timeliness(),
) -> StreamingQuery:
    """Start a job that reads ``<feeds_dir>/<source>``: CSV for landed events, otherwise Parquet.

    Static inputs are the warehouse's raw tables. Customers already erased are filtered out.
    """
    raw_tables = read_raw_tables(warehouse)

    def read_source(source: str) -> DataFrame:
        df = read_feed(warehouse.spark, f"{feeds_dir}/{source}", source)
        return Blocklist(warehouse).screen(df, source)

    match name:
        case LandedEvents.name:
            return LandedEvents(warehouse, interval).start(f"{feeds_dir}/{_EVENTS}")
        case EventDedup.name:
            return EventDedup(warehouse, interval).start(read_source(_EVENTS))
        case SegmentsMart.name if as_of is None:
            raise ValueError(f"{name} needs an as-of date")
        case SegmentsMart.name:
            job = SegmentsMart(warehouse, as_of, interval)
            return job.start(
                read_source(_EVENTS), read_source(_INTERACTIONS), raw_tables
            )
        case HourlyFunnel.name:
            return HourlyFunnel(warehouse, interval).start(read_source(_INTERACTIONS))
        case UnopenedDeliveries.name:
            job = UnopenedDeliveries(warehouse, interval=interval, limits=limits)
            return job.start(read_source(_INTERACTIONS))
        case ConsentState.name:
            job = ConsentState(warehouse, interval)
            return job.start(read_source("consent_registry"), raw_tables.purposes)
        case QualityMonitor.name:
            job = QualityMonitor(warehouse, interval)
            return job.start(
                read_source(_EVENTS), read_source(_INTERACTIONS), raw_tables.customers
            )
        case Visits.name:
            return Visits(warehouse, interval, limits).start(read_source(_EVENTS))
        case DormancyAlerts.name:
            return DormancyAlerts(warehouse, interval=interval, limits=limits).start(
                read_source(_EVENTS)
            )
    raise ValueError(f"unknown stream job {name!r}; choose from {STREAM_JOBS}")
