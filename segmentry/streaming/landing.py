"""Streaming job that stages product event CSV files as they land."""

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from segmentry.operators.staging import stage_events
from segmentry.session import cached
from segmentry.sources.blocklist import Blocklist
from segmentry.sources.landing import (
    TEXT_OPTIONS,
    classify_lines,
    select_loaded_records,
    add_file_metadata,
    add_line_numbers,
    select_rejected_lines,
)
from segmentry.sources.tables import Table
from segmentry.sources.warehouse import Warehouse
from segmentry.streaming.base import StreamJob, write_once

_SOURCE = "product_events"


class LandedEvents(StreamJob):
    """Appends each new file's valid lines as staged events and quarantines malformed lines.

    Files are read as text and parsed against the declared schema with the same strict
    rules as a batch load, because Spark's CSV reader would accept malformed quoting.
    """

    name = "landed_events"

    def __init__(self, warehouse: Warehouse, interval: str | None = None):
        super().__init__(warehouse, interval)
        self.table = Table(self._folder())
        self.quarantine = Table(self._folder("_quarantine"))

    def start(self, folder: str, max_files: int | None = None) -> StreamingQuery:
        """Stream from ``folder``, up to ``max_files`` per batch. Files must appear atomically."""
        reader = self.spark.readStream.options(**TEXT_OPTIONS)
        if max_files:
            reader = reader.option("maxFilesPerTrigger", max_files)
        return self._launch_batches(
            add_file_metadata(reader.text(folder), _SOURCE), self._take
        )

    def read(self) -> DataFrame:
        return self.table.read()

    def _take(self, lines_df: DataFrame, batch_id: int) -> None:
        with cached(
            classify_lines(add_line_numbers(lines_df), [_SOURCE])
        ) as classified_df:
            events_df = Blocklist(self.warehouse).screen(
                select_loaded_records(classified_df, _SOURCE)
            )
            write_once(self.table, stage_events(events_df), batch_id)
            write_once(self.quarantine, select_rejected_lines(classified_df), batch_id)
