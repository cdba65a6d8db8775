"""CSV exports for campaign tools and audience loading for the explorer.

An export folder contains only complete, current files, giving downstream tools a stable
path. Staged drafts and replaced exports are stored in a sibling ``_<name>.history`` folder.
"""

import uuid
from collections.abc import Sequence
from dataclasses import dataclass
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from segmentry.audiences.explorer import AudienceFilter
from segmentry.functions.timestamps import TimestampLike, to_midnight
from segmentry.operators.frames import create_literal_df
from segmentry.operators.segments import explode_memberships, preview_segments
from segmentry.schemas import MART_COLUMNS
from segmentry.sources.csv_files import read_csv, write_csv
from segmentry.sources.extract import Extract
from segmentry.sources.folders import Folder
from segmentry.sources.tables import Table

_LAYOUT_FILE = "_layout.json"


class _ExportTarget:
    """An output folder for external consumers, with a sibling history folder for staging."""

    def __init__(self, spark: SparkSession, path: str):
        self.folder = Folder(spark, path)
        self._name, self._parent = self.folder.absolute().name, self.folder.parent
        self._history = self._parent.child(f"_{self._name}.history")

    def superseded(self) -> list[str]:
        """Return the paths of replaced exports and orphaned drafts for retention cleanup."""
        return [f"{self._history.path}/{name}" for name in self._history.names()]

    def draft(self, df: DataFrame, partition_by: Sequence[str] = ()) -> str:
        """Stage CSV with headers outside the export folder and return the draft's name."""
        draft_name = f"{self._history.name}/draft_{uuid.uuid4().hex}"
        draft_folder = self._parent.child(draft_name)
        write_csv(df, draft_folder.path, partition_by)
        draft_folder.write_json(
            _LAYOUT_FILE, {"columns": dict(df.dtypes), "entries": draft_folder.names()}
        )
        return draft_name


class CsvExport(_ExportTarget):
    """CSV files at a fixed path, fully replaced by each export.

    The previous export is archived in the history folder. If the target contains files
    not written by an export, it is left untouched and the export fails.
    """

    def replace(self, df: DataFrame, partition_by: Sequence[str] = ()) -> "CsvExport":
        self._require_own_files()
        self.publish(self.draft(df, partition_by))
        return self

    def publish(self, draft_name: str) -> None:
        """Replace the export with a draft. The path is briefly missing between the two renames."""
        self._require_own_files()
        if self.folder.exists():
            self._parent.publish(
                self._name, f"{self._history.name}/replaced_{uuid.uuid4().hex}"
            )
        self._parent.publish(draft_name, self._name)

    def exists(self) -> bool:
        """Return whether an export exists, including one added manually or mid-replacement."""
        if self.folder.exists():
            return self.folder.has(_LAYOUT_FILE) or bool(
                _list_visible_names(self.folder)
            )
        return any(name.startswith("replaced_") for name in self._history.names())

    def read(self) -> DataFrame:
        """Read the exported rows. Manually added files must match the mart schema."""
        spark, layout = self.folder.spark, self._layout()
        if not self.folder.exists():
            raise FileNotFoundError(f"{self.folder.path} is missing; export again")
        if not _list_visible_names(self.folder):
            return create_literal_df(spark, [], layout["columns"])
        return read_csv(spark, self.folder.path, layout["columns"])

    def _layout(self) -> dict:
        if self.folder.has(_LAYOUT_FILE):
            return self.folder.read_json(_LAYOUT_FILE)
        return {"columns": MART_COLUMNS, "entries": []}

    def _require_own_files(self) -> None:
        expected = {_LAYOUT_FILE, "_SUCCESS", *self._layout()["entries"]}
        if unexpected := sorted(set(self.folder.names()) - expected):
            raise ValueError(
                f"{self.folder.path} holds {unexpected[:3]}, which no export wrote"
            )


@dataclass(frozen=True)
class Audience:
    """Eligible customers with their origin (export or preview) and latest as-of timestamp."""

    customers: DataFrame
    origin: str
    data_through: datetime | None


def export_mart(mart: DataFrame, path: str) -> CsvExport:
    """Export all rows and columns as CSV, writing a header even if the mart is empty."""
    return CsvExport(mart.sparkSession, path).replace(mart)


def export_audience(
    mart: DataFrame, audience_filter: AudienceFilter, path: str
) -> CsvExport:
    """Export all columns for the customers that match the filter."""
    return export_mart(audience_filter.apply(mart), path)


def export_channel_lists(channel_lists: DataFrame, path: str) -> CsvExport:
    """Export send lists partitioned by segment and channel, replacing all previous lists."""
    return CsvExport(channel_lists.sparkSession, path).replace(
        channel_lists, ["segment_name", "channel"]
    )


def load_audience(
    spark: SparkSession, export_path: str, raw: Extract, as_of: TimestampLike
) -> Audience:
    """Load eligible customers from a mart export, or compute a preview if no export exists.

    ``export_path`` is a folder written by ``export_mart`` or manually populated with
    CSV. An unreadable export raises an error instead of falling back to the preview.
    """
    export = CsvExport(spark, export_path)
    if not export.exists():
        as_of_ts = to_midnight(as_of)
        return Audience(
            preview_segments(raw, as_of_ts).filter("is_eligible"), "preview", as_of_ts
        )
    exported = export.read()

    # Count every column to force the reader to parse them all, so malformed values fail here.
    column_counts = [f"count({column})" for column in MART_COLUMNS]
    latest_ts = exported.selectExpr("max(as_of_timestamp)", *column_counts).first()[0]
    return Audience(exported.filter("is_eligible"), "export", latest_ts)


class DeltaExport(_ExportTarget):
    """Incremental export of segment additions and removals as numbered deliveries.

    Each delivery is staged as a draft, committed with the resulting membership state, and
    only then published under its number. After a failure, the next run first publishes any
    committed draft, then recomputes uncommitted changes, so none are lost or duplicated.
    """

    def __init__(self, spark: SparkSession, path: str):
        super().__init__(spark, path)
        self._state = Table(self.folder.child("_members"))

    @property
    def last_delivery(self) -> int:
        """The latest delivery number, starting at 1, or 0 before the first delivery."""
        return self._state.current().number

    def location(self, delivery_number: int) -> str:
        """Return the path of a delivery's CSV files, which are partitioned by segment."""
        return f"{self.folder.path}/{_format_delivery_name(delivery_number)}"

    def members(self) -> DataFrame:
        """Return the segment memberships as of the latest delivery."""
        return self._state.read().filter("action != 'remove'").drop("action")

    def export(self, mart: DataFrame) -> DataFrame:
        """Export and return the membership changes between the last delivery and ``mart``."""
        self._publish_recorded()
        base_version = self._state.current()
        new = explode_memberships(mart, "email")
        diff = _diff_memberships(
            self.members() if self._state.exists() else new.filter("false"), new
        )
        part = self._state.write_part(diff)
        delta = self._state.read_parts([part], diff.schema).filter("action != 'keep'")
        draft_name = self.draft(delta, ["segment_name"])
        self._state.commit(base_version, [part], diff.schema, {"draft": draft_name})
        self._publish_recorded()
        return delta

    def superseded(self) -> list[str]:
        committed_path = (
            f"{self._parent.path}/{self._state.current().notes.get('draft')}"
        )
        orphaned_drafts = [
            path for path in super().superseded() if path != committed_path
        ]
        return orphaned_drafts + self._state.superseded()

    def _publish_recorded(self) -> None:
        draft_name = self._state.current().notes.get("draft")
        if draft_name and self._parent.has(draft_name):
            self._parent.publish(
                draft_name, f"{self._name}/{_format_delivery_name(self.last_delivery)}"
            )


def _diff_memberships(old: DataFrame, new: DataFrame) -> DataFrame:
    """Label each membership in either snapshot with its ``action``: add, remove or keep."""
    join_keys = ["segment_name", "customer_id"]
    return (
        old.select(*join_keys, F.struct("email").alias("old"))
        .join(new.select(*join_keys, F.struct("email").alias("new")), join_keys, "full")
        .selectExpr(
            *join_keys,
            """CASE WHEN old IS NULL THEN 'add'
                    WHEN new IS NULL THEN 'remove'
                    ELSE 'keep' END AS action""",
            "IF(new IS NULL, old.email, new.email) AS email",
        )
    )


def _format_delivery_name(delivery_number: int) -> str:
    return f"delivery_{delivery_number:06d}"


def _list_visible_names(folder: Folder) -> list[str]:
    return [name for name in folder.names() if not name.startswith(("_", "."))]
