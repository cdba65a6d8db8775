"""Versioned Parquet tables with atomic commits.

Plain Parquet has no ``MERGE``, and a failed overwrite loses the existing data.
Every write therefore goes to a new subfolder (a "part"), and a numbered manifest
then lists the parts that make up the table. Until that manifest exists, readers
see the previous version. The manifest also holds metadata (``notes``), such as the
last streaming batch ID, so metadata and data are committed atomically.

A table supports one writer at a time. Files are never overwritten or deleted;
``Table.superseded`` lists the paths that a retention job can delete.
"""

import uuid
import zlib
from collections.abc import Callable, Collection, Mapping, Sequence
from dataclasses import asdict, dataclass, field
from typing import Any

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from segmentry.session import cached, unsorted_writes
from segmentry.sources.folders import Folder

VersionMetadata = Mapping[str, Any]

_VERSIONS_DIR = "_versions"

# Number of appended parts in one tier that are compacted into a single part in the next.
# This keeps both the part count and the number of rewrites per row logarithmic.
PARTS_PER_TIER = 8

# Maximum number of keys an incremental table broadcasts to find the rows a batch updates.
BROADCAST_KEYS = 1_000_000

_PARQUET_OPTIONS = {
    "compression": "zstd",
    # Delta-encodes IDs and timestamps, whose cardinality is too high for dictionary encoding.
    "parquet.writer.version": "v2",
    # Row group size: what a writer buffers per open file, and the smallest unit a task can read.
    "parquet.block.size": 8 << 20,
}


@dataclass(frozen=True)
class Version:
    """A table snapshot. Version 0 is the table before its first write."""

    number: int = 0
    parts: Sequence[str] = ()
    schema: dict | None = None
    notes: VersionMetadata = field(default_factory=dict)


class Table:
    """A versioned table whose readers never see a partial write."""

    def __init__(self, folder: Folder):
        self.folder = folder
        self._known = Version()

    def current(self) -> Version:
        """Return the latest version. Numbers are contiguous, so no directory listing is needed."""
        number, step = self._known.number, 1
        while step:
            if self.folder.has(_version_file_name(number + step)):
                number, step = number + step, step * 2
            else:
                step //= 2
        if number != self._known.number:
            self._known = self.version(number)
        return self._known

    def version(self, number: int) -> Version:
        return Version(**self.folder.read_json(_version_file_name(number)))

    def exists(self) -> bool:
        return self.current().schema is not None

    def read(self, parts: Sequence[str] | None = None) -> DataFrame:
        """Read the current snapshot or the given parts. Later writes do not affect the result."""
        version = self.current()
        if version.schema is None:
            raise FileNotFoundError(f"no table has been written at {self.folder.path}")
        schema = StructType.fromJson(version.schema)
        return self.read_parts(version.parts if parts is None else parts, schema)

    def replace(
        self,
        rows: DataFrame,
        notes: VersionMetadata | None = None,
        partition_by: Sequence[str] = (),
    ) -> None:
        """Replace the table's contents with ``rows``, which may be derived from the table."""
        base_version = self.current()
        self.commit(
            base_version, [self.write_part(rows, partition_by)], rows.schema, notes
        )

    def append(self, rows: DataFrame, notes: VersionMetadata | None = None) -> None:
        self._add(self.current(), rows, notes)

    def note(self, **notes: Any) -> None:
        """Commit a metadata-only update."""
        base_version = self.current()
        self.commit(base_version, base_version.parts, None, notes)

    def superseded(self) -> list[str]:
        """List unreferenced folders and files left by earlier versions and aborted writes.

        To retain a part with auxiliary data, record it under the ``side_part`` metadata key.
        """
        version = self.current()
        parent_folders = {part.split("/")[0] for part in version.parts if "/" in part}
        stored_paths = [
            name for name in self.folder.names() if name.startswith("rows_")
        ]
        stored_paths += self._entries_of(parent_folders)
        referenced_paths = {
            *version.parts,
            *parent_folders,
            version.notes.get("side_part"),
        }
        return [
            f"{self.folder.path}/{name}"
            for name in stored_paths
            if name not in referenced_paths
        ]

    def write_part(
        self, rows: DataFrame, partition_by: Sequence[str] = (), prefix: str = "rows"
    ) -> str:
        """Write rows to a new subfolder, which is invisible to readers until committed."""
        part = f"{prefix}_{uuid.uuid4().hex}"
        path = f"{self.folder.path}/{part}"
        writer = rows.write.options(**_PARQUET_OPTIONS)
        if partition_by:
            with unsorted_writes(rows.sparkSession):
                writer.partitionBy(*partition_by).parquet(path)
        else:
            writer.parquet(path)
        return part

    def read_parts(self, parts: Sequence[str], schema: StructType | str) -> DataFrame:
        if not parts:
            return self.folder.spark.createDataFrame([], schema)
        reader = self.folder.spark.read.schema(schema)
        return reader.parquet(*(f"{self.folder.path}/{part}" for part in parts))

    def commit(
        self,
        base_version: Version,
        parts: Sequence[str],
        schema: StructType | None,
        notes: VersionMetadata | None,
    ) -> None:
        """Commit the version after ``base_version``. Fails if another writer committed it first."""
        version = Version(
            number=base_version.number + 1,
            parts=list(parts),
            schema=base_version.schema if schema is None else schema.jsonValue(),
            notes={**base_version.notes, **(notes or {})},
        )
        self.folder.child(_VERSIONS_DIR).write_json(
            f"{version.number:010d}.json", asdict(version)
        )
        self._known = version

    def _add(
        self,
        base_version: Version,
        rows: DataFrame,
        notes: VersionMetadata | None,
        replaced_parts: Collection[str] = (),
    ) -> None:
        """Replace ``replaced_parts`` with ``rows``, compacting full tiers into the same part."""
        folders, tier, full_tiers = (
            {part.split("/")[0] for part in base_version.parts},
            0,
            (),
        )
        while (
            sum(name.startswith(f"rows_{tier}_") for name in folders)
            >= PARTS_PER_TIER - 1
        ):
            tier, full_tiers = tier + 1, (*full_tiers, f"rows_{tier}_")
        retained_parts = [
            part
            for part in base_version.parts
            if part not in replaced_parts and not part.startswith(full_tiers)
        ]
        if parts_to_compact := sorted(
            set(base_version.parts) - {*retained_parts, *replaced_parts}
        ):
            rows = self._combine(self.read(parts_to_compact), rows)
        self.commit(
            base_version,
            [*retained_parts, self.write_part(rows, (), f"rows_{tier}")],
            rows.schema,
            notes,
        )

    def _combine(self, existing_df: DataFrame, rows: DataFrame) -> DataFrame:
        return existing_df.unionByName(rows)

    def _entries_of(self, folders: Collection[str]) -> list[str]:
        entries = (
            (parent, name)
            for parent in folders
            for name in self.folder.child(parent).names()
        )
        return sorted(
            f"{parent}/{name}" for parent, name in entries if not name.startswith("_")
        )


class IncrementalTable(Table):
    """A copy-on-write table with one row per key. Upserts rewrite only the affected files.

    ``fold`` aggregates rows to one per value of ``keys``, including null. It must be safe to
    reapply to its own output, like sum, min or last-write-wins. Each part is a single file.
    """

    def __init__(
        self,
        folder: Folder,
        keys: Sequence[str],
        fold: Callable[[DataFrame], DataFrame],
    ):
        super().__init__(folder)
        self.keys, self.fold = keys, fold

    def append(self, rows: DataFrame, notes: VersionMetadata | None = None) -> None:
        """Upsert ``rows`` using ``fold``. Only key columns are read from files with no match."""
        base_version = self.current()
        with cached(self.fold(rows)) as aggregated_df:
            if not base_version.parts:
                self._add(base_version, aggregated_df, notes)
                return
            existing_keys_df = self.read().select(
                *self.keys, F.crc32("_metadata.file_name").alias("_file")
            )
            with cached(
                self._matching(existing_keys_df, aggregated_df)
            ) as matched_keys_df:
                affected_files = self._files_of(matched_keys_df)
                merged_df = (
                    self._merged(
                        self.read(affected_files), aggregated_df, matched_keys_df
                    )
                    if affected_files
                    else aggregated_df
                )
                self._add(base_version, merged_df, notes, affected_files)

    def commit(
        self,
        base_version: Version,
        parts: Sequence[str],
        schema: StructType | None,
        notes: VersionMetadata | None,
    ) -> None:
        files = [part for part in parts if "/" in part]
        super().commit(
            base_version,
            files + self._entries_of(set(parts) - set(files)),
            schema,
            notes,
        )

    def _combine(self, existing_df: DataFrame, rows: DataFrame) -> DataFrame:
        return self.fold(existing_df.unionByName(rows))

    def _merged(
        self, existing_df: DataFrame, batch_df: DataFrame, matched_keys_df: DataFrame
    ) -> DataFrame:
        """Merge a batch with existing rows. If few keys match, only their rows are shuffled."""
        if matched_keys_df.count() > min(BROADCAST_KEYS, existing_df.count() // 2):
            return self._combine(existing_df, batch_df)
        combined_df = existing_df.unionByName(batch_df)
        keys_df = F.broadcast(matched_keys_df.select(*self.keys))
        aggregated_df = self.fold(self._matching(combined_df, keys_df))
        return self._matching(combined_df, keys_df, "left_anti").unionByName(
            aggregated_df
        )

    def _matching(
        self, rows: DataFrame, other_df: DataFrame, how: str = "left_semi"
    ) -> DataFrame:
        join_conditions = [
            F.col(f"own.{key}").eqNullSafe(F.col(f"other.{key}")) for key in self.keys
        ]
        return rows.alias("own").join(other_df.alias("other"), join_conditions, how)

    def _files_of(self, matched_keys_df: DataFrame) -> list[str]:
        """Return the files that contain the matched keys.

        File names are shuffled as checksums. A collision only causes an unnecessary rewrite.
        """
        checksums = {
            checksum
            for (checksum,) in matched_keys_df.select("_file").distinct().collect()
        }
        parts = self.current().parts
        return [
            part
            for part in parts
            if zlib.crc32(part.split("/")[1].encode()) in checksums
        ]


def _version_file_name(number: int) -> str:
    return f"{_VERSIONS_DIR}/{number:010d}.json"
