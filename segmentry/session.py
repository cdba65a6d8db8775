"""Spark session configuration, shared scratch storage and concurrent job execution."""

import re
import tempfile
import threading
from collections.abc import Callable, Iterable, Iterator, Mapping
from concurrent.futures import ThreadPoolExecutor
from contextlib import AbstractContextManager, ExitStack, contextmanager
from math import ceil
from pathlib import Path
from typing import TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession

from segmentry.sources.folders import Folder, ScratchFolder

Item = TypeVar("Item")
Result = TypeVar("Result")

# These settings never affect results. They reduce overhead, reuse compiled generated code across
# the many similar plans in a build, and write a log's monthly partitions without a sort.
SETTINGS = {
    "spark.ui.enabled": "false",
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    "spark.sql.artifact.isolation.enabled": "false",
    "spark.sql.codegen.cache.maxEntries": "2000",
    "spark.sql.codegen.useIdInClassName": "false",
    "spark.sql.maxConcurrentOutputFileWriters": "12",
}

_COALESCE_CACHED_PLANS = "spark.sql.optimizer.canChangeCachedPlanOutputPartitioning"
_MAX_CONCURRENT_WRITERS = "spark.sql.maxConcurrentOutputFileWriters"
_INITIAL_PARTITIONS = "spark.sql.adaptive.coalescePartitions.initialPartitionNum"
_TASK_SIZE_KEYS = (
    "spark.sql.files.maxPartitionBytes",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes",
)

# Target number of rows per shuffle partition under ``bounded_tasks``.
ROWS_PER_PARTITION = 500_000

# Enough for a month of daily partitions or five years of monthly partitions.
FOLDERS_PER_TASK = 64

_setting_refcounts: dict[tuple[SparkSession, str], tuple[int, ExitStack]] = {}
_setting_refcounts_lock = threading.RLock()


def build_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a session for the library's jobs. ``master`` defaults to spark-submit's."""
    builder = SparkSession.builder.appName("segmentry").config(
        map={**SETTINGS, **(settings or {})}
    )
    return (builder.master(master) if master else builder).getOrCreate()


def create_scratch_folder(spark: SparkSession) -> ScratchFolder:
    """Create a temporary folder shared by all executors and deleted on application exit.

    The folder is created under ``spark.checkpoint.dir``. That setting is optional only in
    local mode, which falls back to the system temporary directory.
    """
    base_dir = (
        spark.conf.get("spark.checkpoint.dir", None)
        or spark.sparkContext.getCheckpointDir()
    )
    if not base_dir:
        if not spark.sparkContext.master.startswith("local"):
            raise RuntimeError(
                "set spark.checkpoint.dir to a folder that all executors share"
            )
        base_dir = Path(tempfile.gettempdir()).as_uri()
    return ScratchFolder(Folder(spark, base_dir))


def materialize(rows: DataFrame) -> DataFrame:
    """Write ``rows`` to shared scratch storage and read them back.

    This truncates the lineage in a way that survives executor loss, and gives the
    planner accurate size statistics.
    """
    path = create_scratch_folder(rows.sparkSession).child("rows").path
    rows.write.parquet(path)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Eagerly cache ``rows`` so the planner knows their size, and unpersist on exit."""
    with setting(rows.sparkSession, _COALESCE_CACHED_PLANS, "true"):
        rows.persist()
    try:
        rows.count()
        yield rows
    finally:
        rows.unpersist()


def run_concurrently(
    spark: SparkSession, work: Callable[[Item], Result], items: Iterable[Item]
) -> list[Result]:
    """Call ``work`` on all items concurrently so that their Spark jobs share the cluster.

    All calls finish before the first failure, if any, is raised.
    """
    items = list(items)
    if len(items) <= 1:
        return [work(item) for item in items]
    with ThreadPoolExecutor(len(items)) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(work), item) for item in items
        ]
    return [future.result() for future in futures]


@contextmanager
def setting(spark: SparkSession, key: str, value: str) -> Iterator[None]:
    """Temporarily override a session setting, restoring it on exit."""
    previous_value = spark.conf.get(key, None)
    spark.conf.set(key, value)
    try:
        yield
    finally:
        if previous_value is None:
            spark.conf.unset(key)
        else:
            spark.conf.set(key, previous_value)


def unsorted_writes(spark: SparkSession) -> AbstractContextManager[None]:
    """Temporarily enable concurrent output writers so that partitioned writes skip the sort.

    By default a task first sorts all its rows, which can spill to disk. Within this context it
    sorts only the rows remaining once it has at least ``FOLDERS_PER_TASK`` files open.
    """
    max_writers = max(FOLDERS_PER_TASK, int(spark.conf.get(_MAX_CONCURRENT_WRITERS)))
    return _shared_setting(spark, _MAX_CONCURRENT_WRITERS, str(max_writers))


@contextmanager
def bounded_tasks(
    spark: SparkSession, task_bytes: int, row_count: int = 0
) -> Iterator[None]:
    """Temporarily cap task size so that the number of tasks scales with the input.

    Each task reads at most about ``task_bytes`` of file or shuffle data, and shuffles have
    enough partitions for ``row_count`` rows. A smaller task size set by the session or by a
    concurrent context takes precedence.
    """
    with ExitStack() as stack:
        with _setting_refcounts_lock:
            overrides = {
                key: min(task_bytes, _to_bytes(spark.conf.get(key)))
                for key in _TASK_SIZE_KEYS
            }
            shuffle_partitions = spark.conf.get("spark.sql.shuffle.partitions")
            initial_partitions = int(
                spark.conf.get(_INITIAL_PARTITIONS, shuffle_partitions)
            )
            overrides[_INITIAL_PARTITIONS] = max(
                initial_partitions, ceil(row_count / ROWS_PER_PARTITION)
            )
            for key, value in overrides.items():
                stack.enter_context(_shared_setting(spark, key, str(value)))
        yield


def _to_bytes(size: str) -> int:
    number, unit = re.fullmatch(r"(\d+)([kmgtp]?)b?", size.strip().lower()).groups()
    return int(number) * 1024 ** "bkmgtp".index(unit or "b")


@contextmanager
def _shared_setting(spark: SparkSession, key: str, value: str) -> Iterator[None]:
    """Apply a reference-counted ``setting``, restored when the last concurrent context exits."""
    with _setting_refcounts_lock:
        refcount, restore_stack = _setting_refcounts.get((spark, key), (0, ExitStack()))
        if not refcount or spark.conf.get(key) != value:
            restore_stack.enter_context(setting(spark, key, value))
        _setting_refcounts[spark, key] = refcount + 1, restore_stack
    try:
        yield
    finally:
        with _setting_refcounts_lock:
            refcount, restore_stack = _setting_refcounts.pop((spark, key))
            if refcount > 1:
                _setting_refcounts[spark, key] = refcount - 1, restore_stack
            else:
                restore_stack.close()
