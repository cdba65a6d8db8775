"""Build models in dependency order, run data quality checks, and resume interrupted builds."""

import hashlib
import logging
import threading
from collections import Counter
from collections.abc import Iterable, Sequence
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F

from segmentry.functions.timestamps import (
    TimestampLike,
    get_current_time,
    to_midnight,
    to_moment,
)
from segmentry.operators.frames import create_literal_df, union_all
from segmentry.plans.marts import DATED_MART, LIVE_MART
from segmentry.plans.models import (
    LEVELS,
    MODELS,
    TABLE_NAMES,
    Model,
    BuildContext,
    staging_name,
    read_models,
)
from segmentry.plans.rules import Rules
from segmentry.quality.checks import get_checks, get_required_tables
from segmentry.quality.report import (
    check_stored_tables,
    build_column_report,
    store_report,
)
from segmentry.schemas import SOURCE_COLUMNS
from segmentry.session import run_concurrently
from segmentry.sources.extract import Extract
from segmentry.sources.raw import load_source_files, read_raw_tables, get_raw_version
from segmentry.sources.warehouse import QUALITY, Warehouse

log = logging.getLogger(__name__)

# A model is BUILT once written; a quality gate then marks it PASSED or FAILED.
BUILT = "built"
PASSED = "passed"
FAILED = "failed"
SKIPPED = "skipped"


@dataclass(frozen=True)
class ModelOutcome:
    """A model's build status. The counts are only populated in a gated build."""

    status: str
    row_count: int | None = None
    failed_checks: int | None = None


@dataclass
class BuildResult:
    """The outcome of each selected model, and the data quality report rows."""

    is_gated: bool
    outcomes: dict[str, ModelOutcome] = field(default_factory=dict)
    report: list[Row] = field(default_factory=list)

    @property
    def failed_checks(self) -> list[Row]:
        return [row for row in self.report if row.status == "fail"]

    @property
    def blocked(self) -> set[str]:
        """Names of the models that failed their quality gate or were skipped."""
        return {
            name
            for name, outcome in self.outcomes.items()
            if outcome.status in (FAILED, SKIPPED)
        }

    @property
    def failed(self) -> bool:
        """Whether a model failed its quality gate or, in an ungated build, any check failed."""
        return bool(self.blocked if self.is_gated else self.failed_checks)


class BuildJournal:
    """Persistent checkpoint of the latest build: its settings, inputs and completed models."""

    def __init__(self, warehouse: Warehouse):
        self._log = warehouse.table(QUALITY, "build_journal")
        self._lock = threading.Lock()

    def begin(self, **settings) -> None:
        self._log.note(settings=settings, inputs=None, complete=[], finished=False)

    def record_inputs(self, versions: dict[str, str]) -> None:
        self._log.note(inputs=versions)

    def record(self, model_name: str) -> None:
        with self._lock:
            self._log.note(complete=[*self.complete, model_name])

    def finish(self) -> None:
        self._log.note(finished=True)

    @property
    def settings(self) -> dict:
        return self._log.current().notes["settings"]

    @property
    def inputs(self) -> dict[str, str] | None:
        """The version of each source that the build stages; ``None`` until they are loaded."""
        return self._log.current().notes["inputs"]

    @property
    def complete(self) -> list[str]:
        return self._log.current().notes["complete"]

    @property
    def is_unfinished(self) -> bool:
        return self._log.current().notes.get("finished") is False


def build(
    warehouse: Warehouse,
    sources: Extract | None = None,
    *,
    as_of: TimestampLike,
    clock: TimestampLike | None = None,
    select: Iterable[str] | None = None,
    allowed_percent: float | None = None,
    check: bool = True,
    rules: Rules | None = None,
    source_folder: str | None = None,
) -> BuildResult:
    """Build models in dependency order. Arguments are validated before anything is written.

    Args:
        sources: the raw tables. Defaults to the warehouse's, including newly landed data.
        as_of: the reporting date for the as-of models.
        clock: the reference time for the live models. Defaults to the current time, read once.
        select: the models to build. The others are read as stored and left untouched.
        allowed_percent: enables the column checks as a quality gate. A model fails when
            a check's failures exceed this percentage of its rows, and all downstream
            models are skipped.
        check: whether to check the built tables and store the report, in an ungated build.
        rules: thresholds, consent purposes and added segments for the selected marts,
            persisted for later builds. By default each mart keeps its existing rules.
        source_folder: a folder of CSV sources to load into the warehouse first.
    """
    as_of = to_midnight(as_of)
    clock = get_current_time(warehouse.spark, clock)
    selected = _resolve_selection(warehouse, select)
    if allowed_percent is not None and allowed_percent < 0:
        raise ValueError("allowed_percent cannot be negative")
    for mart in (LIVE_MART, DATED_MART):
        if rules and mart.name in selected:
            rules.validate(warehouse.spark, mart.profile)
    journal = BuildJournal(warehouse)
    journal.begin(
        as_of=as_of.isoformat(),
        clock=clock.isoformat(),
        selected=selected,
        allowed_percent=allowed_percent,
        check=check,
        rules=rules and rules.as_note(),
        source_folder=source_folder,
    )
    return _execute_build(journal, warehouse, sources)


def build_with_quality_gates(
    warehouse: Warehouse,
    sources: Extract | None = None,
    allowed_percent: float = 0,
    **options,
) -> BuildResult:
    """Run ``build``, checking each model before its dependents. Allows no failures by default."""
    return build(warehouse, sources, allowed_percent=allowed_percent, **options)


def build_from_files(
    warehouse: Warehouse, source_folder: str, **options
) -> BuildResult:
    """Load the five CSV sources in ``source_folder``, then ``build`` from them."""
    return build(warehouse, source_folder=source_folder, **options)


def resume(warehouse: Warehouse, sources: Extract | None = None) -> BuildResult:
    """Resume an interrupted build with its original settings, writing only unfinished models.

    Raises ``ValueError`` if staging is incomplete and a source has changed since the build began.
    """
    journal = BuildJournal(warehouse)
    if not journal.is_unfinished:
        raise ValueError(f"there is no stopped build in {warehouse.root.path}")
    return _execute_build(journal, warehouse, sources)


def describe_models(
    warehouse: Warehouse, names: Sequence[str] = tuple(MODELS)
) -> DataFrame:
    """Return each stored model's layer, materialization, row count and distinct customer count."""
    tables = read_models(warehouse, names)
    keyed_models = {name for name, df in tables.items() if "customer_id" in df.columns}
    customer_ids = union_all(
        df.selectExpr(
            f"{index} AS number",
            f"{'' if name in keyed_models else 'NULL AS'} customer_id",
        )
        for index, (name, df) in enumerate(tables.items())
    )
    counts = customer_ids.groupBy("number").agg(
        F.count("*").alias("rows"), F.count_distinct("customer_id").alias("customers")
    )
    models = create_literal_df(
        warehouse.spark,
        [
            (
                index,
                name,
                MODELS[name].layer,
                MODELS[name].materialization,
                name in keyed_models,
            )
            for index, name in enumerate(tables)
        ],
        {
            "number": "int",
            "model_name": "string",
            "layer": "string",
            "materialization": "string",
            "is_keyed": "boolean",
        },
    )
    return models.join(counts, "number", "left").selectExpr(
        "model_name",
        "layer",
        "materialization",
        "nvl(rows, 0) AS row_count",
        "IF(is_keyed, nvl(customers, 0), NULL) AS customer_count",
    )


def _resolve_selection(warehouse: Warehouse, select: Iterable[str] | None) -> list[str]:
    selected = list(MODELS if select is None else select)
    if unknown := sorted(set(selected) - set(MODELS)):
        raise ValueError(f"unknown models {unknown}; choose from {list(MODELS)}")
    upstream = {dep for name in selected for dep in MODELS[name].needs} - set(selected)
    if missing := sorted(
        n for n in upstream if not warehouse.table(MODELS[n].layer, n).exists()
    ):
        raise ValueError(f"the selection needs {missing}, which have not been built")
    return selected


def _pin_input_versions(
    journal: BuildJournal, warehouse: Warehouse, sources: Extract | None
) -> None:
    """Load the sources and record their versions or, on resume, verify they are unchanged."""
    source_names = [
        name
        for name in SOURCE_COLUMNS
        if staging_name(name) in journal.settings["selected"]
    ]

    def get_version(source: str) -> str:
        if sources is None:
            return get_raw_version(warehouse, source)
        return hashlib.sha256(
            repr(sorted(sources[source].inputFiles())).encode()
        ).hexdigest()

    if journal.inputs is None:
        if folder := journal.settings["source_folder"]:
            load_source_files(warehouse, folder)
        journal.record_inputs({source: get_version(source) for source in source_names})
    elif not set(map(staging_name, source_names)) <= set(journal.complete):
        if changed := [
            source
            for source in source_names
            if get_version(source) != journal.inputs[source]
        ]:
            raise ValueError(
                f"{changed} changed after the stopped build began; build anew"
            )


def _execute_build(
    journal: BuildJournal, warehouse: Warehouse, sources: Extract | None
) -> BuildResult:
    settings = journal.settings
    completed = set(journal.complete)
    as_of = to_moment(settings["as_of"])
    clock = to_moment(settings["clock"])
    _pin_input_versions(journal, warehouse, sources)
    rules = settings["rules"] and Rules(**settings["rules"])
    context = BuildContext(
        warehouse, sources or read_raw_tables(warehouse), as_of, clock, rules
    )
    allowed_percent = settings["allowed_percent"]
    result = BuildResult(is_gated=allowed_percent is not None)

    def write_model(model: Model) -> None:
        model.write(context)
        journal.record(model.name)
        log.info("built %s", model.name)

    for level in LEVELS:
        selected = [model for model in level if model.name in settings["selected"]]
        ready = [model for model in selected if result.blocked.isdisjoint(model.needs)]
        run_concurrently(
            warehouse.spark, write_model, (m for m in ready if m.name not in completed)
        )
        for model in selected:
            result.outcomes[model.name] = ModelOutcome(
                BUILT if model in ready else SKIPPED
            )
        if ready and result.is_gated:
            _run_quality_gate(
                warehouse, [model.name for model in ready], allowed_percent, result
            )

    built_tables = [name for name in TABLE_NAMES if name in result.outcomes]
    if result.is_gated:
        store_report(warehouse, result.report)
    elif settings["check"] and built_tables:
        result.report = check_stored_tables(warehouse, clock, built_tables).rows
    journal.finish()
    if result.failed:
        log.warning(
            "%d of %d checks failed", len(result.failed_checks), len(result.report)
        )
    return result


def _run_quality_gate(
    warehouse: Warehouse,
    names: Sequence[str],
    allowed_percent: float,
    result: BuildResult,
) -> None:
    """Check the models in one dependency level and record their outcomes in ``result``."""
    checks = get_checks(names)
    tables = read_models(warehouse, {*names, *get_required_tables(checks)})
    counts_df = union_all(
        tables[name].selectExpr(f"'{name}' AS name", "count(*) AS size")
        for name in names
    )
    summaries = (
        [counts_df, build_column_report(tables, checks)] if checks else [counts_df]
    )
    counts, *reports = run_concurrently(
        warehouse.spark, lambda df: df.collect(), summaries
    )
    row_counts = dict(counts)
    report = [row for rows in reports for row in rows]
    violations = Counter(
        row.table_name
        for row in report
        if row.failures * 100 > allowed_percent * row_counts[row.table_name]
    )
    result.report += report
    for name in names:
        status = FAILED if violations[name] else PASSED
        result.outcomes[name] = ModelOutcome(status, row_counts[name], violations[name])
