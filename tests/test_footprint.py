"""Test job resource usage: task size, shuffles and output size. All test data is synthetic."""

import re
import uuid
from itertools import takewhile

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from segmentry import session
from segmentry.analytics.jobs import segment_spells
from segmentry.compliance.erasure import ErasureManager
from segmentry.job_inputs import load_staged_extract
from segmentry.plans import backfill, jobs
from segmentry.plans.build import build, build_with_quality_gates, resume
from segmentry.quality.checks import key
from segmentry.quality.profiling import profile_columns
from segmentry.quality.report import build_column_report
from segmentry.reporting_dates import AS_OF, HISTORY_DATES
from segmentry.schemas import SOURCE_COLUMNS
from segmentry.session import FOLDERS_PER_TASK, bounded_tasks, setting, unsorted_writes
from segmentry.sources import blocklist
from segmentry.sources.csv_files import read_csv, write_csv
from segmentry.sources.extract import Extract, read_extract
from segmentry.sources.warehouse import STAGING
from tests.samples import to_multiset, customer, make_extract

MAX_WRITERS_CONF = "spark.sql.maxConcurrentOutputFileWriters"


def capture_query_plans(spark, action):
    """Run ``action`` with Spark's default sort-based writer and return its physical plans."""

    def iter_executions():
        spark.sparkContext._jsc.sc().listenerBus().waitUntilEmpty()
        executions = spark._jsparkSession.sharedState().statusStore().executionsList()
        return (executions.apply(index) for index in reversed(range(executions.size())))

    last_id = next((execution.executionId() for execution in iter_executions()), -1)
    with setting(spark, MAX_WRITERS_CONF, "0"):
        action()
    new_executions = takewhile(
        lambda execution: execution.executionId() > last_id, iter_executions()
    )
    return [execution.physicalPlanDescription() for execution in new_executions]


def detect_write_sorts(plans, partition_column):
    """Return whether each write partitioned by ``partition_column`` sorts on that column."""
    write_plans = [
        plan
        for plan in plans
        if re.search(rf"\[{partition_column}#\d+\], Parquet", plan)
    ]
    return [
        bool(re.search(rf"{partition_column}#\d+ ASC", plan)) for plan in write_plans
    ]


def make_sources_with_events(spark, events_dir, num_events, files=1):
    """Create an extract with ``num_events`` events across 100 customers.

    The events are written to ``files`` Parquet files using Spark's default settings.
    """
    spark.range(num_events, numPartitions=files).selectExpr(
        "format_string('EVT_%010d', id) AS event_id",
        "format_string('CUST_%06d', id % 100) AS customer_id",
        "'login' AS event_type",
        "timestampadd(MILLISECOND, id * 500 + hash(id) % 250, TIMESTAMP_NTZ '2025-06-02') event_ts",
        "'{}' AS event_properties",
    ).write.parquet(str(events_dir))
    base_sources = make_extract(spark, [customer(number) for number in range(100)])
    return Extract.of(
        **{**base_sources, "product_events": spark.read.parquet(str(events_dir))}
    )


def measure_max_stage_tasks(spark, action):
    """Run ``action`` and return the highest task count of any stage.

    Minimum parallelism is set to 1 so Spark does not add tasks just to fill idle cores.
    Each input file carries an open cost of 4 MB.
    """
    job_group_id = uuid.uuid4().hex
    tracker = spark.sparkContext.statusTracker()
    spark.sparkContext.setLocalProperty("spark.jobGroup.id", job_group_id)
    try:
        with (
            setting(spark, "spark.sql.files.minPartitionNum", "1"),
            setting(spark, "spark.sql.shuffle.partitions", "1"),
        ):
            capture_query_plans(spark, action)
    finally:
        spark.sparkContext.setLocalProperty("spark.jobGroup.id", None)
    job_infos = map(tracker.getJobInfo, tracker.getJobIdsForGroup(job_group_id))
    stages = (
        tracker.getStageInfo(stage_id) for job in job_infos for stage_id in job.stageIds
    )
    return max(stage.numTasks for stage in stages if stage)


def parquet_bytes(root_dir, table_glob):
    return sum(
        file.stat().st_size for file in root_dir.glob(f"{table_glob}/**/*.parquet")
    )


@pytest.mark.parametrize("scale", ["sf0.001", "sf0.01"])
def test_daily_metrics_partition_size_is_bounded(spark, data_root, monkeypatch, scale):
    monkeypatch.setattr(backfill, "ROWS_PER_TASK", 1_500)
    history_df = backfill.compute_daily_metrics(
        load_staged_extract(spark, f"{data_root}/{scale}"), *HISTORY_DATES
    )
    assert max(to_multiset(history_df.select(F.spark_partition_id())).values()) < 2_500


def test_segment_spells_does_not_shuffle_daily_history(spark, awkward_dir, capsys):
    with setting(spark, "spark.sql.autoBroadcastJoinThreshold", "-1"):
        segment_spells(spark, awkward_dir).explain("formatted")
    plan = capsys.readouterr().out
    assert not re.search(r"\) (Exchange|Sort)\nInput .*as_of_timestamp", plan)


def test_backfill_writes_date_partitions_without_sorting(spark, awkward_dir):
    plans = capture_query_plans(
        spark, lambda: jobs.metrics_backfill(spark, awkward_dir)
    )
    assert detect_write_sorts(plans, "as_of_date") == [False]


def test_overlapping_unsorted_writes_restore_config_after_last_exit(spark):
    first_context = unsorted_writes(spark)
    second_context = unsorted_writes(spark)
    with setting(spark, MAX_WRITERS_CONF, "0"):
        first_context.__enter__()
        with second_context:
            first_context.__exit__(None, None, None)
            assert int(spark.conf.get(MAX_WRITERS_CONF)) > backfill.DATES_PER_PASS
        assert spark.conf.get(MAX_WRITERS_CONF) == "0"


def test_concurrent_gated_builds_stage_logs_without_sorting(spark, awkward_dir):
    plans = capture_query_plans(spark, lambda: jobs.gated_build(spark, awkward_dir))
    assert detect_write_sorts(plans, "log_month") == [False] * 4


def test_resumed_build_stages_events_without_sorting(
    spark, warehouse, awkward_dir, monkeypatch
):
    def raise_interrupted(*_):
        raise InterruptedError

    sources = read_extract(spark, awkward_dir)
    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(warehouse, "replace", raise_interrupted)
        build(
            warehouse, sources, as_of=AS_OF, select=["stg_product_events"], check=False
        )
    plans = capture_query_plans(spark, lambda: resume(warehouse, sources))
    assert detect_write_sorts(plans, "log_month") == [False]


def test_erasure_rewrites_staged_events_without_sorting(spark, warehouse, awkward_dir):
    sources = read_extract(spark, awkward_dir)
    build(warehouse, sources, as_of=AS_OF, select=["stg_product_events"], check=False)
    erasure_ids_df = sources.events.agg(F.max("customer_id").alias("customer_id"))
    plans = capture_query_plans(
        spark, lambda: ErasureManager(warehouse).erase(erasure_ids_df)
    )
    assert detect_write_sorts(plans, "log_month") == [False]


def test_csv_compression_preserves_rows_and_reduces_size_threefold(
    spark, data_root, tmp_path
):
    events_df = read_extract(spark, f"{data_root}/sf0.001").events
    sizes, loaded_rows = {}, {}
    for compressed in (False, True):
        output_dir = tmp_path / str(compressed)
        write_csv(events_df, str(output_dir), compressed=compressed)
        sizes[compressed] = sum(
            file.stat().st_size for file in output_dir.glob("part-*")
        )
        loaded_rows[compressed] = to_multiset(
            read_csv(spark, str(output_dir), SOURCE_COLUMNS["product_events"])
        )
    assert loaded_rows[True] == loaded_rows[False]
    assert sizes[True] < sizes[False] / 3


def test_build_with_checks_stages_both_logs_without_sorting(
    spark, warehouse, awkward_dir
):
    sources = read_extract(spark, awkward_dir)
    model_names = ["stg_customers", "stg_product_events", "stg_campaign_interactions"]
    plans = capture_query_plans(
        spark, lambda: build(warehouse, sources, as_of=AS_OF, select=model_names)
    )
    assert detect_write_sorts(plans, "log_month") == [False] * 2


def test_rule_change_stages_logs_once_without_sorting(spark, awkward_dir):
    plans = capture_query_plans(
        spark, lambda: jobs.mart_rule_change(spark, awkward_dir)
    )
    assert detect_write_sorts(plans, "log_month") == [False] * 2


def test_events_are_staged_without_sorting(spark, awkward_dir):
    plans = capture_query_plans(spark, lambda: jobs.stage_events(spark, awkward_dir))
    assert detect_write_sorts(plans, "log_month") == [False]


def test_write_preserves_rows_when_partitions_exceed_max_writers(spark, warehouse):
    month_expr = (
        f"add_months(DATE '2001-01-01', int(id % {FOLDERS_PER_TASK + 6})) AS log_month"
    )
    df = spark.range(500, numPartitions=1).selectExpr("id", month_expr)
    assert to_multiset(warehouse.replace(STAGING, "log", df)) == to_multiset(df)


def test_gated_build_output_is_smaller_than_default_parquet(spark, warehouse, tmp_path):
    sources = make_sources_with_events(spark, tmp_path / "given", 50_000)
    model_names = ["stg_customers", "stg_product_events"]
    result = build_with_quality_gates(
        warehouse, sources, as_of=AS_OF, select=model_names
    )
    assert result.outcomes["stg_product_events"].row_count == 50_000
    stored_bytes = parquet_bytes(tmp_path, "**/stg_product_events")
    assert 0 < stored_bytes < 0.7 * parquet_bytes(tmp_path, "given")


def test_restaged_events_are_delta_encoded_and_smaller_than_zstd_alone(
    spark, warehouse, tmp_path
):
    sources = make_sources_with_events(spark, tmp_path / "given", 50_000)
    sources.events.write.parquet(str(tmp_path / "compressed"), compression="zstd")
    for _ in range(2):
        build(
            warehouse, sources, as_of=AS_OF, select=["stg_product_events"], check=False
        )
    staged_df = warehouse.read(STAGING, "stg_product_events").drop("log_month")
    assert to_multiset(staged_df) == to_multiset(sources.events)
    bytes_per_version = parquet_bytes(tmp_path, "**/stg_product_events") / 2
    assert 0 < bytes_per_version < parquet_bytes(tmp_path, "compressed")
    for file in tmp_path.glob("**/stg_product_events/**/*.parquet"):
        get_column_metadata = pq.read_metadata(file).row_group(0).column
        assert (
            "DELTA_BYTE_ARRAY"
            in get_column_metadata(staged_df.columns.index("event_id")).encodings
        )
        assert (
            "DELTA_BINARY_PACKED"
            in get_column_metadata(staged_df.columns.index("event_ts")).encodings
        )


@pytest.mark.parametrize("too_many", [False, True])
def test_erasure_shuffles_events_only_when_ids_exceed_broadcast_limit(
    spark, warehouse, tmp_path, monkeypatch, too_many
):
    if too_many:
        monkeypatch.setattr(blocklist, "BROADCAST_KEYS", 9)
    events_df = make_sources_with_events(spark, tmp_path / "given", 1_000).events
    warehouse.replace(STAGING, "stg_product_events", events_df)
    should_erase = F.col("customer_id") < "CUST_000010"
    with setting(spark, "spark.sql.autoBroadcastJoinThreshold", "-1"):
        plans = capture_query_plans(
            spark,
            lambda: ErasureManager(warehouse).erase(events_df.filter(should_erase)),
        )
    assert (
        any(re.search(r"\) Exchange\nInput .*event_id", plan) for plan in plans)
        == too_many
    )
    assert to_multiset(warehouse.read(STAGING, "stg_product_events")) == to_multiset(
        events_df.filter(~should_erase)
    )


def test_profiling_splits_large_table_into_small_tasks(spark, tmp_path):
    events_df = make_sources_with_events(
        spark, tmp_path / "given", 640, files=32
    ).events
    profile_rows = []
    assert (
        measure_max_stage_tasks(
            spark,
            lambda: profile_rows.extend(profile_columns({"e": events_df}).collect()),
        )
        == 16
    )
    distinct_counts = {row.column_name: row.distinct_count for row in profile_rows}
    assert (distinct_counts["event_id"], distinct_counts["customer_id"]) == (640, 100)


def test_large_output_file_is_splittable(spark, warehouse):
    df = spark.range(400_000, numPartitions=1).selectExpr(
        "unhex(sha2(string(id), 512)) AS noise"
    )
    stored_df = warehouse.replace(STAGING, "noise", df)
    with bounded_tasks(spark, 8 << 20):
        partition_sizes = stored_df.groupBy(F.spark_partition_id()).count().collect()
    assert max(size for _, size in partition_sizes) < 300_000


def test_overlapping_bounded_tasks_apply_strictest_limit_and_restore_config(spark):
    max_bytes_conf = "spark.sql.files.maxPartitionBytes"
    initial_partitions_conf = (
        "spark.sql.adaptive.coalescePartitions.initialPartitionNum"
    )

    def get_current_config():
        return spark.conf.get(max_bytes_conf), spark.conf.get(
            initial_partitions_conf, None
        )

    with setting(spark, max_bytes_conf, "2k"):
        loose_context = bounded_tasks(spark, 4096)
        loose_context.__enter__()
        assert get_current_config() == ("2048", "8")
        with bounded_tasks(spark, 1024, 20 * session.ROWS_PER_PARTITION):
            loose_context.__exit__(None, None, None)
            with bounded_tasks(spark, 4096):
                assert get_current_config() == ("1024", "20")
        assert get_current_config() == ("2k", None)


def test_key_checks_limit_scan_and_shuffle_partition_sizes(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(session, "ROWS_PER_PARTITION", 100)
    events_df = make_sources_with_events(
        spark, tmp_path / "given", 1_200, files=32
    ).events
    failure_counts = {}

    def run_checks():
        checks = [*key("log", "event_id"), *key("log", "customer_id")]
        for row in (
            build_column_report({"log": events_df}, checks)
            .filter("failures > 0")
            .collect()
        ):
            failure_counts[row.check_name, row.column_name] = row.failures

    assert measure_max_stage_tasks(spark, run_checks) == 8
    assert re.search(
        r"hashpartitioning\(\S+ value#\d+, 12\)",
        "".join(capture_query_plans(spark, run_checks)),
    )
    assert failure_counts == {("unique", "customer_id"): 100}


def test_rule_change_scales_shuffle_partitions_with_customer_count(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(session, "ROWS_PER_PARTITION", 5)
    for source, df in make_sources_with_events(spark, tmp_path / "given", 200).items():
        df.write.parquet(str(tmp_path / f"{source}.parquet"))
    plans = capture_query_plans(
        spark, lambda: jobs.mart_rule_change(spark, str(tmp_path))
    )
    assert set(
        re.findall(r"hashpartitioning\(customer_id#\d+, (\d+)\)", "".join(plans))
    ) == {"20"}


@pytest.mark.parametrize("files", [16, 32])
def test_event_staging_scales_task_count_with_input_size(spark, tmp_path, files):
    make_sources_with_events(
        spark, tmp_path / "product_events.parquet", 10 * files, files
    )
    assert (
        measure_max_stage_tasks(spark, lambda: jobs.stage_events(spark, str(tmp_path)))
        == files // 4
    )
