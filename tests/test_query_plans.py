"""Tests for the physical plan properties that determine how jobs scale."""

import re
from collections import Counter

import pytest
from pyspark.sql import DataFrameWriter
from pyspark.sql import functions as F

from segmentry.cli import discover_jobs
from segmentry.job_inputs import current_mart
from segmentry.operators.metrics import compute_customer_metrics
from segmentry.operators.segments import customer_segments
from segmentry.operators.staging import stage
from segmentry.plans.build import build_from_files
from segmentry.plans.models import STAGING_MODELS, read_staging_tables
from segmentry.schemas import LOG_DATE
from segmentry.session import setting
from segmentry.sources.csv_files import write_csv
from segmentry.sources.warehouse import STAGING
from tests.samples import (
    ANCHOR,
    ago,
    to_multiset,
    customer,
    make_extract,
    make_interaction,
)

# Jobs whose work is fully captured by the query plans of their result and the tables they write.
DECLARED_JOBS = """
    audience_facets audience_kpis campaign_funnel click_attribution cohort_retention
    consent_changes consent_coverage consent_id_audit contact_pressure dq_not_null
    dq_relationships dq_unique eligibility_reasons profile_changes segment_overlap
    segment_response segment_spells segments_as_intended segments_preview
    send_compliance_audit threshold_sweep variant_reconciliation
""".split()


@pytest.fixture
def plan_of(spark, data_root, capsys, monkeypatch):
    write_parquet = DataFrameWriter.parquet

    def explain_and_write(writer, path):
        writer._df.explain("formatted")
        write_parquet(writer, path)

    def explain(job):
        monkeypatch.setattr(DataFrameWriter, "parquet", explain_and_write)
        with setting(spark, "spark.sql.autoBroadcastJoinThreshold", "10KB"):
            job(spark, f"{data_root}/sf0.1").explain("formatted")
        return capsys.readouterr().out

    return explain


@pytest.mark.parametrize("name", DECLARED_JOBS)
def test_plan_has_no_cartesian_products_nested_loops_or_python_udfs(plan_of, name):
    assert not re.search(
        "Cartesian|NestedLoop|EvalPython", plan_of(discover_jobs()[name])
    )


@pytest.mark.parametrize(
    "name",
    """click_attribution dq_not_null dq_unique holdout_lift landing_load matched_open_rate
    metric_drift open_propensity send_compliance_audit variant_reconciliation""".split(),
)
def test_each_log_is_scanned_at_most_twice(plan_of, name):
    log_pattern = "product_events|campaign_interactions|landing_lines"
    scan_counts = Counter(
        re.findall(rf"Location: .*/({log_pattern})\.", plan_of(discover_jobs()[name]))
    )
    assert 0 < max(scan_counts.values()) <= 2


def test_mart_shuffles_profiles_consent_and_logs_once_each(plan_of):
    shuffle_keys = re.findall(
        r"hashpartitioning\((\w+)#\d+, \d+\)", plan_of(current_mart)
    )
    assert shuffle_keys == ["customer_id"] * 3


def test_mart_scans_each_log_once_with_column_pruning_and_predicate_pushdown(plan_of):
    plan = plan_of(current_mart)
    assert (
        plan.count("ReadSchema: struct<customer_id:string,event_type:string,event_ts:")
        == 1
    )
    assert (
        plan.count("ReadSchema: struct<customer_id:string,interaction_type:string,")
        == 1
    )
    assert "event_properties" not in plan
    assert "GreaterThanOrEqual(interaction_ts,2025-05-01T00:00)" in plan


def test_mart_prunes_date_partitions_of_logs(spark, tmp_path, capsys):
    interactions = [make_interaction(1, "Delivered", ago(days)) for days in (1, 60, 61)]
    sources = make_extract(
        spark, [customer(1)], [], [*interactions, make_interaction(1, "opened", ago(1))]
    )
    with_date_df = sources.interactions.withColumn(
        LOG_DATE, F.to_date("interaction_ts")
    )
    for source, df in sources.items():
        writer = (
            with_date_df.write.partitionBy(LOG_DATE)
            if df is sources.interactions
            else df.write
        )
        writer.parquet(str(tmp_path / f"{source}.parquet"))

    mart_df = current_mart(spark, str(tmp_path))
    mart_df.explain("formatted")
    assert re.search(
        r"PartitionFilters: .*log_date#\d+ >= 2025-05-01", capsys.readouterr().out
    )
    assert to_multiset(mart_df) == to_multiset(
        customer_segments(stage(sources), ANCHOR)
    )


def test_metrics_prune_month_partitions_of_logs_staged_from_files(
    spark, warehouse, tmp_path, capsys
):
    times = [
        ago(1),
        ago(60),
        ago(61),
        None,
        "0001-01-01T00:00:00",
        "9999-12-31T00:00:00",
    ]
    sources = make_extract(
        spark, [customer(1)], [], [make_interaction(1, "delivered", ts) for ts in times]
    )
    for source, df in sources.items():
        write_csv(df, str(tmp_path / "in" / source))
    model_names = [model.name for model in STAGING_MODELS]
    build_from_files(
        warehouse, str(tmp_path / "in"), as_of=ANCHOR, select=model_names, check=False
    )

    metrics_df = compute_customer_metrics(read_staging_tables(warehouse), ANCHOR)
    metrics_df.explain("formatted")
    assert re.search(
        r"PartitionFilters: .*log_month#\d+ >= 2025-05-01", capsys.readouterr().out
    )
    assert to_multiset(metrics_df) == to_multiset(
        compute_customer_metrics(stage(sources), ANCHOR)
    )
    catalog_df = spark.table(
        warehouse.catalog_name(STAGING, "stg_campaign_interactions")
    )
    assert to_multiset(catalog_df.drop("log_month")) == to_multiset(
        sources.interactions
    )
