from pathlib import Path

import pytest

from segmentry.cli import main
from segmentry.job_inputs import current_mart
from segmentry.plans.build import build
from segmentry.plans.marts import DATED_MART
from segmentry.plans.models import STAGING_MODELS
from segmentry.sources.csv_files import write_csv
from segmentry.sources.extract import read_extract
from segmentry.sources.warehouse import FEATURES, RAW, REPORTING, SHARED, STREAMS
from segmentry.streaming.launch import STREAM_JOBS
from segmentry.streaming.summaries import ConsentState
from tests.samples import (
    ANCHOR,
    ago,
    to_multiset,
    consent,
    customer,
    make_event,
    make_extract,
    make_interaction,
)


@pytest.fixture
def call(warehouse):
    def run_cli(*args):
        warehouse_args = [
            "--warehouse",
            warehouse.root.path,
            "--namespace",
            warehouse.namespace,
        ]
        return main([*map(str, args), *warehouse_args])

    return run_cli


def test_daily_workflow_end_to_end(spark, warehouse, call, tmp_path, capsys):
    logs = (
        [make_event(1, "login", ago(1))],
        [make_interaction(1, "sent", ago(1))],
        [consent(1, ts=ago(1))],
    )
    sources = make_extract(spark, [customer(1, email=None)], *logs)
    for source, df in sources.items():
        write_csv(df, str(tmp_path / "in" / source))

    assert call("build", "--sources", tmp_path / "in", "--as-of", "2025-06-30") == 1
    assert (
        "not_null on fct_customer_segments.email: 1 failures" in capsys.readouterr().out
    )
    assert warehouse.read(SHARED, "shared_fct_customer_segments_date").count() == 1
    assert call("check", "--select", "fct_customer_segments_date") == 0
    assert call("freshness", "--clock", "2025-06-30 12:00") == 0
    assert call("freshness", "--clock", "2025-07-01 00:01") == 1

    capsys.readouterr()
    assert call("export", "--to", tmp_path / "out", "--plans", "basic") == 0
    (csv_file,) = Path(capsys.readouterr().out.strip()).glob("*.csv")
    assert "CUST_000001" in csv_file.read_text()

    explore_args = ("explore", "--export", tmp_path / "mart", "--as-of", "2025-06-01")
    assert call(*explore_args) == 0
    assert "preview, data through 2025-06-01" in capsys.readouterr().out
    assert call("export-mart", "--to", tmp_path / "mart") == call(*explore_args) == 0
    assert "export, data through 2025-06-30" in capsys.readouterr().out

    assert call("export-changes", "--to", tmp_path / "changes") == 0
    assert Path(capsys.readouterr().out.strip()).is_dir()
    assert (
        call("load", "--sources", tmp_path / "in")
        == call("publish")
        == call("quarantine")
        == 0
    )
    assert "kept" in capsys.readouterr().out

    sources.consents.write.parquet(str(tmp_path / "feeds" / "consent_registry"))
    assert call("stream", "consent_state", "--feeds", tmp_path / "feeds") == 0
    assert ConsentState(warehouse).read().count() == 1

    (tmp_path / "rules.json").write_text('{"thresholds": {"upgrade_logins": 2}}')
    rules_args = ("--rules", tmp_path / "rules.json")
    as_of_args = ("--as-of", "2025-06-30")
    assert (
        call("build", "--select", DATED_MART.name, *rules_args, *as_of_args)
        == call("audit")
        == 0
    )
    late_batch = make_extract(spark, events=[make_event(1, "login", ago(2), "another")])
    write_csv(late_batch.events, str(tmp_path / "landing" / "product_events"))
    assert call("daily", "--landing", tmp_path / "landing", *as_of_args) == 0
    assert (call("audit"), call("audit", *rules_args)) == (1, 0)
    assert "is_upgrade_candidate wrongly_set: 1 customers" in capsys.readouterr().out
    assert call("drift", "--old", "2025-06-30", "--new", "2025-09-30") == 1

    (tmp_path / "ids.csv").write_text("customer_id\nCUST_000001\n")
    assert call("erase", "--ids", tmp_path / "ids.csv") == 0
    assert warehouse.read(SHARED, "shared_fct_customer_segments_date").count() == 0


def test_ingest_lift_and_churn_commands_end_to_end(spark, warehouse, call, data_root):
    data_dir = f"{data_root}/sf0.001"
    staging_names = [model.name for model in STAGING_MODELS]
    build(
        warehouse,
        read_extract(spark, data_dir),
        as_of=ANCHOR,
        select=staging_names,
        check=False,
    )
    for _ in range(2):
        assert (
            call(
                "ingest", "--delivery", data_dir, "--id", "all", "--as-of", "2025-06-30"
            )
            == 0
        )
    assert to_multiset(warehouse.read(FEATURES, DATED_MART.name)) == to_multiset(
        current_mart(spark, data_dir)
    )

    assignments_path = f"{data_dir}/holdout_assignments.parquet"
    assert (
        call("lift", "--assignments", assignments_path, "--cutoff", "2025-06-30") == 0
    )
    assert warehouse.read(REPORTING, "holdout_lift").count() > 0

    assert call("train-churn", "--as-of", "2025-05-31") == 0
    assert call("score-churn", "--as-of", "2025-06-30") == 0
    scores = [row.score for row in warehouse.read(REPORTING, "churn_scores").collect()]
    assert 0 < min(scores) < max(scores) < 1


@pytest.mark.parametrize("job", STREAM_JOBS)
def test_streaming_job_completes_on_empty_input(spark, warehouse, call, tmp_path, job):
    static_sources = make_extract(spark, [customer(1)])
    warehouse.replace_together(
        {(RAW, source): df for source, df in static_sources.items()}
    )
    for source in static_sources:
        (tmp_path / "feeds" / source).mkdir(parents=True)
    assert (
        call("stream", job, "--feeds", tmp_path / "feeds", "--as-of", "2025-06-30") == 0
    )
    assert warehouse.folder(STREAMS, f"{job}_checkpoint").exists()


def test_run_writes_job_output_to_reporting_layer(warehouse, call, data_root):
    assert call("run", "segment_reach", "--data", f"{data_root}/sf0.001") == 0
    assert warehouse.read(REPORTING, "segment_reach").count() == 5


@pytest.mark.parametrize(
    "words", ["build --as-of 2025-02-30", "resume", "check", "audit"]
)
def test_invalid_commands_are_rejected_before_writing(warehouse, call, words):
    with pytest.raises(SystemExit, match="2"):
        call(*words.split())
    assert not warehouse.root.exists()
