from pathlib import Path

from segmentry.compliance.erasure import ErasureManager
from segmentry.operators.frames import create_literal_df
from segmentry.plans.build import build
from segmentry.plans.incremental import ActivityStore
from segmentry.plans.marts import DATED_MART
from segmentry.plans.models import STAGING_MODELS, read_staging_tables
from segmentry.schemas import LINE_COLUMNS
from segmentry.sources.landing import load_lines
from segmentry.sources.raw import read_raw_tables, replace_raw_tables
from segmentry.sources.warehouse import REPORTING, SHARED
from segmentry.streaming.launch import start_stream_job
from segmentry.streaming.summaries import ConsentState
from tests.samples import (
    ANCHOR,
    ago,
    to_multiset,
    consent,
    customer,
    customer_id,
    make_event,
    make_extract,
    make_df,
)
from tests.stopping import stopping_at


def make_consent_file(spark, file_name):
    """Return the lines of a synthetic landing file with one consent grant each for two customers."""
    lines = ["header", " 7,PP_012,", "000001,PP_012,"]
    rows = [
        (n, "consent_registry", file_name, n, line) for n, line in enumerate(lines, 1)
    ]
    return create_literal_df(spark, rows, LINE_COLUMNS)


def test_erasure_recovers_from_interruption_and_applies_to_later_loads(
    spark, warehouse, monkeypatch
):
    events = [make_event(number, "login", ago(1)) for number in (1, 7, 7, None)]
    consents = [
        consent(1),
        consent(7),
        ("7 ", "PP_011", None),
        ("0000007", "PP_011", None),
    ]
    sources = make_extract(spark, [customer(1), customer(7)], events, consents=consents)
    replace_raw_tables(warehouse, sources)
    load_lines(warehouse, make_consent_file(spark, "a.csv"))
    build(warehouse, as_of=ANCHOR, clock=ANCHOR, check=False)
    warehouse.replace(REPORTING, "list", sources.customers)

    manager = ErasureManager(warehouse)
    ids_df = make_df(spark, "customer_id string", zip([customer_id(7), None]))
    with stopping_at(monkeypatch, "stg_product_events"):
        manager.erase(ids_df)
    audit_log = {
        tuple(row[:2]): tuple(row[2:]) for row in manager.erase(ids_df).collect()
    }
    assert (
        audit_log["raw", "product_events"]
        == audit_log["staging", "stg_product_events"]
        == (2, 2, 1)
    )
    assert audit_log["raw", "consent_registry"] == (2, 2, 2)
    assert audit_log["staging", "stg_consent_registry"] == (3, 3, 2)
    assert audit_log["landing", "consent_registry"] == (1, 1, 1)
    assert audit_log["features", DATED_MART.name] == (1, 1, 1)
    assert warehouse.read(SHARED, f"shared_{DATED_MART.name}").count() == 1

    residual_paths = set(manager.remnants())
    (report_path,) = residual_paths - set(warehouse.superseded())
    assert Path(report_path).parent.name == "list"
    assert len(residual_paths) == 1 + sum(
        erased_count > 0 for erased_count, _, _ in audit_log.values()
    )

    line_status_df = load_lines(warehouse, make_consent_file(spark, "b.csv")).select(
        "verdict"
    )
    assert to_multiset(line_status_df) == {
        ("header",): 2,
        ("erased",): 2,
        ("loaded",): 2,
    }
    assert read_raw_tables(warehouse).consents.count() == 4
    staging_names = [model.name for model in STAGING_MODELS]
    build(warehouse, sources, as_of=ANCHOR, select=staging_names, check=False)
    for tables in (
        read_staging_tables(warehouse),
        replace_raw_tables(warehouse, sources),
    ):
        assert [df.count() for df in tables.values()] == [1, 2, 0, 2, 6]


def test_incremental_loads_and_streams_exclude_erased_customers(
    spark, warehouse, tmp_path
):
    sources = make_extract(
        spark, [customer(1), customer(7)], [make_event(n, None, ANCHOR) for n in (1, 7)]
    )
    replace_raw_tables(warehouse, sources)
    ErasureManager(warehouse).erase(
        make_df(spark, "customer_id string", [(customer_id(7),)])
    )
    store = ActivityStore(warehouse)
    store.apply("first", sources.events, sources.interactions)
    sources.consents.write.parquet(str(tmp_path / "feeds" / "consent_registry"))
    start_stream_job(
        ConsentState.name, warehouse, str(tmp_path / "feeds")
    ).awaitTermination()
    for df in (store.table.read(), ConsentState(warehouse).read()):
        assert to_multiset(df.select("customer_id")) == to_multiset([(customer_id(1),)])
