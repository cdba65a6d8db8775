from datetime import date
from functools import partial

import pytest

from segmentry.operators.merging import upsert
from segmentry.operators.metrics import compute_customer_metrics
from segmentry.operators.segments import Thresholds
from segmentry.operators.staging import stage
from segmentry.plans import backfill, rules
from segmentry.plans.build import (
    build,
    build_with_quality_gates,
    describe_models,
    resume,
)
from segmentry.plans.daily import run_daily
from segmentry.plans.incremental import ActivityStore
from segmentry.plans.marts import DATED_MART, LIVE_MART
from segmentry.plans.models import MODELS, TABLE_NAMES, read_staging_tables
from segmentry.plans.rules import Rules
from segmentry.plans.subscriptions import SubscriptionHistory
from segmentry.quality.rule_audit import audit_stored_mart
from segmentry.sources.extract import read_extract
from segmentry.sources.raw import read_raw_tables, replace_raw_tables
from segmentry.sources.tables import Table
from segmentry.sources.warehouse import FEATURES, LANDING, QUALITY, SHARED
from tests.samples import (
    ANCHOR,
    ago,
    to_multiset,
    customer,
    customer_id,
    make_event,
    make_extract,
    make_df,
    parse_customer_number,
)
from tests.stopping import stopping_at

LATER = ago(-14)


def get_table_versions(warehouse):
    return {
        name: warehouse.table(MODELS[name].layer, name).current().number
        for name in TABLE_NAMES
    }


def get_as_of_by_customer(warehouse):
    view_df = warehouse.read(SHARED, f"shared_{DATED_MART.name}")
    return {
        parse_customer_number(row.customer_id): row.as_of_timestamp
        for row in view_df.collect()
    }


@pytest.fixture
def built(spark, warehouse):
    """Return a warehouse built once from valid source data."""
    sources = make_extract(
        spark, [customer(1), customer(2)], [make_event(1, "login", ago(1))]
    )
    build(warehouse, sources, as_of=ANCHOR, clock=ANCHOR, check=False)
    return warehouse


def test_upsert_overwrites_matched_rows_and_preserves_unmatched_rows(spark):
    target_df = make_df(spark, "id int, a string", [(1, "kept"), (2, "old")])
    updates_df = make_df(spark, "a string, id int", [(None, 2), ("new", 3)])
    assert to_multiset(upsert(target_df, updates_df, "id")) == to_multiset(
        [(1, "kept"), (2, None), (3, "new")]
    )


@pytest.mark.parametrize("keys", [[2, 2], [None]], ids=["repeated", "null"])
def test_upsert_rejects_null_or_duplicate_keys(spark, keys):
    target_df = make_df(spark, "id int, a string", [(1, "kept")])
    updates_df = make_df(spark, "id int, a string", [(key, "x") for key in keys])
    with pytest.raises(Exception, match="null or repeated id"):
        upsert(target_df, updates_df, "id").collect()


def test_merge_never_deletes_but_sync_does(spark, warehouse):
    first_batch = stage(
        make_extract(spark, [customer(n) for n in (1, 2, 3, 5, 5, None)])
    )
    second_batch = stage(
        make_extract(spark, [customer(1), customer(2, "premium"), customer(4)])
    )
    DATED_MART.merge(warehouse, first_batch, ANCHOR)
    assert to_multiset(warehouse.read(QUALITY, DATED_MART.rejects_name)) == to_multiset(
        [(customer_id(5), "repeated_id", 2), (None, "null_id", 1)]
    )
    merged_rows = to_multiset(DATED_MART.merge(warehouse, second_batch, LATER))
    assert len(merged_rows) == 4
    assert to_multiset(DATED_MART.merge(warehouse, second_batch, LATER)) == merged_rows

    change_log = (
        DATED_MART.sync(warehouse, second_batch, LATER).orderBy("customer_id").collect()
    )
    assert [row.action for row in change_log] == [
        "unchanged",
        "unchanged",
        "delete",
        "unchanged",
    ]
    assert to_multiset(warehouse.read(FEATURES, DATED_MART.name)) == to_multiset(
        DATED_MART.rows(second_batch, LATER)
    )


def test_failed_checks_are_reported_without_blocking_build(spark, warehouse):
    sources = make_extract(
        spark, [customer(1), customer(2, "gold")], [make_event(9, "login", ago(1))]
    )
    result = build(warehouse, sources, as_of=ANCHOR, clock=ANCHOR)
    assert result.failed
    assert {(row.table_name, row.check_name) for row in result.failed_checks} == {
        ("stg_product_events", "relationships"),
        (LIVE_MART.name, "accepted_values"),
        (DATED_MART.name, "accepted_values"),
    }
    assert len(result.report) == 40
    assert to_multiset(warehouse.read(QUALITY, "check_report")) == to_multiset(
        result.report
    )
    models = {
        row.model_name: tuple(row[1:]) for row in describe_models(warehouse).collect()
    }
    assert set(models) == set(MODELS)
    assert models["stg_campaign_interactions"] == ("staging", "table", 0, 0)
    assert models["stg_consent_purpose_code"] == ("staging", "table", 6, None)
    assert models["shared_fct_customer_segments"] == ("shared", "view", 2, 2)


def test_quality_gate_skips_only_downstream_models(spark, built):
    versions_before = get_table_versions(built)
    sources = make_extract(spark, [customer(3)], consents=[("000003", "PP_999", None)])
    result = build_with_quality_gates(built, sources, as_of=LATER, clock=LATER)
    skipped = {
        name for name, outcome in result.outcomes.items() if outcome.status == "skipped"
    }
    assert result.failed
    assert result.outcomes["stg_consent_registry"].status == "failed"
    assert skipped == {name for name in MODELS if "fct_" in name}
    assert get_table_versions(built) == {
        name: n + (name not in skipped) for name, n in versions_before.items()
    }


def test_select_builds_and_checks_only_selected_models(built):
    versions_before = get_table_versions(built)
    selected = [DATED_MART.metrics_name, DATED_MART.name]
    result = build(built, as_of="2025-05-31", select=selected)
    assert not result.failed
    assert {row.table_name for row in result.report} == set(selected)
    assert get_table_versions(built) == {
        name: n + (name in selected) for name, n in versions_before.items()
    }
    assert get_as_of_by_customer(built) == {1: ago(30), 2: ago(30)}


@pytest.mark.parametrize(
    "arguments",
    [
        {"as_of": "2025-02-30"},
        {"as_of": ANCHOR, "select": ["stg_customers", "no_such_model"]},
        {"as_of": ANCHOR, "select": [DATED_MART.name]},
        {"as_of": ANCHOR, "rules": Rules(added_segments={"rich": "income > 9"})},
        {
            "as_of": ANCHOR,
            "rules": Rules(added_segments={"busy": "logins_last_30_days + 1"}),
        },
    ],
    ids=[
        "impossible date",
        "unknown model",
        "unbuilt input",
        "unknown column",
        "no condition",
    ],
)
def test_invalid_arguments_are_rejected_before_writing(spark, warehouse, arguments):
    with pytest.raises(ValueError):
        build(warehouse, make_extract(spark), **arguments)
    assert not warehouse.root.exists()


def test_build_resumes_after_repeated_failures(spark, built, monkeypatch):
    sources = make_extract(spark, [customer(2), customer(3)])
    original_write_part = Table.write_part

    def inject_write_failure(table_name):
        def failing_write_part(table, df, *args):
            if table.folder.name == table_name:
                df = df.filter(
                    f"assert_true(customer_id != '{customer_id(3)}', 'stop') IS NULL"
                )
            return original_write_part(table, df, *args)

        monkeypatch.setattr(Table, "write_part", failing_write_part)
        return pytest.raises(Exception, match="stop")

    with inject_write_failure("stg_customers"):
        build(built, sources, as_of=LATER, clock=LATER, check=False)
    with inject_write_failure(DATED_MART.name):
        resume(built, sources)
    assert get_as_of_by_customer(built) == {1: ANCHOR, 2: ANCHOR}

    monkeypatch.undo()
    resume(built, sources)
    assert get_as_of_by_customer(built) == {1: ANCHOR, 2: LATER, 3: LATER}
    assert set(get_table_versions(built).values()) == {2}
    with pytest.raises(ValueError, match="no stopped build"):
        resume(built, sources)


def test_resume_rejects_changed_sources(spark, warehouse, monkeypatch):
    replace_raw_tables(warehouse, make_extract(spark, [customer(1)]))
    with stopping_at(monkeypatch, "stg_customers"):
        build(warehouse, as_of=ANCHOR)
    replace_raw_tables(warehouse, make_extract(spark, [customer(2)]))
    with pytest.raises(ValueError, match="changed after the stopped build began"):
        resume(warehouse)


def test_rule_change_overwrites_mart_and_persists_across_builds(
    spark, built, monkeypatch
):
    def rebuild(**options):
        build(built, as_of=ANCHOR, select=[DATED_MART.name], check=False, **options)
        return reader_session.table(
            built.catalog_name(SHARED, f"shared_{DATED_MART.name}")
        )

    reader_session = spark.newSession()
    versions_before = get_table_versions(built)
    baseline_rows = to_multiset(rebuild())
    custom_rules = Rules(
        {"upgrade_logins": 1}, ["PP_011"], {"idle": "days_since_last_activity IS NULL"}
    )
    with stopping_at(monkeypatch, DATED_MART.name):
        rebuild(rules=custom_rules)
    assert to_multiset(rebuild()) == baseline_rows

    columns = ["customer_id", "is_upgrade_candidate", "is_idle"]
    expected = to_multiset(
        [(customer_id(1), True, False), (customer_id(2), False, True)]
    )
    assert (
        to_multiset(rebuild(rules=custom_rules).select(columns))
        == to_multiset(rebuild().select(columns))
        == expected
    )
    assert DATED_MART.rules(built) == custom_rules
    assert not audit_stored_mart(
        built, read_staging_tables(built), intended=custom_rules
    ).failed
    assert rebuild(rules=Rules(purpose_codes=["PP_012"])).count() == 0
    assert to_multiset(rebuild(rules=Rules())) == baseline_rows
    assert {
        name
        for name, n in get_table_versions(built).items()
        if n != versions_before[name]
    } == {DATED_MART.name}


def test_incorrect_rule_fails_quality_check_and_audit(spark, built, monkeypatch):
    build_options = {
        "as_of": ANCHOR,
        "clock": ANCHOR,
        "select": [LIVE_MART.name, DATED_MART.name],
    }
    assert not audit_stored_mart(built, read_staging_tables(built)).failed
    assert not build(built, rules=Rules({"upgrade_logins": 1}), **build_options).failed

    monkeypatch.setattr(rules, "Thresholds", partial(Thresholds, upgrade_logins=1))
    (failure,) = build(built, rules=Rules(), **build_options).failed_checks
    assert (failure.check_name, failure.failures) == ("segment_rules", 1)
    for mart in (LIVE_MART, DATED_MART):
        audit = audit_stored_mart(built, read_staging_tables(built), mart, ANCHOR)
        assert audit.failed
        assert to_multiset(audit.table) == to_multiset(
            [(customer_id(1), "is_upgrade_candidate", "wrongly_set")]
        )


def test_daily_run_ingests_files_exactly_once_after_interruption(
    spark, warehouse, tmp_path, monkeypatch
):
    # Synthetic landing files with one deliberately malformed line.
    files = {
        "product_events/a.csv": f"e,{customer_id(1)},login,{ago(1)},\n" * 10
        + "broken\n",
        "customers/a.csv": f"{customer_id(2)},,,,basic,churned,\n",
        "customers/b.csv": f"{customer_id(2)},,,,premium,active,\n",
    }
    for name, records in files.items():
        (tmp_path / "in" / name).parent.mkdir(parents=True, exist_ok=True)
        (tmp_path / "in" / name).write_text(f"header\n{records}")
    sources = make_extract(spark, [customer(1), customer(2), customer(2)])
    replace_raw_tables(warehouse, sources)
    run_daily_job = partial(
        run_daily, warehouse, str(tmp_path / "in"), ANCHOR, check=False
    )
    with stopping_at(monkeypatch, DATED_MART.metrics_name):
        run_daily_job()
    run_daily_job()

    mart_df = warehouse.read(FEATURES, DATED_MART.name)
    assert to_multiset(
        mart_df.select(
            "subscription_plan", "logins_last_30_days", "is_upgrade_candidate"
        )
    ) == {
        ("basic", 10, True): 1,
        ("premium", 0, False): 1,
    }
    assert warehouse.read(LANDING, "quarantined_lines").first().line_no == 12
    replace_raw_tables(warehouse, sources)
    assert read_raw_tables(warehouse).events.count() == 0


def test_out_of_order_incremental_loads_match_batch_metrics(
    spark, warehouse, awkward_dir
):
    staged = stage(read_extract(spark, awkward_dir))
    date_filters = {"new": ">= '2025-06-16'", "old": "< '2025-06-16'"}
    for batch_id in ("new", "old", "new"):
        events_df = staged.events.filter(f"event_ts {date_filters[batch_id]}")
        interactions_df = staged.interactions.filter(
            f"interaction_ts {date_filters[batch_id]}"
        )
        ActivityStore(warehouse).apply(batch_id, events_df, interactions_df)
    store = ActivityStore(warehouse)
    assert store.deliveries == ["new", "old"]
    expected_df = compute_customer_metrics(staged, ANCHOR).union(
        compute_customer_metrics(staged, ago(14))
    )
    assert to_multiset(
        store.metrics(staged.customers, [ANCHOR, ago(14)])
    ) == to_multiset(expected_df)


def test_backfill_overwrites_only_requested_partitions_and_fills_gaps(
    spark, warehouse, monkeypatch
):
    monkeypatch.setattr(backfill, "DATES_PER_PASS", 2)
    history = backfill.MetricsHistory(warehouse)
    first_batch, second_batch, third_batch = (
        stage(make_extract(spark, [customer(n)])) for n in (1, 2, 3)
    )
    history.backfill(first_batch, "2025-06-02", "2025-06-03")
    history.backfill(second_batch, "2025-06-03", "2025-06-03")
    backfilled_dates = history.backfill(
        third_batch, "2025-06-01", "2025-06-06", only_missing=True
    )
    assert backfilled_dates == [date(2025, 6, day) for day in (1, 4, 5, 6)]
    rows = history.read().orderBy("as_of_timestamp").collect()
    assert [parse_customer_number(row.customer_id) for row in rows] == [
        3,
        1,
        2,
        3,
        3,
        3,
    ]
    assert all(
        "2025-06-03" in file
        for file in history.read("2025-06-03", "2025-06-03").inputFiles()
    )


def test_subscription_history_tracks_plan_changes_deletes_and_reinserts(
    spark, warehouse
):
    history = SubscriptionHistory(warehouse)
    snapshots = {
        "2025-01-01": [customer(1), customer(2), customer(3), customer(4, None)],
        "2025-02-01": [
            customer(1, "premium"),
            *[customer(3, "premium")] * 2,
            customer(4, None),
        ],
        "2025-03-01": [
            customer(1, "premium"),
            customer(2),
            customer(3),
            customer(4, None),
        ],
    }
    for day in [*snapshots, "2025-03-01"]:
        history.record(make_extract(spark, snapshots[day]).customers, day)

    def get_plans_as_of(day):
        return {
            parse_customer_number(row[0]): row.subscription_plan
            for row in history.on(day).collect()
        }

    assert history.read().count() == 6
    assert get_plans_as_of("2025-01-31") == {
        1: "basic",
        2: "basic",
        3: "basic",
        4: None,
    }
    assert get_plans_as_of("2025-02-01") == {1: "premium", 3: "basic", 4: None}
    assert get_plans_as_of("2025-03-01") == {
        1: "premium",
        2: "basic",
        3: "basic",
        4: None,
    }
    with pytest.raises(ValueError, match="already reaches"):
        history.record(make_extract(spark).customers, "2025-02-15")
