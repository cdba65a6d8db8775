import csv
import math
from pathlib import Path

import pytest
from pyspark.sql import functions as F

from segmentry.analytics.segments import sweep_high_value_thresholds
from segmentry.audiences import explorer, exports, households
from segmentry.audiences.activation import holdout_arm, build_send_plan
from segmentry.audiences.explorer import AudienceFilter
from segmentry.schemas import MART_COLUMNS, OPEN_RATE
from segmentry.sources.folders import Folder
from tests.samples import (
    ANCHOR,
    TICK,
    ago,
    to_multiset,
    customer,
    make_extract,
    make_df,
    make_interaction,
    make_mart_rows,
)


def read_csv_rows(folder):
    """Read the data rows of all CSV files under a folder, as an external consumer would."""
    files = Path(folder.removeprefix("file:")).rglob("*.csv")
    return [
        row for file in files for row in csv.DictReader(file.read_text().splitlines())
    ]


@pytest.fixture
def mart(spark):
    def make_row(plan, rate, **extra):
        return {
            "subscription_plan": plan,
            "subscription_status": "active",
            OPEN_RATE: rate,
            **extra,
        }

    return make_mart_rows(
        spark,
        a=make_row("basic", 0.25, is_upgrade_candidate=True, as_of_timestamp=ago(3)),
        b=make_row("trial", 0.1, as_of_timestamp=ago(2)),
        c=make_row(None, 0.9),
        d=make_row("basic", 0.9, is_eligible=False, as_of_timestamp=ago(1)),
    )


@pytest.mark.parametrize(
    "chosen, expected",
    [
        (AudienceFilter(), "ab"),
        (AudienceFilter(min_open_rate=0.25), "a"),
        (AudienceFilter("upgrade_candidate"), "a"),
        (AudienceFilter(plans=["trial"]), "b"),
        (AudienceFilter(statuses=[]), ""),
    ],
)
def test_filter_selects_matching_customers(mart, chosen, expected):
    assert sorted(row.customer_id for row in chosen.apply(mart).collect()) == list(
        expected
    )


def test_rejects_unknown_segment():
    with pytest.raises(ValueError, match="unknown segment"):
        AudienceFilter("whales")


def test_audience_records_skip_missing_display_columns(mart):
    assert "email" not in explorer.get_audience_records(mart.drop("email")).columns


def test_reports_are_zero_filled_for_empty_audience(mart):
    empty_df = mart.filter("false")
    cube = explorer.build_kpi_cube(empty_df)
    sweep = sweep_high_value_thresholds(empty_df)
    assert to_multiset(explorer.audience_kpis(empty_df).drop("segment_name")) == {
        (0, 0.0, 0.0, 0.0): 6
    }
    assert to_multiset(cube.select("subscription_plan", "audience_size")) == {
        (None, 0): 126
    }
    assert to_multiset(explorer.segment_reach(empty_df).select("customer_count")) == {
        (0,): 5
    }
    assert to_multiset(sweep.select("customer_count", "gained", "lost")) == {
        (0, 0, 0): 50
    }


def fail_before_publishing(patch, name_prefix):
    """Simulate a crash by failing the publish rename to any name starting with ``name_prefix``."""
    original_publish = Folder.publish

    def publish_or_fail(folder, staging, name):
        if name.rsplit("/", 1)[-1].startswith(name_prefix):
            raise InterruptedError
        original_publish(folder, staging, name)

    patch.setattr(Folder, "publish", publish_or_fail)
    return pytest.raises(InterruptedError)


def test_export_replaces_previous_and_writes_header_when_empty(mart, tmp_path):
    folder = str(tmp_path / "audience")
    for audience_filter, expected in (
        (AudienceFilter(), "ab"),
        (AudienceFilter(plans=["basic"]), "a"),
    ):
        exports.export_audience(mart, audience_filter, folder)
        assert sorted(row["customer_id"] for row in read_csv_rows(folder)) == list(
            expected
        )
    empty_export = exports.export_audience(mart, AudienceFilter(plans=[]), folder)
    (file,) = Path(folder).rglob("*.csv")
    assert file.read_text() == ",".join(MART_COLUMNS) + "\n"
    assert empty_export.read().count() == 0
    assert sorted(len(read_csv_rows(path)) for path in empty_export.superseded()) == [
        1,
        2,
    ]


def test_interrupted_export_does_not_fall_back_to_preview(
    spark, mart, tmp_path, monkeypatch
):
    folder = str(tmp_path / "mart")
    exports.export_mart(mart, folder)
    with monkeypatch.context() as patch, fail_before_publishing(patch, "replaced_"):
        exports.export_mart(mart.limit(1), folder)
    assert len(read_csv_rows(folder)) == 4
    with monkeypatch.context() as patch, fail_before_publishing(patch, "mart"):
        exports.export_mart(mart.limit(1), folder)
    with pytest.raises(FileNotFoundError, match="export again"):
        exports.load_audience(spark, folder, make_extract(spark), ANCHOR)
    assert len(exports.export_mart(mart.limit(1), folder).superseded()) == 3
    assert len(read_csv_rows(folder)) == 1


def test_export_never_moves_unmanaged_files(mart, tmp_path):
    (tmp_path / "notes.txt").write_text("stays")
    for destination in (tmp_path, tmp_path / "notes.txt"):
        with pytest.raises(ValueError, match="no export wrote"):
            exports.export_mart(mart, str(destination))
    assert [path.name for path in tmp_path.iterdir()] == ["notes.txt"]


def test_channel_list_export_replaces_all_previous_partitions(spark, tmp_path):
    schema = "segment_name string, channel string, customer_id string, contact string"
    folder = str(tmp_path / "lists")
    for rows in ([("old", "email", "a", "x")], [], [("new", "sms", "b", "007")]):
        channel_lists = make_df(spark, schema, rows)
        exported_df = exports.export_channel_lists(channel_lists, folder).read()
        assert to_multiset(exported_df.select(channel_lists.columns)) == to_multiset(
            rows
        )
    assert [partition.name for partition in Path(folder).glob("segment*")] == [
        "segment_name=new"
    ]
    assert read_csv_rows(folder) == [{"customer_id": "b", "contact": "007"}]
    assert read_csv_rows(folder) == read_csv_rows(
        f"{folder}/segment_name=new/channel=sms"
    )


def test_falls_back_to_preview_only_when_no_export_exists(spark, mart, tmp_path):
    def summarize(audience):
        return audience.origin, audience.data_through, audience.customers.count()

    folder = str(tmp_path / "export")
    preview = exports.load_audience(
        spark, folder, make_extract(spark, [customer(1)]), ANCHOR
    )
    assert summarize(preview) == ("preview", ANCHOR, 1)

    (file,) = Path(exports.export_mart(mart, folder).folder.path).glob("*.csv")
    for path in (folder, str(file)):
        loaded = exports.load_audience(spark, path, make_extract(spark), ANCHOR)
        assert summarize(loaded) == ("export", ago(1), 3)


def test_loading_corrupt_export_raises(spark, tmp_path):
    # Synthetic export with a deliberately malformed signup date.
    values = ["soon" if column == "signup_date" else "" for column in MART_COLUMNS]
    (tmp_path / "mart.csv").write_text(
        ",".join(MART_COLUMNS) + "\n" + ",".join(values) + "\n"
    )
    with pytest.raises(Exception, match="FAILED_READ_FILE"):
        exports.load_audience(spark, str(tmp_path), make_extract(spark), ANCHOR)


@pytest.mark.parametrize(
    "stop_at", ["0000000002.json", "delivery_"], ids=["record", "files"]
)
def test_changes_are_delivered_exactly_once_after_crash(
    spark, tmp_path, monkeypatch, stop_at
):
    def make_dormant_mart(*customer_ids):
        return make_mart_rows(
            spark, **{cid: {"is_at_risk_dormant": True} for cid in customer_ids}
        )

    def read_delivered_changes(folder):
        return sorted(
            (row["customer_id"], row["action"]) for row in read_csv_rows(folder)
        )

    deltas = exports.DeltaExport(spark, str(tmp_path / "changes"))
    first_delta = [("a", "add"), ("b", "add")]
    second_delta = [("a", "remove"), ("c", "add")]
    deltas.export(make_dormant_mart("a", "b"))
    with monkeypatch.context() as patch, fail_before_publishing(patch, stop_at):
        deltas.export(make_dormant_mart("b", "c"))
    assert read_delivered_changes(deltas.folder.path) == first_delta
    deltas.export(make_dormant_mart("b", "c"))
    deltas.export(make_dormant_mart("b", "c"))

    delivery_paths = [
        f"{deltas.location(n)}/segment_name=at_risk_dormant" for n in (1, 2, 3)
    ]
    assert list(map(read_delivered_changes, delivery_paths)) == [
        first_delta,
        second_delta,
        [],
    ]
    assert read_delivered_changes(deltas.folder.path) == sorted(
        first_delta + second_delta
    )
    written_paths = {*tmp_path.rglob("draft_*"), *tmp_path.rglob("rows_*")}
    superseded_paths = {
        Path(path.removeprefix("file:")) for path in deltas.superseded()
    }
    assert (
        superseded_paths < written_paths and len(written_paths - superseded_paths) == 1
    )


def test_selects_one_contactable_account_per_household_and_does_not_link_overshared_contacts(
    spark,
):
    accounts = [
        ("keen", "home@example.com", None),
        ("reachable", " Home@example.com", "01"),
        ("less keen", None, "0-1"),
        ("alone", None, None),
        *((f"at shop {number}", None, "0999") for number in range(4)),
    ]
    rates = {"keen": 0.9, "reachable": 0.5}
    members = {
        n: {"is_at_risk_dormant": True, OPEN_RATE: rates.get(n, 0.1)}
        for n, *_ in accounts
    }
    customers = make_df(
        spark, "customer_id string, email string, phone_number string", accounts
    )
    channels = make_df(
        spark, "customer_id string", zip(["reachable", "reachable", "less keen"])
    )
    households_df = households.resolve_households(customers, max_holders=3)
    audience_df = households.build_household_audience(
        make_mart_rows(spark, **members), households_df, channels
    )
    assert to_multiset(audience_df.drop("segment_name", "cluster_id")) == to_multiset(
        [("reachable", 3, True, False), ("alone", 1, False, False)]
        + [(f"at shop {number}", 1, False, True) for number in range(4)]
    )


def test_send_plan_selects_by_priority_and_applies_frequency_cap(spark):
    list_rows = [
        ("high_value_engaged", "email", "CUST_000001", "one@example.com"),
        ("engagement_declining", "sms", "CUST_000001", "01"),
        ("engagement_declining", "email", "CUST_000001", "one@example.com"),
        ("winback_target", "sms", "CUST_000002", "02"),
    ]
    sends = [
        make_interaction(1, "sent", ts, channel="push")
        for ts in (ago(7) + TICK, ANCHOR)
    ]
    sends += [make_interaction(2, "sent", ts) for ts in (ago(7), ago(1), ANCHOR + TICK)]
    schema = "segment_name string, channel string, customer_id string, contact string"
    interactions = make_extract(spark, interactions=sends).interactions
    assert to_multiset(
        build_send_plan(make_df(spark, schema, list_rows), interactions, ANCHOR)
    ) == to_multiset(
        [
            (
                "CUST_000001",
                "engagement_declining",
                "email",
                "one@example.com",
                2,
                True,
            ),
            ("CUST_000002", "winback_target", "sms", "02", 1, False),
        ]
    )


def test_control_group_matches_holdout_fraction_and_seeds_are_independent(spark):
    size = 20_000
    ids = F.format_string("CUST_%06d", "id")
    first, second = (holdout_arm(ids, seed, 0.1) == "control" for seed in (1, 2))
    control_count, overlap_count = (
        spark.range(size).agg(F.count_if(first), F.count_if(first & second)).first()
    )
    assert abs(control_count - size / 10) <= 1.2 * math.sqrt(size)
    assert abs(overlap_count - size / 100) <= 0.4 * math.sqrt(size)
