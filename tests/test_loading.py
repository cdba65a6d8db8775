"""Tests for whole-file and line-by-line CSV loading. All inputs are synthetic, many malformed."""

import csv
from datetime import date, datetime

import pytest
from pyspark.sql import functions as F

from segmentry.operators.frames import create_literal_df
from segmentry.quality.profiling import profile_columns
from segmentry.schemas import LINE_COLUMNS, SOURCE_COLUMNS
from segmentry.session import setting
from segmentry.sources import csv_files, landing
from segmentry.sources.csv_files import read_csv, write_csv
from segmentry.sources.raw import load_source_files, read_raw_tables
from segmentry.sources.tables import Table
from segmentry.sources.warehouse import LANDING
from tests.samples import DST_GAP_TIME, TICK, to_multiset, make_df

CONSENT_HEADER = "customer_id,purpose_code,consent_ts"


def write_sources(source_dir, **csv_bodies):
    source_dir.mkdir()
    for source, columns in SOURCE_COLUMNS.items():
        (source_dir / f"{source}.csv").write_text(
            ",".join(columns) + "\n" + csv_bodies.get(source, "")
        )
    return str(source_dir)


def make_lines(spark, lines, source="consent_registry", file_name="a.csv"):
    rows = [
        (line_no, source, file_name, line_no, text)
        for line_no, text in enumerate(lines, 1)
    ]
    return create_literal_df(spark, rows, LINE_COLUMNS)


@pytest.fixture(params=["whole files", "in splits"])
def either_reader(request, spark, monkeypatch):
    if request.param == "in splits":
        monkeypatch.setattr(csv_files, "BYTES_PER_TASK", 0)
    with setting(spark, "spark.sql.files.maxPartitionBytes", "150"):
        yield


def test_large_file_is_read_in_multiple_partitions(spark, tmp_path, monkeypatch):
    texts = ["plain", 'say "hi"', "\n", "three\n\nlines,", 'long\r\n"' * 90] * 150
    with (tmp_path / "in.csv").open("w", newline="") as file:
        csv.writer(file).writerows([("number", "text"), *enumerate(texts)])
    monkeypatch.setattr(csv_files, "BYTES_PER_TASK", 10_000)
    with (
        setting(spark, "spark.sql.files.maxPartitionBytes", "10000"),
        setting(spark, "spark.sql.adaptive.coalescePartitions.enabled", "false"),
    ):
        df = read_csv(
            spark, str(tmp_path / "in.csv"), {"number": "int", "text": "string"}
        )
        rows = df.withColumn("task", F.spark_partition_id()).collect()
    assert to_multiset(row[:2] for row in rows) == to_multiset(enumerate(texts))
    assert max(to_multiset(row[2:] for row in rows).values()) < len(texts) / 3


def test_csv_round_trip_preserves_values_except_empty_strings(
    spark, tmp_path, either_reader
):
    texts = [
        "007",
        " x ",
        "a,b",
        '"',
        '""',
        "\\",
        '\\"',
        "a\nb",
        "a\r\nb",
        "\r",
        "é字😀",
        "#",
        "null",
        "",
        None,
    ]
    schema = {
        "first": "string",
        "day": "date",
        "ts": "timestamp_ntz",
        "x": "double",
        "last": "string",
    }
    rows = [
        (text, date(2025, 1, 2), DST_GAP_TIME + TICK, 1 / 3, text) for text in texts
    ] * 2
    rows.append((None,) * 5)
    write_csv(
        create_literal_df(spark, rows, schema).repartition(3), str(tmp_path / "out")
    )
    expected = [tuple(value or None for value in row) for row in rows]
    assert to_multiset(read_csv(spark, str(tmp_path / "out"), schema)) == to_multiset(
        expected
    )


def test_reload_overwrites_raw_tables(warehouse, tmp_path):
    source_dir = write_sources(
        tmp_path / "in", consent_registry="007,PP_011,2025-01-01 10:00:00.5\n"
    )
    load_source_files(warehouse, source_dir)
    loaded = load_source_files(warehouse, source_dir)
    assert to_multiset(loaded.consents) == to_multiset(
        [("007", "PP_011", datetime(2025, 1, 1, 10, 0, 0, 500_000))]
    )
    assert loaded.events.count() == 0


def test_malformed_file_fails_load_and_preserves_existing_tables(warehouse, tmp_path):
    load_source_files(
        warehouse, write_sources(tmp_path / "good", consent_registry="1,PP_011,\n")
    )
    malformed_dir = write_sources(
        tmp_path / "bad",
        consent_registry="2,PP_011,2025-02-30 00:00:00\n",
        product_events=",,,,\n",
    )
    with pytest.raises(Exception, match="FAILED_READ_FILE"):
        load_source_files(warehouse, malformed_dir)
    assert to_multiset(read_raw_tables(warehouse).consents) == to_multiset(
        [("1", "PP_011", None)]
    )
    assert read_raw_tables(warehouse).events.count() == 0


@pytest.mark.parametrize(
    "text",
    [
        "purpose_code,customer_id,consent_ts\nPP_011,1,\n",
        f"{CONSENT_HEADER}\n1,PP_011\n",
        f"{CONSENT_HEADER}\n1,PP_011,,spare\n",
        f"{CONSENT_HEADER}\n1,PP_011,14/07/2025 00:00:00\n",
    ],
    ids=["swapped header", "missing field", "spare field", "misshapen time"],
)
def test_read_csv_rejects_malformed_input(spark, tmp_path, text, either_reader):
    (tmp_path / "in.csv").write_text(text)
    with pytest.raises(
        Exception, match="FAILED_READ_FILE|MALFORMED_RECORD|wrong header"
    ):
        read_csv(
            spark, str(tmp_path / "in.csv"), SOURCE_COLUMNS["consent_registry"]
        ).collect()


def test_profile_columns_counts_code_points_and_handles_empty_tables(spark):
    df = make_df(
        spark,
        "name string, day date",
        [("é😀", "2025-01-01")] * 2 + [("É", None), (None, None)],
    )
    assert to_multiset(
        profile_columns({"full": df, "empty": df.filter("false")})
    ) == to_multiset(
        [
            ("full", "name", 4, 1, 2, 5),
            ("full", "day", 4, 2, 1, None),
            ("empty", "name", 0, 0, 0, 0),
            ("empty", "day", 0, 0, 0, None),
        ]
    )


def test_classifies_and_parses_lines(spark):
    expected = {
        "1,PP_011,": "header",
        "": "blank",
        ",,": "loaded",
        '" 1,""x""","","2025-07-14 01:02:03.4"': "loaded",
        '"' + 'x""' * 40_000 + '",PP_011,': "loaded",
        " ": "malformed",
        "1,PP_011": "malformed",
        "1,PP_011,,": "malformed",
        '"1,PP_011,': "malformed",
        '1"1,PP_011,': "malformed",
        '"1" ,PP_011,': "malformed",
        '1,PP_011,,"': "malformed",
        "1,PP_011,2025-07-14": "malformed",
        "1,PP_011,2025-7-14 01:02:03": "malformed",
        "1,PP_011,2025-07-14T01:02:03": "malformed",
        "1,PP_011, 2025-07-14 01:02:03": "malformed",
        "1,PP_011,2025-02-29 01:02:03": "malformed",
        "1,PP_011,2025-07-14 23:59:60": "malformed",
        "1,PP_011,2025-07-14 01:02:03.1234567": "malformed",
    }
    classified_rows = landing.classify_lines(make_lines(spark, expected)).collect()
    assert {row.line_text: row.verdict for row in classified_rows} == expected
    record = next(row.consent_registry for row in classified_rows if row.line_no == 4)
    assert tuple(record) == (' 1,"x"', None, datetime(2025, 7, 14, 1, 2, 3, 400_000))


def test_load_is_idempotent_and_quarantines_invalid_lines(spark, warehouse):
    first_file_df = make_lines(
        spark, [CONSENT_HEADER, "1,PP_011,", "1,PP_011,", "oops"]
    )
    second_file_df = make_lines(spark, [CONSENT_HEADER, "2,PP_012,"], file_name="b.csv")
    unknown_source_df = make_lines(spark, ["a,b"], source="invoices")
    landing.load_lines(warehouse, first_file_df)
    assert (
        landing.load_lines(
            warehouse, first_file_df.union(second_file_df).union(unknown_source_df)
        ).count()
        == 7
    )
    assert to_multiset(warehouse.read(LANDING, "consent_registry")) == to_multiset(
        [("1", "PP_011", None), ("1", "PP_011", None), ("2", "PP_012", None)]
    )
    assert to_multiset(warehouse.read(LANDING, landing.QUARANTINE)) == to_multiset(
        [
            ("consent_registry", "a.csv", 4, "oops", "malformed"),
            ("invoices", "a.csv", 1, "a,b", "unknown_source"),
        ]
    )


def test_modified_file_with_same_name_is_loaded_once(spark, warehouse):
    for consent_line in ("1,PP_011,", "2,PP_011,", "2,PP_011,", "1,PP_011,"):
        landing.load_lines(warehouse, make_lines(spark, [CONSENT_HEADER, consent_line]))
    assert to_multiset(
        warehouse.read(LANDING, "consent_registry").select("customer_id")
    ) == to_multiset("12")


def test_interrupted_load_completes_on_retry(spark, warehouse, monkeypatch):
    lines_df = make_lines(spark, [CONSENT_HEADER, "1,PP_011,", "oops"])
    original_commit = Table.commit

    def commit_or_interrupt(table, *args):
        if table.folder.name in (landing.QUARANTINE, landing.LOADED_FILES):
            raise InterruptedError
        original_commit(table, *args)

    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(Table, "commit", commit_or_interrupt)
        landing.load_lines(warehouse, lines_df)
    assert landing.load_lines(warehouse, lines_df).count() == 3
    assert warehouse.read(LANDING, "consent_registry").count() == 1
    assert warehouse.read(LANDING, landing.QUARANTINE).count() == 1


def test_line_numbers_are_sequential_across_file_splits(spark, tmp_path):
    lines = [f"line {line_no}" if line_no % 7 else "" for line_no in range(1, 400)]
    (tmp_path / "a.csv").write_bytes("".join(f"{text}\r\n" for text in lines).encode())
    with setting(spark, "spark.sql.files.maxPartitionBytes", "500"):
        lines_df = landing.read_lines(spark, str(tmp_path), "customers")
        assert to_multiset(lines_df.select("line_no", "line_text")) == to_multiset(
            enumerate(lines, 1)
        )
