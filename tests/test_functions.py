from datetime import date, datetime, timedelta
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from segmentry.functions import text, timestamps
from segmentry.functions.measures import is_upgrade
from segmentry.functions.parsing import get_json_string_field
from tests.samples import DST_GAP_TIME, make_df


def evaluate_function(spark, function, inputs):
    df = make_df(spark, "value string", [(value,) for value in inputs])
    return dict(df.select("value", function("value")).collect())


def test_fold_case_handles_unicode_and_preserves_whitespace(spark):
    expected = {
        "LÉGACY ": "légacy ",
        "basic": "basic",
        "BASIC": "basic",
        "": "",
        None: None,
    }
    assert (
        evaluate_function(
            spark, lambda column: text.fold_case(column, ["basic"]), expected
        )
        == expected
    )


def test_trimmed_customer_id_strips_only_spaces(spark):
    expected = {
        " 7 ": "CUST_7",
        "7\t": "CUST_7\t",
        " ": "CUST_",
        "CUST_7": "CUST_CUST_7",
        None: None,
    }
    assert evaluate_function(spark, text.trimmed_customer_id, expected) == expected


def test_padded_customer_id_does_not_truncate(spark):
    expected = {
        "7": "CUST_000007",
        " 7": "CUST_0000 7",
        "1234567": "CUST_1234567",
        None: None,
    }
    assert evaluate_function(spark, text.padded_customer_id, expected) == expected


def test_quoted_text_round_trips_through_sql(spark):
    raw_text = "it's a \\ back\\'slash"
    assert spark.sql(f"SELECT {text.quoted(raw_text)}").first()[0] == raw_text


def test_get_json_string_field_requires_single_valid_object(spark):
    valid_cases = {
        '{"feature":"cast"}': "cast",
        ' {"a":{"feature":1},"feature":" \\u00c4\\n"}\n': " Ä\n",
        '{"feature":""}': "",
        '{"feature":"same","feature":"same"}': "same",
    }
    # Synthetic inputs that are malformed or lack a top-level "feature" string.
    invalid_inputs = [
        None,
        "",
        "null",
        "{}",
        '{"feature":1}',
        '{"feature":["a"]}',
        '{"Feature":"a"}',
        '{"a":{"feature":"a"}}',
        '[{"feature":"a"}]',
        "{'feature':'a'}",
        '{"feature":"a"',
        '{"feature":"a",}',
        '{"feature":"a","n":NaN}',
        '{"feature":"a"} more',
        '{"feature":"a"},{}',
        '{"feature":"a"}]',
    ]
    expected = valid_cases | dict.fromkeys(invalid_inputs)
    assert (
        evaluate_function(
            spark, lambda c: get_json_string_field(F.col(c), "feature"), expected
        )
        == expected
    )


def test_is_upgrade_requires_known_plans_and_higher_tier(spark):
    plan_changes = [
        ("basic", "premium"),
        ("premium", "basic"),
        ("trial", "basic"),
        ("basic", None),
    ]
    result_df = make_df(spark, "old string, new string", plan_changes).select(
        is_upgrade(F.col("old"), F.col("new"))
    )
    assert [row[0] for row in result_df.collect()] == [True, False, False, False]


def test_time_arithmetic_ignores_daylight_saving(spark):
    ts = timestamps.timestamp(DST_GAP_TIME)
    row = (
        spark.range(1)
        .select(
            timestamps.hour_start(ts),
            ts + timestamps.days(1),
            timestamps.seconds_between(
                timestamps.timestamp("2025-03-09 01:59:59.5"), ts
            ),
            F.unix_seconds(timestamps.watermark_time(ts)),
            timestamps.epoch_hour(ts),
        )
        .first()
    )
    assert row[:3] == (
        datetime(2025, 3, 9, 2),
        DST_GAP_TIME + timedelta(days=1),
        Decimal("1800.5"),
    )
    assert (
        row[3] == (DST_GAP_TIME.replace(year=4025) - timestamps.EPOCH).total_seconds()
    )
    assert row[4] == (DST_GAP_TIME - timestamps.EPOCH) // timedelta(hours=1)


def test_date_parsing_is_strict():
    assert timestamps.to_midnight(date(2025, 6, 30)) == timestamps.to_midnight(
        "2025-06-30"
    )
    for invalid_date in ("2025-02-30", "2025-06-30 12:00", "2025-06-30T00:00+02:00"):
        with pytest.raises(ValueError):
            timestamps.to_midnight(invalid_date)


def test_get_current_time_uses_clock_unless_overridden(spark):
    assert timestamps.get_current_time(spark, "2025-07-14 09:30") == datetime(
        2025, 7, 14, 9, 30
    )
    assert abs(timestamps.get_current_time(spark) - datetime.now()) < timedelta(days=1)
