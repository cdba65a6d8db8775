"""Builders for small test datasets. All customers, addresses and numbers are synthetic."""

import random
from collections import Counter
from collections.abc import Iterable, Sequence
from datetime import date, datetime, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession

from segmentry.operators.frames import create_literal_df
from segmentry.schemas import (
    ASSIGNMENT_COLUMNS,
    LINE_COLUMNS,
    MART_COLUMNS,
    PLANS,
    SOURCE_COLUMNS,
)
from segmentry.sources.extract import Extract

ANCHOR = datetime(2025, 6, 30)
TICK = timedelta(microseconds=1)

# Local times that are nonexistent and ambiguous, respectively, in New York due to DST.
DST_GAP_TIME = datetime(2025, 3, 9, 2, 30)
DST_AMBIGUOUS_TIME = datetime(2024, 11, 3, 1, 30)

PURPOSES = [(f"Purpose {n}", f"PP_{n:03d}", "Consent") for n in (1, 2, 11, 12, 13, 14)]

_ARROW_TYPES = {
    "string": pa.string(),
    "bigint": pa.int64(),
    "date": pa.date32(),
    "timestamp_ntz": pa.timestamp("us"),
}


def customer_id(number: int | None) -> str | None:
    return None if number is None else f"CUST_{number:06d}"


def parse_customer_number(identifier: str) -> int:
    return int(identifier.removeprefix("CUST_"))


def customer(
    number, plan="basic", status="active", changed=None, email="c@example.com"
) -> tuple:
    return customer_id(number), email, None, date(2024, 1, 15), plan, status, changed


def make_event(number, event_type, ts, event_id="EVT", properties=None) -> tuple:
    return event_id, customer_id(number), event_type, ts, properties


def make_interaction(
    number, interaction_type, ts, campaign_id="CMP_1", channel="email"
) -> tuple:
    return "INT", customer_id(number), campaign_id, channel, interaction_type, ts


def consent(number, purpose="PP_011", ts=datetime(2025, 1, 1)) -> tuple:
    return f"{number:06d}", purpose, ts


def ago(days: float = 0, **timedelta_kwargs: float) -> datetime:
    return ANCHOR - timedelta(days=days, **timedelta_kwargs)


def make_df(spark: SparkSession, schema: str, rows: Iterable[Sequence]) -> DataFrame:
    """Create a DataFrame from rows and a schema string such as "a int, b string"."""
    return create_literal_df(
        spark, rows, dict(column.split() for column in schema.split(", "))
    )


def make_extract(
    spark: SparkSession, customers=(), events=(), interactions=(), consents=None
) -> Extract:
    """Build an extract from raw tuples. If ``consents`` is omitted, every customer has consent."""
    if consents is None:
        consents = [
            consent(parse_customer_number(row[0])) for row in customers if row[0]
        ]
    tables = dict(
        zip(SOURCE_COLUMNS, (customers, events, interactions, consents, PURPOSES))
    )
    return Extract(
        lambda source: create_literal_df(spark, tables[source], SOURCE_COLUMNS[source])
    )


def make_mart_rows(spark: SparkSession, **customers: dict) -> DataFrame:
    """Build one mart row per customer ID, eligible by default, with unspecified columns null."""
    rows = [
        {"customer_id": name, "is_eligible": True} | row
        for name, row in customers.items()
    ]
    return create_literal_df(
        spark, [list(map(row.get, MART_COLUMNS)) for row in rows], MART_COLUMNS
    )


def to_multiset(rows: DataFrame | Iterable[Sequence]) -> Counter:
    """Convert rows to a multiset of tuples for order-independent comparison."""
    return Counter(map(tuple, rows.collect() if isinstance(rows, DataFrame) else rows))


def write_parquet(
    path: Path, columns: dict[str, str], rows: Iterable[Sequence]
) -> None:
    schema = pa.schema({name: _ARROW_TYPES[dtype] for name, dtype in columns.items()})
    path.parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(
        pa.Table.from_pylist([dict(zip(columns, row)) for row in rows], schema), path
    )


def write_edge_case_extract(folder: Path, seed: int = 7) -> None:
    """Write all sources with nulls, duplicates, ties, window boundary times and one skewed key."""
    rng = random.Random(seed)

    def sample(common: Sequence, edge_cases: Sequence = ()):
        return (
            rng.choice(common)
            if rng.random() < 0.88
            else rng.choice([None, *edge_cases])
        )

    def sample_customer_number() -> int | None:
        return sample([1, rng.randint(2, 25), rng.randint(2, 60)], [999])

    def sample_timestamp(number: int | None = None) -> datetime | None:
        jitter = (
            rng.choice([0, 0, 1, -1, 1_800_000_000, rng.randrange(86_400_000_000)])
            * TICK
        )
        days = rng.choice(
            [0, 3, 7, 14, 28, 30, 60, 90, *rng.choices(range(-14, 110), k=8)]
        )
        days = max(days, 25) if number and number % 5 == 0 else days
        return sample([ago(days) + jitter], [DST_GAP_TIME, DST_AMBIGUOUS_TIME])

    def sample_event_type(number: int | None) -> str | None:
        rare_types = ["Login", "support_ticket" if number and number % 2 else "LOGIN"]
        return sample(
            ["login"] * 12 + ["stream_start", "feature_use"] * 4 + rare_types, [""]
        )

    def add_duplicates(rows: list[tuple]) -> list[tuple]:
        return rows + rng.choices(rows, k=len(rows) // 15)

    def generate_customers() -> list[tuple]:
        return [
            (
                customer_id(1 if n == 1 else sample([n], [n, n, n + 1])),
                sample(
                    [f"c{n}@example.com", f" C{n // 3}@Example.com"],
                    ["", " ", 'é,"x"\n'],
                ),
                sample([f"0{n}", f"0-{n // 2}"], ["n/a", ""]),
                sample([ago(rng.randrange(400)).date()]),
                sample(
                    ["basic", "standard", "premium", "Premium"],
                    ["basic ", "LÉGACY", ""],
                ),
                sample(
                    ["active"] * 4 + ["Active", "churned", "churned"],
                    ["paused", "active "],
                ),
                sample([ago(rng.choice([-1, 0, 10, 30, 45, 90, 91])).date()]),
            )
            for n in range(1, 66)
        ]

    def generate_consents() -> list[tuple]:
        return [
            (
                sample(
                    [f"{n:06d}"], [f" {n:06d} ", str(n), f"{n:06d}\t", "", "1234567"]
                ),
                sample([code for _, code, _ in PURPOSES], ["PP_999", "pp_011"]),
                sample_timestamp(),
            )
            for n in (
                rng.choice([1, *rng.choices(range(2, 66), k=3)]) for _ in range(260)
            )
        ]

    events = [
        make_event(
            (number := sample_customer_number()),
            sample_event_type(number),
            sample_timestamp(number),
            sample([f"EVT_{n}"], ["EVT_0", "EVT_0"]),
            sample(
                ['{"feature":"cast"}', '{"feature":"a\\"b\\u00e4"}'],
                ['{"feature":1}', "{", ""],
            ),
        )
        for n in range(2_500)
    ]
    interactions = [
        (
            sample([f"INT_{n}"], ["INT_0"]),
            customer_id(sample_customer_number()),
            sample(["CMP_1", "CMP_1", "CMP_2"], ["CMP_3", "cmp_1"]),
            sample(["email", "Email", "sms", "push"], ["paid_social", "sms "]),
            sample(
                ["sent", "delivered", "Delivered", "opened"],
                ["clicked", "clicked", "unsubscribed"],
            ),
            sample_timestamp(),
        )
        for n in range(2_500)
    ]
    tables = {
        "customers": generate_customers(),
        "customers_next": generate_customers(),
        "product_events": events,
        "campaign_interactions": interactions,
        "consent_registry": generate_consents(),
        "consent_registry_next": generate_consents(),
    }
    for name, rows in tables.items():
        columns, rows = SOURCE_COLUMNS[name.removesuffix("_next")], add_duplicates(rows)
        for part in range(2):
            write_parquet(
                folder / f"{name}.parquet" / f"{part}.parquet", columns, rows[part::2]
            )
    purposes = [*PURPOSES, (None, "PP_020", "consent"), ("Unused", "PP_021", None)]
    write_parquet(
        folder / "consent_purpose_code.parquet",
        SOURCE_COLUMNS["consent_purpose_code"],
        purposes,
    )

    # Synthetic CSV lines, many of them deliberately malformed.
    fields = ["", "a", '"b,""c"""', '""', 'x"y', '"open', "2025-07-14", "2025-02-30"]
    fields += [
        "",
        "",
        "",
        "2025-07-14 01:02:03.5",
        "2025-03-09 02:30:00",
        "2025-07-14 24:00:00",
    ]
    lines = [
        (
            n,
            source,
            f"{source}.csv",
            n // 5 + 1,
            ",".join(rng.choices(fields, k=num_fields)),
        )
        for n, source in enumerate(list(SOURCE_COLUMNS) * 120)
        for num_fields in [
            len(SOURCE_COLUMNS[source]) + rng.choice([0, 0, 0, 0, 1, -1, -2])
        ]
    ]
    landing_rows = {
        "customers": [
            customer(n % 5 + 2, plan) for n, plan in enumerate([*PLANS, None] * 3)
        ],
        "product_events": [make_event(2, "Login", ago(-15))] * 12,
        "consent_registry": [consent(n) for n in range(2, 9)],
    }
    for source, rows in landing_rows.items():
        csv_lines = [",".join(str(value or "") for value in row) for row in rows]
        start = len(lines)
        lines += [
            (n, source, f"{n % 2}.csv", n % 3 + 2, t)
            for n, t in enumerate(csv_lines, start)
        ]
    write_parquet(folder / "landing_lines.parquet", LINE_COLUMNS, lines)

    assignments = [
        (
            sample([f"CMP_{n}" for n in range(9)], [f"CMP_{n}" for n in range(9, 30)]),
            customer_id(sample_customer_number()),
            sample(["treatment"] * 3 + ["Control"], ["preview", "control "]),
            sample_timestamp(),
        )
        for _ in range(400)
    ]
    write_parquet(
        folder / "holdout_assignments.parquet",
        ASSIGNMENT_COLUMNS,
        add_duplicates(assignments),
    )
