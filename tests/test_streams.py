"""Tests for streaming jobs across multiple input batches, with a simulated crash after the first."""

from datetime import date, datetime, timedelta
from pathlib import Path

import pytest
from segmentry.streaming.landing import LandedEvents
from tests.samples import (
    to_multiset,
    customer_id,
)

HALF_HOUR = timedelta(minutes=30)


def run(job, *inputs):
    job.start(*inputs).awaitTermination()


def run_and_crash(job, *inputs):
    """Run the job, simulating a crash between the last batch's write and its checkpoint commit."""
    run(job, *inputs)
    commits_dir = Path(job.checkpoint.removeprefix("file:")) / "commits"
    last_batch_id = max(int(file.name) for file in commits_dir.glob("[0-9]*"))
    (commits_dir / str(last_batch_id)).unlink()
    (commits_dir / f".{last_batch_id}.crc").unlink(missing_ok=True)


def test_landed_events(warehouse, tmp_path):
    # Synthetic files: a.csv has a deliberately malformed line; b.csv has a record in place of its header.
    job = LandedEvents(warehouse)
    landing_dir = tmp_path / "landed"
    landing_dir.mkdir()
    (landing_dir / "a.csv").write_text(
        'header\ne1,c,LOGIN,,"{""a"":1}"\n\ne2,c,login,,"open\ne3,,,,\n'
    )
    run_and_crash(job, str(landing_dir))
    (landing_dir / "b.csv").write_text("e4,,,,\ne3,,,,\n")
    run(job, str(landing_dir))
    id_only_row = ("e3", None, None, None, None)
    assert to_multiset(job.read()) == to_multiset(
        [("e1", "c", "login", None, '{"a":1}'), id_only_row, id_only_row]
    )
    (quarantined_row,) = job.quarantine.read().collect()
    assert (Path(quarantined_row.file_name).name, quarantined_row.line_no) == (
        "a.csv",
        4,
    )


FAR_FUTURE = datetime(2052, 1, 1)


def set_aside(job):
    return to_multiset(job.set_aside.read().select("ts", "reason"))
