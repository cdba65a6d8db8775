"""Fault injection for interrupting a job just before a table commit."""

from collections.abc import Iterator
from contextlib import contextmanager

import pytest

from segmentry.sources.tables import Table


@contextmanager
def stopping_at(monkeypatch: pytest.MonkeyPatch, table_name: str) -> Iterator[None]:
    """Inject a failure between a table's write and its commit, and assert the block raises it."""
    original_commit = Table.commit

    def commit_or_fail(table: Table, *args) -> None:
        if table.folder.name == table_name:
            raise InterruptedError
        original_commit(table, *args)

    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(Table, "commit", commit_or_fail)
        yield
