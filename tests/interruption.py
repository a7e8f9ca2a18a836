"""Fault injection for simulating a job failure between two writes."""

from collections.abc import Iterator
from contextlib import contextmanager

import pytest

from gridloom.sources.outputs import OutputFolder, Table


@contextmanager
def stopped_after_writing(table: Table, times: int = 1) -> Iterator[None]:
    """Make the enclosed job fail right after it has written ``table`` the given number of times."""
    original_publish = OutputFolder.publish
    written_tables = []

    def publish_then_fail(out, target_table, df):
        result = original_publish(out, target_table, df)
        written_tables.append(target_table.name)
        if written_tables.count(table.name) == times:
            raise RuntimeError("stopped on purpose")
        return result

    with pytest.MonkeyPatch.context() as patch, pytest.raises(
        Exception, match="on purpose"
    ):
        patch.setattr(OutputFolder, "publish", publish_then_fail)
        yield
