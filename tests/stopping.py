"""Inject a failure between two of a job's writes."""

from collections.abc import Iterator
from contextlib import contextmanager

import pytest

from stintwise.sources.table import Table

MESSAGE = "stopped by the test"


@contextmanager
def stopped_at(table_name: str) -> Iterator[None]:
    """Fail just before the commit to ``table_name`` and assert that the block raises that error."""

    def inject_failure(commit):
        def wrapper(table, folder):
            if table.spec.name == table_name:
                raise RuntimeError(MESSAGE)
            return commit(table, folder)

        return wrapper

    with pytest.MonkeyPatch.context() as patch, pytest.raises(Exception, match=MESSAGE):
        patch.setattr(Table, "commit", inject_failure(Table.commit))
        yield
