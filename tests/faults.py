"""Making a run stop at a chosen step."""

import itertools
from collections.abc import Iterator
from contextlib import contextmanager

import pytest

from martwright.sources.filesystem import FileSystem
from martwright.warehouse import catalog

# Everything by which a run changes the storage or the catalog once its rows are written.
_FAULT_INJECTION_POINTS = [
    (FileSystem, "move"),
    (FileSystem, "create_note"),
    (catalog, "point"),
    (catalog, "_create"),
    (catalog, "_knows_all_partitions"),
]


class SimulatedCrash(BaseException):
    """Stands for the death of the process: no error handler gets to run."""


@contextmanager
def failing_at(
    number: int, error: BaseException, only: str | None = None
) -> Iterator[list]:
    """Raise instead of the step with this number, and swallow that. The list tells if it came."""
    calls, stopped_at = itertools.count(), []

    def faulty(step):
        def attempt(*arguments):
            if next(calls) == number:
                stopped_at.append(step.__name__)
                raise error
            return step(*arguments)

        return attempt

    with pytest.MonkeyPatch.context() as patch:
        for owner, name in _FAULT_INJECTION_POINTS:
            if only in (None, name):
                patch.setattr(owner, name, faulty(getattr(owner, name)))
        try:
            yield stopped_at
            assert not stopped_at, "the fault was not reported"
        except type(error) as raised:
            assert raised is error
