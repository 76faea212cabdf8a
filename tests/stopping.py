"""Fault injection helpers that simulate a crash at a chosen point in a job."""

from collections.abc import Iterator
from contextlib import contextmanager
from itertools import count
from pathlib import Path
from unittest import mock

import pytest


class SimulatedCrash(Exception):
    """Raised to simulate a job crash."""


@contextmanager
def stopped_at(
    owner: object,
    name: str,
    call: int = 1,
    after: bool = False,
    raises: type = SimulatedCrash,
) -> Iterator[pytest.ExceptionInfo]:
    """Inject a crash before or after the given call to a function and expect the block to raise."""
    original = getattr(owner, name)
    call_counter = count(1)

    def inject_crash(*args, **kwargs):
        if next(call_counter) != call:
            return original(*args, **kwargs)
        if after:
            original(*args, **kwargs)
        raise SimulatedCrash

    with mock.patch.object(owner, name, inject_crash), pytest.raises(
        raises
    ) as exc_info:
        yield exc_info


def get_data_file_mtimes(directory: Path) -> dict[Path, int]:
    """Map each Parquet file in a directory to its modification time in nanoseconds."""
    return {file: file.stat().st_mtime_ns for file in directory.glob("*.parquet")}
