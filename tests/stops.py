"""Fault injection helpers that simulate a job crash just before or just after a table commit."""

from collections.abc import Iterator
from contextlib import contextmanager
from unittest.mock import patch

from cartcast.sources import files


class SimulatedCrash(Exception):
    """Raised to simulate the job being killed."""


@contextmanager
def stop_at_commit(completed: bool = False) -> Iterator[None]:
    """Simulate a crash once the data is written: before writing the commit marker, or after it if ``completed``."""
    original_write_json = files.write_json

    def crash_on_write(*args: object) -> None:
        if completed:
            original_write_json(*args)
        raise SimulatedCrash

    with patch.object(files, "write_json", crash_on_write):
        yield
