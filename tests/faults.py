"""Fault injection helpers for interrupting a job at a specific point."""

from collections.abc import Iterator
from contextlib import contextmanager
from itertools import count
from unittest import mock

from reelwise.sources import files


class Stop(Exception):
    """Raised to simulate a process crash."""


@contextmanager
def stop_at(owner: object, name: str, call: int = 1) -> Iterator[None]:
    """Patch a function or method to raise `Stop` instead of running its ``call``-th invocation."""
    original = getattr(owner, name)
    call_counter = count(1)

    def inject_fault(*args, **kwargs):
        if next(call_counter) == call:
            raise Stop(name)
        return original(*args, **kwargs)

    with mock.patch.object(owner, name, inject_fault):
        yield


@contextmanager
def stop_before_commit(table: str) -> Iterator[None]:
    """Raise `Stop` after a table's files are written but before the version is committed."""
    original = files.create_json

    def inject_fault(spark, path, record):
        if f"/{table}/_versions/" in path:
            raise Stop(table)
        original(spark, path, record)

    with mock.patch.object(files, "create_json", inject_fault):
        yield
