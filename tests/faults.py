"""Fault injection for failing a job at a chosen point."""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager
from itertools import count
from unittest import mock

import pytest

_FAULT_MESSAGE = "stopped by the test"


@contextmanager
def stopped_at(
    owner: object, name: str, call: int = 1, after: bool = False
) -> Iterator[None]:
    """Inject a fault into `owner.name` and assert that the block fails with it.

    The fault is raised just before call number `call` (1-based), or just after if `after` is set.
    """
    original = getattr(owner, name)
    call_counter = count(1)

    def inject_fault(*args, **kwargs):
        if next(call_counter) != call:
            return original(*args, **kwargs)
        if after:
            original(*args, **kwargs)
        raise OSError(_FAULT_MESSAGE)

    with mock.patch.object(owner, name, inject_fault), pytest.raises(
        Exception, match=_FAULT_MESSAGE
    ):
        yield
