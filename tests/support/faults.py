"""Fault injection for simulating a node failure at a chosen point in a job."""

from collections.abc import Iterator
from contextlib import contextmanager
from itertools import count
from unittest.mock import patch


class InjectedFailure(Exception):
    """Raised by a test to simulate a job failure."""


@contextmanager
def stopping_at(owner: object, function: str, call: int = 1) -> Iterator[None]:
    """Patch a function so that its n-th call raises :class:`InjectedFailure` instead of running."""
    original = getattr(owner, function)
    call_counter = count(1)

    def fail_on_nth_call(*args, **kwargs):
        if next(call_counter) == call:
            raise InjectedFailure("stopped by the test")
        return original(*args, **kwargs)

    with patch.object(owner, function, fail_on_nth_call):
        yield
