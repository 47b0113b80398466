"""Inject a failure at a chosen point in a job to simulate losing a node."""

from contextlib import AbstractContextManager
from itertools import count
from unittest.mock import patch


class InjectedFailure(Exception):
    pass


def inject_failure(target: object, name: str, call: int = 1) -> AbstractContextManager:
    """Temporarily patch ``target.name`` so that call number ``call`` raises ``InjectedFailure`` instead of running."""
    original = getattr(target, name)
    call_counter = count(1)

    def wrapper(*args, **kwargs):
        if next(call_counter) == call:
            raise InjectedFailure
        return original(*args, **kwargs)

    return patch.object(target, name, wrapper)
