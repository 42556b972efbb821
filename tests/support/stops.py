"""Fault injection for simulating job failures at commit boundaries."""

from contextlib import contextmanager
from itertools import count

import pytest

from dwellmap.sources.store import Store


@contextmanager
def stopped_at_commit(number, after=False):
    """Inject a failure at commit ``number`` (1-based) and assert that the block raises it.

    The failure occurs just before the commit, or just after it if ``after`` is true.
    """
    original_commit = Store.commit
    call_counter = count(1)

    def failing_commit(store):
        should_fail = next(call_counter) == number
        if after or not should_fail:
            original_commit(store)
        if should_fail:
            raise RuntimeError("stopped on purpose")

    with pytest.MonkeyPatch.context() as patch, pytest.raises(
        Exception, match="stopped on purpose"
    ):
        patch.setattr(Store, "commit", failing_commit)
        yield
