"""Fault injection that fails a job just before one of its writes is published."""

from __future__ import annotations

import itertools
from collections.abc import Iterator
from contextlib import contextmanager

import pytest

from smogmill.sources.folders import Folder


@contextmanager
def stopped_at_write(write_number: int) -> Iterator[None]:
    """Fail the given write between staging and publishing, and expect the enclosed job to raise."""
    original_move_to = Folder.move_to
    write_counter = itertools.count(1)

    def fail_or_publish(staging: Folder, target: Folder) -> None:
        if next(write_counter) == write_number:
            raise OSError("stopped on purpose")
        original_move_to(staging, target)

    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(Folder, "move_to", fail_or_publish)
        with pytest.raises(Exception, match="stopped on purpose"):
            yield
