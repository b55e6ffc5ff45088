"""Matching names by equality, prefix, suffix or pattern."""

from __future__ import annotations

import operator
import re
from collections.abc import Sequence
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column

_MATCHERS = {
    "equal": lambda name, target: name == target,
    "starts_with": lambda name, target: name.startswith(target),
    "ends_with": lambda name, target: name.endswith(target),
    "regex": lambda name, target: name.rlike(rf"\A(?:{target})"),
    "search": lambda name, target: name.rlike(target),
}
_STRING_MATCHERS = {
    **_MATCHERS,
    "regex": lambda name, target: re.match(target, name),
    "search": lambda name, target: re.search(target, name),
}
MATCH_MODES = tuple(_MATCHERS)


@dataclass(frozen=True)
class NameMatch:
    """A case-sensitive test that passes if any of the targets matches.

    Mode ``regex`` matches at the start of a name, whatever follows; ``search`` matches anywhere.
    Bad arguments are refused here, before any job runs.
    """

    mode: str
    targets: Sequence[str]

    def __post_init__(self) -> None:
        if self.mode not in _MATCHERS:
            raise ValueError(
                f"unknown match mode {self.mode!r}; choose from {MATCH_MODES}"
            )
        if isinstance(self.targets, str) or not self.targets or not all(self.targets):
            raise ValueError("targets must be a list of one or more non-empty texts")
        if self.mode in ("regex", "search"):
            for pattern in self.targets:
                try:
                    re.compile(pattern)
                except re.error as error:
                    raise ValueError(f"invalid pattern {pattern!r}: {error}") from error

    def __call__(self, name: Column) -> Column:
        """Whether ``name`` matches; null for a null name."""
        return reduce(
            operator.or_,
            (_MATCHERS[self.mode](name, target) for target in self.targets),
        )

    def accepts(self, name: str) -> bool:
        """The same test for a name that is known before any job runs, such as a column's."""
        return any(_STRING_MATCHERS[self.mode](name, target) for target in self.targets)
