"""Append literal rows to a stored table as a sequence of inserts."""

from __future__ import annotations

import logging
from collections.abc import Iterable, Sequence
from typing import Any, NamedTuple

from rowfold.operators.constraints import ConstraintViolation
from rowfold.sources.tables import StoredTable

log = logging.getLogger(__name__)


class Insert(NamedTuple):
    """Rows to insert, matched by position or to the listed ``columns``. Omitted columns are set to null."""

    rows: Sequence[Sequence[Any]]
    columns: Sequence[str] | None = None


class RejectedInsert(NamedTuple):
    """A rejected insert, with its 1-based position, the violated constraint and the offending key."""

    number: int
    reason: str
    row: str


def append_literal_rows(
    table: StoredTable, inserts: Iterable[Insert]
) -> list[RejectedInsert]:
    """Validate each insert against the current table state, then append or reject it atomically.

    Rejections are logged and returned, and later inserts still run. Pre-existing violations do not cause a rejection.
    """
    rejected_inserts = []
    for insert_number, insert in enumerate(inserts, 1):
        try:
            table.insert_values(insert.rows, insert.columns)
        except ConstraintViolation as violation:
            rejected_inserts.append(
                RejectedInsert(
                    insert_number,
                    violation.examples[0]["fault"],
                    violation.examples[0]["row"],
                )
            )
            log.warning("Insert %d was refused: %s in %s", *rejected_inserts[-1])
    return rejected_inserts
