"""Capture physical plans as text for debugging and for plan assertions in tests."""

from __future__ import annotations

import io
from contextlib import redirect_stdout

from pyspark.sql import DataFrame


def plan_text(rows: DataFrame, mode: str = "simple") -> str:
    """Return the output of ``rows.explain(mode)``. After a ``collect``, this is the final executed plan."""
    with redirect_stdout(io.StringIO()) as output:
        rows.explain(mode)
    return output.getvalue()
