"""String comparison using collations and prefix matching."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import (
    char_length,
    collate,
    isnotnull,
    least,
    left,
    lit,
    rtrim,
    sequence,
    transform,
    when,
)

from rowfold.functions.branching import case_when

PRIMARY_STRENGTH_COLLATION = "UNICODE_CI_AI"


def to_collation_key(text: Column | str) -> Column:
    """Build a comparison, grouping or join key that ignores case, accents, width, kana type and trailing spaces."""
    return collate(rtrim(text), PRIMARY_STRENGTH_COLLATION)


def prefix_distance(code: Column, target: str) -> Column:
    """Count the trailing characters that must be removed from ``target`` to make it a prefix of ``code``.

    Only an exact match has distance 0. The result is null if there is no common prefix.
    """
    prefix_branches = [
        (code.startswith(target[:-distance]), distance)
        for distance in range(1, len(target))
    ]
    return case_when([(code == target, 0), *prefix_branches])


def prefixes(text: Column | str, max_length: Column | None = None) -> Column:
    """Return the non-empty prefixes of ``text`` up to ``max_length``, shortest first, or null if there are none."""
    prefix_count = (
        char_length(text)
        if max_length is None
        else least(char_length(text), max_length)
    )
    all_prefixes = transform(
        sequence(lit(1), prefix_count), lambda length: left(text, length)
    )
    return when(isnotnull(text) & (prefix_count > 0), all_prefixes)
