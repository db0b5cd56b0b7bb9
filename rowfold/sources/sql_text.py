"""Minimal SQL parsing for splitting and matching top-level text. Further parsing is left to Spark."""

from __future__ import annotations

import re
from collections.abc import Iterable, Iterator
from itertools import chain, pairwise

from rowfold.functions.literals import QUOTED_STRING_PATTERN

# These regular expressions behave the same in Python and Spark.
QUOTED = rf"""{QUOTED_STRING_PATTERN}|"(?:[^"\\]++|\\[\s\S])*+"|`[^`]*+`"""
COMMENT = r"--[^\n]*+|/\*(?!\+)[\s\S]*?\*/"
# Text up to a statement-ending semicolon, with no unterminated quotes or comments.
STATEMENT_BODY = (
    rf"""(?:[^;'"`/-]++|{QUOTED}|--[^\n]*+\n|/\*[\s\S]*?\*/|/(?!\*)|-(?!-))*+"""
)
STATEMENT = re.compile(f"({STATEMENT_BODY});")
MAX_STATEMENT_CHARACTERS = 1 << 20


def split_statements(script: str | Iterable[str]) -> Iterator[str]:
    """Yield the statements of a script, given as a string or in chunks, stripping comments but not optimizer hints.

    Only one statement is buffered at a time, so a script can be arbitrarily long.
    """
    buffer = ""
    for chunk in chain([script] if isinstance(script, str) else script, ["\n;"]):
        buffer, offset = buffer + chunk, 0
        while matched := STATEMENT.match(
            buffer, offset, offset + MAX_STATEMENT_CHARACTERS
        ):
            offset = matched.end()
            if statement := re.sub(
                f"({QUOTED})|{COMMENT}", lambda m: m[1] or " ", matched[1]
            ).strip():
                yield statement
        buffer = buffer[offset:]
        if len(buffer) > MAX_STATEMENT_CHARACTERS:
            raise ValueError(
                f"A statement is too long to plan; restore bulk data as a dump: {buffer[:200]}"
            )
    if buffer:
        raise ValueError(f"A quote or comment is never closed: {buffer[:200]}")


def split(sql: str, separator: str = ",") -> list[str]:
    """Split ``sql`` on each match of ``separator`` outside quotes and parentheses."""
    spans = [
        m.span() for m in re.finditer(separator, _mask_nested_text(sql), re.IGNORECASE)
    ]
    return [
        sql[start:end].strip()
        for (_, start), (end, _) in pairwise([(0, 0), *spans, (len(sql), 0)])
    ]


def match(pattern: str, sql: str) -> dict[str, str] | None:
    """Return the named groups if ``pattern`` matches all of ``sql``, else None. Text in quotes or parentheses is masked.

    Matching is case-insensitive, a space in the pattern matches any whitespace, and unmatched groups are empty strings.
    """
    matched = re.fullmatch(
        pattern.replace(" ", r"\s+"), _mask_nested_text(sql), re.IGNORECASE | re.DOTALL
    )
    if not matched:
        return None
    return {
        name: sql[matched.start(name) : matched.end(name)].strip()
        for name in matched.groupdict()
    }


def identifier(name: str) -> str:
    """Normalize a table or column name by stripping backticks and lowercasing it."""
    return name.strip().strip("`").lower()


def _mask_nested_text(sql: str) -> str:
    """Replace text inside quotes and parentheses with underscores, preserving character offsets."""
    masked_sql = re.sub(
        QUOTED, lambda m: m[0][0] + "_" * (len(m[0]) - 2) + m[0][0], sql
    )
    masked_parts, depth = [], 0
    for part in re.split(r"([()])", masked_sql):
        depth -= part == ")"
        masked_parts.append(part if depth <= 0 else "_" * len(part))
        depth += part == "("
    return "".join(masked_parts)
