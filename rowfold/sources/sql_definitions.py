"""CREATE TABLE parsing shared by SQL scripts and dumps."""

from __future__ import annotations

from rowfold.operators.constraints import Constraints
from rowfold.sources.sql_text import identifier, match, split

# Patterns for ``match``, which masks parenthesized content with underscores.
TABLE = r"(?P<name>`\w+`|\w+\b)"
COLUMN_LIST = r"\s*\((?P<columns>_*)\)"
PRIMARY_KEY = rf"(?:CONSTRAINT \w+ )?PRIMARY KEY{COLUMN_LIST}"
CHECK_CONSTRAINT = r"(?:CONSTRAINT \w+ )?CHECK\s*\((?P<rule>_*)\)"
COLUMN_DEFINITION = (
    r"(?P<name>\S+) (?P<type>\w+)(?P<size>\s*\(_*\))?"
    rf"(?:(?P<required> NOT NULL)| NULL|(?P<key> PRIMARY KEY))*(?: {CHECK_CONSTRAINT})?"
)

TEXT_TYPES = ("char", "varchar", "text")
# Column types that Spark names differently, or would store with less precision.
SPARK_TYPES = {"datetime": "timestamp_ntz", "float": "double"}


def parse_table_definition(definitions: str) -> tuple[str, Constraints]:
    """Parse a CREATE TABLE body into a DDL schema and constraints. Strings are length-limited but never padded."""
    columns = []
    primary_key = []
    not_null_columns = []
    max_lengths = {}
    check_constraints = []
    for definition in split(definitions):
        if groups := match(PRIMARY_KEY, definition):
            primary_key += map(identifier, split(groups["columns"]))
        elif groups := match(CHECK_CONSTRAINT, definition):
            check_constraints.append(groups["rule"])
        elif groups := match(COLUMN_DEFINITION, definition):
            name = identifier(groups["name"])
            sql_type = groups["type"].lower()
            size = groups["size"]
            columns.append(
                f"`{name}` {'string' if sql_type in TEXT_TYPES else SPARK_TYPES.get(sql_type, sql_type + size)}"
            )
            if sql_type in TEXT_TYPES and size:
                max_lengths[name] = int(size.strip("()"))
            if groups["key"]:
                primary_key.append(name)
            if groups["required"]:
                not_null_columns.append(name)
            if groups["rule"]:
                check_constraints.append(groups["rule"])
        else:
            raise ValueError(f"Unsupported definition: {definition}")
    return ", ".join(columns), Constraints(
        primary_key, not_null_columns, max_lengths, check_constraints
    )
