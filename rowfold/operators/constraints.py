"""Table constraint checks that either report the violating rows or raise an error to block a write."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    char_length,
    col,
    concat_ws,
    count,
    expr,
    inline,
    isnotnull,
    isnull,
    lit,
    octet_length,
    struct,
    to_json,
    when,
)

from rowfold.functions.branching import case_when
from rowfold.functions.predicates import all_not_null, any_of
from rowfold.operators.collated import comparison_keys
from rowfold.operators.joins import where_exists

MISSING_KEY = "missing_key"
MISSING_VALUE = "missing_value"
TOO_LONG = "too_long"
RULE_VIOLATION = "broken_rule"
DUPLICATE_KEY = "repeated_key"
MAX_ERROR_EXAMPLES = 3


class ConstraintViolation(ValueError):
    """Raised when rows violate a constraint and must not be written. ``examples`` holds a few of the violations."""

    def __init__(self, message: str, examples: Sequence[dict]):
        super().__init__(f"{message}, for example: {examples}")
        self.examples = examples


@dataclass(frozen=True)
class Constraints:
    """The constraints that a table's rows must satisfy.

    Attributes:
        key: primary key columns, which must be non-null and unique in combination.
        required: additional non-nullable columns.
        max_lengths: the maximum length of each string column, in code points.
        rules: SQL CHECK conditions that must not be false; a null result passes.
        loose_key: whether string keys that differ only in case, accents or trailing spaces count as duplicates.
    """

    key: Sequence[str] = ()
    required: Sequence[str] = ()
    max_lengths: Mapping[str, int] = field(default_factory=dict)
    rules: Sequence[str] = ()
    loose_key: bool = False

    def key_of(self, df: DataFrame) -> list[Column]:
        """Return the key columns of ``df`` for comparison, collated if ``loose_key`` is set."""
        return comparison_keys(df, self.key, self.loose_key)

    def row_fault(self) -> Column:
        """Return a column with each row's first row-level violation, or null if it has none."""
        too_long = any_of(
            char_length(name) > limit for name, limit in self.max_lengths.items()
        )
        return case_when(
            [
                (~all_not_null([*self.key, *self.required]), MISSING_VALUE),
                (too_long, TOO_LONG),
                (any_of(~expr(rule) for rule in self.rules), RULE_VIOLATION),
            ]
        )

    def enforce(self, df: DataFrame, existing_df: DataFrame | None = None) -> None:
        """Raise ``ConstraintViolation`` if ``df`` violates a constraint or has a key already in ``existing_df``."""
        if not (self.key or self.required or self.max_lengths or self.rules):
            return
        row_json = to_json(struct(*(self.key or df.columns))).alias("row")
        violations = df.select(self.row_fault().alias("fault"), row_json).filter(
            isnotnull("fault")
        )
        if self.key:
            keys = df.select(*self.key_of(df)).filter(all_not_null(self.key))
            if existing_df is not None:
                keys = keys.union(
                    where_exists(
                        existing_df.select(*self.key_of(existing_df)), keys, self.key
                    )
                )
            duplicates = find_key_violations(keys, self.key, count_as="__rows")
            violations = violations.union(
                duplicates.select(lit(DUPLICATE_KEY), row_json)
            )
        require_no_violations(violations, "Rows break the table's constraints")


def require_no_violations(violations: DataFrame, message: str) -> None:
    """Raise ``ConstraintViolation`` if ``violations`` is not empty."""
    examples = violations.take(MAX_ERROR_EXAMPLES)
    if examples:
        raise ConstraintViolation(message, [row.asDict() for row in examples])


def find_key_violations(
    df: DataFrame, key_cols: Sequence[str], count_as: str = "row_count"
) -> DataFrame:
    """Return the keys that are duplicated or contain a null, with their row counts."""
    counts = df.groupBy(*key_cols).agg(count("*").alias(count_as))
    return counts.filter((col(count_as) > 1) | ~all_not_null(key_cols))


def find_collated_key_violations(df: DataFrame, key_cols: Sequence[str]) -> DataFrame:
    """Return the keys that contain a null or are duplicated under collation, with their row and spelling counts.

    Each key is reported in its minimum spelling. Rows are pre-aggregated by exact spelling, so the expensive Unicode
    collation processes each spelling only once.
    """
    spellings = df.groupBy(*key_cols).agg(count("*").alias("__rows"))
    counts = F.sum("__rows").alias("row_count"), count("*").alias("spelling_count")
    collated = spellings.groupBy(*comparison_keys(df, key_cols)).agg(
        F.min(struct(*key_cols)).alias("__least"), *counts
    )
    return collated.select("__least.*", "row_count", "spelling_count").filter(
        (col("row_count") > 1) | ~all_not_null(key_cols)
    )


def find_missing_values(df: DataFrame, required_cols: Sequence[str]) -> DataFrame:
    """Return the rows with nulls in required columns, listed comma-separated in ``missing_columns``."""
    missing_cols = concat_ws(",", *[when(isnull(name), name) for name in required_cols])
    return df.filter(~all_not_null(required_cols)).withColumn(
        "missing_columns", missing_cols
    )


def find_rule_violations(df: DataFrame, rule: Column) -> DataFrame:
    """Return the rows for which ``rule`` is false. As with a CHECK constraint, a null result passes."""
    return df.filter(~rule)


def find_length_violations(
    df: DataFrame, max_lengths: Mapping[str, int], keep: Sequence[str]
) -> DataFrame:
    """Return one row per value over its length limit, with the ``keep`` columns and its character and byte counts."""
    length_checks = {
        name: char_length(name) > limit for name, limit in max_lengths.items()
    }
    violations = [
        when(
            is_too_long,
            struct(lit(name).alias("column_name"), col(name).alias("bad_value")),
        )
        for name, is_too_long in length_checks.items()
    ]
    return (
        df.filter(any_of(length_checks.values()))
        .select(*keep, inline(array_compact(array(*violations))))
        .withColumns(
            {
                "char_count": char_length("bad_value"),
                "byte_count": octet_length("bad_value"),
            }
        )
    )
