"""Read and write dump files of literal INSERT statements, with one statement per line.

Because no statement spans lines, Spark splits these files like any text file and reads them in parallel.
Use ``rowfold.sources.dumps`` for files with multiple tables, DDL or multiline statements.
"""

from __future__ import annotations

import re
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    array_max,
    col,
    concat,
    concat_ws,
    expr,
    find_in_set,
    get,
    inline,
    isnotnull,
    isnull,
    lit,
    lower,
    regexp_count,
    regexp_extract,
    regexp_extract_all,
    struct,
    transform,
    translate,
    when,
    zip_with,
)
from pyspark.sql.types import StructType

from rowfold.functions.branching import case_when
from rowfold.functions.literals import (
    LITERAL_PATTERN,
    literal_text,
    try_cast_text,
    to_literal,
)
from rowfold.functions.predicates import any_of
from rowfold.operators.constraints import Constraints, require_no_violations
from rowfold.plans.workspace import materialize
from rowfold.sources.tables import StoredTable, store

BLANK_OR_COMMENT = r"\A\s*+(?:--|\z)"
VALUES_ROW = rf"\(\s*+{LITERAL_PATTERN}(?:\s*+,\s*+{LITERAL_PATTERN})*+\s*+\)"


class ParsedInserts(NamedTuple):
    """The typed ``rows`` from valid statements, and the ``unreadable`` statements that failed to parse."""

    rows: DataFrame
    unreadable: DataFrame


def insert_statements(df: DataFrame, table_name: str) -> DataFrame:
    """Return one INSERT statement per row, in a single string column suitable for ``write.text``."""
    prefix = f"INSERT INTO {table_name} ({', '.join(df.columns)}) VALUES ("
    literals = [to_literal(col(field.name), field.dataType) for field in df.schema]
    return df.select(
        concat(lit(prefix), concat_ws(", ", *literals), lit(");")).alias("value")
    )


def read_insert_scripts(
    spark: SparkSession, path: str, table_name: str, schema: StructType | str
) -> ParsedInserts:
    """Read the INSERT statements for ``table_name`` from the UTF-8 files at ``path``.

    A statement may contain multiple rows. It may list any subset of columns in any order, or omit the
    column list and supply every value. Parsing is all-or-nothing per statement: an invalid statement
    is reported with its ``file`` and ``problem``. Blank lines and comment lines are skipped.
    """
    lines_df = spark.read.text(path).selectExpr(
        "_metadata.file_path AS file", "value AS statement"
    )
    return parse_inserts(
        lines_df.filter(~col("statement").rlike(BLANK_OR_COMMENT)), table_name, schema
    )


def parse_inserts(
    statements_df: DataFrame, table_name: str, schema: StructType | str
) -> ParsedInserts:
    """Parse literal INSERTs for ``table_name`` from a DataFrame with ``file`` and ``statement`` columns."""
    table_schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    parsed_df = materialize(
        _parse_typed_rows(
            _split(statements_df, table_name, table_schema), table_schema
        ),
        "insert-statements",
    )
    return ParsedInserts(
        parsed_df.select(inline("rows")),
        parsed_df.select("fault.*").filter("problem IS NOT NULL"),
    )


def import_insert_scripts(
    spark: SparkSession,
    path: str,
    table_name: str,
    schema: StructType | str,
    location: str,
    constraints: Constraints | None = None,
    quarantine: str | None = None,
) -> DataFrame:
    """Overwrite the table at ``location`` with rows from the scripts at ``path``, and return the stored rows.

    Unparsable statements are written to ``quarantine``. If no quarantine path is given, they fail the
    import and the table is left unchanged.
    """
    parsed = read_insert_scripts(spark, path, table_name, schema)
    if quarantine:
        store(parsed.unreadable, quarantine)
    else:
        require_no_violations(parsed.unreadable, "Some statements cannot be read")
    return (
        StoredTable(spark, location)
        .create(schema, constraints, rows=parsed.rows)
        .read()
    )


def _split(statements_df: DataFrame, table_name: str, schema: StructType) -> DataFrame:
    """Add each statement's raw values per row (``texts``) and the position of each schema column (``places``).

    Omitted columns have position -1. ``width`` is the number of columns that the statement lists.
    """
    prefix_pattern = rf"(?is)\A\s*+INSERT\s++INTO\s++`?{re.escape(table_name)}(?:`|\b)\s*+(?:\(([^()]++)\))?+"
    statement_pattern = rf"{prefix_pattern}\s*+VALUES\s*+({VALUES_ROW}(?:\s*+,\s*+{VALUES_ROW})*+)\s*+;?+\s*+(?:--.*+)?+\z"
    raw_rows = transform(
        regexp_extract_all(
            regexp_extract("statement", statement_pattern, 2), lit(VALUES_ROW), 0
        ),
        lambda row: transform(
            regexp_extract_all(row, lit(LITERAL_PATTERN), 0), literal_text
        ),
    )
    schema_columns = [name.lower() for name in schema.names]
    listed_columns = lower(
        translate(regexp_extract("statement", prefix_pattern, 1), "` \t\r\n", "")
    )
    insert_columns = when(col("listed") == "", ",".join(schema_columns)).otherwise(
        col("listed")
    )
    positions = array(
        *[find_in_set(lit(name), insert_columns) - 1 for name in schema_columns]
    )
    num_columns = regexp_count(insert_columns, lit(",")) + 1
    return statements_df.withColumn("listed", listed_columns).withColumns(
        {"texts": raw_rows, "places": positions, "width": num_columns}
    )


def _parse_typed_rows(statements_df: DataFrame, schema: StructType) -> DataFrame:
    """Return either the typed ``rows`` or the error details (``fault``) for each statement."""
    positions = {name: col("places")[index] for index, name in enumerate(schema.names)}

    def cast_row(raw_values: Column) -> Column:
        return struct(
            *[
                try_cast_text(get(raw_values, pos), schema[name].dataType).alias(name)
                for name, pos in positions.items()
            ]
        )

    def has_failed_cast(raw_values: Column, row: Column) -> Column:
        return any_of(
            isnotnull(get(raw_values, pos)) & isnull(row[name])
            for name, pos in positions.items()
        )

    error_reason = case_when(
        [
            (expr("size(texts) = 0"), "not an insert of literal rows into this table"),
            (
                expr("size(array_remove(places, -1)) < width"),
                "unknown or repeated column",
            ),
            (
                expr("exists(texts, row -> size(row) <> width)"),
                "wrong number of values",
            ),
            (
                array_max(zip_with("texts", "rows", has_failed_cast)),
                "value of the wrong type",
            ),
        ]
    )
    return (
        statements_df.withColumn("rows", transform("texts", cast_row))
        .withColumn("problem", error_reason)
        .selectExpr(
            "if(problem IS NULL, rows, NULL) AS rows",
            "if(problem IS NULL, NULL, struct(file, statement, problem)) AS fault",
        )
    )
