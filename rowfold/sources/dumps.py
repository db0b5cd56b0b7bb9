"""Restore a database from dump files containing DDL and literal INSERT statements for multiple tables.

Spark splits the files at semicolons, but an input split may start inside a string literal or a comment. The first
pass therefore computes each split's end state for every possible start state. These states are chained through each
file, and a second pass extracts the statements. Only the few statements that span split boundaries are shuffled.
"""

from __future__ import annotations

import re
import warnings
from collections.abc import Iterator, Sequence
from functools import partial, reduce
from itertools import groupby
from typing import NamedTuple

import pyarrow as pa
from pyspark.errors import ParseException
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    btrim,
    coalesce,
    col,
    collect_list,
    count_if,
    lit,
    lower,
    octet_length,
    regexp_extract,
    regexp_replace,
    sort_array,
    struct,
    when,
)
from pyspark.sql.types import StructType

from rowfold.operators.constraints import Constraints, require_no_violations
from rowfold.plans.concurrency import run_concurrently
from rowfold.plans.shipping import ship_package
from rowfold.plans.workspace import materialize
from rowfold.sources.insert_scripts import parse_inserts
from rowfold.sources.sql_definitions import TABLE, parse_table_definition
from rowfold.sources.sql_text import STATEMENT_BODY, COMMENT, QUOTED, match
from rowfold.sources.tables import StoredTable, store

# Possible lexer states at a semicolon: no open delimiter, an open quote of any kind, or an open comment.
OPENING_DELIMITERS = ("", "'", '"', "`", "--", "/*")
UNCLOSED_DELIMITER = re.compile(
    rf"(?:{STATEMENT_BODY};)*+{STATEMENT_BODY}({'|'.join(map(re.escape, OPENING_DELIMITERS[1:]))}|)"
)
STATEMENT_TARGET = r"(?i)\A(DROP|CREATE|INSERT)\s++(?:TABLE|INTO)\s++(?:IF\s++(?:NOT\s++)?EXISTS\s++)?`?((?U)\w++)"
CREATE_TABLE_DEFINITION = (
    rf"CREATE TABLE (?:IF NOT EXISTS )?{TABLE}\s*\((?P<definitions>_*)\).*"
)
CREATE_IF_NOT_EXISTS = r"(?i)\ACREATE\s++TABLE\s++IF\s"
MAX_TABLES = 10_000
MAX_CONCURRENT_TABLES = 8
MAX_STATEMENT_BYTES = 256 * 1024 * 1024


class MissingTableDefinitionError(UserWarning):
    """A dump has statements about a table, but no readable definition of it."""


class RestoreResult(NamedTuple):
    """The restored ``tables``, keyed by their names in the dump, and the ``unreadable`` statements with their errors."""

    tables: dict[str, StoredTable]
    unreadable: DataFrame


def restore_dump(
    spark: SparkSession,
    path: str,
    database_dir: str,
    tables: Sequence[str] | None = None,
) -> RestoreResult:
    """Create and load every table defined in the dump at ``path``, or only the given ``tables``.

    Each table is replaced atomically, so reruns are idempotent. Constraint violations raise an error. Unparsable
    statements load no rows and are written to ``dump_quarantine``; if an entire table is skipped as a result, a
    ``MissingTableDefinitionError`` warning is issued. Statements and files are processed in no particular order, so
    a dump that creates or drops a table twice is rejected before any table is written.
    """
    target_columns = {
        "verb": regexp_extract("statement", STATEMENT_TARGET, 1),
        "subject": regexp_extract("statement", STATEMENT_TARGET, 2),
    }
    statements_df = read_statements(spark, path).withColumns(
        {name: lower(column) for name, column in target_columns.items()}
    )
    if tables is not None:
        statements_df = statements_df.filter(
            col("subject").isin(["", *map(str.lower, tables)])
        )
    statements_df = materialize(
        statements_df, "dump-statements", partition_by="subject"
    )
    _require_single_definition(statements_df)
    definitions = _parse_table_definitions(statements_df.filter("verb = 'create'"))
    defined_tables = [name.lower() for name in definitions]
    if missing_tables := [
        name for name in tables or () if name.lower() not in defined_tables
    ]:
        raise ValueError(
            f"The dump has no readable definition of {', '.join(missing_tables)}"
        )
    restored_tables = {
        name: StoredTable(spark, f"{database_dir}/{name.lower()}")
        for name in definitions
    }

    def load_table(name: str) -> DataFrame:
        inserts_df = statements_df.filter(
            (col("subject") == name.lower()) & (col("verb") == "insert")
        )
        parsed = parse_inserts(
            inserts_df.select("file", "statement"), name, definitions[name][0]
        )
        restored_tables[name].create(*definitions[name], rows=parsed.rows)
        return parsed.unreadable

    error_reason = when(
        col("verb") == "", "neither a definition nor an insert"
    ).otherwise("no readable definition")
    unmatched_df = statements_df.filter(
        (col("verb") != "drop") & ~coalesce("subject", lit("")).isin(defined_tables)
    )
    if (
        undefined_tables := unmatched_df.filter("verb != ''")
        .select("subject")
        .distinct()
        .take(MAX_TABLES)
    ):
        table_names = ", ".join(sorted(name for (name,) in undefined_tables))
        warnings.warn(
            f"Not restored, for want of a readable definition: {table_names}",
            MissingTableDefinitionError,
            stacklevel=2,
        )
    quarantine_dfs = [
        unmatched_df.select("file", "statement", error_reason.alias("problem"))
    ]
    quarantine_dfs += run_concurrently(
        spark,
        [partial(load_table, name) for name in definitions],
        MAX_CONCURRENT_TABLES,
    )
    return RestoreResult(
        restored_tables,
        store(
            reduce(DataFrame.union, quarantine_dfs), f"{database_dir}/dump_quarantine"
        ),
    )


def read_statements(spark: SparkSession, path: str) -> DataFrame:
    """Return each ``statement`` in the UTF-8 files at ``path`` with its source ``file``, stripping comments.

    Statements larger than MAX_STATEMENT_BYTES raise an error, since an unclosed quote consumes the rest of its file.
    """
    ship_package(spark)
    fragments_df = spark.read.text(path, lineSep=";").select(
        "_metadata.file_path", "_metadata.file_block_start", "value"
    )
    open_at_start = {}
    end_states_df = fragments_df.mapInArrow(
        _compute_split_end_states, "file STRING, split BIGINT, ends ARRAY<STRING>"
    )
    # Collect one row per split, which is no more than the driver already holds to plan the scan.
    for _, splits in groupby(sorted(end_states_df.collect()), lambda row: row.file):
        open_delimiter = ""
        for file, split, end_states in splits:
            open_at_start[file, split], open_delimiter = (
                open_delimiter,
                end_states[OPENING_DELIMITERS.index(open_delimiter)],
            )

    assemble = partial(_assemble_statements, open_at_start=open_at_start)
    segments_df = fragments_df.mapInArrow(
        assemble, "file STRING, split BIGINT, text STRING, begins BOOLEAN, ends BOOLEAN"
    )
    segments_df = materialize(
        segments_df.withColumn("byte_count", octet_length("text")), "dump-pieces"
    )
    statement_number = count_if("begins").over(
        Window.partitionBy("file").orderBy("split", "begins")
    )
    ordered_segments = sort_array(collect_list(struct("split", "text")))["text"]
    cross_split_groups = (
        segments_df.filter("NOT (begins AND ends)")
        .withColumn("number", statement_number)
        .groupBy("file", "number")
    )
    sizes_df = cross_split_groups.agg(
        F.min("split").alias("after_byte"), F.sum("byte_count").alias("byte_count")
    ).drop("number")
    require_no_violations(
        sizes_df.filter(col("byte_count") > MAX_STATEMENT_BYTES),
        "Statements are too long, or never end",
    )
    statements_df = segments_df.filter("begins AND ends").select("file", "text")
    statements_df = statements_df.union(
        cross_split_groups.agg(array_join(ordered_segments, ";")).drop("number")
    )
    cleaned_text = btrim(
        regexp_replace("text", f"({QUOTED})|{COMMENT}", "$1 "), lit(" \t\r\n\ufeff")
    )
    return statements_df.select("file", cleaned_text.alias("statement")).filter(
        col("statement") != ""
    )


def _require_single_definition(statements_df: DataFrame) -> None:
    """Reject repeated CREATEs or DROPs of a table, except CREATE TABLE IF NOT EXISTS, which discards no rows."""
    ddl_df = statements_df.filter(
        col("verb").isin("drop", "create")
        & ~col("statement").rlike(CREATE_IF_NOT_EXISTS)
    )
    duplicates_df = ddl_df.groupBy("subject", "verb").count().filter("count > 1")
    require_no_violations(
        duplicates_df,
        "The dump starts a table more than once, so it is unclear which rows belong to it",
    )


def _parse_table_definitions(
    create_statements_df: DataFrame,
) -> dict[str, tuple[StructType, Constraints]]:
    """Return the schema and constraints of each table with a parsable definition."""
    distinct_statements = (
        create_statements_df.select("statement").distinct().take(MAX_TABLES + 1)
    )
    if len(distinct_statements) > MAX_TABLES:
        raise ValueError(
            f"The dump has more than {MAX_TABLES} definitions; restore its tables in parts"
        )
    definitions, canonical_names = {}, {}
    for groups in filter(
        None,
        (
            match(CREATE_TABLE_DEFINITION, statement)
            for (statement,) in sorted(distinct_statements)
        ),
    ):
        name = groups["name"].strip("`")
        try:
            schema_ddl, constraints = parse_table_definition(groups["definitions"])
            definition = StructType.fromDDL(schema_ddl), constraints
        except (ValueError, ParseException):
            continue
        if (
            definitions.setdefault(
                canonical_names.setdefault(name.lower(), name), definition
            )
            != definition
        ):
            raise ValueError(f"The dump defines {name} in different ways")
    return definitions


def _group_by_split(
    batch: pa.RecordBatch,
) -> Iterator[tuple[tuple[str, int], list[str]]]:
    rows = zip(*(column.to_pylist() for column in batch.columns))
    return (
        (split, [row[2] for row in split_rows])
        for split, split_rows in groupby(rows, lambda row: row[:2])
    )


def _get_unclosed_delimiter(open_delimiter: str, text: str) -> str:
    """Return the delimiter open at the semicolon after ``text``, given ``open_delimiter`` at the one before it."""
    return UNCLOSED_DELIMITER.match(f"{open_delimiter};{text};")[1]


def _compute_split_end_states(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    end_states = {}
    for batch in batches:
        for split, fragments in _group_by_split(batch):
            text = ";".join(fragments)
            end_states[split] = [
                _get_unclosed_delimiter(delimiter, text)
                for delimiter in end_states.get(split, OPENING_DELIMITERS)
            ]
    if end_states:
        yield pa.record_batch(
            [*map(list, zip(*end_states)), list(end_states.values())],
            ["file", "split", "ends"],
        )


def _assemble_statements(
    batches: Iterator[pa.RecordBatch], open_at_start: dict
) -> Iterator[pa.RecordBatch]:
    """Join fragments up to each terminating semicolon, emitting partial segments for statements that span splits."""
    column_names = ["file", "split", "text", "begins", "ends"]
    for split, chunks in groupby(
        (chunk for batch in batches for chunk in _group_by_split(batch)),
        lambda chunk: chunk[0],
    ):
        open_delimiter = open_at_start[split]
        buffer, starts_statement = [], not open_delimiter
        for _, fragments in chunks:
            segments = []
            for fragment in fragments:
                buffer.append(fragment)
                open_delimiter = _get_unclosed_delimiter(open_delimiter, fragment)
                if not open_delimiter:
                    segments.append((*split, ";".join(buffer), starts_statement, True))
                    buffer, starts_statement = [], True
            if segments:
                yield pa.record_batch(list(map(list, zip(*segments))), column_names)
        if buffer:
            yield pa.record_batch(
                [
                    [value]
                    for value in (*split, ";".join(buffer), starts_statement, False)
                ],
                column_names,
            )
