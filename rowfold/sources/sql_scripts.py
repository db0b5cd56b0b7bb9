"""Execute SQL scripts against the stored tables in a database directory.

Queries and all expressions are Spark SQL. They are always passed to Spark in parentheses, where its grammar allows
no writes, so statements can modify files only through a ``StoredTable``. DML statements are recognised by keyword and
translated into a query for the new contents of the affected files, which is committed atomically.
"""

from __future__ import annotations

import re
from collections.abc import Callable, Iterable, Iterator, Mapping, Sequence
from contextlib import suppress
from functools import partial
from typing import Any

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, count, first, struct, to_date

from rowfold.functions.dates import try_parse_date
from rowfold.functions.predicates import all_not_null
from rowfold.operators.mutations import update_where
from rowfold.operators.statistics import column_statistics
from rowfold.session import create_sibling_session
from rowfold.sources.changes import rewrite_affected_files
from rowfold.sources.files import DefinitionStore, HadoopDirectory
from rowfold.sources.layout import SortedProjections
from rowfold.sources.sql_definitions import COLUMN_LIST, TABLE, parse_table_definition
from rowfold.sources.sql_text import identifier, match, split, split_statements
from rowfold.sources.tables import StoredTable

# Patterns for ``match``, which masks text inside parentheses with underscores.
WITH = r"(?P<ctes>WITH .*?)?"
WHERE = r"(?:\bWHERE\b(?P<condition>.*))?"
DROP_TABLE = rf"DROP TABLE (?P<if_exists>IF EXISTS )?{TABLE}"
CREATE_TABLE = rf"CREATE TABLE (?P<if_new>IF NOT EXISTS )?{TABLE}\s*(?:\((?P<definitions>_*)\)|AS\b(?P<select>.*))"
CREATE_INDEX = rf"CREATE INDEX (?P<index>\w+) ON {TABLE}{COLUMN_LIST}"
DROP_VIEW = rf"DROP VIEW (?P<if_exists>IF EXISTS )?{TABLE}"
CREATE_VIEW = rf"CREATE (?P<replace>OR REPLACE )?(?P<temporary>TEMP(?:ORARY)? )?VIEW {TABLE}(?:{COLUMN_LIST})?\s*AS\b(?P<select>.*)"
INSERT = rf"{WITH}INSERT (?:INTO|(?P<overwrite>OVERWRITE)) (?:TABLE )?{TABLE}(?:{COLUMN_LIST})?(?P<select>.+)"
INSERT_LITERALS = (
    rf"(?P<target>INSERT INTO {TABLE}(?:{COLUMN_LIST})?)\s*VALUES\b(?P<rows>.*)"
)
UPDATE = rf"{WITH}UPDATE {TABLE}(?P<alias>.*?) SET\b(?P<assignments>.*?){WHERE}"
DELETE = rf"{WITH}(?:DELETE FROM|TRUNCATE(?: TABLE)?) {TABLE}(?P<alias>.*?){WHERE}"
MERGE = (
    rf"MERGE INTO {TABLE}(?P<alias>.*?) USING\b(?P<source>.*?)\bON\b(?P<on>.*?)"
    r"\bWHEN MATCHED THEN UPDATE SET\b(?P<assignments>.*)"
)
ANALYZE = rf"ANALYZE (?:TABLE )?{TABLE}"
QUERY = r"(?:\(|(?:SELECT|WITH|VALUES|TABLE|FROM)\b).*"
INSPECTION = r"(?:SHOW|DESC|DESCRIBE|EXPLAIN)\b.*"
# Consecutive INSERT ... VALUES statements are batched into one write, up to this total length.
MAX_BATCH_CHARACTERS = 100_000


class ScriptError(RuntimeError):
    """Raised when a statement fails. Earlier statements have taken effect; later ones were not run."""


class ScriptRunner:
    """Runs statements in a separate session, so names in the script do not shadow the caller's views.

    ``parameters`` are bound as values to the ``:name`` markers in each statement.
    """

    def __init__(
        self,
        spark: SparkSession,
        database_dir: str,
        parameters: Mapping[str, Any] | None = None,
    ):
        self.database_dir = database_dir
        self.parameters = dict(parameters or {})
        self.session = create_sibling_session(spark)
        # Each definition is the text after the name in CREATE VIEW: the optional column list, AS and the query.
        self._views = DefinitionStore(spark, f"{database_dir}/view-definitions")
        self._unopened = {
            name: partial(self._open_table, name)
            for name in HadoopDirectory(spark, database_dir).names()
        }
        self._unopened |= {
            name: partial(self._open_view, name) for name in self._views.definitions
        }

    def add_input(
        self, name: str, read_fn: Callable[[SparkSession], DataFrame]
    ) -> None:
        """Register external data as ``name``, unless the database has that name. Modifying it creates a stored copy."""
        if not self._table(name).exists() and name not in self._views.definitions:
            self._unopened[name] = lambda: read_fn(
                self.session
            ).createOrReplaceTempView(name)

    def run(self, script: str | Iterable[str]) -> list[DataFrame]:
        """Run all statements in a script, given as a string or in chunks, and return the query results.

        Each result reflects the table snapshots at that point in the script, regardless of when it is evaluated.
        """
        return [
            result
            for batch in _batch_statements(split_statements(script))
            for result in self._run_batch(batch)
        ]

    def _run_batch(self, batch: Sequence[str]) -> list[DataFrame]:
        """Run a batch as one statement. On failure, bisect and retry to isolate the failing statement."""
        statement = ", ".join(
            [
                batch[0],
                *(
                    match(INSERT_LITERALS, insert_sql)["rows"]
                    for insert_sql in batch[1:]
                ),
            ]
        )
        try:
            result = self._execute(statement)
            return [] if result is None else [result]
        except Exception as error:
            if len(batch) == 1:
                raise ScriptError(
                    f"{error}\nin the statement: {statement[:500]}"
                ) from error
        return self._run_batch(batch[: len(batch) // 2]) + self._run_batch(
            batch[len(batch) // 2 :]
        )

    def _execute(self, statement: str) -> DataFrame | None:
        self._open_names_in(statement)
        view_handlers = {CREATE_VIEW: self._create_view, DROP_VIEW: self._drop_view}
        table_handlers = {
            DROP_TABLE: self._drop,
            CREATE_TABLE: self._create,
            CREATE_INDEX: self._add_path,
            INSERT: self._insert,
            UPDATE: self._update,
            DELETE: self._delete,
            MERGE: self._merge,
        }
        for pattern, handler in (view_handlers | table_handlers).items():
            if groups := match(pattern, statement):
                name = identifier(groups.pop("name"))
                if not re.fullmatch(r"\w+", name):
                    raise ValueError(f"{name} is not a plain name")
                if pattern in view_handlers and self._table(name).exists():
                    raise ValueError(f"{name} is a table")
                if pattern in table_handlers and name in self._views.definitions:
                    raise ValueError(f"{name} is a view")
                handler(name, **groups)
                self._open_table(name)
                return None
        if groups := match(ANALYZE, statement):
            return column_statistics(self.session.table(groups["name"]))
        if match(INSPECTION, statement) is not None:
            return self.session.sql(statement, args=self.parameters)
        if match(QUERY, statement) is None:
            raise ValueError("This kind of statement is not supported")
        return self._query(statement)

    def _create_view(
        self, name: str, replace: str, temporary: str, columns: str, select: str
    ) -> None:
        if not replace and (
            name in self._views.definitions or self.session.catalog.tableExists(name)
        ):
            raise ValueError(f"{name} exists already")
        definition = f"{columns and f'({columns}) '}AS ({select})"
        self.session.sql(f"CREATE OR REPLACE TEMPORARY VIEW `{name}` {definition}")
        if not temporary:
            self._views.define(name, definition)

    def _drop_view(self, name: str, if_exists: str) -> None:
        was_registered = self.session.catalog.dropTempView(name)
        if name in self._views.definitions:
            self._views.drop(name)
            self._unopened.pop(name, None)
        elif not was_registered and not if_exists:
            raise ValueError(f"There is no view {name}")

    def _drop(self, name: str, if_exists: str) -> None:
        table = self._table(name)
        if table.exists():
            SortedProjections(table).drop_all()
            table.drop()
        if not self.session.catalog.dropTempView(name) and not if_exists:
            raise ValueError(f"There is no table {name}")

    def _create(self, name: str, if_new: str, definitions: str, select: str) -> None:
        table = self._table(name)
        if table.exists():
            if not if_new:
                raise ValueError(f"The table {name} exists already")
        elif select:
            df = self._query(select)
            table.create(df.toDF(*map(identifier, df.columns)).schema, rows=df)
        else:
            table.create(*parse_table_definition(definitions))

    def _add_path(self, name: str, index: str, columns: str) -> None:
        """Create an index as an additional sorted copy stored alongside the table and read by ``SortedProjections``."""
        SortedProjections(self._stored(name)).add(
            identifier(index), [identifier(column) for column in split(columns)]
        )

    def _insert(
        self, name: str, ctes: str, overwrite: str, columns: str, select: str
    ) -> None:
        types = self._column_types(
            name, [identifier(column) for column in split(columns) if column]
        )
        df = self._query(f"{ctes} {_cast_values_list(select, types.values())}").toDF(
            *types
        )
        table = self._stored(name)
        (table.overwrite if overwrite else table.insert)(
            _parse_date_columns(df, types), columns=list(types)
        )

    def _update(
        self,
        name: str,
        ctes: str,
        alias: str,
        assignments: str,
        condition: str,
        join_clause: str = "",
    ) -> None:
        set_exprs, condition = (
            dict(_parse_assignments(assignments)),
            condition or "true",
        )
        types = {
            f"__new_{column}": dtype
            for column, dtype in self._column_types(name, list(set_exprs)).items()
        }
        new_values_sql = ", ".join(
            f"if({condition}, {expr}, NULL) AS `__new_{column}`"
            for column, expr in set_exprs.items()
        )
        select_list = f"{_get_relation_name(alias or name)}.*, ({condition}) AS __matched, {new_values_sql}"
        new_values = {column: col(f"__new_{column}") for column in set_exprs}

        def evaluate_assignments(df: DataFrame) -> DataFrame:
            return self._query(
                f"{ctes} SELECT {select_list} FROM {_build_aliased_relation(name, alias, df)} {join_clause}"
            )

        def apply_update(df: DataFrame) -> DataFrame:
            typed_df = _parse_date_columns(evaluate_assignments(df), types)
            return update_where(typed_df, col("__matched"), new_values).drop(
                "__matched", *types
            )

        self._change(
            name,
            lambda df: evaluate_assignments(df).filter("__matched"),
            apply_update,
            list(set_exprs),
        )

    def _delete(self, name: str, ctes: str, alias: str, condition: str) -> None:
        def build_filter(predicate: str) -> Callable[[DataFrame], DataFrame]:
            return lambda df: self._query(
                f"{ctes} SELECT * FROM {_build_aliased_relation(name, alias, df)} WHERE {predicate}"
            )

        if condition:
            self._change(
                name,
                build_filter(f"({condition})"),
                build_filter(f"({condition}) IS NOT TRUE"),
            )
        else:
            self._replace(name, build_filter("false")(self.session.table(f"`{name}`")))

    def _change(
        self,
        name: str,
        find_affected: Callable,
        transform: Callable,
        updated_columns: Sequence[str] = (),
    ) -> None:
        table = self._table(name)
        if table.exists():
            rewrite_affected_files(
                table,
                find_affected(table.read_with_files()),
                transform,
                updated_columns,
            )
        else:
            self._replace(name, transform(self.session.table(f"`{name}`")))

    def _merge(
        self, name: str, alias: str, source: str, on: str, assignments: str
    ) -> None:
        """Run a MERGE, reducing the source to one row per key first so the join can split skewed target keys."""
        target_name = _get_relation_name(alias or name)
        source_name = _get_relation_name(source)
        key_pairs = []
        for equality in split(re.sub(r"[()`]", " ", on), r"\bAND\b"):
            operands = re.fullmatch(
                r"(\w+)\s*\.\s*(\w+)\s*=\s*(\w+)\s*\.\s*(\w+)", equality.lower()
            )
            columns = (
                {operands[1]: operands[2], operands[3]: operands[4]} if operands else {}
            )
            if columns.keys() != {target_name, source_name}:
                raise ValueError(
                    f"MERGE needs conditions like {target_name}.key = {source_name}.key, not {equality}"
                )
            key_pairs.append((columns[target_name], columns[source_name]))
        source_df = self._query(f"SELECT * FROM {source}")
        source_keys = [source_key for _, source_key in key_pairs]
        grouped = source_df.filter(all_not_null(source_keys)).groupBy(*source_keys)
        deduped_df = grouped.agg(
            first(struct(*source_df.columns)).alias("__row"),
            count("*").alias("__matches"),
        )
        deduped_df.select("__row.*", "__matches").createOrReplaceTempView("__merging")
        on_clause = " AND ".join(
            f"{target_name}.{target_key} = {source_name}.{source_key}"
            for target_key, source_key in key_pairs
        )
        is_matched = "if(__matches > 1, raise_error('More than one row of the source matches'), __matches = 1)"
        self._update(
            name,
            "",
            alias,
            assignments,
            is_matched,
            f"LEFT JOIN __merging {source_name} ON {on_clause}",
        )

    def _stored(self, name: str) -> StoredTable:
        """Return the stored table, materializing it from the input table first if needed."""
        if not self._table(name).exists():
            self._replace(name, self.session.table(name))
        return self._table(name)

    def _replace(self, name: str, df: DataFrame) -> None:
        table = self._table(name)
        if table.exists():
            table.overwrite(df)
        else:
            table.create(self.session.table(name).schema, rows=df)

    def _column_types(self, name: str, columns: list[str]) -> dict[str, str]:
        """Return the data types of ``columns``, or of all columns if none are given."""
        types = dict(self.session.table(name).dtypes)
        if unknown_columns := [column for column in columns if column not in types]:
            raise ValueError(
                f"The table {name} has no column {', '.join(unknown_columns)}"
            )
        return {column: types[column] for column in columns or types}

    def _open_names_in(self, sql: str) -> None:
        for name in self._unopened.keys() & set(re.findall(r"\w+", sql.lower())):
            if name in self._unopened:
                self._unopened.pop(name)()

    def _open_table(self, name: str) -> None:
        """Register the stored table's current snapshot as a temporary view."""
        table = self._table(name)
        if table.exists():
            table.read().createOrReplaceTempView(f"`{name}`")

    def _open_view(self, name: str) -> None:
        """Register a stored view. If its tables are missing, defer registration so it can still be dropped or repaired."""
        definition = self._views.definitions[name]
        self._open_names_in(definition)
        self._unopened[name] = partial(self._open_view, name)
        with suppress(AnalysisException):
            self.session.sql(f"CREATE OR REPLACE TEMPORARY VIEW `{name}` {definition}")
            del self._unopened[name]

    def _query(self, sql: str) -> DataFrame:
        return self.session.sql(f"({sql})", args=self.parameters)

    def _table(self, name: str) -> StoredTable:
        return StoredTable(self.session, f"{self.database_dir}/{name}")


def _batch_statements(statements: Iterator[str]) -> Iterator[list[str]]:
    """Batch consecutive VALUES inserts into the same target, unless they read a table. Yield other statements alone."""
    batch, batch_target, batch_length = [], None, 0
    try:
        for statement in statements:
            groups = match(INSERT_LITERALS, statement)
            target = (
                groups["target"]
                if groups and not re.search(r"(?i)\bFROM\b", statement)
                else None
            )
            if batch and (
                target is None
                or target != batch_target
                or batch_length + len(statement) > MAX_BATCH_CHARACTERS
            ):
                yield batch
                batch, batch_length = [], 0
            batch.append(statement)
            batch_target, batch_length = target, batch_length + len(statement)
    except ValueError as parse_error:
        yield from filter(None, [batch])
        raise ScriptError(str(parse_error)) from parse_error
    yield from filter(None, [batch])


def _build_aliased_relation(name: str, alias: str, df: DataFrame) -> str:
    """Register ``df`` and return a relation with the table's name or alias. Subqueries still read the full table."""
    df.createOrReplaceTempView("__changing")
    return f"__changing {alias or f'`{name}`'}"


def _get_relation_name(relation: str) -> str:
    """Return the alias of a table or subquery, or the table name if there is no alias."""
    return re.findall(r"\w+", relation.lower())[-1]


def _cast_values_list(query: str, types: Iterable[str]) -> str:
    """Cast each value in a VALUES list, since Spark requires one type per column. Dates remain strings for later parsing."""
    values_clause = match(r"VALUES\b(?P<rows>.*)", query)
    if not values_clause:
        return query
    cast_types = ["string" if dtype == "date" else dtype for dtype in types]
    cast_rows = []
    for row in split(values_clause["rows"]):
        values = split(row[1:-1] if match(r"(?P<row>\(_*\))", row) else row)
        if len(values) != len(cast_types):
            raise ValueError(f"{row} does not have {len(cast_types)} values")
        cast_rows.append(
            ", ".join(
                f"CAST({value} AS {dtype})" for value, dtype in zip(values, cast_types)
            )
        )
    return "VALUES " + ", ".join(f"({row})" for row in cast_rows)


def _parse_date_columns(df: DataFrame, types: Mapping[str, str]) -> DataFrame:
    """Parse string columns whose target type is date, including the slash-separated format that Spark's cast rejects."""
    date_columns = [
        column
        for column, dtype in df.dtypes
        if dtype == "string" and types.get(column) == "date"
    ]
    return df.withColumns(
        {
            column: coalesce(try_parse_date(column), to_date(column))
            for column in date_columns
        }
    )


def _parse_assignments(assignments: str) -> Iterator[tuple[str, str]]:
    """Yield (column, expression) pairs from a SET clause, including ``(a, b) = (x, y)`` and ``(a, b) = (SELECT ...)``."""
    for assignment in split(assignments):
        tuple_match = match(rf"{COLUMN_LIST}\s*=\s*\((?P<values>_*)\)", assignment)
        if not tuple_match:
            column, expr = assignment.split("=", 1)
            yield identifier(column.split(".")[-1]), expr
            continue
        columns = [identifier(column) for column in split(tuple_match["columns"])]
        if re.match(r"(?i)SELECT\b", tuple_match["values"]):
            struct_subquery = f"(SELECT struct(*) FROM ({tuple_match['values']}) AS assigned ({tuple_match['columns']}))"
            yield from ((column, f"{struct_subquery}.`{column}`") for column in columns)
        else:
            yield from zip(columns, split(tuple_match["values"]), strict=True)
