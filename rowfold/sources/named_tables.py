"""Catalog tables that persist across applications without a metastore.

Spark tracks bucketing, which enables shuffle-free joins, and planner statistics only for catalog tables. However,
its in-memory catalog is lost when the application exits. This module stores definitions and statistics alongside
the data and registers the tables again when the directory is opened::

    <location>/table-definitions/000000000003.json
    <location>/rows/<table>-<id>/part-*.parquet

Truncating or reloading a table points it at a new directory, so an interrupted job leaves either the old or the new
data. The old directory is deleted if this process created it; ``unused_folders`` lists the others. Only one writer
at a time is supported.
"""

from __future__ import annotations

import hashlib
import json
import re
from collections.abc import Sequence
from dataclasses import asdict, dataclass, replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, regexp_extract
from pyspark.sql.types import AtomicType, StructType

from rowfold.plans.estimates import get_catalog_statistics, restore_statistics
from rowfold.sources.files import DefinitionStore, HadoopDirectory
from rowfold.sources.table_states import schema_from_json

BUCKET_BYTES = 64 * 1024 * 1024
LEAST_BUCKETS = 8
MOST_BUCKETS = 65536
SKEWED_BUCKET_SETTING = "spark.rowfold.hotBucketBytes"
DEFAULT_SKEWED_BUCKET_BYTES = 256 * 1024 * 1024
SKEWED_BUCKET_FACTOR = 2
# A catalog entry's comment is this prefix followed by a hash of its table definition.
CATALOG_ENTRY_PREFIX = "Stored definition "
STATISTICS_SCHEMA = (
    "column_name STRING, row_count BIGINT, null_count BIGINT, distinct_estimate BIGINT, "
    "min_value STRING, max_value STRING"
)
_CREATED_DIRS: set[str] = set()


@dataclass(frozen=True)
class TableDefinition:
    schema: dict
    bucket_by: Sequence[str]
    buckets: int
    folder: str = ""
    statistics: dict | None = None

    @property
    def row_type(self) -> StructType:
        return schema_from_json(self.schema)


class TableCatalog:
    """The tables stored at ``location``, registered in the Spark catalog under ``database``.

    The database name is derived from the location by default. When used as a context manager, the tables are
    unregistered on exit.
    """

    def __init__(self, spark: SparkSession, location: str, database: str | None = None):
        root_uri = HadoopDirectory(spark, location).address()
        self.spark = spark
        self.database = _validate_identifier(database or f"stored_{_digest(root_uri)}")
        self._rows = HadoopDirectory(spark, f"{root_uri}/rows")
        self._stored = DefinitionStore(spark, f"{root_uri}/table-definitions")
        spark.sql(
            f"CREATE DATABASE IF NOT EXISTS `{self.database}` LOCATION :place",
            args={"place": root_uri},
        )
        for name in self.names():
            self._enter(name, self._definition(name))

    def __enter__(self) -> TableCatalog:
        return self

    def __exit__(self, *exc_info) -> None:
        for name in self.names():
            self._withdraw(name)

    def names(self) -> list[str]:
        return sorted(self._stored.definitions)

    def sql_name(self, name: str) -> str:
        """Return the quoted, database-qualified table name for use in SQL."""
        return f"`{self.database}`.`{name}`"

    def read(self, name: str) -> DataFrame:
        """Read the current rows. Tables with the same bucket count join on their bucket keys without a shuffle."""
        self._definition(name)
        self.spark.catalog.refreshTable(self.sql_name(name))
        return self.spark.table(self.sql_name(name))

    def read_evenly(self, name: str) -> DataFrame:
        """Like ``read``, but ignore bucketing and read evenly sized splits if a bucket is skewed.

        Otherwise a single task would have to read the entire skewed bucket.
        """
        definition = self._definition(name)
        data_path = f"{self._rows.location}/{definition.folder}"
        total_bytes = HadoopDirectory(self.spark, data_path).byte_count()
        skew_threshold = int(
            self.spark.conf.get(SKEWED_BUCKET_SETTING, str(DEFAULT_SKEWED_BUCKET_BYTES))
        )
        if definition.bucket_by and total_bytes > skew_threshold:
            files_df = self.spark.read.load(data_path, "binaryFile")
            bucket_sizes_df = files_df.groupBy(
                regexp_extract("path", r"_(\d+)\.[^/]*$", 1)
            ).agg(F.sum("length").alias("size"))
            if not bucket_sizes_df.filter(
                col("size")
                > max(
                    skew_threshold,
                    SKEWED_BUCKET_FACTOR * total_bytes / definition.buckets,
                )
            ).isEmpty():
                return self.spark.read.schema(definition.row_type).parquet(data_path)
        return self.read(name)

    def create(
        self,
        name: str,
        schema: StructType | str,
        *,
        rows: DataFrame | None = None,
        bucket_by: Sequence[str] = (),
        buckets: int | None = None,
    ) -> None:
        """Create or atomically replace a table, optionally populating it with ``rows``.

        With ``bucket_by``, ``buckets`` defaults to the number of shuffle partitions.
        """
        table_schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema
        num_buckets = buckets or int(
            self.spark.conf.get("spark.sql.shuffle.partitions")
        )
        self._replace(
            _validate_identifier(name),
            TableDefinition(
                table_schema.toNullable().jsonValue(), bucket_by, num_buckets
            ),
            rows,
        )

    def append(self, name: str, rows: DataFrame) -> None:
        """Insert ``rows`` by column position as new files in each bucket, and invalidate the table's statistics.

        The files become visible as Spark's output committer moves them into place, after all have been written.
        """
        definition = self._definition(name)
        if definition.statistics:
            self._define(name, replace(definition, statistics=None))
        self._insert(name, definition, rows)

    def truncate(self, name: str) -> None:
        """Remove all rows and keep the definition."""
        self._replace(name, self._definition(name), None)

    def reload(self, name: str, rows: DataFrame) -> None:
        """Overwrite the table with ``rows``, which may be derived from the table itself."""
        self._replace(name, self._definition(name), rows)

    def drop(self, name: str) -> None:
        data_dir = self._definition(name).folder
        self._stored.drop(name)
        self._withdraw(name)
        self._discard(data_dir)

    def analyze(self, name: str) -> None:
        """Compute table and column statistics for the planner, replacing any existing statistics.

        Histograms are included if ``spark.sql.statistics.histogram.enabled`` is set.
        """
        columns = [
            field.name
            for field in self.read(name).schema
            if isinstance(field.dataType, AtomicType)
        ]
        columns_clause = f"FOR COLUMNS {_quote_columns(columns)}" if columns else ""
        self.spark.sql(
            f"ANALYZE TABLE {self.sql_name(name)} COMPUTE STATISTICS {columns_clause}"
        )
        statistics = get_catalog_statistics(self.spark, self.sql_name(name))
        self._define(name, replace(self._definition(name), statistics=statistics))

    def statistics(self, name: str) -> DataFrame:
        """Return one row of planner statistics per column. Spark keeps no min/max values for string columns."""
        table_stats = get_catalog_statistics(self.spark, self.sql_name(name)) or {
            "colStats": {}
        }
        rows = [
            (
                column,
                table_stats["rowCount"],
                stats["nullCount"],
                stats["distinctCount"],
                stats["min"],
                stats["max"],
            )
            for column, stats in table_stats["colStats"].items()
        ]
        return self.spark.createDataFrame(rows, STATISTICS_SCHEMA)

    def unused_folders(self) -> list[str]:
        """List orphaned data directories, which are safe to delete when no write is in progress."""
        active_dirs = {self._definition(name).folder for name in self.names()}
        return [
            f"{self._rows.location}/{data_dir}"
            for data_dir in self._rows.names()
            if data_dir not in active_dirs
        ]

    def _replace(
        self, name: str, definition: TableDefinition, rows: DataFrame | None
    ) -> None:
        previous_dir = self._definition(name).folder if name in self.names() else None
        self._entry_comment(name)
        definition = replace(
            definition, folder=self._rows.new_child(name), statistics=None
        )
        _CREATED_DIRS.add(f"{self._rows.location}/{definition.folder}")
        # Use a staging table so Spark validates the definition and writes the buckets before either is published.
        staging_table = definition.folder.replace("-", "_")
        try:
            self._enter(staging_table, definition)
            if rows is not None:
                self._insert(staging_table, definition, rows)
        except Exception:
            self._discard(definition.folder)
            raise
        finally:
            self._withdraw(staging_table)
        self._define(name, definition)
        self._discard(previous_dir)

    def _insert(self, name: str, definition: TableDefinition, rows: DataFrame) -> None:
        column_names = definition.row_type.names
        if len(column_names) != len(rows.columns):
            raise ValueError(
                f"Cannot put {rows.columns} into a table of {column_names}"
            )
        if definition.bucket_by:
            # Align partitions with buckets to write one file per bucket, though AQE may split a skewed partition.
            rows = rows.toDF(*column_names).hint(
                "rebalance", definition.buckets, *definition.bucket_by
            )
        rows.sparkSession.catalog.refreshTable(self.sql_name(name))
        rows.write.insertInto(self.sql_name(name))
        self.spark.catalog.refreshTable(self.sql_name(name))

    def _definition(self, name: str) -> TableDefinition:
        if name not in self._stored.definitions:
            raise LookupError(
                f"There is no table {name}; there are: {', '.join(self.names()) or 'none'}"
            )
        return TableDefinition(**self._stored.definitions[name])

    def _define(self, name: str, definition: TableDefinition) -> None:
        self._stored.define(name, asdict(definition))
        self._enter(name, definition)

    def _enter(self, name: str, definition: TableDefinition) -> None:
        """Sync the catalog entry with ``definition``. The table is external, so Spark never deletes its files."""
        qualified_name = self.sql_name(name)
        comment = CATALOG_ENTRY_PREFIX + _digest(json.dumps(asdict(definition)))
        if self._entry_comment(name) != comment:
            self._withdraw(name)
            schema_ddl = definition.row_type.toDDL()
            bucket_keys = _quote_columns(definition.bucket_by)
            bucket_clause = (
                f"CLUSTERED BY ({bucket_keys}) SORTED BY ({bucket_keys}) INTO {definition.buckets} BUCKETS"
                if bucket_keys
                else ""
            )
            self.spark.sql(
                f"CREATE TABLE {qualified_name} ({schema_ddl}) USING parquet {bucket_clause} COMMENT :comment LOCATION :place",
                args={
                    "comment": comment,
                    "place": f"{self._rows.location}/{definition.folder}",
                },
            )
            if definition.statistics:
                restore_statistics(self.spark, qualified_name, definition.statistics)
        self.spark.catalog.refreshTable(qualified_name)

    def _withdraw(self, name: str) -> None:
        if self._entry_comment(name):
            self.spark.sql(f"DROP TABLE {self.sql_name(name)}")

    def _entry_comment(self, name: str) -> str | None:
        """Return the catalog entry's comment, if it exists. Raise if the table was not registered by this module."""
        if not self.spark.catalog.tableExists(self.sql_name(name)):
            return None
        comment = self.spark.catalog.getTable(self.sql_name(name)).description or ""
        if not comment.startswith(CATALOG_ENTRY_PREFIX):
            raise ValueError(
                f"The catalog has another table named {self.sql_name(name)}"
            )
        return comment

    def _discard(self, data_dir: str | None) -> None:
        if (data_path := f"{self._rows.location}/{data_dir}") in _CREATED_DIRS:
            _CREATED_DIRS.remove(data_path)
            self._rows.remove(data_dir)


def estimate_bucket_count(byte_count: int) -> int:
    """Estimate a bucket count from Parquet size. It is a power of two so Spark can coalesce buckets in joins."""
    return min(
        max(1 << (byte_count // BUCKET_BYTES).bit_length(), LEAST_BUCKETS), MOST_BUCKETS
    )


def _validate_identifier(name: str) -> str:
    if not re.fullmatch(r"[a-z][a-z0-9_]*", name):
        raise ValueError(
            f"{name!r} must be a lower-case letter followed by such letters, digits and underscores"
        )
    return name


def _quote_columns(columns: Sequence[str]) -> str:
    return ", ".join(f"`{name}`" for name in columns)


def _digest(text: str) -> str:
    return hashlib.sha256(text.encode()).hexdigest()[:16]
