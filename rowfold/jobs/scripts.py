"""Jobs that run SQL scripts against a data directory and a database that persists across runs."""

from __future__ import annotations

from collections.abc import Mapping
from functools import partial
from pathlib import Path
from typing import Any

from pyspark.sql import DataFrame, SparkSession

from rowfold.plans.workspace import resolve_output_location
from rowfold.sources.datasets import SCHEMAS, read_table
from rowfold.sources.files import HadoopDirectory
from rowfold.sources.sql_scripts import ScriptRunner

AREA_OVERVIEW_SCRIPT = str(Path(__file__).with_name("area_overview.sql"))
READ_CHUNK_CHARS = 1 << 16
# These four scripts share state only through the database.
RESIDENT_SCRIPTS = (
    """
    DROP TABLE IF EXISTS residents;
    CREATE TABLE residents AS SELECT * FROM addresses WHERE book = 1;
    CREATE OR REPLACE VIEW resident_counts (v_address, cnt) AS SELECT address, count(*) FROM residents GROUP BY address
    """,
    "INSERT INTO residents SELECT * FROM addresses WHERE book <> 1",
    "DELETE FROM residents WHERE address = :prefecture",
    "SELECT * FROM resident_counts",
)


def open_database(
    spark: SparkSession,
    data_dir: str,
    database_dir: str,
    parameters: Mapping[str, Any] | None = None,
) -> ScriptRunner:
    """Return a runner that resolves names to the database's tables and views, falling back to ``data_dir`` tables."""
    runner = ScriptRunner(spark, database_dir, parameters)
    file_names = HadoopDirectory(spark, data_dir).names()
    for name in SCHEMAS:
        if f"{name}.parquet" in file_names:
            runner.add_input(name, partial(read_table, data_dir=data_dir, name=name))
    return runner


def sql_script_run(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    script_file: str = AREA_OVERVIEW_SCRIPT,
    parameters: Mapping[str, Any] | None = None,
) -> DataFrame:
    """Run a script's DDL, DML and query statements in order and return the last result.

    The script can access the database under ``out_dir``, including any seeded tables, and the read-only tables
    in ``data_dir``. The default script maintains a shop register and reports by area.
    """
    runner = open_database(
        spark, data_dir, resolve_output_location(spark, out_dir, "database"), parameters
    )
    with open(script_file, encoding="utf-8-sig") as script:
        results = runner.run(iter(partial(script.read, READ_CHUNK_CHARS), ""))
    return results[-1] if results else spark.range(0).select()


SQL_SCRIPT_RUN_SQL = """
    WITH register AS (
        SELECT rtrim(area, ' ') AS area, rating,
               (SELECT count(DISTINCT reserve_id) FROM reservations WHERE shop_id = shops.shop_id) AS bookings
        FROM shops)
    SELECT area, count(*) AS shop_count, sum(bookings)::BIGINT AS booking_count, max(rating) AS best_rating,
           (SELECT count(DISTINCT name) FROM addresses WHERE address = area) AS resident_count
    FROM register WHERE rating IS NULL OR rating >= 3 OR bookings > 0 GROUP BY area
"""


def stored_view_reopen(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    prefecture: str = "千葉県",
) -> DataFrame:
    """Count residents per address through a persisted view after later runs have modified its base table.

    Four scripts run, each in its own session: store the first address book and create the view, append the
    other books, delete one prefecture's rows, and query the view by name.
    """
    database_dir = resolve_output_location(spark, out_dir, "database")
    for script in RESIDENT_SCRIPTS:
        results = open_database(
            spark, data_dir, database_dir, {"prefecture": prefecture}
        ).run(script)
    return results[-1]


STORED_VIEW_REOPEN_SQL = """
    SELECT address AS v_address, count(*) AS cnt FROM addresses WHERE address IS DISTINCT FROM '千葉県' GROUP BY ALL
"""
