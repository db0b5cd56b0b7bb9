"""Jobs that seed a database's base tables from raw data and quarantine rejected rows."""

from __future__ import annotations

from functools import partial, reduce
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import lit

from rowfold.jobs.address_books import read_books
from rowfold.operators.constraints import Constraints
from rowfold.operators.screening import validate_load
from rowfold.plans.concurrency import run_concurrently
from rowfold.plans.workspace import resolve_output_location
from rowfold.sources.datasets import read_table
from rowfold.sources.tables import StoredTable, store


class TableDefinition(NamedTuple):
    schema: str
    constraints: Constraints


# Maximum length, in characters, of each string column in an address table.
ADDRESS_LENGTHS = {"name": 32, "phone_nbr": 32, "address": 32, "sex": 4}
ADDRESS_TABLE = TableDefinition(
    "name STRING, phone_nbr STRING, address STRING, sex STRING, age INT",
    Constraints(
        key=["name"], required=["address", "sex", "age"], max_lengths=ADDRESS_LENGTHS
    ),
)
BASE_TABLES = {
    "shops": TableDefinition(
        "shop_id STRING, shop_name STRING, rating INT, area STRING",
        Constraints(key=["shop_id"], max_lengths={"shop_name": 64, "area": 64}),
    ),
    "reservations": TableDefinition(
        "reserve_id BIGINT, shop_id STRING, reserve_name STRING",
        Constraints(key=["reserve_id"], max_lengths={"reserve_name": 64}),
    ),
    "address": ADDRESS_TABLE,
    "address2": ADDRESS_TABLE,
}


def start_database(spark: SparkSession, data_dir: str, database_dir: str) -> None:
    """Load any missing or incomplete base tables. A load is complete once its quarantine table is also written."""
    first_book, second_book = read_books(spark, data_dir)
    source_dfs = {
        "shops": read_table(spark, data_dir, "shops").select(
            "shop_id", "shop_name", "rating", "area"
        ),
        "reservations": read_table(spark, data_dir, "reservations").select(
            "reserve_id", "shop_id", "reserve_name"
        ),
        "address": first_book,
        "address2": second_book,
    }
    run_concurrently(
        spark,
        [
            partial(_load_if_incomplete, df, database_dir, name)
            for name, df in source_dfs.items()
        ],
    )


def reset_database(spark: SparkSession, data_dir: str, database_dir: str) -> None:
    """Drop and reload all base tables, discarding any changes made to them."""
    for name in BASE_TABLES:
        for table in _open_table_and_quarantine(spark, database_dir, name):
            if table.exists():
                table.drop()
    start_database(spark, data_dir, database_dir)


def seed_database_load(
    spark: SparkSession, data_dir: str, out_dir: str | None = None, reset: bool = False
) -> DataFrame:
    """Initialize or reset the database, then count source rows by table and load outcome using the stored tables."""
    database_dir = resolve_output_location(spark, out_dir, "database")
    (reset_database if reset else start_database)(spark, data_dir, database_dir)
    outcomes = []
    for name in BASE_TABLES:
        table, quarantine = _open_table_and_quarantine(spark, database_dir, name)
        outcomes.append(quarantine.read().select(lit(name), "reason", "copies"))
        outcomes.append(table.read().select(lit(name), lit("loaded"), lit(1)))
    all_outcomes = reduce(DataFrame.union, outcomes).toDF(
        "table_name", "outcome", "copies"
    )
    return all_outcomes.groupBy("table_name", "outcome").agg(
        F.sum("copies").alias("row_count")
    )


SEED_DATABASE_LOAD_SQL = """
    WITH offered (table_name, row_key, missing, too_long) AS (
        SELECT 'shops', shop_id, shop_id IS NULL, greatest(length(shop_name), length(area)) > 64 FROM shops
        UNION ALL
        SELECT 'reservations', reserve_id::VARCHAR, reserve_id IS NULL, length(reserve_name) > 64 FROM reservations
        UNION ALL
        SELECT if(book = 1, 'address', 'address2'), name, name IS NULL OR address IS NULL OR sex IS NULL OR age IS NULL,
               greatest(length(name), length(phone_nbr), length(address)) > 32 OR length(sex) > 4
        FROM addresses WHERE book IN (1, 2)),
    checked AS (
        SELECT *, CASE WHEN missing THEN 'missing_value' WHEN too_long THEN 'too_long' END AS fault FROM offered),
    numbered AS (SELECT *, row_number() OVER (PARTITION BY table_name, row_key, fault) AS turn FROM checked)
    SELECT table_name, coalesce(fault, if(turn = 1, 'loaded', 'repeated_key')) AS outcome, count(*) AS row_count
    FROM numbered GROUP BY ALL
"""


def _load_if_incomplete(offered: DataFrame, database_dir: str, name: str) -> None:
    table, quarantine = _open_table_and_quarantine(
        offered.sparkSession, database_dir, name
    )
    if quarantine.exists():
        if table.exists():
            return
        quarantine.drop()
    schema, constraints = BASE_TABLES[name]
    valid_df, rejected_df = validate_load(offered, constraints)
    table.create(schema, constraints, rows=valid_df, check_rows=False)
    store(rejected_df, quarantine.location)


def _open_table_and_quarantine(
    spark: SparkSession, database_dir: str, name: str
) -> tuple[StoredTable, StoredTable]:
    return StoredTable(spark, f"{database_dir}/{name}"), StoredTable(
        spark, f"{database_dir}/{name}_quarantine"
    )
