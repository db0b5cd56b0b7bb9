"""Data quality reports: constraint violations, referential integrity, invalid dates and name spelling variants."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, isnotnull, isnull, lit, when

from rowfold.functions.dates import try_parse_date
from rowfold.functions.text import to_collation_key
from rowfold.jobs.deliveries import ORDERS_AND_LINES_SQL
from rowfold.jobs.seeding import ADDRESS_LENGTHS
from rowfold.operators.constraints import (
    find_key_violations,
    find_missing_values,
    find_length_violations,
    require_no_violations,
    find_rule_violations,
)
from rowfold.operators.references import audit_foreign_key
from rowfold.sources.datasets import FEED_KEYS, read_deduplicated_feed, read_table

# (child table, parent table, join key)
FOREIGN_KEYS = (
    ("reservations", "shops", "shop_id"),
    ("order_heads", "shops", "shop_id"),
    ("order_receipts", "order_heads", "order_id"),
    ("shops", "postal_codes", "pcode"),
    ("postal_history", "postal_codes", "pcode"),
    ("score_rows", "score_cols", "student_id"),
)


def primary_key_violations(
    spark: SparkSession, data_dir: str, strict: bool = False
) -> DataFrame:
    """Report null or duplicate names within an address book. With ``strict``, fail if there are any."""
    violations_df = find_key_violations(
        read_table(spark, data_dir, "addresses"), ["book", "name"]
    )
    return _enforce_if_strict(violations_df, strict, "Names repeat or are missing")


PRIMARY_KEY_VIOLATIONS_SQL = """
    SELECT book, name, count(*) AS row_count FROM addresses GROUP BY book, name HAVING count(*) > 1 OR name IS NULL
"""


def not_null_violations(
    spark: SparkSession, data_dir: str, strict: bool = False
) -> DataFrame:
    """Report addresses with null required columns, listing those columns. With ``strict``, fail if there are any."""
    required_cols = ["name", "address", "sex", "age"]
    violations_df = find_missing_values(
        read_table(spark, data_dir, "addresses").select("book", *required_cols),
        required_cols,
    )
    return _enforce_if_strict(violations_df, strict, "Required values are missing")


NOT_NULL_VIOLATIONS_SQL = """
    SELECT book, name, address, sex, age,
           concat_ws(',', if(name IS NULL, 'name', NULL), if(address IS NULL, 'address', NULL),
                     if(sex IS NULL, 'sex', NULL), if(age IS NULL, 'age', NULL)) AS missing_columns
    FROM addresses WHERE missing_columns <> ''
"""


def check_rule_violations(
    spark: SparkSession, data_dir: str, strict: bool = False
) -> DataFrame:
    """Report age bands that violate ``low_age < high_age``. With ``strict``, fail if there are any."""
    bands_df = read_table(spark, data_dir, "price_by_age").select(
        "product_id", "price_year", "low_age", "high_age"
    )
    return _enforce_if_strict(
        find_rule_violations(bands_df, col("low_age") < col("high_age")),
        strict,
        "Age bands are out of order",
    )


CHECK_RULE_VIOLATIONS_SQL = """
    SELECT product_id, price_year, low_age, high_age FROM price_by_age WHERE low_age >= high_age
"""


def length_violations(
    spark: SparkSession, data_dir: str, strict: bool = False
) -> DataFrame:
    """Report address values that exceed their column's maximum length. With ``strict``, fail if there are any."""
    violations_df = find_length_violations(
        read_table(spark, data_dir, "addresses"), ADDRESS_LENGTHS, keep=["book", "name"]
    )
    return _enforce_if_strict(violations_df, strict, "Values are too long")


LENGTH_VIOLATIONS_SQL = """
    SELECT book, name, column_name, bad_value,
           length(bad_value)::INT AS char_count, strlen(bad_value)::INT AS byte_count
    FROM addresses, LATERAL (VALUES
        ('name', name, 32), ('phone_nbr', phone_nbr, 32), ('address', address, 32), ('sex', sex, 4)
    ) AS limits (column_name, bad_value, most)
    WHERE length(bad_value) > most
"""


def order_date_parse(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse each order's date string and add a status of 'ok', 'missing' or 'invalid'."""
    status = (
        when(isnull("order_date"), "missing")
        .when(isnull("parsed_date"), "invalid")
        .otherwise("ok")
    )
    return (
        read_deduplicated_feed(spark, data_dir, "order_heads", "order_date")
        .withColumn("parsed_date", try_parse_date("order_date"))
        .withColumn("status", status)
    )


ORDER_DATE_PARSE_SQL = f"""
    {ORDERS_AND_LINES_SQL}
    SELECT order_id, order_date, ordered_on AS parsed_date,
           if(ordered_on IS NOT NULL, 'ok', if(order_date IS NULL, 'missing', 'invalid')) AS status
    FROM heads
"""


def name_collation_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group names that are equal under a case- and accent-insensitive collation, and count their spellings.

    Rows are pre-aggregated by exact spelling, so the expensive Unicode collation runs once per distinct name.
    """
    spellings_df = (
        read_table(spark, data_dir, "addresses")
        .filter(isnotnull("name"))
        .groupBy("name")
        .count()
    )
    return (
        spellings_df.groupBy(to_collation_key("name").alias("same_name"))
        .agg(
            F.min("name").alias("name"),
            count("*").alias("spelling_count"),
            F.sum("count").alias("row_count"),
        )
        .drop("same_name")
    )


def _enforce_if_strict(
    violations_df: DataFrame, strict: bool, message: str
) -> DataFrame:
    if strict:
        require_no_violations(violations_df, message)
    return violations_df


def table_link_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """For each foreign key, count the rows an inner join would drop and the maximum children per parent."""

    def read_deduplicated(name: str, join_key: str) -> DataFrame:
        if name not in FEED_KEYS:
            return read_table(spark, data_dir, name)
        return read_deduplicated_feed(
            spark, data_dir, name, *{join_key}.difference(FEED_KEYS[name])
        )

    audit_dfs = []
    for child, parent, join_key in FOREIGN_KEYS:
        audit_df = audit_foreign_key(
            read_deduplicated(child, join_key),
            read_deduplicated(parent, join_key),
            [join_key],
        )
        audit_dfs.append(
            audit_df.select(
                lit(child).alias("child_table"), lit(parent).alias("parent_table"), "*"
            )
        )
    return reduce(DataFrame.union, audit_dfs)


TABLE_LINK_AUDIT_SQL = " UNION ALL ".join(
    f"""(
    WITH children AS (SELECT DISTINCT * FROM {child}), parents AS (SELECT DISTINCT * FROM {parent}),
    matched AS (FROM children SEMI JOIN parents USING ({join_key}))
    SELECT '{child}' AS child_table, '{parent}' AS parent_table,
           (SELECT count(*) FROM children WHERE {join_key} IS NULL) AS null_rows,
           (SELECT count({join_key}) FROM children ANTI JOIN parents USING ({join_key})) AS orphan_rows,
           (SELECT count(*) FROM matched) AS matched_rows,
           (SELECT count(*) FROM parents ANTI JOIN children USING ({join_key})) AS childless_parents,
           (SELECT ifnull(max(n), 0) FROM (SELECT count(*) AS n FROM matched GROUP BY {join_key})) AS max_children)"""
    for child, parent, join_key in FOREIGN_KEYS
)
