"""Price list reports. A price list holds one product's prices for one year, in bands meant to cover each age once."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from rowfold.functions.branching import bucketize
from rowfold.operators.intervals import audit_coverage, find_keys_with_total_length
from rowfold.sources.datasets import read_table

PRICE_LIST_KEY = ("product_id", "price_year")
YOUNGEST, OLDEST = 0, 100


def price_by_tax_rule(
    spark: SparkSession, data_dir: str, tax_included_from: int = 2002
) -> DataFrame:
    """Return the display price: tax-exclusive before the year ``tax_included_from``, tax-inclusive from then on."""
    price = bucketize(
        col("price_year"),
        [tax_included_from],
        [col("price_tax_ex"), col("price_tax_in")],
    )
    bands_df = read_table(spark, data_dir, "price_by_age")
    return bands_df.select(
        "product_id", "item_name", "price_year", "low_age", price.alias("price")
    )


PRICE_BY_TAX_RULE_SQL = """
    SELECT product_id, item_name, price_year, low_age, if(price_year < 2002, price_tax_ex, price_tax_in) AS price
    FROM price_by_age
"""


def full_age_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return price lists whose band lengths sum to the full age range. An overlap can mask a gap in this check."""
    bands_df = read_table(spark, data_dir, "price_by_age")
    return find_keys_with_total_length(
        bands_df, PRICE_LIST_KEY, "low_age", "high_age", OLDEST - YOUNGEST + 1
    )


FULL_AGE_COVERAGE_SQL = """
    SELECT product_id, price_year FROM (SELECT DISTINCT product_id, price_year, low_age, high_age FROM price_by_age)
    GROUP BY ALL HAVING sum(high_age::BIGINT - low_age + 1) = 101
"""


def age_band_coverage_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count uncovered and overlapping ages per price list, which summing the band lengths can miss."""
    bands_df = read_table(spark, data_dir, "price_by_age")
    return audit_coverage(
        bands_df, PRICE_LIST_KEY, "low_age", "high_age", YOUNGEST, OLDEST
    ).selectExpr(
        *PRICE_LIST_KEY,
        "int(uncovered) AS uncovered_ages",
        "int(overlapped) AS overlapped_ages",
        "first_uncovered",
    )


AGE_BAND_COVERAGE_AUDIT_SQL = """
    WITH bands AS (SELECT DISTINCT product_id, price_year, low_age, high_age FROM price_by_age),
    ages AS (
        SELECT product_id, price_year, age, count(*) FILTER (age BETWEEN low_age AND high_age) AS prices
        FROM (SELECT *, unnest(range(101)) AS age FROM bands) GROUP BY ALL)
    SELECT product_id, price_year, (count(*) FILTER (prices = 0))::INT AS uncovered_ages,
           (count(*) FILTER (prices > 1))::INT AS overlapped_ages,
           (min(age) FILTER (prices = 0))::INT AS first_uncovered
    FROM ages GROUP BY ALL
"""
