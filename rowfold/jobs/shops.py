"""Lookup and join jobs for shops and their reservations."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from rowfold.operators.joins import outer_join, where_exists, where_not_exists
from rowfold.sources.datasets import read_deduplicated_feed, read_table


def shop_lookup(
    spark: SparkSession, data_dir: str, shop_id: str = "00050"
) -> DataFrame:
    """Fetch one shop by its key. Predicate pushdown lets the scan skip row groups that cannot match."""
    shops = read_table(spark, data_dir, "shops")
    return shops.filter(col("shop_id") == shop_id).select(
        "shop_id", "shop_name", "rating", "area"
    )


SHOP_LOOKUP_SQL = (
    "SELECT shop_id, shop_name, rating, area FROM shops WHERE shop_id = '00050'"
)


def shop_reservation_report(
    spark: SparkSession, data_dir: str, area: str = "東京都"
) -> DataFrame:
    """List reservations for the shops in one area. Deduplication runs after the join, when fewer rows remain."""
    shops = read_table(spark, data_dir, "shops").filter(col("area") == area)
    area_reservations = read_table(spark, data_dir, "reservations").join(
        shops, "shop_id"
    )
    return area_reservations.select(
        "reserve_id", "shop_name", "reserve_name"
    ).distinct()


SHOP_RESERVATION_REPORT_SQL = """
    SELECT reserve_id, shop_name, reserve_name
    FROM (SELECT DISTINCT * FROM reservations) JOIN shops USING (shop_id) WHERE area = '東京都'
"""


def shop_reservation_outer_join(
    spark: SparkSession, data_dir: str, shops_first: bool = True
) -> DataFrame:
    """Outer join shops to reservations, keeping unmatched shops with nulls. ``shops_first`` sets the join order."""
    shops = read_table(spark, data_dir, "shops").select("shop_id", "shop_name")
    reservations = read_deduplicated_feed(
        spark, data_dir, "reservations", "shop_id", "reserve_name"
    ).withColumn("reserved_shop_id", col("shop_id"))
    if shops_first:
        joined = outer_join(shops, reservations, ["shop_id"], keep="left")
    else:
        joined = outer_join(reservations, shops, ["shop_id"], keep="right")
    return joined.select(
        "shop_id", "shop_name", "reserve_id", "reserved_shop_id", "reserve_name"
    )


SHOP_RESERVATION_OUTER_JOIN_SQL = """
    SELECT shops.shop_id, shop_name, reserve_id, booked.shop_id AS reserved_shop_id, reserve_name
    FROM shops LEFT JOIN (SELECT DISTINCT * FROM reservations) AS booked ON booked.shop_id = shops.shop_id
"""


def shops_with_reservations(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the shops that have at least one reservation."""
    shops = read_table(spark, data_dir, "shops").select("shop_id", "shop_name")
    return where_exists(shops, read_table(spark, data_dir, "reservations"), ["shop_id"])


SHOPS_WITH_RESERVATIONS_SQL = (
    "SELECT shop_id, shop_name FROM shops SEMI JOIN reservations USING (shop_id)"
)


def reservations_without_shop(spark: SparkSession, data_dir: str) -> DataFrame:
    """List orphaned reservations, whose ``shop_id`` foreign key is null or matches no shop."""
    reservations = read_table(spark, data_dir, "reservations").select(
        "reserve_id", "shop_id", "reserve_name"
    )
    return where_not_exists(
        reservations, read_table(spark, data_dir, "shops"), ["shop_id"]
    ).distinct()


RESERVATIONS_WITHOUT_SHOP_SQL = """
    SELECT DISTINCT reserve_id, shop_id, reserve_name FROM reservations ANTI JOIN shops USING (shop_id)
"""


def district_main_staff(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sum main-site employees per postal district. Aggregating first makes the join one-to-one."""
    main_sites = read_table(spark, data_dir, "shops").filter(col("main_flg") == "Y")
    staff_totals = main_sites.groupBy("pcode").agg(F.sum("emp_nbr").alias("sum_emp"))
    return read_table(spark, data_dir, "postal_codes").join(staff_totals, "pcode")


DISTRICT_MAIN_STAFF_SQL = """
    SELECT pcode, district_name, sum(emp_nbr)::BIGINT AS sum_emp
    FROM postal_codes JOIN shops USING (pcode) WHERE main_flg = 'Y' GROUP BY ALL
"""
