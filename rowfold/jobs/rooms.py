"""Room occupancy reports. A stay is the half-open interval ``[start_date, end_date)``."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from rowfold.functions.predicates import all_not_null
from rowfold.operators.intervals import merge_spans, find_overlapping_pairs, total_days
from rowfold.operators.series import Series
from rowfold.sources.datasets import read_table

ROOM_KEY = ("shop_id", "room_nbr")

STAYS_SQL = """
    WITH stays AS (
        SELECT DISTINCT reserve_id, shop_id, room_nbr, start_date, end_date FROM reservations
        WHERE shop_id IS NOT NULL AND room_nbr IS NOT NULL AND start_date IS NOT NULL AND end_date IS NOT NULL)
"""


def room_working_days(
    spark: SparkSession, data_dir: str, min_days: int = 10
) -> DataFrame:
    """Return rooms whose stays total at least ``min_days`` days. Overlapping stays each count in full."""
    totals_df = total_days(
        _read_raw_stays(spark, data_dir).distinct(),
        ROOM_KEY,
        "start_date",
        "end_date",
        "working_days",
    )
    return totals_df.filter(col("working_days") >= min_days)


ROOM_WORKING_DAYS_SQL = f"""
    {STAYS_SQL}
    SELECT shop_id, room_nbr, sum(datediff('day', start_date, end_date))::BIGINT AS working_days
    FROM stays GROUP BY ALL HAVING working_days >= 10
"""


def double_booked_rooms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return pairs of overlapping reservations for the same room, with the number of overlapping nights."""
    overlaps_df = find_overlapping_pairs(
        _read_raw_stays(spark, data_dir),
        ROOM_KEY,
        "reserve_id",
        "start_date",
        "end_date",
    )
    return overlaps_df.withColumnRenamed("shared_days", "shared_nights")


DOUBLE_BOOKED_ROOMS_SQL = f"""
    {STAYS_SQL}
    SELECT one.reserve_id AS first_id, other.reserve_id AS second_id, shop_id, room_nbr,
           (least(one.end_date, other.end_date) - greatest(one.start_date, other.start_date))::INT AS shared_nights
    FROM stays AS one JOIN stays AS other USING (shop_id, room_nbr)
    WHERE first_id < second_id AND shared_nights >= 1
"""


def room_occupancy_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge each room's overlapping and adjacent stays into continuous occupancy intervals."""
    stays_df = _read_raw_stays(spark, data_dir).filter("start_date < end_date")
    series = Series.of_feed(stays_df, ROOM_KEY, ["start_date", "reserve_id"])
    return merge_spans(series, "end_date").withColumnRenamed("span_count", "stay_count")


ROOM_OCCUPANCY_SPANS_SQL = f"""
    {STAYS_SQL},
    nights AS (SELECT *, unnest(range(start_date, end_date, INTERVAL 1 DAY))::DATE AS night FROM stays),
    runs AS (
        SELECT *, night - dense_rank() OVER (PARTITION BY shop_id, room_nbr ORDER BY night)::INT AS run FROM nights)
    SELECT shop_id, room_nbr, min(night) AS span_start, max(night) + 1 AS span_end,
           count(DISTINCT reserve_id) AS stay_count
    FROM runs GROUP BY shop_id, room_nbr, run
"""


def _read_raw_stays(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read reservations with a non-null room key, start date and end date, without deduplicating."""
    required_cols = [*ROOM_KEY, "start_date", "end_date"]
    return (
        read_table(spark, data_dir, "reservations")
        .select("reserve_id", *required_cols)
        .filter(all_not_null(required_cols))
    )
