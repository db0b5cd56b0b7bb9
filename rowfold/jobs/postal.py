"""Reports on postal codes and address histories, in which each address links to its successor.

An address with no successor is current. Addresses that cannot reach a current address because of a cycle
or a broken link are excluded from the histories and reported by ``address_chain_faults``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, isnotnull, substring

from rowfold.functions.text import prefix_distance
from rowfold.operators.hierarchy import (
    Links,
    find_chain_faults,
    compute_chain_levels,
    find_chain_starts,
    find_deepest_rows,
)
from rowfold.operators.inequalities import Inequality, with_match_aggregates
from rowfold.operators.joins import look_up
from rowfold.operators.prefixes import match_longest_prefix, find_longest_prefix_codes
from rowfold.operators.totals import count_of, max_of, min_of
from rowfold.plans.workspace import materialize
from rowfold.sources.datasets import read_table

WANTED_CODE = "4130033"
ZONE_DIGITS = 3
ADDRESS_LINKS = Links(keys=["name"], node="pcode", successor="new_pcode")

DISTANCE_SQL = """
    if(pcode = '4130033', 0, 7 - list_max([k FOR k IN range(1, 7) IF starts_with(pcode, left('4130033', k))]))::INT
"""
LEVELS_SQL = """
    WITH RECURSIVE levels AS (
        SELECT *, 1 AS level, pcode AS current_pcode FROM postal_history WHERE new_pcode IS NULL
        UNION ALL
        SELECT earlier.*, level + 1, current_pcode
        FROM levels JOIN postal_history AS earlier ON earlier.name = levels.name AND earlier.new_pcode = levels.pcode)
"""


def postal_code_distance(
    spark: SparkSession, data_dir: str, target_code: str = WANTED_CODE
) -> DataFrame:
    """Compute each address's distance from ``target_code``: the number of digits after their common prefix."""
    distance = prefix_distance(col("pcode"), target_code).alias("distance")
    return read_table(spark, data_dir, "postal_history").select(
        "name", "pcode", distance
    )


POSTAL_CODE_DISTANCE_SQL = (
    f"SELECT name, pcode, {DISTANCE_SQL} AS distance FROM postal_history"
)


def nearest_postal_code(
    spark: SparkSession, data_dir: str, target_code: str = WANTED_CODE
) -> DataFrame:
    """Return the reference codes sharing the longest prefix with ``target_code``, which need not be in the table."""
    return find_longest_prefix_codes(
        read_table(spark, data_dir, "postal_codes"), "pcode", target_code
    )


NEAREST_POSTAL_CODE_SQL = f"""
    SELECT pcode, district_name FROM (SELECT *, {DISTANCE_SQL} AS distance FROM postal_codes)
    QUALIFY distance = min(distance) OVER ()
"""


def nearest_postal_code_bulk(spark: SparkSession, data_dir: str) -> DataFrame:
    """Match every history code, including retired and malformed ones, to the reference codes by longest prefix.

    The result contains the common prefix length, the number of matching codes and the lowest matching code.
    """
    history_df = read_table(spark, data_dir, "postal_history").select("name", "pcode")
    matched_df = match_longest_prefix(
        history_df, read_table(spark, data_dir, "postal_codes"), "pcode"
    )
    return matched_df.withColumnRenamed("nearest_code", "nearest_pcode")


NEAREST_POSTAL_CODE_BULK_SQL = """
    WITH listed AS (
        SELECT prefix, count(*) AS match_count, min(pcode) AS nearest_pcode
        FROM (SELECT pcode, left(pcode, unnest(range(1, length(pcode) + 1))) AS prefix FROM postal_codes) GROUP BY ALL),
    best AS (
        FROM (SELECT name, pcode, left(pcode, unnest(range(1, length(pcode) + 1))) AS prefix FROM postal_history)
        JOIN listed USING (prefix) QUALIFY length(prefix) = max(length(prefix)) OVER (PARTITION BY name, pcode))
    SELECT name, pcode, ifnull(length(prefix), 0)::INT AS shared_length, ifnull(match_count, 0) AS match_count,
           nearest_pcode
    FROM postal_history LEFT JOIN best USING (name, pcode)
"""


def postal_code_neighbours(spark: SparkSession, data_dir: str) -> DataFrame:
    """For each distinct history code, count the lower reference codes and find the previous and next one."""
    ref_df = read_table(spark, data_dir, "postal_codes")
    codes_df = materialize(
        read_table(spark, data_dir, "postal_history").select("pcode").distinct(),
        "recorded-codes",
    )
    preceding_aggs = {"codes_before": count_of(), "previous_pcode": max_of("pcode")}
    codes_df = with_match_aggregates(
        codes_df, ref_df, [Inequality("pcode", "<", "pcode")], preceding_aggs
    )
    return with_match_aggregates(
        codes_df,
        ref_df,
        [Inequality("pcode", ">", "pcode")],
        {"next_pcode": min_of("pcode")},
    )


POSTAL_CODE_NEIGHBOURS_SQL = """
    WITH listed AS (SELECT pcode, row_number() OVER (ORDER BY pcode) AS place FROM postal_codes)
    SELECT own.pcode, ifnull(earlier.place, 0) AS codes_before, earlier.pcode AS previous_pcode,
           later.pcode AS next_pcode
    FROM (SELECT DISTINCT pcode FROM postal_history) AS own
    ASOF LEFT JOIN listed AS earlier ON own.pcode > earlier.pcode
    ASOF LEFT JOIN listed AS later ON own.pcode < later.pcode
"""


def postal_prefix_series(
    spark: SparkSession, data_dir: str, prefix_len: int = ZONE_DIGITS
) -> DataFrame:
    """Count history addresses for every possible numeric prefix, reporting 0 for unused prefixes."""
    counts_df = (
        read_table(spark, data_dir, "postal_history")
        .filter(col("pcode").rlike(rf"\A[0-9]{{{prefix_len}}}"))
        .groupBy(
            substring("pcode", 1, prefix_len).try_cast("int").alias("prefix_number")
        )
        .agg(count("*").alias("row_count"))
    )
    prefixes_df = spark.range(10**prefix_len).selectExpr("int(id) AS prefix_number")
    return prefixes_df.join(counts_df, "prefix_number", "left").fillna(0, ["row_count"])


POSTAL_PREFIX_SERIES_SQL = """
    SELECT prefix_number::INT AS prefix_number, count(pcode) AS row_count
    FROM range(1000) AS numbers (prefix_number)
    LEFT JOIN postal_history ON left(pcode, 3) = printf('%03d', prefix_number) GROUP BY ALL
"""


def history_district_lookup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Look up the old and new district names for each move. Fail if a code matches multiple reference rows."""
    ref_df = read_table(spark, data_dir, "postal_codes")
    return (
        read_table(spark, data_dir, "postal_history")
        .transform(
            look_up,
            ref_df,
            on={"pcode": "pcode"},
            values={"district_name": "district_name"},
        )
        .transform(
            look_up,
            ref_df,
            on={"new_pcode": "pcode"},
            values={"new_district_name": "district_name"},
        )
        .drop("new_pcode")
    )


HISTORY_DISTRICT_LOOKUP_SQL = """
    SELECT name, pcode,
           (SELECT listed.district_name FROM postal_codes AS listed WHERE listed.pcode = moves.pcode) AS district_name,
           (SELECT listed.district_name FROM postal_codes AS listed WHERE listed.pcode = new_pcode) AS new_district_name
    FROM postal_history AS moves
"""


def address_history_levels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each address's level in its chain, counting back from the current address at level 1."""
    return compute_chain_levels(
        read_table(spark, data_dir, "postal_history"), ADDRESS_LINKS
    ).drop("end_node")


ADDRESS_HISTORY_LEVELS_SQL = (
    f"{LEVELS_SQL} SELECT name, pcode, new_pcode, level FROM levels"
)


def oldest_address(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each person's oldest address: the one at the greatest depth from a current address."""
    oldest_df = find_deepest_rows(
        read_table(spark, data_dir, "postal_history"), ADDRESS_LINKS
    )
    return oldest_df.selectExpr("name", "pcode", "new_pcode", "level AS depth")


OLDEST_ADDRESS_SQL = f"""
    {LEVELS_SQL}
    SELECT name, pcode, new_pcode, level AS depth FROM levels QUALIFY level = max(level) OVER (PARTITION BY name)
"""


def relocation_flows(
    spark: SparkSession, data_dir: str, prefix_len: int = ZONE_DIGITS
) -> DataFrame:
    """Return the address chain count and maximum number of moves per origin zone and current zone."""
    return (
        find_chain_starts(read_table(spark, data_dir, "postal_history"), ADDRESS_LINKS)
        .filter(isnotnull("new_pcode"))
        .groupBy(
            substring("pcode", 1, prefix_len).alias("from_zone"),
            substring("end_node", 1, prefix_len).alias("to_zone"),
        )
        .agg(count("*").alias("chain_count"), (F.max("level") - 1).alias("max_moves"))
    )


RELOCATION_FLOWS_SQL = f"""
    {LEVELS_SQL}
    SELECT left(pcode, 3) AS from_zone, left(current_pcode, 3) AS to_zone, count(*) AS chain_count,
           max(level) - 1 AS max_moves
    FROM levels ANTI JOIN (SELECT name, new_pcode AS pcode FROM postal_history) USING (name, pcode)
    WHERE level > 1 GROUP BY ALL
"""


def address_chain_faults(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report addresses that cannot reach a current address due to a cycle or broken link, with the offending code."""
    faults_df = find_chain_faults(
        read_table(spark, data_dir, "postal_history"), ADDRESS_LINKS
    )
    return faults_df.withColumnRenamed("fault_node", "fault_pcode")


ADDRESS_CHAIN_FAULTS_SQL = """
    WITH RECURSIVE reached (name, pcode, later) AS (
        FROM postal_history
        UNION
        SELECT reached.name, reached.pcode, onward.new_pcode
        FROM reached JOIN postal_history AS onward ON onward.name = reached.name AND onward.pcode = later),
    cyclic AS (SELECT name, later FROM reached WHERE later = pcode),
    faults AS (
        SELECT name, pcode, 'broken' AS fault, later AS fault_pcode
        FROM reached ANTI JOIN (SELECT name, pcode AS later FROM postal_history) USING (name, later)
        WHERE later IS NOT NULL
        UNION ALL
        SELECT name, pcode, if(bool_or(later = pcode), 'on_cycle', 'into_cycle'), min(later)
        FROM reached JOIN cyclic USING (name, later) GROUP BY name, pcode)
    FROM postal_history JOIN faults USING (name, pcode)
"""
