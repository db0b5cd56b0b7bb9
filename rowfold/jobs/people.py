"""Address book reports: filters, value mappings, counts and rankings.

All rows from all address books are included, without deduplication.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    explode,
    isnotnull,
    isnull,
    substring,
    when,
)

from rowfold.functions.branching import bucketize, recode, scaled_ratio
from rowfold.functions.predicates import compare_tuples
from rowfold.operators.ranking import Ranking, with_ranks
from rowfold.operators.reshape import pivot_sums
from rowfold.sources.datasets import read_table

# Prefecture-to-district mapping. Not every prefecture is mapped.
DISTRICTS = {
    "東京都": "関東",
    "千葉県": "関東",
    "福島県": "東北",
    "三重県": "中部",
    "和歌山県": "関西",
}
# Bucket labels (child, adult, senior) and the inclusive lower bounds of the last two.
AGE_LABELS = ("子供", "成人", "老人")
AGE_EDGES = (20, 70)
# Bucket labels (underweight, normal, obese) and the inclusive lower bounds of the last two.
BMI_LABELS = ("やせ", "標準", "肥満")
BMI_EDGES = (18.5, 25)

AGE_CLASS_SQL = "CASE WHEN age < 20 THEN '子供' WHEN age < 70 THEN '成人' WHEN age >= 70 THEN '老人' END"


def address_condition_filters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row per address and matching filter rule, evaluating all rules in a single scan."""
    address = col("address")
    in_tokyo = address == "東京都"
    thirty_or_over = col("age") >= 30
    rules = {
        "equal": address == "千葉県",
        "unequal": address != "東京都",
        "at_least": thirty_or_over,
        "both": in_tokyo & thirty_or_over,
        "either": in_tokyo | thirty_or_over,
        "listed": address.isin("東京都", "福島県", "千葉県"),
        "no_phone": isnull("phone_nbr"),
        "pair": compare_tuples(["age", "height"], "<=", [30, 160]),
    }
    matched_rule = explode(
        array(*[when(condition, name) for name, condition in rules.items()])
    )
    return (
        read_table(spark, data_dir, "addresses")
        .select(matched_rule.alias("rule_name"), "name", "phone_nbr", "address", "age")
        .filter(isnotnull("rule_name"))
    )


ADDRESS_CONDITION_FILTERS_SQL = """
    SELECT rule_name, name, phone_nbr, address, age
    FROM addresses, LATERAL (VALUES
        ('equal', address = '千葉県'),
        ('unequal', address <> '東京都'),
        ('at_least', age >= 30),
        ('both', address = '東京都' AND age >= 30),
        ('either', address = '東京都' OR age >= 30),
        ('listed', address IN ('東京都', '福島県', '千葉県')),
        ('no_phone', phone_nbr IS NULL),
        ('pair', age < 30 OR (age = 30 AND height <= 160))) AS rules (rule_name, met)
    WHERE met
"""


def address_district_recode(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map each person's prefecture to its district, or to null if it has no mapping."""
    district = recode(col("address"), DISTRICTS).alias("district")
    return read_table(spark, data_dir, "addresses").select("name", "address", district)


ADDRESS_DISTRICT_RECODE_SQL = """
    SELECT name, address, district
    FROM addresses LEFT JOIN (VALUES
        ('東京都', '関東'), ('千葉県', '関東'), ('福島県', '東北'), ('三重県', '中部'), ('和歌山県', '関西')
    ) AS districts (address, district) USING (address)
"""


def address_count_view(
    spark: SparkSession, data_dir: str, view: str = "address_counts"
) -> DataFrame:
    """Register the person count per address as a temp view for later SQL in the session, and return the view."""
    counts_df = read_table(spark, data_dir, "addresses").groupBy("address").count()
    counts_df.toDF("v_address", "cnt").createOrReplaceTempView(view)
    return spark.table(view)


ADDRESS_COUNT_VIEW_SQL = (
    "SELECT address AS v_address, count(*) AS cnt FROM addresses GROUP BY ALL"
)


def single_resident_addresses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return addresses that occur exactly once, with the resident's name.

    These are often data entry errors, where a street was entered in the prefecture field.
    """
    return (
        read_table(spark, data_dir, "addresses")
        .groupBy("address")
        .agg(count("*").alias("residents"), F.max("name").alias("name"))
        .filter(col("residents") == 1)
        .drop("residents")
    )


SINGLE_RESIDENT_ADDRESSES_SQL = "SELECT address, name FROM addresses QUALIFY count(*) OVER (PARTITION BY address) = 1"


def name_initial_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count people by the first character of their name, without normalisation."""
    return _count_people(spark, data_dir, substring("name", 1, 1).alias("label"))


NAME_INITIAL_COUNTS_SQL = "SELECT left(name, 1) AS label, count(*) AS person_count FROM addresses GROUP BY ALL"


def age_band_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count children, adults and seniors. Null ages form a separate group."""
    return _count_people(spark, data_dir, _age_class())


AGE_BAND_COUNTS_SQL = f"SELECT {AGE_CLASS_SQL} AS age_class, count(*) AS person_count FROM addresses GROUP BY ALL"


def bmi_band_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count people by BMI class. Rows whose BMI cannot be computed form a separate group."""
    bmi = scaled_ratio(col("weight"), col("height"), scale=100, power=2)
    return _count_people(
        spark, data_dir, bucketize(bmi, BMI_EDGES, BMI_LABELS).alias("bmi_class")
    )


BMI_BAND_COUNTS_SQL = """
    WITH measured AS (
        SELECT if(isfinite(height) AND isfinite(weight),
                  weight / nullif((height / 100) * (height / 100), 0), NULL) AS bmi
        FROM addresses)
    SELECT CASE WHEN bmi >= 25 THEN '肥満' WHEN bmi >= 18.5 THEN '標準' WHEN bmi < 18.5 THEN 'やせ' END AS bmi_class,
           count(*) AS person_count
    FROM measured GROUP BY ALL
"""


def population_by_sex(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pivot each prefecture's population into male and female counts. Other or null sex codes are not counted."""
    people_df = read_table(spark, data_dir, "addresses")
    return pivot_sums(
        people_df,
        [col("address").alias("prefecture")],
        col("sex"),
        {"1": "pop_men", "2": "pop_wom"},
    )


POPULATION_BY_SEX_SQL = """
    SELECT address AS prefecture, count(*) FILTER (sex = '1') AS pop_men, count(*) FILTER (sex = '2') AS pop_wom
    FROM addresses GROUP BY ALL
"""


def age_rank_in_class(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank people by age, ascending within each age class and descending within each sex.

    Both keys have low cardinality, so a window partitioned by either would run on only a few tasks.
    """
    people_df = read_table(spark, data_dir, "addresses").select(
        "name", "sex", "age", _age_class()
    )
    return with_ranks(
        people_df,
        Ranking("age", ["age_class"], rank="age_rank_in_class"),
        Ranking("age", ["sex"], descending=True, rank="age_rank_in_sex"),
    )


AGE_RANK_IN_CLASS_SQL = f"""
    SELECT *, rank() OVER (PARTITION BY age_class ORDER BY age) AS age_rank_in_class,
           rank() OVER (PARTITION BY sex ORDER BY age DESC NULLS LAST) AS age_rank_in_sex
    FROM (SELECT name, sex, age, {AGE_CLASS_SQL} AS age_class FROM addresses)
"""


def _age_class() -> Column:
    return bucketize(col("age"), AGE_EDGES, AGE_LABELS).alias("age_class")


def _count_people(spark: SparkSession, data_dir: str, group_col: Column) -> DataFrame:
    return (
        read_table(spark, data_dir, "addresses")
        .groupBy(group_col)
        .agg(count("*").alias("person_count"))
    )
