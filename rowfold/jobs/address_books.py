"""Jobs that compare, modify and export the two address books.

The data is not validated, so names can be duplicated and any value may be null. Two entries are equal
if name, phone number, address, sex and age all match under null-safe equality.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, desc_nulls_last

from rowfold.operators.constraints import (
    Constraints,
    find_collated_key_violations,
    require_no_violations,
)
from rowfold.operators.joins import where_exists
from rowfold.operators.multiway import join_all
from rowfold.operators.reconciliation import reconcile
from rowfold.operators.screening import validate_inserts
from rowfold.operators.sets import intersect_distinct, except_distinct
from rowfold.plans.workspace import materialize, resolve_output_location
from rowfold.sources.datasets import read_table
from rowfold.sources.exports import export_sorted, read_with_row_numbers
from rowfold.sources.tables import store
from rowfold.sources.working_copies import WorkingCopy

ENTRY_COLUMNS = ("name", "phone_nbr", "address", "sex", "age")

BOOKS_SQL = """
    WITH first_book AS (SELECT name, phone_nbr, address, sex, age FROM addresses WHERE book = 1),
         second_book AS (SELECT name, phone_nbr, address, sex, age FROM addresses WHERE book = 2)
"""


def read_books(spark: SparkSession, data_dir: str) -> tuple[DataFrame, DataFrame]:
    """Read the first and second address books as separate DataFrames."""
    addresses = read_table(spark, data_dir, "addresses")
    return addresses.filter("book = 1").select(*ENTRY_COLUMNS), addresses.filter(
        "book = 2"
    ).select(*ENTRY_COLUMNS)


def address_books_union(spark: SparkSession, data_dir: str) -> DataFrame:
    """Union both address books and remove duplicates."""
    return address_books_union_all(spark, data_dir).distinct()


ADDRESS_BOOKS_UNION_SQL = f"{BOOKS_SQL} FROM first_book UNION FROM second_book"


def address_books_union_all(spark: SparkSession, data_dir: str) -> DataFrame:
    """Union both address books, keeping duplicates. They share a table, so only one scan is needed."""
    return (
        read_table(spark, data_dir, "addresses")
        .filter(col("book").isin(1, 2))
        .select(*ENTRY_COLUMNS)
    )


ADDRESS_BOOKS_UNION_ALL_SQL = f"{BOOKS_SQL} FROM first_book UNION ALL FROM second_book"


def address_books_intersect(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the distinct entries that appear in both address books, matching on all columns."""
    return intersect_distinct(*read_books(spark, data_dir))


ADDRESS_BOOKS_INTERSECT_SQL = f"{BOOKS_SQL} FROM first_book INTERSECT FROM second_book"


def address_books_except(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the distinct entries in the first address book that have no exact match in the second."""
    return except_distinct(*read_books(spark, data_dir))


ADDRESS_BOOKS_EXCEPT_SQL = f"{BOOKS_SQL} FROM first_book EXCEPT FROM second_book"


def names_in_both_books(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the entries in the first address book whose name also appears in the second (a semi join)."""
    return where_exists(*read_books(spark, data_dir), ["name"])


NAMES_IN_BOTH_BOOKS_SQL = (
    f"{BOOKS_SQL} FROM first_book WHERE name IN (SELECT name FROM second_book)"
)


def three_way_name_join(
    spark: SparkSession, data_dir: str, strategy: str = "salted"
) -> DataFrame:
    """Join each person's addresses from both books with their postal code history by name.

    A name that is frequent in all three tables causes join fan-out, so by default hot keys are detected and salted.
    """
    first_book, second_book = read_books(spark, data_dir)
    tables = [
        read_table(spark, data_dir, "postal_history").select("name", "pcode"),
        first_book.selectExpr("name", "address AS address_1"),
        second_book.selectExpr("name", "address AS address_2"),
    ]
    return join_all(tables, ["name"], strategy).select(
        "name", "address_1", "address_2", "pcode"
    )


THREE_WAY_NAME_JOIN_SQL = f"""
    {BOOKS_SQL}
    SELECT name, first_book.address AS address_1, second_book.address AS address_2, pcode
    FROM first_book JOIN second_book USING (name) JOIN postal_history USING (name)
"""


def address_books_reconcile(
    spark: SparkSession, data_dir: str, strict: bool = False
) -> DataFrame:
    """Validate name as each book's key and reconcile entries with the same name across the two books.

    Name and address comparisons ignore case, accents, width, kana type and trailing spaces. With ``strict``, missing
    or duplicate names in either book raise ``ConstraintViolation``, which prevents a downstream write.
    """
    if strict:
        for book_number, book in enumerate(read_books(spark, data_dir), 1):
            require_no_violations(
                find_collated_key_violations(book, ["name"]),
                f"The names of address book {book_number} are no key",
            )
    entries = (
        read_table(spark, data_dir, "addresses")
        .filter(col("book").isin(1, 2))
        .select("book", "name", "address")
    )
    return reconcile(entries, col("book") == 1, "name", compared=["address"])


def address_insert_checked(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Append the second address book to the first, and return the stored result.

    Entries are rejected if a required value is missing, or if their name already exists or conflicts within the
    batch. They are written to ``address_book_quarantine`` with the rejection reason before the book is updated.
    """
    target_df, incoming_df = read_books(spark, data_dir)
    constraints = Constraints(key=["name"], required=["address", "sex", "age"])
    validated_df = materialize(
        validate_inserts(incoming_df, target_df, constraints), "screened-entries"
    )
    location = resolve_output_location(spark, out_dir, "address_book")
    store(validated_df.filter("reason IS NOT NULL"), f"{location}_quarantine")
    return store(
        target_df.union(validated_df.filter("reason IS NULL").select(*ENTRY_COLUMNS)),
        location,
    )


ADDRESS_INSERT_CHECKED_SQL = f"""
    {BOOKS_SQL}, uncontested AS (
        FROM (SELECT DISTINCT * FROM second_book) QUALIFY count(*) OVER (PARTITION BY name) = 1)
    FROM first_book
    UNION ALL
    FROM uncontested ANTI JOIN first_book USING (name)
    WHERE name IS NOT NULL AND address IS NOT NULL AND sex IS NOT NULL AND age IS NOT NULL
"""


def address_update_where(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Clear the phone number and increment the age of people under 20 in one update; write and return the table."""
    addresses = WorkingCopy(spark, data_dir, out_dir, "addresses")
    age = col("age")
    return addresses.update(age < 20, {"phone_nbr": None, "age": age + 1})


ADDRESS_UPDATE_WHERE_SQL = """
    SELECT * REPLACE (if(age < 20, NULL, phone_nbr) AS phone_nbr, if(age < 20, age + 1, age) AS age) FROM addresses
"""


def address_delete_where(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    prefecture: str = "千葉県",
) -> DataFrame:
    """Delete the entries for one prefecture, keeping those with a null address; write and return the table."""
    return WorkingCopy(spark, data_dir, out_dir, "addresses").delete(
        col("address") == prefecture
    )


ADDRESS_DELETE_WHERE_SQL = "FROM addresses WHERE address IS DISTINCT FROM '千葉県'"


def addresses_sorted_export(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    files: int | None = None,
) -> DataFrame:
    """Export all entries sorted by age descending, and return them with their row numbers."""
    entries = read_table(spark, data_dir, "addresses").select(*ENTRY_COLUMNS)
    # Break ties by input row index so rows with the same age can span several files, even if they are all duplicates.
    sort_keys = [desc_nulls_last("age"), "_metadata.row_index"]
    export = export_sorted(
        entries,
        sort_keys,
        resolve_output_location(spark, out_dir, "addresses_by_age"),
        files,
    )
    return read_with_row_numbers(export)
