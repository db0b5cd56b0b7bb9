"""Tests for restoring databases from SQL dumps. The dumps and their malformed statements are synthetic."""

import random
from datetime import date

import pytest

from rowfold.cli import main
from rowfold.operators.constraints import ConstraintViolation
from rowfold.session import temporary_settings
from rowfold.sources.dumps import (
    MissingTableDefinitionError,
    read_statements,
    restore_dump,
)
from rowfold.sources.sql_scripts import ScriptRunner
from tests.support import assert_same_rows

DUMP = """\ufeff-- A garden; it's small.
USE garden;
DROP TABLE IF EXISTS Plants;
CREATE TABLE Plants (
  tag  CHAR(3) NOT NULL,  -- short; unique
  note VARCHAR(64),
  CONSTRAINT one_tag PRIMARY KEY (tag)) ENGINE=InnoDB;
INSERT INTO Plants (tag, note) VALUES ('001', 'a;
b -- c /* d'); INSERT INTO `Beds` VALUES (1, '2011/8/2');
/* INSERT INTO Plants VALUES ('no', 'no'); */
INSERT INTO plants
  (note,\r
   tag)
VALUES ('it''s \\\\', '002'), -- the second;
       (NULL, '003'), ('NULL', '004'), ('', '005');
INSERT INTO Plants VALUES ('006');
CREATE TABLE Beds (bed INTEGER, dug DATE);
CREATE TABLE Sheds (size SHED);
INSERT INTO Beds VALUES ('two', NULL);
INSERT INTO Beds VALUES (1, '2011-08-02')
"""
PLANTS = [
    ("001", "a;\nb -- c /* d"),
    ("002", "it's \\"),
    ("003", None),
    ("004", "NULL"),
    ("005", ""),
]
MAX_PARTITION_BYTES_SETTING = "spark.sql.files.maxPartitionBytes"


def write_dump_file(directory, text):
    (directory / "dump.sql").write_bytes(text.encode())
    return str(directory / "dump.sql")


@pytest.mark.parametrize("split_bytes", ["1m", "40"])
def test_restores_mixed_dump_regardless_of_split_size(spark, tmp_path, split_bytes):
    with temporary_settings(
        spark, {MAX_PARTITION_BYTES_SETTING: split_bytes}
    ), pytest.warns(MissingTableDefinitionError, match=": sheds$"):
        restored = restore_dump(
            spark, write_dump_file(tmp_path, DUMP), str(tmp_path / "database")
        )
    assert restored.tables.keys() == {"Plants", "Beds"}
    assert_same_rows(restored.tables["Plants"].read(), PLANTS)
    assert_same_rows(restored.tables["Beds"].read(), [(1, date(2011, 8, 2))] * 2)
    assert_same_rows(
        restored.unreadable.selectExpr("left(statement, 18)", "problem"),
        [
            ("USE garden", "neither a definition nor an insert"),
            ("INSERT INTO Plants", "wrong number of values"),
            ("CREATE TABLE Sheds", "no readable definition"),
            ("INSERT INTO Beds V", "value of the wrong type"),
        ],
    )


def test_single_table_restore_is_idempotent(spark, tmp_path):
    dump_path = write_dump_file(tmp_path, DUMP)
    database_dir = str(tmp_path / "database")
    main(["restore", dump_path, database_dir, "plants"])
    restored = restore_dump(spark, dump_path, database_dir, ["PLANTS"])
    assert list(restored.tables) == ["Plants"] and restored.unreadable.count() == 2
    assert_same_rows(ScriptRunner(spark, database_dir).run("TABLE plants")[0], PLANTS)
    with pytest.raises(ValueError, match="no readable definition of Sheds"):
        restore_dump(spark, dump_path, database_dir, ["Sheds"])
    with pytest.raises(ConstraintViolation):
        restore_dump(
            spark,
            write_dump_file(tmp_path, f"{DUMP}; INSERT INTO Plants VALUES ('001', '')"),
            database_dir,
        )
    assert_same_rows(restored.tables["Plants"].read(), PLANTS)


def test_statement_splitting_ignores_delimiters_in_literals_and_comments(
    spark, tmp_path
):
    rng = random.Random(3)
    fragments = [
        ";",
        ";\n",
        "''",
        "\\'",
        "\\\\",
        "\\;",
        '"',
        "`",
        "--",
        "/*",
        "*/",
        "é",
    ]
    expected = [
        f"S{n} '{''.join(rng.choices(fragments, k=rng.choice([0, 5, 90])))}'"
        for n in range(60)
    ]
    comments = ["", "-- ';\"\n", "/* ;`\n;' */", "\n"]
    text = (
        "".join(f"{rng.choice(comments)}{statement};" for statement in expected)
        + "S 'cut; off"
    )
    with temporary_settings(spark, {MAX_PARTITION_BYTES_SETTING: "90"}):
        statements_df = read_statements(spark, write_dump_file(tmp_path, text))
    assert_same_rows(statements_df.select("statement"), zip([*expected, "S 'cut; off"]))


def test_recreated_table_is_rejected_before_any_write(spark, tmp_path):
    recreate_sql = "DROP TABLE IF EXISTS Beds; CREATE TABLE Beds (bed INTEGER); INSERT INTO Beds VALUES (1);\n"
    with pytest.raises(ValueError, match="more than once.*beds"):
        restore_dump(
            spark,
            write_dump_file(tmp_path, recreate_sql * 2),
            str(tmp_path / "database"),
        )
    assert not (tmp_path / "database").exists()
    append_sql = (
        "CREATE TABLE IF NOT EXISTS Beds (bed INTEGER); INSERT INTO Beds VALUES (1);\n"
    )
    restored = restore_dump(
        spark, write_dump_file(tmp_path, append_sql * 2), str(tmp_path / "database")
    )
    assert_same_rows(restored.tables["Beds"].read(), [(1,), (1,)])


def test_unterminated_quote_raises_at_statement_size_limit(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr("rowfold.sources.dumps.MAX_STATEMENT_BYTES", 1000)
    text = "INSERT INTO Beds VALUES ('open);" + "INSERT INTO Beds VALUES (1);" * 100
    with temporary_settings(spark, {MAX_PARTITION_BYTES_SETTING: "500"}), pytest.raises(
        ValueError, match="never end.*dump.sql"
    ):
        read_statements(spark, write_dump_file(tmp_path, text))
