"""Tests for stored tables and the atomicity of their writes."""

from itertools import pairwise
from pathlib import Path
from types import SimpleNamespace
from urllib.parse import urlparse

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from rowfold.operators.constraints import Constraints, ConstraintViolation
from rowfold.plans.workspace import materialize, release, get_checkpoint_dir
from rowfold.sources.files import HadoopDirectory
from rowfold.sources.tables import MAX_PENDING_UPSERTS, StoredTable
from tests.support import assert_same_rows, get_parquet_mtimes, count_parquet_rows

INITIAL_ROWS = [(1, "a"), (2, "b")]


@pytest.fixture
def table(spark, tmp_path):
    empty_table = StoredTable(spark, str(tmp_path / "table")).create(
        "id BIGINT, note STRING", Constraints(key=["id"])
    )
    return empty_table.insert_values(INITIAL_ROWS)


def reopen_table(table):
    return StoredTable(table.spark, table.location)


def test_insert_matches_columns_by_position_or_column_list(spark, table):
    table.insert(spark.sql("SELECT 3 AS note, 4 AS id")).insert_values(
        [("e", 5)], ["note", "id"]
    )
    table.insert_values([(6,)], ["id"])
    assert reopen_table(table).read().dtypes == [("id", "bigint"), ("note", "string")]
    assert_same_rows(
        reopen_table(table).read(), [*INITIAL_ROWS, (3, "4"), (5, "e"), (6, None)]
    )
    with pytest.raises(ValueError, match="Cannot put"):
        table.insert(spark.range(1))


def test_table_can_be_overwritten_from_itself(table):
    original_df = table.read()
    table.overwrite(original_df.withColumn("id", col("id") + 1))
    assert_same_rows(reopen_table(table).read(), [(2, "a"), (3, "b")])
    assert_same_rows(original_df, INITIAL_ROWS)
    (unused_dir,) = table.unused_folders()
    assert all(unused_dir in file for file in original_df.inputFiles())


def test_failed_write_preserves_previous_snapshot(spark, table):
    failing_df = spark.range(0, 100, numPartitions=4).selectExpr(
        "id", "if(id = 99, raise_error('stopped'), 'new')"
    )
    with pytest.raises(Exception, match="stopped"):
        table.overwrite(failing_df)
    assert_same_rows(reopen_table(table).read(), INITIAL_ROWS)


def test_insert_with_existing_key_is_rejected_atomically(table):
    with pytest.raises(ConstraintViolation):
        table.insert_values([(3, "new"), (1, "again")])
    assert_same_rows(reopen_table(table).read(), INITIAL_ROWS)


def test_truncate_preserves_table_definition_and_drop_removes_it(table):
    assert table.truncate().read().columns == ["id", "note"] and table.read().isEmpty()
    with pytest.raises(ConstraintViolation):
        table.insert_values([(None, "a")])
    table.drop()
    assert not reopen_table(table).exists()
    with pytest.raises(FileNotFoundError):
        table.read()
    assert table.create("other INT").read().columns == ["other"]


def test_upserts_write_only_deltas_until_compaction(spark, table):
    base_files = set(table.read().inputFiles())
    for batch in range(MAX_PENDING_UPSERTS + 1):
        assert base_files <= set(table.read().inputFiles())
        table.upsert(spark.sql(f"VALUES (2, 'turn {batch}'), ({10 + batch % 2}, NULL)"))
        if batch in (1, MAX_PENDING_UPSERTS):
            assert_same_rows(
                reopen_table(table).read(),
                [(1, "a"), (2, f"turn {batch}"), (10, None), (11, None)],
            )
    assert len({Path(file).parent for file in table.read().inputFiles()}) == 1


def test_repeated_inserts_trigger_size_tiered_compaction(spark, tmp_path, monkeypatch):
    monkeypatch.setattr("rowfold.sources.tables.FOLDERS_PER_MERGE", 4)
    table = StoredTable(spark, str(tmp_path)).create("id BIGINT")
    directory_counts = []
    bounds = [0, *range(50_000, 59_000, 1000)]
    for start, end in pairwise(bounds):
        files = (
            table.insert(spark.range(start, end, numPartitions=1)).read().inputFiles()
        )
        directory_counts.append(len({Path(file).parent for file in files}))
    assert directory_counts[:8] == [1, 2, 3, 4, 2, 3, 4, 5] and directory_counts[8] <= 3
    assert count_parquet_rows(get_parquet_mtimes(tmp_path)) <= 58_000 + 4000 + 8000
    assert_same_rows(reopen_table(table).read(), spark.range(58_000))


def test_release_deletes_materialized_files_and_rejects_other_tables(spark, table):
    materialized_df = materialize(spark.range(3), "numbers")
    files = [Path(urlparse(file).path) for file in materialized_df.inputFiles()]
    release(materialized_df)
    assert files and not any(file.exists() for file in files)
    with pytest.raises(ValueError, match="materialize"):
        release(table.read())


def test_version_file_cannot_be_overwritten(spark, tmp_path):
    directory = HadoopDirectory(spark, str(tmp_path))
    directory.publish_text("state", "første")
    with pytest.raises(FileExistsError):
        directory.publish_text("state", "second")
    assert directory.read_text("state") == "første"


def test_materialize_writes_to_checkpoint_dir(spark):
    files = materialize(spark.range(3), "numbers").inputFiles()
    assert files and all(
        spark.conf.get("spark.checkpoint.dir") in file for file in files
    )


def test_checkpoint_dir_is_required_on_cluster():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_checkpoint_dir(SimpleNamespace(conf={}, sparkContext=context))


def test_reclaim_preserves_latest_snapshots_and_directories_from_other_writers(table):
    initial_df = table.read()
    writer = reopen_table(table)
    snapshots = []
    for _ in range(4):
        snapshots.append(
            writer.overwrite(writer.read().withColumn("id", col("id") + 10)).read()
        )
    writer.reclaim(kept_states=2)
    assert len(list(Path(table.location, "data").iterdir())) == 3
    assert [df.agg(F.min("id")).first()[0] for df in (initial_df, *snapshots[-2:])] == [
        1,
        31,
        41,
    ]
    with pytest.raises(ValueError, match="must be kept"):
        writer.reclaim(kept_states=0)


def test_reclaim_preserves_directory_referenced_by_later_writer_snapshots(table):
    appended_df = reopen_table(table).insert_values([(3, "c")]).read()
    reopen_table(table).truncate()
    table.reclaim(kept_states=2)
    assert_same_rows(appended_df, [*INITIAL_ROWS, (3, "c")])
    table.reclaim(kept_states=1)
    assert len(table.unused_folders()) == 1
