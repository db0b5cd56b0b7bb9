"""Store intermediate results in the shared checkpoint directory so that they survive executor loss."""

from __future__ import annotations

import tempfile
import uuid
from weakref import WeakKeyDictionary

from pyspark.sql import DataFrame, SparkSession

from rowfold.sources.files import HadoopDirectory

CHECKPOINT_DIR_SETTING = "spark.checkpoint.dir"
_MATERIALIZED_PATHS: WeakKeyDictionary[DataFrame, str] = WeakKeyDictionary()


def get_checkpoint_dir(spark: SparkSession) -> str:
    """The folder named by ``spark.checkpoint.dir``. Only a session on one machine may leave it unset."""
    sc = spark.sparkContext
    configured_dir = (
        spark.conf.get(CHECKPOINT_DIR_SETTING, None) or sc.getCheckpointDir()
    )
    if configured_dir:
        return configured_dir.rstrip("/")
    if not sc.master.startswith("local"):
        raise RuntimeError(
            f"Set {CHECKPOINT_DIR_SETTING} to a folder that every executor can reach"
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="rowfold-"))
    return sc.getCheckpointDir()


def resolve_output_location(spark: SparkSession, out_dir: str | None, name: str) -> str:
    """Return the path for ``name`` under ``out_dir`` if given, otherwise a unique path in the checkpoint directory."""
    if out_dir:
        return f"{out_dir.rstrip('/')}/{name}"
    return f"{get_checkpoint_dir(spark)}/{name}-{uuid.uuid4().hex}"


def materialize(
    df: DataFrame, label: str, partition_by: str | None = None
) -> DataFrame:
    """Write ``df`` to a temporary Parquet table that lasts for the application's lifetime, and read it back.

    This truncates the lineage like a checkpoint. In addition, later reads benefit from column pruning,
    and Spark plans joins from the table's actual size instead of an estimate. Filters on
    ``partition_by`` benefit from partition pruning.
    """
    spark = df.sparkSession
    temp_dir = HadoopDirectory(spark, get_checkpoint_dir(spark)).new_temporary_child(
        label
    )
    df.write.parquet(f"{temp_dir}/rows", partitionBy=partition_by)
    materialized_df = spark.read.schema(df.schema).parquet(f"{temp_dir}/rows")
    _MATERIALIZED_PATHS[materialized_df] = temp_dir
    return materialized_df


def release(*dfs: DataFrame) -> None:
    """Delete the files backing ``materialize`` results. Raise ValueError for other or already released DataFrames."""
    for df in dfs:
        if df not in _MATERIALIZED_PATHS:
            raise ValueError(
                "Only a table that materialize has returned can be released, and only once"
            )
        HadoopDirectory(df.sparkSession, _MATERIALIZED_PATHS.pop(df)).remove("rows")
