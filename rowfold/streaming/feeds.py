"""Streaming sources that read Parquet files as they arrive in an input directory."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import current_timestamp

from rowfold.sources.datasets import SCHEMAS
from rowfold.sources.files import HadoopDirectory

FILES_PER_BATCH = 10_000


def read_feed(
    spark: SparkSession,
    path: str,
    table_name: str,
    files_per_batch: int = FILES_PER_BATCH,
) -> DataFrame:
    """Stream Parquet files from ``path`` using the schema of ``table_name``, splitting any backlog into batches."""
    if HadoopDirectory(spark, path).is_file():
        # Spark only streams from a directory or a glob, so wrap the file name in a single-alternative glob.
        parent, separator, file_name = path.rpartition("/")
        path = f"{parent}{separator}{{{file_name}}}"
    return (
        spark.readStream.schema(SCHEMAS[table_name])
        .option("maxFilesPerTrigger", files_per_batch)
        .parquet(path)
    )


def deduplicate_stream(stream: DataFrame) -> DataFrame:
    """Emit each distinct row once, in the micro-batch where it first appears. Requires update output mode.

    Streaming ``dropDuplicates`` shuffles all duplicates of a row to one task, whereas an aggregation
    combines them before the shuffle. ``current_timestamp`` is fixed per batch and is stable across replays.
    """
    timestamped_df = stream.withColumn("__batch", current_timestamp())
    is_new = (F.min("__batch") == F.max("__batch")).alias("__new")
    return (
        timestamped_df.groupBy(*stream.columns)
        .agg(is_new)
        .filter("__new")
        .drop("__new")
    )
