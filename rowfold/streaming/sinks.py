"""Streaming sink that writes to stored tables with exactly-once semantics.

The batch ID is committed atomically with the batch's rows, so a batch that Spark replays after a
restart is detected and skipped. The checkpoint is tied to the table: starting a stream on an existing
table resumes from its checkpoint, while a newly created table gets a new one.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from rowfold.session import temporary_settings
from rowfold.sources.tables import StoredTable

STATE_STORE_SETTING = "spark.sql.streaming.stateStore.providerClass"
# Late rows are never dropped, so no watermark bounds the state. Store it on disk rather than on the executor heap.
ROCKSDB_STATE_CONFIG = {
    STATE_STORE_SETTING: "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}


@dataclass(frozen=True)
class Sink:
    """Target table location and execution settings for a streaming query.

    Attributes:
        every: processing-time trigger interval, such as "1 minute". If unset, the query processes all
            available files and then stops, which suits scheduled runs.
        partitions: overrides the session's shuffle partition count. Spark does not adapt it for streaming
            queries, and a stateful query permanently keeps the count from its first run.
        kept_states: number of recent table snapshots to retain. The query deletes older snapshots that
            it wrote during the current run, so readers must finish within this many batches.
    """

    location: str
    every: str | None = None
    partitions: int | None = None
    kept_states: int = 60

    def open_table(
        self,
        spark: SparkSession,
        schema: StructType | str,
        key_columns: list[str],
        rows: DataFrame | None = None,
    ) -> StoredTable:
        """Return the target table, creating it on the first run and seeding it with ``rows`` if provided."""
        table = StoredTable(spark, self.location)
        if not table.exists():
            properties = {
                "checkpoint": f"checkpoints/{uuid.uuid4().hex}",
                "last_batch": -1,
            }
            table.create(
                schema, rows=rows, upsert_key=key_columns, properties=properties
            )
        elif "checkpoint" not in table.properties:
            raise ValueError(f"The table at {self.location} was not made by a stream")
        return table

    def start(
        self, stream: DataFrame, table: StoredTable, write_batch: Callable[..., object]
    ) -> StreamingQuery:
        """Start a query that calls ``write_batch(batch_df, properties=...)`` once per batch of new or updated rows.

        ``write_batch`` must make exactly one commit to ``table`` and include the properties in it.
        """

        def process_batch(batch_df: DataFrame, batch_id: int) -> None:
            if batch_id > table.properties["last_batch"]:
                write_batch(batch_df, properties={"last_batch": batch_id})
                table.reclaim(self.kept_states)
            else:
                # This batch is already committed, but it must still be evaluated to update the state store.
                batch_df.write.format("noop").mode("append").save()

        spark = stream.sparkSession
        settings = {
            name: value
            for name, value in ROCKSDB_STATE_CONFIG.items()
            if spark.conf.get(name, None) is None
        }
        if self.partitions:
            settings["spark.sql.shuffle.partitions"] = str(self.partitions)
        with temporary_settings(spark, settings):
            return (
                stream.writeStream.outputMode("update")
                .foreachBatch(process_batch)
                .option(
                    "checkpointLocation",
                    f"{table.location}/{table.properties['checkpoint']}",
                )
                .trigger(
                    **(
                        {"processingTime": self.every}
                        if self.every
                        else {"availableNow": True}
                    )
                )
                .start()
            )
