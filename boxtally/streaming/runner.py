"""Helpers for running file-source streams with exactly-once writes."""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter

from boxtally.sources.literals import create_local_df
from boxtally.sources.parquet import read_partitioned
from boxtally.sources.tables import get_table_schema
from boxtally.workspace import working_folders


@dataclass(frozen=True)
class TriggerConfig:
    """Trigger and micro-batch size settings for a file stream.

    Without an `interval` such as '5 minutes', the stream processes all available files and stops.
    A backlog is split into batches by `files_per_batch` if set, otherwise by `bytes_per_batch`, so
    that a failure replays one batch rather than the whole backlog.
    """

    interval: str | None = None
    bytes_per_batch: int = 512 * 2**30
    files_per_batch: int | None = None

    def follow(self, spark: SparkSession, data_dir: str, table: str) -> DataFrame:
        """Read a raw table as a file stream, using its declared schema."""
        reader = spark.readStream.schema(get_table_schema(table))
        if self.files_per_batch:
            reader = reader.option("maxFilesPerTrigger", self.files_per_batch)
        else:
            reader = reader.option("maxBytesPerTrigger", self.bytes_per_batch)
        # By default Spark skips files more than a week older than the newest one.
        reader = reader.option("maxFileAge", "36500d")
        # The braces make the path a glob, so the table can be a single file or a directory.
        return reader.parquet(f"{data_dir}/{{{table}.parquet}}")

    def append(self, stream_df: DataFrame, root: str) -> DataFrame:
        """Append a stream to the table at `root` using Spark's file sink, then read the table."""
        self._run(stream_df.writeStream.format("parquet").option("path", root), root)
        return read_partitioned(stream_df.sparkSession, root, stream_df.schema)

    def feed(
        self,
        stream_df: DataFrame,
        process_batch: Callable[[DataFrame, int], object],
        root: str,
        output_mode: str = "append",
    ) -> None:
        """Run `process_batch` on each micro-batch to update the table at `root`.

        `process_batch` must be idempotent: after a restart, Spark may replay the last batch with
        the same batch ID.
        """

        def process_with_cleanup(batch: DataFrame, batch_id: int) -> None:
            with working_folders(stream_df.sparkSession):
                process_batch(batch, batch_id)

        self._run(
            stream_df.writeStream.outputMode(output_mode).foreachBatch(
                process_with_cleanup
            ),
            root,
        )

    def _run(self, writer: DataStreamWriter, root: str) -> None:
        trigger = (
            {"processingTime": self.interval}
            if self.interval
            else {"availableNow": True}
        )
        query = (
            writer.option("checkpointLocation", f"{root}_checkpoint")
            .trigger(**trigger)
            .start()
        )
        try:
            query.awaitTermination()
        finally:
            query.stop()


CATCH_UP_TRIGGER = TriggerConfig()


def create_empty_batch(stream_df: DataFrame) -> DataFrame:
    """Return an empty batch DataFrame with the stream's schema, for deriving output schemas."""
    return create_local_df(stream_df.sparkSession, [], stream_df.schema)
