"""Streaming table sinks with exactly-once semantics across restarts."""

from abc import ABC, abstractmethod
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.streaming import DataStreamWriter

from tillcast.sources.folders import Folder, ManagedFolder

# Retain the current snapshot, plus the previous one for in-flight reads.
_RETAINED_SNAPSHOTS = 2


class StreamTable(ABC):
    """A sink that writes ``stream_df`` to the table ``output/name``, with checkpoints under ``output/progress``."""

    def __init__(self, stream_df: DataFrame, output: Folder, name: str):
        self._stream = stream_df
        self._folder = output / name
        self._progress = output / "progress" / name

    @abstractmethod
    def writer(self) -> DataStreamWriter:
        """Return the table's stream writer, ready to be started with any trigger."""

    @abstractmethod
    def read(self) -> DataFrame:
        """Read the current contents of the table."""


class AppendTable(StreamTable):
    """An append-only Parquet table. Readers see only the files committed to Spark's file sink log."""

    def __init__(
        self, stream_df: DataFrame, output: Folder, name: str, by: Sequence[str] = ()
    ):
        super().__init__(stream_df, output, name)
        self._by = by

    def writer(self) -> DataStreamWriter:
        options = {"path": self._folder.path, "checkpointLocation": self._progress.path}
        writer = self._stream.writeStream.format("parquet").options(**options)
        return writer.partitionBy(*self._by) if self._by else writer

    def read(self) -> DataFrame:
        return self._folder.spark.read.schema(self._stream.schema).parquet(
            self._folder.path
        )


class SnapshotTable(StreamTable):
    """A streaming aggregate stored as a Parquet table with one current row per group.

    Parquet cannot be updated in place, so each batch writes a full snapshot and readers use the latest complete
    one. Writes are idempotent: a batch replayed after a failure produces the same snapshot. Each run deletes only
    its own superseded snapshots, not those of earlier runs.
    """

    def __init__(self, stream_df: DataFrame, output: Folder, name: str):
        super().__init__(stream_df, output, name)
        self._published: list[ManagedFolder] = []

    def writer(self) -> DataStreamWriter:
        writer = self._stream.writeStream.outputMode("complete").option(
            "checkpointLocation", self._progress.path
        )
        return writer.foreachBatch(self._publish)

    def read(self) -> DataFrame:
        spark = self._folder.spark
        snapshot = self._folder.last_finished_child()
        if snapshot is None:
            return spark.createDataFrame([], self._stream.schema)
        return spark.read.schema(self._stream.schema).parquet((snapshot / "rows").path)

    def _publish(self, rows: DataFrame, batch_id: int) -> None:
        snapshot = self._folder.new_child(f"batch-{batch_id:012d}")
        snapshot.write_table("rows", rows)
        snapshot.mark_finished()
        self._published.append(snapshot)
        if len(self._published) > _RETAINED_SNAPSHOTS:
            self._published.pop(0).remove()


def process_available(table: StreamTable) -> None:
    """Process all available data in bounded micro-batches, then stop."""
    query = table.writer().trigger(availableNow=True).start()
    try:
        query.awaitTermination()
    finally:
        query.stop()
