"""Base classes for streaming jobs: a checkpoint stored with the output tables and exactly one commit per batch."""

from abc import ABC, abstractmethod
from collections.abc import Iterator, Mapping
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from shelfprice.scaling.partitioning import get_parallelism
from shelfprice.scaling.workspace import scratch
from shelfprice.sinks.versioned import AppendTables
from shelfprice.storage import create_empty_file, list_names

# Merge-on-read tables are compacted once they have more versions than this.
MAX_VERSIONS = 32

_ROCKSDB = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"


class ForeignCheckpointError(RuntimeError):
    """Raised when the tables were written from another checkpoint, whose batch IDs refer to different rows."""

    def __init__(self, root: str):
        super().__init__(
            f"The tables at {root} belong to another checkpoint. Restore it, or choose a new target."
        )


class StreamJob(ABC):
    """A streaming job that keeps `tables` up to date.

    Each micro-batch is committed under a label derived from its batch ID. Spark replays interrupted batches,
    and the label shows whether one has already been applied. Batch IDs are only valid within one checkpoint,
    so the tables record the query ID of their checkpoint and reject any other.
    """

    output_mode = "append"

    def __init__(self, tables: AppendTables):
        self.spark = tables.spark
        self.tables = tables

    def transform(self, stream: DataFrame) -> DataFrame:
        """Apply the job's streaming transformations, including any stateful operations."""
        return stream

    @abstractmethod
    def apply(self, batch_df: DataFrame, label: str) -> None:
        """Process one micro-batch of `transform` output. Committing `label` to `tables` marks it as complete."""

    @abstractmethod
    def result(self) -> DataFrame:
        """Read the job's current result from its tables."""

    def start(self, stream: DataFrame, interval: str | None = None) -> StreamingQuery:
        """Start or resume the job. Trigger every `interval` or, if omitted, process all available data and stop."""
        checkpoint_path = f"{self.tables.root}/_checkpoint"
        if not list_names(self.spark, checkpoint_path) and self.tables.version_of(
            "batch-0"
        ):
            raise ForeignCheckpointError(self.tables.root)
        writer = (
            self.transform(stream)
            .writeStream.outputMode(self.output_mode)
            .foreachBatch(self._apply_once)
        )
        writer = (
            writer.trigger(processingTime=interval)
            if interval
            else writer.trigger(availableNow=True)
        )
        # Late data is never dropped, so state is unbounded. Store it on disk in RocksDB instead of on the heap.
        defaults = {
            "spark.sql.streaming.stateStore.providerClass": _ROCKSDB,
            "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
            "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
            "spark.sql.shuffle.partitions": str(get_parallelism(self.spark)),
        }
        with _apply_default_settings(self.spark, defaults):
            return writer.start(checkpointLocation=checkpoint_path)

    def catch_up(self, stream: DataFrame) -> DataFrame:
        """Process all data that has arrived since the last run and return the `result`."""
        self.start(stream).awaitTermination()
        return self.result()

    def _claim_tables(self) -> None:
        query_id = self.spark.sparkContext.getLocalProperty("sql.streaming.queryId")
        owner_ids = list_names(self.spark, f"{self.tables.root}/_stream")
        if not owner_ids:
            create_empty_file(self.spark, f"{self.tables.root}/_stream/{query_id}")
        elif owner_ids != [query_id]:
            raise ForeignCheckpointError(self.tables.root)

    def _apply_once(self, batch_df: DataFrame, batch_id: int) -> None:
        self._claim_tables()
        label = f"batch-{batch_id}"
        if self.tables.version_of(label):
            # Spark only saves state when a batch is evaluated, so an already committed batch must still run.
            batch_df.write.format("noop").mode("append").save()
            return
        with scratch(self.spark):
            self.apply(batch_df, label)


class UpsertJob(StreamJob):
    """A streaming aggregate whose changed rows are upserted into a single keyed table."""

    output_mode = "update"

    def apply(self, batch_df: DataFrame, label: str) -> None:
        self.tables.publish(dict.fromkeys(self.tables.schemas, batch_df), label)
        self.tables.compact(beyond=MAX_VERSIONS)

    def result(self) -> DataFrame:
        (result_df,) = self.tables.snapshot().values()
        return result_df


@contextmanager
def _apply_default_settings(
    spark: SparkSession, settings: Mapping[str, str]
) -> Iterator[None]:
    """Temporarily apply any `settings` not already set on the session. A streaming query copies them on startup."""
    unset_keys = [name for name in settings if spark.conf.get(name, None) is None]
    for name in unset_keys:
        spark.conf.set(name, settings[name])
    try:
        yield
    finally:
        for name in unset_keys:
            spark.conf.unset(name)
