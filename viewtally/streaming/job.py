"""Query lifecycle and storage layout shared by all streaming jobs."""

from abc import ABC, abstractmethod
from collections.abc import Iterator, Sequence
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from viewtally.storage.location import Location
from viewtally.storage.tables import Table

_SHUFFLE_PARTITIONS = "spark.sql.shuffle.partitions"


class StreamJob(ABC):
    """A resumable streaming job that stores its tables and checkpoints under ``root``.

    After a restart, Spark may replay the last batch with the same batch ID, so every
    implementation of :meth:`apply` must be idempotent.
    """

    state_partitions: int | None = None
    """Number of state store partitions, for jobs that aggregate in :meth:`transform`."""

    def __init__(self, spark: SparkSession, root: Location | str):
        self.spark = spark
        self.root = Location.resolve(spark, root)

    def transform(self, stream_df: DataFrame) -> DataFrame:
        """Apply the transformations that run as part of the streaming query plan."""
        return stream_df

    @abstractmethod
    def apply(self, batch_df: DataFrame, batch_id: int) -> None:
        """Update the tables with a batch of new or changed rows from :meth:`transform`."""

    def sinks(self, stream_df: DataFrame) -> dict[str, DataStreamWriter]:
        """Return the job's stream writers, keyed by checkpoint folder name."""
        writer = self.transform(stream_df).writeStream.outputMode("update")
        return {"main": writer.foreachBatch(self.apply)}

    def start(
        self, stream_df: DataFrame, trigger_interval: str | None = None
    ) -> list[StreamingQuery]:
        """Start the queries with ``trigger_interval``, or with ``availableNow`` if it is unset."""
        trigger = (
            {"processingTime": trigger_interval}
            if trigger_interval
            else {"availableNow": True}
        )
        with self._state_partitioning():
            return [
                writer.trigger(**trigger)
                .option("checkpointLocation", (self.root / "_progress" / name).uri)
                .start()
                for name, writer in self.sinks(stream_df).items()
            ]

    def run(self, stream_df: DataFrame, trigger_interval: str | None = None) -> None:
        """Like :meth:`start`, but block until the queries terminate."""
        queries = self.start(stream_df, trigger_interval)
        try:
            for query in queries:
                query.awaitTermination()
        finally:
            for query in queries:
                query.stop()

    def table(self, name: str, ddl: str, partition_by: Sequence[str] = ()) -> Table:
        return Table(self.spark, self.root / name, ddl, partition_by)

    @contextmanager
    def _state_partitioning(self) -> Iterator[None]:
        # The session setting at first start permanently fixes a query's state partition count.
        original_partitions = self.spark.conf.get(_SHUFFLE_PARTITIONS)
        self.spark.conf.set(
            _SHUFFLE_PARTITIONS, self.state_partitions or original_partitions
        )
        try:
            yield
        finally:
            self.spark.conf.set(_SHUFFLE_PARTITIONS, original_partitions)


def read_table_stream(
    spark: SparkSession,
    folder: Location | str,
    ddl: str,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Read the Parquet files arriving in a folder as a streaming DataFrame."""
    reader = spark.readStream.schema(ddl)
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    return reader.parquet(Location.resolve(spark, folder).pattern)
