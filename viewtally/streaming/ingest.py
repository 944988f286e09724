"""Streaming ingestion of dumps from a landing folder."""

import time

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, max_by, struct, substring_index

from viewtally.functions.names import DUMP_GLOB
from viewtally.jobs.ingest import OUTCOMES_SCHEMA, MalformedLinePolicy, load_dumps
from viewtally.operators.pageviews import filter_dump_files
from viewtally.plans.pending import pending_files
from viewtally.sources.files import collect_file_names
from viewtally.storage.lease import StoreBusyError
from viewtally.storage.location import Location
from viewtally.storage.store import Store
from viewtally.storage.tables import create_local_df
from viewtally.streaming.job import StreamJob

_BUSY_WAIT_SECONDS = 5


def watch_dumps(
    spark: SparkSession, landing: Location | str, files_per_batch: int | None = None
) -> DataFrame:
    """Return a stream with one row per dump that arrives in the landing folder.

    Streams file names because a line-based stream would miss empty dumps and fail permanently on
    a corrupt archive. Files must be fully written before they are moved into the folder.
    """
    reader = spark.readStream.format("binaryFile").schema(
        "path STRING, modificationTime TIMESTAMP, length BIGINT, content BINARY"
    )
    # By default, the file source skips files over a week older than the newest one it has seen.
    reader = reader.options(pathGlobFilter=DUMP_GLOB, maxFileAge="36500d")
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    files_df = reader.load(Location.resolve(spark, landing).pattern)
    return filter_dump_files(
        files_df.select(substring_index("path", "/", -1).alias("file_name"))
    )


class StreamIngest(StreamJob):
    """Loads dumps from :func:`watch_dumps` using the same rules as the batch job.

    The ledger makes batch replays idempotent. Dumps that are not loaded are recorded in the
    ``refused`` table with their file version. The source emits each file name only once, so
    rejected dumps are retried at startup and in every batch if the file has changed. The stream
    waits while another job is writing to the store.
    """

    def __init__(
        self,
        store: Store,
        landing: Location | str,
        on_malformed: MalformedLinePolicy = MalformedLinePolicy.REJECT,
    ):
        super().__init__(store.spark, store.root / "stream_ingest")
        self.store = store
        self.on_malformed = on_malformed
        self.landing = Location.resolve(store.spark, landing)
        self.refused = self.table("refused", f"{OUTCOMES_SCHEMA}, version STRING")

    def apply(self, batch_df: DataFrame, batch_id: int) -> None:
        self.load(collect_file_names(batch_df))

    def load(self, new_files: list[str]) -> None:
        """Load the given dumps and retry any rejected dumps whose files have changed."""
        rejected_versions = set(
            map(tuple, self._open_refusals().select("file_name", "version").collect())
        )
        file_names = {*new_files, *(name for name, _ in rejected_versions)}
        current_versions = {
            (name, (self.landing / name).version()) for name in file_names
        }
        pending_versions = {
            name: version
            for name, version in current_versions - rejected_versions
            if version
        }
        if not pending_versions:
            return
        dumps_df = filter_dump_files(
            create_local_df(self.spark, "file_name STRING", zip(pending_versions))
        )
        outcomes = (
            self._load_when_free(dumps_df).filter(col("status") != "loaded").collect()
        )
        if rejections := [
            (*outcome, pending_versions[outcome.file_name]) for outcome in outcomes
        ]:
            self.refused.append(
                create_local_df(self.spark, self.refused.ddl, rejections)
            )

    def read(self) -> DataFrame:
        """Return rejected dumps not yet loaded, with the outcome for their latest version."""
        latest_outcome = max_by(
            struct("status", "total_lines", "malformed_lines"), "version"
        )
        latest_df = (
            self._open_refusals()
            .groupBy("file_name")
            .agg(latest_outcome.alias("verdict"))
        )
        return latest_df.select("file_name", "verdict.*")

    def _open_refusals(self) -> DataFrame:
        return pending_files(self.refused.read(), self.store.ledger.read())

    def _load_when_free(self, dumps_df: DataFrame) -> DataFrame:
        while True:
            try:
                return load_dumps(self.store, self.landing, dumps_df, self.on_malformed)
            except StoreBusyError:
                time.sleep(_BUSY_WAIT_SECONDS)


def stream_ingest(
    store: Store,
    landing: Location | str,
    on_malformed: MalformedLinePolicy = MalformedLinePolicy.REJECT,
    trigger_interval: str | None = None,
) -> DataFrame:
    """Load dumps that arrived since the last run, and keep polling if ``trigger_interval`` is set.

    Returns the dumps that the stream rejected and that are still not loaded.
    """
    store.ensure_tables()
    job = StreamIngest(store, landing, on_malformed)
    job.load([])
    job.run(watch_dumps(store.spark, landing), trigger_interval)
    return job.read()
