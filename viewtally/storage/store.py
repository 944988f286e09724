"""The tables and reports folder that jobs maintain under a single root."""

from collections.abc import Callable, Iterable
from functools import wraps

from pyspark.sql import DataFrame, SparkSession

from viewtally import schemas
from viewtally.operators.blacklist import build_blacklist_lookup
from viewtally.operators.hours import select_hours
from viewtally.operators.joins import Lookup
from viewtally.schemas import HOUR_KEY
from viewtally.sources.files import list_files
from viewtally.storage.daily import DailyTotals
from viewtally.storage.lease import Lease
from viewtally.storage.location import Location
from viewtally.storage.tables import VersionedTable, Partition, Table, create_local_df


class Store:
    """A page-view store. Only the job that holds its ``lease`` may write to it.

    Parquet has no multi-table transactions, so the ledger acts as the commit log: an hour's rows
    are written first and committed once the ledger lists the hour. Rows left by an interrupted
    load are excluded from :meth:`rows` until the next load overwrites them.
    """

    def __init__(self, spark: SparkSession, root: Location | str):
        self.spark = spark
        self.root = root = Location.resolve(spark, root)
        self.fact = Table(
            spark,
            root / "main_page_view",
            schemas.FACT_SCHEMA,
            HOUR_KEY,
            rebalance=False,
        )
        self.ledger = Table(
            spark, root / "file_track", schemas.LEDGER_SCHEMA, rebalance=False
        )
        self.blacklist = VersionedTable(
            spark, root / "blacklist_domains", schemas.BLACKLIST_SCHEMA
        )
        self.quarantine = Table(
            spark, root / "quarantine", schemas.QUARANTINE, HOUR_KEY
        )
        self.refused_requests = Table(
            spark, root / "refused_requests", schemas.REJECTED_REQUESTS_SCHEMA
        )
        self.refused_entries = VersionedTable(
            spark, root / "refused_entries", "line STRING"
        )
        self.archive = DailyTotals(spark, root / "archive")
        self.request_outcomes = VersionedTable(
            spark, root / "request_outcomes", schemas.REQUEST_OUTCOMES_SCHEMA
        )
        self.changes = VersionedTable(
            spark, root / "changed_hours", schemas.CHANGED_HOURS_SCHEMA
        )
        self.reports = root / "reports"
        self.lease = Lease(root / "_lease")
        self._blocked: dict[int | None, Lookup] = {}

    def ensure_tables(self) -> None:
        """Create the blacklist, fact and ledger tables if missing, preserving existing rows."""
        for table in (self.blacklist, self.fact, self.ledger):
            table.create()
        self.reports.make_folder()

    def write_fact(self, df: DataFrame, hours: Iterable[Partition] = ()) -> None:
        """Overwrite the (date, hour) partitions in ``df`` and clear any others in ``hours``.

        The write is idempotent. It does not shuffle, so ``df`` should already be clustered by hour.
        """
        self.lease.confirm()
        self.fact.recover()
        self.fact.replace_partitions(df, hours)

    def record_loaded(self, files_df: DataFrame) -> None:
        """Commit dumps by appending them to the ledger, skipping any already recorded."""
        with self.lease.held():
            loaded_names = {
                row.file_name
                for row in self.ledger.read().select("file_name").collect()
            }
            rows_by_name = {
                row.file_name: row
                for row in files_df.select("file_name", *HOUR_KEY).collect()
            }
            if new_rows := [
                row for name, row in rows_by_name.items() if name not in loaded_names
            ]:
                self.ledger.append(
                    create_local_df(
                        self.spark, schemas.LEDGER_SCHEMA, new_rows
                    ).coalesce(1)
                )

    def note_changes(self, hours: Iterable[Partition], cause: str) -> None:
        """Mark the reports for ``hours`` as stale. Call this before modifying their rows."""
        self.lease.confirm()
        if rows := [(*hour, cause) for hour in hours]:
            self.changes.publish(
                create_local_df(
                    self.spark, schemas.CHANGED_HOURS_SCHEMA, rows
                ).coalesce(1)
            )

    def blocked_pages(self) -> Lookup:
        """Return the latest blacklist as a join lookup, cached until its version changes."""
        if (version := self.blacklist.latest()) not in self._blocked:
            self._blocked = {
                version: build_blacklist_lookup(self.blacklist.read(version))
            }
        return self._blocked[version]

    def live_ledger(self) -> DataFrame:
        """Return the ledger, excluding hours that retention has rolled up into the archive."""
        return self.ledger.read().join(self.archive.hours.read(), HOUR_KEY, "left_anti")

    def rows(self, hours_df: DataFrame | None = None) -> DataFrame:
        """Return the committed fact rows for the given hours, or for all hours by default."""
        committed_df = self.live_ledger()
        if hours_df is None:
            return select_hours(self.fact.read(), committed_df)
        selected_df = committed_df.join(hours_df, HOUR_KEY, "left_semi")
        return self.fact.read(self.fact.partitions_of(selected_df))

    def report_files(self) -> DataFrame:
        """List the files currently in the reports folder."""
        return list_files(self.spark, self.reports)

    def create_views(self) -> None:
        """Register the current state of the three core tables as temp views for ``spark.sql``."""
        self.rows().createOrReplaceTempView("main_page_view")
        self.ledger.read().createOrReplaceTempView("file_track")
        self.blacklist.read().createOrReplaceTempView("blacklist_domains")


def writes_store[Job: Callable](job: Job) -> Job:
    """Decorate a job to hold the store's lease and first recover any interrupted fact rewrite.

    The job must take the store as its first argument.
    """

    @wraps(job)
    def wrapper(store: Store, *args, **kwargs):
        with store.lease.held():
            store.fact.recover()
            return job(store, *args, **kwargs)

    return wrapper
