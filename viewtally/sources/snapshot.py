"""Read a point-in-time snapshot of a source, its requests and a store from Parquet tables."""

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from viewtally import schemas
from viewtally.operators.pageviews import (
    count_lines,
    filter_dump_files,
    filter_well_formed,
    to_fact,
)
from viewtally.sources.blacklist import parse_blacklist
from viewtally.storage.location import Location


@dataclass(frozen=True)
class Snapshot:
    """Reader for the tables at ``<folder>/<name>.parquet``. Only accessed tables need to exist."""

    spark: SparkSession
    folder: str

    @property
    def fact(self) -> DataFrame:
        """The fact table of page views per hour, domain and page."""
        return self._read("main_page_view", schemas.FACT_SCHEMA)

    @property
    def ledger(self) -> DataFrame:
        """The ledger of fully loaded dumps."""
        return self._read("file_track", schemas.LEDGER_SCHEMA)

    @property
    def blacklist(self) -> DataFrame:
        """The stored blacklist."""
        return self._read("blacklist_domains", schemas.BLACKLIST_SCHEMA)

    @property
    def blacklist_lines(self) -> DataFrame:
        """The raw lines of the latest blacklist file."""
        return self._read("blacklist_lines", schemas.BLACKLIST_LINES_SCHEMA)

    @property
    def new_blacklist(self) -> DataFrame:
        """The parsed entries of the latest blacklist file."""
        return parse_blacklist(self.blacklist_lines)

    @property
    def dump_files(self) -> DataFrame:
        """The listing of the source folder."""
        return self._read("dump_files", schemas.DUMP_FILES_SCHEMA)

    @property
    def dump_lines(self) -> DataFrame:
        """The raw lines of the source files."""
        return self._read("dump_lines", schemas.DUMP_LINES_SCHEMA)

    @property
    def dump_rows(self) -> DataFrame:
        """Well-formed lines from validly named dumps as fact rows, before blacklist filtering."""
        return to_fact(filter_well_formed(filter_dump_files(self.dump_lines)))

    @property
    def source_dumps(self) -> DataFrame:
        """The source dumps with their hour, ``total_lines`` and ``malformed_lines``."""
        return count_lines(filter_dump_files(self.dump_files), self.dump_lines)

    @property
    def requests(self) -> DataFrame:
        """Requests to run the job."""
        return self._read("run_requests", schemas.REQUESTS_SCHEMA)

    @property
    def report_files(self) -> DataFrame:
        """The listing of the reports folder."""
        return self._read("report_files", schemas.FILE_LISTING_SCHEMA)

    def _read(self, name: str, schema: str) -> DataFrame:
        table_path = Location(str(self.folder)) / f"{name}.parquet"
        return self.spark.read.schema(schema).parquet(table_path.pattern)
