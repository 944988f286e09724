"""A catalogue of all pages, updated incrementally from a stream of fact rows."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, struct

from viewtally.functions import clock
from viewtally.operators.sizing import size_tasks_for
from viewtally.operators.views import sum_views, select_valid_views
from viewtally.schemas import PAGE_KEY
from viewtally.storage.location import Location
from viewtally.streaming.deltas import BatchDeltas
from viewtally.streaming.job import StreamJob
from viewtally.streaming.view_log import ViewLog

_CATALOGUE_SCHEMA = (
    "domain STRING, page STRING, first_seen INT, last_seen INT, active_hours INT, views BIGINT, "
    "peak_views BIGINT, peak_at INT"
)


class PageCatalogue(StreamJob):
    """Tracks each page's first and last hour, active hours, total views and peak hour.

    A batch needs history only for the hours it affects: counts are positive, so a new peak can
    only occur in one of those hours. Each batch writes one delta row per changed page. A page's
    deltas are merged on read and periodically compacted.
    """

    def __init__(self, spark: SparkSession, root: Location | str):
        super().__init__(spark, root)
        self.log = ViewLog(spark, self.root / "log")
        self.pages = BatchDeltas(
            spark, self.root / "pages", _CATALOGUE_SCHEMA, _merge_entries
        )

    def transform(self, stream_df: DataFrame) -> DataFrame:
        return select_valid_views(stream_df)

    def apply(self, batch_df: DataFrame, batch_id: int) -> None:
        hours = self.log.add(batch_df, batch_id)
        changes_df = self.log.changes(hours, batch_id)
        partial_stats_df = changes_df.groupBy(
            *PAGE_KEY, col("hour_views").alias("peak_views")
        ).agg(
            F.min("epoch_hour").alias("first_seen"),
            F.max("epoch_hour").alias("last_seen"),
            count_if("is_new").alias("active_hours"),
            sum_views(),
            F.min("epoch_hour").alias("peak_at"),
        )
        with size_tasks_for(self.log.read(hours)):
            self.pages.add(_merge_entries(partial_stats_df), batch_id)

    def read(self) -> DataFrame:
        timestamp_cols = {
            name: clock.epoch_hour_to_timestamp(name)
            for name in ("first_seen", "last_seen", "peak_at")
        }
        return _merge_entries(self.pages.read()).withColumns(timestamp_cols)


def _merge_entries(entries: DataFrame) -> DataFrame:
    """Aggregate catalogue entries into one row per page."""
    return entries.groupBy(*PAGE_KEY).agg(
        F.min("first_seen").alias("first_seen"),
        F.max("last_seen").alias("last_seen"),
        F.sum("active_hours").cast("int").alias("active_hours"),
        sum_views(),
        F.max("peak_views").alias("peak_views"),
        F.min(struct(-col("peak_views"), "peak_at"))["peak_at"].alias("peak_at"),
    )
