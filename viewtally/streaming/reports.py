"""Hourly reports, updated incrementally from a stream of raw dump lines."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from viewtally.functions import clock
from viewtally.operators.blacklist import drop_blacklisted
from viewtally.operators.pageviews import filter_dump_files, filter_well_formed, to_fact
from viewtally.operators.ranking import REPORT_SIZE
from viewtally.operators.reports import page_totals, top_pages_per_domain
from viewtally.operators.sizing import size_tasks_for
from viewtally.schemas import HOUR_KEY, PAGE_KEY
from viewtally.storage.location import Location
from viewtally.streaming.job import StreamJob
from viewtally.streaming.view_log import ViewLog

_REPORTS_SCHEMA = (
    "date INT, hour INT, domain STRING, rank INT, page STRING, total_page_count BIGINT"
)


class HourlyReports(StreamJob):
    """Maintains the top pages per domain and hour. Malformed lines are dropped individually.

    Each affected hour is re-ranked from the totals of all its pages, so earlier views still count
    for pages that were outside the top ``k``.
    """

    def __init__(
        self,
        spark: SparkSession,
        root: Location | str,
        blacklist: DataFrame,
        k: int = REPORT_SIZE,
    ):
        super().__init__(spark, root)
        self.blacklist, self.k = blacklist, k
        self.log = ViewLog(spark, self.root / "log")
        self.reports = self.table("reports", _REPORTS_SCHEMA, HOUR_KEY)

    def transform(self, stream_df: DataFrame) -> DataFrame:
        fact_df = to_fact(filter_well_formed(filter_dump_files(stream_df)))
        return fact_df.withColumnRenamed("page_view_count", "views")

    def apply(self, batch_df: DataFrame, batch_id: int) -> None:
        hours = self.log.add(drop_blacklisted(batch_df, self.blacklist), batch_id)
        views_df = self.log.read(hours).select(
            *clock.epoch_hour_to_date_and_hour("epoch_hour"),
            *PAGE_KEY,
            col("views").alias("page_view_count")
        )
        with size_tasks_for(views_df):
            self.reports.replace_partitions(
                top_pages_per_domain(page_totals(views_df), self.k)
            )

    def read(self) -> DataFrame:
        return self.reports.read()
