"""Sessionize page views from a stream of fact rows."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lag, lit, when

from viewtally.functions import clock
from viewtally.functions.clock import HOURS_PER_DAY
from viewtally.operators.sizing import size_tasks_for
from viewtally.operators.views import sum_views, select_valid_views, sum_views_by
from viewtally.schemas import PAGE_KEY
from viewtally.storage.location import Location
from viewtally.storage.tables import Table
from viewtally.streaming.job import StreamJob
from viewtally.streaming.view_log import ViewLog

_SESSIONS_SCHEMA = "epoch_day INT, domain STRING, page STRING, first INT, last INT, active_hours INT, views BIGINT"


class PageSessions(StreamJob):
    """Maintains each page's sessions: runs of active hours at most ``max_gap_hours`` apart.

    A session is stored as one segment per day. Each batch recomputes and overwrites the day
    partitions it affects, which removes stale sessions. No other partition is listed, read or
    written, even for late data or long sessions. Segments near midnight are merged on read.
    """

    def __init__(
        self, spark: SparkSession, root: Location | str, max_gap_hours: int = 3
    ):
        super().__init__(spark, root)
        self.max_gap_hours = max_gap_hours
        self.log = ViewLog(spark, self.root / "log")
        self.spells = Table(
            spark,
            self.root / "spells",
            _SESSIONS_SCHEMA,
            ["epoch_day"],
            rebalance=False,
        )

    def transform(self, stream_df: DataFrame) -> DataFrame:
        return select_valid_views(stream_df)

    def apply(self, batch_df: DataFrame, batch_id: int) -> None:
        page_day_key = [*PAGE_KEY, "epoch_day"]
        hour = col("epoch_hour")
        partial_sums_df = self.log.read_days(self.log.add(batch_df, batch_id))
        hourly_df = sum_views_by(
            partial_sums_df.repartition(*page_day_key), *page_day_key, hour
        ).withColumns({"first": hour, "last": hour, "active_hours": lit(1)})
        with size_tasks_for(partial_sums_df):
            self.spells.replace_partitions(
                _merge_intervals(hourly_df, page_day_key, self.max_gap_hours)
            )

    def read(self) -> DataFrame:
        segments_df = self.spells.read()
        max_gap = self.max_gap_hours
        day_start = col("epoch_day") * HOURS_PER_DAY
        next_day_start = day_start + HOURS_PER_DAY
        is_complete = (col("first") - max_gap >= day_start) & (
            col("last") + max_gap < next_day_start
        )
        complete_df = segments_df.filter(is_complete).drop("epoch_day")
        return complete_df.unionByName(
            _merge_intervals(segments_df.filter(~is_complete), PAGE_KEY, max_gap)
        ).select(
            *PAGE_KEY,
            clock.epoch_hour_to_timestamp("first").alias("first_hour"),
            clock.epoch_hour_to_timestamp("last").alias("last_hour"),
            col("active_hours").cast("int"),
            "views",
        )


def _merge_intervals(
    intervals_df: DataFrame, key_cols: list[str], max_gap_hours: int
) -> DataFrame:
    """Merge each key's disjoint ``[first, last]`` epoch-hour intervals at most ``max_gap_hours`` apart."""
    window_spec = Window.partitionBy(*key_cols).orderBy("first")
    previous_end = lag("last").over(window_spec)
    is_session_start = previous_end.isNull() | (
        col("first") - previous_end > max_gap_hours
    )
    return (
        intervals_df.withColumn("opening", when(is_session_start, col("first")))
        .withColumn("opening", F.max("opening").over(window_spec))
        .groupBy(*key_cols, col("opening").alias("first"))
        .agg(
            F.max("last").alias("last"),
            F.sum("active_hours").alias("active_hours"),
            sum_views(),
        )
    )
