"""Volume, data quality and publication delay metrics for a stream of dump lines."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc, floor, timestamp_diff, when

from viewtally.functions import clock
from viewtally.functions.lines import is_well_formed, parse_line_fields
from viewtally.operators.pageviews import line_counts, filter_dump_files
from viewtally.storage.location import Location
from viewtally.storage.scratch import materialize
from viewtally.streaming.job import StreamJob

_METRICS_SCHEMA = "month INT, file_name STRING, total_lines BIGINT, malformed_lines BIGINT, views BIGINT"
_MICROSECONDS_PER_SECOND = 1_000_000


class LoadMonitor(StreamJob):
    """Tracks total lines, malformed lines and views per dump in a metrics table."""

    state_partitions = 2

    def __init__(self, spark: SparkSession, root: Location | str):
        super().__init__(spark, root)
        self.metrics = self.table("metrics", _METRICS_SCHEMA, ["month"])

    def transform(self, stream_df: DataFrame) -> DataFrame:
        total_views = F.sum(
            when(is_well_formed(), parse_line_fields()["page_view_count"]).otherwise(0)
        )
        return stream_df.groupBy("file_name").agg(
            *line_counts(), total_views.alias("views")
        )

    def apply(self, batch_df: DataFrame, batch_id: int) -> None:
        metrics_df = filter_dump_files(batch_df).withColumn(
            "month", clock.date_to_month()
        )
        self.metrics.upsert(materialize(metrics_df), ["file_name"])

    def read(self, files_df: DataFrame) -> DataFrame:
        """Return the metrics and publication delay for each dump in a source listing.

        ``out_of_order`` is true if a dump for a later hour was published first.
        """
        # An unpartitioned window is acceptable here because there is only one dump per hour.
        later_hours_window = Window.orderBy(desc("file_name")).rowsBetween(
            Window.unboundedPreceding, 0
        )
        published_at = col("published_at")
        delay_micros = timestamp_diff(
            "MICROSECOND",
            clock.epoch_hour_to_timestamp(clock.epoch_hour()),
            published_at,
        )
        delay_seconds = floor(
            delay_micros.cast("decimal(20)") / _MICROSECONDS_PER_SECOND
        ).cast("bigint")
        timing_df = filter_dump_files(files_df).select(
            "file_name",
            delay_seconds.alias("delay_seconds"),
            (F.min(published_at).over(later_hours_window) < published_at).alias(
                "out_of_order"
            ),
        )
        count_cols = ["total_lines", "malformed_lines", "views"]
        joined_df = timing_df.join(self.metrics.read(), "file_name", "left").fillna(
            0, count_cols
        )
        return joined_df.select(
            "file_name", *count_cols, "delay_seconds", "out_of_order"
        )
