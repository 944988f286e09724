"""Aggregate a stream of fact rows into sliding 24-hour windows per domain."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count, explode, lit, sequence

from viewtally.functions import clock
from viewtally.functions.clock import HOURS_PER_DAY
from viewtally.operators.views import sum_views, select_valid_views, sum_views_by
from viewtally.schemas import HOUR_KEY
from viewtally.storage.location import Location
from viewtally.storage.scratch import materialize
from viewtally.streaming.job import StreamJob

_HOURLY_VIEWS_SCHEMA = "date INT, hour INT, domain STRING, views BIGINT"
_WINDOWS_SCHEMA = (
    "date INT, domain STRING, window_start TIMESTAMP_NTZ, window_end TIMESTAMP_NTZ, "
    "views BIGINT, active_hours INT"
)


class DomainWindows(StreamJob):
    """Maintains each domain's views in 24-hour windows that slide by one hour.

    The stream aggregates by domain and hour. Only those aggregates, not the raw rows, are exploded
    into 24 windows, and only for the dates a batch affects, however late the data arrives.
    """

    state_partitions = 8

    def __init__(self, spark: SparkSession, root: Location | str):
        super().__init__(spark, root)
        self.hours = self.table("hours", _HOURLY_VIEWS_SCHEMA, ["date"])
        self.windows = self.table("windows", _WINDOWS_SCHEMA, ["date"])

    def transform(self, stream_df: DataFrame) -> DataFrame:
        return sum_views_by(select_valid_views(stream_df), *HOUR_KEY, "domain")

    def apply(self, batch_df: DataFrame, batch_id: int) -> None:
        batch_df = materialize(batch_df)
        self.hours.upsert(batch_df, [*HOUR_KEY, "domain"])

        def shift_batch_dates(*day_offsets: int) -> DataFrame:
            offsets_df = (
                batch_df.select("date")
                .distinct()
                .withColumn("by", explode(lit([*day_offsets])))
            )
            return offsets_df.select(
                clock.epoch_day_to_date(clock.epoch_day() + col("by")).alias("date")
            )

        # Windows are partitioned by start date and can extend into the next day.
        hourly_df = self.hours.read(
            self.hours.partitions_of(shift_batch_dates(-1, 0, 1))
        )
        start_hour = col("start")
        start_hours = sequence(
            clock.epoch_hour() - (HOURS_PER_DAY - 1), clock.epoch_hour()
        )
        windows_df = (
            hourly_df.select("domain", "views", explode(start_hours).alias("start"))
            .groupBy("domain", start_hour)
            .agg(sum_views(), count("*").alias("active_hours"))
            .withColumn(
                "date",
                clock.epoch_day_to_date(clock.epoch_hour_to_epoch_day(start_hour)),
            )
            .withColumn("window_start", clock.epoch_hour_to_timestamp(start_hour))
            .withColumn(
                "window_end", clock.epoch_hour_to_timestamp(start_hour + HOURS_PER_DAY)
            )
        )
        self.windows.replace_partitions(
            windows_df.join(shift_batch_dates(-1, 0), "date", "left_semi")
        )

    def read(self) -> DataFrame:
        return self.windows.read().drop("date")
