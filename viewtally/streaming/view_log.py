"""Persistent state for the per-page jobs: the views each batch added, by page and hour."""

from collections.abc import Collection

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from viewtally.functions import clock
from viewtally.operators.sizing import configured
from viewtally.operators.views import (
    preaggregate_views_by,
    sum_views,
    sum_views_by,
    sum_views_where,
)
from viewtally.schemas import PAGE_KEY
from viewtally.storage.location import Location
from viewtally.streaming.deltas import BatchDeltas

_LOG_SCHEMA = "epoch_day INT, epoch_hour INT, domain STRING, page STRING, views BIGINT"
_KEY = ["epoch_day", "epoch_hour", *PAGE_KEY]
_LOG_WRITE_SETTINGS = {
    # Keeping one writer open per day partition lets a task skip sorting its rows.
    "spark.sql.maxConcurrentOutputFileWriters": 16,
    "spark.sql.parquet.compression.codec": "zstd",
}


class ViewLog:
    """Partial view sums by day and batch. A batch lists, reads and writes only the days it affects."""

    def __init__(self, spark: SparkSession, location: Location):
        self.sums = BatchDeltas(
            spark, location, _LOG_SCHEMA, _sum_hourly_views, ["epoch_day"]
        )

    def add(self, rows: DataFrame, batch_id: int) -> set[int]:
        """Write a batch of rows with ``views`` to the log and return its distinct epoch hours.

        Readers do the final aggregation, so the partial sums are written without a shuffle.
        """
        with_epoch_df = rows.withColumns(
            {"epoch_day": clock.epoch_day(), "epoch_hour": clock.epoch_hour()}
        )
        hours = collect_epoch_hours(with_epoch_df)
        with configured(rows.sparkSession, _LOG_WRITE_SETTINGS):
            self.sums.add(
                preaggregate_views_by(with_epoch_df, *_KEY),
                batch_id,
                _get_day_partitions(hours),
            )
        return hours

    def read_days(self, hours: Collection[int]) -> DataFrame:
        """Read all partial sums in the day partitions that contain the given epoch hours."""
        return self.sums.read(_get_day_partitions(hours))

    def read(self, hours: Collection[int]) -> DataFrame:
        """Read the partial sums for the given epoch hours, skipping files that contain none of them."""
        return self.read_days(hours).filter(col("epoch_hour").isin(*hours))

    def changes(self, hours: Collection[int], batch_id: int) -> DataFrame:
        """Return the latest batch's changes for each page and ``epoch_hour`` it updated.

        ``views`` is the batch's increment, ``hour_views`` is the running total, and ``is_new`` is
        true if the page had no earlier views in that hour. The result is partitioned by page.
        """
        return (
            self.read(hours)
            .repartition(*PAGE_KEY)
            .groupBy(*PAGE_KEY, "epoch_hour")
            .agg(
                sum_views_where(col("batch_id") == batch_id).alias("views"),
                sum_views("hour_views"),
                (F.min("batch_id") == batch_id).alias("is_new"),
            )
            .filter(col("views") > 0)
        )


def collect_epoch_hours(df: DataFrame) -> set[int]:
    """Collect the distinct ``epoch_hour`` values to the driver."""
    return {row.epoch_hour for row in df.select("epoch_hour").distinct().collect()}


def _sum_hourly_views(rows: DataFrame) -> DataFrame:
    return sum_views_by(rows, *_KEY)


def _get_day_partitions(hours: Collection[int]) -> set[tuple[int]]:
    return {(hour // clock.HOURS_PER_DAY,) for hour in hours}
