"""Detect page view surges in a stream of fact rows."""

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql.functions import col, lag, when

from viewtally.functions import clock
from viewtally.operators.sizing import size_tasks_for
from viewtally.operators.views import select_valid_views, sum_views_by
from viewtally.schemas import HOUR_KEY, PAGE_KEY
from viewtally.storage.location import Location
from viewtally.streaming.job import StreamJob
from viewtally.streaming.view_log import ViewLog, collect_epoch_hours

_ALERTS_SCHEMA = "date INT, hour INT, domain STRING, page STRING, views BIGINT, previous_views BIGINT"


class SurgeAlerts(StreamJob):
    """Maintains one alert per page and hour in which views surge.

    A surge needs at least ``min_views`` views and at least ``factor`` times the previous hour's.
    An hour is evaluated only if the previous hour has traffic in some domain. Each batch
    re-evaluates its own hours and the hour after each, so late data can create, update or delete
    alerts.
    """

    def __init__(
        self,
        spark: SparkSession,
        root: Location | str,
        min_views: int = 100,
        factor: int = 10,
    ):
        super().__init__(spark, root)
        self.min_views, self.factor = min_views, factor
        self.log = ViewLog(spark, self.root / "log")
        self.alerts = self.table("alerts", _ALERTS_SCHEMA, ["date"])

    def transform(self, stream_df: DataFrame) -> DataFrame:
        return select_valid_views(stream_df)

    def apply(self, batch_df: DataFrame, batch_id: int) -> None:
        batch_hours = self.log.add(batch_df, batch_id)
        affected_hours = batch_hours | {hour + 1 for hour in batch_hours}
        partial_sums_df = self.log.read(
            affected_hours | {hour - 1 for hour in batch_hours}
        )
        hours_with_traffic = collect_epoch_hours(partial_sums_df)
        hours_to_evaluate = [
            hour for hour in affected_hours if hour - 1 in hours_with_traffic
        ]
        alerts_df = self._surges(partial_sums_df, hours_to_evaluate)

        hours_df = self.spark.createDataFrame(
            pa.table({"at": pa.array(affected_hours, pa.int32())})
        )
        with size_tasks_for(partial_sums_df):
            self.alerts.upsert(
                alerts_df,
                HOUR_KEY,
                hours_df.select(*clock.epoch_hour_to_date_and_hour("at")),
            )

    def read(self) -> DataFrame:
        return self.alerts.read()

    def _surges(
        self, partial_sums_df: DataFrame, hours_to_evaluate: list[int]
    ) -> DataFrame:
        hour = col("epoch_hour")
        views = col("views")
        previous_views = col("previous_views")
        window_spec = Window.partitionBy(*PAGE_KEY).orderBy(hour)
        lagged_views = when(
            lag(hour).over(window_spec) == hour - 1, lag(views).over(window_spec)
        )
        return (
            sum_views_by(partial_sums_df.repartition(*PAGE_KEY), *PAGE_KEY, hour)
            .withColumn("previous_views", lagged_views.otherwise(0))
            .filter(hour.isin(hours_to_evaluate) & (views >= self.min_views))
            .filter(views >= self.factor * previous_views)
            .select(
                *clock.epoch_hour_to_date_and_hour(hour),
                *PAGE_KEY,
                views,
                previous_views
            )
        )
