"""An incremental table of daily page totals that merges each hour exactly once."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import bit_count, bit_or, col, lit, when

from viewtally import schemas
from viewtally.functions.clock import has_hour, hour_bit
from viewtally.operators.hours import select_hours
from viewtally.schemas import HOUR_KEY, PAGE_KEY
from viewtally.storage.location import Location
from viewtally.storage.scratch import materialize
from viewtally.storage.tables import Table

_TOTALS_SCHEMA = (
    "date INT, domain STRING, page STRING, views BIGINT, hour_mask INT, merged_mask INT"
)


class DailyTotals:
    """Views per date, domain and page, partitioned by date, with a tracking table of merged hours.

    Each row also records its aggregated hours in the ``hour_mask`` bitmask. The masks are written
    together with the totals, so merges stay idempotent even if a job stops before updating the
    tracking table. ``merged_mask`` holds the hours added by the date's latest merge.
    """

    def __init__(self, spark: SparkSession, root: Location | str):
        root = Location.resolve(spark, root)
        self.totals = Table(spark, root / "totals", _TOTALS_SCHEMA, ["date"])
        self.hours = Table(spark, root / "hours", schemas.HOURS_SCHEMA)

    def build(self, fact: DataFrame, hours: DataFrame) -> None:
        """Populate a new table from the fact rows for ``hours``."""
        if self.hours.location.exists():
            raise ValueError(
                f"{self.totals.location} is built already; merge into it instead."
            )
        hourly_views = _select_hourly_views(fact, hours).withColumn(
            "merged_mask", lit(0)
        )
        self.totals.replace_partitions(_aggregate_daily_totals(hourly_views))
        self.hours.append(hours.select(*HOUR_KEY).distinct())

    def merge(self, fact: DataFrame, hours: DataFrame) -> None:
        """Merge the fact rows for ``hours`` not yet in the table, rewriting only affected dates."""
        self.totals.recover()
        incoming_hours = hours.select(*HOUR_KEY).distinct()
        untracked_hours = materialize(
            incoming_hours.join(self.hours.read(), HOUR_KEY, "left_anti")
        )
        dates = self.totals.partitions_of(untracked_hours)
        if not dates:
            return
        existing_masks = (
            self.totals.read(dates)
            .groupBy("date")
            .agg(bit_or("hour_mask").alias("held"))
        )
        new_hours = materialize(
            untracked_hours.join(existing_masks, "date", "left").filter(
                col("held").isNull() | ~has_hour("held")
            )
        )
        existing_totals = self.totals.read(self.totals.partitions_of(new_hours))
        new_views = _select_hourly_views(fact, new_hours).withColumn(
            "merged_mask", col("hour_mask")
        )
        self.totals.rewrite(
            _aggregate_daily_totals(
                existing_totals.withColumn("merged_mask", lit(0)).unionByName(new_views)
            )
        )
        self.hours.append(untracked_hours)

    def read(self) -> DataFrame:
        """Return the totals with hour counts and the ``action`` from each date's latest merge."""
        merged_mask = col("merged_mask")
        action = (
            when(merged_mask == 0, "unchanged")
            .when(merged_mask == col("hour_mask"), "inserted")
            .otherwise("updated")
        )
        return self.totals.read().select(
            "date",
            *PAGE_KEY,
            "views",
            bit_count("hour_mask").alias("hours"),
            action.alias("action"),
        )


def _select_hourly_views(fact: DataFrame, hours: DataFrame) -> DataFrame:
    return select_hours(fact, hours).select(
        "date",
        *PAGE_KEY,
        col("page_view_count").alias("views"),
        hour_bit().alias("hour_mask"),
    )


def _aggregate_daily_totals(df: DataFrame) -> DataFrame:
    return df.groupBy("date", *PAGE_KEY).agg(
        F.sum("views").alias("views"),
        bit_or("hour_mask").alias("hour_mask"),
        bit_or("merged_mask").alias("merged_mask"),
    )
