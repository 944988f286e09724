"""Select and aggregate the valid fact rows that every analysis and model is built on."""

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    collect_list,
    explode,
    expr,
    map_from_arrays,
    struct,
    try_element_at,
    when,
    zeroifnull,
)

from viewtally.functions import ColumnOrName, clock
from viewtally.operators.hours import select_hours
from viewtally.operators.joins import broadcast_calendar_table
from viewtally.schemas import HOUR_KEY, PAGE_KEY


def select_valid_views(fact: DataFrame, ledger: DataFrame | None = None) -> DataFrame:
    """Return rows with a non-null domain and page and a positive count, renamed to ``views``.

    Duplicates are kept. If ``ledger`` is given, only its hours are included.
    """
    count = col("page_view_count")
    valid_views = fact.filter(
        col("domain").isNotNull() & col("page").isNotNull() & (count > 0)
    )
    valid_views = valid_views.select(
        *HOUR_KEY, *PAGE_KEY, count.cast("bigint").alias("views")
    )
    return valid_views if ledger is None else select_hours(valid_views, ledger)


def sum_views(alias: str = "views") -> Column:
    """Return an aggregate expression that sums ``views``."""
    return F.sum("views").alias(alias)


def sum_views_where(condition: Column) -> Column:
    """Return an aggregate that sums ``views`` where ``condition`` holds; 0 if no row matches."""
    return F.sum(when(condition, col("views")).otherwise(0))


def sum_views_by(df: DataFrame, *keys: ColumnOrName) -> DataFrame:
    """Sum ``views`` per key. Map-side aggregation keeps the shuffle small for hot keys."""
    return df.groupBy(*keys).agg(sum_views())


def preaggregate_views_by(df: DataFrame, *keys: ColumnOrName) -> DataFrame:
    """Sum ``views`` per key within each Arrow batch, without a shuffle, so keys may repeat.

    This reduces skew before rows are written, or shuffled by a subset of their key columns.
    """
    projected = df.select(*keys, col("views").cast("bigint"))
    key_cols = projected.columns[:-1]

    def aggregate_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sums = (
                pa.table(batch)
                .group_by(key_cols, use_threads=False)
                .aggregate([("views", "sum")])
            )
            yield from sums.select(key_cols).append_column(
                "views", sums["views_sum"]
            ).to_batches()

    return projected.mapInArrow(aggregate_batches, projected.schema)


def sum_views_by_hour_of_day() -> Column:
    """Return an aggregate that sums ``views`` into a 24-element array indexed by hour of day."""
    sums = (f"sum(if(hour = {hour}, views, 0))" for hour in range(clock.HOURS_PER_DAY))
    return expr(f"array({', '.join(sums)})")


def active_hours(df: DataFrame) -> DataFrame:
    """Return each distinct ``epoch_hour`` that has rows."""
    return (
        df.select(*HOUR_KEY).distinct().select(clock.epoch_hour().alias("epoch_hour"))
    )


def filter_with_predecessor(df: DataFrame) -> DataFrame:
    """Keep each ``n`` for which ``n - 1`` is also present. Expects one column of distinct numbers."""
    (col_name,) = df.columns
    exploded = df.select(explode(array(col_name, col(col_name) + 1)).alias(col_name))
    return exploded.groupBy(col_name).count().filter(col("count") == 2).select(col_name)


def get_latest_epoch_day(df: DataFrame) -> int:
    """Return the epoch day of the latest date in ``df``, or 0 if it is empty."""
    return df.agg(zeroifnull(clock.epoch_day(F.max("date")))).first()[0]


def get_hourly_domain_views(fact: DataFrame, ledger: DataFrame) -> DataFrame:
    """Return ``views`` per domain and ledger hour, with 0 for hours without traffic."""
    totals = sum_views_by(select_valid_views(fact, ledger), "domain", *HOUR_KEY)
    entries = collect_list(struct("date", "hour", "views"))
    # A domain has at most one entry per ledger hour. Split its entries by hour of day, then join
    # each of the 24 hours only to the dates on which that hour was loaded.
    by_domain = totals.groupBy("domain").agg(entries.alias("entries"))
    hour_entries = F.filter("entries", lambda entry: entry["hour"] == col("hour"))
    by_hour = by_domain.withColumn("hour", clock.explode_hours_of_day()).select(
        "domain",
        "hour",
        map_from_arrays(hour_entries["date"], hour_entries["views"]).alias("by_date"),
    )
    return by_hour.join(
        broadcast_calendar_table(ledger.select(*HOUR_KEY)), "hour"
    ).select(
        "domain",
        *HOUR_KEY,
        zeroifnull(try_element_at("by_date", "date")).alias("views"),
    )
