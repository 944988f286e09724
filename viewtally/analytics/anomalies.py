"""Detect traffic anomalies: spikes, drops and pages with no daily seasonality."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_max,
    array_min,
    col,
    explode,
    lit,
    median,
    sequence,
    try_divide,
    zeroifnull,
    zip_with,
)

from viewtally.functions import clock
from viewtally.operators.joins import broadcast_calendar_table, join_lookup
from viewtally.operators.views import (
    get_hourly_domain_views,
    sum_views,
    select_valid_views,
    sum_views_by,
    sum_views_by_hour_of_day,
)
from viewtally.schemas import HOUR_KEY, PAGE_KEY
from viewtally.storage.scratch import materialize


def page_view_spikes(
    fact: DataFrame,
    ledger: DataFrame,
    min_views: int = 50,
    factor: int = 5,
    lookback_hours: int = 24,
    min_loaded_hours: int = 12,
) -> DataFrame:
    """Return the hours in which a page's views reached ``factor`` times its ``baseline``.

    The baseline is the page's mean views per loaded hour over the preceding ``lookback_hours``.
    Hours with fewer than ``min_loaded_hours`` loaded in that window are skipped.
    """
    following_hours = sequence(
        clock.epoch_hour() + 1, clock.epoch_hour() + lookback_hours
    )
    eligible_hours_df = (
        ledger.select(explode(following_hours).alias("epoch_hour"))
        .groupBy("epoch_hour")
        .agg(F.count("*").alias("loaded"))
        .filter(col("loaded") >= min_loaded_hours)
    )
    lookback_window = (
        Window.partitionBy(*PAGE_KEY)
        .orderBy("epoch_hour")
        .rangeBetween(-lookback_hours, -1)
    )
    views = col("views")
    lookback_views = col("earlier")
    loaded_hours = col("loaded")
    # Prefilter on daily totals: an hour can only reach min_views if its day does. Most pages never do.
    valid_df = select_valid_views(fact, ledger)
    candidates_df = (
        sum_views_by(valid_df, "date", *PAGE_KEY)
        .filter(views >= min_views)
        .select(*PAGE_KEY)
        .distinct()
    )
    return (
        sum_views_by(
            join_lookup(valid_df, materialize(candidates_df), PAGE_KEY, "left_semi"),
            *HOUR_KEY,
            *PAGE_KEY
        )
        .withColumn("epoch_hour", clock.epoch_hour())
        .withColumn("earlier", zeroifnull(F.sum(views).over(lookback_window)))
        .join(broadcast_calendar_table(eligible_hours_df), "epoch_hour")
        .filter(
            (views >= min_views) & (views * loaded_hours >= factor * lookback_views)
        )
        .select(
            *HOUR_KEY,
            *PAGE_KEY,
            views,
            (lookback_views / loaded_hours).alias("baseline")
        )
    )


def domain_traffic_drops(
    fact: DataFrame,
    ledger: DataFrame,
    min_median_views: int = 100,
    fraction: float = 0.25,
) -> DataFrame:
    """Return loaded hours where a domain's views fell below ``fraction`` of its hour-of-day median.

    A domain with no traffic has no rows, so those hours are zero-filled to detect the drop.
    """
    median_views = col("usual_views")
    return (
        get_hourly_domain_views(fact, ledger)
        .withColumn(
            "usual_views", median("views").over(Window.partitionBy("domain", "hour"))
        )
        .filter(
            (median_views >= min_median_views)
            & (col("views") < fraction * median_views)
        )
        .select(*HOUR_KEY, "domain", "views", median_views)
    )


def flat_traffic_suspects(
    fact: DataFrame, ledger: DataFrame, min_views: int = 500, max_ratio: float = 2
) -> DataFrame:
    """Return high-traffic pages whose max/min ratio of hour-of-day means is at most ``max_ratio``."""
    loads_by_hour = dict(ledger.groupBy("hour").count().collect())
    load_counts = lit(
        [loads_by_hour.get(hour, 0) for hour in range(clock.HOURS_PER_DAY)]
    )
    # An hour of day that was never loaded has a null mean, which array_min and array_max ignore.
    hourly_means = zip_with(
        "hours", load_counts, lambda views, count: try_divide(views, count)
    )
    return (
        select_valid_views(fact, ledger)
        .groupBy(*PAGE_KEY)
        .agg(sum_views(), sum_views_by_hour_of_day().alias("hours"))
        .filter(col("views") >= min_views)
        .withColumns(
            {"low_mean": array_min(hourly_means), "high_mean": array_max(hourly_means)}
        )
        .filter(col("high_mean") <= max_ratio * col("low_mean"))
        .drop("hours")
    )
