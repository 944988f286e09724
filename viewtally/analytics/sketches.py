"""Sketch- and sample-based analytics for when exact per-page aggregation is too expensive."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    least,
    lit,
    pmod,
    shiftrightunsigned,
    when,
    xxhash64,
)

from viewtally.operators.histograms import with_cumulative_totals
from viewtally.operators.joins import broadcast_calendar_table, join_lookup
from viewtally.operators.views import sum_views, select_valid_views, sum_views_by
from viewtally.schemas import HOUR_KEY, PAGE_KEY
from viewtally.storage.location import Location
from viewtally.storage.scratch import materialize
from viewtally.storage.tables import Table

# 2^14 registers: at most 8 KiB per sketch and a standard error of 0.8%.
_HLL_LG_CONFIG_K = 14
_BUCKETS_PER_HEAVY_HITTER = 32


class DistinctPageSketches:
    """Persisted HyperLogLog sketches of the titles viewed per date and domain.

    Sketches merge losslessly, so distinct counts for any date range or set of domains can be
    estimated without rescanning the fact table.
    """

    def __init__(self, spark: SparkSession, folder: Location | str):
        location = Location.resolve(spark, folder)
        self.table = Table(
            spark, location, "date INT, domain STRING, sketch BINARY", ["date"]
        )

    def update(self, fact: DataFrame) -> None:
        """Rebuild the sketches for the dates in ``fact``, which must contain all their rows."""
        # Hash the title because the sketch ignores empty strings.
        title_hashes = select_valid_views(fact).select(
            "date", "domain", xxhash64("page").alias("title")
        )
        sketch = hll_sketch_agg("title", _HLL_LG_CONFIG_K).alias("sketch")
        self.table.replace_partitions(
            title_hashes.groupBy("date", "domain").agg(sketch)
        )

    def estimates(self, first_date: int = 0, last_date: int = 99991231) -> DataFrame:
        """Return ``approx_pages`` by date and domain; a null key marks a rollup over the range."""
        sketches = self.table.read().filter(col("date").between(first_date, last_date))
        estimate = hll_sketch_estimate(hll_union_agg("sketch")).alias("approx_pages")
        return sketches.cube("date", "domain").agg(estimate)


def approx_view_quantiles(
    fact: DataFrame, percentiles: tuple[int, ...] = (50, 90, 99)
) -> DataFrame:
    """Compute percentiles of hourly page views per domain, by date and overall (null date).

    Uses a histogram of view counts. For small integers this is as compact and as mergeable across
    dates as a quantile sketch, and the result is exact.
    """
    group_cols = ["date", "domain"]
    histogram = (
        sum_views_by(select_valid_views(fact), *HOUR_KEY, *PAGE_KEY)
        .groupBy(*group_cols, "views")
        .count()
        .groupingSets(
            [[*group_cols, "views"], ["domain", "views"]], *group_cols, "views"
        )
        .agg(F.sum("count").alias("ties"))
    )
    size = col("size")
    at_or_below = col("size") - col("above")
    quantiles = (
        F.min(when(100 * at_or_below >= percentile * size, col("views"))).alias(
            f"p{percentile}"
        )
        for percentile in percentiles
    )
    cumulative = with_cumulative_totals(histogram, group_cols)
    return cumulative.groupBy(*group_cols).agg(
        F.max(size).alias("observations"), *quantiles
    )


def approx_heavy_pages(fact: DataFrame, one_in: int = 500) -> DataFrame:
    """Find heavy hitters: titles with at least ``1 / one_in`` of a day's views across all domains.

    The first pass sums views into a fixed number of hash buckets per date. A heavy hitter's bucket
    always meets the threshold, and at most ``one_in`` buckets per date can. The second pass
    aggregates only the titles in those buckets, so none is missed and the totals are exact.
    """
    bucket = pmod(xxhash64("page"), lit(one_in * _BUCKETS_PER_HEAVY_HITTER))
    bucketed_views = select_valid_views(fact).withColumn("bucket", bucket)
    is_heavy = col("views") * one_in >= col("day_views")
    heavy_buckets = (
        sum_views_by(bucketed_views, "date", "bucket")
        .withColumn("day_views", F.sum("views").over(Window.partitionBy("date")))
        .filter(is_heavy)
        .drop("views")
    )
    candidates = join_lookup(
        bucketed_views, materialize(heavy_buckets), ["date", "bucket"], "inner"
    )
    return (
        sum_views_by(candidates, "date", "page", "day_views")
        .filter(is_heavy)
        .select("date", "page", col("views").alias("approx_views"), "day_views")
    )


def sample_pages_by_views(
    fact: DataFrame, pages_per_day: int = 1000, seed: int = 0
) -> DataFrame:
    """Draw a view-weighted Poisson sample of up to about ``pages_per_day`` pages for each date.

    The sum of ``weighted_views`` is an unbiased estimator of total views. Sampling uses a hash of
    the page, so it is deterministic regardless of row order, partitioning or task retries.
    """
    valid_views = select_valid_views(fact)
    daily_totals = valid_views.groupBy("date").agg(sum_views("day_views"))
    views = col("views")
    probability = col("probability")
    uniform_draw = shiftrightunsigned(
        xxhash64(lit(seed), "date", *PAGE_KEY), 11
    ) / float(2**53)
    return (
        sum_views_by(valid_views, "date", *PAGE_KEY)
        .join(broadcast_calendar_table(daily_totals), "date")
        .withColumn(
            "probability", least(lit(1.0), pages_per_day * views / col("day_views"))
        )
        .filter(uniform_draw < probability)
        .select("date", *PAGE_KEY, views, probability)
        .withColumn("weighted_views", views / probability)
    )
