"""Power-law fit of page views against page rank for each domain."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    col,
    count,
    exp,
    explode,
    least,
    lit,
    log,
    regr_intercept,
    regr_r2,
    regr_slope,
    sequence,
)

from viewtally.operators.histograms import build_view_histogram
from viewtally.operators.views import select_valid_views, sum_views_by
from viewtally.schemas import PAGE_KEY

_RANKS_PER_ROW = 4096


def fit_popularity_law(fact: DataFrame, min_pages: int = 10) -> DataFrame:
    """Fit ``ln(views) = ln(top_views) - exponent * ln(rank)`` by least squares for each domain.

    To avoid sorting a domain's pages, the rank range for each view count is derived from a
    histogram. The ranges are then split into chunks and repartitioned across the cluster.
    """
    histogram = build_view_histogram(
        sum_views_by(select_valid_views(fact), *PAGE_KEY), ["domain"]
    )
    first_rank = col("above") + 1
    last_rank = col("above") + col("ties")
    chunk_end = least(col("piece") + _RANKS_PER_ROW - 1, last_rank)
    x, y = log("rank"), log("views")
    return (
        histogram.filter((col("size") >= min_pages) & (col("ties") < col("size")))
        .withColumn(
            "piece", explode(sequence(first_rank, last_rank, lit(_RANKS_PER_ROW)))
        )
        .repartition(
            fact.sparkSession.sparkContext.defaultParallelism, "domain", "piece"
        )
        .withColumn("rank", explode(sequence("piece", chunk_end)))
        .groupBy("domain")
        .agg(
            count("*").alias("pages"),
            (-regr_slope(y, x)).alias("exponent"),
            exp(regr_intercept(y, x)).alias("top_views"),
            regr_r2(y, x).alias("r_squared"),
        )
    )
