"""Cluster pages by hour-of-day traffic profile."""

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, bit_count, bit_or, col, expr, lit, transform

from viewtally.functions import clock
from viewtally.operators.views import (
    sum_views,
    select_valid_views,
    sum_views_by_hour_of_day,
)
from viewtally.schemas import PAGE_KEY
from viewtally.storage.scratch import materialize


def cluster_page_rhythms(
    fact: DataFrame, num_clusters: int = 8, min_hours: int = 100
) -> DataFrame:
    """Run k-means on the ``profile`` of each page with views in at least ``min_hours`` hours.

    A profile is the share of the page's views in each hour of the day, so clusters separate time
    zones and work, leisure and bot traffic patterns regardless of traffic volume.
    """
    views_by_hour = array(
        *(expr(f"sum(by_hour[{hour}])") for hour in range(clock.HOURS_PER_DAY))
    )
    profile = transform("by_hour", lambda views: views / col("views"))
    pages = materialize(
        select_valid_views(fact)
        .groupBy("date", *PAGE_KEY)
        .agg(
            sum_views(),
            sum_views_by_hour_of_day().alias("by_hour"),
            bit_count(bit_or(clock.hour_bit())).alias("hours"),
        )
        .groupBy(*PAGE_KEY)
        .agg(sum_views(), views_by_hour.alias("by_hour"), F.sum("hours").alias("hours"))
        .filter(col("hours") >= min_hours)
        .select(*PAGE_KEY, "views", profile.alias("profile"))
    )
    if pages.isEmpty():
        return pages.withColumn("cluster", lit(0))
    features_df = pages.withColumn("features", array_to_vector("profile"))
    model = KMeans(
        k=num_clusters, seed=0, maxIter=40, tol=3e-4, predictionCol="cluster"
    ).fit(features_df)
    return model.transform(features_df).drop("features")
