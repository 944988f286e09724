"""Order statistics of view counts without sorting the rows."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, desc, zeroifnull


def build_view_histogram(df: DataFrame, group_cols: Sequence[str]) -> DataFrame:
    """Build one bin per group and ``views`` value, then apply :func:`with_cumulative_totals`."""
    return with_cumulative_totals(
        df.groupBy(*group_cols, "views").agg(count("*").alias("ties")), group_cols
    )


def with_cumulative_totals(
    histogram: DataFrame, group_cols: Sequence[str]
) -> DataFrame:
    """Add cumulative and group totals to each bin of ``ties`` rows with equal ``views``.

    Adds the number of rows with more views (``above``), their views (``views_above``), and the
    group's ``size`` and ``total``. Fewer than ``sqrt(2 * total)`` distinct positive integers can sum
    to ``total``, so even a domain with a trillion views has under 1.5 million bins.
    """
    group_window = Window.partitionBy(*group_cols)
    preceding_window = group_window.orderBy(desc("views")).rowsBetween(
        Window.unboundedPreceding, -1
    )
    row_count = F.sum("ties")
    view_sum = F.sum(col("ties") * col("views"))
    return histogram.withColumns(
        {
            "above": zeroifnull(row_count.over(preceding_window)),
            "views_above": zeroifnull(view_sum.over(preceding_window)),
            "size": row_count.over(group_window),
            "total": view_sum.over(group_window),
        }
    )
