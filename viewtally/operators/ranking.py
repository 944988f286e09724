"""Select the top k rows per group."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc, lit, pmod, row_number

from viewtally.functions import ColumnOrName

REPORT_SIZE = 25

_GROUP_LIMIT_SETTING = "spark.sql.optimizer.windowGroupLimitThreshold"
_NUM_SALTS = 256


def top_k(
    df: DataFrame,
    group_cols: Sequence[str],
    order_by: Sequence[ColumnOrName],
    k: int = REPORT_SIZE,
) -> DataFrame:
    """Keep each group's first ``k`` rows by ``order_by`` and number them from 1 as ``rank``.

    Avoids shuffling a whole group to one task. For ``k`` up to the window group limit threshold,
    Spark applies the limit in each task before the shuffle. Above it, a salted pass runs first.
    """

    def rank_and_limit(
        candidates: DataFrame, keys: Sequence[ColumnOrName]
    ) -> DataFrame:
        rank = row_number().over(Window.partitionBy(*keys).orderBy(*order_by))
        return candidates.withColumn("rank", rank).filter(col("rank") <= k)

    if k > int(df.sparkSession.conf.get(_GROUP_LIMIT_SETTING)):
        df = rank_and_limit(
            df, [*group_cols, pmod(F.hash(*df.columns), lit(_NUM_SALTS))]
        )
    return rank_and_limit(df, group_cols)


def top_k_by_views(
    df: DataFrame, group_cols: Sequence[str], k: int = REPORT_SIZE
) -> DataFrame:
    """Return each group's top ``k`` pages by ``views``, breaking ties by ascending title."""
    return top_k(df, group_cols, [desc("views"), "page"], k)
