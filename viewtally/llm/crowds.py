"""Split skewed groups into partitions small enough for a single task."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import ceil, explode, expr, pmod, xxhash64

from viewtally.llm.scratch import MaterializeFn
from viewtally.operators.joins import Lookup


class Parts:
    """Splits each group into ``ceil(sum(weight) / target_weight)`` partitions.

    Joining rows to their group's size would shuffle the whole group into one task, and Spark would
    reuse that partitioning downstream. Instead, only groups that need multiple partitions are
    looked up, using a broadcast join if there are few and a salted join otherwise. Downstream steps
    should join and group on ``key``.
    """

    def __init__(
        self,
        df: DataFrame,
        group_col: str,
        partition_col: str,
        weight: Column,
        target_weight: int,
        save: MaterializeFn,
    ):
        partition_counts = df.groupBy(group_col).agg(
            ceil(F.sum(weight) / target_weight).alias("parts")
        )
        self._crowds = Lookup(save(partition_counts.filter("parts > 1")), [group_col])
        self._part = partition_col
        self.key = [group_col, partition_col]

    def dealt(self, df: DataFrame, id_col: str) -> DataFrame:
        """Assign each row to a partition of its group by hashing the unique column ``id_col``."""
        return self._numbered(df, pmod(xxhash64(id_col), "parts"))

    def copied(self, df: DataFrame) -> DataFrame:
        """Replicate each row to every partition of its group."""
        return self._numbered(df, explode(expr("sequence(0L, parts - 1)")))

    def _numbered(self, df: DataFrame, partition_id: Column) -> DataFrame:
        with_counts = self._crowds.join(df, "left").fillna(1, "parts")
        return with_counts.withColumn(self._part, partition_id).drop("parts")
