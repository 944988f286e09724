"""Merge-on-read tables in which each batch writes only its changes."""

from collections.abc import Callable, Collection, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from viewtally.storage.location import Location
from viewtally.storage.tables import Partition, Table

SLOTS = 32
_COMPACTED_ID = -1


class BatchDeltas:
    """Partial results per ``batch_id`` for readers to merge, optionally partitioned (e.g. by day).

    Each partition has a fixed-size ring buffer of slots. A batch writes to its own slot, so a
    replay overwrites only its own output. If the slot still holds an earlier batch, all earlier
    batches in that partition are compacted first. This bounds the number of folders per partition.
    """

    def __init__(
        self,
        spark: SparkSession,
        location: Location,
        ddl: str,
        merge_fn: Callable[[DataFrame], DataFrame],
        partition_by: Sequence[str] = (),
    ):
        table_ddl = f"{ddl}, batch_id BIGINT, slot INT"
        self._fold = merge_fn
        self.table = Table(
            spark, location, table_ddl, [*partition_by, "slot"], rebalance=False
        )

    def add(
        self, df: DataFrame, batch_id: int, partitions: Collection[Partition] = ((),)
    ) -> None:
        """Write a batch whose rows all belong to ``partitions``, without listing any others."""
        table, slot = self.table, batch_id % SLOTS
        is_earlier = col("batch_id") < batch_id
        table.recover()
        collisions_df = table.read(
            [(*partition, slot) for partition in partitions]
        ).filter(is_earlier)
        if to_compact := [
            partition[:-1] for partition in table.partitions_of(collisions_df)
        ]:
            earlier_df = table.read(to_compact).filter(is_earlier)
            compacted_cols = {"batch_id": lit(batch_id - 1), "slot": lit(_COMPACTED_ID)}
            table.rewrite(
                self._fold(earlier_df).withColumns(compacted_cols),
                table.partitions_of(earlier_df),
            )
        batch_cols = {"batch_id": lit(batch_id), "slot": lit(slot)}
        table.replace_partitions(df.withColumns(batch_cols))

    def read(self, partitions: Collection[Partition] | None = None) -> DataFrame:
        """Read the partial results for the given partitions, or for all partitions by default."""
        return self.table.read(partitions).drop("slot")
