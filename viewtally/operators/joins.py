"""Join helpers that hold the library's broadcast hints, each with a size bound."""

import math
from collections.abc import Sequence
from functools import cached_property, reduce

from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_or,
    broadcast,
    call_function,
    col,
    concat_ws,
    count,
    explode,
    lit,
    octet_length,
    pmod,
    sequence,
    shiftright,
    spark_partition_id,
    xxhash64,
    zeroifnull,
)

from viewtally.storage.scratch import materialize

BROADCAST_SETTING = "spark.viewtally.lookupBroadcastBytes"
DEFAULT_BROADCAST_BYTES = 64 * 1024 * 1024

_ROW_OVERHEAD_BYTES = 64
_MIN_SALTS = 8
_MAX_FILTER_WORDS = 1 << 22
_KEYS_PER_WORD, _BITS_PER_KEY = 4, 3


def broadcast_calendar_table(df: DataFrame) -> DataFrame:
    """Broadcast a DataFrame that has at most a fixed number of narrow rows per stored hour.

    Its size is bounded by the calendar (8,784 hours a year), regardless of traffic volume.
    """
    return broadcast(df)


def join_lookup(df: DataFrame, lookup: DataFrame, on: list[str], how: str) -> DataFrame:
    """Left or inner join a large DataFrame to a single-use lookup table. See :class:`Lookup`."""
    return Lookup(lookup, on).join(df, how)


class Lookup:
    """A lookup table of unbounded size, for joins to large DataFrames with skewed keys.

    Its size is computed once. If it fits in ``spark.viewtally.lookupBroadcastBytes`` it is broadcast,
    avoiding a shuffle. Otherwise a Bloom filter of its keys, with a bit array of at most 32 MiB, is
    broadcast. Rows that miss the filter cannot match and skip the shuffle. Only the hits are
    shuffled, on a salted key, into an exact join.
    """

    def __init__(self, table: DataFrame, on: Sequence[str]):
        self.table, self.on = table, list(on)

    def is_small(self) -> bool:
        """Return whether the table fits within the broadcast threshold."""
        threshold = self.table.sparkSession.conf.get(
            BROADCAST_SETTING, str(DEFAULT_BROADCAST_BYTES)
        )
        return self._size.bytes <= int(threshold)

    def join(
        self, df: DataFrame, how: str, regroup_by: Sequence[str] = ()
    ) -> DataFrame:
        """Join ``df`` to the table, rebalancing any shuffled rows by ``regroup_by``."""
        if self.is_small():
            return df.join(broadcast(self.table), self.on, how)

        word_index, mask = self._filter_place()
        probed = df.join(broadcast(self._filter), word_index == col("_word"), "left")
        is_hit = col("_bits").bitwiseAND(mask).eqNullSafe(mask)
        joined = self._salted_join(probed.filter(is_hit).select(*df.columns), how)
        joined = joined.hint("rebalance", *regroup_by) if regroup_by else joined
        if how in ("inner", "left_semi"):
            return joined
        misses = probed.filter(~is_hit).select(*df.columns)
        return joined.unionByName(misses, allowMissingColumns=True)

    def _salted_join(self, df: DataFrame, how: str) -> DataFrame:
        """Join on a salted key to spread hot keys, even when their rows are identical.

        The salt is deterministic across task retries. No later step can reuse a salted partitioning,
        so adaptive execution is always free to split the key further. The table is replicated once
        per salt, so the number of salts grows with only the square root of the parallelism.
        """
        num_salts = max(
            _MIN_SALTS, math.isqrt(df.sparkSession.sparkContext.defaultParallelism)
        )
        salt = pmod(F.hash(spark_partition_id(), *df.columns), lit(num_salts))
        replicated = self.table.withColumn(
            "_salt", explode(sequence(lit(0), lit(num_salts - 1)))
        )
        salted = df.withColumn("_salt", salt)
        return salted.join(replicated.hint("merge"), [*self.on, "_salt"], how).drop(
            "_salt"
        )

    @cached_property
    def _size(self) -> Row:
        row_text = concat_ws(
            "", *(col(name).cast("string") for name in self.table.columns)
        )
        size_bytes = zeroifnull(F.sum(octet_length(row_text) + _ROW_OVERHEAD_BYTES))
        return self.table.agg(
            count("*").alias("rows"), size_bytes.alias("bytes")
        ).collect()[0]

    @cached_property
    def _filter(self) -> DataFrame:
        word_index, mask = self._filter_place()
        words = self.table.groupBy(word_index.alias("_word")).agg(
            bit_or(mask).alias("_bits")
        )
        return materialize(words)

    def _filter_place(self) -> tuple[Column, Column]:
        """Return the index of a key's 64-bit Bloom filter word and its bit mask in that word."""
        num_words = min(self._size.rows // _KEYS_PER_WORD + 1, _MAX_FILTER_WORDS)
        # Cast to string so that equal INT and BIGINT keys get the same hash.
        key_hash = xxhash64(*(col(name).cast("string") for name in self.on))
        positions = (
            shiftright(key_hash, 58 - 6 * n).bitwiseAND(63)
            for n in range(_BITS_PER_KEY)
        )
        bits = (
            call_function("shiftleft", lit(1).cast("long"), p.cast("int"))
            for p in positions
        )
        return pmod(key_hash, lit(num_words)), reduce(lambda a, b: a.bitwiseOR(b), bits)
