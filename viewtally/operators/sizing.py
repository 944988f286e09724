"""Scale partition counts so that the rows per task stay constant as a table grows."""

import math
from collections.abc import Iterator, Mapping
from contextlib import AbstractContextManager, contextmanager, nullcontext

from pyspark.sql import DataFrame, SparkSession

ROWS_PER_TASK = 500_000

_SHUFFLE_PARTITIONS = "spark.sql.shuffle.partitions"


@contextmanager
def configured(
    spark: SparkSession, settings: Mapping[str, str | int]
) -> Iterator[None]:
    """Temporarily override session settings, restoring them on exit."""
    previous_settings = {key: spark.conf.get(key, None) for key in settings}
    try:
        for key, value in settings.items():
            spark.conf.set(key, value)
        yield
    finally:
        for key, value in previous_settings.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)


def size_tasks_for(df: DataFrame) -> AbstractContextManager[None]:
    """Return a context in which scans and shuffles use one task per ``ROWS_PER_TASK`` rows.

    Spark sizes tasks by compressed bytes, cores and a fixed number of partitions. A page's row
    takes ten times its stored size in a hash table or a sort, so such tasks spill to disk.
    ``df`` is counted once, and should be a plain scan.
    """
    spark = df.sparkSession
    num_tasks = math.ceil(df.count() / ROWS_PER_TASK)
    num_cores = spark.sparkContext.defaultParallelism
    if num_tasks <= min(num_cores, int(spark.conf.get(_SHUFFLE_PARTITIONS))):
        return nullcontext()
    settings = {
        "spark.sql.files.minPartitionNum": max(num_tasks, num_cores),
        _SHUFFLE_PARTITIONS: max(num_tasks, num_cores),
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
    }
    return configured(spark, settings)
