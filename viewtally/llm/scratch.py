"""Materialize intermediate tables in the shared checkpoint folder so they survive executor loss."""

from collections.abc import Callable, Iterator
from contextlib import contextmanager
from functools import partial
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession

from viewtally.storage.location import Location
from viewtally.storage.scratch import get_checkpoint_folder

_WRITE_CONF = {
    # Shuffle files are no longer needed once the table is written.
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true",
    # Keep batches small: rows are whole texts or blocks, and each batch is held off-heap and in Python.
    "spark.sql.execution.arrow.maxBytesPerBatch": "8m",
}

MaterializeFn = Callable[[DataFrame], DataFrame]


def saved(rows: DataFrame, folder: Location | None = None) -> DataFrame:
    """Write a DataFrame to Parquet and read it back to truncate its lineage.

    Without a ``folder``, the table is kept in the checkpoint folder so it can back a result.
    """
    spark = rows.sparkSession
    location = (folder or get_checkpoint_folder(spark)) / f"table-{uuid4().hex}"
    write_table(rows, location)
    return spark.read.schema(rows.schema).parquet(location.pattern)


def write_table(rows: DataFrame, location: Location) -> None:
    """Write a DataFrame as a new Parquet table, using settings tuned for large rows."""
    spark = rows.sparkSession
    original_conf = {key: spark.conf.get(key) for key in _WRITE_CONF}
    try:
        for key, value in _WRITE_CONF.items():
            spark.conf.set(key, value)
        rows.write.parquet(location.uri)
    finally:
        for key, value in original_conf.items():
            spark.conf.set(key, value)


@contextmanager
def working_tables(spark: SparkSession, purpose: str) -> Iterator[MaterializeFn]:
    """Yield a variant of ``saved`` whose tables are deleted when the context exits."""
    with get_checkpoint_folder(spark).temporary_folder(purpose) as folder:
        yield partial(saved, folder=folder)
