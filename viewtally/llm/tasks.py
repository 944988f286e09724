"""Helpers for running NumPy code in Spark tasks on size-bounded Arrow batches."""

from collections.abc import Callable, Iterable, Iterator, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast, cloudpickle
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from viewtally.llm.arrays import chunks

SLICE_BYTES = 1 << 20
_ROW_BYTES = 256


def slice_batches(
    batches: Iterable[pa.RecordBatch], by: str, target_bytes: int = SLICE_BYTES
) -> Iterator[pa.RecordBatch]:
    """Slice batches on row boundaries so column ``by`` holds about ``target_bytes`` per slice."""
    for batch in batches:
        sizes = pc.binary_length(batch[by]).fill_null(0).to_numpy().astype(np.int64)
        for row_slice in chunks(sizes + _ROW_BYTES, target_bytes):
            yield batch[row_slice]


def map_batches(
    df: DataFrame,
    func: Callable[[Iterator[pa.RecordBatch]], Iterable[Sequence]],
    ddl: str,
) -> DataFrame:
    """Apply ``func`` to each partition's batches. It must yield columns in ``ddl`` order."""
    return _map_in_arrow(df, func, StructType.fromDDL(ddl))


def add_computed_columns(
    df: DataFrame,
    compute: Callable[[pa.RecordBatch], Sequence],
    ddl: str,
    keep_cols: Sequence[str],
    by: str = "text",
) -> DataFrame:
    """Select ``keep_cols`` and append the columns that ``compute`` returns for each batch slice.

    A computed column replaces an input column of the same name.
    """
    computed_schema = StructType.fromDDL(ddl)
    passthrough_cols = [
        name for name in keep_cols if name.lower() not in computed_schema.names
    ]

    def process_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[list]:
        for batch in slice_batches(batches, by):
            yield [*(batch[name] for name in passthrough_cols), *compute(batch)]

    return _map_in_arrow(
        df,
        process_partition,
        StructType([*(df.schema[name] for name in passthrough_cols), *computed_schema]),
    )


def broadcast_model(spark: SparkSession, model: object) -> Broadcast:
    """Broadcast a fixed-size object, such as a vocabulary, once to each Python worker."""
    return spark.sparkContext.broadcast(_PortablePickle(cloudpickle.dumps(model)))


class _PortablePickle:
    """Unpickles to the wrapped object, even on workers without this package installed."""

    def __init__(self, payload: bytes):
        self.payload = payload

    def __reduce__(self) -> tuple:
        return cloudpickle.loads, (self.payload,)


def _map_in_arrow(df: DataFrame, func: Callable, schema: StructType) -> DataFrame:
    use_large_types = (
        df.sparkSession.conf.get("spark.sql.execution.arrow.useLargeVarTypes") == "true"
    )
    arrow_schema = to_arrow_schema(schema, prefers_large_types=use_large_types)

    def process_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for columns in func(batches):
            yield pa.record_batch(list(columns), schema=arrow_schema)
        # Python workers are reused, so release memory they would otherwise hold while idle.
        pa.default_memory_pool().release_unused()

    return df.mapInArrow(process_partition, schema)
