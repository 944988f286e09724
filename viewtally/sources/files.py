"""Helpers for listing, reading and writing files by name."""

import gzip
from collections.abc import Iterator, Sequence
from contextlib import nullcontext
from itertools import groupby
from operator import itemgetter

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, concat, lit

from viewtally import schemas
from viewtally.functions import ColumnOrName
from viewtally.storage.location import Location
from viewtally.storage.scratch import materialize
from viewtally.storage.tables import create_empty_df


def list_files(spark: SparkSession, folder: Location | str) -> DataFrame:
    """List ``file_name`` and ``size_bytes`` for a folder non-recursively, including empty files."""
    files = [
        entry for entry in Location.resolve(spark, folder).entries() if entry.is_file
    ]
    listing = pa.table(
        {
            "file_name": pa.array([entry.base_name for entry in files], pa.string()),
            "size_bytes": pa.array([entry.size for entry in files], pa.int64()),
        }
    )
    return spark.createDataFrame(listing, schemas.FILE_LISTING_SCHEMA)


def collect_file_names(files: DataFrame) -> list[str]:
    """Collect dump or report file names to the driver. There is at most one per hour."""
    return [row.file_name for row in files.select("file_name").collect()]


def read_named_files(
    spark: SparkSession, folder: Location, names: Sequence[str]
) -> DataFrame:
    """Read the named files into ``file_name`` and ``line`` rows, without opening other files."""
    if not names:
        return create_empty_df(spark, "file_name STRING, line STRING")
    lines = spark.read.text([(folder / name).pattern for name in names])
    return lines.select(col("_metadata.file_name"), col("value").alias("line"))


def write_named_files(
    lines: DataFrame,
    folder: Location | str,
    order_by: Sequence[ColumnOrName],
    compress: bool = False,
) -> DataFrame:
    """Write each ``line`` to ``file_name`` as UTF-8, sorted by ``order_by``, and list the files.

    Spark's writers generate their own file names, so tasks write these files directly in batches.
    Each file is written atomically. A null line creates its file without adding content.
    """
    folder = Location.resolve(lines.sparkSession, folder).make_folder()

    def write_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for file_name, chunks in groupby(
            _iter_text_by_file(batches), key=itemgetter(0)
        ):
            with (folder / file_name).create() as raw:
                encoder = (
                    gzip.GzipFile("", "wb", 1, raw, mtime=0)
                    if compress
                    else nullcontext(raw)
                )
                with encoder as stream:
                    for _, text in chunks:
                        stream.write(text)
            yield pa.record_batch({"file_name": [file_name]})

    sorted_lines = lines.repartition("file_name").sortWithinPartitions(
        "file_name", *order_by
    )
    line_bytes = coalesce(concat("line", lit("\n")), lit("")).cast("binary")
    encoded_lines = sorted_lines.select("file_name", line_bytes.alias("text"))
    return materialize(encoded_lines.mapInArrow(write_partition, "file_name STRING"))


def _iter_text_by_file(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[tuple[str, bytes]]:
    for batch in batches:
        runs = pc.run_end_encode(batch["file_name"])
        ends = runs.run_ends.to_pylist()
        for file_name, start, end in zip(runs.values.to_pylist(), [0, *ends], ends):
            yield file_name, b"".join(
                batch["text"][start:end].to_numpy(zero_copy_only=False)
            )
