"""Read text files on the executors, preserving their exact bytes.

Spark's text reader strips a leading byte order mark (U+FEFF), and its gzip codec fails the whole
job on some archives and silently truncates others. All dumps therefore use this module's decoder.
"""

import gzip
import zlib
from collections.abc import Callable, Iterable, Iterator, Sequence

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from viewtally.storage.location import Location

CORRUPT_FILE_ERRORS = (EOFError, gzip.BadGzipFile, zlib.error)
"""Exceptions raised by :func:`iter_decompressed_chunks` for a truncated or corrupt archive."""

_CHUNK_BYTES = 1 << 20


def iter_decompressed_chunks(
    file: Location, chunk_size: int = _CHUNK_BYTES
) -> Iterator[bytes]:
    """Yield a file's bytes in chunks, decompressing ``.gz`` files. Archives may be zero-padded."""
    with file.open() as raw:
        stream = (
            gzip.GzipFile(fileobj=raw, mode="rb") if file.name.endswith(".gz") else raw
        )
        while chunk := stream.read(chunk_size):
            yield chunk
        # An empty file reads without error, but mtime stays None because no gzip header was read.
        if stream is not raw and stream.mtime is None:
            raise EOFError(f"{file} has no gzip header.")


def read_raw_lines(spark: SparkSession, files: Sequence[Location]) -> DataFrame:
    """Read files into ``file_name`` and ``line`` rows. Each file is streamed by a single task."""

    def read_lines(file: Location) -> Iterator[dict]:
        for lines in _split_lines(iter_decompressed_chunks(file)):
            text = pa.array(lines, pa.binary()).view(pa.string())
            yield {"file_name": pa.repeat(file.name, len(lines)), "line": text}

    return map_files(spark, files, read_lines, "file_name STRING, line STRING")


def map_files(
    spark: SparkSession,
    files: Sequence[Location],
    func: Callable[[Location], Iterable[dict]],
    schema: str,
) -> DataFrame:
    """Apply ``func`` to each file on the executors and return its column batches as a DataFrame."""

    def process_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for index in batch["id"].to_pylist():
                yield from map(pa.record_batch, func(files[index]))

    num_partitions = max(min(len(files), spark.sparkContext.defaultParallelism), 1)
    return spark.range(len(files), numPartitions=num_partitions).mapInArrow(
        process_partition, schema
    )


def _split_lines(chunks: Iterable[bytes]) -> Iterator[list[bytes]]:
    """Lines end as in Spark's reader: at a line feed, a carriage return, or both together."""
    remainder = b""
    for chunk in chunks:
        buffer = remainder + chunk
        end = max(buffer.rfind(b"\n"), buffer.rfind(b"\r", 0, -1)) + 1
        yield buffer[:end].splitlines()
        remainder = buffer[end:]
    yield remainder.splitlines()
