"""List, validate and read the gzip dumps in a folder.

Gzip is not splittable, so each dump is decompressed by one task and dumps are read in parallel.
"""

from codecs import BOM_UTF8
from collections.abc import Iterator, Sequence
from contextlib import contextmanager
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, substring_index

from viewtally.operators.pageviews import (
    count_lines,
    filter_dump_files,
    validate_pageviews,
    with_file_hour,
)
from viewtally.schemas import HOUR_KEY
from viewtally.sources.decoding import (
    CORRUPT_FILE_ERRORS,
    iter_decompressed_chunks,
    map_files,
    read_raw_lines,
)
from viewtally.sources.files import collect_file_names, list_files, read_named_files
from viewtally.storage.location import Location
from viewtally.storage.scratch import get_checkpoint_folder

_UNZIPPED_SUFFIX = ".txt"


def list_dumps(spark: SparkSession, folder: Location | str) -> DataFrame:
    """List the ``file_name``, ``date`` and ``hour`` of a folder's dumps, ignoring other files."""
    if not Location.resolve(spark, folder).exists():
        raise FileNotFoundError(f"There is no folder {folder}.")
    return filter_dump_files(list_files(spark, folder)).select("file_name", *HOUR_KEY)


def read_dump_lines(
    spark: SparkSession, folder: Location | str, names: Sequence[str] | None = None
) -> DataFrame:
    """Read raw lines from the named dumps (all by default), with file name, date and hour."""
    folder = Location.resolve(spark, folder)
    names = collect_file_names(list_dumps(spark, folder)) if names is None else names
    return with_file_hour(read_raw_lines(spark, [folder / name for name in names]))


def read_pageviews(
    spark: SparkSession, folder: Location | str, names: Sequence[str] | None = None
) -> DataFrame:
    """Parse each dump line into a typed row. Malformed lines get a reject reason instead."""
    return validate_pageviews(read_dump_lines(spark, folder, names))


def with_line_counts(files: DataFrame, folder: Location | str) -> DataFrame:
    """Add the ``line_count`` of each file in ``folder``, or null if the file is not there."""
    spark = files.sparkSession
    dump_stats = count_lines(list_dumps(spark, folder), read_dump_lines(spark, folder))
    counts = dump_stats.select("file_name", col("total_lines").alias("line_count"))
    return files.join(counts, "file_name", "left")


@dataclass(frozen=True)
class UnzippedDumps:
    """Decompressed copies of the ``intact`` dumps, which are splittable and can be re-read."""

    spark: SparkSession
    folder: Location
    intact: frozenset[str]

    def lines(self, names: Sequence[str]) -> DataFrame:
        """Read raw lines from the named intact dumps, with file name, date and hour."""
        lines = read_named_files(
            self.spark, self.folder, [name + _UNZIPPED_SUFFIX for name in names]
        )
        dump_lines = lines.withColumn(
            "file_name", substring_index("file_name", _UNZIPPED_SUFFIX, 1)
        )
        return with_file_hour(dump_lines)


@contextmanager
def unzip_dumps(
    spark: SparkSession, folder: Location | str, names: Sequence[str]
) -> Iterator[UnzippedDumps]:
    """Decompress each named dump once into a shared temporary folder that is removed on exit.

    Decompression also verifies the checksum. Corrupt dumps are skipped.
    """
    folder = Location.resolve(spark, folder)
    with get_checkpoint_folder(spark).temporary_folder("unzipped") as temp_folder:

        def decompress(file: Location) -> Iterator[dict]:
            try:
                with (temp_folder / (file.name + _UNZIPPED_SUFFIX)).create() as output:
                    # Spark's reader strips one leading BOM, so add one to preserve any in the dump.
                    output.write(BOM_UTF8)
                    output.writelines(iter_decompressed_chunks(file))
            except CORRUPT_FILE_ERRORS:
                return
            yield {"file_name": [file.name]}

        unzipped = map_files(
            spark, [folder / name for name in names], decompress, "file_name STRING"
        )
        yield UnzippedDumps(
            spark, temp_folder, frozenset(collect_file_names(unzipped) if names else ())
        )
