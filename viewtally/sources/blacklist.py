"""Read blacklist files: one ``domain page`` entry per line, both literal and possibly empty."""

from codecs import BOM_UTF8
from collections.abc import Iterator
from urllib.parse import unquote

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, substring_index

from viewtally.sources.decoding import (
    iter_decompressed_chunks,
    map_files,
    read_raw_lines,
)
from viewtally.storage.location import Location


def is_valid_entry() -> Column:
    """Check whether ``line`` contains exactly one space."""
    return col("line").rlike(r"\A[^ ]*+ [^ ]*+\z")


def parse_blacklist(lines: DataFrame) -> DataFrame:
    """Parse valid lines into ``domain`` and ``page``, keeping duplicates."""
    return lines.filter(is_valid_entry()).select(
        substring_index("line", " ", 1).alias("domain"),
        substring_index("line", " ", -1).alias("page"),
    )


def read_blacklist_lines(spark: SparkSession, path: Location | str) -> DataFrame:
    """Read every ``line`` of a blacklist file or a folder of blacklist files.

    Files are read in splits by Spark's text reader. Those that start with a byte order mark
    (U+FEFF) use the raw reader instead, because Spark would strip the BOM.
    """
    lines = spark.read.text(Location.resolve(spark, path).pattern)

    def detect_bom(file: Location) -> Iterator[dict]:
        if next(iter_decompressed_chunks(file, len(BOM_UTF8)), b"") == BOM_UTF8:
            yield {"uri": [file.uri]}

    files = [Location(unquote(uri)) for uri in lines.inputFiles()]
    bom_rows = map_files(spark, files, detect_bom, "uri STRING").collect()
    bom_files = [Location(row.uri) for row in bom_rows]
    if not bom_files:
        return lines.select(col("value").alias("line"))
    non_bom_lines = spark.read.text(
        [file.pattern for file in set(files) - set(bom_files)]
    )
    return read_raw_lines(spark, bom_files).select("line").union(non_bom_lines)


def read_blacklist(spark: SparkSession, path: Location | str) -> DataFrame:
    """Read and parse the entries of a blacklist file."""
    return parse_blacklist(read_blacklist_lines(spark, path))
