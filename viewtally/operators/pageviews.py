"""Parse dump lines (``file_name``, ``line``) into fact rows, in batch or streaming mode."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, count, count_if, when

from viewtally.functions.lines import (
    is_well_formed,
    parse_line_fields,
    get_malformed_reason,
)
from viewtally.functions.names import parse_dump_name, is_dump_name
from viewtally.schemas import HOUR_KEY, PAGE_KEY


def with_file_hour(df: DataFrame) -> DataFrame:
    """Add the ``date`` and ``hour`` parsed from each dump row's ``file_name``."""
    return df.withColumns(parse_dump_name())


def filter_dump_files(df: DataFrame) -> DataFrame:
    """Keep the rows whose ``file_name`` is a dump name, and add its ``date`` and ``hour``."""
    return with_file_hour(df.filter(is_dump_name()))


def validate_pageviews(lines: DataFrame) -> DataFrame:
    """Replace ``line`` with its four typed fields, or with ``reject_reason`` and ``raw_line``."""
    is_valid = col("_accepted")
    fields = {
        name: when(is_valid, value) for name, value in parse_line_fields().items()
    }
    reject_fields = {
        "reject_reason": when(~is_valid, get_malformed_reason()),
        "raw_line": when(~is_valid, col("line")),
    }
    validated = lines.withColumn("_accepted", is_well_formed())
    return validated.withColumns(fields | reject_fields).drop("line", "_accepted")


def filter_well_formed(lines: DataFrame) -> DataFrame:
    """Keep the lines that :func:`validate_pageviews` accepts."""
    return lines.filter(is_well_formed())


def to_fact(lines: DataFrame) -> DataFrame:
    """Parse well-formed lines with ``date`` and ``hour`` into fact rows, keeping duplicates."""
    return lines.withColumns(parse_line_fields()).select(
        *HOUR_KEY, *PAGE_KEY, "page_view_count"
    )


def line_counts() -> list[Column]:
    """Return the ``total_lines`` and ``malformed_lines`` aggregates over dump lines."""
    return [
        count("*").alias("total_lines"),
        count_if(~is_well_formed()).alias("malformed_lines"),
    ]


def count_lines(files: DataFrame, lines: DataFrame) -> DataFrame:
    """Add ``total_lines`` and ``malformed_lines`` to ``files``, with zeros for empty files."""
    counts = lines.groupBy("file_name").agg(*line_counts())
    return files.join(counts, "file_name", "left").fillna(
        0, ["total_lines", "malformed_lines"]
    )
