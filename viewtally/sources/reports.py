"""Read and write reports: one CSV file per hour, with a header, named ``YYYYMMDD_H.csv``."""

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import col, concat_ws, desc_nulls_last, get, lit, row_number

from viewtally.functions.csv_text import (
    decode_field,
    encode_field,
    split_fields,
    split_records,
)
from viewtally.functions.names import is_report_name, parse_report_name, report_name
from viewtally.operators.reports import REPORT_COLUMNS, report_order
from viewtally.schemas import HOUR_KEY
from viewtally.sources.decoding import iter_decompressed_chunks, map_files
from viewtally.sources.files import collect_file_names, write_named_files
from viewtally.storage.location import Location

HEADER = ",".join(REPORT_COLUMNS)
HEADER_BYTES = len(HEADER) + 1


def filter_report_files(listing: DataFrame) -> DataFrame:
    """Keep files that exactly match the report name format, adding ``date`` and ``hour``."""
    return listing.filter(is_report_name()).withColumns(parse_report_name())


def write_reports(
    report: DataFrame, hours: DataFrame, folder: Location | str
) -> DataFrame:
    """Write the ``report`` rows for ``hours`` and return the files with their date and hour.

    An hour with no rows gets a header-only file. Existing files with the same name are overwritten.
    """
    record = concat_ws(",", *map(encode_field, REPORT_COLUMNS))
    records = report.select(*HOUR_KEY, *REPORT_COLUMNS, record.alias("line"))
    headers = hours.select(*HOUR_KEY).distinct().withColumn("line", lit(HEADER))
    lines = headers.withColumn("is_header", lit(True)).unionByName(
        records, allowMissingColumns=True
    )
    order_by = [desc_nulls_last("is_header"), *report_order()]
    written_files = write_named_files(
        lines.withColumn("file_name", report_name()), folder, order_by
    )
    return written_files.withColumns(parse_report_name())


def read_report_records(files: DataFrame, folder: Location | str) -> DataFrame:
    """Read the raw CSV records of the listed reports, numbered with the header as line 0.

    Each file is streamed in chunks, so a report can contain any number of domains.
    """
    spark = files.sparkSession
    folder = Location.resolve(spark, folder)

    def read_records(file: Location) -> Iterator[dict]:
        remainder, count = b"", 0
        for chunk in iter_decompressed_chunks(file):
            records, remainder = split_records(remainder + chunk)
            yield {
                "file_name": pa.repeat(file.name, len(records)),
                "line_no": pa.array(range(count, count + len(records)), pa.int32()),
                "record": pa.array(records, pa.binary()).view(pa.string()),
            }
            count += len(records)

    reports = [folder / name for name in collect_file_names(files)]
    return map_files(
        spark, reports, read_records, "file_name STRING, line_no INT, record STRING"
    )


def read_reports(files: DataFrame, folder: Location | str) -> DataFrame:
    """Read the data rows of the listed reports. ``rank`` is a row's position within its domain."""
    records = read_report_records(files, folder).filter(col("line_no") > 0)
    page, domain, total = (
        decode_field(get("fields", position)) for position in range(3)
    )
    rows = records.withColumns(
        {"fields": split_fields("record"), **parse_report_name()}
    ).select(
        "file_name",
        *HOUR_KEY,
        "line_no",
        page.alias("page"),
        domain.alias("domain"),
        total.cast("bigint").alias("total_page_count"),
    )
    domain_window = Window.partitionBy("file_name", "domain").orderBy("line_no")
    return rows.withColumn("rank", row_number().over(domain_window))
