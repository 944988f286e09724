"""Build and parse dump and report file names. A file's hour is recorded only in its name."""

from pyspark.sql import Column
from pyspark.sql.functions import format_string, regexp_extract, substring

from viewtally.functions import ColumnOrName, as_column
from viewtally.functions.clock import DATE_PATTERN

# Dumps are named pageviews-YYYYMMDD-HH0000.gz and reports YYYYMMDD_H.csv (hour not zero-padded).
DUMP_FORMAT = "pageviews-%08d-%02d0000.gz"
DUMP_PATTERN = rf"\Apageviews-{DATE_PATTERN}-([01][0-9]|2[0-3])0000\.gz\z"
DUMP_GLOB = "pageviews-*.gz"
REPORT_FORMAT = "%08d_%d.csv"
REPORT_PATTERN = rf"\A{DATE_PATTERN}_(1?[0-9]|2[0-3])\.csv\z"


def dump_name(date: ColumnOrName = "date", hour: ColumnOrName = "hour") -> Column:
    """Return the dump file name for a date and hour."""
    return format_string(DUMP_FORMAT, date, hour)


def dump_source_path(file_name: ColumnOrName = "file_name") -> Column:
    """Return a dump's path relative to the source root: ``YYYY/YYYY-MM/<file_name>``."""
    year = substring(file_name, 11, 4)
    month = substring(file_name, 15, 2)
    return format_string("%s/%s-%s/%s", year, year, month, file_name)


def is_dump_name(file_name: ColumnOrName = "file_name") -> Column:
    """Check that a file name fully matches the dump pattern, with a valid date and hour."""
    return as_column(file_name).rlike(DUMP_PATTERN)


def parse_dump_name(file_name: ColumnOrName = "file_name") -> dict[str, Column]:
    """Extract ``date`` and ``hour`` from a file name that passed :func:`is_dump_name`."""
    name = as_column(file_name)
    return {
        "date": name.substr(11, 8).try_cast("int"),
        "hour": name.substr(20, 2).try_cast("int"),
    }


def report_name(date: ColumnOrName = "date", hour: ColumnOrName = "hour") -> Column:
    """Return the report file name for a date and hour."""
    return format_string(REPORT_FORMAT, date, hour)


def is_report_name(file_name: ColumnOrName = "file_name") -> Column:
    """Check that a file name fully matches the report pattern, with a valid date and hour."""
    return as_column(file_name).rlike(REPORT_PATTERN)


def parse_report_name(file_name: ColumnOrName = "file_name") -> dict[str, Column]:
    """Extract ``date`` and ``hour`` from a file name that passed :func:`is_report_name`."""
    return {
        "date": substring(file_name, 1, 8).try_cast("int"),
        "hour": regexp_extract(file_name, REPORT_PATTERN, 1).try_cast("int"),
    }
