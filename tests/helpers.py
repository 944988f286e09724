"""Helpers for building small test inputs and inspecting results."""

import gzip
from collections import Counter
from collections.abc import Iterable
from contextlib import redirect_stdout
from datetime import datetime, timedelta
from io import StringIO
from pathlib import Path

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from viewtally import schemas


class Stopped(Exception):
    """Raised to simulate a crash."""


def stop(*_args, **_kwargs):
    raise Stopped


def make_df(spark: SparkSession, ddl: str, rows: Iterable[tuple]) -> DataFrame:
    schema = StructType.fromDDL(ddl)
    records = [dict(zip(schema.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(schema)), schema
    )


def make_fact_df(spark: SparkSession, rows: Iterable[tuple]) -> DataFrame:
    return make_df(spark, schemas.FACT_SCHEMA, rows)


def make_ledger_df(spark: SparkSession, hours: Iterable[tuple[int, int]]) -> DataFrame:
    return make_df(
        spark, schemas.LEDGER_SCHEMA, ((dump_name(*hour), *hour) for hour in hours)
    )


def make_blacklist_df(spark: SparkSession, *pages: str) -> DataFrame:
    return make_df(spark, schemas.BLACKLIST_SCHEMA, (("en", page) for page in pages))


def bag(rows: DataFrame | Iterable[tuple], *columns: str) -> Counter:
    """Return the rows as a multiset of tuples for order-independent comparison."""
    if isinstance(rows, DataFrame):
        rows = (rows.select(*columns) if columns else rows).collect()
    return Counter(map(tuple, rows))


def count_shuffles(df: DataFrame) -> int:
    """Count the shuffle exchanges in a DataFrame's physical plan."""
    with redirect_stdout(StringIO()) as plan:
        df.explain()
    return plan.getvalue().count("- Exchange ")


def hour_at(offset: int, start: datetime = datetime(2021, 5, 1)) -> tuple[int, int]:
    """Return the (date, hour) that is ``offset`` hours after ``start``."""
    timestamp = start + timedelta(hours=offset)
    return int(f"{timestamp:%Y%m%d}"), timestamp.hour


def dump_name(date: int, hour: int) -> str:
    return f"pageviews-{date}-{hour:02d}0000.gz"


def write_gzip(path: Path, lines: Iterable[str]) -> Path:
    path.parent.mkdir(parents=True, exist_ok=True)
    path.write_bytes(gzip.compress("".join(f"{line}\n" for line in lines).encode()))
    return path


def write_dump(folder: Path, date: int, hour: int, lines: Iterable[str]) -> Path:
    return write_gzip(folder / dump_name(date, hour), lines)


def to_local_path(location) -> Path:
    return Path(str(location).removeprefix("file:"))


def files_under(location) -> dict[Path, int]:
    """Map each file under a directory to its modification time, for detecting changes."""
    files = (path for path in to_local_path(location).rglob("*") if path.is_file())
    return {path: path.stat().st_mtime_ns for path in files}
