"""Plan the pending work for a run: dumps to load and reports to write."""

from collections import Counter
from collections.abc import Iterator

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, concat, lit

from viewtally.functions.names import dump_name, dump_source_path, report_name
from viewtally.plans.requests import explode_day_slots
from viewtally.schemas import HOUR_KEY
from viewtally.sources.reports import filter_report_files

DUMPS_PER_BATCH = 2000


def dump_manifest(slots: DataFrame, base_url: str) -> DataFrame:
    """Return the dump ``file_name`` and ``url`` for each distinct hour in ``slots``."""
    files = slots.select(*HOUR_KEY).distinct().withColumn("file_name", dump_name())
    return files.withColumn(
        "url", concat(lit(f"{base_url.rstrip('/')}/"), dump_source_path())
    )


def pending_files(files: DataFrame, ledger: DataFrame) -> DataFrame:
    """Return the files that are not recorded in the ledger."""
    return files.join(ledger, "file_name", "left_anti")


def split_into_batches(files: DataFrame, batch_size: int) -> Iterator[DataFrame]:
    """Split existing dumps into batches of about ``batch_size``, keeping each date together."""
    dates, file_count = [], 0
    for date, count in sorted(
        Counter(date for (date,) in files.select("date").collect()).items()
    ):
        dates = [*dates, date]
        file_count = file_count + count
        if file_count >= batch_size:
            yield files.filter(col("date").isin(dates))
            dates, file_count = [], 0
    if dates:
        yield files.filter(col("date").isin(dates))


def pending_reports(slots: DataFrame, report_files: DataFrame) -> DataFrame:
    """Return the hours with no report in ``report_files``, a listing of the reports folder."""
    return slots.join(filter_report_files(report_files), HOUR_KEY, "left_anti")


def plan_pending_work(
    slots: DataFrame, base_url: str, ledger: DataFrame, report_files: DataFrame
) -> DataFrame:
    """Build a dry-run plan listing each hour's dump and report and whether each is pending."""
    loaded = ledger.select(*HOUR_KEY, lit(True).alias("loaded"))
    reported = filter_report_files(report_files).select(
        *HOUR_KEY, lit(True).alias("reported")
    )
    return (
        dump_manifest(slots, base_url)
        .join(loaded, HOUR_KEY, "left")
        .join(reported, HOUR_KEY, "left")
        .select(
            *HOUR_KEY,
            "file_name",
            "url",
            report_name().alias("report_name"),
            col("loaded").isNull().alias("needs_load"),
            col("reported").isNull().alias("needs_report"),
        )
    )


def loaded_files(ledger: DataFrame, ranges: DataFrame) -> DataFrame:
    """Return ledger rows for dates that overlap ``ranges``, with each date's ``requests`` count."""
    request_counts = (
        explode_day_slots(ranges).groupBy("date").agg(F.count("*").alias("requests"))
    )
    return ledger.join(request_counts, "date").select(
        "file_name", *HOUR_KEY, "requests"
    )
