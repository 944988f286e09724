"""Dry runs of maintenance jobs on a snapshot folder. ``sql/`` has the equivalent SQL for each.

The snapshot is never modified. Each job works on a copy of its inputs in the session's shared
folder, so its result can be previewed before it runs against a live store.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from viewtally.jobs import blacklist, corrections, publish, retention
from viewtally.jobs.prepare import adopt_stored_hours, import_tables
from viewtally.operators.blacklist import drop_blacklisted
from viewtally.operators.pageviews import line_counts, filter_dump_files
from viewtally.operators.reports import REPORT_COLUMNS, limit_by_domain_desc
from viewtally.plans.requests import requested_hours, resolve_ranges
from viewtally.sources.reports import read_report_records, read_reports
from viewtally.sources.snapshot import Snapshot
from viewtally.storage.daily import DailyTotals
from viewtally.storage.scratch import create_scratch_folder
from viewtally.storage.store import Store


def write_hourly_reports(spark: SparkSession, folder: str) -> DataFrame:
    """Write the missing reports for requested, loaded hours and return their CSV records."""
    snapshot = Snapshot(spark, folder)
    output_dir = create_scratch_folder(spark, "reports")
    requested_df = requested_hours(resolve_ranges(snapshot.requests))
    hours_df = publish.find_unreported_hours(
        requested_df, snapshot.ledger, snapshot.report_files
    )
    return read_report_records(
        publish.publish_reports(snapshot.fact, hours_df, output_dir), output_dir
    )


def write_reports(spark: SparkSession, folder: str) -> DataFrame:
    """Write the short report for every loaded hour, published or not, and return the rows."""
    snapshot = Snapshot(spark, folder)
    output_dir = create_scratch_folder(spark, "reports")
    files_df = publish.publish_reports(
        snapshot.fact, snapshot.ledger, output_dir, limit_by_domain_desc
    )
    return read_reports(files_df, output_dir).select(
        "file_name", "line_no", *REPORT_COLUMNS
    )


def diff_corrected_hours(spark: SparkSession, folder: str) -> DataFrame:
    """Diff the stored rows of loaded hours against the source's valid dumps."""
    snapshot = Snapshot(spark, folder)
    valid_dumps_df = snapshot.source_dumps.filter(col("malformed_lines") == 0)
    hours_df = snapshot.ledger.join(valid_dumps_df, "file_name", "left_semi")
    return corrections.diff_corrected_hours(
        snapshot.fact, snapshot.dump_rows, hours_df, snapshot.blacklist
    )


def upsert_daily_totals(spark: SparkSession, folder: str) -> DataFrame:
    """Build daily totals from the loaded hours, upsert the valid dumps and return the table.

    The upsert runs twice to exercise idempotency.
    """
    snapshot = Snapshot(spark, folder)
    daily_totals = DailyTotals(spark, create_scratch_folder(spark, "daily"))
    daily_totals.build(snapshot.fact.dropna(), snapshot.ledger)
    dumps_df = filter_dump_files(
        snapshot.dump_lines.groupBy("file_name").agg(*line_counts())
    )
    valid_dumps_df = dumps_df.filter(col("malformed_lines") == 0)
    updates_df = drop_blacklisted(snapshot.dump_rows, snapshot.blacklist)
    for _ in range(2):
        daily_totals.merge(updates_df, valid_dumps_df)
    return daily_totals.read()


def merge_blacklist_edition(spark: SparkSession, folder: str) -> DataFrame:
    """Update the stored blacklist from the latest file and return the change log."""
    snapshot = Snapshot(spark, folder)
    store = import_tables(_create_temp_store(spark), blacklist=snapshot.blacklist)
    return blacklist.merge_blacklist_edition(store, snapshot.new_blacklist)


def purge_blacklisted_pages(spark: SparkSession, folder: str) -> DataFrame:
    """Purge the latest blacklist's pages from history and return the counts removed per hour."""
    snapshot = Snapshot(spark, folder)
    store = import_tables(_create_temp_store(spark), snapshot.fact)
    return blacklist.purge_blacklisted_pages(store, snapshot.new_blacklist)


def archive_old_hours(spark: SparkSession, folder: str) -> DataFrame:
    """Apply retention, treating every stored hour as loaded; return each date's tier and totals."""
    store = import_tables(_create_temp_store(spark), Snapshot(spark, folder).fact)
    adopt_stored_hours(store)
    return retention.archive_old_hours(store)


def _create_temp_store(spark: SparkSession) -> Store:
    return Store(spark, create_scratch_folder(spark, "store"))
