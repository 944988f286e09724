"""Find missing or stale hourly reports and write them."""

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql.functions import array_position, col, lit, min_by

from viewtally.operators.hours import scan_hours, select_hours
from viewtally.operators.reports import page_totals, top_pages_per_domain
from viewtally.operators.sizing import size_tasks_for
from viewtally.plans.pending import pending_reports
from viewtally.schemas import HOUR_KEY, HOURS_SCHEMA
from viewtally.sources.reports import (
    HEADER_BYTES,
    filter_report_files,
    read_reports,
    write_reports,
)
from viewtally.storage.location import Location
from viewtally.storage.scratch import materialize
from viewtally.storage.store import Store, writes_store
from viewtally.storage.tables import create_local_df

ReportBuilder = Callable[[DataFrame], DataFrame]
"""Selects report rows from page totals: ``top_pages_per_domain`` or ``limit_by_domain_desc``."""


def find_unreported_hours(
    slots: DataFrame, ledger: DataFrame, report_files: DataFrame
) -> DataFrame:
    """Return the loaded hours in ``slots`` that have no report.

    Hours that are not loaded are excluded, as their reports would be empty and never rewritten.
    """
    loaded_df = ledger.select(*HOUR_KEY).join(slots, HOUR_KEY, "left_semi")
    return create_local_df(
        slots.sparkSession,
        HOURS_SCHEMA,
        pending_reports(loaded_df, report_files).collect(),
    )


def find_stale_hours(
    fact: DataFrame, ledger: DataFrame, report_files: DataFrame
) -> DataFrame:
    """Return the loaded hours that have fact rows but an empty report."""
    empty_reports_df = filter_report_files(report_files).filter(
        col("size_bytes") <= HEADER_BYTES
    )
    return materialize(
        scan_hours(fact, select_hours(empty_reports_df, ledger))
        .select(*HOUR_KEY)
        .distinct()
    )


def publish_reports(
    fact: DataFrame,
    hours: DataFrame,
    folder: Location | str,
    form: ReportBuilder = top_pages_per_domain,
) -> DataFrame:
    """Write reports for the loaded ``hours`` in a single job and return the file listing."""
    fact_df = scan_hours(fact, hours)
    with size_tasks_for(fact_df):
        return write_reports(form(page_totals(fact_df)), hours, folder)


@writes_store
def write_missing_reports(
    store: Store, slots: DataFrame, form: ReportBuilder = top_pages_per_domain
) -> DataFrame:
    """Write a report for each loaded hour in ``slots`` that has none and return the new files."""
    hours_df = find_unreported_hours(slots, store.live_ledger(), store.report_files())
    return publish_reports(
        store.fact.read(map(tuple, hours_df.collect())), hours_df, store.reports, form
    )


@writes_store
def republish_reports(
    store: Store, form: ReportBuilder = top_pages_per_domain
) -> DataFrame:
    """Rewrite the existing reports for hours that have changed since this job last ran.

    Jobs record these hours in the store's change log before modifying any rows, and the checkpoint
    advances only after the reports are written, so an interruption loses no changes. Returns the
    files with their ``cause``: ``reload``, ``purge`` or ``restore``, in order of precedence.
    """
    checkpoint = store.changes.table.location / "_republished"
    latest_version = store.changes.latest() or 0
    last_processed = int(checkpoint.read_text()) if checkpoint.exists() else 0
    changes_df = store.changes.table.read(
        (version,) for version in range(last_processed + 1, latest_version + 1)
    )
    precedence = array_position(lit(["reload", "purge", "restore"]), col("cause"))
    causes_df = changes_df.groupBy(*HOUR_KEY).agg(
        min_by("cause", precedence).alias("cause")
    )

    reports_df = filter_report_files(store.report_files())
    hours_df = materialize(select_hours(causes_df, store.live_ledger(), reports_df))
    files_df = publish_reports(store.rows(hours_df), hours_df, store.reports, form)
    if latest_version > last_processed:
        checkpoint.write_text(str(latest_version))
    return files_df.join(hours_df, HOUR_KEY)


@writes_store
def refresh_stale_reports(
    store: Store, form: ReportBuilder = top_pages_per_domain
) -> DataFrame:
    """Rewrite reports that were published empty before their hour was loaded; return the files."""
    hours_df = find_stale_hours(
        store.fact.read(), store.live_ledger(), store.report_files()
    )
    return publish_reports(store.rows(hours_df), hours_df, store.reports, form)


def read_published(store: Store) -> DataFrame:
    """Read the data rows from all of the store's report files."""
    return read_reports(filter_report_files(store.report_files()), store.reports)
