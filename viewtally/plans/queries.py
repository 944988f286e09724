"""Planning and audit queries over a snapshot folder. See ``sql/`` for the SQL equivalents."""

from pyspark.sql import DataFrame, SparkSession

from viewtally.plans import audit, pending, requests
from viewtally.schemas import HOUR_KEY
from viewtally.sources.snapshot import Snapshot

EXAMPLE_SOURCE = "https://dumps.example/views/"


def resolve_ranges(spark: SparkSession, folder: str) -> DataFrame:
    """Return each request's hour range or its validation error."""
    ranges = requests.resolve_ranges(Snapshot(spark, folder).requests)
    return ranges.select("request_id", "start_ts", "end_ts", "error")


def hour_slots(spark: SparkSession, folder: str) -> DataFrame:
    """Explode each valid request into one row per hour in its range."""
    slots = requests.hour_slots(resolve_ranges(spark, folder))
    return slots.select("request_id", "slot_no", *HOUR_KEY)


def dump_manifest(
    spark: SparkSession, folder: str, base_url: str = EXAMPLE_SOURCE
) -> DataFrame:
    """Return the dump file name and URL for each requested hour."""
    return pending.dump_manifest(_requested_hours(spark, folder), base_url)


def pending_files(
    spark: SparkSession, folder: str, base_url: str = EXAMPLE_SOURCE
) -> DataFrame:
    """Return the requested dumps that the next run would fetch."""
    manifest = dump_manifest(spark, folder, base_url)
    return pending.pending_files(manifest, Snapshot(spark, folder).ledger)


def pending_reports(spark: SparkSession, folder: str) -> DataFrame:
    """Return the requested hours that have no report yet."""
    report_files = Snapshot(spark, folder).report_files
    return pending.pending_reports(_requested_hours(spark, folder), report_files)


def plan_pending_work(
    spark: SparkSession, folder: str, base_url: str = EXAMPLE_SOURCE
) -> DataFrame:
    """Build a dry-run plan for all requests without contacting the source."""
    snapshot = Snapshot(spark, folder)
    slots = _requested_hours(spark, folder)
    return pending.plan_pending_work(
        slots, base_url, snapshot.ledger, snapshot.report_files
    )


def loaded_files(spark: SparkSession, folder: str) -> DataFrame:
    """Return the dumps already loaded for dates that overlap a request."""
    return pending.loaded_files(
        Snapshot(spark, folder).ledger, resolve_ranges(spark, folder)
    )


def audit_store(spark: SparkSession, folder: str) -> DataFrame:
    """Reconcile the fact table, ledger and reports by hour."""
    snapshot = Snapshot(spark, folder)
    return audit.audit_store(snapshot.fact, snapshot.ledger, snapshot.report_files)


def find_load_gaps(spark: SparkSession, folder: str) -> DataFrame:
    """Find gaps of consecutive unloaded hours and count the hours available at the source."""
    snapshot = Snapshot(spark, folder)
    return audit.find_load_gaps(snapshot.ledger, snapshot.source_dumps)


def request_coverage(spark: SparkSession, folder: str) -> DataFrame:
    """Return load coverage, report coverage and traffic for each valid request's range."""
    snapshot = Snapshot(spark, folder)
    ranges = resolve_ranges(spark, folder)
    return audit.request_coverage(
        ranges, snapshot.fact, snapshot.ledger, snapshot.report_files
    )


def _requested_hours(spark: SparkSession, folder: str) -> DataFrame:
    return requests.requested_hours(resolve_ranges(spark, folder))
