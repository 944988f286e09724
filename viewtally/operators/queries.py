"""The core operators applied to a snapshot folder. ``sql/`` holds the equivalent SQL queries."""

from pyspark.sql import DataFrame, SparkSession

from viewtally.operators import blacklist, hours, pageviews, reports
from viewtally.plans.requests import requested_hours, resolve_ranges
from viewtally.schemas import PAGE_KEY
from viewtally.sources.snapshot import Snapshot


def top_pages_per_domain(spark: SparkSession, folder: str) -> DataFrame:
    """Return the top 25 pages per domain and hour, excluding those on the latest blacklist."""
    snapshot = Snapshot(spark, folder)
    allowed = blacklist.drop_blacklisted(snapshot.fact, snapshot.new_blacklist)
    return reports.top_pages_per_domain(reports.page_totals(allowed))


def page_totals(spark: SparkSession, folder: str) -> DataFrame:
    """Return the total views per page, domain and stored hour."""
    return reports.page_totals(Snapshot(spark, folder).fact)


def report_last_domains(spark: SparkSession, folder: str) -> DataFrame:
    """Return each stored hour's short report: 25 numbered rows from the domains that sort last."""
    totals = reports.page_totals(
        reports.filter_last_domains(Snapshot(spark, folder).fact)
    )
    return reports.with_line_numbers(reports.limit_by_domain_desc(totals))


def select_hours(spark: SparkSession, folder: str) -> DataFrame:
    """Return the fact rows of all requested hours that have finished loading."""
    snapshot = Snapshot(spark, folder)
    slots = requested_hours(resolve_ranges(snapshot.requests))
    return hours.select_hours(snapshot.fact, snapshot.ledger, slots)


def validate_pageviews(spark: SparkSession, folder: str) -> DataFrame:
    """Return each raw dump line's id with its typed fields or the reason it is malformed."""
    return pageviews.validate_pageviews(
        pageviews.filter_dump_files(Snapshot(spark, folder).dump_lines)
    )


def drop_blacklisted(spark: SparkSession, folder: str) -> DataFrame:
    """Return the well-formed dump lines, excluding pages blacklisted for any domain."""
    snapshot = Snapshot(spark, folder)
    return blacklist.drop_blacklisted(snapshot.dump_rows, snapshot.blacklist)


def drop_blacklisted_per_domain(spark: SparkSession, folder: str) -> DataFrame:
    """Return the well-formed dump lines, excluding pages blacklisted for their own domain."""
    snapshot = Snapshot(spark, folder)
    return blacklist.drop_blacklisted(
        snapshot.dump_rows, snapshot.blacklist, on=PAGE_KEY
    )


def blacklist_impact(spark: SparkSession, folder: str) -> DataFrame:
    """Count the lines and views that each page on the stored blacklist removes from the dumps."""
    snapshot = Snapshot(spark, folder)
    return blacklist.blacklist_impact(snapshot.dump_rows, snapshot.blacklist)
