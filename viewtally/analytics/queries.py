"""Run the analyses on a snapshot folder. Each exact query has an SQL equivalent in ``sql/``."""

from pyspark.sql import DataFrame, SparkSession

from viewtally.analytics import (
    anomalies,
    sketches,
    titles,
    top_lists,
    traffic,
    variants,
)
from viewtally.sources.snapshot import Snapshot
from viewtally.storage.scratch import create_scratch_folder


def top_pages_daily(spark: SparkSession, folder: str) -> DataFrame:
    """Return the top 25 pages per domain and day, with view share and peak hour."""
    return top_lists.top_pages_daily(Snapshot(spark, folder).fact)


def top_pages_for_range(spark: SparkSession, folder: str) -> DataFrame:
    """Return the top 25 pages per domain over the latest loaded week."""
    snapshot = Snapshot(spark, folder)
    return top_lists.top_pages_for_range(snapshot.fact, snapshot.ledger)


def top_pages_rolling_day(spark: SparkSession, folder: str) -> DataFrame:
    """Return the top 25 pages per domain and hour over a trailing 24-hour window."""
    return top_lists.top_pages_rolling_day(Snapshot(spark, folder).fact)


def top_titles_across_domains(spark: SparkSession, folder: str) -> DataFrame:
    """Return the top 25 titles per hour, aggregated across all domains."""
    return top_lists.top_titles_across_domains(Snapshot(spark, folder).fact)


def top_pages_per_site(spark: SparkSession, folder: str) -> DataFrame:
    """Return the top 25 pages per site and hour, combining mobile and desktop views."""
    return top_lists.top_pages_per_site(Snapshot(spark, folder).fact)


def top_list_changes(spark: SparkSession, folder: str) -> DataFrame:
    """Return pages that entered, left or changed rank between consecutive hourly top 25 lists."""
    return top_lists.top_list_changes(Snapshot(spark, folder).fact)


def top_list_streaks(spark: SparkSession, folder: str) -> DataFrame:
    """Compute how often and for how long each page ranked in its hourly top 25."""
    return top_lists.top_list_streaks(Snapshot(spark, folder).fact)


def trending_pages(spark: SparkSession, folder: str) -> DataFrame:
    """Return the 25 pages per domain with the largest day-over-day increase in views."""
    return top_lists.trending_pages(Snapshot(spark, folder).fact)


def traffic_rollup(spark: SparkSession, folder: str) -> DataFrame:
    """Roll up views and distinct pages by hour, day and domain, with subtotals and a grand total."""
    return traffic.traffic_rollup(Snapshot(spark, folder).fact)


def site_hour_profile(spark: SparkSession, folder: str) -> DataFrame:
    """Return each site's typical traffic and mobile share by hour of day and day type."""
    snapshot = Snapshot(spark, folder)
    return traffic.site_hour_profile(snapshot.fact, snapshot.ledger)


def traffic_concentration(spark: SparkSession, folder: str) -> DataFrame:
    """Compute the top pages' traffic share and the size of the long tail per domain and day."""
    return traffic.traffic_concentration(Snapshot(spark, folder).fact)


def page_day_series(spark: SparkSession, folder: str) -> DataFrame:
    """Return a time series of 24 hourly values per page and day."""
    snapshot = Snapshot(spark, folder)
    return traffic.page_day_series(snapshot.fact, snapshot.ledger)


def domain_week_over_week(spark: SparkSession, folder: str) -> DataFrame:
    """Compute each domain's traffic growth relative to the same weekday a week earlier."""
    snapshot = Snapshot(spark, folder)
    return traffic.domain_week_over_week(snapshot.fact, snapshot.ledger)


def page_cohort_retention(spark: SparkSession, folder: str) -> DataFrame:
    """Compute daily retention for cohorts of pages grouped by first-seen date."""
    return traffic.page_cohort_retention(Snapshot(spark, folder).fact)


def page_view_spikes(spark: SparkSession, folder: str) -> DataFrame:
    """Return the hours in which a page's views reached five times its trailing 24-hour mean."""
    snapshot = Snapshot(spark, folder)
    return anomalies.page_view_spikes(snapshot.fact, snapshot.ledger)


def domain_traffic_drops(spark: SparkSession, folder: str) -> DataFrame:
    """Return the loaded hours in which a domain's traffic dropped sharply or fell to zero."""
    snapshot = Snapshot(spark, folder)
    return anomalies.domain_traffic_drops(snapshot.fact, snapshot.ledger)


def flat_traffic_suspects(spark: SparkSession, folder: str) -> DataFrame:
    """Return high-traffic pages with no daily seasonality as blacklist candidates."""
    snapshot = Snapshot(spark, folder)
    return anomalies.flat_traffic_suspects(snapshot.fact, snapshot.ledger)


def canonical_title_totals(spark: SparkSession, folder: str) -> DataFrame:
    """Sum views per title after normalising escaped and Unicode-decomposed spellings."""
    return titles.canonical_title_totals(Snapshot(spark, folder).fact)


def namespace_traffic(spark: SparkSession, folder: str) -> DataFrame:
    """Aggregate each domain's daily traffic by namespace (title prefix)."""
    return titles.namespace_traffic(Snapshot(spark, folder).fact)


def top_title_words(spark: SparkSession, folder: str) -> DataFrame:
    """Return the top 25 title words by views per domain and day."""
    return titles.top_title_words(Snapshot(spark, folder).fact)


def domain_title_overlap(spark: SparkSession, folder: str) -> DataFrame:
    """Count the viewed titles shared by each pair of domains."""
    return titles.domain_title_overlap(Snapshot(spark, folder).fact)


def title_variant_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Group misspelled title variants under their canonical spelling."""
    return variants.title_variant_groups(Snapshot(spark, folder).fact)


def approx_view_quantiles(spark: SparkSession, folder: str) -> DataFrame:
    """Estimate the median and upper percentiles of hourly page views per domain and day."""
    return sketches.approx_view_quantiles(Snapshot(spark, folder).fact)


def approx_heavy_pages(spark: SparkSession, folder: str) -> DataFrame:
    """Find heavy hitters: titles that account for at least 0.2% of a day's views."""
    return sketches.approx_heavy_pages(Snapshot(spark, folder).fact)


def sample_pages_by_views(spark: SparkSession, folder: str) -> DataFrame:
    """Return a weighted daily sample of pages, with probability proportional to views."""
    return sketches.sample_pages_by_views(Snapshot(spark, folder).fact)


def approx_distinct_pages(spark: SparkSession, folder: str) -> DataFrame:
    """Estimate distinct title counts over the (date, domain) cube from stored sketches."""
    page_sketches = sketches.DistinctPageSketches(
        spark, create_scratch_folder(spark, "sketches")
    )
    page_sketches.update(Snapshot(spark, folder).fact)
    return page_sketches.estimates()
