"""Run the models on a snapshot folder. ``sql/`` has the SQL equivalent of each exact result."""

from pyspark.sql import DataFrame, SparkSession

from viewtally.models import (
    blacklist_scores,
    forecasts,
    imputation,
    popularity,
    rhythms,
    robots,
)
from viewtally.sources.snapshot import Snapshot


def impute_missing_hours(spark: SparkSession, folder: str) -> DataFrame:
    """Impute each domain's traffic for hours that were never loaded."""
    snapshot = Snapshot(spark, folder)
    return imputation.impute_missing_hours(snapshot.fact, snapshot.ledger)


def forecast_domain_traffic(spark: SparkSession, folder: str) -> DataFrame:
    """Forecast each domain's hourly traffic on the latest loaded day from earlier days."""
    snapshot = Snapshot(spark, folder)
    return forecasts.forecast_domain_traffic(snapshot.fact, snapshot.ledger)


def forecast_page_views(spark: SparkSession, folder: str) -> DataFrame:
    """Forecast each known page's views on the latest day from earlier days."""
    return forecasts.forecast_page_views(Snapshot(spark, folder).fact)


def predict_top_list_stay(spark: SparkSession, folder: str) -> DataFrame:
    """Predict which pages in a daily top 25 will remain in it the next day."""
    return forecasts.predict_top_list_stay(Snapshot(spark, folder).fact)


def score_blacklist_candidates(spark: SparkSession, folder: str) -> DataFrame:
    """Score every stored title by its similarity to titles on the latest blacklist."""
    snapshot = Snapshot(spark, folder)
    return blacklist_scores.score_blacklist_candidates(
        snapshot.fact, snapshot.new_blacklist
    )


def cluster_page_rhythms(spark: SparkSession, folder: str) -> DataFrame:
    """Group regularly viewed pages into eight clusters by hour-of-day traffic profile."""
    return rhythms.cluster_page_rhythms(Snapshot(spark, folder).fact)


def fit_popularity_law(spark: SparkSession, folder: str) -> DataFrame:
    """Fit a power law of views against rank for each domain."""
    return popularity.fit_popularity_law(Snapshot(spark, folder).fact)


def top_pages_without_robots(spark: SparkSession, folder: str) -> DataFrame:
    """Return each domain's hourly top 25 pages by views, excluding bot traffic."""
    snapshot = Snapshot(spark, folder)
    return robots.top_pages_without_robots(
        snapshot.fact, snapshot.ledger, snapshot.new_blacklist
    )
