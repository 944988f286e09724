"""Data retention: keep hourly rows for recent dates and only daily totals for older ones."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit, zeroifnull

from viewtally.functions import clock
from viewtally.operators.hours import select_hours
from viewtally.schemas import HOUR_KEY
from viewtally.storage.scratch import materialize
from viewtally.storage.store import Store, writes_store

HOURLY_RETENTION_DAYS = 7


@writes_store
def archive_old_hours(
    store: Store, hourly_days: int = HOURLY_RETENTION_DAYS
) -> DataFrame:
    """Roll up all but the latest ``hourly_days`` calendar dates into the daily archive.

    Hourly rows are deleted only after they are archived, and the archive merge is idempotent, so a
    restart neither loses nor double-counts views. A late-arriving hour is merged into its date on
    the next run. Returns the row and view counts per date and storage tier.
    """
    if hourly_days < 1:
        raise ValueError("At least the latest date must keep its hourly rows.")
    ledger_df = store.ledger.read()
    committed_df = materialize(
        select_hours(store.fact.read().select(*HOUR_KEY).distinct(), ledger_df)
    )
    latest_day = committed_df.agg(F.max(clock.epoch_day())).first()[0]
    if latest_day is not None:
        is_expired = clock.epoch_day() <= latest_day - hourly_days
        partitions = store.fact.partitions_of(committed_df.filter(is_expired))
        store.archive.merge(store.fact.read(partitions), ledger_df.filter(is_expired))
        store.fact.vacate(partitions)
    return _compute_tier_sizes(store)


def _compute_tier_sizes(store: Store) -> DataFrame:
    hourly_df = store.fact.read().select(
        "date", lit("hourly").alias("tier"), col("page_view_count").alias("views")
    )
    archived_df = store.archive.totals.read().select(
        "date", lit("archive").alias("tier"), "views"
    )
    return (
        hourly_df.unionByName(archived_df)
        .groupBy("date", "tier")
        .agg(count("*").alias("stored_rows"), zeroifnull(F.sum("views")).alias("views"))
    )
