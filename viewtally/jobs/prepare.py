"""Initialize a store from scratch or from the tables of a legacy system."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import spark_partition_id

from viewtally.functions.names import dump_name
from viewtally.operators.sizing import size_tasks_for
from viewtally.schemas import HOUR_KEY
from viewtally.sources.blacklist import (
    is_valid_entry,
    parse_blacklist,
    read_blacklist_lines,
)
from viewtally.storage.location import Location
from viewtally.storage.store import Store, writes_store

_PARALLELISM = 4


def prepare_store(store: Store, blacklist_file: Location | str | None = None) -> None:
    """Create any missing tables and seed the blacklist from ``blacklist_file``, if given."""
    store.ensure_tables()
    if blacklist_file is not None:
        seed_blacklist(store, blacklist_file)


@writes_store
def seed_blacklist(store: Store, blacklist_file: Location | str) -> bool:
    """Seed the blacklist table from a file if the table is empty. Return whether it was seeded.

    Invalid lines are written to ``store.refused_entries``.
    """
    if not store.blacklist.read().isEmpty():
        return False
    lines_df = read_blacklist_lines(store.spark, blacklist_file)
    store.refused_entries.publish(lines_df.filter(~is_valid_entry()))
    store.blacklist.publish(parse_blacklist(lines_df))
    return True


@writes_store
def import_tables(
    store: Store,
    fact: DataFrame | None = None,
    ledger: DataFrame | None = None,
    blacklist: DataFrame | None = None,
) -> Store:
    """Import existing tables into a store unchanged. The ledger is written last, as in a load."""
    store.ensure_tables()
    if blacklist is not None:
        store.blacklist.publish(blacklist)
    if fact is not None:
        # Salt by input partition so that an hour spanning many splits is written by several tasks,
        # even if its rows compress so well that the shuffle partition is too small for Spark to split.
        salted_df = fact.withColumn("lane", spark_partition_id() % _PARALLELISM)
        with size_tasks_for(fact):
            store.write_fact(salted_df.hint("rebalance", *HOUR_KEY, "lane"))
    if ledger is not None:
        store.record_loaded(ledger)
    return store


@writes_store
def adopt_stored_hours(store: Store) -> None:
    """Mark every hour that has rows as loaded, for a fact table imported without a ledger."""
    hours_df = store.fact.read().select(*HOUR_KEY).distinct()
    store.record_loaded(hours_df.withColumn("file_name", dump_name()))
