"""Backfill the history of pages that have been removed from the blacklist."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from viewtally.jobs.ingest import InvalidDumpError
from viewtally.operators.blacklist import drop_blacklisted, filter_blacklisted
from viewtally.operators.hours import compute_hour_totals, with_hour_totals
from viewtally.operators.joins import Lookup, join_lookup
from viewtally.operators.pageviews import filter_well_formed, to_fact
from viewtally.plans.pending import DUMPS_PER_BATCH, dump_manifest, split_into_batches
from viewtally.schemas import HOUR_KEY, HOURS_SCHEMA
from viewtally.sources.dumps import unzip_dumps
from viewtally.sources.fetch import FetchPolicy, fetch_dumps, resolve_source_url
from viewtally.sources.files import collect_file_names
from viewtally.storage.location import Location
from viewtally.storage.scratch import materialize, get_checkpoint_folder
from viewtally.storage.store import Store, writes_store
from viewtally.storage.tables import create_local_df


@writes_store
def restore_unblocked_pages(
    store: Store,
    source: Location | str,
    fetch_policy: FetchPolicy = FetchPolicy(),
    dumps_per_wave: int = DUMPS_PER_BATCH,
) -> DataFrame:
    """Restore the rows of pages that are in a previous blacklist version but not in the latest.

    The dumps of all loaded hours are refetched in batches. A page is inserted only into hours that
    have no row for it, and each hour is written atomically, so a rerun creates no duplicates.
    No existing rows are deleted, and the ledger and hours with nothing to restore are not modified.

    Returns the restored and resulting row and view counts for every loaded hour. If some dumps are
    missing or damaged at the source, restores all others and then raises :class:`InvalidDumpError`
    listing the failed dumps.
    """
    history_df = store.blacklist.table.read().select("page").dropna().distinct()
    unblocked = Lookup(
        materialize(drop_blacklisted(history_df, store.blocked_pages())), ["page"]
    )
    hours_df = store.live_ledger().select(*HOUR_KEY)
    manifest_df = dump_manifest(hours_df, resolve_source_url(store.spark, source))

    totals, failed_files = [], set()
    for batch_df in (
        []
        if unblocked.table.isEmpty()
        else split_into_batches(manifest_df, dumps_per_wave)
    ):
        with get_checkpoint_folder(store.spark).temporary_folder("fetched") as landing:
            fetched_df = fetch_dumps(batch_df, landing, fetch_policy).filter(
                col("status") == "fetched"
            )
            with unzip_dumps(
                store.spark, landing, collect_file_names(fetched_df)
            ) as dumps:
                source_df = to_fact(
                    filter_well_formed(dumps.lines(sorted(dumps.intact)))
                )
                totals += _insert_missing_pages(store, source_df, unblocked)
        failed_files |= set(collect_file_names(batch_df)) - dumps.intact
    if failed_files:
        raise InvalidDumpError(
            f"Missing or damaged at the source: {', '.join(sorted(failed_files))}"
        )

    restored_df = create_local_df(
        store.spark, f"{HOURS_SCHEMA}, rows_restored LONG, views_restored LONG", totals
    )
    hours_df = hours_df.join(restored_df, HOUR_KEY, "left").fillna(0)
    return with_hour_totals(hours_df, store.fact.read(), "rows_after", "views_after")


def _insert_missing_pages(
    store: Store, source_rows: DataFrame, unblocked: Lookup
) -> list[tuple]:
    """Insert missing rows for unblocked pages and return the inserted totals per hour."""
    join_keys = [*HOUR_KEY, "page"]
    candidates_df = materialize(filter_blacklisted(source_rows, unblocked))
    existing_df = filter_blacklisted(
        store.fact.read(store.fact.partitions_of(candidates_df)), unblocked
    )
    existing_keys_df = materialize(existing_df.select(*join_keys).distinct())
    missing_df = materialize(
        join_lookup(candidates_df, existing_keys_df, join_keys, "left_anti")
    )
    totals = compute_hour_totals(missing_df, "rows", "views").collect()
    if partitions := [(row.date, row.hour) for row in totals]:
        store.note_changes(partitions, "restore")
        store.fact.rewrite(
            store.fact.read(partitions).unionByName(missing_df), partitions
        )
    return totals
