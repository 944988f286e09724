"""Update the blacklist and apply it retroactively to historical data."""

from itertools import batched

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from viewtally.operators.blacklist import (
    build_blacklist_lookup,
    diff_blacklist_versions,
    drop_blacklisted,
    filter_blacklisted,
)
from viewtally.operators.hours import compute_hour_totals
from viewtally.operators.joins import Lookup
from viewtally.schemas import HOUR_KEY, PAGE_KEY
from viewtally.storage.scratch import materialize
from viewtally.storage.store import Store, writes_store
from viewtally.storage.tables import Partition, Table

_PARTITIONS_PER_BATCH = 2000


@writes_store
def merge_blacklist_edition(store: Store, entries: DataFrame) -> DataFrame:
    """Publish the deduplicated ``entries`` as a new blacklist version and return the change log.

    Previous versions remain readable. Nothing is written if the blacklist is up to date.
    """
    current_df = store.blacklist.read()
    diff_df = materialize(diff_blacklist_versions(current_df, entries))
    unchanged = (
        diff_df.filter(col("change") != "kept").isEmpty()
        and diff_df.count() == current_df.count()
    )
    if not unchanged:
        store.blacklist.publish(
            diff_df.filter(col("change") != "removed").select(*PAGE_KEY)
        )
    return diff_df


@writes_store
def purge_blacklisted_pages(
    store: Store, blacklist: DataFrame | None = None
) -> DataFrame:
    """Delete blacklisted pages from the fact table and the archive.

    ``blacklist`` defaults to the store's. Ingestion only applies the blacklist in effect at load
    time, so pages blacklisted later remain until they are purged. Only partitions containing such
    pages are rewritten. Returns the removed and remaining row and view counts for each hour of the
    fact table.
    """
    lookup = (
        store.blocked_pages()
        if blacklist is None
        else build_blacklist_lookup(blacklist)
    )
    blacklisted_df = filter_blacklisted(store.fact.read(), lookup)
    removed_df = materialize(
        compute_hour_totals(blacklisted_df, "rows_removed", "views_removed")
    )
    fact_partitions = store.fact.partitions_of(removed_df)
    store.note_changes(fact_partitions, "purge")
    _purge_partitions(store.fact, fact_partitions, lookup)

    archive = store.archive.totals
    if archive.location.exists():
        archive.recover()
        archive_partitions = archive.partitions_of(
            filter_blacklisted(archive.read(), lookup)
        )
        _purge_partitions(archive, archive_partitions, lookup)

    remaining_df = compute_hour_totals(store.fact.read(), "rows_left", "views_left")
    return removed_df.join(remaining_df, HOUR_KEY, "full").fillna(0)


def _purge_partitions(
    table: Table, partitions: list[Partition], lookup: Lookup
) -> None:
    """Rewrite partitions without blacklisted rows, in batches to bound the table's journal size."""
    for batch in batched(partitions, _PARTITIONS_PER_BATCH):
        filtered_df = drop_blacklisted(
            table.read(batch), lookup, regroup_by=table.partition_by
        )
        table.rewrite(filtered_df, batch)
