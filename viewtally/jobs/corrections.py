"""Handle corrections: dumps that the source republishes for hours that are already loaded."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, ifnull, lit, when

from viewtally.jobs.ingest import (
    OUTCOMES_SCHEMA,
    MalformedLinePolicy,
    judged_dumps,
    store_dumps,
)
from viewtally.operators.blacklist import drop_blacklisted
from viewtally.operators.hours import scan_hours, with_hour_totals
from viewtally.schemas import HOUR_KEY, PAGE_KEY
from viewtally.sources.dumps import list_dumps
from viewtally.storage.location import Location
from viewtally.storage.scratch import materialize
from viewtally.storage.store import Store, writes_store
from viewtally.storage.tables import create_local_df


@writes_store
def reload_corrected_hours(store: Store, landing: Location | str) -> DataFrame:
    """Overwrite only the loaded hours that have a valid dump in ``landing``.

    Returns every hour of the fact table with its row and view counts before and after, and its
    ``action``: ``replaced``, ``untouched``, ``rejected`` or ``damaged``. An hour whose dump is
    rejected or damaged keeps its existing rows.
    Reports are not updated; see :func:`viewtally.jobs.publish.republish_reports`.
    """
    ledger_df = store.live_ledger()
    corrections_df = list_dumps(store.spark, landing).join(
        ledger_df, "file_name", "left_semi"
    )
    status = col("status")
    action = when(status == "loaded", "replaced").otherwise(
        ifnull(status, lit("untouched"))
    )
    with judged_dumps(corrections_df, landing, MalformedLinePolicy.REJECT) as (
        unzipped,
        outcomes,
    ):
        hours_df = ledger_df.join(
            create_local_df(store.spark, OUTCOMES_SCHEMA, outcomes), HOUR_KEY, "left"
        )
        hours_df = hours_df.select(*HOUR_KEY, action.alias("action"))
        totals_df = with_hour_totals(
            hours_df, store.fact.read(), "rows_before", "views_before"
        )
        before_df = materialize(totals_df)
        if valid_dumps := [dump for dump in outcomes if dump.status == "loaded"]:
            store.note_changes(
                [(dump.date, dump.hour) for dump in valid_dumps], "reload"
            )
            store_dumps(store, unzipped, valid_dumps)

    return with_hour_totals(
        before_df, store.fact.read(), "rows_after", "views_after"
    ).select(
        *HOUR_KEY, "action", "rows_before", "rows_after", "views_before", "views_after"
    )


def diff_corrected_hours(
    stored: DataFrame, corrected: DataFrame, hours: DataFrame, blacklist: DataFrame
) -> DataFrame:
    """Return the pages whose stored and corrected view counts differ in the loaded ``hours``.

    ``change`` is ``added``, ``removed`` or ``changed``. Blacklisted pages and rows with nulls are
    excluded from both inputs. Uses a union and a single aggregation instead of a join.
    """
    old, new = col("old_views"), col("new_views")
    before_df = stored.dropna().withColumnRenamed("page_view_count", "old_views")
    after_df = corrected.dropna().withColumnRenamed("page_view_count", "new_views")
    combined_df = before_df.unionByName(after_df, allowMissingColumns=True)
    change = (
        when(old.isNull(), "added").when(new.isNull(), "removed").otherwise("changed")
    )
    return (
        drop_blacklisted(scan_hours(combined_df, hours), blacklist)
        .groupBy(*HOUR_KEY, *PAGE_KEY)
        .agg(F.sum(old).alias("old_views"), F.sum(new).alias("new_views"))
        .filter(~old.eqNullSafe(new))
        .select(*HOUR_KEY, *PAGE_KEY, change.alias("change"), old, new)
    )
