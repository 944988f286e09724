"""Apply a blacklist, compare two versions of it and measure the traffic it removes.

Strings are compared exactly, and a null on either side matches nothing.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_or, col, count_if, lit, when, zeroifnull

from viewtally.operators.joins import Lookup
from viewtally.schemas import PAGE_KEY
from viewtally.storage.scratch import materialize


def build_blacklist_lookup(
    blacklist: DataFrame, on: Sequence[str] = ("page",)
) -> Lookup:
    """Build a blacklist lookup that joins can reuse, so that its size is computed only once.

    Keys are deduplicated if the lookup is otherwise too large to broadcast.
    """
    lookup = Lookup(blacklist.select(*on), on)
    return (
        lookup
        if lookup.is_small()
        else Lookup(materialize(lookup.table.distinct()), on)
    )


def drop_blacklisted(
    df: DataFrame,
    blacklist: DataFrame | Lookup,
    on: Sequence[str] = ("page",),
    regroup_by: Sequence[str] = (),
) -> DataFrame:
    """Drop the rows of blacklisted pages, by default in every domain.

    With ``on=("domain", "page")`` a page is dropped only in the domain it is listed for.
    Input clustered by the ``regroup_by`` columns stays clustered, regardless of blacklist size.
    """
    lookup = (
        blacklist
        if isinstance(blacklist, Lookup)
        else build_blacklist_lookup(blacklist, on)
    )
    return lookup.join(df, "left_anti", regroup_by).select(*df.columns)


def filter_blacklisted(df: DataFrame, blacklist: DataFrame | Lookup) -> DataFrame:
    """Return the rows that :func:`drop_blacklisted` drops by default."""
    lookup = (
        blacklist
        if isinstance(blacklist, Lookup)
        else build_blacklist_lookup(blacklist)
    )
    return lookup.join(df, "left_semi").select(*df.columns)


def diff_blacklist_versions(old: DataFrame, new: DataFrame) -> DataFrame:
    """Return one row per (domain, page) in either version, with its change type.

    ``change`` is ``added``, ``removed`` or ``kept``. Loads filter on page alone, so
    ``page_effect`` considers the page across all domains: ``newly_blocked``, ``unblocked`` or
    ``still_blocked``.
    """

    def tag_version(blacklist: DataFrame, is_new: bool) -> DataFrame:
        return blacklist.filter(col("page").isNotNull()).select(
            *PAGE_KEY, lit(not is_new).alias("in_old"), lit(is_new).alias("in_new")
        )

    def classify_change(if_both: str, if_new_only: str, if_old_only: str) -> Column:
        in_old = bool_or("in_old")
        in_new = bool_or("in_new")
        return (
            when(in_old & in_new, if_both)
            .when(in_new, if_new_only)
            .otherwise(if_old_only)
        )

    entries = tag_version(old, False).unionByName(tag_version(new, True))
    changes = entries.groupBy(*PAGE_KEY).agg(
        classify_change("kept", "added", "removed").alias("change")
    )
    page_effects = entries.groupBy("page").agg(
        classify_change("still_blocked", "newly_blocked", "unblocked").alias(
            "page_effect"
        )
    )
    return changes.join(page_effects, "page").select(*PAGE_KEY, "change", "page_effect")


def blacklist_impact(df: DataFrame, blacklist: DataFrame) -> DataFrame:
    """Measure the traffic each listed page removes from unfiltered ``df``; zeros if unmatched.

    ``listed_views`` covers the domains that the page is listed for, ``other_views`` the rest.
    """
    blocked = filter_blacklisted(df, blacklist).select(*PAGE_KEY, "page_view_count")
    entries = blacklist.filter(col("page").isNotNull()).select(*PAGE_KEY)
    per_domain = (
        blocked.withColumn("is_entry", lit(False))
        .unionByName(
            entries.withColumn("is_entry", lit(True)), allowMissingColumns=True
        )
        .groupBy(*PAGE_KEY)
        .agg(
            count_if(~col("is_entry")).alias("lines"),
            zeroifnull(F.sum("page_view_count")).alias("views"),
            bool_or("is_entry").alias("listed"),
        )
    )
    is_listed, views = col("listed"), col("views")
    return per_domain.groupBy("page").agg(
        F.sum("lines").alias("blocked_lines"),
        count_if(col("lines") > 0).alias("blocked_domains"),
        F.sum(when(is_listed, views).otherwise(0)).alias("listed_views"),
        F.sum(when(is_listed, 0).otherwise(views)).alias("other_views"),
    )
