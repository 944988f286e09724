"""Subtract automated views from a page's traffic instead of blacklisting the whole page.

Human traffic follows a daily cycle and robot traffic does not. A page is modelled as a constant
automated rate plus human traffic with the trough-to-mean ratio of a typical page in its domain. The
shallower a page's own trough, the larger its automated share. Because the trough is located per
page, readers in another time zone are not mistaken for robots.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_min,
    col,
    count,
    count_if,
    desc,
    get,
    greatest,
    least,
    lit,
    median,
    sqrt,
    try_divide,
    when,
    zeroifnull,
)

from viewtally.functions.clock import HOURS_PER_DAY
from viewtally.operators.joins import join_lookup
from viewtally.operators.ranking import REPORT_SIZE, top_k
from viewtally.operators.views import (
    sum_views,
    select_valid_views,
    sum_views_by,
    sum_views_where,
)
from viewtally.schemas import HOUR_KEY, PAGE_KEY
from viewtally.storage.scratch import materialize

_PERIOD_HOURS = 4
# Sampling noise biases the minimum of six equal rates downward by this many standard errors.
_EXPECTED_MIN_OF_SIX_SIGMAS = 1.27
# Prior for a domain's human trough, as a fraction of the mean rate, and the weight of that prior
# as an equivalent number of observed pages.
_PRIOR_TROUGH_RATIO = 0.4
_PRIOR_TROUGH_PAGES = 5
# Below about this many views, a page's trough is mostly noise.
_MIN_INFORMATIVE_VIEWS = 200
# Daily cycles vary by topic, so a measured share is ignored up to this and counts fully at twice it.
_TOLERATED_SHARE = 0.3


def top_pages_without_robots(
    fact: DataFrame, ledger: DataFrame, blacklist: DataFrame, k: int = REPORT_SIZE
) -> DataFrame:
    """Return the top ``k`` pages per domain and hour by ``human_views``, with ``robot_share``.

    Pages with fewer than 0.5 estimated human views in an hour are excluded.
    """
    pages = estimate_human_views(fact, ledger, blacklist).filter(
        col("human_views") >= 0.5
    )
    return top_k(pages, [*HOUR_KEY, "domain"], [desc("human_views"), "page"], k).select(
        *HOUR_KEY, "domain", "rank", "page", "views", "robot_share", "human_views"
    )


def estimate_human_views(
    fact: DataFrame, ledger: DataFrame, blacklist: DataFrame
) -> DataFrame:
    """Return ``views``, ``robot_share`` and ``human_views`` per page and loaded hour.

    The blacklist is only a prior: a listed page counts as automated until it has enough views to
    show a daily cycle, and an unlisted page counts as human until its views show no such cycle.
    """
    valid_views = select_valid_views(fact, ledger)
    rates = materialize(_estimate_robot_rates(valid_views, ledger, blacklist))
    views = col("views")
    robot_rate = col("robot_rate")
    baseline_share = robot_rate / get("rates", _period_of_day())
    # Treat views far above the constant robot rate as a human spike, whatever the baseline share.
    max_share = (robot_rate + 3 * sqrt(robot_rate) + 1) / views
    share = least(baseline_share, max_share, lit(1.0))
    return (
        join_lookup(
            sum_views_by(valid_views, *HOUR_KEY, *PAGE_KEY), rates, PAGE_KEY, "left"
        )
        .withColumn("robot_share", when(robot_rate.isNull(), 0.0).otherwise(share))
        .withColumn("human_views", views * (1 - col("robot_share")))
        .select(*HOUR_KEY, *PAGE_KEY, "views", "robot_share", "human_views")
    )


def _period_of_day() -> Column:
    return (col("hour") / _PERIOD_HOURS).cast("int")


def _estimate_robot_rates(
    df: DataFrame, ledger: DataFrame, blacklist: DataFrame
) -> DataFrame:
    """Estimate ``robot_rate`` and overall hourly ``rates`` by period for pages with robot traffic."""
    periods = range(HOURS_PER_DAY // _PERIOD_HOURS)
    loaded_hours = ledger.agg(
        *(count_if(_period_of_day() == period) for period in periods)
    ).first()
    rates = array(
        *(
            try_divide(sum_views_where(_period_of_day() == p), lit(loaded_hours[p]))
            for p in periods
        )
    )
    views = col("views")
    is_listed = col("listed")
    trough = col("trough")
    mean_rate = views / sum(loaded_hours)
    min_rate = array_min("rates") * (
        1 + _EXPECTED_MIN_OF_SIX_SIGMAS * sqrt(len(periods) / views)
    )
    page_stats = materialize(
        df.groupBy(*PAGE_KEY)
        .agg(sum_views(), rates.alias("rates"))
        .withColumn("trough", least(min_rate / mean_rate, lit(1.0)))
        .join(
            blacklist.select("page", lit(True).alias("listed")).distinct(),
            "page",
            "left",
        )
        .fillna({"listed": False})
    )

    # The median is robust to unlisted robots. Rounding to two decimals keeps its state small.
    sample_trough = when(
        ~is_listed & (views >= _MIN_INFORMATIVE_VIEWS), F.round(trough, 2)
    )
    weight = count(sample_trough) / (count(sample_trough) + _PRIOR_TROUGH_PAGES)
    smoothed_trough = (
        weight * zeroifnull(median(sample_trough)) + (1 - weight) * _PRIOR_TROUGH_RATIO
    )
    domain_troughs = page_stats.groupBy("domain").agg(
        smoothed_trough.alias("human_trough")
    )

    raw_share = (trough - col("human_trough")) / (1 - col("human_trough"))
    adjusted_share = greatest(
        least(raw_share, 2 * (raw_share - _TOLERATED_SHARE)), lit(0.0)
    )
    # The daily cycle cannot be measured if the ledger lacks a period, so fall back to the prior.
    confidence = (
        views / (views + _MIN_INFORMATIVE_VIEWS) if all(loaded_hours) else lit(0.0)
    )
    share = confidence * adjusted_share + (1 - confidence) * is_listed.cast("int")
    return (
        join_lookup(page_stats, materialize(domain_troughs), ["domain"], "inner")
        .filter(share > 0)
        .select(*PAGE_KEY, "rates", (share * mean_rate).alias("robot_rate"))
    )
