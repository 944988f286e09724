"""Top-k rankings beyond the hourly per-domain report, and rank changes over time."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_max,
    array_position,
    bit_count,
    bit_or,
    col,
    count,
    desc,
    explode,
    expr,
    ifnull,
    lit,
    posexplode,
    row_number,
    struct,
    when,
    zeroifnull,
)

from viewtally.functions import clock
from viewtally.functions.titles import is_mobile, strip_mobile_labels
from viewtally.operators.joins import broadcast_calendar_table, join_lookup
from viewtally.operators.ranking import REPORT_SIZE, top_k_by_views, top_k
from viewtally.operators.views import (
    active_hours,
    filter_with_predecessor,
    sum_views,
    select_valid_views,
    sum_views_by,
    sum_views_by_hour_of_day,
    sum_views_where,
)
from viewtally.schemas import HOUR_KEY, PAGE_KEY
from viewtally.storage.scratch import materialize

_HOURS_PER_HALF_DAY = 12


def top_pages_daily(fact: DataFrame, k: int = REPORT_SIZE) -> DataFrame:
    """Return each domain's top pages per day, with their share of domain views and peak hour."""
    valid_views = select_valid_views(fact)
    daily_views = valid_views.groupBy("date", *PAGE_KEY).agg(
        sum_views(), sum_views_by_hour_of_day().alias("hours")
    )
    peak_hour = (array_position("hours", array_max("hours")) - 1).cast("int")
    page_totals = daily_views.select(
        "date", *PAGE_KEY, "views", peak_hour.alias("peak_hour")
    )
    domain_totals = valid_views.groupBy("date", "domain").agg(sum_views("domain_views"))
    share = (col("views") / col("domain_views")).alias("share")
    return (
        top_k_by_views(page_totals, ["date", "domain"], k)
        .join(domain_totals, ["date", "domain"])
        .select("date", "domain", "rank", "page", "views", share, "peak_hour")
    )


def top_pages_for_range(
    fact: DataFrame,
    ledger: DataFrame,
    hours: int = 168,
    last: tuple[int, int] | None = None,
    k: int = REPORT_SIZE,
) -> DataFrame:
    """Return each domain's top pages over the ``hours`` clock hours ending at ``last``, inclusive.

    ``last`` is a (date, hour) tuple and defaults to the latest hour in the ledger.
    """
    end_expr = clock.epoch_hour(*map(lit, last)) if last else F.max(clock.epoch_hour())
    end = lit(ledger.agg(end_expr).first()[0]).cast("int")
    start = end - (hours - 1)
    # Literal date bounds enable partition pruning and row group skipping.
    date_filter = col("date").between(
        *(
            clock.epoch_day_to_date(clock.epoch_hour_to_epoch_day(bound))
            for bound in (start, end)
        )
    )
    valid_views = select_valid_views(
        fact.filter(date_filter), ledger.filter(clock.epoch_hour().between(start, end))
    )
    page_totals = (
        valid_views.groupBy("date", *PAGE_KEY)
        .agg(sum_views(), bit_count(bit_or(clock.hour_bit())).alias("hours"))
        .groupBy(*PAGE_KEY)
        .agg(sum_views(), F.sum("hours").cast("int").alias("active_hours"))
    )
    ranked = top_k_by_views(page_totals, ["domain"], k)
    return ranked.select("domain", "rank", "page", "views", "active_hours")


def top_pages_rolling_day(fact: DataFrame, k: int = REPORT_SIZE) -> DataFrame:
    """Return each domain's top pages over the trailing 24 hours, for every hour with traffic.

    To avoid exploding each row into 24 windows, views are aggregated into one row of prefix sums
    per page and half day. Each window consists of a prefix of the current half day, the entire
    previous one and a suffix of the one before that. Since the middle half day is fully included,
    its k-th highest view count is a lower bound used to prune the long tail before ranking.
    """
    valid_views = select_valid_views(fact)
    offsets = range(_HOURS_PER_HALF_DAY)
    half_day = clock.epoch_day() * 2 + (col("hour") >= _HOURS_PER_HALF_DAY).cast("int")
    prefix_sums = [
        expr(f"sum(if(hour % {_HOURS_PER_HALF_DAY} <= {n}, views, 0)) AS upto_{n}")
        for n in offsets
    ]
    hour_mask = bit_or(clock.hour_bit(col("hour") % _HOURS_PER_HALF_DAY)).alias("mask")
    half_day_totals = materialize(
        valid_views.groupBy(*PAGE_KEY, half_day.alias("half")).agg(
            sum_views(), hour_mask, *prefix_sums
        )
    )
    active_hour_masks = half_day_totals.groupBy("half").agg(
        bit_or("mask").alias("active")
    )

    lower_bounds = (
        top_k_by_views(half_day_totals, ["domain", "half"], k)
        .filter(col("rank") == k)
        .select("domain", (col("half") + 1).alias("half"), col("views").alias("floor"))
    )
    window_sum_exprs = (
        f"sum(CASE age WHEN 0 THEN upto_{n} WHEN 1 THEN views ELSE views - upto_{n} END)"
        for n in offsets
    )
    window_totals = (
        half_day_totals.repartition(*PAGE_KEY)
        .withColumn("age", explode(lit([0, 1, 2])))
        .groupBy(*PAGE_KEY, (col("half") + col("age")).alias("half"))
        .agg(array(*map(expr, window_sum_exprs)).alias("windows"))
    )
    candidates = (
        join_lookup(
            window_totals, materialize(lower_bounds), ["domain", "half"], "left"
        )
        .select(
            *PAGE_KEY, "half", "floor", posexplode("windows").alias("offset", "views")
        )
        .filter(col("views") >= ifnull("floor", lit(1)))
        .withColumn("epoch_hour", col("half") * _HOURS_PER_HALF_DAY + col("offset"))
        .join(broadcast_calendar_table(active_hour_masks), "half")
        .filter(clock.has_hour("active", "offset"))
    )
    return top_k_by_views(candidates, ["epoch_hour", "domain"], k).select(
        *clock.epoch_hour_to_date_and_hour("epoch_hour"),
        "domain",
        "rank",
        "page",
        "views",
    )


def top_titles_across_domains(fact: DataFrame, k: int = REPORT_SIZE) -> DataFrame:
    """Return each hour's top titles across all domains, with each title's most viewed domain."""
    valid_views = select_valid_views(fact)
    top_titles = top_k_by_views(
        sum_views_by(valid_views, *HOUR_KEY, "page"), HOUR_KEY, k
    )
    title_key = [*HOUR_KEY, "rank", "page"]
    lead_domain = F.min(struct(-col("views"), "domain"))["domain"]
    top_title_views = join_lookup(
        valid_views,
        materialize(top_titles.select(*title_key)),
        [*HOUR_KEY, "page"],
        "inner",
    )
    return (
        sum_views_by(top_title_views, *title_key, "domain")
        .groupBy(*title_key)
        .agg(
            sum_views(),
            count("*").cast("int").alias("domains"),
            lead_domain.alias("lead_domain"),
            F.max("views").alias("lead_views"),
        )
    )


def top_pages_per_site(fact: DataFrame, k: int = REPORT_SIZE) -> DataFrame:
    """Return each site's top pages per hour, combining its mobile and desktop domains."""
    page_totals = (
        select_valid_views(fact)
        .groupBy(*HOUR_KEY, strip_mobile_labels().alias("site"), "page")
        .agg(sum_views(), sum_views_where(is_mobile()).alias("mobile_views"))
    )
    return top_k_by_views(page_totals, [*HOUR_KEY, "site"], k).select(
        *HOUR_KEY, "site", "rank", "page", "views", "mobile_views"
    )


def top_list_changes(fact: DataFrame, k: int = REPORT_SIZE) -> DataFrame:
    """Classify hour-over-hour rank changes as ``entered``, ``left``, ``up``, ``down`` or ``same``.

    An hour is compared only if both it and the preceding clock hour have traffic.
    """
    valid_views = select_valid_views(fact)
    comparable_hours = filter_with_predecessor(active_hours(valid_views))
    age = col("age")
    rank = col("rank")
    previous_rank = col("previous_rank")
    change = (
        when(previous_rank.isNull(), "entered")
        .when(rank.isNull(), "left")
        .when(rank < previous_rank, "up")
        .when(rank > previous_rank, "down")
        .otherwise("same")
    )
    return (
        _rank_hourly_pages(valid_views, k)
        .withColumn("age", explode(lit([0, 1])))
        .withColumn("epoch_hour", col("epoch_hour") + age)
        .join(broadcast_calendar_table(comparable_hours), "epoch_hour", "left_semi")
        .groupBy("epoch_hour", *PAGE_KEY)
        .agg(
            F.max(when(age == 0, rank)).alias("rank"),
            F.max(when(age == 1, rank)).alias("previous_rank"),
        )
        .select(
            *clock.epoch_hour_to_date_and_hour("epoch_hour"),
            *PAGE_KEY,
            rank,
            previous_rank,
        )
        .withColumn("change", change)
    )


def top_list_streaks(fact: DataFrame, k: int = REPORT_SIZE) -> DataFrame:
    """Count each page's hours in its domain's hourly top k and find its longest streak."""
    row_num = row_number().over(Window.partitionBy(*PAGE_KEY).orderBy("epoch_hour"))
    longest_streak_start = F.min(struct(-col("length"), "start"))["start"]
    return (
        _rank_hourly_pages(select_valid_views(fact), k)
        .withColumn("streak", col("epoch_hour") - row_num)
        .groupBy(*PAGE_KEY, "streak")
        .agg(
            count("*").cast("int").alias("length"),
            F.min("epoch_hour").alias("start"),
            F.min("rank").alias("rank"),
        )
        .groupBy(*PAGE_KEY)
        .agg(
            F.sum("length").cast("int").alias("hours_listed"),
            F.min("rank").alias("best_rank"),
            F.max("length").alias("longest_streak"),
            clock.epoch_hour_to_timestamp(longest_streak_start).alias("streak_start"),
        )
    )


def trending_pages(fact: DataFrame, k: int = REPORT_SIZE) -> DataFrame:
    """Return each domain's top pages by day-over-day view gain, if the previous day has traffic."""
    valid_views = select_valid_views(fact)
    active_days = (
        valid_views.select("date").distinct().select(clock.epoch_day().alias("day"))
    )
    previous_day_window = (
        Window.partitionBy(*PAGE_KEY).orderBy("day").rangeBetween(-1, -1)
    )
    gains = (
        sum_views_by(valid_views, "date", *PAGE_KEY)
        .withColumn("day", clock.epoch_day())
        .withColumn(
            "previous_views", zeroifnull(F.sum("views").over(previous_day_window))
        )
        .withColumn("gain", col("views") - col("previous_views"))
        .filter(col("gain") > 0)
        .join(
            broadcast_calendar_table(filter_with_predecessor(active_days)),
            "day",
            "left_semi",
        )
    )
    return top_k(gains, ["date", "domain"], [desc("gain"), "page"], k).select(
        "date", "domain", "rank", "page", "views", "previous_views", "gain"
    )


def _rank_hourly_pages(valid_views: DataFrame, k: int) -> DataFrame:
    ranked = top_k_by_views(
        sum_views_by(valid_views, *HOUR_KEY, *PAGE_KEY), [*HOUR_KEY, "domain"], k
    )
    return ranked.select(clock.epoch_hour().alias("epoch_hour"), *PAGE_KEY, "rank")
