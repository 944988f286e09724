"""Traffic volume, seasonality and distribution metrics."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bit_or,
    call_function,
    col,
    collect_list,
    concat_ws,
    count,
    count_if,
    explode,
    expr,
    greatest,
    least,
    lit,
    map_from_entries,
    struct,
    try_divide,
    try_element_at,
    when,
    zeroifnull,
)

from viewtally.functions import clock
from viewtally.functions.titles import is_mobile, strip_mobile_labels
from viewtally.operators.histograms import build_view_histogram
from viewtally.operators.joins import broadcast_calendar_table
from viewtally.operators.ranking import REPORT_SIZE
from viewtally.operators.views import (
    sum_views,
    select_valid_views,
    sum_views_by,
    sum_views_by_hour_of_day,
    sum_views_where,
)
from viewtally.schemas import HOUR_KEY, PAGE_KEY

_DAYS_PER_WEEK = 7


def traffic_rollup(fact: DataFrame) -> DataFrame:
    """Roll up views and exact distinct pages by hour, by day and overall, per domain and in total.

    Each page's first active hour of the day and first active hour overall are flagged. Distinct
    counts at every level are then sums of flags, which avoids a separate pass per level.
    """
    valid_views = select_valid_views(fact)
    hour_mask = col("mask")
    earlier_hours = hour_mask.bitwiseAND(clock.hour_bit() - 1)
    is_first_in_day = earlier_hours == 0
    page_counts = (
        valid_views.groupBy("date", *PAGE_KEY)
        .agg(bit_or(clock.hour_bit()).alias("mask"))
        .withColumn("first_date", F.min("date").over(Window.partitionBy(*PAGE_KEY)))
        .withColumn("hour", clock.explode_hours_of_day())
        .filter(clock.has_hour(hour_mask))
        .groupBy(*HOUR_KEY, "domain")
        .agg(
            count("*").alias("in_hour"),
            count_if(is_first_in_day).alias("first_in_day"),
            count_if(is_first_in_day & (col("date") == col("first_date"))).alias(
                "first_of_all"
            ),
        )
    )
    hourly_metrics = sum_views_by(valid_views, *HOUR_KEY, "domain").unionByName(
        page_counts, allowMissingColumns=True
    )
    page_count_aggs = (
        F.sum(name).alias(name) for name in ("in_hour", "first_in_day", "first_of_all")
    )
    by_date, by_hour, by_domain = (
        col(name).isNotNull() for name in (*HOUR_KEY, "domain")
    )
    time_grain = when(by_hour, "hour").when(by_date, "day")
    level = concat_ws(
        "_", time_grain, when(by_domain, "domain").when(~by_date, "total")
    )
    distinct_pages = when(by_hour, col("in_hour")).when(by_date, col("first_in_day"))
    grouping_sets = [
        [*time_cols, *domain_cols]
        for time_cols in (HOUR_KEY, ["date"], [])
        for domain_cols in (["domain"], [])
    ]
    return (
        hourly_metrics.groupingSets(grouping_sets, *HOUR_KEY, "domain")
        .agg(sum_views(), *page_count_aggs)
        .withColumns(
            {"level": level, "pages": distinct_pages.otherwise(col("first_of_all"))}
        )
        .select("level", *HOUR_KEY, "domain", "views", "pages")
    )


def site_hour_profile(fact: DataFrame, ledger: DataFrame) -> DataFrame:
    """Compute each site's mean views and mobile share by hour of day, for weekdays and weekends."""
    slot_key = ["weekend", "hour"]
    totals = (
        sum_views_by(select_valid_views(fact, ledger), *HOUR_KEY, "domain")
        .groupBy(
            strip_mobile_labels().alias("site"),
            clock.is_weekend().alias("weekend"),
            "hour",
        )
        .agg(
            struct(sum_views(), sum_views_where(is_mobile()).alias("mobile")).alias(
                "traffic"
            )
        )
    )
    traffic_by_slot = map_from_entries(
        collect_list(struct(struct(*slot_key), "traffic"))
    )
    loaded_hour_counts = ledger.groupBy(
        clock.is_weekend().alias("weekend"), "hour"
    ).agg(count("*").cast("int").alias("loaded_hours"))
    traffic = try_element_at("by_slot", struct(*slot_key))
    return (
        totals.groupBy("site")
        .agg(traffic_by_slot.alias("by_slot"))
        .withColumn("weekend", explode(lit([False, True])))
        .withColumn("hour", clock.explode_hours_of_day())
        .join(broadcast_calendar_table(loaded_hour_counts), slot_key)
        .select(
            "site",
            *slot_key,
            "loaded_hours",
            (zeroifnull(traffic["views"]) / col("loaded_hours")).alias("mean_views"),
            (traffic["mobile"] / traffic["views"]).alias("mobile_share"),
        )
    )


def traffic_concentration(fact: DataFrame) -> DataFrame:
    """Measure how concentrated each domain's daily views are across its pages.

    Returns the top-25 share, the minimum number of pages covering 80% of views, the single-view
    page count and the Gini coefficient. All use the view histogram to avoid sorting pages.
    """
    group_cols = ["date", "domain"]
    histogram = build_view_histogram(
        sum_views_by(select_valid_views(fact), *group_cols, "page"), group_cols
    )
    views = col("views")
    tied_pages = col("ties")
    pages_above = col("above")
    total_pages = col("size")
    total_views = col("total")

    pages_in_top = greatest(least(tied_pages, REPORT_SIZE - pages_above), lit(0))
    scaled_shortfall = greatest(4 * total_views - 5 * col("views_above"), lit(0))
    pages_needed = least(
        tied_pages, call_function("div", scaled_shortfall + 5 * views - 1, 5 * views)
    )
    # A page's views are added once per lower-ranked page and subtracted once per higher-ranked one.
    pairwise_diffs = (
        views.cast("double") * tied_pages * (total_pages - tied_pages - 2 * pages_above)
    )
    return histogram.groupBy(*group_cols).agg(
        F.max(total_pages).alias("pages"),
        F.max(total_views).alias("views"),
        (F.sum(pages_in_top * views) / F.max(total_views)).alias("top25_share"),
        F.sum(pages_needed).alias("pages_for_80"),
        F.sum(when(views == 1, tied_pages).otherwise(0)).alias("single_view_pages"),
        (F.sum(pairwise_diffs) / F.max(total_pages) / F.max(total_views)).alias("gini"),
    )


def page_day_series(fact: DataFrame, ledger: DataFrame) -> DataFrame:
    """Return 24 hourly view counts per page and day: 0 for no views, null for an unloaded hour."""
    daily_views = (
        select_valid_views(fact, ledger)
        .groupBy("date", *PAGE_KEY)
        .agg(sum_views(), sum_views_by_hour_of_day().alias("hours"))
    )
    loaded_hour_masks = ledger.groupBy("date").agg(
        bit_or(clock.hour_bit()).alias("loaded")
    )
    hours = range(clock.HOURS_PER_DAY)
    series = array(
        *(expr(f"if(bit_get(loaded, {h}) = 1, hours[{h}], NULL)") for h in hours)
    )
    return daily_views.join(broadcast_calendar_table(loaded_hour_masks), "date").select(
        "date", *PAGE_KEY, "views", series.alias("hourly_views")
    )


def domain_week_over_week(fact: DataFrame, ledger: DataFrame) -> DataFrame:
    """Compare each domain's daily views week over week, using only hours loaded on both dates."""

    def explode_week_offsets(df: DataFrame) -> DataFrame:
        exploded = df.withColumn("age", explode(lit([0, _DAYS_PER_WEEK])))
        return exploded.withColumn(
            "date", clock.epoch_day_to_date(clock.epoch_day() + col("age"))
        )

    hours_per_date = count("*").over(Window.partitionBy("date")).cast("int")
    comparable_hours = (
        explode_week_offsets(ledger)
        .groupBy(*HOUR_KEY)
        .count()
        .filter(col("count") == 2)
        .select(*HOUR_KEY, hours_per_date.alias("comparable_hours"))
    )
    return (
        explode_week_offsets(
            sum_views_by(select_valid_views(fact), *HOUR_KEY, "domain")
        )
        .join(broadcast_calendar_table(comparable_hours), HOUR_KEY)
        .groupBy("date", "domain", "comparable_hours")
        .agg(
            sum_views_where(col("age") == 0).alias("views"),
            sum_views_where(col("age") > 0).alias("previous_views"),
        )
        .withColumn("ratio", try_divide("views", "previous_views"))
    )


def page_cohort_retention(fact: DataFrame) -> DataFrame:
    """Compute daily retention for page cohorts defined by domain and first-seen date."""
    cohort_key = ["domain", "first_date"]
    days_since = clock.epoch_day() - clock.epoch_day("first_date")
    # Every page is active on its cohort's first date, so the maximum is the cohort size.
    cohort_size = F.max("active_pages").over(Window.partitionBy(*cohort_key))
    return (
        sum_views_by(select_valid_views(fact), "date", *PAGE_KEY)
        .withColumn("first_date", F.min("date").over(Window.partitionBy(*PAGE_KEY)))
        .groupBy(*cohort_key, "date")
        .agg(count("*").alias("active_pages"), sum_views())
        .select(
            *cohort_key,
            days_since.alias("days_since"),
            cohort_size.alias("cohort_pages"),
            "active_pages",
            "views",
        )
        .withColumn("retention", col("active_pages") / col("cohort_pages"))
    )
