"""One-day-ahead forecasts, backtested against actuals for the latest day."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_min,
    array_remove,
    avg,
    coalesce,
    col,
    collect_list,
    count,
    explode,
    expm1,
    get,
    greatest,
    least,
    lit,
    log,
    log1p,
    map_from_entries,
    median,
    sequence,
    size,
    sqrt,
    struct,
    transform,
    try_element_at,
    when,
    zeroifnull,
)

from viewtally.functions import clock
from viewtally.models.linear import fit_linear_predictor, logistic
from viewtally.operators.ranking import REPORT_SIZE, top_k_by_views
from viewtally.operators.views import (
    get_hourly_domain_views,
    get_latest_epoch_day,
    select_valid_views,
    sum_views_by,
)
from viewtally.schemas import HOUR_KEY, PAGE_KEY
from viewtally.storage.scratch import materialize

HISTORY_DAYS = 7


def forecast_domain_traffic(fact: DataFrame, ledger: DataFrame) -> DataFrame:
    """Forecast each domain's views for every loaded hour of the ledger's latest date.

    The forecast is the product of three medians over earlier dates, which are robust to spikes and
    outages: the domain's weekday or weekend level; its level-adjusted views for that hour of day;
    and the previous day's damped deviation from both. ``baseline_views``, the historical hourly
    mean, is included for comparison.
    """

    def domain_median(value: Column, *partition_cols: str) -> Column:
        return median(value).over(Window.partitionBy("domain", *partition_cols))

    age = get_latest_epoch_day(ledger) - clock.epoch_day()
    one = lit(1.0)
    past_views = col("past")
    ratio = col("ratio")
    level = col("level")
    baseline = col("baseline_views")
    hourly_median = coalesce(domain_median(past_views / level, "hour"), baseline)
    drift = coalesce(domain_median(when(age == 1, ratio / level)), one)
    return (
        get_hourly_domain_views(fact, ledger)
        .withColumns(
            {"past": when(age > 0, col("views")), "weekend": clock.is_weekend()}
        )
        .withColumn(
            "baseline_views", avg(past_views).over(Window.partitionBy("domain"))
        )
        .withColumn("ratio", (past_views + 1) / (domain_median(past_views, "hour") + 1))
        .withColumn("level", coalesce(domain_median(ratio, "weekend"), one))
        .withColumn("predicted_views", level * hourly_median * sqrt(drift))
        .filter((age == 0) & (baseline > 0))
        .withColumnRenamed("views", "actual_views")
        .select("domain", *HOUR_KEY, "actual_views", baseline, "predicted_views")
    )


def forecast_page_views(fact: DataFrame, history_days: int = HISTORY_DAYS) -> DataFrame:
    """Forecast each known page's views on the latest date from the prior ``history_days`` days.

    A single regression on log views is trained on all pages and all earlier dates. It captures
    mean reversion after both noise on low-traffic pages and spikes on high-traffic pages. If there
    is too little training data, the forecast is the geometric mean of the page's history.
    """
    valid_views = select_valid_views(fact)
    views_with_age = valid_views.withColumn(
        "age", get_latest_epoch_day(valid_views) - clock.epoch_day()
    )
    views_by_age = map_from_entries(collect_list(struct("age", "views")))
    pages = materialize(
        sum_views_by(views_with_age, *PAGE_KEY, "age")
        .groupBy(*PAGE_KEY)
        .agg(views_by_age.alias("by_age"), F.max("age").alias("oldest"))
        .filter(col("oldest") > 0)
    )
    max_age = pages.agg(zeroifnull(F.max("oldest"))).first()[0]

    def get_views_at(age: Column) -> Column:
        return zeroifnull(try_element_at("by_age", age))

    def build_examples(age: Column) -> DataFrame:
        known_pages = pages.withColumn("age", age).filter(col("oldest") > col("age"))
        num_days = least(max_age - col("age"), lit(history_days))
        history = transform(
            sequence(col("age") + 1, col("age") + num_days), get_views_at
        )
        return known_pages.select(
            *PAGE_KEY, get_views_at(col("age")).alias("views"), history.alias("past")
        )

    num_days = size("past")
    previous_views = get("past", 0)
    mean = aggregate("past", lit(0.0), lambda acc, views: acc + views) / num_days
    mean_log = (
        aggregate("past", lit(0.0), lambda acc, views: acc + log1p(views)) / num_days
    )
    features = [
        log1p(previous_views),
        log1p(mean),
        log1p(array_min("past")),
        mean_log,
        size(array_remove("past", 0)) / num_days,
    ]
    train_df = build_examples(explode(sequence(lit(1), "oldest")))
    predictor = fit_linear_predictor(train_df, log1p("views"), features, "gaussian")
    predicted_views = expm1(
        greatest(mean_log if predictor is None else predictor, lit(0.0))
    )
    return build_examples(lit(0)).select(
        *PAGE_KEY,
        previous_views.alias("previous_views"),
        col("views").alias("actual_views"),
        predicted_views.alias("predicted_views"),
    )


def predict_top_list_stay(
    fact: DataFrame, k: int = REPORT_SIZE, history_days: int = HISTORY_DAYS
) -> DataFrame:
    """Predict the ``probability`` that a page in the prior day's top k is in the latest day's.

    ``stayed`` holds the actual outcome. A logistic regression is trained on all earlier pairs of
    consecutive days, using a page's views, its rolling statistics over ``history_days`` and the
    top-k view cutoff. If there is too little training data, the odds fall back to the ratio of the
    page's mean views to that cutoff.
    """
    valid_views = select_valid_views(fact)
    day = col("day")
    first_day, test_day = valid_views.agg(
        *(zeroifnull(clock.epoch_day(agg_func("date"))) for agg_func in (F.min, F.max))
    ).first()
    page_window = Window.partitionBy(*PAGE_KEY).orderBy("day")
    rolling_window = page_window.rangeBetween(1 - history_days, 0)
    window_days = least(day - first_day + 1, lit(history_days))
    daily_views = sum_views_by(
        valid_views, clock.epoch_day().alias("day"), *PAGE_KEY
    ).withColumns(
        {
            "mean_views": F.sum("views").over(rolling_window) / window_days,
            "active_share": count("*").over(rolling_window) / window_days,
        }
    )
    cutoff_views = F.max(when(col("rank") == k, col("views")).otherwise(0))
    daily_top_k = materialize(
        top_k_by_views(daily_views, ["day", "domain"], k)
        .withColumn("bar", cutoff_views.over(Window.partitionBy("day", "domain")))
        .withColumn("stayed", count("*").over(page_window.rangeBetween(1, 1)) > 0)
    )

    margin = log1p("mean_views") - log1p("bar")
    features = [
        margin,
        log("views"),
        log("mean_views"),
        col("active_share"),
        log("rank"),
    ]
    train_df = daily_top_k.filter(day <= test_day - 2)
    predictor = fit_linear_predictor(train_df, col("stayed"), features, "binomial")
    probability = logistic(margin if predictor is None else predictor).alias(
        "probability"
    )
    return daily_top_k.filter(day == test_day - 1).select(
        *PAGE_KEY, "rank", "stayed", probability
    )
