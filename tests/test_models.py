"""Evaluate models on held-out data or on synthetic traffic with known ground truth."""

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, pmod, when

from tests.comparison import run_sql, select
from tests.helpers import bag, make_blacklist_df, make_fact_df, hour_at, make_ledger_df
from viewtally.catalog import QUERIES
from viewtally.definitions import with_shared_ctes
from viewtally.models.blacklist_scores import score_blacklist_candidates
from viewtally.models.forecasts import (
    forecast_domain_traffic,
    forecast_page_views,
    predict_top_list_stay,
)
from viewtally.models.imputation import impute_missing_hours
from viewtally.models.popularity import fit_popularity_law
from viewtally.models.rhythms import cluster_page_rhythms
from viewtally.models.robots import estimate_human_views, top_pages_without_robots
from viewtally.sources.snapshot import Snapshot


def area_under_curve(labels: pd.Series, scores: pd.Series) -> float:
    positives = labels.sum()
    negatives = (~labels).sum()
    return (
        (scores.rank()[labels].sum() - positives * (positives + 1) / 2)
        / positives
        / negatives
    )


def to_row_multiset(pdf: pd.DataFrame, *columns: str):
    return bag(pdf[list(columns)].itertuples(index=False))


def perturb_last_day(fact_df):
    view_count = col("page_view_count")
    last_date = fact_df.agg(F.max("date")).first()[0]
    perturbed_count = when(
        col("date") == last_date, pmod(F.hash("page"), lit(9))
    ).otherwise(view_count)
    return fact_df.withColumn("page_view_count", perturbed_count)


def test_domain_forecasts_beat_mean_baseline_without_leakage(sample):
    result = forecast_domain_traffic(sample.fact, sample.ledger).toPandas()

    expected = select(
        """WITH test AS (FROM file_track WHERE date = (SELECT max(date) FROM file_track)),
           earlier AS (FROM file_track ANTI JOIN test USING (date)),
           known AS (
               SELECT domain, sum(views) / (SELECT count(*) FROM earlier) AS baseline
               FROM hourly SEMI JOIN earlier USING (date, hour) GROUP BY domain)
           SELECT domain, date, hour, coalesce(sum(views), 0)::BIGINT, baseline
           FROM (SELECT *, unnest(range(24)) AS hour FROM known)
           JOIN test USING (hour) LEFT JOIN hourly USING (domain, date, hour) GROUP BY ALL""",
        sample.folder,
    )
    reference_columns = ("domain", "date", "hour", "actual_views", "baseline_views")
    assert to_row_multiset(result, *reference_columns) == bag(expected)
    abs_error = (
        result[["predicted_views", "baseline_views"]]
        .sub(result.actual_views, axis=0)
        .abs()
        .sum()
    )
    assert abs_error.predicted_views <= 0.9 * abs_error.baseline_views
    columns = ("domain", "hour", "predicted_views")
    perturbed_result_df = forecast_domain_traffic(
        perturb_last_day(sample.fact), sample.ledger
    )
    assert bag(perturbed_result_df, *columns) == to_row_multiset(result, *columns)


def test_page_forecasts_beat_previous_day_baseline_without_leakage(sample):
    result = forecast_page_views(sample.fact).toPandas()

    expected = select(
        """SELECT domain, page, coalesce(max(views) FILTER (age = 1), 0),
                  coalesce(max(views) FILTER (age = 0), 0)
           FROM (SELECT *, max(day) OVER () - day AS age FROM daily)
           GROUP BY ALL HAVING max(age) > 0""",
        sample.folder,
    )
    assert to_row_multiset(
        result, "domain", "page", "previous_views", "actual_views"
    ) == bag(expected)
    log_views = np.log1p(result[["predicted_views", "previous_views", "actual_views"]])
    rmsle = (log_views.sub(log_views.actual_views, axis=0) ** 2).mean() ** 0.5
    assert rmsle.predicted_views < 0.95 * rmsle.previous_views
    columns = ("domain", "page", "predicted_views")
    perturbed_result_df = forecast_page_views(perturb_last_day(sample.fact))
    assert bag(perturbed_result_df, *columns) == to_row_multiset(result, *columns)


def test_top_list_predictions_meet_auc_threshold_without_leakage(sample):
    result = predict_top_list_stay(sample.fact).toPandas()

    expected = select(
        """WITH lists AS (
               SELECT *, max(day) OVER () - day AS age,
                      row_number() OVER (PARTITION BY day, domain ORDER BY views DESC, page) AS rank
               FROM daily QUALIFY rank <= 25)
           SELECT domain, page, max(rank) FILTER (age = 1), bool_or(age = 0)
           FROM lists GROUP BY ALL HAVING bool_or(age = 1)""",
        sample.folder,
    )
    assert to_row_multiset(result, "domain", "page", "rank", "stayed") == bag(expected)
    assert area_under_curve(result.stayed, result.probability) >= 0.8
    columns = ("domain", "page", "probability")
    perturbed_result_df = predict_top_list_stay(perturb_last_day(sample.fact))
    assert bag(perturbed_result_df, *columns) == to_row_multiset(result, *columns)


def test_blacklist_scores_rank_held_out_pages_without_leakage(sample):
    scores_df = score_blacklist_candidates(sample.fact, sample.new_blacklist)
    result = scores_df.toPandas()

    expected = select(
        """SELECT page, sum(views)::BIGINT, page IN (SELECT page FROM blacklist_entries)
           FROM hourly GROUP BY page""",
        sample.folder,
    )
    assert to_row_multiset(result, "page", "views", "listed") == bag(expected)
    held_out = result[result.held_out]
    assert 0.2 < len(held_out) / len(result) < 0.3
    assert area_under_curve(held_out.listed, held_out.score) >= 0.8
    train_blacklist_df = sample.new_blacklist.join(
        scores_df.where("held_out"), "page", "left_anti"
    )
    rescored_df = score_blacklist_candidates(sample.fact, train_blacklist_df).select(
        "page", "score"
    )
    assert dict(rescored_df.collect()) == pytest.approx(
        dict(zip(result.page, result.score)), abs=1e-6
    )


def test_clusters_are_compact_and_converged(sample):
    result = cluster_page_rhythms(sample.fact).toPandas()

    expected_shares = select(
        """SELECT domain, page, hour, sum(views) / sum(sum(views)) OVER page
           FROM hourly GROUP BY domain, page, hour
           WINDOW page AS (PARTITION BY domain, page) QUALIFY sum(count(*)) OVER page >= 100""",
        sample.folder,
    )
    profiles = np.stack(result.profile)
    assert {
        (result.domain[row], result.page[row], hour): profiles[row, hour]
        for row, hour in zip(*profiles.nonzero())
    } == pytest.approx({share[:3]: share[3] for share in expected_shares})
    clusters, assignments = np.unique(result.cluster, return_inverse=True)
    centroids = np.stack(
        [profiles[result.cluster == cluster].mean(axis=0) for cluster in clusters]
    )
    distances = ((profiles[:, None] - centroids) ** 2).sum(axis=2)
    assert (
        set(clusters) <= set(range(8))
        and (distances.argmin(axis=1) == assignments).mean() >= 0.97
    )
    total_sum_of_squares = ((profiles - profiles.mean(axis=0)) ** 2).sum()
    assert (
        (profiles - centroids[assignments]) ** 2
    ).sum() <= 0.55 * total_sum_of_squares


def test_clusters_separate_synthetic_traffic_patterns(spark, patterned_folder):
    result = QUERIES["cluster_page_rhythms"](spark, patterned_folder).toPandas()
    true_labels = result.page.str.extract(r"(\d+|tools)", expand=False)
    assert (
        true_labels.nunique() == 4
        and (true_labels.groupby(result.cluster).nunique() == 1).all()
    )


def test_imputation_is_exact_when_traffic_follows_the_model(spark):
    def compute_views(offset):
        return (1 + offset // 24) * (3 + offset % 24)

    missing_day = set(range(48, 72))
    unobserved_hour = {7, 31, 79}
    gaps = {3, 40, 41} | missing_day | unobserved_hour
    loaded_offsets = [offset for offset in range(96) if offset not in gaps]
    rows = [
        (*hour_at(offset), "en", "A", compute_views(offset))
        for offset in loaded_offsets[2:]
    ]
    rows += [(*hour_at(offset), "rare", "A", 5) for offset in loaded_offsets[10:]]
    rows += [(*hour_at(3), "en", "Leftover", 999), (*hour_at(9), "en", None, 999)]

    imputed_df = impute_missing_hours(
        make_fact_df(spark, rows), make_ledger_df(spark, map(hour_at, loaded_offsets))
    )

    expected = {
        ("en", *hour_at(gap)): compute_views(gap) if gap in (3, 40, 41) else None
        for gap in gaps
    }
    assert {
        row[:3]: row.estimated_views for row in imputed_df.collect()
    } == pytest.approx(expected)


def test_imputation_returns_no_rows_when_ledger_has_no_gaps(spark):
    hours = [hour_at(0), hour_at(1)]
    fact_df = make_fact_df(spark, [(*hour, "en", "A", 1) for hour in hours])
    assert impute_missing_hours(fact_df, make_ledger_df(spark, hours)).collect() == []


def test_imputation_matches_poisson_regression(sample):
    result = impute_missing_hours(sample.fact, sample.ledger).toPandas()
    totals_sql = "SELECT domain, date, hour, sum(views)::INT AS views FROM loaded_hourly GROUP BY ALL"
    observed = run_sql(with_shared_ctes(totals_sql), sample.folder).to_pandas()

    hour_counts = observed.domain.value_counts()
    assert set(result.domain) == set(
        hour_counts.index[hour_counts >= 0.9 * sample.ledger.count()]
    )
    for domain, gaps in result.groupby("domain"):
        train = observed[observed.domain == domain]
        features = pd.concat([train, gaps])[["date", "hour"]].astype(str)
        x_train, x_gaps = np.split(
            pd.get_dummies(features).to_numpy(float), [len(train)]
        )
        weights = np.linalg.lstsq(x_train, np.log(train.views))[0]
        for _ in range(60):
            fitted = np.exp(x_train @ weights)
            step = np.linalg.lstsq(
                x_train.T * fitted @ x_train, x_train.T @ (train.views - fitted)
            )[0]
            weights += step / max(1, np.abs(step).max())
        assert gaps.estimated_views.tolist() == pytest.approx(
            np.exp(x_gaps @ weights), rel=1e-8
        )


def test_popularity_fit_assigns_consecutive_ranks_to_long_tail_ties(spark):
    counts = [max(1, 500 // rank) for rank in range(1, 10_000)]
    rows = [(*hour_at(0), "en", f"Page_{n}", count) for n, count in enumerate(counts)]
    rows += [(*hour_at(0), "flat", f"Page_{n}", 2) for n in range(20)]
    slope, intercept = np.polyfit(np.log(np.arange(1, 10_000)), np.log(counts), 1)
    (fit,) = fit_popularity_law(make_fact_df(spark, rows)).collect()
    assert fit[1:4] == pytest.approx((len(counts), -slope, np.exp(intercept)))


def test_robot_views_are_removed_and_human_views_are_preserved(spark):
    rng = np.random.default_rng(3)
    offsets = np.arange(240)

    def simulate_views(mean, peak_hour=15):
        return rng.poisson(
            mean * (1 + 0.7 * np.cos((offsets - peak_hour) * np.pi / 12))
        )

    zero_views = np.zeros(len(offsets), int)
    human_series = {f"Article_{n}": simulate_views(5 + n) for n in range(30)}
    human_series |= {
        "Other_zone": simulate_views(60, 3),
        "Listed_but_read": simulate_views(80),
        "Mixed": simulate_views(50),
    }
    human_series |= {
        "Robot": zero_views,
        "Listed_robot": zero_views,
        "Robot_in_news": 900 * (offsets == 100),
    }
    robot_rates = {"Mixed": 100, "Robot": 400, "Listed_robot": 3, "Robot_in_news": 400}
    rows = [
        (*hour_at(offset), "en", page, int(count))
        for page, views in human_series.items()
        for offset, count in enumerate(
            views + rng.poisson(robot_rates.get(page, 0), len(offsets))
        )
    ]
    rows += [(*hour_at(0), "en", None, 999), (*hour_at(999), "en", "Leftover", 9)]
    tables = (
        make_fact_df(spark, rows),
        make_ledger_df(spark, map(hour_at, range(len(offsets)))),
        make_blacklist_df(
            spark, "Listed_robot", "Listed_but_read", "Listed_but_read", None
        ),
    )

    estimates = (
        estimate_human_views(*tables)
        .toPandas()
        .groupby("page")[["views", "human_views"]]
    )
    for page, (views, human_views) in estimates.sum().iterrows():
        assert human_views == pytest.approx(
            human_series[page].sum(), abs=0.15 * views
        ), page
    top_pages = (
        top_pages_without_robots(*tables, k=1)
        .toPandas()
        .set_index(["date", "hour"])
        .page
    )
    assert top_pages[hour_at(100)] == "Robot_in_news"
    assert top_pages.str.contains("obot").sum() == 1
    assert (
        top_pages.sort_index().values == pd.DataFrame(human_series).idxmax(axis=1)
    ).mean() >= 0.9


def test_synthetic_robots_are_detected_without_blacklist(spark, patterned_folder):
    snapshot = Snapshot(spark, patterned_folder)
    estimates = estimate_human_views(
        snapshot.fact, snapshot.ledger, make_blacklist_df(spark)
    ).toPandas()
    busy_pages = (
        estimates.groupby("page")[["views", "human_views"]].sum().query("views >= 500")
    )
    mostly_automated = busy_pages.index[busy_pages.human_views < busy_pages.views / 2]
    assert set(mostly_automated) == {"tools/1.php", "tools/2.php", "tools/3.php"}


@pytest.mark.parametrize(
    ("name", "column", "highest"),
    [
        ("forecast_domain_traffic", "predicted_views", 1e30),
        ("forecast_page_views", "predicted_views", 1e30),
        ("impute_missing_hours", "estimated_views", 1e30),
        ("predict_top_list_stay", "probability", 1),
        ("score_blacklist_candidates", "score", 1),
        ("top_pages_without_robots", "robot_share", 1),
        ("cluster_page_rhythms", "cluster", 7),
    ],
)
def test_model_outputs_are_in_range_for_edge_case_rows(
    spark, odd_folder, name, column, highest
):
    values = QUERIES[name](spark, odd_folder).toPandas()[column]
    assert len(values) and values.between(0, highest).all()


def test_models_return_fallback_predictions_without_training_data(spark):
    fact_df = make_fact_df(
        spark, [(*hour_at(0), "en", "A", 9), (*hour_at(25), "en", "A", 4)]
    )
    ledger_df = make_ledger_df(spark, [hour_at(0), hour_at(25)])
    assert forecast_page_views(fact_df).first().predicted_views == pytest.approx(9)
    assert forecast_domain_traffic(
        fact_df, ledger_df
    ).first().predicted_views == pytest.approx(9)
    assert 0.5 < predict_top_list_stay(fact_df).first().probability < 1
    assert (
        score_blacklist_candidates(fact_df, make_blacklist_df(spark)).first().score == 0
    )


@pytest.mark.parametrize(
    ("model", "column"),
    [(forecast_page_views, "predicted_views"), (predict_top_list_stay, "probability")],
)
def test_training_includes_oldest_date_outside_forecast_lookback_window(
    spark, sample_folder, model, column
):
    fact_df = Snapshot(spark, sample_folder).fact
    view_count = col("page_view_count")
    is_oldest = col("date") == fact_df.agg(F.min("date")).first()[0]
    perturbed_count = when(
        is_oldest & (view_count > 0), 1 + pmod(F.hash("page"), lit(99))
    ).otherwise(view_count)
    original_total, perturbed_total = (
        model(df, history_days=2).agg(F.sum(column)).first()[0]
        for df in (fact_df, fact_df.withColumn("page_view_count", perturbed_count))
    )
    assert perturbed_total != pytest.approx(original_total, rel=1e-4)


def test_page_forecast_fits_small_training_set(spark):
    rows = [(*hour_at(24 * day), "en", "A", 2 ** (day + 4) - 1) for day in range(5)]
    assert forecast_page_views(make_fact_df(spark, rows)).first().predicted_views > 200


@pytest.mark.parametrize(("strong", "weak"), [(10**6, 1), (10**5, 2), (2 * 10**9, 1)])
def test_imputation_is_exact_for_ill_conditioned_input(spark, strong, weak):
    rows = [
        (*hour_at(offset), "en", "A", n)
        for offset, n in [(0, strong), (1, weak), (25, strong)]
    ]
    imputed_df = impute_missing_hours(
        make_fact_df(spark, rows), make_ledger_df(spark, [row[:2] for row in rows])
    )
    (gap,) = imputed_df.dropna().collect()
    assert gap[1:] == (*hour_at(24), pytest.approx(strong**2 / weak, rel=1e-9))
