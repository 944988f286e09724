import math
from collections import Counter

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import length

from tests.comparison import select
from tests.helpers import bag
from viewtally.analytics import queries
from viewtally.analytics.sketches import DistinctPageSketches, sample_pages_by_views
from viewtally.sources.snapshot import Snapshot


@pytest.mark.parametrize("data", ["sample_folder", "odd_folder"])
def test_approx_distinct_pages_is_within_tolerance_for_all_grouping_sets(
    spark, request, data
):
    folder = request.getfixturevalue(data)
    counts_sql = "SELECT date, domain, count(DISTINCT page) FROM hourly GROUP BY CUBE (date, domain)"
    exact_counts = {
        (date, domain): pages for date, domain, pages in select(counts_sql, folder)
    }
    estimates = {
        row[:2]: row[2]
        for row in queries.approx_distinct_pages(spark, folder).collect()
    }
    assert estimates == pytest.approx(exact_counts, rel=0.03)


def test_sketches_have_bounded_size_and_merge_across_dates(spark, tmp_path):
    def make_daily_df(date, first_page):
        pages_df = spark.range(first_page, first_page + 100_000)
        literal_exprs = (
            f"{date} AS date",
            "0 AS hour",
            "'en' AS domain",
            "1 AS page_view_count",
        )
        return pages_df.selectExpr("string(id) AS page", *literal_exprs)

    sketches = DistinctPageSketches(spark, tmp_path)
    sketches.update(make_daily_df(20210501, 0).union(make_daily_df(20210502, 50_000)))
    sketches.update(make_daily_df(20210503, 100_000))

    assert sketches.table.read().agg(F.max(length("sketch"))).first()[0] < 17_000
    total_df = sketches.estimates(first_date=20210502).filter(
        "date IS NULL AND domain IS NULL"
    )
    assert total_df.first().approx_pages == pytest.approx(150_000, rel=0.03)


@pytest.mark.parametrize("data", ["sample_folder", "odd_folder"])
def test_sample_matches_inclusion_probabilities_regardless_of_row_order(
    spark, request, data
):
    snapshot = Snapshot(spark, request.getfixturevalue(data))
    population = select(
        """SELECT date, domain, page, least(1, 1000 * views / sum(views) OVER (PARTITION BY date))
           FROM daily""",
        snapshot.folder,
    )
    probabilities = {row[:3]: row[3] for row in population}

    sampled_rows = sample_pages_by_views(snapshot.fact).collect()

    for row in sampled_rows:
        assert row.probability == pytest.approx(probabilities[row[:3]])
        assert row.weighted_views == pytest.approx(row.views / row.probability)
    assert {key for key, p in probabilities.items() if p == 1} <= {
        row[:3] for row in sampled_rows
    }
    random_sample_counts = Counter(
        row.date for row in sampled_rows if row.probability < 1
    )
    for date in {key[0] for key in probabilities}:
        expected = sum(
            p for key, p in probabilities.items() if key[0] == date and p < 1
        )
        assert abs(random_sample_counts[date] - expected) <= 4 * math.sqrt(expected) + 1
    assert bag(sample_pages_by_views(snapshot.fact.repartition(5))) == bag(sampled_rows)
