"""Test title variants, stories and similar pages against brute-force pairwise implementations."""

import random
from collections import Counter, defaultdict
from itertools import combinations

import numpy as np
import pytest

from tests.comparison import select
from tests.helpers import (
    bag,
    make_fact_df,
    make_df,
    hour_at,
    make_ledger_df,
    count_shuffles,
)
from viewtally.analytics.variants import title_variant_groups
from viewtally.operators.components import connected_components
from viewtally.operators.series import Timeline
from viewtally.operators.views import select_valid_views


def find_connected_components(edges) -> set[frozenset]:
    components = {}
    for a, b in edges:
        if b not in components.get(a, ()):
            merged = components.get(a, frozenset([a])) | components.get(
                b, frozenset([b])
            )
            components.update(dict.fromkeys(merged, merged))
    return set(components.values())


def summarize_groups(groups, views) -> list[tuple]:
    rows = []
    for group in groups:
        _, top_page = min(group, key=lambda page: (-views[page], page))
        total = sum(views[page] for page in group)
        rows += [(*page, views[page], top_page, len(group), total) for page in group]
    return rows


def one_edit_apart(a: str, b: str) -> bool:
    shorter, longer = sorted((a, b), key=len)
    if len(longer) - len(shorter) > 1:
        return False
    prefix_len = next(
        (i for i, (x, y) in enumerate(zip(shorter, longer)) if x != y), len(shorter)
    )
    return longer[prefix_len + 1 :] == shorter[prefix_len + (len(a) == len(b)) :]


def brute_force_variant_groups(views) -> Counter:
    by_domain = defaultdict(list)
    for domain, page in views:
        by_domain[domain] += [(domain, page)] * (len(page) >= 8)
    pairs = (pair for pages in by_domain.values() for pair in combinations(pages, 2))
    return bag(
        summarize_groups(
            find_connected_components(
                p for p in pairs if one_edit_apart(p[0][1], p[1][1])
            ),
            views,
        )
    )


def compute_busy_page_correlations(folder):
    """Return total views, row indices and the correlation matrix for busy, non-constant pages."""
    hour_index = {
        ts: column
        for column, (ts,) in enumerate(select("SELECT ts FROM ledger", folder))
    }
    series = defaultdict(lambda: np.zeros(len(hour_index), int))
    for *page, ts, views in select(
        "SELECT domain, page, ts, views FROM loaded_hourly", folder
    ):
        series[tuple(page)][hour_index[ts]] = views
    busy_series = {
        page: row for page, row in series.items() if row.sum() >= 100 and np.ptp(row)
    }
    totals = {page: int(row.sum()) for page, row in busy_series.items()}
    return (
        totals,
        {page: n for n, page in enumerate(busy_series)},
        np.corrcoef(list(busy_series.values())),
    )


@pytest.mark.parametrize("links_per_task", [10_000, 60])
def test_connected_components_handles_long_chains_and_hubs(spark, links_per_task):
    rng = random.Random(1)
    chain = rng.sample(range(1000), 300)
    edges = [("en", a, b) for a, b in zip(chain, chain[1:])]
    edges += [("en", 5000, 5001 + spoke) for spoke in range(100)] * 2
    edges += [("de", rng.randrange(200), rng.randrange(200)) for _ in range(90)] + [
        ("zu", 1, 1)
    ]
    edges = [(domain, str(a), str(b)) for domain, a, b in edges]
    edges_df = make_df(spark, "domain STRING, a STRING, b STRING", edges)

    components_df = connected_components(edges_df, links_per_task)

    actual = defaultdict(list)
    for domain, node, component in components_df.collect():
        actual[domain, component].append((domain, node))
    expected = find_connected_components(
        ((domain, a), (domain, b)) for domain, a, b in edges
    )
    assert sorted(map(sorted, actual.values())) == sorted(map(sorted, expected))


def test_variant_groups_match_brute_force_on_dense_and_edge_case_titles(spark):
    rng = random.Random(2)
    titles = ["".join(rng.choices("a🦉é", k=rng.randint(7, 10))) for _ in range(1200)]
    long_title = "".join(rng.choices("abcdef", k=3001))
    titles += [
        long_title,
        long_title[1:],
        long_title + "z",
        long_title[:1500] + long_title[1501:],
        f"zz{long_title}z",
        "",
        "x" * 8,
    ]
    rows = [
        (rng.choice(["en", "en", ""]), title, rng.randint(1, 3)) for title in titles
    ]
    rows += [("en", title, 1) for title in titles[-7:]]
    views = Counter()
    for domain, title, count in rows:
        views[domain, title] += count
    rows += [
        (None, "x" * 9, 1),
        ("en", None, 1),
        ("en", "x" * 9, 0),
        ("en", "x" * 9, None),
    ]

    actual_df = title_variant_groups(
        make_fact_df(spark, [(*hour_at(0), *row) for row in rows])
    )

    assert bag(actual_df) == brute_force_variant_groups(views)


def test_variant_groups_match_brute_force_on_sample(sample):
    totals_sql = "SELECT domain, page, sum(views)::BIGINT FROM hourly GROUP BY ALL"
    views = {
        (domain, page): total
        for domain, page, total in select(totals_sql, sample.folder)
    }
    assert bag(title_variant_groups(sample.fact)) == brute_force_variant_groups(views)


def test_series_uses_one_shuffle_and_preserves_large_counts(spark):
    hours = [hour_at(offset) for offset in range(3)]
    peaks = [60, 128, 40_000, 2**31 - 1]
    rows = [(*hours[0], "en", str(peak), peak) for peak in peaks * 2]
    rows += [(*hours[2], "en", str(peak), peak) for peak in peaks]
    timeline = Timeline.of(make_ledger_df(spark, hours))

    series_df = timeline.series(select_valid_views(make_fact_df(spark, rows)), 100)

    assert count_shuffles(series_df) == 1
    vectors = timeline.unit_vectors(series_df.toArrow()["points"])
    assert vectors == pytest.approx(np.array([[1, -1, 0]] * 4) / np.sqrt(2))
