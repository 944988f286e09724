"""Test analytics parameters and boundary conditions on inputs small enough to verify by hand."""

import random
from collections import Counter

import pytest

from tests.helpers import bag, make_fact_df, hour_at, make_ledger_df
from viewtally.analytics.anomalies import flat_traffic_suspects, page_view_spikes
from viewtally.analytics.titles import canonical_title_totals, top_title_words
from viewtally.analytics.top_lists import top_pages_for_range, top_pages_rolling_day
from viewtally.analytics.traffic import traffic_concentration


def make_fact_from_offsets(spark, rows):
    return make_fact_df(
        spark, [(*hour_at(offset), "en", page, count) for offset, page, count in rows]
    )


def make_ledger_from_offsets(spark, offsets):
    return make_ledger_df(spark, map(hour_at, offsets))


def test_range_includes_last_hour_and_excludes_unloaded_hours(spark):
    fact_df = make_fact_from_offsets(
        spark, [(offset, "A", 2**offset) for offset in range(20, 28)]
    )
    ledger_df = make_ledger_from_offsets(spark, set(range(30)) - {24})
    result_df = top_pages_for_range(fact_df, ledger_df, hours=4, last=hour_at(25))
    assert bag(result_df) == {("en", 1, "A", 2**22 + 2**23 + 2**25, 3): 1}


@pytest.mark.parametrize("k", [1, 3])
def test_rolling_window_pruning_preserves_top_k(spark, k):
    rng = random.Random(k)
    offsets = [offset for offset in range(120) if not 40 <= offset < 62]
    rows = [
        (rng.choice(offsets), rng.choice("ABCDEFGHIJ"), rng.choice([1, 1, 9]))
        for _ in offsets
    ]
    expected = []
    for end in {row[0] for row in rows}:
        window_totals = Counter()
        for offset, page, count in rows:
            window_totals[page] += count * (end - 24 < offset <= end)
        top_pages = sorted(
            (+window_totals).items(), key=lambda entry: (-entry[1], entry[0])
        )[:k]
        expected += [
            (*hour_at(end), "en", rank, *entry)
            for rank, entry in enumerate(top_pages, 1)
        ]
    assert bag(top_pages_rolling_day(make_fact_from_offsets(spark, rows), k)) == bag(
        expected
    )


def test_concentration_matches_pairwise_gini_definition(spark):
    counts = [100, 30, 30, 5, 5] + [1] * 30
    fact_df = make_fact_from_offsets(
        spark, [(0, f"Page_{n}", count) for n, count in enumerate(counts)]
    )
    gini = sum(abs(a - b) for a in counts for b in counts) / (2 * 35 * 200)
    assert traffic_concentration(fact_df).first()[2:] == pytest.approx(
        (35, 200, 0.95, 3, 30, gini)
    )


def test_detects_spike_at_exactly_five_times_baseline(spark):
    rows = [(0, "Exact", 120), (12, "Exact", 50), (0, "Short", 121), (12, "Short", 50)]
    rows += [(12, "New", 50), (12, "Small", 49), (11, "Too_early", 999)]
    result_df = page_view_spikes(
        make_fact_from_offsets(spark, rows), make_ledger_from_offsets(spark, range(13))
    )
    assert bag(result_df, "page", "baseline") == bag([("Exact", 10.0), ("New", 0.0)])


def test_max_to_min_ratio_of_exactly_two_counts_as_flat(spark):
    rows = [(0, "Exact", 200), (1, "Exact", 400), (0, "Over", 200), (1, "Over", 401)]
    ledger_df = make_ledger_from_offsets(spark, [0, 1, 24, 25, 48, 49])
    result_df = flat_traffic_suspects(
        make_fact_from_offsets(spark, [*rows, (0, "Sleeps", 900)]), ledger_df
    )
    assert bag(result_df, "page") == {("Exact",): 1}


def test_titles_are_percent_decoded_once_and_only_if_all_escapes_are_valid(spark):
    titles = {
        **dict.fromkeys(
            ["Café", "Cafe\N{COMBINING ACUTE ACCENT}", "Caf%c3%A9"], "Café"
        ),
        **dict.fromkeys(["A B", "A%20B", "A_B"], "A_B"),
        **{page: page for page in ("A+B", "%41%", "%41%FF", "%ED%A0%80", "%+1", "")},
        "%2541": "%41",
    }
    result_df = canonical_title_totals(
        make_fact_from_offsets(spark, [(0, page, 1) for page in titles])
    )
    assert dict(result_df.select("title", "spellings").collect()) == Counter(
        titles.values()
    )


def test_words_are_lowercased_individually_and_deduplicated_per_title(spark):
    fact_df = make_fact_from_offsets(
        spark, [(0, "ΟΔΟΣ.Α_İz", 1), (0, "Go_go-GO_3½", 2), (0, "_🦉_", 4)]
    )
    expected = {"οδος": 1, "α": 1, "İz".lower(): 1, "go": 2, "3½": 2}
    assert dict(top_title_words(fact_df).select("word", "views").collect()) == expected
