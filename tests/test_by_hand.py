"""Hand-computed test cases that catch errors shared by the code and its SQL definitions.

Hour 0 is midnight on Saturday, 1 May 2021.
"""

import json
from datetime import datetime, timedelta

import pytest

from tests.helpers import (
    bag,
    make_blacklist_df,
    dump_name,
    make_fact_df,
    make_df,
    hour_at,
    make_ledger_df,
)
from viewtally import schemas
from viewtally.analytics import anomalies, sketches, titles, top_lists, traffic
from viewtally.jobs.corrections import diff_corrected_hours
from viewtally.operators import reports
from viewtally.operators.blacklist import blacklist_impact
from viewtally.plans.audit import find_load_gaps, request_coverage
from viewtally.plans.pending import loaded_files
from viewtally.plans.requests import resolve_ranges

SATURDAY, SUNDAY = 20210501, 20210502
INVALID_ROWS = [
    (0, None, "A", 9),
    (0, "en", None, 9),
    (0, "en", "A", None),
    (0, "en", "A", -9),
]


def at(offset: int) -> datetime:
    return datetime(2021, 5, 1) + timedelta(hours=offset)


@pytest.fixture
def fact(spark):
    """Return a factory that builds a fact DataFrame from (hour offset, domain, page, count) rows.

    The factory appends INVALID_ROWS, which every analysis should exclude.
    """
    return lambda *rows: make_fact_df(
        spark, [(*hour_at(h), *rest) for h, *rest in [*rows, *INVALID_ROWS]]
    )


@pytest.fixture
def ledger(spark):
    return lambda *offsets: make_ledger_df(spark, map(hour_at, offsets))


@pytest.fixture
def ranges(spark):
    """Resolve four requests: spanning midnight, ending at midnight, empty and invalid."""
    fields = ("start_date", "start_hour", "end_date", "end_hour")
    spans = [
        (*hour_at(start), *hour_at(end)) for start, end in [(22, 26), (23, 24), (5, 5)]
    ]
    confs = [*(json.dumps(dict(zip(fields, span))) for span in spans), "[]"]
    requests = [(request_id, at(99), conf) for request_id, conf in enumerate(confs)]
    return resolve_ranges(make_df(spark, schemas.REQUESTS_SCHEMA, requests))


def test_daily_top_25_breaks_ties_by_title_and_earliest_peak_hour(fact):
    tied_rows = [(hour, "en", f"P{i:02d}", 1) for i in range(26) for hour in (23, 7)]
    daily_df = top_lists.top_pages_daily(fact(*tied_rows, (24, "en", "P25", 5)))
    expected_saturday = [
        (SATURDAY, "en", i + 1, f"P{i:02d}", 2, 1 / 26, 7) for i in range(25)
    ]
    assert bag(daily_df) == bag(
        [*expected_saturday, (SUNDAY, "en", 1, "P25", 5, 1.0, 0)]
    )


def test_title_and_site_rankings_aggregate_across_domains(fact):
    fact_df = fact(
        (0, "en", "A", 3), (0, "en.m", "A", 3), (0, "en.mu", "A", 1), (0, "en", "B", 5)
    )
    assert bag(top_lists.top_titles_across_domains(fact_df, k=1)) == bag(
        [(SATURDAY, 0, 1, "A", 7, 3, "en", 3)]
    )
    assert bag(top_lists.top_pages_per_site(fact_df).drop("date", "hour")) == bag(
        [("en", 1, "A", 6, 3), ("en", 2, "B", 5, 0), ("en.mu", 1, "A", 1, 0)]
    )


def test_top_lists_are_compared_across_midnight_but_not_across_gaps(fact):
    fact_df = fact(
        *[
            (23, "en", "A", 2),
            (23, "en", "B", 1),
            (24, "en", "B", 2),
            (24, "en", "C", 1),
        ],
        *[(26, "en", "A", 1), (26, "en", "B", 1)],
    )
    assert bag(top_lists.top_list_changes(fact_df).drop("date", "domain")) == bag(
        [(0, "A", None, 1, "left"), (0, "B", 1, 2, "up"), (0, "C", 2, None, "entered")]
    )
    assert bag(top_lists.top_list_streaks(fact_df).drop("domain")) == bag(
        [("A", 2, 1, 1, at(23)), ("B", 3, 1, 2, at(23)), ("C", 1, 2, 1, at(24))]
    )


def test_trends_and_cohorts_use_calendar_days(fact):
    fact_df = fact(
        (23, "en", "A", 4), (5, "en", "B", 9), (24, "en", "A", 6), (72, "en", "B", 50)
    )
    assert bag(top_lists.trending_pages(fact_df)) == {
        (SUNDAY, "en", 1, "A", 6, 4, 2): 1
    }
    assert bag(
        traffic.page_cohort_retention(fact_df).drop("domain", "first_date")
    ) == bag([(0, 2, 2, 13, 1.0), (1, 2, 1, 6, 0.5), (3, 2, 1, 50, 0.5)])


def test_rollup_counts_distinct_pages_per_level(fact):
    fact_df = fact(
        (0, "en", "A", 1), (1, "en", "A", 2), (24, "en", "A", 4), (24, "de", "A", 8)
    )
    rollup_df = traffic.traffic_rollup(fact_df).filter("hour IS NULL").drop("hour")
    assert bag(rollup_df.filter("level != 'day_domain'")) == bag(
        [
            ("total", None, None, 15, 2),
            ("domain", None, "en", 7, 1),
            ("domain", None, "de", 8, 1),
            ("day", SATURDAY, None, 3, 1),
            ("day", SUNDAY, None, 12, 2),
        ]
    )


def test_loaded_hours_are_zero_filled_and_unloaded_hours_are_missing(fact, ledger):
    fact_df = fact((1, "en", "A", 1), (1, "en.m", "A", 3), (2, "en", "A", 9))
    ledger_df = ledger(0, 1, 25, 49)
    assert bag(traffic.site_hour_profile(fact_df, ledger_df).drop("site")) == bag(
        [(True, 0, 1, 0.0, None), (True, 1, 2, 2.0, 0.75), (False, 1, 1, 0.0, None)]
    )
    series = (
        traffic.page_day_series(fact_df, ledger_df).filter("domain = 'en'").collect()
    )
    assert list(map(tuple, series)) == [(SATURDAY, "en", "A", 1, [0, 1] + [None] * 22)]


def test_week_over_week_compares_only_hours_loaded_in_both_weeks(fact, ledger):
    fact_df = fact(
        (1, "en", "A", 4), (2, "en", "A", 99), (169, "en", "B", 6), (169, "de", "A", 1)
    )
    assert bag(traffic.domain_week_over_week(fact_df, ledger(1, 2, 169))) == bag(
        [(20210508, "en", 1, 6, 4, 1.5), (20210508, "de", 1, 1, 0, None)]
    )


def test_traffic_drop_flags_missing_domain_but_not_exact_quarter_of_baseline(
    fact, ledger
):
    fact_df = fact(
        *((24 * day, "en", "A", views) for day, views in enumerate([100, 100, 100, 25]))
    )
    drops_df = anomalies.domain_traffic_drops(fact_df, ledger(0, 24, 48, 72, 96))
    assert bag(drops_df) == {(20210505, 0, "en", 0, 100.0): 1}


def test_namespace_traffic_and_domain_title_overlap(fact):
    en_rows = [
        (0, "en", page, 1) for page in ("Forum:A", "Forum:B:C", "Mars:_A_History", ":A")
    ]
    other_rows = [
        (0, "de", ":A", 1),
        (9, "de", ":A", 1),
        (0, "de", "B", 1),
        (0, "fr", "C", 1),
    ]
    fact_df = fact(*en_rows, *other_rows)
    assert bag(
        titles.namespace_traffic(fact_df).filter("domain = 'en'").drop("date", "domain")
    ) == bag([("Forum", 2, 2, 0.5), ("", 2, 2, 0.5)])
    assert bag(titles.domain_title_overlap(fact_df)) == {("de", "en", 2, 4, 1, 0.2): 1}


def test_quantile_and_heavy_hitter_boundaries(fact):
    fact_df = fact(
        *((0, "en", f"P{n}", n) for n in range(1, 10)), *[(0, "en", "Top", 9)] * 5
    )
    assert bag(sketches.approx_view_quantiles(fact_df)) == bag(
        (date, "en", 10, 5, 9, 45) for date in (SATURDAY, None)
    )
    assert bag(sketches.approx_heavy_pages(fact_df, one_in=10)) == bag(
        [(SATURDAY, "Top", 45, 90), (SATURDAY, "P9", 9, 90)]
    )


def test_limited_report_orders_lines_by_domain_views_and_title(fact):
    fact_df = fact(
        (0, "zu", "B", 1), (0, "zu", "C", 2), (0, "zu", "A", 1), (0, "de", "Cut", 99)
    )
    totals_df = reports.page_totals(reports.filter_last_domains(fact_df, k=5))
    report_df = reports.with_line_numbers(reports.limit_by_domain_desc(totals_df, 5))
    lines = [
        ("A", "en", -9),
        ("C", "zu", 2),
        ("A", "zu", 1),
        ("B", "zu", 1),
        ("A", None, 9),
    ]
    assert bag(report_df.drop("date", "hour")) == bag(
        (n, *line) for n, line in enumerate(lines, 1)
    )


def test_blacklist_applies_across_domains(spark, fact):
    impact_df = blacklist_impact(
        fact((0, "en", "X", 1), (1, "en", "X", 2), (0, "de", "X", 4)),
        make_blacklist_df(spark, "X", "X", "Idle", None),
    )
    assert bag(impact_df) == bag([("X", 3, 2, 3, 4), ("Idle", 0, 0, 0, 0)])


def test_correction_diff_compares_summed_views(spark, fact, ledger):
    stored_df = fact(
        *[(1, "en", "Same", 1)] * 2, (1, "en", "Gone", 0), (1, "en", "More", 1)
    )
    corrected_rows = [(1, "en", page, 2) for page in ("Same", "More", "New", "X")]
    corrected_df = fact(*corrected_rows, (2, "en", "B", 1))
    diff_df = diff_corrected_hours(
        stored_df, corrected_df, ledger(1), make_blacklist_df(spark, "X")
    )
    assert bag(diff_df.drop("date", "hour", "domain")) == bag(
        [
            ("Gone", "removed", 0, None),
            ("More", "changed", 1, 2),
            ("New", "added", None, 2),
        ]
    )


def test_load_gap_across_midnight_reports_source_availability(spark, ledger):
    source_rows = [(*hour_at(22), 0), (*hour_at(23), 0), (*hour_at(24), 3)]
    source_df = make_df(
        spark, f"{schemas.HOURS_SCHEMA}, malformed_lines LONG", source_rows
    )
    assert bag(find_load_gaps(ledger(26, 21, 22), source_df)) == {
        (at(23), at(26), 3, 1, 1, 1): 1
    }


def test_range_ending_at_midnight_excludes_next_day(spark, fact, ledger, ranges):
    assert bag(loaded_files(ledger(3, 30, 50), ranges), "file_name", "requests") == bag(
        [(dump_name(SATURDAY, 3), 2), (dump_name(SUNDAY, 6), 1)]
    )
    fact_df = fact(*((offset, "en", "A", 2**offset) for offset in range(21, 27)))
    listing_df = make_df(
        spark,
        schemas.FILE_LISTING_SCHEMA,
        [("20210501_22.csv", 9), ("20210502_01.csv", 9)],
    )
    assert bag(
        request_coverage(ranges, fact_df, ledger(21, 23, 24, 26), listing_df)
    ) == bag([(0, 4, 2, 1, 2**23 + 2**24), (1, 1, 1, 0, 2**23), (2, 0, 0, 0, 0)])
