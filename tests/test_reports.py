import csv

import pytest

from tests.helpers import (
    bag,
    make_blacklist_df,
    make_fact_df,
    files_under,
    make_df,
    make_ledger_df,
    to_local_path,
)
from viewtally import schemas
from viewtally.jobs.prepare import import_tables
from viewtally.jobs.publish import publish_reports, refresh_stale_reports
from viewtally.operators.blacklist import drop_blacklisted
from viewtally.operators.joins import BROADCAST_SETTING
from viewtally.operators.reports import (
    limit_by_domain_desc,
    page_totals,
    top_pages_per_domain,
)
from viewtally.sources.reports import HEADER, read_reports

HOUR = (20210501, 7)
COLUMNS = ("domain", "page", "total_page_count")


@pytest.fixture
def small_hour(spark):
    rows = [
        ("en", "Alpha", 10),
        ("en", "Alpha", 5),
        ("en", "Beta", 15),
        ("en", "Gamma", 1),
    ]
    rows += [
        ("en", "Home", 900),
        ("de", "Home", 800),
        ("de", "Delta", 7),
        ("zu", "Omega", 2),
    ]
    return make_fact_df(spark, [(*HOUR, *row) for row in rows])


def test_per_domain_and_overall_limits_select_different_rows(spark, small_hour):
    totals_df = page_totals(
        drop_blacklisted(small_hour, make_blacklist_df(spark, "Home", "Home"))
    )
    assert bag(top_pages_per_domain(totals_df, k=1), *COLUMNS) == bag(
        [("de", "Delta", 7), ("en", "Alpha", 15), ("zu", "Omega", 2)]
    )
    assert bag(limit_by_domain_desc(totals_df, k=2), *COLUMNS) == bag(
        [("zu", "Omega", 2), ("en", "Alpha", 15)]
    )


@pytest.mark.parametrize("broadcast_bytes", ["1000000", "0"])
def test_blacklist_rules_apply_with_and_without_broadcast(
    spark, configure, broadcast_bytes
):
    configure({BROADCAST_SETTING: broadcast_bytes})
    allowed_rows = [
        (*HOUR, "en", "home", 1),
        (*HOUR, "en", None, 1),
        (*HOUR, "en", None, 1),
    ]
    other_domain_rows = [
        (*HOUR, domain, "Home", n) for n in range(50) for domain in ("de", None)
    ]
    fact_df = make_fact_df(
        spark,
        allowed_rows
        + other_domain_rows
        + [(*HOUR, "en", "Home", n) for n in range(50)],
    )
    blacklist_df = make_df(
        spark,
        schemas.BLACKLIST_SCHEMA,
        [("en", "Home"), ("en", None), (None, "Home")] * 2,
    )
    assert bag(drop_blacklisted(fact_df, blacklist_df)) == bag(allowed_rows)
    assert bag(drop_blacklisted(fact_df, blacklist_df, on=("domain", "page"))) == bag(
        allowed_rows + other_domain_rows
    )


def test_report_files_match_csv_format_and_round_trip(spark, tmp_path):
    pages = [
        'say "hi"',
        "a,b",
        "",
        None,
        " A\\B\t",
        "two\nlines\r",
        "\\N",
        "🦉" * 9000,
        '"' * 9000,
    ]
    rows = [("en", page, 20 - i) for i, page in enumerate(pages)]
    rows = [("", "First", 1), *rows, ("en", "Unknown", None), (None, "Last", 99)]
    hours_df = make_df(spark, schemas.HOURS_SCHEMA, [HOUR, (20210501, 23)])

    files_df = publish_reports(
        make_fact_df(spark, [(*HOUR, *row) for row in rows]), hours_df, tmp_path
    )

    assert {path.name for path in tmp_path.iterdir()} == {
        "20210501_7.csv",
        "20210501_23.csv",
    }
    assert (
        tmp_path / "20210501_23.csv"
    ).read_bytes() == b"page,domain,total_page_count\n"
    report_path = tmp_path / "20210501_7.csv"
    assert report_path.read_bytes().startswith(
        b'page,domain,total_page_count\nFirst,"",1\n"say ""hi""",en,20\n"a,b",en,19\n"",en,18\n'
        b',en,17\n A\\B\t,en,16\n"two\nlines\r",en,15\n\\N,en,14\n'
    )
    with report_path.open(newline="", encoding="utf-8") as csv_file:
        assert [record["page"] for record in csv.DictReader(csv_file)] == [
            r[1] or "" for r in rows
        ]
    actual_df = read_reports(files_df, tmp_path).orderBy("line_no").select(*COLUMNS)
    assert list(map(tuple, actual_df.collect())) == rows


def test_only_stale_reports_are_rewritten(spark, store):
    stale_hour, reported_hour, unloaded_hour, empty_hour = hours = [
        (20210501, hour) for hour in range(4)
    ]
    fact_df = make_fact_df(
        spark,
        [(*hour, "en", "A", 3) for hour in (stale_hour, reported_hour, unloaded_hour)],
    )
    import_tables(
        store, fact_df, make_ledger_df(spark, [stale_hour, reported_hour, empty_hour])
    )
    reports_dir = to_local_path(store.reports)
    for hour in hours:
        (reports_dir / ("%d_%d.csv" % hour)).write_text(
            f"{HEADER}\n" + "Old,en,1\n" * (hour == reported_hour)
        )
    files_before = files_under(reports_dir)

    assert bag(refresh_stale_reports(store), "file_name") == {("20210501_0.csv",): 1}

    changed_files = dict(files_under(reports_dir).items() - files_before.items())
    assert [path.read_text() for path in changed_files] == [f"{HEADER}\nA,en,3\n"]


def test_large_hour_is_aggregated_across_small_partitions(spark, tmp_path, monkeypatch):
    monkeypatch.setattr("viewtally.operators.sizing.ROWS_PER_TASK", 100)
    fact_df = make_fact_df(spark, [(*HOUR, "en", f"P{i}", i) for i in range(3000)])
    original_conf = spark.conf.getAll
    pages_per_partition = {}

    def record_partition_sizes_and_rank(totals_df):
        pages_per_partition.update(bag(totals_df.selectExpr("spark_partition_id()")))
        return top_pages_per_domain(totals_df, 1)

    publish_reports(
        fact_df,
        make_ledger_df(spark, [HOUR]),
        tmp_path,
        record_partition_sizes_and_rank,
    )

    assert max(pages_per_partition.values()) < 150
    assert [file.read_text().split()[1:] for file in tmp_path.glob("*.csv")] == [
        ["P2999,en,2999"]
    ]
    assert spark.conf.getAll == original_conf
