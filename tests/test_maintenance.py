import pytest

from tests.helpers import (
    Stopped,
    bag,
    make_blacklist_df,
    make_fact_df,
    files_under,
    make_ledger_df,
    to_local_path,
    stop,
    write_dump,
)
from viewtally.jobs.blacklist import merge_blacklist_edition, purge_blacklisted_pages
from viewtally.jobs.ingest import InvalidDumpError, ingest
from viewtally.jobs.prepare import import_tables
from viewtally.jobs.publish import republish_reports, write_missing_reports
from viewtally.jobs.restore import restore_unblocked_pages
from viewtally.jobs.retention import archive_old_hours
from viewtally.sources.fetch import FetchPolicy
from viewtally.sources.reports import HEADER
from viewtally.storage.daily import DailyTotals
from viewtally.storage.tables import Table

OLD, RECENT = 20210430, 20210507


def load(spark, store, rows):
    return import_tables(
        store,
        make_fact_df(spark, rows),
        make_ledger_df(spark, {row[:2] for row in rows}),
    )


def test_blacklist_merge_deduplicates_and_is_idempotent(spark, store):
    import_tables(
        store, blacklist=make_blacklist_df(spark, "Gone", "Kept", "Kept", None)
    )
    new_blacklist_df = make_blacklist_df(spark, "Kept", "New", "New")

    changes_df = merge_blacklist_edition(store, new_blacklist_df)

    assert dict(bag(changes_df, "page", "change").keys()) == dict(
        Gone="removed", Kept="kept", New="added"
    )
    assert bag(store.blacklist.read()) == bag([("en", "Kept"), ("en", "New")])
    files_before = files_under(store.root)
    assert bag(merge_blacklist_edition(store, new_blacklist_df), "change") == {
        ("kept",): 2
    }
    assert files_under(store.root) == files_before


def test_purge_rewrites_only_partitions_with_blacklisted_pages(spark, store):
    allowed_rows = [
        (RECENT, 0, "en", "junk", 1),
        (RECENT, 0, "en", None, 1),
        (RECENT, 1, "en", "A", 1),
    ]
    blacklisted_rows = [(RECENT, 1, "de", "Junk", 5), (RECENT, 2, "en", "Junk", None)]
    archive_old_hours(
        load(
            spark, store, [*allowed_rows, *blacklisted_rows, (OLD, 0, "en", "Junk", 1)]
        )
    )
    unaffected_files = files_under(store.fact.location / f"date={RECENT}/hour=0")

    summary_df = purge_blacklisted_pages(store, make_blacklist_df(spark, "Junk"))

    assert bag(summary_df.drop("date")) == bag(
        [(0, 0, 0, 2, 2), (1, 1, 5, 1, 1), (2, 1, 0, 0, 0)]
    )
    assert (
        bag(store.fact.read()) == bag(allowed_rows) and store.archive.read().isEmpty()
    )
    files_after = files_under(store.root)
    assert unaffected_files.items() <= files_after.items()
    purge_blacklisted_pages(store, make_blacklist_df(spark, "Junk"))
    assert files_under(store.root) == files_after


@pytest.mark.parametrize("stopping_step", ["append", "vacate"])
def test_retention_recovers_from_failure_and_archives_late_data(
    spark, store, monkeypatch, stopping_step
):
    old_rows = [
        (OLD, 0, "en", "A", 1),
        (OLD, 1, "en", "A", 2),
        (OLD, 1, None, None, None),
    ]
    load(
        spark,
        store,
        [*old_rows, (20210501, 0, "en", "A", 4), (RECENT, 0, "en", "A", 8)],
    )
    original_vacate = Table.vacate

    def fail_after_first_partition(table, partitions):
        original_vacate(table, partitions[:1])
        if partitions:
            raise Stopped

    failure_stubs = {"append": stop, "vacate": fail_after_first_partition}
    with monkeypatch.context() as patch, pytest.raises(Stopped):
        patch.setattr(Table, stopping_step, failure_stubs[stopping_step])
        archive_old_hours(store)
    load(spark, store, [(OLD, 2, "en", "A", 16)])

    assert bag(archive_old_hours(store)) == bag(
        [(OLD, "archive", 2, 19), (20210501, "hourly", 1, 4), (RECENT, "hourly", 1, 8)]
    )
    files_before = files_under(store.root)
    archive_old_hours(store)
    assert write_missing_reports(store, make_ledger_df(spark, [(OLD, 0)])).isEmpty()
    assert files_under(store.root) == files_before


def test_daily_totals_merge_is_idempotent_and_skips_unaffected_dates(spark, tmp_path):
    daily = DailyTotals(spark, tmp_path)
    initial_rows = [
        (OLD, 0, "en", "A", 1),
        (RECENT, 0, "en", "A", 2),
        (RECENT, 0, "en", "B", 4),
    ]
    daily.build(
        make_fact_df(spark, initial_rows),
        make_ledger_df(spark, [(OLD, 0), (RECENT, 0)]),
    )
    unaffected_files = files_under(daily.totals.location / f"date={OLD}")
    source_df = make_fact_df(
        spark, [*initial_rows, (RECENT, 5, "en", "A", 0), (RECENT, 5, "en", "C", -8)]
    )
    ledger_df = make_ledger_df(spark, [(OLD, 0), (RECENT, 0), (RECENT, 5), (RECENT, 6)])

    daily.merge(source_df, ledger_df)
    files_after = files_under(tmp_path)
    daily.merge(source_df, ledger_df)

    assert bag(daily.read().drop("domain")) == bag(
        [
            (OLD, "A", 1, 1, "unchanged"),
            (RECENT, "A", 2, 2, "updated"),
            (RECENT, "B", 4, 1, "unchanged"),
            (RECENT, "C", -8, 1, "inserted"),
        ]
    )
    assert bag(daily.hours.read()) == bag(ledger_df, "date", "hour")
    assert (
        unaffected_files.items() <= files_after.items()
        and files_under(tmp_path) == files_after
    )


def test_republish_recovers_from_failure_after_purge(spark, store, monkeypatch):
    pages = enumerate(["Junk", "A", "Junk"])
    load(spark, store, [(RECENT, hour, "en", page, 1) for hour, page in pages])
    write_missing_reports(store, make_ledger_df(spark, [(RECENT, 0), (RECENT, 1)]))
    files_before = files_under(store.reports)
    affected_report = to_local_path(store.reports) / f"{RECENT}_0.csv"
    purge_blacklisted_pages(store, make_blacklist_df(spark, "Junk"))
    with monkeypatch.context() as patch, pytest.raises(Stopped):
        patch.setattr("viewtally.jobs.publish.publish_reports", stop)
        republish_reports(store)

    assert (
        purge_blacklisted_pages(store, make_blacklist_df(spark, "Junk"))
        .first()
        .rows_removed
        == 0
    )
    assert bag(republish_reports(store), "file_name", "cause") == {
        (affected_report.name, "purge"): 1
    }

    assert dict(files_under(store.reports).items() - files_before.items()).keys() == {
        affected_report
    }
    assert (
        affected_report.read_text() == f"{HEADER}\n"
        and republish_reports(store).isEmpty()
    )


def test_unblocked_pages_are_restored_exactly_once_after_failure(
    spark, store, tmp_path, monkeypatch
):
    month_dir = tmp_path / "2021" / "2021-05"
    policy = FetchPolicy(wait_seconds=0)
    write_dump(
        month_dir,
        RECENT,
        0,
        ["en Back 2 0", "en Back 2 0", "de Back -1 0", "en Newly 8 0"],
    )
    second_dump = write_dump(month_dir, RECENT, 1, ["en Still 1 0", "en A 4 0"])
    ingest(
        import_tables(store, blacklist=make_blacklist_df(spark, "Back", "Still", None)),
        month_dir,
    )
    merge_blacklist_edition(store, make_blacklist_df(spark, "Still", "Newly"))
    unaffected_paths = [
        store.ledger.location,
        store.fact.location / f"date={RECENT}/hour=1",
    ]
    files_before = list(map(files_under, unaffected_paths))
    with monkeypatch.context() as patch, pytest.raises(Stopped):
        patch.setattr(Table, "rewrite", stop)
        restore_unblocked_pages(store, tmp_path, policy)

    first_run, second_run = (
        bag(restore_unblocked_pages(store, tmp_path, policy)) for _ in range(2)
    )

    assert first_run == bag([(RECENT, 0, 3, 3, 4, 11), (RECENT, 1, 0, 0, 1, 4)])
    assert second_run == bag([(RECENT, 0, 0, 0, 4, 11), (RECENT, 1, 0, 0, 1, 4)])
    assert list(map(files_under, unaffected_paths)) == files_before
    second_dump.write_text("no archive, on purpose")
    with pytest.raises(InvalidDumpError, match=second_dump.name):
        restore_unblocked_pages(store, tmp_path, policy)
