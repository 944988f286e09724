"""Test streaming jobs with incremental input, including late data, restarting for each batch.

The last batch also fails once after its tables are written, forcing Spark to replay it.
"""

import os
from datetime import datetime, timedelta

import pytest
from pyspark.errors import StreamingQueryException

from tests.helpers import (
    Stopped,
    bag,
    make_blacklist_df,
    dump_name,
    make_fact_df,
    files_under,
    make_df,
    hour_at,
    write_dump,
    write_gzip,
)
from viewtally import schemas
from viewtally.jobs.prepare import import_tables
from viewtally.storage.tables import Table
from viewtally.streaming.catalogue import PageCatalogue
from viewtally.streaming.ingest import StreamIngest, stream_ingest, watch_dumps
from viewtally.streaming.job import read_table_stream
from viewtally.streaming.monitor import LoadMonitor
from viewtally.streaming.reports import HourlyReports
from viewtally.streaming.requests import RequestedHours
from viewtally.streaming.spells import PageSessions
from viewtally.streaming.surges import SurgeAlerts
from viewtally.streaming.windows import DomainWindows

INVALID_ROWS = [
    (20210501, 9, None, "A", 5),
    (20210501, 9, "en", None, 5),
    (20210501, 9, "en", "A", 0),
]


def at(offset: float) -> datetime:
    return datetime(2021, 5, 1) + timedelta(hours=offset)


def view(offset: int, page: str, count: int) -> tuple:
    return (*hour_at(offset), "en", page, count)


def fail_after_writing(job, stream_df) -> None:
    original_apply = job.apply

    def apply_and_fail(batch_df, batch_id):
        original_apply(batch_df, batch_id)
        raise Stopped

    job.apply = apply_and_fail
    with pytest.raises(StreamingQueryException, match="Stopped"):
        job.run(stream_df)


@pytest.fixture
def deliver(spark, tmp_path):
    def run_batch(job_class, ddl, rows, replay=False, **options):
        make_df(spark, ddl, rows).coalesce(1).write.parquet(
            str(tmp_path / "in[1]"), mode="append"
        )
        stream_df = read_table_stream(spark, tmp_path / "in[1]", ddl)
        if replay:
            fail_after_writing(job_class(spark, tmp_path / "job", **options), stream_df)
        job = job_class(spark, tmp_path / "job", **options)
        job.run(stream_df)
        return job

    return run_batch


def test_stream_ingest_loads_dumps_exactly_once(spark, store, landing):
    import_tables(store, blacklist=make_blacklist_df(spark, "Home"))
    write_dump(landing, 20210501, 5, ["en A 1 0", "en A 1 0", "en Home 9 0"])
    write_dump(landing, 20210501, 6, ["broken on purpose"])
    write_gzip(landing / "pageviews-20210501-240000.gz", ["en A 1 0"])
    stream_ingest(store, landing)

    late_dump = write_dump(landing, 20200101, 0, ["en Late 2 0"])
    os.utime(late_dump, (at(0).timestamp(),) * 2)
    write_dump(landing, 20210501, 7, [])
    (landing / dump_name(20210501, 8)).write_bytes(late_dump.read_bytes()[:15])
    fail_after_writing(StreamIngest(store, landing), watch_dumps(spark, landing))
    rejected_df = stream_ingest(store, landing)

    assert bag(store.fact.read()) == {
        (20210501, 5, "en", "A", 1): 2,
        (20200101, 0, "en", "Late", 2): 1,
    }
    assert bag(store.ledger.read(), "hour") == bag([(5,), (0,), (7,)])
    assert bag(rejected_df, "status") == bag([("rejected",), ("damaged",)])


def test_views_accumulate_for_pages_outside_top_k(spark, deliver):
    def make_lines(hour, *texts):
        return [(0, dump_name(20210501, hour), text) for text in texts]

    options = {"blacklist": make_blacklist_df(spark, "Home"), "k": 1}
    first_batch = make_lines(
        0, "en A 5 0", "en B 4 0", "en Home 9 0", "broken"
    ) + make_lines(1, "en C 0 0")
    job = deliver(HourlyReports, schemas.DUMP_LINES_SCHEMA, first_batch, **options)
    assert bag(job.read(), "page") == bag([("A",), ("C",)])

    second_batch = [
        *make_lines(0, "en B 1 0", "en A -1 0"),
        (0, "notes.tmp", "en A 99 0"),
    ]
    job = deliver(
        HourlyReports, schemas.DUMP_LINES_SCHEMA, second_batch, replay=True, **options
    )
    assert bag(job.read(), "hour", "page", "total_page_count") == bag(
        [(0, "B", 5), (1, "C", 0)]
    )


def test_requests_are_counted_once_per_requested_hour(deliver):
    deliver(
        RequestedHours, schemas.REQUESTS_SCHEMA, [(7, at(25.5), "{}"), (8, at(0), "[]")]
    )
    second_batch = [(9, at(24.5), None), (3, at(25.5), "{}")]
    job = deliver(RequestedHours, schemas.REQUESTS_SCHEMA, second_batch, replay=True)

    overlap_rows = [
        (*hour_at(offset), 3, 9, at(24.5), at(25.5)) for offset in range(1, 24)
    ]
    boundary_rows = [
        (*hour_at(0), 1, 9, at(24.5), at(24.5)),
        (*hour_at(24), 2, 3, at(25.5), at(25.5)),
    ]
    assert bag(job.read()) == bag(overlap_rows + boundary_rows)
    assert bag(job.refused.read(), "request_id", "error") == {(8, "bad_json"): 1}


def test_monitor_reports_line_counts_and_arrival_delay(spark, deliver):
    first_dump = dump_name(20210501, 0)
    second_dump = dump_name(20210501, 1)
    deliver(
        LoadMonitor,
        schemas.DUMP_LINES_SCHEMA,
        [(1, first_dump, "en A 2 0"), (2, "notes.tmp", "x")],
    )
    second_batch = [(3, first_dump, "en A 2 0"), (4, first_dump, "")]
    job = deliver(LoadMonitor, schemas.DUMP_LINES_SCHEMA, second_batch, replay=True)

    listing = [
        (first_dump, at(2)),
        (second_dump, at(1) - timedelta(milliseconds=1)),
        ("notes.tmp", at(0)),
    ]
    assert bag(job.read(make_df(spark, schemas.DUMP_FILES_SCHEMA, listing))) == bag(
        [(first_dump, 3, 1, 4, 7200, True), (second_dump, 0, 0, 0, -1, False)]
    )


def test_backfilled_hour_updates_sliding_windows(deliver):
    initial_views = {5: 1, 30: 2, 60: 4, 200: 8}
    late_views = {30: 16, 47: 32}
    deliver(
        DomainWindows,
        schemas.FACT_SCHEMA,
        [view(h, "A", n) for h, n in initial_views.items()] + INVALID_ROWS,
    )
    job = deliver(
        DomainWindows,
        schemas.FACT_SCHEMA,
        [view(h, "B", n) for h, n in late_views.items()],
        True,
    )

    expected = []
    for start in range(-24, 201):
        window_rows = [
            (h, n)
            for h, n in [*initial_views.items(), *late_views.items()]
            if start <= h < start + 24
        ]
        if window_rows:
            views = sum(count for _, count in window_rows)
            expected.append(
                ("en", at(start), at(start + 24), views, len(dict(window_rows)))
            )
    assert bag(job.read()) == bag(expected)


def test_peak_hour_is_aggregated_across_batches(deliver):
    first_batch = [view(10, "A", 4), view(30, "A", 7), view(11, "B", 1), *INVALID_ROWS]
    deliver(PageCatalogue, schemas.FACT_SCHEMA, first_batch)
    second_batch = [view(10, "A", 3), view(2, "A", 1), view(2, "A", 1), view(10, "", 2)]
    job = deliver(PageCatalogue, schemas.FACT_SCHEMA, second_batch, replay=True)

    assert bag(job.read().drop("domain")) == bag(
        [
            ("A", at(2), at(30), 3, 16, 7, at(10)),
            ("B", at(11), at(11), 1, 1, 1, at(11)),
            ("", at(10), at(10), 1, 2, 2, at(10)),
        ]
    )


def test_late_row_merges_two_sessions_across_midnight(deliver):
    first_batch = [
        view(20, "A", 1),
        view(26, "A", 2),
        view(30, "A", 4),
        view(25, "B", 8),
        *INVALID_ROWS,
    ]
    assert deliver(PageSessions, schemas.FACT_SCHEMA, first_batch).read().count() == 4
    job = deliver(
        PageSessions, schemas.FACT_SCHEMA, [view(23, "A", 16), view(26, "A", 32)], True
    )

    assert bag(job.read().drop("domain")) == bag(
        [
            ("A", at(20), at(26), 3, 51),
            ("A", at(30), at(30), 1, 4),
            ("B", at(25), at(25), 1, 8),
        ]
    )


def test_surge_threshold_applies_to_views_summed_across_batches(deliver):
    deliver(SurgeAlerts, schemas.FACT_SCHEMA, [view(0, "A", 10), view(1, "A", 50)])
    deliver(SurgeAlerts, schemas.FACT_SCHEMA, INVALID_ROWS)
    job = deliver(SurgeAlerts, schemas.FACT_SCHEMA, [view(1, "A", 50)])
    assert bag(job.read()) == {(*hour_at(1), "en", "A", 100, 10): 1}


def test_late_rows_create_update_and_retract_alerts(deliver):
    first_batch = [
        view(23, "Other", 1),
        view(24, "Disproved", 100),
        view(24, "Corrected", 500),
    ]
    first_batch += [
        view(30, "Unjudged", 200),
        view(40, "Other", 1),
        view(41, "Untouched", 100),
    ]
    job = deliver(SurgeAlerts, schemas.FACT_SCHEMA, first_batch)
    assert bag(job.read(), "page") == bag(
        [("Disproved",), ("Corrected",), ("Untouched",)]
    )

    late_batch = [
        view(23, "Disproved", 11),
        view(23, "Corrected", 50),
        view(29, "Other", 1),
    ]
    job = deliver(SurgeAlerts, schemas.FACT_SCHEMA, late_batch, replay=True)
    assert bag(job.read(), "page", "views", "previous_views") == bag(
        [("Corrected", 500, 50), ("Unjudged", 200, 0), ("Untouched", 100, 0)]
    )


def test_repaired_dump_is_loaded_from_path_with_brackets(store, tmp_path):
    landing = tmp_path / "land[1]"
    for hour in (0, 1):
        write_dump(landing, 20210501, hour, ["broken on purpose"])
    assert stream_ingest(store, landing).count() == 2
    write_dump(landing, 20210501, 0, ["en Repaired 1 0"])
    assert bag(stream_ingest(store, landing), "file_name") == {
        (dump_name(20210501, 1),): 1
    }
    assert bag(store.rows(), "page") == {("Repaired",): 1}


@pytest.mark.parametrize("job_class", [PageCatalogue, PageSessions])
def test_single_page_batch_does_not_read_or_rewrite_unrelated_partitions(
    spark, tmp_path, monkeypatch, job_class
):
    monkeypatch.setattr("viewtally.streaming.deltas.SLOTS", 2)
    job = job_class(spark, tmp_path)
    original_read = Table.read
    scanned_parts = []

    def apply_batch(batch_id, *rows):
        job.apply(job.transform(make_fact_df(spark, rows)), batch_id)

    for batch_id in [0, 1, 2, 2, 3, 4]:
        apply_batch(
            batch_id, view(batch_id // 2, "A", 1), view(24 * (batch_id + 1), "B", 1)
        )
    assert (
        len(
            job.log.sums.table.partitions_of(
                job.log.sums.table.read().filter("page = 'A'")
            )
        )
        == 2
    )
    # Exclude the slot that the next batch writes to, which holds only a placeholder.
    files_before = {
        p: mtime
        for p, mtime in files_under(tmp_path).items()
        if "pages/slot=1" not in str(p)
    }
    with monkeypatch.context() as patch:
        patch.setattr(
            Table,
            "read",
            lambda self, parts: scanned_parts.extend(parts)
            or original_read(self, parts),
        )
        apply_batch(5, view(-100, "Late", 7))

    assert files_before.items() <= files_under(tmp_path).items()
    assert {part[0] for part in scanned_parts} <= {
        (at(-100) - datetime(1970, 1, 1)).days,
        5 % 2,
    }
    totals_df = job.read().groupBy("page").sum("active_hours", "views")
    assert bag(totals_df) == bag([("A", 3, 5), ("B", 5, 5), ("Late", 1, 7)])
