import json
from datetime import datetime
from functools import partial
from unittest.mock import Mock

import pytest

from tests.comparison import select
from tests.helpers import (
    bag,
    dump_name,
    files_under,
    make_df,
    hour_at,
    to_local_path,
    write_dump,
)
from viewtally import schemas
from viewtally.cli import main
from viewtally.jobs.ingest import MalformedLinePolicy, InvalidDumpError, load_dumps
from viewtally.jobs.outcomes import RunFailedError, serve_requests
from viewtally.jobs.prepare import prepare_store
from viewtally.jobs.run import run_reports
from viewtally.plans.requests import create_single_request
from viewtally.sources.fetch import FetchPolicy, open_url
from viewtally.sources.reports import HEADER
from viewtally.storage.scratch import get_checkpoint_folder
from viewtally.storage.store import Store

NO_WAIT = FetchPolicy(wait_seconds=0)
ACROSS_MIDNIGHT = json.dumps(
    {"start_date": 20210531, "start_hour": 22, "end_date": 20210601, "end_hour": 3}
)


@pytest.fixture
def mirror(tmp_path):
    may_dir, june_dir = (
        tmp_path / "mirror" / "2021" / month for month in ("2021-05", "2021-06")
    )
    write_dump(
        may_dir,
        20210531,
        22,
        ["en A 2 0", "en B 5 0", "en A 4 0", "de Home 9 0", "de C 1 0"],
    )
    write_dump(may_dir, 20210531, 23, [])
    write_dump(june_dir, 20210601, 0, ["en A 1 0"])
    write_dump(june_dir, 20210601, 1, ["en A 1 0", "broken on purpose"])
    write_dump(june_dir, 20210601, 3, ["en Not_requested 1 0"])
    return tmp_path / "mirror"


@pytest.fixture
def blacklist_file(tmp_path):
    path = tmp_path / "blacklist.tsv"
    path.write_text("en Home\nno entry here\n")
    return path


def test_run_serves_requests_and_is_idempotent(spark, store, mirror, blacklist_file):
    confs = [ACROSS_MIDNIGHT, ACROSS_MIDNIGHT, '{"start_hour": 1}']
    rows = [
        (request_id, datetime(2021, 7, 1), conf)
        for request_id, conf in enumerate(confs)
    ]
    requests_df = make_df(spark, schemas.REQUESTS_SCHEMA, rows)
    reports_dir = to_local_path(store.reports)
    (reports_dir / "20210601_0.csv").write_text("published earlier")

    def run():
        return run_reports(
            requests_df,
            mirror,
            store,
            blacklist_file=blacklist_file,
            fetch_policy=NO_WAIT,
        )

    assert bag(run().drop("date")) == bag(
        [
            (22, "loaded", "written", 3, 12),
            (23, "loaded", "written", 0, 0),
            (0, "loaded", "exists", None, None),
            (1, "rejected", "not_loaded", None, None),
            (2, "missing", "not_loaded", None, None),
        ]
    )
    assert {path.name: path.read_text() for path in reports_dir.iterdir()} == {
        "20210531_22.csv": f"{HEADER}\nC,de,1\nA,en,6\nB,en,5\n",
        "20210531_23.csv": f"{HEADER}\n",
        "20210601_0.csv": "published earlier",
    }
    assert bag(store.refused_requests.read(), "request_id", "error") == {
        (2, "missing_field"): 1
    }

    files_before = files_under(store.root)
    assert bag(run(), "load_status", "report_status") == {
        ("already_loaded", "exists"): 3,
        ("rejected", "not_loaded"): 1,
        ("missing", "not_loaded"): 1,
    }
    assert files_under(store.root) == files_before


def test_failed_run_cleans_up_only_its_landing_folder(spark, store, mirror):
    source_files = files_under(mirror)
    request_df = create_single_request(spark, ACROSS_MIDNIGHT)
    with pytest.raises(InvalidDumpError):
        run_reports(
            request_df,
            mirror,
            store,
            on_malformed=MalformedLinePolicy.FAIL,
            fetch_policy=NO_WAIT,
        )
    assert not list(to_local_path(get_checkpoint_folder(spark)).glob("fetched-*"))
    assert files_under(mirror) == source_files


def test_failed_backfill_preserves_completed_batches(spark, store, mirror):
    request_df = create_single_request(spark, ACROSS_MIDNIGHT)
    run = partial(
        run_reports, request_df, mirror, store, fetch_policy=NO_WAIT, dumps_per_wave=2
    )
    (mirror / "2021/2021-05" / dump_name(20210531, 23)).write_text(
        "no archive, on purpose"
    )
    assert bag(run(), "hour", "load_status") == bag(
        [
            (22, "loaded"),
            (23, "damaged"),
            (0, "loaded"),
            (1, "rejected"),
            (2, "missing"),
        ]
    )
    write_dump(mirror / "2021/2021-05", 20210531, 23, [])
    with pytest.raises(InvalidDumpError):
        run(on_malformed=MalformedLinePolicy.FAIL, dumps_per_wave=1)
    assert bag(store.ledger.read(), "hour") == bag([(22,), (23,), (0,)])


def test_sparse_multi_year_range_loads_in_one_batch(spark, store, mirror, monkeypatch):
    monkeypatch.setattr(
        "viewtally.jobs.run.load_dumps", load_spy := Mock(wraps=load_dumps)
    )
    multi_year_df = create_single_request(
        spark, ACROSS_MIDNIGHT.replace("20210601", "20250601")
    )
    assert bag(
        run_reports(multi_year_df, mirror, store, fetch_policy=NO_WAIT), "load_status"
    ) == {
        ("loaded",): 4,
        ("rejected",): 1,
        ("missing",): 1461 * 24,
    }
    assert load_spy.call_count == 1


def test_dumps_beyond_batch_limit_load_in_later_batches(spark, store, tmp_path):
    for offset in range(72):
        write_dump(tmp_path / "2021/2021-05", *hour_at(offset), [f"en A {offset} 0"])
    conf = (
        '{"start_date": 20210501, "start_hour": 0, "end_date": 20210504, "end_hour": 1}'
    )
    request_df = create_single_request(spark, conf)
    result_df = run_reports(
        request_df, tmp_path, store, fetch_policy=NO_WAIT, dumps_per_wave=1
    )
    expected = [*(("loaded", offset) for offset in range(72)), ("missing", None)]
    assert bag(result_df, "load_status", "report_views") == bag(expected)


def test_records_every_request_outcome_and_reports_failed_dumps(spark, store, mirror):
    def flaky_opener(url, timeout):
        if url.endswith("230000.gz"):
            raise ConnectionResetError
        return open_url(url, timeout)

    def make_conf(start, end):
        fields = ("start_date", "start_hour", "end_date", "end_hour")
        return json.dumps(
            dict(zip(fields, (*hour_at(744 + start), *hour_at(744 + end))))
        )

    confs = [
        make_conf(-2, 4),
        make_conf(0, 1),
        make_conf(2, 4),
        make_conf(1, 2),
        make_conf(3, 3),
        "[]",
    ]
    rows = [
        (request_id, datetime(2021, 7, 1), conf)
        for request_id, conf in enumerate(confs)
    ]
    serve = partial(
        serve_requests, make_df(spark, schemas.REQUESTS_SCHEMA, rows), mirror, store
    )
    unreachable_dump = dump_name(20210531, 23)
    rejected_dump = dump_name(20210601, 1)

    with pytest.raises(InvalidDumpError):
        serve(fetch_policy=NO_WAIT, on_malformed=MalformedLinePolicy.FAIL)
    assert bag(store.request_outcomes.read(), "outcome")[("failed",)] == 4
    with pytest.raises(RunFailedError) as exc_info:
        serve(fetch_policy=FetchPolicy(wait_seconds=0, opener=flaky_opener))

    assert exc_info.value.dumps == {
        unreachable_dump: "failed",
        rejected_dump: "rejected",
    }
    assert bag(store.request_outcomes.read()) == bag(
        [
            (0, "failed", 3, 1, 1, 1, unreachable_dump),
            (1, "succeeded", 1, 0, 0, 0, None),
            (2, "incomplete", 1, 1, 0, 0, None),
            (3, "failed", 0, 0, 0, 1, rejected_dump),
            (4, "succeeded", 0, 0, 0, 0, None),
            (5, "invalid", 0, 0, 0, 0, None),
        ]
    )


def test_blacklist_is_seeded_only_when_empty(spark, tmp_path, blacklist_file):
    store = Store(spark, tmp_path / "fresh")
    prepare_store(store, blacklist_file)
    blacklist_file.write_text("en Other\n")
    prepare_store(store, blacklist_file)
    assert bag(store.blacklist.read()) == {("en", "Home"): 1}
    assert bag(store.refused_entries.read()) == {("no entry here",): 1}


@pytest.fixture
def command(spark, tmp_path, capsys):
    def run_cli(*args) -> str:
        main([*map(str, args), "--store", str(tmp_path / "store")], spark)
        return capsys.readouterr().out

    return run_cli


def test_cli_runs_jobs_and_queries(command, capsys, tmp_path, mirror, blacklist_file):
    request_args = ["--source", mirror, "--request", ACROSS_MIDNIGHT]
    assert "2021/2021-06/pageviews-20210601-020000.gz" in command("plan", *request_args)
    with pytest.raises(SystemExit, match="pageviews-20210601-010000.gz: rejected"):
        command(
            "run", *request_args, "--wait-seconds", 0, "--form", "short", "--top", 1
        )
    assert "written" in capsys.readouterr().out
    report_path = tmp_path / "store/reports/20210531_22.csv"
    assert report_path.read_text() == f"{HEADER}\nA,en,6\n"
    assert "newly_blocked" in command("blacklist", blacklist_file)
    assert "Home" in command("analyze", "top_pages_for_range")
    assert "rows_removed" in command("purge", "--republish")
    assert report_path.read_text() == f"{HEADER}\nC,de,1\nA,en,6\nB,en,5\n"
    assert "|13 " in command("sql", "SELECT sum(page_view_count) FROM main_page_view")
    assert "ledger_without_rows" in command("audit")
    assert "duckdb.sql" in command("publish")
    blacklist_file.write_text("en Other\n")
    assert "unblocked" in command("blacklist", blacklist_file)
    assert "rows_restored" in command("restore", "--source", mirror)
    assert "restore" in command("republish") and "Home,de,9" in report_path.read_text()
    with pytest.raises(SystemExit, match="missing_field"):
        command("run", "--source", mirror, "--request", '{"end_hour": 1}')


def test_cli_ingests_reloads_and_archives(command, mirror):
    may_dir, june_dir = sorted((mirror / "2021").iterdir())
    assert "loaded" in command("ingest", "--landing", may_dir)
    assert "rejected" in command("watch", "--landing", june_dir)
    assert "replaced" in command("reload", "--landing", may_dir, "--republish")
    assert "|20210531|archive|" in command("archive", "--days", 1)
    assert "replaced" not in command("reload", "--landing", may_dir)
    request_args = ["--source", mirror, "--request", ACROSS_MIDNIGHT, "--attempts", 1]
    assert "|already_loaded|archived " in command(
        "run", *request_args, "--on-malformed", "quarantine"
    )


def test_cli_fails_on_nonexistent_folders(command, tmp_path):
    with pytest.raises(SystemExit, match="no store"):
        command("audit")
    with pytest.raises(FileNotFoundError):
        command("ingest", "--landing", tmp_path / "typo")


def test_cli_imports_and_queries_snapshot(spark, command, tmp_path, odd_folder):
    command("import", "--snapshot", odd_folder)
    # A snapshot only lists report file names, so create empty placeholder files.
    for (name,) in select("SELECT file_name FROM report_files", odd_folder):
        (tmp_path / "store" / "reports" / name).touch()
    command("audit", "--out", tmp_path / "of_store")
    main(
        [
            "query",
            "audit_store",
            "--snapshot",
            odd_folder,
            "--out",
            f"{tmp_path}/direct",
        ],
        spark,
    )
    store_df, snapshot_df = (
        spark.read.parquet(str(tmp_path / name)) for name in ("of_store", "direct")
    )
    assert bag(store_df) == bag(snapshot_df) and not snapshot_df.isEmpty()
