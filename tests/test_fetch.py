import io
from http.client import HTTPResponse
from types import SimpleNamespace
from urllib.error import HTTPError, URLError

import pytest
from pyspark import TaskContext

from tests.helpers import bag, dump_name, make_df, hour_at, write_dump
from viewtally import schemas
from viewtally.plans.pending import dump_manifest
from viewtally.sources import fetch
from viewtally.sources.fetch import FetchPolicy, fetch_dumps, resolve_source_url
from viewtally.storage.location import Location


def test_fetch_copies_exact_bytes_and_tolerates_missing_dumps(spark, tmp_path, landing):
    source_path = write_dump(
        tmp_path / "mirror" / "2021" / "2021-05", 20210501, 10, ["foo", "bar"]
    )
    content = source_path.read_bytes()
    hours_df = make_df(
        spark, schemas.HOURS_SCHEMA, [(20210501, 10), (20210501, 10), (20210501, 11)]
    )
    manifest_df = dump_manifest(
        hours_df, resolve_source_url(spark, tmp_path / "mirror")
    )

    status_df = fetch_dumps(manifest_df, landing, FetchPolicy(wait_seconds=0))
    source_path.write_bytes(b"changed after the fetch")

    assert bag(status_df, "file_name", "status", "attempts") == bag(
        [(source_path.name, "fetched", 1), (dump_name(20210501, 11), "missing", 4)]
    )
    assert {path.name: path.read_bytes() for path in landing.iterdir()} == {
        source_path.name: content
    }


def test_http_fetch_task_count_respects_connection_limit(spark, landing):
    def respond_with_partition_id(_url, _timeout):
        return io.BytesIO(b"%d" % TaskContext.get().partitionId())

    hours_df = make_df(spark, schemas.HOURS_SCHEMA, map(hour_at, range(48)))
    policy = FetchPolicy(connections=3, opener=respond_with_partition_id)
    status_df = fetch_dumps(
        dump_manifest(hours_df, "https://dumps.example/"), landing, policy
    )
    assert bag(status_df, "status") == {("fetched",): 48}
    assert len({path.read_bytes() for path in landing.iterdir()}) == 3


def make_http_response(body: bytes, content_length: int) -> HTTPResponse:
    """Build a fake HTTP response by parsing in-memory bytes with the real HTTP client."""
    stream = io.BytesIO(
        b"HTTP/1.1 200 OK\r\nContent-Length: %d\r\n\r\n%s" % (content_length, body)
    )
    response = HTTPResponse(SimpleNamespace(makefile=lambda _mode: stream))
    response.begin()
    return response


def test_http_failures_are_retried_with_one_delay_per_round(monkeypatch, landing):
    def make_http_error(code):
        return HTTPError("", code, "", None, None)

    responses = {
        "at_once": [make_http_response(b"whole", 5)],
        "flaky": [
            URLError("reset"),
            make_http_error(503),
            make_http_response(b"wh", 5),
            make_http_response(b"whole", 5),
        ],
        "absent": [make_http_error(404)] * 4,
        "always_cut": [make_http_response(b"wh", 5) for _ in range(4)],
        "slow": [TimeoutError()] * 4,
    }

    def fake_urlopen(url, timeout):
        response = responses[url.rpartition("/")[2]].pop(0)
        if isinstance(response, Exception):
            raise response
        return response

    retry_delays = []
    monkeypatch.setattr(fetch, "urlopen", fake_urlopen)
    monkeypatch.setattr(fetch, "time", SimpleNamespace(sleep=retry_delays.append))
    urls = {name: f"https://dumps.example/{name}" for name in responses}

    results = fetch.copy_with_retries(urls, Location(f"file:{landing}"), FetchPolicy())

    assert results[["file_name", "status", "attempts"]].values.tolist() == [
        ["at_once", "fetched", 1],
        ["flaky", "fetched", 4],
        ["absent", "missing", 4],
        ["always_cut", "failed", 4],
        ["slow", "failed", 4],
    ]
    assert retry_delays == [15, 15, 15]
    downloaded_files = {path.name: path.read_bytes() for path in landing.iterdir()}
    assert downloaded_files == {"at_once": b"whole", "flaky": b"whole"}


def test_fetch_policy_rejects_zero_attempts():
    with pytest.raises(ValueError):
        FetchPolicy(attempts=0)
