import pytest

from tests.helpers import (
    Stopped,
    bag,
    make_blacklist_df,
    make_fact_df,
    files_under,
    make_ledger_df,
    stop,
    write_dump,
)
from viewtally.jobs.corrections import reload_corrected_hours
from viewtally.jobs.ingest import (
    MalformedLinePolicy,
    InvalidDumpError,
    reconcile_line_counts,
    ingest,
)
from viewtally.jobs.prepare import import_tables
from viewtally.operators.joins import BROADCAST_SETTING

DATE = 20210501


@pytest.fixture
def mixed_landing(spark, store, landing):
    """Return a landing folder with valid, empty, all-blacklisted, malformed and truncated dumps."""
    import_tables(store, blacklist=make_blacklist_df(spark, "Home"))
    write_dump(landing, DATE, 0, ["en A 1 0", "en A 1 0", "de Home 9 0"])
    write_dump(landing, DATE, 1, [])
    write_dump(landing, DATE, 2, ["en Home 9 0"])
    write_dump(landing, DATE, 3, ["en B 5 0", "en Home many 0", "en Home 1 0"])
    truncated_dump = write_dump(
        landing, DATE, 4, [f"en Page_{i} 1 0" for i in range(9000)]
    )
    truncated_dump.write_bytes(truncated_dump.read_bytes()[:9000])
    return landing


def test_each_valid_dump_is_loaded_exactly_once(store, mixed_landing):
    status_df = ingest(store, mixed_landing)

    expected_statuses = ["loaded", "loaded", "loaded", "rejected", "damaged"]
    assert bag(status_df, "hour", "status") == bag(enumerate(expected_statuses))
    assert bag(store.fact.read()) == {(DATE, 0, "en", "A", 1): 2}
    assert bag(store.ledger.read(), "hour") == bag([(0,), (1,), (2,)])

    files_before = files_under(store.root)
    assert bag(ingest(store, mixed_landing), "status") == bag(
        [("rejected",), ("damaged",)]
    )
    assert files_under(store.root) == files_before


def test_line_counts_reconcile_with_quarantine_policy(store, mixed_landing):
    counts_df = reconcile_line_counts(
        store, ingest(store, mixed_landing, MalformedLinePolicy.QUARANTINE)
    )

    columns = (
        "hour",
        "total_lines",
        "quarantined_lines",
        "blacklisted_lines",
        "stored_rows",
    )
    assert bag(counts_df.filter("in_ledger"), *columns) == bag(
        [(0, 3, 0, 1, 2), (1, 0, 0, 0, 0), (2, 1, 0, 1, 0), (3, 3, 1, 1, 1)]
    )
    assert bag(store.quarantine.read(), "raw_line", "reject_reason") == {
        ("en Home many 0", "bad_integer"): 1
    }
    files_before = files_under(store.root)
    ingest(store, mixed_landing, MalformedLinePolicy.QUARANTINE)
    assert files_under(store.root) == files_before


def test_fail_policy_raises_and_stores_nothing(store, mixed_landing):
    with pytest.raises(
        InvalidDumpError, match="pageviews-20210501-030000.gz is rejected"
    ):
        ingest(store, mixed_landing, MalformedLinePolicy.FAIL)
    assert store.fact.read().isEmpty() and store.ledger.read().isEmpty()


def test_uncommitted_load_is_hidden_and_overwritten_on_retry(
    store, landing, monkeypatch
):
    write_dump(landing, DATE, 0, ["en A 1 0"])
    write_dump(landing, DATE, 1, ["en Leftover 1 0", "broken on purpose"])
    with monkeypatch.context() as patch, pytest.raises(Stopped):
        patch.setattr(store, "record_loaded", stop)
        ingest(store, landing, MalformedLinePolicy.QUARANTINE)
    assert store.fact.read().count() == 2 and store.rows().isEmpty()

    write_dump(landing, DATE, 1, [])
    ingest(store, landing)

    assert bag(store.rows()) == bag(store.fact.read()) == {(DATE, 0, "en", "A", 1): 1}
    assert store.ledger.read().count() == 2 and store.quarantine.read().isEmpty()


@pytest.mark.parametrize("broadcast_bytes", ["1000000", "0"])
def test_large_dump_is_fully_written_by_multiple_tasks(
    spark, store, landing, configure, broadcast_bytes
):
    configure(
        {
            BROADCAST_SETTING: broadcast_bytes,
            "spark.sql.files.maxPartitionBytes": "1500",
            "spark.sql.adaptive.coalescePartitions.enabled": "false",
            "spark.sql.adaptive.advisoryPartitionSizeInBytes": "200",
        }
    )
    import_tables(store, blacklist=make_blacklist_df(spark, "Page_0"))
    write_dump(landing, DATE, 0, [f"en Page_{i % 10} 1 0" for i in range(1000)])

    ingest(store, landing)

    assert bag(store.rows(), "page") == {(f"Page_{i}",): 100 for i in range(1, 10)}
    assert len(store.fact.read().inputFiles()) > 1


def test_corrected_dumps_overwrite_only_their_own_partitions(spark, store, landing):
    hours = [(DATE, hour) for hour in range(4)]
    fact_df = make_fact_df(spark, [(*hour, "en", "Old", 2) for hour in hours])
    import_tables(
        store, fact_df, make_ledger_df(spark, hours), make_blacklist_df(spark, "Home")
    )
    write_dump(landing, DATE, 0, ["en New 3 0", "en New 4 0", "en Home 9 0"])
    write_dump(landing, DATE, 1, [])
    write_dump(landing, DATE, 2, ["en New 3 0", "broken on purpose"])
    write_dump(landing, DATE, 9, ["en Never_loaded 1 0"])
    unaffected_paths = [
        store.fact.location / f"date={DATE}/hour={hour}" for hour in (2, 3)
    ]
    files_before = list(map(files_under, unaffected_paths))

    assert bag(reload_corrected_hours(store, landing).drop("date")) == bag(
        [
            (0, "replaced", 1, 2, 2, 7),
            (1, "replaced", 1, 0, 2, 0),
            (2, "rejected", 1, 1, 2, 2),
            (3, "untouched", 1, 1, 2, 2),
        ]
    )
    assert bag(store.fact.read(), "page") == {("New",): 2, ("Old",): 2}
    assert list(map(files_under, unaffected_paths)) == files_before
