import os
import time

import pytest

from tests.helpers import bag, files_under, to_local_path, write_dump
from viewtally.jobs.ingest import ingest
from viewtally.storage.lease import LEASE_SECONDS, Lease, StoreBusyError
from viewtally.storage.location import Location
from viewtally.storage.store import Store


def test_concurrent_writer_is_rejected_without_side_effects(
    spark, store, landing, monkeypatch
):
    write_dump(landing, 20210501, 0, ["en A 1 0"])
    concurrent_store = Store(spark, store.root)
    original_commit = store.record_loaded

    def commit_after_concurrent_ingest(files):
        files_before = files_under(store.root)
        with pytest.raises(StoreBusyError):
            ingest(concurrent_store, landing)
        assert files_under(store.root) == files_before
        original_commit(files)

    monkeypatch.setattr(store, "record_loaded", commit_after_concurrent_ingest)
    assert bag(ingest(store, landing), "status") == {("loaded",): 1}
    assert ingest(concurrent_store, landing).isEmpty()
    assert store.ledger.read().count() == store.rows().count() == 1


def test_lease_of_crashed_job_expires(store):
    (store.lease.folder / "claim-of-a-dead-job").touch()
    with pytest.raises(StoreBusyError), store.lease.held():
        pass
    (lease_file,) = to_local_path(store.lease.folder).iterdir()
    os.utime(lease_file, (time.time() - LEASE_SECONDS - 1,) * 2)
    with store.lease.held(), store.lease.held():
        store.lease.confirm()


def test_running_job_renews_its_lease(tmp_path):
    lease, competing_lease = (
        Lease(Location(f"file:{tmp_path}"), seconds=1.5) for _ in range(2)
    )
    with lease.held():
        time.sleep(2)
        lease.confirm()
        with pytest.raises(StoreBusyError), competing_lease.held():
            pass


def test_failed_lease_renewal_prevents_commit(tmp_path, monkeypatch):
    def raise_os_error(_file):
        raise OSError

    lease = Lease(Location(f"file:{tmp_path}"), seconds=0.3)
    with lease.held():
        monkeypatch.setattr(Location, "touch", raise_os_error)
        time.sleep(0.5)
        with pytest.raises(StoreBusyError, match="lapsed"):
            lease.confirm()
