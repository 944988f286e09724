from types import SimpleNamespace

import pytest
from pyspark.errors import PySparkException
from pyspark.sql.functions import col, raise_error, when

from tests.helpers import Stopped, bag, files_under, make_df, to_local_path, stop
from viewtally.storage.location import Location
from viewtally.storage.scratch import (
    CHECKPOINT_SETTING,
    materialize,
    get_checkpoint_folder,
    create_scratch_folder,
)
from viewtally.storage.tables import VersionedTable, Table

DDL = "part INT, name STRING"


@pytest.fixture
def folder(spark, tmp_path) -> Location:
    return Location.resolve(spark, tmp_path / "100% odd [name]")


def test_replace_partitions_overwrites_or_clears_only_target_partitions(spark, folder):
    table = Table(spark, folder, DDL, ["part"])
    assert table.read().isEmpty()
    table.append(make_df(spark, DDL, [(1, "kept"), (2, "old"), (3, "old")]))
    table.replace_partitions(make_df(spark, DDL, [(2, None)]), [(2,), (3,), (4,)])
    assert bag(table.read()) == bag([(1, "kept"), (2, None)])
    assert bag(table.read([(2,), (3,), (9,)])) == bag([(2, None)])


def test_failed_write_leaves_table_unchanged(spark, folder):
    table = Table(spark, folder, DDL, ["part"])
    table.append(make_df(spark, DDL, [(1, "a"), (2, "b")]))
    failing_expr = when(col("part") == 2, raise_error("lost")).otherwise("new")
    with pytest.raises(PySparkException):
        table.replace_partitions(
            table.read().withColumn("name", failing_expr), [(1,), (2,)]
        )
    assert bag(table.read()) == bag([(1, "a"), (2, "b")])


def simulate_crash_during_swap(table: Table, rows, monkeypatch) -> None:
    """Simulate a rewrite that crashes after deleting partition 2 but before replacing its rows."""
    with monkeypatch.context() as patch, pytest.raises(Stopped):
        patch.setattr(Table, "replace_partitions", stop)
        table.rewrite(make_df(table.spark, DDL, rows), [(2,), (3,)])
    table.vacate([(2,)])


def test_recover_completes_interrupted_partition_swap(spark, folder, monkeypatch):
    table = Table(spark, folder, DDL, ["part"])
    table.replace_partitions(make_df(spark, DDL, [(1, "old"), (2, "old"), (3, "old")]))
    with pytest.raises(PySparkException):
        table.rewrite(table.read().withColumn("name", raise_error("lost")), [(1,)])
    simulate_crash_during_swap(table, [(2, "new")], monkeypatch)
    table.recover()
    table.recover()
    assert bag(table.read()) == bag([(1, "old"), (2, "new")])


@pytest.mark.parametrize("backwards", [False, True])
def test_recovery_after_two_crashes_never_restores_stale_rows(
    spark, folder, monkeypatch, backwards
):
    table = Table(spark, folder, DDL, ["part"])
    original_entries = Location.entries

    def list_sorted_entries(location):
        return sorted(
            original_entries(location), key=lambda entry: entry.path, reverse=backwards
        )

    monkeypatch.setattr(Location, "entries", list_sorted_entries)
    for name in ("outdated", "current"):
        table.recover()
        simulate_crash_during_swap(table, [(2, name)], monkeypatch)
    table.recover()
    assert bag(table.read()) == {(2, "current"): 1}
    table.vacate([(2,)])
    table.recover()
    assert table.read().isEmpty()


def test_create_rejects_schema_mismatch(spark, folder):
    Table(spark, folder, DDL).create()
    with pytest.raises(ValueError, match="holds"):
        Table(spark, folder, "other INT").create()


def test_uncommitted_version_is_ignored(spark, folder, monkeypatch):
    table = VersionedTable(spark, folder, DDL)
    table.publish(make_df(spark, DDL, [(1, "first")]))
    with monkeypatch.context() as patch, pytest.raises(Stopped):
        patch.setattr(Location, "create", stop)
        table.publish(make_df(spark, DDL, [(2, "unfinished")]))
    assert bag(table.read()) == {(1, "first"): 1}
    table.publish(make_df(spark, DDL, []))
    assert table.read().isEmpty() and table.read(1).count() == 1


def test_file_creation_is_atomic(folder):
    file = folder / "report.csv"
    with file.create() as stream:
        stream.write(b"first")
        assert not file.exists()
    with pytest.raises(Stopped), file.create() as stream:
        stream.write(b"second")
        stop()
    assert [path.read_bytes() for path in files_under(folder)] == [b"first"]


def test_scratch_space_uses_configured_checkpoint_folder(spark):
    checkpoint_dir = Location.resolve(spark, spark.conf.get(CHECKPOINT_SETTING))
    paths_before = set(to_local_path(checkpoint_dir).glob("*/rdd-*"))
    df = materialize(spark.range(3))
    assert (
        set(to_local_path(checkpoint_dir).glob("*/rdd-*")) - paths_before
        and df.count() == 3
    )
    assert create_scratch_folder(spark, "trial").uri.startswith(
        f"{checkpoint_dir}/trial-"
    )


def test_cluster_requires_configured_checkpoint_folder():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match=CHECKPOINT_SETTING):
        get_checkpoint_folder(SimpleNamespace(sparkContext=context, conf={}))
