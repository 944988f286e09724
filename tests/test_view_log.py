"""Test per-batch shuffles, storage and task sizes for the jobs that maintain a view log."""

import pytest
from pyspark.sql import DataFrameWriter

from tests.helpers import bag, make_fact_df, files_under, hour_at, count_shuffles
from viewtally.storage.scratch import get_checkpoint_folder
from viewtally.streaming.catalogue import PageCatalogue
from viewtally.streaming.spells import PageSessions


@pytest.fixture
def written(monkeypatch) -> list[int]:
    """Record the number of shuffles in the query plan of each table write."""
    shuffle_counts = []
    original_init = DataFrameWriter.__init__

    def record_shuffles(writer, df):
        shuffle_counts.append(count_shuffles(df))
        original_init(writer, df)

    monkeypatch.setattr(DataFrameWriter, "__init__", record_shuffles)
    return shuffle_counts


def test_session_batch_shuffles_once_and_leaves_no_checkpoint_files(
    spark, tmp_path, written
):
    job = PageSessions(spark, tmp_path)
    files_before = files_under(get_checkpoint_folder(spark))
    rows = [(*hour_at(5), "en", "A", 2)] * 1000 + [(*hour_at(7), "en", "A", 1)]

    job.apply(job.transform(make_fact_df(spark, rows).coalesce(2)), 0)

    assert written == [0, 1]
    assert files_under(get_checkpoint_folder(spark)).keys() <= files_before.keys()
    assert job.log.sums.read().count() <= 3
    assert bag(job.read(), "active_hours", "views") == {(2, 2001): 1}


def test_large_catalogue_update_is_split_into_small_tasks(spark, tmp_path, monkeypatch):
    monkeypatch.setattr("viewtally.operators.sizing.ROWS_PER_TASK", 100)
    job = PageCatalogue(spark, tmp_path)
    rows = [(*hour_at(0), "en", str(n), 1) for n in range(2000)]

    job.apply(job.transform(make_fact_df(spark, rows)), 0)

    pages_by_task = bag(job.pages.read().selectExpr("input_file_name()"))
    assert max(pages_by_task.values()) < 150
    assert bag(job.read(), "active_hours", "views") == {(1, 1): 2000}
