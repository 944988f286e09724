"""Test that the published SQL scripts run independently of the library."""

import duckdb

from tests.helpers import (
    bag,
    make_blacklist_df,
    make_fact_df,
    files_under,
    make_ledger_df,
    write_dump,
)
from viewtally.jobs.blacklist import merge_blacklist_edition, purge_blacklisted_pages
from viewtally.jobs.ingest import ingest
from viewtally.jobs.prepare import import_tables
from viewtally.storage.publication import publish_store_tables
from viewtally.storage.store import Store

DATE = 20210501
VIEWS = ("main_page_view", "file_track", "blacklist_domains")


def read_published_views(store: Store) -> list:
    """Publish the views and return their rows, asserting that Spark and DuckDB agree."""
    scripts = publish_store_tables(store)
    reader_session = store.spark.newSession()
    for statement in filter(str.strip, scripts["spark"].read_text().split(";\n")):
        reader_session.sql(statement)
    with duckdb.connect() as connection:
        connection.execute(scripts["duckdb"].read_text())
        tables = [bag(connection.sql(f"FROM {view}").fetchall()) for view in VIEWS]
    assert tables == [bag(reader_session.table(view)) for view in VIEWS]
    return tables


def test_published_views_match_committed_data(spark, tmp_path, landing):
    store = import_tables(Store(spark, tmp_path / "it's a [store]"))
    assert not any(read_published_views(store))

    retained_rows = [
        (DATE, 0, None, None, None),
        (DATE, 0, "", "", 1),
        (DATE, 0, "", "", 1),
    ]
    fact_df = make_fact_df(
        spark,
        [*retained_rows, (DATE, 1, "en", "Junk", 1), (DATE, 2, "en", "Unfinished", 1)],
    )
    import_tables(
        store,
        fact_df,
        make_ledger_df(spark, [(DATE, 0), (DATE, 1)]),
        make_blacklist_df(spark, "Old"),
    )
    merge_blacklist_edition(store, make_blacklist_df(spark, "Junk"))
    purge_blacklisted_pages(store)
    write_dump(landing, DATE, 3, ["en New 1 0"])
    ingest(store, landing)

    rows, ledger, blacklist = read_published_views(store)

    assert rows == bag([*retained_rows, (DATE, 3, "en", "New", 1)])
    assert ledger == bag(make_ledger_df(spark, [(DATE, 0), (DATE, 1), (DATE, 3)]))
    assert blacklist == {("en", "Junk"): 1}
    files_before = files_under(store.root)
    publish_store_tables(store)
    assert files_under(store.root) == files_before
