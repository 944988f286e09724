"""View definitions that expose a store's committed data to external tools.

The definitions are plain Spark SQL and DuckDB scripts saved in the store, so readers need neither
this library nor a server, and no data is copied. The views exclude uncommitted loads, archived
hours, placeholder rows and older blacklist versions.
"""

from collections.abc import Callable

from viewtally.storage.location import Location
from viewtally.storage.store import Store
from viewtally.storage.tables import PLACEHOLDER_COLUMN, Table

_VIEWS_SQL = """\
CREATE OR REPLACE TEMPORARY VIEW file_track AS
SELECT file_name, date, hour FROM stored_ledger;

CREATE OR REPLACE TEMPORARY VIEW blacklist_domains AS
SELECT domain, page FROM stored_blacklist WHERE edition = {edition} AND {vacant} IS NULL;

CREATE OR REPLACE TEMPORARY VIEW main_page_view AS
SELECT date, hour, domain, page, page_view_count
FROM stored_fact
SEMI JOIN stored_ledger USING (date, hour)
ANTI JOIN archived_hours USING (date, hour)
WHERE {vacant} IS NULL;
"""


def publish_store_tables(store: Store) -> dict[str, Location]:
    """Write the scripts that define ``main_page_view``, ``file_track`` and ``blacklist_domains``.

    Returns script locations keyed by dialect. Republish after the first load, the first retention
    run and each blacklist update; other loads become visible automatically. Up-to-date scripts are
    not rewritten.
    """
    tables = {
        "stored_fact": store.fact,
        "stored_ledger": store.ledger,
        "stored_blacklist": store.blacklist.table,
        "archived_hours": store.archive.hours,
    }
    views_sql = _VIEWS_SQL.format(
        edition=store.blacklist.latest() or 0, vacant=PLACEHOLDER_COLUMN
    )
    scripts = {}
    for dialect, build_scan in {
        "spark": _build_spark_scan,
        "duckdb": _build_duckdb_scan,
    }.items():
        sql = (
            "".join(
                _build_view_ddl(name, table, build_scan)
                for name, table in tables.items()
            )
            + views_sql
        )
        scripts[dialect] = script = store.root / "published" / f"{dialect}.sql"
        if not script.exists() or script.read_text() != sql:
            script.write_text(sql)
    return scripts


def _build_view_ddl(name: str, table: Table, build_scan: Callable[[Table], str]) -> str:
    body = (
        build_scan(table) if table.has_files() else f"AS {_build_empty_select(table)}"
    )
    return f"CREATE OR REPLACE TEMPORARY VIEW {name} {body};\n\n"


def _build_empty_select(table: Table) -> str:
    column_types = {field.name: field.dataType.simpleString() for field in table.schema}
    null_columns = (
        f"CAST(NULL AS {dtype}) AS {name}" for name, dtype in column_types.items()
    )
    return f"SELECT {', '.join(null_columns)}, CAST(NULL AS boolean) AS {PLACEHOLDER_COLUMN} WHERE false"


def _build_spark_scan(table: Table) -> str:
    path = table.location.pattern.replace("\\", "\\\\").replace("'", "\\'")
    return f"({table.ddl}, {PLACEHOLDER_COLUMN} BOOLEAN)\nUSING parquet OPTIONS (path '{path}')"


def _build_duckdb_scan(table: Table) -> str:
    folder = table.location.uri.removeprefix("file:").replace("'", "''")
    escaped_path = "".join(f"[{char}]" if char in "*?[" else char for char in folder)
    file_glob = "/".join(
        [escaped_path, *(f"{name}=*" for name in table.partition_by), "*.parquet"]
    )
    hive_types = ", ".join(
        f"{n}: {table.schema[n].dataType.simpleString()}" for n in table.partition_by
    )
    hive_option = (
        f"hive_types = {{{hive_types}}}" if hive_types else "hive_partitioning = false"
    )
    scan = f"FROM read_parquet('{file_glob}', union_by_name = true, {hive_option})"
    return f"AS {_build_empty_select(table)}\nUNION ALL BY NAME {scan}"
