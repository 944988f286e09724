"""Path-based Parquet tables with an explicit schema."""

import json
from collections.abc import Iterable, Sequence
from dataclasses import dataclass, replace
from functools import cached_property

import pyarrow as pa
from pyspark.sql import DataFrame, DataFrameWriter, SparkSession
from pyspark.sql.functions import col, lit
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from viewtally.storage.location import Location
from viewtally.storage.scratch import materialize

Partition = tuple[int, ...]
"""Values of a table's partition columns. Reads also accept a prefix of the values."""

PLACEHOLDER_COLUMN = "_vacant"
"""Flags the single placeholder row in a cleared partition."""

_COMMITTER_VERSION_SETTING = "mapreduce.fileoutputcommitter.algorithm.version"


def create_empty_df(spark: SparkSession, ddl: str) -> DataFrame:
    """Create an empty DataFrame that the optimizer can prune from joins and unions."""
    return spark.sql(
        f"SELECT r.* FROM (SELECT CAST(NULL AS STRUCT<{ddl}>) AS r) WHERE false"
    )


def create_local_df(spark: SparkSession, ddl: str, rows: Iterable[tuple]) -> DataFrame:
    """Create a small local DataFrame that Spark can filter and collect without running a job."""
    schema = StructType.fromDDL(ddl)
    records = [dict(zip(schema.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(schema)), schema
    )


@dataclass(frozen=True)
class Table:
    """A folder of Parquet files, optionally partitioned by integer columns.

    All writes are appends or dynamic partition overwrites. Dynamic overwrite cannot write an empty
    partition, so a cleared partition holds a placeholder row that :meth:`read` filters out.
    """

    spark: SparkSession
    location: Location
    ddl: str
    partition_by: Sequence[str] = ()
    rebalance: bool = True
    """Shuffle before writing, so small partitions get one file and large ones are split across
    tasks. Disable when the input is already clustered by partition."""

    @cached_property
    def schema(self) -> StructType:
        return StructType.fromDDL(self.ddl)

    def create(self) -> None:
        """Create the table if it does not exist. Raise ``ValueError`` on a schema mismatch."""
        schema_file = self.location / "_schema.ddl"
        if not schema_file.exists():
            schema_file.write_text(self.ddl)
        if (stored_ddl := schema_file.read_text()) != self.ddl:
            raise ValueError(f"{self.location} holds ({stored_ddl}), not ({self.ddl}).")

    def read(self, partitions: Iterable[Partition] | None = None) -> DataFrame:
        """Read the whole table, or only the given partitions without listing files in others."""
        existing = self._existing([()] if partitions is None else partitions)
        paths = [self._folder(partition).pattern for partition in existing]
        if not paths:
            return create_empty_df(self.spark, self.ddl)
        reader = self.spark.read.schema(f"{self.ddl}, {PLACEHOLDER_COLUMN} BOOLEAN")
        df = reader.option("basePath", self.location.uri).parquet(*paths)
        return df.where(col(PLACEHOLDER_COLUMN).isNull()).select(*self.schema.names)

    def has_files(self) -> bool:
        """Return whether any data has ever been written to the table."""
        return any(entry.base_name[0] not in "._" for entry in self.location.entries())

    def partitions_of(self, df: DataFrame) -> list[Partition]:
        """Return the distinct partition values in ``df``, sorted."""
        return sorted(map(tuple, df.select(*self.partition_by).distinct().collect()))

    def append(self, df: DataFrame) -> None:
        # With committer algorithm v1, completed task output from a crashed application would be
        # committed along with the next append, producing duplicate rows.
        writer = self._writer(self._conformed(df)).option(_COMMITTER_VERSION_SETTING, 2)
        writer.parquet(self.location.uri, "append")

    def append_new(self, df: DataFrame, key_cols: list[str]) -> None:
        """Append one row per key not yet in the table. Skip the write if there are no new keys."""
        new_df = materialize(
            df.dropDuplicates(key_cols).join(self.read(), key_cols, "left_anti")
        )
        if not new_df.isEmpty():
            self.append(new_df)

    def replace_partitions(
        self, df: DataFrame, partitions: Iterable[Partition] = ()
    ) -> None:
        """Overwrite the partitions present in ``df`` and clear any others in ``partitions``.

        The rest of the table is unchanged. Spark commits the new files only after every task has
        finished, so the write tolerates executor loss. If ``df`` was read from this table, use
        :meth:`rewrite`.
        """
        old_files = {
            p: _list_data_files(self._folder(p)) for p in self._existing(partitions)
        }
        self._overwrite(self._conformed(df))
        self.vacate(
            [
                p
                for p, files in old_files.items()
                if files & _list_data_files(self._folder(p))
            ]
        )

    def upsert(
        self, df: DataFrame, key_cols: list[str], affected_df: DataFrame | None = None
    ) -> None:
        """Insert the rows in ``df``, replacing existing rows that match on ``key_cols``.

        ``affected_df`` extends the set of keys to replace, which allows deletes. It must contain
        the key and partition values of every row in ``df`` and every existing row to remove.
        """
        self.recover()
        affected_df = df if affected_df is None else affected_df
        partitions = self.partitions_of(affected_df)
        unchanged_df = self.read(partitions).join(
            affected_df.select(*key_cols), key_cols, "left_anti"
        )
        self.rewrite(unchanged_df.unionByName(self._conformed(df)), partitions)

    def rewrite(self, df: DataFrame, partitions: Sequence[Partition] = ()) -> None:
        """Like :meth:`replace_partitions`, but safe when this table is the data's only source.

        Spark deletes a partition's old files before moving the new ones in, so a crash between the
        two steps would lose data. The rows are therefore staged in a write-ahead journal that
        :meth:`recover` can replay.
        """
        with (self.location / "_journal").temporary_folder(
            "rewrite", keep_on_error=True
        ) as entry:
            self._writer(self._conformed(df)).parquet((entry / "rows").uri)
            (entry / "due.json").write_text(json.dumps(partitions))
            self._replay(entry)

    def recover(self) -> None:
        """Complete an interrupted rewrite. Every writer calls this before reading or writing.

        This ensures that at most one journal entry is pending. Completed entries are marked as
        applied, so they can never overwrite later changes with stale rows.
        """
        journal = self.location / "_journal"
        for entry in (journal / info.base_name for info in journal.entries()):
            if (entry / "due.json").exists() and (entry / "due.json").read_text():
                self._replay(entry)

    def _replay(self, entry: Location) -> None:
        staged_df = replace(self, location=entry / "rows").read()
        partitions = map(tuple, json.loads((entry / "due.json").read_text()))
        replace(self, rebalance=False).replace_partitions(staged_df, partitions)
        # Truncate instead of adding a marker file, so a partially deleted entry is not replayed.
        (entry / "due.json").write_text("")

    def vacate(self, partitions: Sequence[Partition]) -> None:
        """Clear the given partitions by overwriting each with a placeholder row."""
        if not partitions:
            return
        keys_df = self.spark.createDataFrame(
            pa.table(list(zip(*partitions)), self.partition_by)
        )
        null_columns = {
            name: lit(None)
            for name in self.schema.names
            if name not in self.partition_by
        }
        self._overwrite(
            self._conformed(keys_df.withColumns(null_columns)).withColumn(
                PLACEHOLDER_COLUMN, lit(True)
            )
        )

    def _conformed(self, df: DataFrame) -> DataFrame:
        return df.select(
            *(col(field.name).cast(field.dataType) for field in self.schema)
        )

    def _overwrite(self, df: DataFrame) -> None:
        if not self.partition_by:
            raise ValueError(f"{self.location} has no partitions to replace.")
        writer = self._writer(df).option("partitionOverwriteMode", "dynamic")
        writer.parquet(self.location.uri, "overwrite")

    def _writer(self, df: DataFrame) -> DataFrameWriter:
        if self.rebalance:
            df = df.hint("rebalance", *self.partition_by)
        return df.write.partitionBy(*self.partition_by)

    def _folder(self, partition: Partition) -> Location:
        parts = (
            f"{name}={value:d}" for name, value in zip(self.partition_by, partition)
        )
        return self.location / "/".join(parts) if partition else self.location

    def _existing(self, partitions: Iterable[Partition]) -> list[Partition]:
        """Return the partitions that exist, listing each parent (such as a date) only once."""
        listings, existing = {}, []
        for partition in partitions:
            folder, parent = self._folder(partition), partition[:-1]
            if parent and parent not in listings:
                listings[parent] = {
                    entry.base_name for entry in self._folder(parent).entries()
                }
            if folder.name in listings[parent] if parent else folder.exists():
                existing.append(partition)
        return existing


class VersionedTable:
    """A table of immutable versions, numbered by ``edition`` and published once fully written."""

    def __init__(self, spark: SparkSession, location: Location, ddl: str):
        self.table = Table(
            spark, location, f"{ddl}, edition BIGINT", ["edition"], rebalance=False
        )
        self._published = location / "_published"

    def create(self) -> None:
        self.table.create()

    def has(self, version: int) -> bool:
        return (self._published / str(version)).exists()

    def latest(self) -> int | None:
        names = (entry.base_name for entry in self._published.entries())
        return max((int(name) for name in names if name.isdigit()), default=None)

    def read(self, version: int | None = None) -> DataFrame:
        """Read a version. By default, read the latest, or no rows if none is published yet."""
        version = self.latest() if version is None else version
        return self.table.read([] if version is None else [(version,)]).drop("edition")

    def publish(self, df: DataFrame, version: int | None = None) -> None:
        """Publish ``df`` as the given version, or as the next version by default."""
        version = (self.latest() or 0) + 1 if version is None else version
        if self.has(version):
            raise ValueError(
                f"Edition {version} of {self.table.location} is already published."
            )
        self.table.replace_partitions(
            df.withColumn("edition", lit(version)), [(version,)]
        )
        (self._published / str(version)).touch()


def _list_data_files(folder: Location) -> set[str]:
    return {
        entry.base_name for entry in folder.entries() if entry.extension == "parquet"
    }
