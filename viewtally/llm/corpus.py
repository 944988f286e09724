"""Corpus table schemas, readers and the row key that operators use to identify documents."""

from collections.abc import Sequence
from uuid import uuid4

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, isnull, lit, struct, xxhash64

DOCUMENTS_SCHEMA = (
    "doc_id BIGINT, text STRING, lang STRING, source STRING, n_chars BIGINT"
)
DOCUMENT_COLUMNS = ("doc_id", "text", "lang", "source", "n_chars")

ROW_KEY = ["id_key", "text_key"]
ROW_KEY_DDL = "id_key BIGINT, text_key BIGINT"


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read ``documents``, ``labels`` or ``embeddings`` from ``<folder>/<name>.parquet``."""
    return spark.read.parquet(f"{folder}/{name}.parquet")


def row_key() -> list[Column]:
    """Return the two non-null key columns used to join results back to their documents.

    Ids may be null or duplicated, so the key includes a hash of the text. Rows with the same id and
    text share a key. Duplicate texts with different ids do not, which avoids hot keys in joins.
    """
    return [
        coalesce(col("doc_id").cast("long"), lit(0)).alias("id_key"),
        xxhash64(isnull("doc_id"), isnull("text"), "text").alias("text_key"),
    ]


def select_unique_columns(df: DataFrame, *names: str) -> DataFrame:
    """Select the given columns, ignoring duplicate names."""
    return df.select(*dict.fromkeys(names))


def join_on_row_key(
    docs: DataFrame, columns: Sequence[str], results: DataFrame, how: str = "left"
) -> tuple[DataFrame, str]:
    """Join the given document ``columns`` to ``results``, which must have one row per row key.

    The result columns are packed into a uniquely named struct to avoid name collisions. Returns the
    joined DataFrame and the name of the struct column.
    """
    struct_name = f"findings_{uuid4().hex}"
    join_keys = [f"{struct_name}_{key}" for key in ROW_KEY]
    left = docs.select(
        *dict.fromkeys(columns), *(c.alias(k) for c, k in zip(row_key(), join_keys))
    )
    right = results.select(*ROW_KEY, struct(*results.drop(*ROW_KEY).columns))
    return (
        left.join(right.toDF(*join_keys, struct_name), join_keys, how).drop(*join_keys),
        struct_name,
    )
