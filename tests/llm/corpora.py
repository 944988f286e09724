"""Small test corpora. All words and texts are synthetic."""

import random
import re
from collections.abc import Iterable

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from tests.helpers import make_df
from viewtally.llm.corpus import DOCUMENTS_SCHEMA

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n\x0b\x0c ",
    "x",
    "It's  they'RE 'll.\n\nWe've 1234, 5.6 km　  far!\x85 ~ ~\n~ a~",
    "Café ́x İSTANBUL ΟΔΟΣ ǅ ß 漢字かな 🦉👩‍🔬 ﻿\x00\x1c ᠎.",
    "one<|endoftext|>two <|startoftext|> <|ENDOFTEXT|>\n<|endoftext|>. <|end",
    "z" * 5000 + " " + "no" * 3000 + " " + "." * 999,
]

# Column names that the operators use internally.
_INTERNAL_COLUMN_NAMES = """id_key text_key ids start length rank salt count first anchor anchors size digest
    group row key score accepted spans n_words n_tokens lang_pred target content page label
    fingerprint"""


def generate_words(rng: random.Random, count: int, vocab_size: int = 5000) -> list[str]:
    return [f"w{rng.randrange(vocab_size)}" for _ in range(count)]


def words_of(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def unpack_token_ids(packed: bytes) -> list[int]:
    return np.frombuffer(packed, "<u4").tolist()


def documents(spark: SparkSession, rows: Iterable[tuple]) -> DataFrame:
    """Build a multi-partition documents DataFrame from (doc_id, text[, lang[, source]]) tuples."""
    padded_rows = [(*row, None, None)[:4] for row in rows]
    records = [(*row, None if row[1] is None else len(row[1])) for row in padded_rows]
    return make_df(spark, DOCUMENTS_SCHEMA, records).coalesce(3)


def with_edge_case_ids(texts: Iterable[str | None]) -> list[tuple]:
    """Assign sequential ids, then append a duplicate row, a duplicate id and two null ids."""
    rows = list(enumerate(texts))
    return [*rows, rows[-1], (0, "same id, other text"), (None, "no id"), (None, None)]


def with_conflicting_columns(df: DataFrame) -> DataFrame:
    return df.withColumns(
        {name: lit("clash") for name in _INTERNAL_COLUMN_NAMES.split()}
    )
