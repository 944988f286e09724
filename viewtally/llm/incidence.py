"""The document-by-n-gram incidence matrix, pruned to candidate rows and grouped for blocking.

At Jaccard threshold ``t``, a set of size ``n`` must share ``ceil(t n)`` n-grams with any match. Its
*slack* is the number of remaining n-grams. This gives three filters with no false negatives:

- A set with more unique n-grams (found in no other set) than its slack has no match. The first
  block of matrix columns is enough to prune most sets, so their other columns are never shuffled.
- Prefix filter: with n-grams ordered by frequency, two matching sets share an n-gram among the
  first ``slack + 1`` of each, their *prefixes* (Chaudhuri, Ganti and Kaushik, 2006). A frequent
  line or passage alone therefore does not produce candidate pairs.
- Positional filter: from the first common n-gram onward, a set must have enough n-grams left for
  the required overlap (Xiao, Wang, Lin and Yu, 2008). This gives each prefix n-gram a ``reach``:
  the maximum size of a set that can match at that position. Pages that share a template but fall
  below the threshold are therefore never compared pairwise.
"""

import hashlib
from collections.abc import Iterator
from dataclasses import dataclass
from fractions import Fraction

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    count,
    explode,
    expr,
    first,
    greatest,
    lit,
    monotonically_increasing_id,
    posexplode,
    size,
    sort_array,
    struct,
)

from viewtally.llm.arrays import to_list_array
from viewtally.llm.corpus import ROW_KEY, row_key
from viewtally.llm.overlaps import shingle_rows
from viewtally.llm.scratch import MaterializeFn
from viewtally.llm.tasks import add_computed_columns, map_batches, slice_batches
from viewtally.operators.joins import join_lookup

# Fraction of columns in the first block, as a multiple of the slack fraction (1 - threshold).
_FIRST_BLOCK_MARGIN = Fraction(3, 2)


@dataclass(frozen=True)
class Incidence:
    """DataFrames that describe a corpus by its distinct shingle sets.

    ``documents`` has each row's ``doc_id``, row key, set ``size`` and set ``digest``. ``sets`` has
    each non-empty set's ``digest``, ``set_id`` and ``first_id``, the smallest id of its documents.
    ``rows`` has the candidate sets: ``set_id``, ``size``, ``shingles``, the shared n-grams of the
    ``prefix``, and a ``leader``. The leader is the set with the lowest rarity score among those
    sharing a prefix n-gram with the row, so near-duplicates tend to have the same leader.
    """

    documents: DataFrame
    sets: DataFrame
    rows: DataFrame

    @classmethod
    def of(
        cls, docs: DataFrame, n: int, threshold: Fraction, save: MaterializeFn
    ) -> "Incidence":
        keyed_docs = docs.select(col("doc_id").cast("long"), *row_key(), "text")
        documents = save(
            _summarize_shingle_sets(
                keyed_docs, n, min(_FIRST_BLOCK_MARGIN * (1 - threshold), 1)
            )
        )
        sets = save(_deduplicate_sets(documents))
        rows = save(
            _compute_full_shingle_sets(
                keyed_docs, save(_filter_candidate_sets(sets, threshold)), n
            )
        )
        prefixes = save(_build_prefix_index(rows, threshold, save))
        rows = rows.join(_assign_leaders(prefixes, save), "set_id")
        sets = sets.select("digest", "set_id", "first_id")
        return cls(documents.drop("sample"), sets, save(rows))


def _max_unmatched_shingles(threshold: Fraction) -> Column:
    numerator, denominator = threshold.as_integer_ratio()
    return expr(f"size * {denominator - numerator} DIV {denominator}")


def _summarize_shingle_sets(
    keyed_docs: DataFrame, n: int, sample_fraction: Fraction
) -> DataFrame:
    """Compute each document's shingle set size, digest and ``sample`` (its first column block)."""
    max_hash = int(sample_fraction * (2**64 - 1)) - 2**63

    def summarize_batch(batch: pa.RecordBatch) -> tuple:
        shingles, offsets = shingle_rows(batch["text"], n)
        digests = [
            hashlib.sha256(row).digest()[:16]
            for row in np.split(shingles, offsets[1:-1])
        ]
        sample_indices = np.flatnonzero(shingles <= max_hash)
        sample = to_list_array(
            shingles[sample_indices], np.searchsorted(sample_indices, offsets)
        )
        return np.diff(offsets), digests, sample

    ddl = "size BIGINT, digest BINARY, sample ARRAY<BIGINT>"
    return add_computed_columns(keyed_docs, summarize_batch, ddl, ["doc_id", *ROW_KEY])


def _deduplicate_sets(documents: DataFrame) -> DataFrame:
    """Return one row per distinct non-empty set, with the row key of a representative document."""
    representative = first(struct(*ROW_KEY, "size", "sample")).alias("example")
    return (
        documents.filter("size > 0")
        .groupBy("digest")
        .agg(F.min("doc_id").alias("first_id"), representative)
        .select(
            "digest",
            "first_id",
            "example.*",
            monotonically_increasing_id().alias("set_id"),
        )
    )


def _filter_candidate_sets(sets: DataFrame, threshold: Fraction) -> DataFrame:
    """Drop sets whose sample has too many unique n-grams for any match to reach the threshold."""
    shingle_counts = (
        sets.select("set_id", explode("sample").alias("shingle"))
        .groupBy("shingle")
        .agg(F.min("set_id").alias("set_id"), count("*").alias("holders"))
    )
    unique_counts = shingle_counts.filter("holders = 1").groupBy("set_id").count()
    with_counts = (
        sets.drop("sample").join(unique_counts, "set_id", "left").fillna(0, "count")
    )
    return with_counts.filter(
        col("count") <= _max_unmatched_shingles(threshold)
    ).select(*ROW_KEY, "set_id")


def _compute_full_shingle_sets(
    keyed_docs: DataFrame, candidates: DataFrame, n: int
) -> DataFrame:
    def shingle_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
        for batch in slice_batches(batches, "text"):
            shingles, offsets = shingle_rows(batch["text"], n)
            yield batch["set_id"], np.diff(offsets), to_list_array(shingles, offsets)

    texts = (
        join_lookup(keyed_docs, candidates, ROW_KEY, "inner")
        .select("set_id", "text")
        .distinct()
    )
    return map_batches(
        texts, shingle_batches, "set_id BIGINT, size BIGINT, shingles ARRAY<BIGINT>"
    )


def _build_prefix_index(
    rows: DataFrame, threshold: Fraction, save: MaterializeFn
) -> DataFrame:
    """List each set's shared prefix shingles with their ``reach`` and set rarity (``oddness``)."""
    entries = rows.select("set_id", "size", explode("shingles").alias("shingle"))
    shared_shingles = save(entries.groupBy("shingle").count().filter("count > 1"))
    sorted_shingles = (
        entries.join(shared_shingles, "shingle")
        .groupBy("set_id", "size")
        .agg(
            sort_array(collect_list(struct("count", "shingle")))["shingle"].alias(
                "shared"
            ),
            F.sum(1 / col("count")).alias("rarity"),
        )
    )
    unique_count = col("size") - size("shared")
    prefix = F.slice(
        "shared",
        1,
        greatest(_max_unmatched_shingles(threshold) + 1 - unique_count, lit(0)).cast(
            "int"
        ),
    )
    rarity_score = ((unique_count + col("rarity")) / col("size")).alias("oddness")
    numerator, denominator = threshold.as_integer_ratio()
    max_match_size = expr(
        f"(size - own - place) * {numerator + denominator} DIV {numerator} - size"
    ).alias("reach")
    return (
        sorted_shingles.select(
            "set_id",
            "size",
            rarity_score,
            unique_count.alias("own"),
            prefix.alias("prefix"),
        )
        .select("*", posexplode("prefix").alias("place", "shingle"))
        .select("set_id", "oddness", "shingle", max_match_size)
    )


def _assign_leaders(prefixes: DataFrame, save: MaterializeFn) -> DataFrame:
    """Assign each set a leader: the lowest-rarity set that shares a prefix n-gram with it."""
    best_candidate = F.min(struct("oddness", "set_id")).alias("nominee")
    prefix = collect_list(struct("shingle", "reach")).alias("prefix")
    leader_candidates = prefixes.groupBy("shingle").agg(
        best_candidate, count("*").alias("holders")
    )
    return (
        prefixes.join(save(leader_candidates.filter("holders > 1")), "shingle")
        .groupBy("set_id")
        .agg(F.min("nominee")["set_id"].alias("leader"), prefix)
    )
