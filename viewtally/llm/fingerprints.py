"""Document fingerprints from closed syncmers (Edgar, 2021), using only Spark SQL functions.

A k-mer is ``k`` consecutive tokens. It is a closed syncmer if its first or last s-mer (``s``
consecutive tokens) has the minimum hash of all its s-mers. Selection depends only on the k-mer, so
it is selected in every text that contains it, regardless of context. About ``2 / (k - s + 1)`` of
all k-mers are selected, and any shared passage of ``2k - s - 1`` tokens contains at least one.
"""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_intersect,
    array_join,
    array_min,
    array_union,
    coalesce,
    col,
    concat,
    count_distinct,
    get,
    greatest,
    inline,
    isnotnull,
    least,
    lit,
    regexp_extract_all,
    sequence,
    size,
    struct,
    transform,
    try_divide,
    when,
    xxhash64,
)

from viewtally.functions import ColumnOrName
from viewtally.llm.scratch import saved

KMER_TOKENS, INNER_TOKENS = 8, 2

# A token is a word, or one character of a script that is written without spaces.
_UNSPACED_SCRIPT_RANGES = r"\x{0E00}-\x{0EFF}\x{3040}-\x{9FFF}"
_TOKEN_PATTERN = rf"[^\s{_UNSPACED_SCRIPT_RANGES}]++|\S"


def fingerprint_documents(
    docs: DataFrame, k: int = KMER_TOKENS, s: int = INNER_TOKENS
) -> DataFrame:
    """Add the ``anchors`` of each row's ``text`` and their string form as ``fingerprint``.

    Identical texts have identical fingerprints. Null or blank text has no anchors and an empty
    fingerprint, and long text is never truncated. Duplicate rows are preserved, empty input
    produces empty output, and the new columns replace existing columns of the same name.
    """
    with_anchors = docs.withColumn("anchors", closed_syncmers("text", k, s))
    return with_anchors.withColumn("fingerprint", format_anchors("anchors"))


def closed_syncmers(
    text: ColumnOrName, k: int = KMER_TOKENS, s: int = INNER_TOKENS
) -> Column:
    """Return a text's anchors in order, each with a zero-based token ``position`` and a ``hash``.

    A non-blank text too short to contain a closed syncmer gets one anchor covering all its tokens.
    """
    if not 0 < s < k:
        raise ValueError("s must be positive and smaller than k.")

    def get_window_starts(tokens: Column, window_size: int) -> Column:
        count = greatest(size(tokens) - window_size + 1, lit(0))
        return F.slice(sequence(lit(0), count), 1, count)

    def make_anchor(position: Column, tokens: Column) -> Column:
        return struct(position.alias("position"), xxhash64(tokens).alias("hash"))

    def extract_anchors(tokens: Column) -> Column:
        def find_syncmer_positions(smer_hashes: Column) -> Column:
            return F.filter(
                get_window_starts(tokens, k),
                lambda pos: least(
                    get(smer_hashes, pos), get(smer_hashes, pos + (k - s))
                )
                == array_min(F.slice(smer_hashes, pos + 1, k - s + 1)),
            )

        def to_anchors(positions: Column) -> Column:
            anchors = transform(
                positions, lambda pos: make_anchor(pos, F.slice(tokens, pos + 1, k))
            )
            too_short = (size(positions) == 0) & (size(tokens) > 0)
            return when(too_short, array(make_anchor(lit(0), tokens))).otherwise(
                anchors
            )

        smer_hashes = transform(
            get_window_starts(tokens, s),
            lambda pos: xxhash64(F.slice(tokens, pos + 1, s)),
        )
        return _let(_let(smer_hashes, find_syncmer_positions), to_anchors)

    words = regexp_extract_all(coalesce(text, lit("")), lit(_TOKEN_PATTERN), 0)
    return _let(transform(words, lambda word: xxhash64(word)), extract_anchors)


def format_anchors(anchors: ColumnOrName) -> Column:
    """Format anchors as comma-separated ``position:hash`` entries with hexadecimal hashes."""
    entries = transform(
        anchors,
        lambda a: concat(a["position"].cast("string"), lit(":"), F.hex(a["hash"])),
    )
    return array_join(entries, ",")


def anchor_similarity(left: Column, right: Column) -> Column:
    """Return the Jaccard similarity of two texts' anchor hashes, or 1 if both are empty."""
    left_hashes = left["hash"]
    right_hashes = right["hash"]
    overlap = size(array_intersect(left_hashes, right_hashes))
    union_size = size(array_union(left_hashes, right_hashes))
    return coalesce(try_divide(overlap, union_size), lit(1.0))


def match_positions(
    docs: DataFrame, k: int = KMER_TOKENS, s: int = INNER_TOKENS, min_anchors: int = 2
) -> DataFrame:
    """Locate the passages each document shares with a document that has a smaller ``doc_id``.

    Each anchor is matched to its first occurrence in the corpus, so a common passage produces one
    row per document rather than one per pair. Anchors with the same source and position shift form
    a match: ``doc_id``, the token range from ``start`` up to ``end``, ``source_id``,
    ``source_start`` and the number of ``anchors``. Rows with a null id are ignored.
    """
    with_id = docs.filter(isnotnull("doc_id"))
    anchors = saved(with_id.select("doc_id", inline(closed_syncmers("text", k, s))))
    # Materialize this side so Spark can split join partitions skewed by very frequent anchors.
    first_occurrences = saved(
        anchors.groupBy("hash")
        .agg(
            F.min(struct("doc_id", "position")).alias("origin"),
            F.max("doc_id").alias("last"),
        )
        .filter(col("origin.doc_id") < col("last"))
    )
    shift = (col("origin.position") - col("position")).alias("shift")
    return (
        anchors.join(first_occurrences, "hash")
        .filter(col("origin.doc_id") < col("doc_id"))
        .groupBy("doc_id", col("origin.doc_id").alias("source_id"), shift)
        .agg(
            F.min("position").alias("start"),
            (F.max("position") + k).alias("end"),
            count_distinct("position").alias("anchors"),
        )
        .filter(col("anchors") >= min_anchors)
        .withColumn("source_start", col("start") + col("shift"))
        .select("doc_id", "start", "end", "source_id", "source_start", "anchors")
    )


def _let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Evaluate ``value`` once for ``body``. Inside a lambda, Spark recomputes it per element."""
    return transform(array(value), body)[0]
