"""Substring deduplication: remove long passages that occur more than once in a corpus."""

from collections.abc import Iterator, Sequence
from functools import reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, collect_set, struct

from viewtally.llm.arrays import (
    to_binary_array,
    offsets_of,
    offsets_to_row_indices,
    concat_ranges,
    row_sums,
    get_values_and_offsets,
    window_hashes,
)
from viewtally.llm.corpus import ROW_KEY, ROW_KEY_DDL, join_on_row_key, row_key
from viewtally.llm.recompression import Segments, iter_segment_batches
from viewtally.llm.scratch import saved, working_tables
from viewtally.llm.tasks import add_computed_columns, map_batches, slice_batches
from viewtally.llm.words import Words

_SPAN_COLUMNS = [*ROW_KEY, "first", "count"]
_SEGMENTS_SCHEMA = f"{ROW_KEY_DDL}, first INT, count INT, anchor BIGINT, digest BIGINT, settled BOOLEAN"


def remove_repeats(
    docs: DataFrame, window: int = 35, keep: Sequence[str] = ("doc_id",)
) -> DataFrame:
    """Remove from ``text`` every sequence of ``window`` words that occurs more than once.

    Duplicates may be anywhere, including in the same document, and all occurrences are removed.
    Windows are matched against the original input. Returns the ``keep`` columns, the remaining
    ``text``, ``n_words`` and ``n_removed``. Whitespace between remaining words is preserved.

    Recompression assigns each window an anchor symbol, and consecutive windows with the same
    anchor form a segment. Only segments are shuffled, about one per nine words. If an anchor occurs
    once, its windows are unique. If all segments of an anchor have the same digest, all their
    windows are duplicates. The windows of the remaining segments, at passage boundaries, are
    compared individually. Comparisons use 64-bit hashes within the same anchor.

    Duplicate segments or windows within a batch are resolved map-side, and only one copy is
    shuffled. A passage found in most documents thus costs one span per document, plus its
    boundaries.

    A null text stays null and has zero words, and a text shorter than the window is unchanged.
    Duplicate rows count as repeats of each other; ids may be null or non-unique. Empty input gives
    empty output, and an output column replaces a ``keep`` column of the same name.
    """
    if window < 1:
        raise ValueError("The window must hold at least one word.")
    docs_with_spans, spans_col = join_on_row_key(
        docs, [*keep, "text"], find_repeated_windows(docs, window)
    )

    def remove_spans(batch: pa.RecordBatch) -> tuple:
        words = Words.of(batch["text"])
        _, first, count = _flatten_spans(batch[spans_col], words)
        deltas = np.bincount(first, minlength=len(words.starts) + 1)
        deltas -= np.bincount(first + count + window - 1, minlength=len(deltas))
        remove_mask = np.cumsum(deltas)[:-1] > 0
        text = pc.if_else(
            batch["text"].is_valid(), _remove_words(words, remove_mask), None
        )
        return text, words.counts, row_sums(remove_mask, words.offsets, np.int64)

    return add_computed_columns(
        docs_with_spans,
        remove_spans,
        "text STRING, n_words BIGINT, n_removed BIGINT",
        keep,
    )


def find_repeated_windows(docs: DataFrame, window: int) -> DataFrame:
    """Return the repeated windows per row key, as spans of ``count`` windows from word ``first``."""
    with working_tables(docs.sparkSession, "repeats") as materialize:
        segments = materialize(_extract_segments(docs, window))
        is_unresolved = ~col("settled")
        is_uniform = (F.min("digest") == F.max("digest")).alias("uniform")
        anchor_stats = (
            segments.filter(is_unresolved)
            .groupBy("anchor")
            .agg(is_uniform, F.count("*").alias("uses"))
        )
        shared_anchors = materialize(anchor_stats.filter(col("uses") > 1).drop("uses"))
        spans = segments.filter(is_unresolved).select(*_SPAN_COLUMNS, "anchor")
        candidates = materialize(spans.join(shared_anchors, "anchor"))

        windows = materialize(
            _expand_to_single_windows(docs, candidates.filter(~col("uniform")), window)
        )
        duplicate_keys = (
            windows.filter(is_unresolved)
            .groupBy("anchor", "digest")
            .count()
            .filter(col("count") > 1)
        )
        confirmed = windows.filter(is_unresolved).join(
            materialize(duplicate_keys), ["anchor", "digest"], "left_semi"
        )
        repeated = (
            segments.union(windows).filter("settled"),
            candidates.filter("uniform"),
            confirmed,
        )
        return saved(
            _group_spans_by_row(
                reduce(DataFrame.union, (df.select(*_SPAN_COLUMNS) for df in repeated))
            )
        )


def _extract_segments(docs: DataFrame, window: int) -> DataFrame:
    def recompress(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
        for batch in slice_batches(batches, "text"):
            words = Words.of(batch["text"])
            for segments in iter_segment_batches(words.hashes(), words.offsets, window):
                yield _segments_to_columns(batch, *_deduplicate_segments(segments))

    return map_batches(docs.select(*row_key(), "text"), recompress, _SEGMENTS_SCHEMA)


def _segments_to_columns(
    batch: pa.RecordBatch, segments: Segments, is_resolved: np.ndarray
) -> tuple:
    keys = (batch[key].take(segments.text) for key in ROW_KEY)
    hashes = segments.anchor.view(np.int64), segments.digest.view(np.int64)
    return *keys, segments.first, segments.count, *hashes, is_resolved


def _deduplicate_segments(segments: Segments) -> tuple[Segments, np.ndarray]:
    """Return the distinct segments, followed by merged spans of duplicates flagged as resolved.

    One copy of each duplicated segment is enough to compare against the rest of the corpus.
    """
    order = np.lexsort((segments.digest, segments.anchor))
    equals_next = (np.diff(segments.anchor[order]) == 0) & (
        np.diff(segments.digest[order]) == 0
    )
    earlier = order[:-1][equals_next]
    later = order[1:][equals_next]
    distinct = np.delete(np.arange(len(order)), later)
    duplicates = np.union1d(earlier, later)

    text_indices = segments.text[duplicates]
    first = segments.first[duplicates]
    count = segments.count[duplicates]
    is_span_start = np.ones(len(duplicates), bool)
    is_span_start[1:] = (np.diff(text_indices) != 0) | (np.diff(first) != count[:-1])
    output_indices = np.concatenate([distinct, duplicates[is_span_start]])
    result = Segments(*(field[output_indices] for field in segments))
    result.count[len(distinct) :] = np.add.reduceat(
        count, np.flatnonzero(is_span_start)
    )
    return result, np.arange(len(output_indices)) >= len(distinct)


def _expand_to_single_windows(
    docs: DataFrame, segments: DataFrame, window: int
) -> DataFrame:
    """Join segments back to their texts and expand them into one segment per window."""
    keyed_docs = docs.select(*row_key(), "doc_id", "text")
    spans_by_row = _group_spans_by_row(segments, "anchor")
    docs_with_spans, spans_col = join_on_row_key(
        keyed_docs, [*ROW_KEY, "text"], spans_by_row, "inner"
    )

    def expand_spans(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
        for batch in slice_batches(batches, "text"):
            words = Words.of(batch["text"])
            text_indices, first, count = _flatten_spans(batch[spans_col], words)
            text_indices = np.repeat(text_indices, count)
            starts = concat_ranges(first, count)
            anchors = np.repeat(
                get_values_and_offsets(pc.struct_field(batch[spans_col], "anchor"))[0],
                count,
            )
            hashes = window_hashes(words.hashes(), window)[starts]
            spans = (
                text_indices,
                starts - words.offsets[text_indices],
                np.ones(len(starts), np.int64),
            )
            yield _segments_to_columns(
                batch, *_deduplicate_segments(Segments(*spans, anchors, hashes))
            )

    return map_batches(docs_with_spans, expand_spans, _SEGMENTS_SCHEMA)


def _group_spans_by_row(spans: DataFrame, *extra_cols: str) -> DataFrame:
    """Collect each row's spans into parallel arrays, whose size is bounded by the text length."""
    fields = ["first", "count", *extra_cols]
    grouped = spans.groupBy(*ROW_KEY).agg(collect_set(struct(*fields)).alias("all"))
    return grouped.select(*ROW_KEY, *(col("all")[name].alias(name) for name in fields))


def _flatten_spans(
    spans: pa.StructArray, words: Words
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return each span's text index, first word index within the batch, and window count."""
    first, offsets = get_values_and_offsets(pc.struct_field(spans, "first"))
    count, _ = get_values_and_offsets(pc.struct_field(spans, "count"))
    text_indices = offsets_to_row_indices(offsets)
    return text_indices, words.offsets[text_indices] + first, count


def _remove_words(words: Words, remove_mask: np.ndarray) -> pa.Array:
    """Return the texts without the flagged words and their trailing whitespace."""
    removed_indices = np.flatnonzero(remove_mask)
    text_indices = offsets_to_row_indices(words.offsets)
    next_starts = np.append(words.starts, len(words.data))[removed_indices + 1]
    lengths = (
        np.minimum(next_starts, words.text_offsets[text_indices[removed_indices] + 1])
        - words.starts[removed_indices]
    )
    deltas = np.zeros(len(words.data) + 1, np.int8)
    deltas[words.starts[removed_indices]] = 1
    deltas[words.starts[removed_indices] + lengths] -= 1
    keep_mask = np.cumsum(deltas[:-1], dtype=np.int8) == 0
    offset_shifts = offsets_of(lengths)[np.searchsorted(removed_indices, words.offsets)]
    return to_binary_array(
        words.data[keep_mask], words.text_offsets - offset_shifts
    ).view(pa.string())
