import random
import tracemalloc
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest

from tests.helpers import bag
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    documents,
    generate_words,
    with_conflicting_columns,
    with_edge_case_ids,
    words_of,
)
from viewtally.llm import repeats
from viewtally.llm.recompression import build_anchored_segments, iter_segment_batches
from viewtally.llm.repeats import remove_repeats
from viewtally.llm.words import Words


def generate_texts_with_repeats(
    rng: random.Random, window: int, vocab_size: int
) -> list[str]:
    """Generate texts of random words, periodic runs and roughly window-sized shared passages."""
    source = generate_words(rng, 6 * window, vocab_size)

    def make_chunk() -> list[str]:
        start = rng.randrange(len(source))
        size = window + rng.randint(-2, window)
        periodic = generate_words(rng, rng.randint(1, 4), 3) * rng.randint(
            1, window + 2
        )
        return rng.choice(
            [
                generate_words(rng, size, vocab_size),
                source[start : start + size],
                periodic,
            ]
        )

    return [
        " ".join(w for _ in range(rng.randint(0, 6)) for w in make_chunk())
        for _ in range(60)
    ]


def brute_force_remove_repeats(rows, window: int) -> Counter:
    def get_ngrams(words):
        return [tuple(words[i : i + window]) for i in range(len(words) - window + 1)]

    ngram_counts = Counter(w for _, text in rows for w in get_ngrams(words_of(text)))
    result = []
    for doc_id, text in rows:
        words = words_of(text)
        starts = [
            i for i, ngram in enumerate(get_ngrams(words)) if ngram_counts[ngram] > 1
        ]
        removed_indices = {i + offset for i in starts for offset in range(window)}
        remaining_words = (
            word for i, word in enumerate(words) if i not in removed_indices
        )
        result.append((doc_id, len(words), len(removed_indices), *remaining_words))
    return bag(result)


def test_word_hashes_depend_on_every_byte():
    words = [
        "a",
        "a\0",
        "a" * 8,
        "a" * 9,
        "a" * 8 + "b" * 8 + "c" * 8,
        "a" * 8 + "c" * 8 + "b" * 8,
    ]
    hashes = Words.of(pa.array([" ".join(words), None, *words])).hashes().tolist()
    assert hashes[:6] == hashes[6:] and len(set(hashes)) == 6


@pytest.mark.parametrize("vocabulary", [2, 5, 5000])
@pytest.mark.parametrize("window", [1, 8, 35, 64])
def test_identical_windows_share_anchor_regardless_of_context(window, vocabulary):
    rng, anchors = random.Random(window), {}
    texts = [
        text
        for _ in range(5)
        for text in generate_texts_with_repeats(rng, window, vocabulary)
    ]
    for batch in (texts, texts[::-1], *([text] for text in texts[:40])):
        words = Words.of(pa.array(batch))
        tokenized = list(map(words_of, batch))
        segments = build_anchored_segments(words.hashes(), words.offsets, window)
        assert segments.count.sum() == np.maximum(words.counts - window + 1, 0).sum()
        for text_idx, first, count, anchor, _ in zip(*segments):
            for start in range(first, first + count):
                ngram = tuple(tokenized[text_idx][start : start + window])
                assert anchors.setdefault(ngram, anchor) == anchor


@pytest.mark.parametrize("step", [1, 34, 35, 1000])
def test_batched_window_anchors_match_unbatched(step):
    words = Words.of(
        pa.array(
            [None, *generate_texts_with_repeats(random.Random(step), 35, 5)[:12], ""]
        )
    )

    def count_window_anchors(*batches) -> Counter:
        segments = (segment for batch in batches for segment in zip(*batch))
        return bag(
            (t, first + n, a)
            for t, first, count, a, _ in segments
            for n in range(count)
        )

    args = words.hashes(), words.offsets, 35
    assert count_window_anchors(
        *iter_segment_batches(*args, step)
    ) == count_window_anchors(build_anchored_segments(*args))


def test_recompressing_long_text_uses_bounded_memory():
    word_hashes = np.random.default_rng(0).integers(
        2**63, size=2_000_000, dtype=np.uint64
    )
    tracemalloc.start()
    try:
        batches = iter_segment_batches(word_hashes, np.array([0, len(word_hashes)]), 35)
        assert sum(batch.count.sum() for batch in batches) == len(word_hashes) - 34
        assert tracemalloc.get_traced_memory()[1] < 20 << 20
    finally:
        tracemalloc.stop()


def test_random_text_has_few_segments_with_mostly_unique_anchors():
    words = Words.of(pa.array([" ".join(generate_words(random.Random(1), 50_000))]))
    segments = build_anchored_segments(words.hashes(), words.offsets, 35)
    assert 0.99 * len(segments.anchor) < len(set(segments.anchor)) < 50_000 / 8


@pytest.mark.parametrize(("window", "vocabulary"), [(35, 5000), (12, 2)])
def test_remove_repeats_matches_brute_force(spark, window, vocabulary):
    rng = random.Random(3)
    texts = generate_texts_with_repeats(rng, window, vocabulary)
    long_text = " ".join([*generate_words(rng, 200_000), texts[1], texts[2]])
    rows = with_edge_case_ids(
        [*EDGE_CASE_TEXTS, long_text, *texts, " ".join(generate_words(rng, 50))]
    )

    cleaned_rows = remove_repeats(
        with_conflicting_columns(documents(spark, rows)), window
    ).collect()

    actual = bag(
        (row.doc_id, row.n_words, row.n_removed, *words_of(row.text))
        for row in cleaned_rows
    )
    assert actual == brute_force_remove_repeats(rows, window)


def test_common_passage_is_not_shuffled_per_document(spark):
    rng = random.Random(4)
    passage = generate_words(rng, 400)
    texts = [
        generate_words(rng, 3) + passage + generate_words(rng, 3) for _ in range(200)
    ]
    texts += [
        generate_words(rng, 40) + passage[100:136],
        passage[:200] + generate_words(rng, 1) + passage[201:],
    ]
    rows = list(enumerate(map(" ".join, texts)))
    docs = documents(spark, rows).repartition(3)

    assert repeats._extract_segments(docs, 35).count() < 8 * len(rows)
    cleaned_rows = remove_repeats(docs).collect()

    actual = bag(
        (row.doc_id, row.n_words, row.n_removed, *words_of(row.text))
        for row in cleaned_rows
    )
    assert actual == brute_force_remove_repeats(rows, 35)


def test_preserves_whitespace_and_passthrough_columns(spark):
    rows = [(1, " a\tb\nX Y  Z\nc\n\nd "), (2, "X\nY Z"), (3, None), (4, "X  Y\r\n")]
    docs = with_conflicting_columns(documents(spark, rows))
    cleaned_df = remove_repeats(docs, 3, keep=["doc_id", "first", "n_words"])
    assert bag(cleaned_df, "first", "text", "n_words") == bag(
        ("clash", *rest)
        for rest in [(" a\tb\nc\n\nd ", 7), ("", 3), (None, 0), ("X  Y\r\n", 2)]
    )


def test_empty_input_returns_no_rows(spark):
    assert remove_repeats(documents(spark, [])).collect() == []
