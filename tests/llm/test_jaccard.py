import random
from fractions import Fraction
from itertools import combinations

import numpy as np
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
from viewtally.llm import jaccard
from viewtally.llm.arrays import offsets_of
from viewtally.llm.jaccard import (
    drop_near_duplicates,
    jaccard_components,
    jaccard_edges,
)
from viewtally.llm.overlaps import count_overlaps


def shingles(text: str | None, n: int) -> frozenset:
    words = [word.encode().lower() for word in words_of(text)]
    starts = range(max(len(words) - n + 1, bool(words)))
    return frozenset(tuple(words[start : start + n]) for start in starts)


def jaccard_similarity(a: frozenset, b: frozenset) -> Fraction:
    return Fraction(len(a & b), len(a | b) or 1)


def generate_near_duplicates(rng: random.Random) -> list[str]:
    """Generate edited copies, sliding windows, shared passages and small-vocabulary texts."""

    def mutate_words(words: list[str], num_edits: int) -> list[str]:
        words = list(words)
        for _ in range(num_edits):
            words[rng.randrange(len(words))] = f"new{rng.randrange(10**6)}"
        return words

    base = generate_words(rng, 120)
    chain_words = generate_words(rng, 500)
    passage = generate_words(rng, 60)
    texts = [mutate_words(base, rng.randint(0, 4)) for _ in range(80)]
    texts += [chain_words[start : start + 100] for start in range(0, 400, 6)]
    texts += [passage + generate_words(rng, rng.randint(0, 25)) for _ in range(40)]
    texts += [generate_words(rng, rng.randint(1, 40), 2) for _ in range(60)]
    texts += [["A", "b"], ["a", "B"], ["É"], ["é"], [word.upper() for word in base]]
    return [" ".join(words) for words in rng.sample(texts, len(texts))]


def test_sparse_product_matches_dense_product():
    rng = np.random.default_rng(0)
    density = np.where(np.arange(6000) % 3, 0.01, 0.6)
    left = rng.random((600, 6000)) < density
    right = rng.random((150, 6000)) < density
    sparse = (
        (np.nonzero(matrix)[1], offsets_of(matrix.sum(1))) for matrix in (left, right)
    )
    assert (count_overlaps(*sparse) == left.astype(float) @ right.T).all()


@pytest.mark.parametrize(
    ("n", "threshold", "entries"), [(4, "0.85", 2000), (2, "0.5", 1 << 18)]
)
def test_components_match_brute_force(spark, n, threshold, entries):
    rows = with_edge_case_ids(
        [*EDGE_CASE_TEXTS, *generate_near_duplicates(random.Random(n))]
    )
    shingle_sets = [shingles(text, n) for _, text in rows]
    components = [{i} for i in range(len(rows))]
    for a, b in combinations(range(len(rows)), 2):
        if components[a] is not components[b] and jaccard_similarity(
            shingle_sets[a], shingle_sets[b]
        ) >= Fraction(threshold):
            for i in (merged := components[a] | components[b]):
                components[i] = merged
    expected = [
        (
            doc_id,
            len(doc_shingles),
            min({rows[i][0] for i in component} - {None}, default=None),
            len(component),
        )
        for (doc_id, _), doc_shingles, component in zip(rows, shingle_sets, components)
    ]
    docs = with_conflicting_columns(documents(spark, rows))
    assert bag(jaccard_components(docs, n, float(threshold), entries)) == bag(expected)


def test_emits_each_edge_between_distinct_shingle_sets_once(spark):
    rows = list(enumerate([None, *generate_near_duplicates(random.Random(7))]))
    canonical_ids = {frozenset(): None}
    for doc_id, text in rows:
        canonical_ids.setdefault(shingles(text, 5), doc_id)
    expected = [
        (
            canonical_ids[a],
            canonical_ids[b],
            len(a & b),
            float(jaccard_similarity(a, b)),
        )
        for a, b in combinations(canonical_ids, 2)
        if jaccard_similarity(a, b) >= Fraction("0.8")
    ]

    edges_df, members_df = jaccard_edges(documents(spark, rows), block_entries=3000)

    assert bag(edges_df) == bag(expected) and any(edge[3] == 0.8 for edge in expected)
    assert bag(members_df) == bag(
        (doc_id, canonical_ids[shingles(text, 5)]) for doc_id, text in rows
    )


def test_large_candidate_groups_skip_cross_block_products(spark, monkeypatch):
    rng = random.Random(3)
    original_block_pairs = jaccard._block_pairs
    pair_counts = []

    def spy_block_pairs(*args):
        pair_counts.append((pairs_df := original_block_pairs(*args)).count())
        return pairs_df

    monkeypatch.setattr(jaccard, "_block_pairs", spy_block_pairs)
    original = generate_words(rng, 100)
    template = generate_words(rng, 100)
    near_duplicates = [original + generate_words(rng, 3) for _ in range(400)]
    templated = [template + [f"own{n}"] + generate_words(rng, 15) for n in range(400)]
    docs = documents(spark, enumerate(map(" ".join, near_duplicates + templated)))

    components_df = jaccard_components(docs, block_entries=5000)

    assert bag(components_df, "component_size") == {
        (400,): 400,
        (1,): 400,
    } and pair_counts == [0]


def test_deduplication_keeps_one_row_per_component(spark):
    long_text = " ".join(generate_words(random.Random(1), 200_000))
    expected_rows = [
        (3, long_text),
        (5, "twice"),
        (6, None),
        (7, None),
        (None, "alone"),
    ]
    duplicate_rows = [
        (None, long_text),
        (9, f"{long_text} and more"),
        (5, "twice"),
        (8, "TWICE"),
    ]
    docs = with_conflicting_columns(documents(spark, expected_rows + duplicate_rows))
    deduplicated_df = drop_near_duplicates(
        docs, keep=["doc_id", "text", "id_key", "row"]
    )
    assert bag(deduplicated_df) == bag(
        (*row, "clash", "clash") for row in expected_rows
    )


def test_empty_input_returns_no_components(spark):
    assert jaccard_components(documents(spark, [])).collect() == []
