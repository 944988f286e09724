import zlib
from collections import Counter, defaultdict

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from tests.helpers import bag
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    documents,
    unpack_token_ids,
    with_conflicting_columns,
    with_edge_case_ids,
)
from viewtally.llm.corpus import read_table
from viewtally.llm.packing import assemble_sequences, pack_documents
from viewtally.llm.packing_plan import (
    integer_partitions,
    non_negative_least_squares,
    plan_windows,
)
from viewtally.llm.queries import WORD_TOKENIZER, packed_pieces
from viewtally.llm.tokens import get_tokenizer_path


def assert_packed(chunks, rows, window: int) -> int:
    """Assert that chunks are contiguous and cover each token once. Return the sequence count."""
    reference = Tokenizer.from_file(get_tokenizer_path(WORD_TOKENIZER))
    expected = []
    for doc_id, text in rows:
        ids = np.array(
            [*reference.encode(text or "", add_special_tokens=False).ids, 2], "<u4"
        )
        for start in range(0, len(ids), window):
            chunk_tokens = ids[start : start + window]
            expected.append(
                (doc_id, start, len(chunk_tokens), zlib.crc32(chunk_tokens), len(ids))
            )
    assert bag(chunk[:5] for chunk in chunks) == bag(expected)
    seq_lengths = Counter()
    for chunk in sorted(chunks, key=lambda chunk: chunk.offset):
        assert chunk.offset == seq_lengths[chunk.sequence_id]
        seq_lengths[chunk.sequence_id] += chunk.length
    assert (
        sorted(seq_lengths) == list(range(len(seq_lengths)))
        and max(seq_lengths.values()) <= window
    )
    return len(seq_lengths)


def test_integer_partitions_sum_to_window_size():
    assert list(integer_partitions(5, 3, 5)) == [
        (5,),
        (4, 1),
        (3, 2),
        (3, 1, 1),
        (2, 2, 1),
    ]


@pytest.mark.parametrize("seed", range(5))
def test_nnls_solution_satisfies_kkt_conditions(seed):
    rng = np.random.default_rng(seed)
    matrix = rng.random((12, 30))
    target = rng.normal(1, 2, 12)
    solution = non_negative_least_squares(matrix, target)
    neg_grad = (target - matrix @ solution) @ matrix
    assert (
        (solution >= 0).all()
        and (neg_grad < 1e-8).all()
        and abs(neg_grad @ solution) < 1e-8
    )


@settings(max_examples=100, deadline=None, derandomize=True, database=None)
@given(st.data(), st.integers(1, 100), st.integers(1, 4), st.integers(1, 20))
def test_packing_plan_matches_length_histogram(data, window, depth, bins):
    histogram = data.draw(
        st.dictionaries(st.integers(1, window), st.integers(1, 10**12))
    )
    packed_counts = Counter()
    for pattern, repeats in plan_windows(histogram, window, depth, bins):
        assert 0 < sum(pattern.elements()) <= window and repeats > 0
        packed_counts.update(
            {length: count * repeats for length, count in pattern.items()}
        )
    assert packed_counts == histogram


def test_nnls_packing_outperforms_greedy_longest_first():
    # Greedy longest-first packing pairs the length-4 chunks and needs 1,167 windows.
    assert plan_windows({4: 1000, 3: 2000}, 10, 3, 10) == [({4: 1, 3: 2}, 1000)]


def test_packs_edge_case_rows_and_skewed_lengths_without_token_loss(spark):
    rows = with_edge_case_ids(EDGE_CASE_TEXTS) + [
        (100 + n, "one and the same") for n in range(300)
    ]
    docs = with_conflicting_columns(documents(spark, rows))
    packed_df = pack_documents(docs, get_tokenizer_path(WORD_TOKENIZER), 2, window=50)
    chunks = packed_df.collect()
    assert_packed(chunks, rows, 50)

    expected = defaultdict(list)
    for chunk in sorted(chunks, key=lambda chunk: chunk.offset):
        expected[chunk.sequence_id] += unpack_token_ids(chunk.ids)
    assert {
        row[0]: unpack_token_ids(row.ids)
        for row in assemble_sequences(packed_df).collect()
    } == expected


def test_empty_input_returns_no_chunks(spark):
    assert (
        pack_documents(
            documents(spark, []), get_tokenizer_path(WORD_TOKENIZER), 2
        ).collect()
        == []
    )


def test_sample_padding_is_below_one_percent(spark, sample_folder):
    rows = (
        read_table(spark, sample_folder, "documents").select("doc_id", "text").collect()
    )
    chunks = packed_pieces(spark, sample_folder).collect()
    assert sum(chunk.length for chunk in chunks) > 0.99 * 4096 * assert_packed(
        chunks, rows, 4096
    )
