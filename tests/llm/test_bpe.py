"""Test both encoders and the decoder against the tokenizers library's output on full texts."""

import hashlib
import json
import random
import time
from functools import cache
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from tests.helpers import bag, make_df
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    documents,
    unpack_token_ids,
    with_conflicting_columns,
    with_edge_case_ids,
)
from viewtally.llm import tokens
from viewtally.llm.bpe import (
    BacktrackingEncoder,
    OffsetDecoder,
    decode_ids,
    encode_texts,
)
from viewtally.llm.corpus import read_table
from viewtally.llm.queries import BYTE_TOKENIZER, WORD_TOKENIZER, encoded_documents
from viewtally.llm.tokens import DocumentEncoder, get_tokenizer_path

parametrize_tokenizers = pytest.mark.parametrize(
    "name", [WORD_TOKENIZER, BYTE_TOKENIZER]
)
FRAGMENTS = [*"  \n\n\t.,'~!sa1Zé́  漢", "'re", "the", "ing", "<|endoftext|>"]
TEXT_STRATEGY = st.lists(
    st.sampled_from(FRAGMENTS) | st.text(max_size=3), max_size=30
).map("".join)


@cache
def coders(name: str) -> tuple:
    path = get_tokenizer_path(name)
    implementations = (
        BacktrackingEncoder(path),
        DocumentEncoder(path, 2),
        OffsetDecoder(path),
    )
    return Tokenizer.from_file(path), *implementations


def split_by_offsets(ids: np.ndarray, offsets: np.ndarray) -> list[list[int]]:
    return [row.tolist() for row in np.split(ids, offsets[1:-1])]


@parametrize_tokenizers
@settings(max_examples=300, deadline=None, derandomize=True, database=None)
@given(texts=st.lists(TEXT_STRATEGY, min_size=1, max_size=6))
def test_encode_and_decode_match_reference_tokenizer(name, texts):
    reference, backtracking_encoder, caching_encoder, decoder = coders(name)
    expected = [reference.encode(text, add_special_tokens=False).ids for text in texts]
    encoded = backtracking_encoder.encode(pa.array(texts))
    assert split_by_offsets(*encoded) == expected
    assert split_by_offsets(*caching_encoder.encode(pa.array(texts))) == [
        [*ids, 2] for ids in expected
    ]
    assert decoder.decode(*encoded) == reference.decode_batch(
        expected, skip_special_tokens=False
    )


@parametrize_tokenizers
def test_backtracking_on_concatenated_tokens_matches_reference(name):
    reference, backtracking_encoder, *_ = coders(name)
    rng = random.Random(1)
    subwords = sorted(
        token.removesuffix("</w>").lstrip("Ġ") for token in reference.get_vocab()
    )
    texts = ["".join(rng.choices(subwords, k=3)) for _ in range(15_000)]
    texts += ["".join(rng.choices("aeo-", k=rng.randint(1, 40))) for _ in range(5000)]
    expected = [
        row.ids for row in reference.encode_batch(texts, add_special_tokens=False)
    ]
    assert split_by_offsets(*backtracking_encoder.encode(pa.array(texts))) == expected


def test_encoding_time_is_linear_in_word_length():
    def time_encoding(length: int) -> float:
        start = time.process_time()
        coders(BYTE_TOKENIZER)[1].encode(pa.array(["aab" * length]))
        return time.process_time() - start

    time_encoding(1)
    assert time_encoding(160_000) < 40 * time_encoding(20_000)


@parametrize_tokenizers
def test_decoding_random_ids_matches_reference(name):
    reference, *_, decoder = coders(name)
    rng = np.random.default_rng(2)
    ids = rng.integers(0, rng.choice([256, 52_000], 4000))
    expected = reference.decode_batch(
        ids.reshape(-1, 8).tolist(), skip_special_tokens=False
    )
    assert decoder.decode(ids, np.arange(0, 4001, 8)) == expected


def test_word_cache_eviction_preserves_encoding(monkeypatch):
    monkeypatch.setattr(tokens, "_REMEMBERED_WORDS", 50)
    reference = coders(WORD_TOKENIZER)[0]
    encoder = DocumentEncoder(get_tokenizer_path(WORD_TOKENIZER), 2)
    for step in range(30):
        text = " ".join(f"word{i}" for i in range(step * 5, step * 5 + 10))
        assert encoder.encode(pa.array([text]))[0].tolist() == [
            *reference.encode(text).ids,
            2,
        ]
    assert len(encoder._memory._known) <= 60


def test_prefix_space_tokenizer_falls_back_to_full_text_encoding(tmp_path):
    config = json.loads(Path(get_tokenizer_path(BYTE_TOKENIZER)).read_text())
    config["pre_tokenizer"]["add_prefix_space"] = True
    (path := tmp_path / "prefixed.json").write_text(json.dumps(config))
    text = "one.\ntwo, three"
    expected = Tokenizer.from_file(str(path)).encode(text).ids
    assert DocumentEncoder(str(path), 2).encode(pa.array([text]))[0].tolist() == [
        *expected,
        2,
    ]
    assert (
        BacktrackingEncoder(str(path)).encode(pa.array([text]))[0].tolist() == expected
    )


def test_edge_case_rows_round_trip(spark):
    rows = with_edge_case_ids(EDGE_CASE_TEXTS)
    path = get_tokenizer_path(BYTE_TOKENIZER)
    docs = with_conflicting_columns(documents(spark, rows))
    decoded_df = decode_ids(encode_texts(docs, path, keep=["doc_id", "ids"]), path)
    assert bag(decoded_df) == bag((doc_id, text or "") for doc_id, text in rows)
    assert encode_texts(documents(spark, []), path).collect() == []
    null_ids_df = make_df(spark, "doc_id LONG, ids BINARY", [(1, None)])
    assert bag(decode_ids(null_ids_df, path)) == {(1, ""): 1}


def test_encoded_documents_digests_match_reference(spark, sample_folder):
    reference = coders(WORD_TOKENIZER)[0]
    expected = []
    for doc in read_table(spark, sample_folder, "documents").collect():
        packed = np.array(
            reference.encode(doc.text, add_special_tokens=False).ids, "<u4"
        ).tobytes()
        text = reference.decode(
            unpack_token_ids(packed), skip_special_tokens=False
        ).encode()
        digests = (hashlib.sha256(content).hexdigest() for content in (packed, text))
        expected.append((doc.doc_id, len(packed) // 4, *digests))
    assert bag(encoded_documents(spark, sample_folder)) == bag(expected)
