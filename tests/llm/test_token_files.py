import random
import zlib

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from tests.helpers import bag
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    documents,
    unpack_token_ids,
    generate_words,
    with_conflicting_columns,
    with_edge_case_ids,
)
from viewtally.llm import simple8b
from viewtally.llm.corpus import read_table
from viewtally.llm.queries import BYTE_TOKENIZER, stored_tokens
from viewtally.llm.token_files import (
    TokenFile,
    read_token_files,
    write_token_file,
    write_token_files,
)
from viewtally.llm.tokens import get_tokenizer_path


def serialize_token_ids(ids) -> bytes:
    stream = pa.BufferOutputStream()
    write_token_file(
        stream, pa.array([7]), np.array(ids, np.uint32), np.array([len(ids)])
    )
    return stream.getvalue().to_pybytes()


@settings(max_examples=100, deadline=None, derandomize=True, database=None)
@given(
    st.lists(st.tuples(st.integers(0, 32), st.integers(1, 700)), max_size=8), st.data()
)
def test_arbitrary_token_id_slices_round_trip(runs, data):
    rng = random.Random(0)
    ids = [rng.getrandbits(bits) for bits, count in runs for _ in range(count)]
    start, stop = sorted(data.draw(st.integers(0, len(ids))) for _ in range(2))
    token_file = TokenFile(serialize_token_ids(ids))
    assert token_file.ids(0, len(ids)).tolist() == ids
    assert token_file.ids(start, stop).tolist() == ids[start:stop]


def test_simple8b_word_packs_selector_and_values():
    words = simple8b.encode(
        np.array([20_000, 30_000, 10_000, 9_000] * 256, np.uint32)
    ).words
    assert set(words.tolist()) == {
        12 << 60 | 9_000 << 45 | 10_000 << 30 | 30_000 << 15 | 20_000
    }


def test_outlier_ids_are_escaped_without_increasing_bit_width():
    ids = np.full(simple8b.BLOCK_IDS, 5, np.uint32)
    baseline = simple8b.encode(ids)
    ids[[10, 500]] = 2**32 - 1, 40_000
    with_outliers = simple8b.encode(ids)
    assert with_outliers.escapes.tolist() == [2**32 - 1, 40_000]
    assert len(with_outliers.words) == len(baseline.words)
    assert len(simple8b.encode(np.zeros(simple8b.BLOCK_IDS, np.uint32)).words) == 5


def test_rejects_truncated_or_wrong_format_file():
    # Both inputs are intentionally invalid.
    for content in (
        serialize_token_ids(range(100))[:-1],
        b"no token file at all, whatever its name may say",
    ):
        with pytest.raises(ValueError):
            TokenFile(content)


def test_edge_case_rows_are_stored_in_order_across_files(spark, tmp_path, configure):
    configure(
        {
            "spark.sql.adaptive.coalescePartitions.enabled": "false",
            "spark.sql.execution.arrow.maxRecordsPerBatch": "7",
        }
    )
    rng = random.Random(1)
    tokenizer_path = get_tokenizer_path(BYTE_TOKENIZER)
    output_dir = tmp_path / "ids [1]"
    rows = with_edge_case_ids(EDGE_CASE_TEXTS)
    rows += [
        (rng.randrange(-(2**63), 2**63), " ".join(generate_words(rng, 20)))
        for _ in range(200)
    ]
    docs = with_conflicting_columns(documents(spark, rows))
    write_token_files(docs, output_dir, tokenizer_path, 2, ids_per_file=500)
    (output_dir / "left by a lost task.s8b").write_bytes(serialize_token_ids([1, 2, 3]))

    stored_rows = read_token_files(spark, output_dir).orderBy("start").collect()

    tokenizer = Tokenizer.from_file(tokenizer_path)
    expected = bag(
        (doc_id, *tokenizer.encode(text or "").ids, 2) for doc_id, text in rows
    )
    assert (
        bag((row.doc_id, *unpack_token_ids(row.ids)) for row in stored_rows) == expected
    )
    assert [row.start for row in stored_rows] == [
        0,
        *np.cumsum([row.n_tokens for row in stored_rows])[:-1],
    ]
    doc_ids = [row.doc_id for row in stored_rows]
    assert (
        doc_ids == [None, None, *sorted(doc_ids[2:])]
        and len(list(output_dir.glob("*.s8b"))) > 10
    )
    with pytest.raises(FileExistsError):
        write_token_files(docs, output_dir, tokenizer_path, 2)


def test_empty_input_writes_empty_manifest(spark, tmp_path):
    write_token_files(
        documents(spark, []), tmp_path, get_tokenizer_path(BYTE_TOKENIZER), 2
    )
    assert read_token_files(spark, tmp_path).collect() == []


def test_stored_tokens_matches_reference_tokenizer(spark, sample_folder):
    tokenizer = Tokenizer.from_file(get_tokenizer_path(BYTE_TOKENIZER))
    expected = []
    start = 0
    for doc in (
        read_table(spark, sample_folder, "documents").orderBy("doc_id").collect()
    ):
        ids = np.array(
            [*tokenizer.encode(doc.text, add_special_tokens=False).ids, 2], "<u4"
        )
        expected.append((doc.doc_id, start, len(ids), zlib.crc32(ids)))
        start += len(ids)
    assert bag(stored_tokens(spark, sample_folder)) == bag(expected)
