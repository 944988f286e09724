import random
import re
import struct

import pytest
import xxhash
from pyspark.sql.functions import lit

from tests.helpers import bag, make_df
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    documents,
    generate_words,
    with_conflicting_columns,
    with_edge_case_ids,
)
from viewtally.llm.fingerprints import (
    closed_syncmers,
    fingerprint_documents,
    anchor_similarity,
    match_positions,
)


def spark_hash(*parts: bytes) -> int:
    seed = 42
    for part in parts:
        seed = xxhash.xxh64_intdigest(part, seed)
    return struct.unpack("<q", struct.pack("<Q", seed))[0]


def brute_force_anchors(text: str | None, k: int = 8, s: int = 2) -> list[tuple]:
    words = re.findall(r"[^ \t-\r぀-鿿]+|[^ \t-\r]", text or "")
    tokens = [struct.pack("<q", spark_hash(word.encode())) for word in words]
    smer_hashes = [spark_hash(*tokens[i : i + s]) for i in range(len(tokens))]
    anchors = [
        (i, spark_hash(*tokens[i : i + k]))
        for i in range(len(tokens) - k + 1)
        if min(smer_hashes[i : i + k - s + 1])
        in (smer_hashes[i], smer_hashes[i + k - s])
    ]
    return anchors or [(0, spark_hash(*tokens))] * bool(tokens)


def test_anchors_match_brute_force(spark):
    rng = random.Random(0)
    texts = [
        " ".join(generate_words(rng, size, rng.choice([3, 999])))
        for size in [*range(20), 100_000]
    ]
    rows = with_edge_case_ids([*EDGE_CASE_TEXTS, *texts])
    result = fingerprint_documents(
        with_conflicting_columns(documents(spark, rows))
    ).collect()

    assert bag((row.doc_id, *map(tuple, row.anchors)) for row in result) == bag(
        (doc_id, *brute_force_anchors(text)) for doc_id, text in rows
    )
    for row in result:
        assert row.fingerprint == ",".join(
            f"{pos}:{digest % 2**64:X}" for pos, digest in row.anchors
        )


def test_plan_has_no_python_udfs_or_shuffles(spark):
    df = fingerprint_documents(spark.range(9).selectExpr("string(id) AS text"))
    plan = df._jdf.queryExecution().executedPlan().toString()
    assert (
        not re.search("Python|Arrow|Exchange", plan)
        and plan.count("regexp_extract_all") == 1
    )


def test_anchor_similarity_approximates_text_overlap(spark):
    a, b, c = (" ".join(generate_words(random.Random(seed), 2000)) for seed in range(3))
    pairs = [
        (a, a.replace(" ", "\n ")),
        (f"{a} {b}", f"{c} {a}"),
        (a, b),
        (None, ""),
        (a, None),
    ]
    similarity = anchor_similarity(closed_syncmers("one"), closed_syncmers("other"))
    pairs_df = make_df(spark, "one STRING, other STRING", pairs)
    result = [value for (value,) in pairs_df.select(similarity).collect()]
    assert result == pytest.approx([1, 1 / 3, 0, 1, 0], abs=0.03)


def test_locates_shared_passage_in_both_documents(spark):
    rng = random.Random(1)
    passage = generate_words(rng, 100)
    rows = [
        (n, " ".join(generate_words(rng, 10 * n) + passage + generate_words(rng, 30)))
        for n in range(1, 30)
    ]
    docs = documents(
        spark,
        [*rows, (0, " ".join(generate_words(rng, 99))), (None, rows[0][1]), (50, None)],
    )

    matches = match_positions(docs).collect()

    assert sorted(match.doc_id for match in matches) == list(range(2, 30))
    for doc_id, start, end, source_id, source_start, _ in matches:
        assert source_id == 1 and start - source_start == 10 * (doc_id - 1)
        assert 0 <= start - 10 * doc_id < 6 and 0 <= 10 * doc_id + 100 - end < 6


def test_handles_empty_input_and_rejects_invalid_syncmer_sizes(spark):
    assert fingerprint_documents(documents(spark, [])).collect() == []
    assert match_positions(documents(spark, [])).collect() == []
    with pytest.raises(ValueError):
        closed_syncmers(lit("a"), k=3, s=3)
