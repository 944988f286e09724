"""All credentials in this file are fake test data."""

import hashlib
import math
import random
import re
import string
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest

from tests.helpers import bag
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    documents,
    with_conflicting_columns,
    with_edge_case_ids,
)
from viewtally.llm.queries import secret_spans
from viewtally.llm.secret_scan import (
    ALLOW_LIST,
    CHARACTER_CLASSES,
    SECRET_PATTERNS,
    SecretScanner,
    redact_secrets,
    scan_secrets,
    window_entropies,
)

SCANNER = SecretScanner(SECRET_PATTERNS, CHARACTER_CLASSES, ALLOW_LIST)
# Fake credential for testing.
RANDOM_KEY = "q8Zr2LxV0mTb7KcYw4HnJ1dPs9Ge"


def find_spans_with_regex(text: str) -> list[tuple]:
    keyword_pattern = "(?ai)(password|passwd|secret|token|api_?key)"
    rules = [
        (
            "assign",
            keyword_pattern + r"""["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)""",
            2,
            6,
        ),
        ("access", "AKIA[A-Z0-9]+", 0, 20),
        ("hex", "[0-9a-f]+", 0, 24),
    ]
    spans = [
        (kind, *match.span())
        for kind, pattern, group, min_length in rules
        for match in re.finditer(pattern, text)
        if len(match[group]) >= min_length
    ]
    return sorted(spans, key=lambda span: span[1])


@pytest.mark.parametrize("window", [1, 2, 20])
def test_incremental_entropy_matches_brute_force(window):
    text = bytes(random.Random(0).choices(b"aaabcdefgh01", k=3000))
    expected = [
        -sum(
            n / window * math.log2(n / window)
            for n in Counter(text[i : i + window]).values()
        )
        for i in range(len(text) - window + 1)
    ]
    actual = window_entropies(np.frombuffer(text, np.uint8), window)
    assert actual.tolist() == pytest.approx(expected, abs=1e-6)


@pytest.mark.parametrize(
    "alphabet",
    [
        "0123456789ABCDEF",
        string.ascii_uppercase + "234567",
        CHARACTER_CLASSES[2].alphabet,
    ],
)
def test_detects_random_keys_without_known_pattern(alphabet):
    rng = random.Random(1)
    texts = [f"é {''.join(rng.choices(alphabet, k=32))}." for _ in range(500)]
    detected = [
        any(span[1:] == (2, 34) for span in spans)
        for spans in SCANNER.spans(pa.array(texts))
    ]
    assert np.mean(detected) > 0.97


def test_high_entropy_window_flags_entire_low_entropy_string():
    text = f"{'A1' * 5000}{RANDOM_KEY}{'z' * 5000}"
    assert SCANNER.spans(pa.array([text])) == [[("entropy_base64", 0, len(text))]]


def test_allow_list_suppresses_false_positives_but_not_pattern_matches():
    false_positives = [
        "3f2b8c1e-9d47-4a60-b5e3-7c0a1d9f6e28",
        "quickBrownFoxJumpsOverLazyDogs",
        "/docs/v2/quick-brown_fox/JUMPS/2024",
        f"{RANDOM_KEY}EXAMPLE",
    ]
    assert not any(SCANNER.spans(pa.array(false_positives)))
    assert all(
        SecretScanner(SECRET_PATTERNS, CHARACTER_CLASSES, ()).spans(
            pa.array(false_positives)
        )
    )
    assert SCANNER.spans(pa.array(["token=example"])) == [[("assign", 0, 13)]]


def test_reports_full_assignment_but_redacts_only_value():
    # Fake credentials for testing.
    texts = pa.array([f"é API_KEY = '{'0a1b' * 6}' password=short"])
    assert SCANNER.spans(texts) == [[("assign", 2, 37), ("hex", 13, 37)]]
    assert SCANNER.redacted(texts, "#").to_pylist() == [
        "é API_KEY = '#' password=short"
    ]


def test_secret_spans_matches_regex_reference(spark, tmp_path):
    rng = random.Random(2)
    # Fake credential fragments, including keywords spelled with Unicode lookalikes.
    parts = [
        "token",
        "PassWd",
        "api_key",
        "ſecret",
        "toKen",
        "AKIA",
        "ABCD2345",
        "0a1b2c3d4e5f",
    ]
    parts += ["=", "=", ":", " ", '"', "'", "🦉", "é", "x"]
    texts = ["".join(rng.choices(parts, k=400)) for _ in range(300)]
    rows = with_edge_case_ids(
        [*EDGE_CASE_TEXTS, "é" * 2_000_000 + " secret: at-the-end", *texts]
    )
    documents(spark, rows).write.parquet(str(tmp_path / "documents.parquet"))

    actual = secret_spans(spark, str(tmp_path)).collect()
    expected = []
    for doc_id, text in rows:
        spans = find_spans_with_regex(text or "")
        counts = Counter(span[0] for span in spans)
        span_strings = ["%s:%d:%d" % span for span in spans]
        digest = hashlib.sha256(",".join(span_strings).encode()).hexdigest()
        expected.append(
            (
                doc_id,
                counts["assign"],
                counts["access"],
                counts["hex"],
                digest,
                *span_strings,
            )
        )
    span_pattern = r"\b(?:assign|access|hex):\d+:\d+"
    assert bag(
        (*row[:5], *re.findall(span_pattern, row.spans)) for row in actual
    ) == bag(expected)
    assert all(sum(row[column] for row in actual) for column in (1, 2, 3))


def test_redaction_merges_overlapping_spans_and_preserves_other_text(spark):
    # Fake credentials for testing.
    secret_text = f"é token='x{'0a1b' * 8}' and {RANDOM_KEY}\n"
    clean_rows = with_edge_case_ids(EDGE_CASE_TEXTS)
    docs = with_conflicting_columns(documents(spark, [*clean_rows, (99, secret_text)]))
    assert bag(redact_secrets(docs)) == bag(
        [*clean_rows, (99, "é token='[SECRET]' and [SECRET]\n")]
    )
    assert scan_secrets(docs, keep=["spans"]).filter("size(spans) > 0").count() == 1


def test_empty_input_returns_no_rows(spark):
    assert scan_secrets(documents(spark, [])).collect() == []
