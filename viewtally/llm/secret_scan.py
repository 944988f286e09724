"""Detect and redact credentials in text using regex patterns and entropy."""

import re
import string
from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from viewtally.llm.arrays import (
    to_binary_array,
    get_bytes_and_offsets,
    chunks,
    offsets_of,
    offsets_to_row_indices,
    concat_ranges,
)
from viewtally.llm.corpus import select_unique_columns
from viewtally.llm.tasks import add_computed_columns


@dataclass(frozen=True)
class SecretPattern:
    """A regex rule whose last group captures a secret of at least ``min_length`` characters.

    The pattern matches ASCII only and must be valid both for Python's ``re`` and for RE2.
    """

    kind: str
    pattern: str
    min_length: int


@dataclass(frozen=True)
class CharacterClass:
    """A rule flagging runs of ``alphabet`` where ``window`` characters reach ``min_bits`` of entropy."""

    kind: str
    alphabet: str
    window: int
    min_bits: float


SECRET_PATTERNS = (
    SecretPattern(
        "assign",
        r"""(?i)(password|passwd|secret|token|api_?key)["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)""",
        6,
    ),
    SecretPattern("access", r"(AKIA[A-Z0-9]{16,})", 20),
    SecretPattern("hex", r"([0-9a-f]{24,})", 24),
)

# Each threshold is about two standard deviations below the entropy of a random window.
CHARACTER_CLASSES = (
    CharacterClass("entropy_hex", string.hexdigits, 20, 3.0),
    CharacterClass("entropy_base32", string.ascii_uppercase + string.digits, 20, 3.5),
    CharacterClass(
        "entropy_base64", string.ascii_letters + string.digits + "+/_-", 20, 3.75
    ),
)

# Known high-entropy false positives. Each pattern is searched for in the full candidate string.
ALLOW_LIST = (
    r"(?i)\A[0-9a-f]{8}(-[0-9a-f]{4}){3}-[0-9a-f]{12}\Z",  # UUIDs
    r"(?i)example|placeholder|changeme|abcdefgh|01234567",  # placeholders and sequential characters
    r"\A([A-Z]?[a-z]{2,}+)++\Z",  # words and camelCaseNames
    r"\A[/_-]*+(([A-Z]?[a-z]++|[A-Z]++|[0-9]++)[0-9]{0,4}+([/_-]++|\Z))++\Z",  # slugs and paths
)

_SPANS_SCHEMA = "spans ARRAY<STRUCT<kind: STRING, start: BIGINT, end: BIGINT>>"
_FIXED_POINT_SCALE = 1 << 24
_CHARACTERS_PER_CHUNK = 1 << 18


def scan_secrets(
    docs: DataFrame,
    keep: Sequence[str] = ("doc_id",),
    patterns: Sequence[SecretPattern] = SECRET_PATTERNS,
    char_classes: Sequence[CharacterClass] = CHARACTER_CLASSES,
    allow_list: Sequence[str] = ALLOW_LIST,
) -> DataFrame:
    """Return the ``keep`` columns and each row's secret ``spans`` (``kind``, ``start``, ``end``).

    Offsets are in code points and end-exclusive. Spans are sorted by start, then by the order of
    ``patterns`` and ``char_classes``, and may overlap. Each pattern's matches are leftmost and
    non-overlapping; they are always reported and span the full match, such as ``token=`` and its
    value. Each maximal run of a character class is also a candidate. It is reported if any of its
    windows meets the Shannon entropy threshold, unless it matches ``allow_list`` or an earlier
    span already covers it.

    A null or empty text has no spans, and long texts are scanned in full. Duplicate rows are
    preserved, empty input gives empty output, and ``spans`` replaces a ``keep`` column of that name.
    """
    scanner = SecretScanner(patterns, char_classes, allow_list)
    df = select_unique_columns(docs, *keep, "text")
    return add_computed_columns(
        df, lambda batch: [scanner.spans(batch["text"])], _SPANS_SCHEMA, keep
    )


def redact_secrets(
    docs: DataFrame,
    keep: Sequence[str] = ("doc_id",),
    mask: str = "[SECRET]",
    patterns: Sequence[SecretPattern] = SECRET_PATTERNS,
    char_classes: Sequence[CharacterClass] = CHARACTER_CLASSES,
    allow_list: Sequence[str] = ALLOW_LIST,
) -> DataFrame:
    """Return the ``keep`` columns and ``text``, replacing what ``scan_secrets`` finds with ``mask``.

    For pattern matches only the secret itself is masked, so the key of an assignment is preserved.
    Overlapping spans share one mask. Null texts and texts without secrets are unchanged.
    """
    scanner = SecretScanner(patterns, char_classes, allow_list)
    df = select_unique_columns(docs, *keep, "text")
    return add_computed_columns(
        df, lambda batch: [scanner.redacted(batch["text"], mask)], "text STRING", keep
    )


class SecretScanner:
    """Scans a batch of texts for secrets. Secrets are ASCII, so it works directly on UTF-8 bytes."""

    def __init__(
        self,
        patterns: Sequence[SecretPattern],
        char_classes: Sequence[CharacterClass],
        allow_list: Sequence[str],
    ):
        self._forms = patterns
        self._classes = char_classes
        self._allowed = [re.compile(pattern.encode()) for pattern in allow_list]

    def spans(self, texts: pa.Array) -> list[list[tuple[str, int, int]]]:
        """Return the secret spans of each text, with offsets in code points."""
        data, offsets = get_bytes_and_offsets(texts)
        result = [[] for _ in range(len(texts))]
        for row, spans in self._byte_spans(data, offsets, whole_matches=True).items():
            kinds, *bounds = zip(*spans)
            continuation_bytes = np.flatnonzero(
                data[offsets[row] : offsets[row + 1]] & 0xC0 == 0x80
            )
            starts, ends = (
                bounds - np.searchsorted(continuation_bytes, bounds)
            ).tolist()
            result[row] = list(zip(kinds, starts, ends))
        return result

    def redacted(self, texts: pa.Array, mask: str) -> pa.Array:
        """Return the texts with their secrets replaced by ``mask``."""
        result = texts.cast(pa.binary()).to_pylist()
        for row, spans in self._byte_spans(
            *get_bytes_and_offsets(texts), whole_matches=False
        ).items():
            pieces, cursor = [], 0
            for _, start, end in spans:
                if start >= cursor:
                    pieces.append(result[row][cursor:start])
                cursor = max(cursor, end)
            result[row] = mask.encode().join([*pieces, result[row][cursor:]])
        return pa.array(result, pa.binary()).view(pa.string())

    def _byte_spans(
        self, data: np.ndarray, offsets: np.ndarray, whole_matches: bool
    ) -> dict[int, list[tuple]]:
        spans_by_row = {}
        texts = to_binary_array(data, offsets)
        covered = np.zeros(len(data), bool)

        def add_span(kind: str, row: int, start: int, end: int) -> None:
            spans_by_row.setdefault(row, []).append((kind, start, end))
            covered[offsets[row] + start : offsets[row] + end] = True

        for rule in self._forms:
            pattern = re.compile(rule.pattern.encode())
            candidate_rows = pc.indices_nonzero(
                pc.match_substring_regex(texts, rule.pattern)
            )
            for row in candidate_rows.to_pylist():
                for match in pattern.finditer(texts[row].as_py()):
                    if len(match[pattern.groups]) >= rule.min_length:
                        add_span(
                            rule.kind,
                            row,
                            *match.span(0 if whole_matches else pattern.groups)
                        )
        for char_class in self._classes:
            for start, end in _find_high_entropy_runs(data, offsets, char_class):
                if not covered[start:end].all() and not self._is_allowed(
                    data[start:end].tobytes()
                ):
                    row = int(np.searchsorted(offsets, start, "right")) - 1
                    add_span(
                        char_class.kind,
                        row,
                        int(start - offsets[row]),
                        int(end - offsets[row]),
                    )
        return {
            row: sorted(spans, key=lambda span: span[1])
            for row, spans in spans_by_row.items()
        }

    def _is_allowed(self, candidate: bytes) -> bool:
        return any(pattern.search(candidate) for pattern in self._allowed)


def window_entropies(characters: np.ndarray, window: int) -> np.ndarray:
    """Return the Shannon entropy, in bits per character, of every sliding window.

    Computed incrementally: each step decrements the count of the outgoing character and increments
    that of the incoming one, so the sum of ``c log c`` is a running sum of those two deltas.
    Fixed-point arithmetic keeps a window's entropy independent of the preceding data.
    """
    size = len(characters)
    order = np.argsort(characters, kind="stable")
    keys = characters[order].astype(np.int64) * (size + window) + order
    ranks = np.arange(size)
    counts_before_entry = np.empty(size, np.int64)
    counts_after_exit = np.empty(size, np.int64)
    counts_before_entry[order] = ranks - np.searchsorted(keys, keys - window, "right")
    counts_after_exit[order] = np.searchsorted(keys, keys + window) - ranks - 1

    counts = np.arange(window + 1)
    increments = np.diff(
        np.rint(counts * np.log2(np.maximum(counts, 1)) * _FIXED_POINT_SCALE).astype(
            np.int64
        )
    )
    deltas = increments[counts_before_entry]
    deltas[window:] -= increments[counts_after_exit[:-window]]
    return np.log2(window) - np.cumsum(deltas)[window - 1 :] / (
        _FIXED_POINT_SCALE * window
    )


def _find_high_entropy_runs(
    data: np.ndarray, offsets: np.ndarray, char_class: CharacterClass
) -> Iterator[tuple[int, int]]:
    """Yield the maximal runs of a character class, within each text, with a high-entropy window."""
    lookup_table = bytes(chr(byte) in char_class.alphabet for byte in range(256))
    in_alphabet = np.frombuffer(data.tobytes().translate(lookup_table), bool)
    continues_run = np.zeros(len(data) + 1, bool)
    continues_run[1:-1] = in_alphabet[:-1] & in_alphabet[1:]
    continues_run[offsets] = False
    starts = np.flatnonzero(in_alphabet & ~continues_run[:-1])
    ends = np.flatnonzero(in_alphabet & ~continues_run[1:]) + 1
    is_long_enough = ends - starts >= char_class.window
    starts = starts[is_long_enough]
    ends = ends[is_long_enough]

    for chunk in chunks(ends - starts, _CHARACTERS_PER_CHUNK):
        lengths = (ends - starts)[chunk]
        entropies = window_entropies(
            data[concat_ranges(starts[chunk], lengths)], char_class.window
        )
        run_ids = chunk.start + offsets_to_row_indices(offsets_of(lengths))
        start_run_ids = run_ids[: len(entropies)]
        end_run_ids = run_ids[char_class.window - 1 :]
        high_entropy_runs = np.unique(
            start_run_ids[
                (start_run_ids == end_run_ids) & (entropies >= char_class.min_bits)
            ]
        )
        yield from zip(
            starts[high_entropy_runs].tolist(), ends[high_entropy_runs].tolist()
        )
