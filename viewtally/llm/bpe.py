"""Byte-pair encoding (BPE) with a backtracking encoder and an offset-table decoder.

BPE produces the only tokenization of a word in which all adjacent tokens are *compatible*: encoding
their concatenated text returns the same two tokens (Berglund and van der Merwe, 2023). The encoder
therefore performs no merges. It takes the longest Aho-Corasick match at the current position, tries
shorter tokens until one is compatible with the previous token, and backtracks if none is. Each
position is abandoned at most once, so the running time is linear in the word length.
"""

import json
import re
from collections.abc import Sequence
from struct import pack

import ahocorasick
import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from tokenizers import Tokenizer

from viewtally.llm.arrays import to_binary_array, get_bytes_and_offsets
from viewtally.llm.corpus import select_unique_columns
from viewtally.llm.tasks import add_computed_columns, broadcast_model
from viewtally.llm.tokens import ID_TYPE, WordTokenCache

_NO_MERGE_RANK = 1 << 40
_MAX_CACHED_PAIRS = 300_000
# Code point offset that makes a word-final character a distinct symbol.
_WORD_END = 0x400


def encode_texts(
    docs: DataFrame,
    tokenizer_path: str,
    keep: Sequence[str] = ("doc_id",),
    decode: bool = False,
) -> DataFrame:
    """Tokenize ``text`` and return the ``keep`` columns with the token ``ids`` and ``n_tokens``.

    ``tokenizer_path`` points to a byte-level BPE file from the ``tokenizers`` library. The ids
    match that library's output without added special tokens, truncation or padding. Only its
    Unicode normalization and pre-tokenization are used. If ``decode`` is set, the ids are also
    decoded into ``decoded`` in the same pass.

    Null or empty text produces no ids, and long text is never truncated. Duplicate rows are
    preserved, empty input produces empty output, and new columns replace ``keep`` columns of the
    same name.
    """
    encoder = broadcast_model(docs.sparkSession, BacktrackingEncoder(tokenizer_path))
    decoder = (
        broadcast_model(docs.sparkSession, OffsetDecoder(tokenizer_path))
        if decode
        else None
    )

    def encode_batch(batch: pa.RecordBatch) -> list:
        ids, offsets = encoder.value.encode(batch["text"])
        decoded = [decoder.value.decode(ids, offsets)] if decode else []
        return [to_binary_array(ids, offsets), np.diff(offsets), *decoded]

    ddl = "ids BINARY, n_tokens BIGINT" + (", decoded STRING" if decode else "")
    return add_computed_columns(
        select_unique_columns(docs, *keep, "text"), encode_batch, ddl, keep
    )


def decode_ids(
    df: DataFrame, tokenizer_path: str, keep: Sequence[str] = ("doc_id",)
) -> DataFrame:
    """Decode ``ids`` and return the ``keep`` columns with the resulting text as ``decoded``.

    Special tokens are included in the output, out-of-vocabulary ids are skipped, and null ids
    decode to an empty string.
    """
    decoder = broadcast_model(df.sparkSession, OffsetDecoder(tokenizer_path))

    def decode_batch(batch: pa.RecordBatch) -> list:
        data, offsets = get_bytes_and_offsets(batch["ids"])
        return [decoder.value.decode(data.view(ID_TYPE), offsets // ID_TYPE.itemsize)]

    return add_computed_columns(
        select_unique_columns(df, *keep, "ids"),
        decode_batch,
        "decoded STRING",
        keep,
        by="ids",
    )


class PairCompatibilityCache(dict):
    """Lazy cache of whether two tokens can be adjacent, keyed by ``left << 32 | right``."""

    def __init__(self):
        super().__init__()
        self.merge_rank: dict[int, int] = {}
        self.origin: dict[int, tuple[int, int, int]] = {}

    def __missing__(self, pair: int) -> bool:
        if len(self) >= _MAX_CACHED_PAIRS:
            self.clear()
        self[pair] = is_compatible = self.stay_apart(
            pair >> 32, pair & 0xFFFFFFFF, _NO_MERGE_RANK
        )
        return is_compatible

    def stay_apart(self, left: int, right: int, rank_limit: int) -> bool:
        """Return True if no merge ranked below ``rank_limit`` crosses the two tokens' boundary.

        Undoes their merges in reverse order. No pair exposed at the boundary may have a merge that
        would apply before one of its members was merged into a longer token.
        """
        merge_rank, origin = self.merge_rank, self.origin
        while merge_rank.get(left << 32 | right, _NO_MERGE_RANK) >= rank_limit:
            (left_rank, _, inner_left), (right_rank, inner_right, _) = (
                origin[left],
                origin[right],
            )
            if left_rank > right_rank:
                left, rank_limit = inner_left, left_rank
            elif right_rank >= 0:
                # Equal-rank merges apply left to right, so the cross-boundary merge wins a tie.
                right, rank_limit = inner_right, right_rank + 1
            else:
                return True
        return False


class BacktrackingEncoder:
    """BPE encoder backed by an Aho-Corasick automaton, a prefix table and a compatibility cache."""

    def __init__(self, path: str):
        tokenizer = Tokenizer.from_file(path)
        config = json.loads(tokenizer.to_str())
        _validate_tokenizer_config(config)
        self._normalizer = tokenizer.normalizer
        self._splitter = tokenizer.pre_tokenizer
        self._memory = WordTokenCache(config)
        self._specials = {
            token["content"]: token["id"] for token in config["added_tokens"]
        }
        longest_first = sorted(self._specials, key=len, reverse=True)
        self._special_pattern = re.compile(
            f"({'|'.join(map(re.escape, longest_first)) or '(?!)'})"
        )
        self._marks_ends = bool(config["model"]["end_of_word_suffix"])

        self._pairs = PairCompatibilityCache()
        vocabulary = {
            text: token for token, text in self._reachable(config["model"]).items()
        }
        self._length = {token: len(text) for text, token in vocabulary.items()}
        self._shorter = {
            token: _find_longest_prefix(text, vocabulary)
            for text, token in vocabulary.items()
        }
        # Words are scanned in reverse so that a match's end index marks the start of its token.
        self._automaton = ahocorasick.Automaton(ahocorasick.STORE_INTS)
        for text, token in vocabulary.items():
            self._automaton.add_word(text[::-1], token)
        self._automaton.make_automaton()

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Encode texts and return the flat token ids and row offsets."""
        return self._memory.encode(
            texts, lambda words: list(map(self._encode_text, words))
        )

    def _encode_text(self, text: bytes) -> bytes:
        ids = []
        for segment in self._special_pattern.split(text.decode(errors="replace")):
            if segment in self._specials:
                ids.append(self._specials[segment])
            elif segment := (
                self._normalizer.normalize_str(segment) if self._normalizer else segment
            ):
                for word, _ in self._splitter.pre_tokenize_str(segment):
                    ids += self._backtrack(word)
        return pack(f"<{len(ids)}I", *ids)

    def _backtrack(self, word: str) -> list[int]:
        reversed_word = chr(ord(word[-1]) + _WORD_END * self._marks_ends) + word[-2::-1]
        # Matches at each position come longest first. Positions count down to 0 at the word's end.
        longest_match = dict(reversed(list(self._automaton.iter(reversed_word))))
        compatible = self._pairs
        lengths = self._length
        longest_prefix = self._shorter
        pos, tokens, dead_ends = len(word) - 1, [], set()
        token = longest_match[pos]
        while True:
            next_pos = pos - lengths[token]
            if next_pos not in dead_ends and (
                not tokens or compatible[tokens[-1] << 32 | token]
            ):
                tokens.append(token)
                if next_pos < 0:
                    return tokens
                pos, token = next_pos, longest_match[next_pos]
            elif (token := longest_prefix[token]) is None:
                dead_ends.add(pos)
                token = tokens.pop()
                pos += lengths[token]

    def _reachable(self, model: dict) -> dict[int, str]:
        """Populate the merge tables and return the text of each token BPE can produce, by id."""
        vocabulary = model["vocab"]
        suffix = model["end_of_word_suffix"]
        pairs = self._pairs
        token_texts = {vocabulary[char]: char for char in _build_byte_alphabet()}
        if suffix:
            token_texts |= {
                vocabulary[c + suffix]: chr(ord(c) + _WORD_END)
                for c in _build_byte_alphabet()
            }
        pairs.origin.update({token: (-1, token, token) for token in token_texts})
        defined_tokens = set(token_texts)
        for rank, (first, second) in enumerate(model["merges"]):
            left = vocabulary[first]
            right = vocabulary[second]
            merged = vocabulary[first + second]
            if not {left, right} <= defined_tokens:
                raise ValueError(
                    f"The merge of {first!r} and {second!r} precedes its parts."
                )
            defined_tokens.add(merged)
            if (
                left in token_texts
                and right in token_texts
                and pairs.stay_apart(left, right, rank)
            ):
                token_texts[merged] = token_texts[left] + token_texts[right]
                pairs.origin[merged] = rank, left, right
                pairs.merge_rank[left << 32 | right] = rank
        return token_texts


class OffsetDecoder:
    """Decoder that stores all token bytes in one buffer, with an offset table indexed by id."""

    def __init__(self, path: str):
        tokenizer = Tokenizer.from_file(path)
        decoder_type = (json.loads(tokenizer.to_str())["decoder"] or {}).get("type")
        if decoder_type not in (None, "ByteLevel"):
            raise ValueError(f"The decoder {decoder_type} is not supported.")
        # If no decoder is configured, the raw tokens are joined with spaces.
        self._spaced = decoder_type is None
        alphabet = _build_byte_alphabet()
        vocabulary = tokenizer.get_vocab()
        token_bytes = [b""] * (max(vocabulary.values()) + 2)
        for text, token in vocabulary.items():
            if self._spaced:
                token_bytes[token] = f" {text}".encode()
            elif alphabet.keys() >= set(text):
                token_bytes[token] = bytes(alphabet[char] for char in text)
            else:
                token_bytes[token] = text.encode()
        self._table = pa.array(token_bytes, pa.large_binary())

    def decode(self, ids: np.ndarray, offsets: np.ndarray) -> list[str]:
        """Decode each row of ids to text, replacing invalid UTF-8 with U+FFFD."""
        data, token_offsets = get_bytes_and_offsets(
            self._table.take(np.minimum(ids, len(self._table) - 1))
        )
        bounds = token_offsets[offsets].tolist()
        skip = int(self._spaced)
        return [
            str(data[start + skip : end], "utf-8", "replace")
            for start, end in zip(bounds, bounds[1:])
        ]


def _build_byte_alphabet() -> dict[str, int]:
    """Map byte-level BPE characters to bytes. Non-printable bytes use code points from 256 up."""
    printable = [byte for byte in range(33, 256) if chr(byte).isprintable()]
    non_printable = sorted(set(range(256)) - set(printable))
    return {chr(b): b for b in printable} | {
        chr(256 + i): b for i, b in enumerate(non_printable)
    }


def _find_longest_prefix(text: str, vocabulary: dict[str, int]) -> int | None:
    prefixes = (text[:end] for end in range(len(text) - 1, 0, -1))
    return next(
        (vocabulary[prefix] for prefix in prefixes if prefix in vocabulary), None
    )


def _validate_tokenizer_config(config: dict) -> None:
    model = config["model"]
    options = ("single_word", "lstrip", "rstrip", "normalized")
    if (
        model["type"] != "BPE"
        or "ByteLevel" not in json.dumps(config["pre_tokenizer"])
        or any(
            model[key]
            for key in ("dropout", "continuing_subword_prefix", "ignore_merges")
        )
        or any(token[option] for token in config["added_tokens"] for option in options)
    ):
        raise ValueError(
            "Only plain byte-level BPE with literal special tokens is supported."
        )
