"""Text tokenization with a word-level cache, so each distinct word is encoded once.

Throughout the subpackage, ``ids`` columns are binary: little-endian unsigned 32-bit integers.
"""

import json
import os
from collections.abc import Callable
from itertools import batched, pairwise
from pathlib import Path

import numpy as np
import pyarrow as pa
from tokenizers import Tokenizer

from viewtally.llm.arrays import to_binary_array, get_bytes_and_offsets, offsets_of

ID_TYPE = np.dtype("<u4")

# Text is encoded in batches of this size. Larger batches have fewer distinct words per byte.
TEXT_BYTES_PER_BATCH = 3 << 20

_REMEMBERED_WORDS = 600_000
_MAX_CACHED_WORD_LENGTH = 40
_WORDS_PER_CALL = 128
_SPLIT_PUNCTUATION = ".,"

# Leading bytes of UTF-8 characters that are not whitespace under any definition.
_IS_NON_SPACE_BYTE = np.zeros(256, bool)
_IS_NON_SPACE_BYTE[
    [*range(0x21, 0x7F), *range(0xC3, 0xE1), *range(0xE4, 0xEF), *range(0xF0, 0xF5)]
] = True

# Tokenizer steps that process each side of a ``_find_word_starts`` boundary independently.
_LOCAL_NORMALIZERS = (
    {"type": "NFC"},
    {"type": "Lowercase"},
    {"type": "Replace", "pattern": {"Regex": r"\s+"}, "content": " "},
)
_LOCAL_SPLIT = {
    "type": "Split",
    "pattern": {"Regex": r"'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+"},
    "behavior": "Removed",
    "invert": True,
}


def get_tokenizer_path(name: str, folder: str | None = None) -> str:
    """Return the path of a tokenizer file in ``folder``, which defaults to ``$TOKENIZER_DIR``."""
    return str(Path(folder or os.environ["TOKENIZER_DIR"]) / name)


class WordTokenCache:
    """Splits texts into words and keeps their token ids in a bounded cache.

    Texts are split only if the tokenizer's steps are known never to cross a word boundary. For
    any other tokenizer, each text is treated as a single word.
    """

    def __init__(self, config: dict):
        self.cuts_texts = _supports_word_splitting(config)
        self._known: dict[bytes, bytes] = {}

    def encode(
        self, texts: pa.Array, encode_words: Callable[[list[bytes]], list[bytes]]
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return token ids and per-text offsets, passing only cache misses to ``encode_words``."""
        data, text_offsets = get_bytes_and_offsets(texts)
        is_boundary = np.zeros(len(data) + 1, bool)
        is_boundary[text_offsets] = True
        if self.cuts_texts:
            is_boundary[_find_word_starts(data)] = True
        boundaries = np.flatnonzero(is_boundary)

        words = to_binary_array(data, boundaries).dictionary_encode()
        distinct_words = words.dictionary.to_numpy(zero_copy_only=False).tolist()
        cache = self._known
        encodings = list(map(cache.get, distinct_words))
        misses = [index for index, ids in enumerate(encodings) if ids is None]
        for index, ids in zip(
            misses,
            encode_words([distinct_words[index] for index in misses]),
            strict=True,
        ):
            encodings[index] = ids
        if self.cuts_texts:
            self._remember(
                {distinct_words[index]: encodings[index] for index in misses}
            )

        encoded_dictionary = pa.array(encodings, pa.large_binary())
        ids, word_offsets = get_bytes_and_offsets(
            encoded_dictionary.take(words.indices)
        )
        offsets = word_offsets[np.searchsorted(boundaries, text_offsets)]
        return ids.view(ID_TYPE), offsets // ID_TYPE.itemsize

    def _remember(self, ids_by_word: dict[bytes, bytes]) -> None:
        """Cache short words. When full, evict the newest, since frequent words are seen first."""
        if len(self._known) + len(ids_by_word) > _REMEMBERED_WORDS:
            for _ in range(len(self._known) // 4):
                self._known.popitem()
        self._known.update(
            item
            for item in ids_by_word.items()
            if len(item[0]) <= _MAX_CACHED_WORD_LENGTH
        )


class DocumentEncoder:
    """Encodes each text to the same ids as the ``tokenizers`` library and appends ``end_id``.

    No special tokens are added, and the tokenizer file's truncation and padding are disabled.
    """

    def __init__(self, path: str, end_id: int):
        self._tokenizer = Tokenizer.from_file(path)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        config = json.loads(self._tokenizer.to_str())
        self._memory = WordTokenCache(config)
        self._token_bytes = _token_bytes(config)
        self._end_id = end_id

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return token ids and per-text offsets. A null text produces only ``end_id``."""
        ids, offsets = self._memory.encode(texts, self._encode_words)
        return np.insert(ids, offsets[1:], self._end_id), offsets + np.arange(
            len(offsets)
        )

    def _encode_words(self, words: list[bytes]) -> list[bytes]:
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        ids_by_word = {}
        if self._memory.cuts_texts:
            is_non_space = _IS_NON_SPACE_BYTE.tolist()
            space_prefixed = [
                word
                for word in words
                if word[0] == 32 and word[1:] and is_non_space[word[1]]
            ]
            has_token_lengths = self._token_bytes is not None
            ids_by_word = (
                self._end_to_end(space_prefixed)
                if has_token_lengths
                else self._together(space_prefixed, b" ~")
            )
            ids_by_word |= self._together(
                [word for word in words if is_non_space[word[0]]], b" ~\n"
            )
        return [
            ids_by_word[word] if word in ids_by_word else self._ids(word).tobytes()
            for word in words
        ]

    def _together(self, words: list[bytes], separator: bytes) -> dict[bytes, bytes]:
        """Encode words in batches joined by ``separator`` to amortize tokenizer call overhead.

        A batch is skipped if the separator's first token id also occurs elsewhere in it.
        """
        separator_ids = self._ids(separator)
        ids_by_word = {}
        for batch in batched(words, _WORDS_PER_CALL):
            ids = self._ids(separator.join(batch))
            ends = (np.flatnonzero(ids == separator_ids[0]) * ID_TYPE.itemsize).tolist()
            if len(ends) == len(batch) - 1:
                id_bytes, starts = ids.tobytes(), [
                    0,
                    *(end + separator_ids.nbytes for end in ends),
                ]
                ids_by_word.update(
                    zip(batch, [id_bytes[a:b] for a, b in zip(starts, [*ends, None])])
                )
        return ids_by_word

    def _end_to_end(self, words: list[bytes]) -> dict[bytes, bytes]:
        """Encode concatenated words in batches and split the result using token byte lengths.

        No separator is needed, provided that each word starts at a word boundary.
        """
        ids_by_word = {}
        for batch in batched(words, _WORDS_PER_CALL):
            ids = self._ids(b"".join(batch))
            token_offsets = offsets_of(self._token_bytes[ids])
            word_offsets = offsets_of(list(map(len, batch)))
            if token_offsets[-1] == word_offsets[-1]:
                id_bytes, boundaries = (
                    ids.tobytes(),
                    np.searchsorted(token_offsets, word_offsets) * ID_TYPE.itemsize,
                )
                ids_by_word.update(
                    zip(
                        batch, [id_bytes[a:b] for a, b in pairwise(boundaries.tolist())]
                    )
                )
        return ids_by_word

    def _ids(self, text: bytes) -> np.ndarray:
        texts = [text.decode(errors="replace")]
        (encoding,) = self._tokenizer.encode_batch_fast(texts, add_special_tokens=False)
        return np.array(encoding.ids, ID_TYPE)


def _find_word_starts(data: np.ndarray) -> np.ndarray:
    """Return the byte offsets of word boundaries.

    Boundaries fall before a word's leading space, after an isolated newline, and between an ASCII
    letter and a period or comma.
    """
    inner = data[1:-1]
    spaces, newlines = (np.flatnonzero(inner == ord(char)) + 1 for char in " \n")
    punctuation = (
        np.flatnonzero(
            np.logical_or.reduce([inner == ord(char) for char in _SPLIT_PUNCTUATION])
        )
        + 1
    )
    return np.concatenate(
        [
            spaces[_IS_NON_SPACE_BYTE[data[spaces + 1]]],
            newlines[
                _IS_NON_SPACE_BYTE[data[newlines - 1]]
                & _IS_NON_SPACE_BYTE[data[newlines + 1]]
            ]
            + 1,
            punctuation[
                (data[punctuation - 1] | np.uint8(32)) - np.uint8(ord("a")) < 26
            ],
        ]
    )


def _token_bytes(config: dict) -> np.ndarray | None:
    """Return each token's byte length for a byte-level BPE that preserves text, else ``None``."""
    model = config["model"]
    affixes = ("end_of_word_suffix", "continuing_subword_prefix")
    if (
        model["type"] != "BPE"
        or any(model[affix] for affix in affixes)
        or config["normalizer"]
        or (config["pre_tokenizer"] or {}).get("type") != "ByteLevel"
    ):
        return None
    lengths = {token_id: len(text) for text, token_id in model["vocab"].items()}
    lengths |= {
        token["id"]: len(token["content"].encode()) for token in config["added_tokens"]
    }
    return np.array([lengths.get(token_id, 0) for token_id in range(max(lengths) + 1)])


def _supports_word_splitting(config: dict) -> bool:
    def get_steps(component: str, steps_key: str) -> list[dict]:
        return (
            config[component].get(steps_key, [config[component]])
            if config[component]
            else []
        )

    def is_unprefixed_byte_level(step: dict) -> bool:
        return step["type"] == "ByteLevel" and not step["add_prefix_space"]

    pre_tokenizers = get_steps("pre_tokenizer", "pretokenizers")
    return (
        all(
            step in _LOCAL_NORMALIZERS
            for step in get_steps("normalizer", "normalizers")
        )
        and all(
            step == _LOCAL_SPLIT or is_unprefixed_byte_level(step)
            for step in pre_tokenizers
        )
        and any(
            step == _LOCAL_SPLIT or step.get("use_regex") for step in pre_tokenizers[:1]
        )
        and not any(
            any(token[option] for option in ("lstrip", "rstrip", "single_word"))
            or set(token["content"]) & set(f" \n~{_SPLIT_PUNCTUATION}")
            for token in config["added_tokens"]
        )
    )
