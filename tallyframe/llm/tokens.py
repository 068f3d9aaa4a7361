"""Batch encoding of texts into token ids with a tokenizer from the ``tokenizers`` library."""

from __future__ import annotations

import json
import os
import re
from array import array
from pathlib import Path

import numpy as np
import pyarrow as pa
import tiktoken
from tokenizers import Tokenizer
from tokenizers.pre_tokenizers import ByteLevel

from tallyframe.llm.columns import to_bytes_and_offsets

_WORDS_PER_CALL = 128
_MAX_CACHE_BYTES = 32 * 2**20

# Bytes that start an ASCII letter or digit, or a two-byte character that can't be whitespace.
_STARTS_WORD = np.array(
    [bytes([byte]).isalnum() or 0xC3 <= byte <= 0xDF for byte in range(256)]
)
_IS_LETTER = np.array([bytes([byte]).isalpha() for byte in range(256)])
_WORD_TERMINATORS = ".,\n"

# The byte-level BPE pre-tokenization regex, and the bytes its vocabulary remaps to U+0100 and up.
_SPLIT_PATTERN = (
    r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
)
_UNPRINTABLE_BYTES = [*range(0x00, 0x21), *range(0x7F, 0xA1), 0xAD]
# Beyond two-byte characters and general punctuation, libraries may disagree on what is a letter.
_UNICODE_VERSION_SENSITIVE_CHAR = re.compile(r"[^\x00-\u07ff\u2010-\u2027]")
# Rank-based merging is quadratic in word length.
_MAX_TIKTOKEN_TEXT_LENGTH = 8192


def read_tokenizer(path: str | None = None) -> str:
    """Read a tokenizer's JSON definition, defaulting to the byte-level BPE in ``TOKENIZER_DIR``.

    The JSON is serialized with the tasks, so executors don't need access to the file.
    """
    path = path or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    return Path(path).read_text(encoding="utf-8")


def _split_at_offsets(data: np.ndarray, offsets: np.ndarray) -> pa.Array:
    return pa.LargeStringArray.from_buffers(
        len(offsets) - 1, pa.py_buffer(offsets), pa.py_buffer(data)
    )


def _find_word_boundaries(data: np.ndarray) -> np.ndarray:
    """Return a mask over offsets 0 to ``len(data)`` marking boundaries that no token can span.

    Boundaries fall before the space that precedes a word, and between a letter and punctuation.
    """
    is_boundary = np.zeros(len(data) + 1, bool)
    spaces = np.flatnonzero(data[:-1] == ord(" "))
    is_boundary[spaces] = _STARTS_WORD[data[spaces + 1]]
    for terminator in _WORD_TERMINATORS:
        prev_offsets = np.flatnonzero(data[1:] == ord(terminator))
        is_boundary[prev_offsets + 1] = _IS_LETTER[data[prev_offsets]]
    return is_boundary


def _respects_word_boundaries(tokenizer: Tokenizer) -> bool:
    """Return whether tokens preserve the input bytes and never span a word boundary."""
    pre_tokenizer = tokenizer.pre_tokenizer
    return (
        tokenizer.normalizer is None
        and isinstance(pre_tokenizer, ByteLevel)
        and pre_tokenizer.use_regex
        and not pre_tokenizer.add_prefix_space
        and all(
            tokenizer.token_to_id(byte) is not None for byte in ByteLevel.alphabet()
        )
        and all(
            token.content.isascii()
            and set(token.content).isdisjoint(f" {_WORD_TERMINATORS}")
            and not (token.lstrip or token.rstrip or token.content[0].isalnum())
            for token in tokenizer.get_added_tokens_decoder().values()
        )
    )


def _build_tiktoken_encoding(
    tokenizer: Tokenizer, model: dict
) -> tiktoken.Encoding | None:
    """Convert a byte-level BPE to a faster ``tiktoken`` encoding; return None if ids could differ.

    ``tiktoken`` merges any adjacent pair that forms a token, lowest id first. This is equivalent to
    the merge list if ids increase in merge order and the merges rebuild each token from its bytes.
    """
    unsupported = (
        "dropout",
        "ignore_merges",
        "continuing_subword_prefix",
        "end_of_word_suffix",
    )
    if model.get("type") != "BPE" or any(map(model.get, unsupported)):
        return None
    vocabulary = model["vocab"]
    tokenize = tokenizer.model.tokenize
    merged_tokens = ["".join(pair).replace(" ", "") for pair in model["merges"]]
    is_ascending = np.all(np.diff([vocabulary[token] for token in merged_tokens]) > 0)
    if not is_ascending or any(len(tokenize(token)) > 1 for token in merged_tokens):
        return None
    codepoint_to_byte = dict(enumerate(_UNPRINTABLE_BYTES, 0x100))
    ranks = {
        token.translate(codepoint_to_byte).encode("latin-1"): vocabulary[token]
        for token in [*ByteLevel.alphabet(), *merged_tokens]
    }
    return tiktoken.Encoding(
        "", pat_str=_SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={}
    )


class Encoder:
    """A faster encoder with the same ids as ``Tokenizer.encode(text, add_special_tokens=False)``.

    For a byte-level BPE, texts are split into words and only uncached words are encoded, using
    ``tiktoken`` where the ids are guaranteed to match and falling back to the tokenizer otherwise.
    Other tokenizers encode whole texts.
    """

    def __init__(self, tokenizer_json: str) -> None:
        # Spark already runs one task per core.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        self._tokenizer = Tokenizer.from_str(tokenizer_json)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        self._by_word = _respects_word_boundaries(self._tokenizer)
        model = json.loads(tokenizer_json)["model"] if self._by_word else {}
        self._ranked = _build_tiktoken_encoding(self._tokenizer, model)
        self._added = [
            tok.content for tok in self._tokenizer.get_added_tokens_decoder().values()
        ]
        vocabulary = self._tokenizer.get_vocab()
        self.highest_id = max(vocabulary.values())
        self._token_bytes = np.zeros(self.highest_id + 1, np.int64)
        self._token_bytes[list(vocabulary.values())] = list(map(len, vocabulary))
        self._words = pa.array([], pa.large_string())
        self._word_ids = pa.array([], pa.large_list(pa.uint32()))

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the flattened token ids and per-text offsets. Texts must not be null."""
        if not self._by_word:
            return self._encode_each(texts)
        data, offsets = to_bytes_and_offsets(texts)
        is_boundary = _find_word_boundaries(data)
        is_boundary[offsets] = True
        word_offsets = np.flatnonzero(is_boundary)
        ids = self._look_up(_split_at_offsets(data, word_offsets))
        return (
            ids.values.to_numpy(),
            ids.offsets.to_numpy()[np.searchsorted(word_offsets, offsets)],
        )

    def _look_up(self, words: pa.Array) -> pa.LargeListArray:
        """Return each word's token ids. Cached words come first, so their indices stay stable."""
        is_cache_full = self._words.nbytes + self._word_ids.nbytes > _MAX_CACHE_BYTES
        num_cached = 0 if is_cache_full else len(self._words)
        dict_encoded = pa.concat_arrays(
            [self._words[:num_cached], words]
        ).dictionary_encode()
        new_ids = self._encode_words(dict_encoded.dictionary[num_cached:])
        self._words = dict_encoded.dictionary
        self._word_ids = pa.concat_arrays([self._word_ids[:num_cached], new_ids])
        # These arrays grow slightly on each call, so Arrow would retain blocks it can't reuse.
        pa.default_memory_pool().release_unused()
        return self._word_ids.take(dict_encoded.indices[num_cached:])

    def _encode_each(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        ids, offsets = array("I"), [0]
        for text in texts.to_pylist():
            ids.fromlist(self._encode_one(text))
            offsets.append(len(ids))
        return np.asarray(ids, np.uint32), np.array(offsets)

    def _encode_one(self, text: str) -> list[int]:
        if (
            self._ranked is not None
            and len(text) <= _MAX_TIKTOKEN_TEXT_LENGTH
            and not _UNICODE_VERSION_SENSITIVE_CHAR.search(text)
            and not any(token in text for token in self._added)
        ):
            return self._ranked.encode_ordinary(text)
        return self._tokenizer.encode_batch_fast([text], add_special_tokens=False)[
            0
        ].ids

    def _encode_words(self, words: pa.Array) -> pa.LargeListArray:
        """Encode words in concatenated batches, then split the ids per word by token length."""
        data, offsets = to_bytes_and_offsets(words)
        is_batch_start = ~_find_word_boundaries(data)[offsets]
        is_batch_start[::_WORDS_PER_CALL] = True
        ids, _ = self._encode_each(_split_at_offsets(data, offsets[is_batch_start]))
        id_offsets = np.searchsorted(
            np.cumsum(self._token_bytes[ids]), offsets, side="right"
        )
        return pa.LargeListArray.from_arrays(id_offsets, ids)
