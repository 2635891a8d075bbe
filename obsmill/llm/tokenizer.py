"""A wrapper around Hugging Face `tokenizers` with per-word caching.

A BPE tokenizer never merges across the start of a whitespace run, or between a letter and the
sentence punctuation after it. Splitting a text at these positions doesn't change its encoding. The
resulting segments, called words here, repeat so often that caching them saves most of the work.
"""

from __future__ import annotations

import hashlib
import json
import os
import string
from array import array
from functools import cached_property
from pathlib import Path

import numpy as np
import pyarrow as pa
import tokenizers

from obsmill.llm.batches import to_list_array, merge_lists
from obsmill.llm.words import (
    WordCache,
    byte_lookup_table,
    unflatten_texts,
    flatten_texts,
)
from obsmill.session import register_module_by_value

register_module_by_value(__name__)

# Small enough for the results of each `tokenizers` call to fit in the CPU cache.
WORDS_PER_CALL = 128

_PUNCTUATION = ".,;:!?"
_SPACE_BYTES = byte_lookup_table(string.whitespace.encode())
_PUNCTUATION_BYTES = byte_lookup_table(_PUNCTUATION.encode())
_LETTER_BYTES = byte_lookup_table(string.ascii_letters.encode())
# The second-to-last UTF-8 byte of each non-ASCII whitespace character.
_WIDE_SPACE_BYTES = byte_lookup_table([0x80, 0x81, 0x9A, 0xC2])
_PROBE_TEXT = "It's  a probe,\n\nof 12 words.\tÉté\u00a0 ends; (here)! "


class Tokenizer:
    """A tokenizer loaded from a JSON file. It doesn't add special tokens, truncate or pad.

    A bare file name is resolved against the `TOKENIZER_DIR` environment variable. The file is read
    only on the driver. Broadcast the object so that each worker reuses its word cache across tasks.
    """

    def __init__(self, path: str):
        file = (
            Path(path)
            if os.path.dirname(path)
            else Path(os.environ["TOKENIZER_DIR"], path)
        )
        self._definition = file.read_text(encoding="utf-8")
        digest = hashlib.sha256(self._definition.encode()).hexdigest()
        self.version = f"{file.stem}@{digest[:12]}"
        added_tokens = [
            token.content for token in self._library.get_added_tokens_decoder().values()
        ]
        probe_text = _PROBE_TEXT.join(["", *added_tokens, ""])
        expected_ids = self._library.encode(probe_text, add_special_tokens=False).ids
        if self.encode(pa.array([probe_text]))[0].as_py() != expected_ids:
            raise ValueError(
                f"{file} merges across words, so it can't be used word by word"
            )

    def __getstate__(self) -> dict[str, str]:
        return {"_definition": self._definition, "version": self.version}

    @cached_property
    def _library(self) -> tokenizers.Tokenizer:
        # Disable multithreading by default, since Spark already runs one task per core.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        backend = tokenizers.Tokenizer.from_str(self._definition)
        backend.no_truncation()
        backend.no_padding()
        return backend

    @cached_property
    def _cached_ids(self) -> WordCache:
        return WordCache(self.encode_words)

    @property
    def largest_id(self) -> int:
        return max(self._library.get_vocab().values())

    def encode(self, texts: pa.Array) -> pa.ListArray:
        """Return the token ids of each text."""
        words, bounds = split_words(texts)
        return merge_lists(self._cached_ids(words), bounds)

    def encode_words(self, words: pa.Array) -> pa.ListArray:
        """Return the token ids of each word, bypassing the cache."""
        word_bytes = words.cast(pa.large_binary()).to_numpy(zero_copy_only=False)
        ids, bounds = array("i"), [0]
        for start in range(0, len(word_bytes), WORDS_PER_CALL):
            texts = [
                word.decode(errors="replace")
                for word in word_bytes[start : start + WORDS_PER_CALL]
            ]
            for encoding in self._library.encode_batch_fast(
                texts, add_special_tokens=False
            ):
                ids.fromlist(encoding.ids)
                bounds.append(len(ids))
        return to_list_array(bounds, np.frombuffer(ids, np.int32))

    def pieces(self) -> tuple[pa.Table, bytes]:
        """Return a table mapping token `id` to decoded bytes (`piece`), and the piece separator."""
        vocabulary = self._library.get_vocab()
        decoder = json.loads(self._definition)["decoder"]
        if decoder is None:
            pieces = [token.encode() for token in vocabulary]
            separator = b" "
        elif decoder["type"] == "ByteLevel":
            pieces = list(map(_byte_level_piece, vocabulary))
            separator = b""
        else:
            raise ValueError(
                f"a {decoder['type']} decoder doesn't decode piece by piece"
            )
        ids = pa.array(vocabulary.values(), pa.int32())
        return pa.table({"id": ids, "piece": pieces}), separator


def split_words(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """Split texts into independently encodable words. Return them with each text's word offsets."""
    data, text_bounds = flatten_texts(texts)
    delimiter_idx = np.flatnonzero((_SPACE_BYTES | _PUNCTUATION_BYTES)[data[1:]]) + 1
    prev_byte = data[delimiter_idx - 1]
    second_prev_byte = data[delimiter_idx - 2]
    follows_non_space = np.where(
        prev_byte < 0x80, prev_byte > ord(" "), ~_WIDE_SPACE_BYTES[second_prev_byte]
    )
    is_boundary = np.zeros(len(data) + 1, bool)
    is_boundary[delimiter_idx] = np.where(
        _SPACE_BYTES[data[delimiter_idx]], follows_non_space, _LETTER_BYTES[prev_byte]
    )
    is_boundary[text_bounds] = True
    word_bounds = np.flatnonzero(is_boundary)
    return unflatten_texts(data, word_bounds), np.searchsorted(word_bounds, text_bounds)


def _build_byte_alphabet() -> dict[str, int]:
    """Build the character-to-byte mapping used by byte-level vocabularies.

    Printable bytes represent themselves, and the rest use code points starting at U+0100.
    """
    printable = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    non_printable = sorted(set(range(0x100)) - set(printable))
    remapped = {chr(0x100 + offset): byte for offset, byte in enumerate(non_printable)}
    return {chr(byte): byte for byte in printable} | remapped


_BYTE_ALPHABET = _build_byte_alphabet()


def _byte_level_piece(token: str) -> bytes:
    byte_values = [_BYTE_ALPHABET.get(char) for char in token]
    return token.encode() if None in byte_values else bytes(byte_values)
