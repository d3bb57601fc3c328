"""Text encoding with a `tokenizers` vocabulary, tokenizing each distinct word only once.

A pre-tokenizer splits text into pre-tokens, which are encoded independently. Text can therefore be split at any
guaranteed pre-token boundary, and the parts (called words here) encoded separately with the same result. Words
repeat so often that this is several times faster than encoding whole texts.
"""

import hashlib
import json
import os
from dataclasses import dataclass
from pathlib import Path
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import SparkSession
from tokenizers import Tokenizer

from holdfast.llm.batches import MEGABYTE, sizes_to_offsets

# In a DataFrame, a text's token ids are packed into one binary value of little-endian unsigned 32-bit integers.
TOKEN_ID_DTYPE = np.dtype("<u4")

# Bytes of text per encode call: large enough for words to repeat. Encoding uses about ten times this much memory.
ENCODE_BYTES = 8 * MEGABYTE

_CACHE_BYTES = 48 * MEGABYTE
_WORDS_PER_CALL = 128

# Normalizer and pre-tokenizer pipelines for which `_word_start_mask` is valid, with each step's required settings.
_PER_WORD_PIPELINES = (
    [{"type": "ByteLevel", "add_prefix_space": False, "use_regex": True}],
    [
        {"type": "NFC"},
        {"type": "Replace", "pattern": {"Regex": r"\s+"}, "content": " "},
        {"type": "Lowercase"},
        {
            "type": "Split",
            "pattern": {
                "Regex": r"'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+"
            },
            "behavior": "Removed",
            "invert": True,
        },
        {"type": "ByteLevel", "add_prefix_space": False, "use_regex": False},
    ],
)


class EncodedBatch(NamedTuple):
    """The flattened `words` of a batch and each word's token `ids`. Text i spans `words[bounds[i] : bounds[i + 1]]`."""

    words: pa.LargeStringArray
    ids: pa.LargeListArray
    bounds: np.ndarray


class Encoder:
    """Produces the same ids as `Tokenizer.encode(text, add_special_tokens=False)`, without truncation or padding.

    If the tokenizer is not known to support per-word encoding, each text is treated as a single word.
    """

    def __init__(self, definition: str):
        self._tokenizer = Tokenizer.from_str(definition)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        self._cuts_texts = _supports_per_word_encoding(json.loads(definition))
        self._known_words = pa.array([], pa.large_string())
        self._known_ids = pa.array([], pa.large_list(pa.uint32()))

    def encode(self, texts: pa.Array) -> EncodedBatch:
        """Split `texts` into words and encode them. The input must not contain nulls."""
        texts = texts.cast(pa.large_string())
        offsets = np.frombuffer(texts.buffers()[1], np.int64)[
            texts.offset : texts.offset + len(texts) + 1
        ]
        content = np.frombuffer(texts.buffers()[2] or b"", np.uint8)[
            offsets[0] : offsets[-1]
        ]
        offsets = offsets - offsets[0]

        is_boundary = (
            _word_start_mask(content)
            if self._cuts_texts
            else np.zeros(len(content) + 1, bool)
        )
        # Ignore a boundary at a text's last byte, because its lookahead byte belongs to the next text.
        is_boundary[offsets[1:] - 1] = False
        is_boundary[offsets] = True
        word_offsets = np.flatnonzero(is_boundary)
        words = pa.LargeStringArray.from_buffers(
            len(word_offsets) - 1, pa.py_buffer(word_offsets), pa.py_buffer(content)
        )
        dict_encoded = words.dictionary_encode()
        return EncodedBatch(
            words,
            self._ids_of(dict_encoded.dictionary).take(dict_encoded.indices),
            np.searchsorted(word_offsets, offsets),
        )

    def encode_documents(
        self, texts: pa.Array, end_id: int
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return a flat array of token ids with `end_id` after each text, and the offsets of the texts in it."""
        encoded = self.encode(texts)
        offsets = encoded.ids.offsets.to_numpy()[encoded.bounds]
        ids = np.insert(encoded.ids.values.to_numpy(), offsets[1:], end_id)
        return ids.astype(TOKEN_ID_DTYPE, copy=False), offsets + np.arange(len(offsets))

    def _ids_of(self, distinct_words: pa.LargeStringArray) -> pa.LargeListArray:
        """Return each word's token ids, tokenizing only cache misses. A full cache evicts all other words."""
        input_indices = (
            pc.index_in(self._known_words, value_set=distinct_words)
            .fill_null(-1)
            .to_numpy()
        )
        cache_indices = np.full(len(distinct_words), -1)
        cache_indices[input_indices[input_indices >= 0]] = np.flatnonzero(
            input_indices >= 0
        )
        cache_misses = np.flatnonzero(cache_indices < 0)
        if len(cache_misses):
            cache_indices[cache_misses] = len(self._known_words) + np.arange(
                len(cache_misses)
            )
            new_words = distinct_words.take(cache_misses)
            new_ids = self._tokenize(new_words.to_numpy(zero_copy_only=False).tolist())
            self._known_words = pa.concat_arrays([self._known_words, new_words])
            self._known_ids = pa.concat_arrays([self._known_ids, new_ids])
        ids = self._known_ids.take(cache_indices)
        if self._known_words.nbytes + self._known_ids.nbytes > _CACHE_BYTES:
            self._known_words, self._known_ids = distinct_words, ids
        return ids

    def _tokenize(self, words: list[str]) -> pa.LargeListArray:
        ids, token_counts = [], []
        for start in range(0, len(words), _WORDS_PER_CALL):
            chunk = words[start : start + _WORDS_PER_CALL]
            encoding = self._tokenizer.encode(
                chunk, is_pretokenized=True, add_special_tokens=False
            )
            ids.append(np.array(encoding.ids, np.uint32))
            token_counts.append(
                np.bincount(np.array(encoding.word_ids, np.intp), minlength=len(chunk))
            )
        return pa.LargeListArray.from_arrays(
            sizes_to_offsets(np.concatenate(token_counts)), np.concatenate(ids)
        )


def _word_start_mask(content: np.ndarray) -> np.ndarray:
    """Return a mask of guaranteed pre-token starts over all UTF-8 byte offsets, including the end offset.

    Each offset is checked with a three-byte window. A pre-token starts at a space or line feed that ends a whitespace
    run, and at a period or comma after an ASCII letter.
    """
    prev_bytes = content[:-2]
    curr_bytes = content[1:-1]
    next_bytes = content[2:]
    # C2 and E1 to E3 are lead bytes of non-ASCII whitespace. "<" may start an added token, ending the preceding text.
    ends_whitespace = (
        (next_bytes > ord(" "))
        & (next_bytes != ord("<"))
        & (next_bytes != 0xC2)
        & ((next_bytes < 0xE1) | (next_bytes > 0xE3))
    )
    prev_lower = prev_bytes | 0x20
    is_start = np.zeros(len(content) + 1, bool)
    is_start[1 : len(curr_bytes) + 1] = (
        (curr_bytes == ord(" ")) | (curr_bytes == ord("\n"))
    ) & ends_whitespace
    is_start[1 : len(curr_bytes) + 1] |= (
        (curr_bytes == ord(".")) | (curr_bytes == ord(","))
    ) & (prev_lower - np.uint8(ord("a")) < 26)
    return is_start


def _supports_per_word_encoding(definition: dict) -> bool:
    steps = []
    for component_key, sequence_key in (
        ("normalizer", "normalizers"),
        ("pre_tokenizer", "pretokenizers"),
    ):
        if step := definition.get(component_key):
            steps += step.get(sequence_key, [step])
    is_supported_pipeline = any(
        len(steps) == len(pipeline)
        and all(step | settings == step for step, settings in zip(steps, pipeline))
        for pipeline in _PER_WORD_PIPELINES
    )
    preserves_added_tokens = all(
        token["content"].startswith("<")
        and set(token["content"]).isdisjoint(" \n.,")
        and not (token["lstrip"] or token["rstrip"] or token["single_word"])
        for token in definition.get("added_tokens", [])
    )
    return (
        is_supported_pipeline
        and preserves_added_tokens
        and not definition["model"].get("dropout")
    )


_encoder_cache: dict[str, Encoder] = {}


@dataclass(frozen=True)
class Vocabulary:
    """A tokenizer definition, broadcast to the executors. `size` is the largest token id plus one."""

    definition: Broadcast
    sha256: str
    size: int

    @classmethod
    def load(cls, spark: SparkSession, file: str) -> "Vocabulary":
        """Load a local `tokenizers` JSON file. Relative paths are resolved against `TOKENIZER_DIR`, if set."""
        definition = Path(os.environ.get("TOKENIZER_DIR", ""), file).read_text(
            encoding="utf-8"
        )
        size = max(Tokenizer.from_str(definition).get_vocab().values()) + 1
        return cls(
            spark.sparkContext.broadcast(definition),
            hashlib.sha256(definition.encode()).hexdigest(),
            size,
        )

    def encoder(self) -> Encoder:
        """Return the per-process encoder, reused across tasks. Only the most recent vocabulary's encoder is cached."""
        if self.sha256 not in _encoder_cache:
            _encoder_cache.clear()
            _encoder_cache[self.sha256] = Encoder(self.definition.value)
        return _encoder_cache[self.sha256]
