"""Tokenize texts into case-insensitive word hashes. A word is a run of letters, digits and combining marks."""

import unicodedata
from collections.abc import Iterator, Sequence
from functools import cache
from typing import NamedTuple

import numpy as np

from holdfast.llm.batches import sizes_to_offsets

_SLICE_CHARS = 1 << 16
# Unicode has no letters or digits beyond its first four planes.
_LETTER_PLANES_END = 0x40000
_HASH_MULTIPLIER = 0x9E3779B97F4A7C15


class Words(NamedTuple):
    """The words of a batch of texts, in order. Text i spans word indices `bounds[i]` to `bounds[i + 1]`.

    `codes` holds 64-bit word hashes, and `stems` holds one row of prefix hashes per word. `starts` and `ends` are
    code point offsets relative to the text containing the word.
    """

    codes: np.ndarray
    stems: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    bounds: np.ndarray


def split_words(texts: Sequence[str], stem_lengths: Sequence[int] = ()) -> Words:
    """Tokenize and hash the texts with vectorized operations, avoiding a per-word Python loop.

    Each length in `stem_lengths` yields a stem (prefix hash). Words up to that length share it with no other word.
    """
    slices = _scan_words("\n".join(texts) + "\n", np.array(stem_lengths, np.intp))
    hashes, stems, starts, ends = map(np.concatenate, zip(*slices, strict=True))
    text_starts = sizes_to_offsets([len(text) + 1 for text in texts])
    bounds = np.searchsorted(starts, text_starts)
    base_offsets = np.repeat(text_starts[:-1], np.diff(bounds))
    return Words(hashes, stems, starts - base_offsets, ends - base_offsets, bounds)


def hash_skipgrams(word_hashes: np.ndarray, offsets: Sequence[int]) -> np.ndarray:
    """Hash the skip-gram defined by the ascending word `offsets` at every position where it fits."""
    count = max(0, len(word_hashes) - offsets[-1])
    hashes = np.zeros(count, np.uint64)
    for offset in offsets:
        hashes += (
            word_hashes[offset : offset + count] * _powers(_HASH_MULTIPLIER)[offset]
        )
    return hashes


def _scan_words(
    text: str, stem_lengths: np.ndarray
) -> Iterator[tuple[np.ndarray, ...]]:
    """Yield word hashes, stems, starts and ends per slice. Polynomial hashes are computed from prefix sums."""
    powers = _powers(_HASH_MULTIPLIER)
    inverse_powers = _powers(pow(_HASH_MULTIPLIER, -1, 1 << 64))
    offset = 0
    while offset < len(text):
        code_points = np.frombuffer(
            text[offset : offset + _SLICE_CHARS].encode("utf-32-le"), "<u4"
        )
        chars = _lowercase_table().take(code_points, mode="clip")
        boundaries = np.flatnonzero(np.diff(chars != 0, prepend=False, append=False))
        step = len(chars)
        if chars[-1] and boundaries[-2]:
            # The last word may cross the slice boundary, so defer it to the next slice.
            step, boundaries = boundaries[-2], boundaries[:-2]
        starts, ends = boundaries[::2], boundaries[1::2]
        sums = np.zeros(len(chars) + 1, np.uint64)
        np.cumsum(chars * powers[: len(chars)], out=sums[1:])
        hashes = _mix_hashes((sums[ends] - sums[starts]) * inverse_powers[starts])
        stem_ends = np.minimum(ends[:, None], starts[:, None] + stem_lengths)
        salts = (2 * stem_lengths + (stem_ends < ends[:, None])).astype(np.uint64)
        stems = _mix_hashes(
            _mix_hashes(
                (sums[stem_ends] - sums[starts, None]) * inverse_powers[starts, None]
            )
            + salts
        )
        yield hashes, stems, offset + starts, offset + ends
        offset += step


def _mix_hashes(hashes: np.ndarray) -> np.ndarray:
    for _ in range(2):
        hashes = (hashes ^ hashes >> np.uint64(29)) * np.uint64(_HASH_MULTIPLIER)
    return hashes ^ hashes >> np.uint64(32)


@cache
def _powers(base: int) -> np.ndarray:
    return np.cumprod(np.full(_SLICE_CHARS, base, np.uint64))


@cache
def _lowercase_table() -> np.ndarray:
    """Build a lookup table from code point to lowercase code point, with 0 for non-word characters."""
    characters = map(chr, range(_LETTER_PLANES_END))
    return np.array(
        [
            ord(c.lower()[0]) if unicodedata.category(c)[0] in "LNM" else 0
            for c in characters
        ],
        np.uint32,
    )
