"""Classify text quality by comparing compressed sizes under dictionaries trained on good and bad text.

Two views of a text are compressed, each with its own pair of zstandard dictionaries. The *lexical* view captures
vocabulary. The *word shape* view keeps only case, digits, punctuation and layout, so it generalises to unseen words.
Windows are compressed independently, so that a long text cannot act as its own dictionary.
"""

from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from itertools import chain, compress
from string import ascii_lowercase, ascii_uppercase, digits

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import zstandard
from pyspark.sql import DataFrame

from holdfast.llm.batches import MEGABYTE
from holdfast.llm.classifier import (
    FOLDS,
    TrainingExample,
    FeatureExtractor,
    TextClassifier,
    fit_classifier,
)
from holdfast.llm.dictionaries import compressed_sizes, train_dictionary, split_windows

SAMPLE_BYTES = 2 * MEGABYTE

# One value per view: (lexical, word shape).
_WINDOW_BYTES = (256, 64)
_DICTIONARY_BYTES = (32 * 1024, 8 * 1024)

_COMPRESSION_LEVEL = 3
_CHUNK_BYTES = 1 << 18
# Approximate batch size for building and compressing views. Does not affect results.
_SLICE_BYTES = 1 << 19
# Smoothing term added to the denominator, so that a few bytes' difference on a tiny text has little effect.
_PRIOR_BYTES = 64
# Relative differences start to saturate around this value. Otherwise outliers would flatten the calibration curve.
_DECISIVE_MARGIN = 0.05

# No dictionary can cover every word that might be repeated, so consecutive repeats are replaced with markers made of
# control characters. The markers cycle, so that a run only compresses well with a dictionary that contains them.
_REPEAT_MARKERS = [
    bytes(index * step % 31 for step in (1, 2, 3, 4)) for index in range(1, 31)
]
_NON_ASCII_BYTES = bytes(range(0x80, 0x100))
_CHARACTER_CLASSES = bytes.maketrans(
    (ascii_lowercase + ascii_uppercase + digits).encode() + _NON_ASCII_BYTES,
    b"a" * len(ascii_lowercase)
    + b"A" * len(ascii_uppercase)
    + b"0" * len(digits)
    + b"a" * len(_NON_ASCII_BYTES),
)


@dataclass(frozen=True)
class CompressedSizeDifference:
    """Feature extractor computing (bad - good) / (bad + good) of the compressed sizes per view, scaled to [-1, 1].

    `dictionaries` has a (bad, good) pair for each view. An empty text yields 0.
    """

    dictionaries: tuple[tuple[bytes, bytes], ...]

    def __call__(self, texts: Sequence[str]) -> np.ndarray:
        compressors = [
            [_build_compressor(dictionary) for dictionary in pair]
            for pair in self.dictionaries
        ]
        sizes = np.zeros((len(texts), len(compressors), 2))
        for chunk_text_indices, chunks in _batch_text_chunks(texts):
            for view, windows_by_chunk in enumerate(_build_views(chunks)):
                windows = list(chain.from_iterable(windows_by_chunk))
                window_text_indices = np.repeat(
                    chunk_text_indices, list(map(len, windows_by_chunk))
                )
                for label, compressor in enumerate(compressors[view]):
                    window_sizes = compressed_sizes(compressor, windows, bulk=True)
                    sizes[:, view, label] += np.bincount(
                        window_text_indices, window_sizes, len(texts)
                    )
        bad, good = sizes[:, :, 0], sizes[:, :, 1]
        return np.tanh((bad - good) / (bad + good + _PRIOR_BYTES) / _DECISIVE_MARGIN)


def fit_quality(
    docs: DataFrame, labels: DataFrame, sample_bytes: int = SAMPLE_BYTES
) -> TextClassifier:
    """Fit a classifier that scores the probability that a text is good. `labels` has `doc_id` and `label` (1 = good).

    The dictionaries are trained on at most `sample_bytes` of text per label, and the score is calibrated on all
    labelled documents. Without labels, every text scores 1. See `fit_classifier` for other edge cases.
    """
    return fit_classifier(
        docs, labels, _train, default_label=1, sample_bytes=sample_bytes
    )


def drop_low_quality(
    docs: DataFrame, classifier: TextClassifier, threshold: float = 0.3
) -> DataFrame:
    """Return the rows of `docs` that score at least `threshold`."""
    return classifier.filter(docs, lambda score: score >= threshold)


def _train(sample: list[TrainingExample]) -> list[FeatureExtractor]:
    views = _build_views([example.text.encode() for example in sample])

    def fit_dictionary(view: int, label: int, held_out_fold: int | None) -> bytes:
        selected = compress(
            views[view],
            (
                example.label == label and example.fold != held_out_fold
                for example in sample
            ),
        )
        return train_dictionary(
            [window for windows in selected for window in windows],
            _DICTIONARY_BYTES[view],
        )

    return [
        CompressedSizeDifference(
            tuple(
                (fit_dictionary(view, 0, fold), fit_dictionary(view, 1, fold))
                for view in (0, 1)
            )
        )
        for fold in (*range(FOLDS), None)
    ]


def _batch_text_chunks(texts: Sequence[str]) -> Iterator[tuple[list[int], list[bytes]]]:
    """Split texts into chunks and yield (source text indices, chunks) batches of about `_SLICE_BYTES`."""
    text_indices, chunks, batch_bytes = [], [], 0
    for index, text in enumerate(texts):
        for chunk in split_windows(text.encode(), _CHUNK_BYTES):
            text_indices.append(index)
            chunks.append(chunk)
            batch_bytes += len(chunk)
            if batch_bytes >= _SLICE_BYTES:
                yield text_indices, chunks
                text_indices, chunks, batch_bytes = [], [], 0
    if chunks:
        yield text_indices, chunks


def _build_views(texts: Sequence[bytes]) -> list[list[list[bytes]]]:
    """Return the windows of the lexical and word shape views, indexed by view and then by text."""
    marked_texts = _mark_repeats(texts)
    views = zip(
        (marked_texts, map(_to_word_shapes, marked_texts)), _WINDOW_BYTES, strict=True
    )
    return [[split_windows(content, size) for content in view] for view, size in views]


def _mark_repeats(texts: Sequence[bytes]) -> list[bytes]:
    """Replace consecutive repeats of a word with markers. Uses Arrow to avoid the cost of a Python object per word."""
    word_lists = pc.split_pattern(pa.array(texts, pa.large_binary()), b" ")
    words = word_lists.flatten()
    offsets = word_lists.offsets.to_numpy()
    previous, current = words[:-1], words[1:]
    repeat_indices = 1 + np.flatnonzero(
        pc.and_(pc.equal(current, previous), pc.greater(pc.binary_length(current), 0))
    )
    positions = (
        repeat_indices - offsets[np.searchsorted(offsets, repeat_indices, "right") - 1]
    )
    # The first word of a text never counts as a repeat of the previous text's last word.
    is_repeat = np.zeros(len(words), bool)
    is_repeat[repeat_indices] = positions > 0
    markers = pa.array(_REPEAT_MARKERS, words.type).take(
        positions[positions > 0] % len(_REPEAT_MARKERS)
    )
    marked = pa.ListArray.from_arrays(
        word_lists.offsets, pc.replace_with_mask(words, is_repeat, markers)
    )
    return pc.binary_join(marked, pa.scalar(b" ", words.type)).to_pylist()


def _to_word_shapes(wording: bytes) -> bytes:
    """Map each byte to its character class and collapse each run of lowercase letters to one."""
    classes = np.frombuffer(wording.translate(_CHARACTER_CLASSES), np.uint8)
    not_lowercase = classes != ord("a")
    keep_mask = np.ones(len(classes), bool)
    keep_mask[1:] = not_lowercase[1:] | not_lowercase[:-1]
    return classes.compress(keep_mask).tobytes()


def _build_compressor(dictionary: bytes) -> zstandard.ZstdCompressor:
    zstd_dict = zstandard.ZstdCompressionDict(dictionary)
    return zstandard.ZstdCompressor(
        _COMPRESSION_LEVEL, zstd_dict, write_content_size=False, write_dict_id=False
    )
