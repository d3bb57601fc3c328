"""A toxicity classifier that compares how well text windows compress with toxic and non-toxic dictionaries.

Toxic text is mostly ordinary words, so dictionaries trained only for compression ratio would differ mainly by noise.
Instead, each zstandard dictionary holds the discriminative words and stems for its label, followed by the most frequent
remaining entries, which compress equally with both. Words are compressed as fixed-width hashes, so an insult cannot
match a substring of a harmless word, and short and long words have equal weight.

A text is scored by its most toxic passage, so abuse at the end of a long, polite document is not diluted.
"""

from collections.abc import Sequence
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import zstandard
from pyspark.sql import DataFrame

from holdfast.llm.classifier import (
    FOLDS,
    SAMPLE_BYTES,
    TrainingExample,
    FeatureExtractor,
    TextClassifier,
    fit_classifier,
)
from holdfast.llm.dictionaries import compressed_sizes, split_windows
from holdfast.llm.words import hash_skipgrams, split_words

WINDOW_WORDS = 10
PASSAGE_WINDOWS = 25
# Longer texts are more likely to have spurious matches, so the threshold rises with length, up to this many windows.
LONG_TEXT_WINDOWS = 100

_STEM_CHARS = (4, 7)
_WORD_BYTES = 8 * (len(_STEM_CHARS) + 1)
_COMMON_ENTRIES = 256
_MAX_DISCRIMINATIVE_ENTRIES = 8192
# A stem is counted once per distinct word, capped per text so that no single text can make an entry discriminative.
_MAX_COUNT_PER_TEXT = 3
# Minimum ratio of a discriminative entry's rate under its label to its rate under the other label.
_MIN_LIFT = 8

# Appended to every window: zstandard does not search the last bytes for matches, and skips compression for small gains.
_PADDING = bytes(32)
_COMPRESSION_PARAMS = {
    "strategy": zstandard.STRATEGY_GREEDY,
    "min_match": 6,
    "window_log": 17,
    "hash_log": 17,
    "chain_log": 16,
    "search_log": 3,
    "write_content_size": False,
}


@dataclass(frozen=True)
class PassageCompressionGain:
    """Extracts two features per text: the square root of its maximum passage gain, and its capped log length.

    A passage is `PASSAGE_WINDOWS` consecutive windows of `WINDOW_WORDS` words. Its gain is the number of bytes saved by
    the toxic dictionary. A text without words has zero gain.
    """

    ordinary: bytes
    toxic: bytes

    def __call__(self, texts: Sequence[str]) -> np.ndarray:
        kernel = np.ones(PASSAGE_WINDOWS, np.int64)
        savings_per_text = self.window_savings(texts)
        max_gains = [
            np.convolve(savings, kernel).max(initial=0) if len(savings) else 0
            for savings in savings_per_text
        ]
        lengths = [min(len(savings), LONG_TEXT_WINDOWS) for savings in savings_per_text]
        return np.column_stack([np.sqrt(max_gains), np.log1p(lengths)])

    def window_savings(self, texts: Sequence[str]) -> list[np.ndarray]:
        """For each text, return the bytes saved per window by the toxic dictionary relative to the ordinary one."""
        ordinary_compressor = _build_compressor(self.ordinary)
        toxic_compressor = _build_compressor(self.toxic)
        savings = []
        for hashes in _hash_words_and_stems(texts):
            windows = [
                window + _PADDING
                for window in split_windows(
                    hashes.tobytes(), WINDOW_WORDS * _WORD_BYTES
                )
            ]
            savings.append(
                compressed_sizes(ordinary_compressor, windows)
                - compressed_sizes(toxic_compressor, windows)
            )
        return savings


def fit_toxicity(
    docs: DataFrame, labels: DataFrame, sample_bytes: int = SAMPLE_BYTES
) -> TextClassifier:
    """Fit a classifier that predicts the probability of toxicity. `labels` has `doc_id` and `label` (1 for toxic).

    The dictionaries are trained on at most `sample_bytes` of text per label, and the score is calibrated on all
    labelled documents. Without labels, every text scores 0. See `fit_classifier` for other edge cases.
    """
    return fit_classifier(
        docs, labels, _train, default_label=0, sample_bytes=sample_bytes
    )


def drop_toxic(
    docs: DataFrame, classifier: TextClassifier, threshold: float = 0.3
) -> DataFrame:
    """Return the rows of `docs` that score below `threshold`."""
    return classifier.filter(docs, lambda score: score < threshold)


def _hash_words_and_stems(texts: Sequence[str]) -> list[np.ndarray]:
    """Return the compressor input for each text: one row per word, with its stem hashes followed by its word hash."""
    words = split_words(texts, _STEM_CHARS)
    hashes = np.column_stack([words.stems, words.codes]).astype("<u8", copy=False)
    return [hashes[start:end] for start, end in pairwise(words.bounds)]


def _train(sample: list[TrainingExample]) -> list[FeatureExtractor]:
    entries, entry_counts, text_counts = _count_entries(sample)
    frequent_indices = np.argsort(entry_counts.sum(axis=(0, 1)), kind="stable")[
        -_COMMON_ENTRIES:
    ]
    extractors = []
    for held_out_fold in (*range(FOLDS), None):
        train_folds = [fold for fold in range(FOLDS) if fold != held_out_fold]
        train_entry_counts, train_text_counts = entry_counts[train_folds].sum(
            axis=0
        ), text_counts[train_folds].sum(axis=0)
        discriminative_indices = [
            _select_discriminative_entries(train_entry_counts, train_text_counts, label)
            for label in (0, 1)
        ]
        common_indices = frequent_indices[
            ~np.isin(frequent_indices, np.concatenate(discriminative_indices))
        ]
        dictionaries = (
            entries[np.concatenate([indices, common_indices])]
            for indices in discriminative_indices
        )
        extractors.append(
            PassageCompressionGain(
                *(dictionary.astype("<u8").tobytes() for dictionary in dictionaries)
            )
        )
    return extractors


def _count_entries(
    sample: list[TrainingExample],
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the distinct word and stem hashes, their counts by [fold, label, entry], and text counts by [fold, label].

    Texts are deduplicated per label by their minimum trigram hash, which near-duplicates tend to share. Otherwise,
    every rare word in a frequently repeated text would appear discriminative.
    """
    deduplicated = {}
    for example in sample:
        (hashes,) = _hash_words_and_stems([example.text])
        trigram_hashes = hash_skipgrams(hashes[:, -1], range(3))
        dedup_key = trigram_hashes.min() if len(trigram_hashes) else example.text
        text_entries, counts = np.unique(
            hashes[np.unique(hashes[:, -1], return_index=True)[1]], return_counts=True
        )
        capped_counts = np.minimum(counts, _MAX_COUNT_PER_TEXT).astype(np.int8)
        deduplicated.setdefault(
            (dedup_key, example.label), (example, text_entries, capped_counts)
        )
    entries = np.unique(
        np.concatenate(
            [
                np.empty(0, np.uint64),
                *(text_entries for _, text_entries, _ in deduplicated.values()),
            ]
        )
    )
    entry_counts = np.zeros((FOLDS, 2, len(entries)), np.int32)
    text_counts = np.zeros((FOLDS, 2), np.int32)
    for (_, label, fold), text_entries, counts in deduplicated.values():
        entry_counts[fold, label, np.searchsorted(entries, text_entries)] += counts
        text_counts[fold, label] += 1
    return entries, entry_counts, text_counts


def _select_discriminative_entries(
    entry_counts: np.ndarray, texts: np.ndarray, label: int
) -> np.ndarray:
    """Return the indices of the discriminative entries for `label`, in ascending order of significance.

    To correct for multiple comparisons, an entry's likelihood ratio must be at least the number of entries with an
    equal or higher frequency, since any of them could have been as skewed by chance.
    """
    if not texts.all():
        return np.empty(0, np.intp)
    label_counts = entry_counts[label]
    other_counts = entry_counts[1 - label]
    total_counts = entry_counts.sum(axis=0)
    meets_min_lift = (
        label_counts / texts[label] >= _MIN_LIFT * other_counts / texts[1 - label]
    )
    candidates = np.flatnonzero((label_counts > _MAX_COUNT_PER_TEXT) & meets_min_lift)
    observed = entry_counts[:, candidates]
    expected = np.outer(texts / texts.sum(), total_counts[candidates])
    log_likelihood_ratio = (observed * np.log(np.maximum(observed, 1) / expected)).sum(
        axis=0
    )
    n_comparisons = np.cumsum(np.bincount(total_counts)[::-1])[::-1][
        total_counts[candidates]
    ]
    is_significant = log_likelihood_ratio >= np.log(n_comparisons)
    return candidates[is_significant][
        np.argsort(log_likelihood_ratio[is_significant], kind="stable")[
            -_MAX_DISCRIMINATIVE_ENTRIES:
        ]
    ]


def _build_compressor(dictionary: bytes) -> zstandard.ZstdCompressor:
    # Pad the start, because zstandard cannot match the first bytes of a dictionary.
    compression_dict = zstandard.ZstdCompressionDict(
        b"\xff" * 8 + dictionary, zstandard.DICT_TYPE_RAWCONTENT
    )
    params = zstandard.ZstdCompressionParameters(**_COMPRESSION_PARAMS)
    return zstandard.ZstdCompressor(
        dict_data=compression_dict, compression_params=params
    )
