"""Tests for the compression-based classifiers, including accuracy on held-out documents."""

import re
import zlib
from collections import Counter
from itertools import cycle
from unittest import mock

import numpy as np
import pandas as pd
import pytest

from holdfast.llm import classifier, dictionaries, jobs, quality, toxicity
from tests.brute_force import pairwise_auc
from tests.builders import column, make_df, get_physical_plan
from tests.llm.corpora import create_docs_df, generate_toxic_text, generate_text


def create_labels_df(spark, rows):
    return make_df(spark, list(rows), doc_id="bigint", label="int")


def junk(seed):
    """Generate low-quality text with all-caps words, repeated words or symbol noise."""
    words = generate_text(seed).split()
    variants = [
        [f"{word.upper()}!!" for word in words],
        sorted(words[:6] * 10),
        [f"{word}###" for word in words],
    ]
    return " ".join(variants[seed % 3])


def reference_quality_measure(measure, text):
    """Compute the quality measure for one text without vectorising over words or windows."""
    sizes = np.zeros((2, 2))
    for chunk in dictionaries.split_windows(text.encode(), quality._CHUNK_BYTES):
        words = chunk.split(b" ")
        neighbours = zip([None, *words], words, cycle(quality._REPEAT_MARKERS))
        word_view = b" ".join(
            marker if word and word == previous else word
            for previous, word, marker in neighbours
        )
        shape_view = re.sub(
            b"a+", b"a", word_view.translate(quality._CHARACTER_CLASSES)
        )
        for view, content in enumerate([word_view, shape_view]):
            windows = dictionaries.split_windows(content, quality._WINDOW_BYTES[view])
            for label, compressor in enumerate(
                map(quality._build_compressor, measure.dictionaries[view])
            ):
                sizes[label, view] += sum(
                    len(compressor.compress(window)) for window in windows
                )
    bad_sizes, good_sizes = sizes
    return np.tanh(
        (bad_sizes - good_sizes)
        / (bad_sizes + good_sizes + quality._PRIOR_BYTES)
        / quality._DECISIVE_MARGIN
    ).tolist()


@pytest.fixture(scope="module")
def quality_measure():
    sample = [
        classifier.TrainingExample(
            generate_text(i) if i % 2 else junk(i), i % 2, i % classifier.FOLDS
        )
        for i in range(200)
    ]
    return quality._train(sample)[-1]


@pytest.fixture(scope="module")
def toxic_model(spark):
    docs = create_docs_df(
        spark,
        [
            (i, generate_toxic_text(i) if i < 40 else generate_text(i))
            for i in range(240)
        ],
    )
    return toxicity.fit_toxicity(
        docs, create_labels_df(spark, [(i, int(i < 40)) for i in range(240)])
    )


def test_detects_whole_word_insults_at_any_position(spark, toxic_model):
    clean = [
        generate_text(1000),
        generate_text(1001, 20_000),
        "",
        None,
        f"{generate_text(1002)} megronk rigronk tablorgwit",
    ]
    toxic = [
        generate_toxic_text(1003),
        generate_toxic_text(1004).upper(),
        f"{generate_text(1005, 20_000)} {generate_toxic_text(1006, 20)}",
    ]
    docs = create_docs_df(spark, enumerate(clean + toxic))
    assert set(column(toxicity.drop_toxic(docs, toxic_model), "text", "doc_id")) == set(
        range(len(clean))
    )


def test_scores_every_row_without_eval_python_node(spark, toxic_model):
    # Synthetic edge cases: null and duplicate ids, duplicate rows, and null or empty text.
    rows = [
        (1, generate_text(1)),
        (1, generate_text(1)),
        (1, generate_toxic_text(2)),
        (None, generate_text(3)),
        (4, None),
        (5, ""),
    ]
    docs = create_docs_df(spark, rows)
    scores = toxic_model.score(docs)
    expected = [
        (doc_id, toxic_model.probabilities([text or ""])[0]) for doc_id, text in rows
    ]
    assert Counter(map(tuple, scores.collect())) == Counter(expected)
    assert toxic_model.score(docs.limit(0)).collect() == []
    assert "EvalPython" not in get_physical_plan(scores)


def test_toxic_dictionary_saves_bytes_only_in_window_with_insult(toxic_model):
    (savings,) = toxic_model.measure.window_savings(
        [f"{generate_text(1, 47)} gronk {generate_text(2, 30)}"]
    )
    assert (
        np.flatnonzero(savings).tolist() == [47 // toxicity.WINDOW_WORDS]
        and savings.max() > 0
    )


def test_quality_filter_drops_unseen_low_quality_documents(spark):
    docs = create_docs_df(
        spark, [(i, junk(i) if i % 4 == 0 else generate_text(i)) for i in range(400)]
    )
    model = quality.fit_quality(
        docs, create_labels_df(spark, [(i, int(i % 4 > 0)) for i in range(300)])
    )
    retained_docs = column(
        quality.drop_low_quality(docs.where("doc_id >= 300"), model), "text", "doc_id"
    )
    assert set(retained_docs) == {i for i in range(300, 400) if i % 4}


@pytest.mark.parametrize("bulk", [True, False])
def test_quality_measure_is_independent_of_batching(quality_measure, monkeypatch, bulk):
    monkeypatch.setattr(
        dictionaries, "_HAS_BULK_CALL", bulk and dictionaries._HAS_BULK_CALL
    )
    # Synthetic edge cases: repeated words within and across texts, whitespace-only text, and multi-chunk texts.
    edge_cases = [
        "",
        "so so",
        "so",
        "so so so",
        "",
        "   ",
        "a  a a ",
        " a\na a\0 a\0",
        "\u00e9 " * 100_000,
        "x" * 600_000,
    ]
    batch = [*edge_cases, *map(junk, range(6)), generate_text(1), generate_text(1), ""]
    assert quality_measure(batch).tolist() == [
        reference_quality_measure(quality_measure, text) for text in batch
    ]
    assert quality_measure([]).shape == (0, 2) and quality_measure([""]).tolist() == [
        [0, 0]
    ]


def test_compression_batches_short_texts_and_chunks_long_texts(quality_measure):
    with mock.patch.object(
        quality, "compressed_sizes", wraps=dictionaries.compressed_sizes
    ) as spy:
        quality_measure([generate_text(i) for i in range(100)])
        assert spy.call_count == 4
        quality_measure([generate_text(1) * 5000])
    assert max(sum(map(len, call.args[1])) for call in spy.call_args_list) < 1 << 20


@pytest.mark.parametrize(
    ("fit", "labels", "score"),
    [
        (toxicity.fit_toxicity, [(1, None), (None, 1), (9, 1)], 0),
        (quality.fit_quality, [], 1),
        (quality.fit_quality, [(1, 0), (2, 0)], 0),
        (toxicity.fit_toxicity, [(1, 0), (1, 1)], 1),
    ],
)
def test_score_is_constant_with_fewer_than_two_classes(spark, fit, labels, score):
    model = fit(
        create_docs_df(spark, [(1, "some words"), (2, None)]),
        create_labels_df(spark, labels),
    )
    assert model.probabilities(["some words", ""]).tolist() == [score] * 2


def test_training_sample_is_bounded_but_calibration_uses_all_labels(spark):
    samples = []

    def train(sample):
        samples.append(sample)
        return [lambda texts: np.zeros((len(texts), 1))] * (classifier.FOLDS + 1)

    docs = create_docs_df(spark, [(i, generate_text(i)) for i in range(400)])
    labels = create_labels_df(spark, [(i, int(i < 100)) for i in range(400)])
    model = classifier.fit_classifier(
        docs, labels, train, default_label=0, sample_bytes=5000
    )
    assert all(
        0
        < sum(
            len(text) for text, example_label, _ in samples[0] if example_label == label
        )
        <= 5000
        for label in (0, 1)
    )
    assert model.probabilities(["any"])[0] == pytest.approx(0.25, abs=0.005)


def test_platt_scaling_recovers_known_coefficients():
    features = np.array([(x0, x1) for x0 in range(-3, 4) for x1 in range(3)], float)
    positive_rates = 1 / (1 + np.exp(-(features @ [1.5, -0.5] + 0.25)))
    slopes, intercept = classifier.fit_platt_scaling(
        features, np.full(len(features), 1e6), 1e6 * positive_rates
    )
    assert [*slopes, intercept] == pytest.approx([1.5, -0.5, 0.25], abs=1e-3)


@pytest.mark.parametrize(
    ("task", "min_auc", "min_accuracy"),
    [(jobs.QUALITY_TASK, 0.98, 0.97), (jobs.TOXICITY_TASK, 0.75, 0.92)],
)
def test_held_out_metrics_meet_thresholds_without_label_leakage(
    spark, training_dir, tmp_path, task, min_auc, min_accuracy
):
    scores = task.report(spark, training_dir).toArrow().to_pandas()
    held_out_ids = {
        doc_id
        for doc_id in scores.doc_id
        if zlib.crc32(str(doc_id).encode()) % task.folds == task.held_out_fold
    }
    assert (
        set(scores.doc_id[scores.held_out]) == held_out_ids
        and (scores.predicted == (scores.score >= 0.3)).all()
    )
    labels = pd.read_parquet(f"{training_dir}/labels.parquet")
    held_out_scores = scores[scores.held_out].merge(labels)
    assert pairwise_auc(held_out_scores[task.column], held_out_scores.score) > min_auc
    assert (
        held_out_scores.predicted == held_out_scores[task.column]
    ).mean() > min_accuracy

    labels.loc[labels.doc_id.isin(held_out_ids), task.column] ^= 1
    labels.to_parquet(tmp_path / "labels.parquet")
    pd.read_parquet(f"{training_dir}/documents.parquet")[["doc_id", "text"]].to_parquet(
        tmp_path / "documents.parquet"
    )
    assert column(task.report(spark, str(tmp_path)), "score", "doc_id") == dict(
        zip(scores.doc_id, scores.score)
    )
