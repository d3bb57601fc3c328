"""Tests for SimHash fingerprints, Golay keys, edges and connected components, checked against all-pairs comparison."""

import random
from itertools import combinations, pairwise

import numpy as np
import pyarrow as pa
import pytest

from holdfast.llm import golay, hamming, simhash
from holdfast.llm.components import connected_components
from tests.builders import column
from tests.llm import brute_force
from tests.llm.corpora import (
    create_docs_df,
    generate_text,
    replace_words,
    create_df_from_columns,
)


def flip_random_bits(value, rng, count, bits=range(64)):
    return value ^ sum(1 << bit for bit in rng.sample(bits, count))


def to_unique_int64(values):
    return np.array(sorted(set(values)), np.uint64).view(np.int64)


@pytest.mark.parametrize("size", [1, 4])
@pytest.mark.parametrize(
    "text",
    ["", " \n", "One", "a B\tc", "a b c d", "É x\xa0y \x1c z w v", "go " * 9, None],
)
def test_fingerprint_is_bitwise_majority_of_shingle_hashes(text, size):
    text = generate_text(1, 25_000) if text is None else text
    assert simhash.fingerprint(text.encode(), size) == brute_force.simhash(text, size)


def test_words_within_two_bits_share_a_codeword_for_every_syndrome():
    words = np.arange(2048) | 0b101 << 20
    assert len(set(golay.syndromes(words))) == 2048
    codewords = golay.nearby_codewords(words)
    assert set((codewords >= 0).sum(axis=1)) == {1, 6}
    for mask_a, mask_b in combinations([0, *(1 << bit for bit in range(23))], 2):
        neighbour_codewords = golay.nearby_codewords(words ^ mask_a ^ mask_b)
        assert (
            (
                (codewords[:, :, None] == neighbour_codewords[:, None, :])
                & (codewords[:, :, None] >= 0)
            )
            .any(axis=(1, 2))
            .all()
        )


def test_fingerprints_within_four_bits_share_coarse_and_fine_keys():
    def get_fine_keys(value):
        (members,) = hamming._assign_coarse_keys(
            iter([pa.record_batch({"fingerprint": to_unique_int64([value])})])
        )
        blocks = pa.record_batch(
            {
                "key": members["key"],
                "members": [to_unique_int64([value])] * members.num_rows,
            }
        )
        return {
            key
            for batch in hamming._assign_fine_keys(iter([blocks]))
            for key in batch["key"].to_pylist()
        }

    rng = random.Random(5)
    for value in (rng.getrandbits(64) for _ in range(120)):
        assert get_fine_keys(value) & get_fine_keys(flip_random_bits(value, rng, 4))


@pytest.mark.parametrize(("bucket_rows", "max_distance"), [(4096, 4), (5, 4), (60, 2)])
def test_edges_give_same_components_as_all_pairs_even_with_oversized_buckets(
    spark, bucket_rows, max_distance
):
    rng = random.Random(6)
    centres = [rng.getrandbits(64) for _ in range(150)]
    cluster = [
        flip_random_bits(centres[0], rng, rng.randint(3, 9), range(30, 64))
        for _ in range(150)
    ]
    fingerprints = to_unique_int64(
        [
            *centres,
            *cluster,
            *(
                flip_random_bits(centre, rng, rng.choice([2, 4, 5]))
                for centre in centres
            ),
        ]
    )
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", 37)
    try:
        edges = hamming.link_fingerprints(
            create_df_from_columns(spark, fingerprint=fingerprints),
            max_distance,
            bucket_rows,
        ).collect()
    finally:
        spark.conf.unset("spark.sql.execution.arrow.maxRecordsPerBatch")
    near_pairs = [
        pair
        for pair in combinations(fingerprints.tolist(), 2)
        if brute_force.hamming_distance(*pair) <= max_distance
    ]
    assert brute_force.find_connected_components(
        fingerprints.tolist(), edges
    ) == brute_force.find_connected_components(fingerprints.tolist(), near_pairs)


def test_rejects_unsupported_max_distance(spark):
    with pytest.raises(ValueError, match="from 0 to 4"):
        hamming.link_fingerprints(create_df_from_columns(spark, fingerprint=[1]), 5)


def test_connected_components_handles_long_chains_and_large_stars(spark):
    rng = random.Random(7)
    edges = [
        *pairwise(rng.sample(range(-40, 40), 80)),
        *((999, leaf) for leaf in range(100, 400)),
        (500, 500),
        (7, 7),
    ]
    expected = brute_force.find_connected_components(
        {node for edge in edges for node in edge}, edges
    )
    src_nodes, dst_nodes = zip(*edges, strict=True)
    roots = column(
        connected_components(
            create_df_from_columns(spark, node=src_nodes, other=dst_nodes)
        ),
        "root",
        "node",
    )
    assert roots == {node: root for node, root in expected.items() if node != root}


def test_clusters_near_duplicates_and_keeps_one_document_per_component(
    spark, as_if_large
):
    texts = {
        10 * cluster + i: replace_words(generate_text(cluster, 900), 99 * i)
        for cluster in range(6)
        for i in range(9, 0, -1)
    }
    texts |= dict.fromkeys(range(100, 130), texts[19]) | {200: generate_text(200)}
    fingerprints = {doc_id: brute_force.simhash(text) for doc_id, text in texts.items()}
    near_pairs = [
        (a, b)
        for a, b in combinations(texts, 2)
        if brute_force.hamming_distance(fingerprints[a], fingerprints[b]) <= 4
    ]
    expected = brute_force.find_connected_components(texts, near_pairs)
    docs = create_docs_df(spark, texts.items())
    assert column(simhash.near_duplicates(docs), "component_id", "doc_id") == expected
    assert set(column(simhash.drop_near_duplicates(docs), "text", "doc_id")) == set(
        expected.values()
    )
    assert len(set(expected.values())) < len(set(fingerprints.values())) / 2
