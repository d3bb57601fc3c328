"""Tests for the compressed token ID store."""

import hashlib
import json
import shutil

import numpy as np
import pandas as pd
import pytest
import zstandard

from holdfast.llm.token_store import SHARD_MAGIC, read_token_store, write_token_store
from tests.builders import large_table_paths
from tests.llm.brute_force import pack_token_ids, encode_text
from tests.llm.corpora import create_docs_df, generate_text

TEXTS = {doc_id: generate_text(doc_id, doc_id % 50) for doc_id in range(900, -300, -3)}


@pytest.fixture(scope="module")
def store(spark, vocabulary, tmp_path_factory):
    path = tmp_path_factory.mktemp("ids") / "a store"
    with large_table_paths(spark):
        write_token_store(
            create_docs_df(spark, TEXTS.items()),
            str(path),
            vocabulary,
            end_id=2,
            dictionary_bytes=4096,
        )
    return path


def test_round_trip_orders_documents_by_id_across_shards(spark, store):
    expected, start = [], 0
    for doc_id in sorted(TEXTS):
        token_ids = [*encode_text(TEXTS[doc_id]), 2]
        expected.append((doc_id, start, len(token_ids), pack_token_ids(token_ids)))
        start += len(token_ids)
    assert sorted(map(tuple, read_token_store(spark, str(store)).collect())) == expected
    index = pd.read_parquet(store / "index").sort_values(["shard", "offset"])
    assert index.shard.nunique() > 1 and list(index.doc_id) == sorted(TEXTS)


def test_frame_decodes_independently_and_dictionary_improves_compression(store):
    index = pd.read_parquet(store / "index").set_index("doc_id")
    dictionary = (store / "dictionary.zstd").read_bytes()
    shard = (store / "shards" / index.shard[33]).read_bytes()
    frame = shard[index.offset[33] :][: index["size"][33]]
    content = zstandard.ZstdDecompressor(
        zstandard.ZstdCompressionDict(dictionary)
    ).decompress(frame)
    assert np.frombuffer(content, "<u2").tolist() == [*encode_text(TEXTS[33]), 2]
    assert shard.startswith(SHARD_MAGIC + hashlib.sha256(dictionary).digest())
    size_without_dict = sum(
        len(zstandard.compress(np.array([*encode_text(text), 2], "<u2")))
        for text in TEXTS.values()
    )
    assert index["size"].sum() < 0.9 * size_without_dict


def test_decodes_only_requested_documents_and_detects_corruption(
    spark, store, tmp_path
):
    store_copy = shutil.copytree(store, tmp_path / "copy")
    last_shard = max((store_copy / "shards").iterdir())
    # Corrupt the last document's checksum and simulate an orphaned shard from a failed task.
    last_shard.write_bytes(last_shard.read_bytes()[:-4] + b"oops")
    (store_copy / "shards/00000000-abandoned.ids").write_bytes(b"half")
    assert [
        row.doc_id
        for row in read_token_store(spark, str(store_copy), "doc_id = 33").collect()
    ] == [33]
    with pytest.raises(Exception, match="checksum"):
        read_token_store(spark, str(store_copy)).collect()


def test_rejects_mismatched_dictionary(spark, store, tmp_path):
    store_copy = shutil.copytree(
        store, tmp_path / "copy", ignore=shutil.ignore_patterns("*.crc")
    )
    (store_copy / "dictionary.zstd").write_bytes(b"another dictionary")
    with pytest.raises(ValueError, match="not the one"):
        read_token_store(spark, str(store_copy))


def test_does_not_overwrite_existing_store(spark, store, vocabulary):
    with pytest.raises(FileExistsError):
        write_token_store(create_docs_df(spark, []), str(store), vocabulary, end_id=2)


def test_stores_ids_exceeding_uint16_as_uint32(spark, vocabulary, tmp_path):
    write_token_store(
        create_docs_df(spark, [(1, "a")]), f"{tmp_path}/wide", vocabulary, end_id=70_000
    )
    assert json.loads((tmp_path / "wide/manifest.json").read_text())["id_type"] == "<u4"
    assert read_token_store(spark, f"{tmp_path}/wide").first().ids == pack_token_ids(
        [*encode_text("a"), 70_000]
    )
