"""Tests that word-by-word encoding produces the same token IDs as full-text encoding."""

import json
from itertools import pairwise
from pathlib import Path

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from holdfast.llm import tokenizing
from holdfast.llm.tokenizing import Encoder
from tests.llm.brute_force import encode_text
from tests.llm.corpora import generate_text

TEXT_FRAGMENTS = [
    *" \n\t\r.,'<|>!aZs7",
    "  ",
    "\n\n",
    "'ll",
    "word",
    "<|endoftext|>",
    "\x00",
    "\x1c",
    "\x7f",
]
TEXT_FRAGMENTS += [
    "\x85",
    "\xa0",
    "\u1680",
    "\u2003",
    "\u3000",
    "\u0301",
    "é",
    "Σ",
    "İ",
    "中",
    "\U0001f600",
]
EDGE_CASE_TEXTS = st.lists(st.sampled_from(TEXT_FRAGMENTS), max_size=14).map("".join)


def encode_all(encoder, texts):
    token_ids, offsets = encoder.encode_documents(
        pa.array(["sliced off", *texts])[1:], end_id=2
    )
    return [token_ids[start:end].tolist() for start, end in pairwise(offsets)]


@pytest.fixture(scope="module", params=["byte_bpe_50k.json", "word_bpe_49k.json"])
def file_and_encoder(request, tokenizer_dir):
    return request.param, Encoder(Path(tokenizer_dir, request.param).read_text())


@settings(max_examples=400, deadline=None, derandomize=True, database=None)
@given(st.lists(EDGE_CASE_TEXTS, max_size=8))
def test_token_ids_match_full_text_encoding(file_and_encoder, texts):
    tokenizer_file, encoder = file_and_encoder
    assert encode_all(encoder, texts) == [
        [*encode_text(text, tokenizer_file), 2] for text in texts
    ]


def test_splits_text_into_words(file_and_encoder):
    assert file_and_encoder[1].encode(pa.array(["So it, goes"])).words.to_pylist() == [
        "So",
        " it",
        ",",
        " goes",
    ]


def test_full_cache_does_not_affect_token_ids(file_and_encoder, monkeypatch):
    monkeypatch.setattr(tokenizing, "_CACHE_BYTES", 100)
    tokenizer_file, encoder = file_and_encoder
    for text in (generate_text(1), generate_text(2), generate_text(1), ""):
        assert encode_all(encoder, [text]) == [[*encode_text(text, tokenizer_file), 2]]


def test_unknown_tokenizer_falls_back_to_full_text_without_truncation(tokenizer_dir):
    config = json.loads(Path(tokenizer_dir, "byte_bpe_50k.json").read_text())
    config["pre_tokenizer"]["add_prefix_space"] = True
    tokenizer = Tokenizer.from_str(json.dumps(config))
    expected = tokenizer.encode("So it, goes on").ids
    tokenizer.enable_truncation(2)
    assert encode_all(Encoder(tokenizer.to_str()), ["So it, goes on"]) == [
        [*expected, 2]
    ]
