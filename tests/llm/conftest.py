"""Fixtures for the corpus operators."""

import os

import pytest

from holdfast.llm import jobs
from holdfast.llm.tokenizing import Vocabulary


@pytest.fixture(scope="session")
def tokenizer_dir():
    if "TOKENIZER_DIR" not in os.environ:
        pytest.skip("TOKENIZER_DIR does not name the folder of the tokenizer files")
    return os.environ["TOKENIZER_DIR"]


@pytest.fixture(scope="session")
def vocabulary(spark, tokenizer_dir):
    return Vocabulary.load(spark, jobs.STORE_TOKENIZER)
