"""Fixtures for the corpus tests."""

import os

import pytest
from tokenizers import Tokenizer

from cabgrid.llm.tokens import DEFAULT_TOKENIZER
from tests.llm.corpus import read_sample_rows


@pytest.fixture(scope="session")
def sample_docs(sample_dir) -> list[tuple[int, str]]:
    """The sample corpus of 1,000 documents."""
    return read_sample_rows(sample_dir, "documents", "doc_id", "text")


@pytest.fixture
def tokenizer() -> Tokenizer:
    return Tokenizer.from_file(
        os.path.join(os.environ["TOKENIZER_DIR"], DEFAULT_TOKENIZER)
    )
