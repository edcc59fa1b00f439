"""Reference tokenizer fixtures."""

import os

import pytest
from tokenizers import Tokenizer

from kindred.llm.encoding import DEFAULT_TOKENIZER


@pytest.fixture(scope="session")
def tokenizer() -> Tokenizer:
    return Tokenizer.from_file(f"{os.environ['TOKENIZER_DIR']}/{DEFAULT_TOKENIZER}")


@pytest.fixture(scope="session")
def word_tokenizer_path() -> str:
    """Return the path of a tokenizer that lowercases text and drops whitespace."""
    return f"{os.environ['TOKENIZER_DIR']}/word_bpe_49k.json"
