import os

import pytest
from tokenizers import Tokenizer

from ranklake.llm.tokenizer import DEFAULT_VOCABULARY


@pytest.fixture(scope="session")
def corpus_dir():
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")


@pytest.fixture(scope="session")
def vocabulary_file():
    return os.path.join(os.environ["TOKENIZER_DIR"], DEFAULT_VOCABULARY)


@pytest.fixture(scope="session")
def encode(vocabulary_file):
    """Return a reference encoder that passes the full text directly to the tokenizer library."""
    tokenizer = Tokenizer.from_file(vocabulary_file)
    return lambda text: tokenizer.encode(text or "", add_special_tokens=False)
