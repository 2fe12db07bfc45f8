"""Shared tokenizer fixtures for the corpus tests, loaded by both meterlake and the reference ``tokenizers`` library."""

import pytest
from tokenizers import Tokenizer

from meterlake.llm.merges import MergeRules
from meterlake.llm.queries import BPE_FILE
from meterlake.llm.tables import resolve_tokenizer_path


@pytest.fixture(scope="session")
def rules() -> MergeRules:
    return MergeRules.read(resolve_tokenizer_path(BPE_FILE))


@pytest.fixture(scope="session")
def tokenizer() -> Tokenizer:
    return Tokenizer.from_file(resolve_tokenizer_path(BPE_FILE))


@pytest.fixture(scope="session")
def ids_of(tokenizer):
    return lambda text: tokenizer.encode(text or "", add_special_tokens=False).ids
