import pytest
from tokenizers import Tokenizer

from tallyhouse.llm.vocabulary import read_tokenizer


@pytest.fixture(scope="session")
def tokenizer_json(spark) -> str:
    return read_tokenizer(spark)


@pytest.fixture(scope="session")
def tokenizer(tokenizer_json) -> Tokenizer:
    return Tokenizer.from_str(tokenizer_json)
