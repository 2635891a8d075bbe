import pytest

from obsmill.llm.queries import BYTE_TOKENIZER, WORD_TOKENIZER
from obsmill.llm.tokenizer import Tokenizer
from tests.llm.corpus import write_edge_case_tables
from tests.support.tables import DataSet


@pytest.fixture(scope="session")
def odd(tmp_path_factory):
    path = tmp_path_factory.mktemp("odd_corpus")
    write_edge_case_tables(path)
    return DataSet(path)


@pytest.fixture(scope="session", params=["odd", "sample"])
def corpus(request):
    return request.getfixturevalue(request.param)


@pytest.fixture(scope="session")
def byte_tokenizer():
    return Tokenizer(BYTE_TOKENIZER)


@pytest.fixture(scope="session")
def word_tokenizer():
    return Tokenizer(WORD_TOKENIZER)
