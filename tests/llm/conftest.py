import pytest

from shoptide.llm.licence_model import train_licence_model
from shoptide.session import temporary_settings
from tests.llm.support import LARGE_CORPUS_CONF, generate_edge_case_corpus, write_corpus


@pytest.fixture(scope="session")
def awkward_corpus_dir(tmp_path_factory) -> str:
    return write_corpus(
        tmp_path_factory.mktemp("awkward-corpus"), **generate_edge_case_corpus()
    )


@pytest.fixture(scope="session")
def empty_corpus_dir(tmp_path_factory) -> str:
    return write_corpus(tmp_path_factory.mktemp("empty-corpus"))


@pytest.fixture(scope="session")
def licence_model(spark):
    return train_licence_model(spark)


@pytest.fixture
def as_if_large(spark):
    with temporary_settings(spark, LARGE_CORPUS_CONF):
        yield
