"""Shared corpus fixtures for end-to-end query tests."""

import pytest

from tests.llm.corpus import write_empty_corpus, write_odd_corpus


@pytest.fixture(scope="session")
def odd_corpus(tmp_path_factory) -> str:
    return write_odd_corpus(tmp_path_factory.mktemp("odd_corpus"))


@pytest.fixture(scope="session")
def empty_corpus(tmp_path_factory) -> str:
    return write_empty_corpus(tmp_path_factory.mktemp("empty_corpus"))
