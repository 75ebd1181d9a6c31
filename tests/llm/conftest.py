"""Fixtures for edge-case and empty corpora."""

import pytest

from tests.llm.corpora import make_edge_case_documents, generate_text, write_corpus


@pytest.fixture(scope="session")
def odd_corpus(tmp_path_factory):
    labels = [
        (9001, 0, 0),
        (9005, 1, None),
        (9008, 1, 0),
        (9008, None, 0),
        (None, 1, 1),
        (7, 5, 1),
    ]
    benchmark = [
        (1, None),
        (2, ""),
        (3, generate_text(3, 18)),
        (3, generate_text(3, 18)),
        (None, generate_text(4, 27)),
    ]
    return write_corpus(
        tmp_path_factory.mktemp("odd"),
        documents=make_edge_case_documents(),
        labels=labels,
        benchmark=benchmark,
    )


@pytest.fixture(scope="session")
def empty_corpus(tmp_path_factory):
    return write_corpus(tmp_path_factory.mktemp("nothing"))


@pytest.fixture(params=["typical_dir", "odd_corpus", "empty_corpus"])
def any_corpus(request):
    return request.getfixturevalue(request.param)
