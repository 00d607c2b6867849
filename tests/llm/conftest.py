import pytest

from tests.llm.support import DOCUMENT_SCHEMA, make_edge_case_documents, write_corpus


@pytest.fixture(scope="session")
def odd_dir(tmp_path_factory) -> str:
    """Write a small corpus of edge-case documents and return its directory."""
    documents = make_edge_case_documents()
    labels = [
        (doc_id, int("###" not in (text or ""))) for doc_id, text, *_ in documents[::2]
    ]
    return write_corpus(
        tmp_path_factory.mktemp("odd"),
        documents=(DOCUMENT_SCHEMA, documents),
        labels=("doc_id long, quality int", [*labels, (-7, None)]),
    )


@pytest.fixture(params=["sample_dir", "odd_dir"])
def corpus_dir(request) -> str:
    return request.getfixturevalue(request.param)
