"""Fixtures for building test corpora."""

from itertools import count

import pytest

from tests.llm.corpus import read_generated_rows, make_edge_case_documents, write_corpus


@pytest.fixture
def corpus(tmp_path):
    """Return a factory that writes the given tables as a new corpus and returns its path."""
    counter = count()
    return lambda **tables: write_corpus(tmp_path / f"corpus {next(counter)}", **tables)


@pytest.fixture(params=["generated", "odd", "empty"])
def documents(request):
    """Return (doc_id, text) rows, parametrized over generated, edge-case and empty corpora."""
    if request.param == "generated":
        return read_generated_rows("documents", "doc_id", "text")
    return make_edge_case_documents() if request.param == "odd" else []
