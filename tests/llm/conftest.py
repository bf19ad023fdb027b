import pytest

from reeltally.kernels import arrays
from reeltally.llm.corpus import read_corpus_table
from reeltally.llm.kernels import words
from tests.llm.made_up import write_corpus


@pytest.fixture
def docs_of(spark, tmp_path_factory):
    """Return a factory that builds a stored `documents` table with conflicting column names."""

    def create_documents(rows):
        corpus_dir = write_corpus(tmp_path_factory.mktemp("corpus"), documents=rows)
        return read_corpus_table(spark, corpus_dir, "documents")

    return create_documents


@pytest.fixture
def small_slabs(monkeypatch):
    """Reduce chunk sizes so that kernels process multiple chunks, as they do on large data."""
    monkeypatch.setattr(words, "SLAB_BYTES", 4000)
    monkeypatch.setattr(arrays, "ROWS_PER_SLAB", 50)
