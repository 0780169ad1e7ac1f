"""Test every LLM pipeline query on empty input tables."""

import inspect
import os

import pytest
from heliovine.llm import queries
from heliovine.llm.tables import read_corpus_table
from heliovine.sources.scratch import store
from tests.llm.corpora import (
    write_corpus,
)

DOCUMENTS_SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"
QUERIES = [
    function
    for name, function in inspect.getmembers(queries, inspect.isfunction)
    if function.__module__ == queries.__name__ and not name.startswith("_")
]


@pytest.mark.parametrize("query", [*QUERIES])
def test_empty_tables_return_empty_results(spark, tmp_path, query):
    data_dir = write_corpus(tmp_path)
    assert read_corpus_table(spark, data_dir, "documents").isEmpty()
    assert query(spark, data_dir).collect() == []
