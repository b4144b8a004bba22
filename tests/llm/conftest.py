"""Shared table and tokenizer fixtures for the corpus operator tests."""

import os

import pytest
from tokenizers import Tokenizer

from loadbay.llm import jobs
from tests.llm.corpus import EDGE_CASE_DOCUMENTS, make_documents_df


@pytest.fixture(scope="session")
def codec():
    return jobs.load_default_codec()


@pytest.fixture(scope="session")
def tokenizer():
    return Tokenizer.from_file(
        os.path.join(os.environ["TOKENIZER_DIR"], jobs.TOKENIZER_FILE)
    )


@pytest.fixture(scope="session")
def usual_texts(spark, usual_dir):
    return dict(
        jobs.read_table(spark, usual_dir, "documents")
        .select("doc_id", "text")
        .collect()
    )


@pytest.fixture(scope="session")
def odd_docs(spark):
    return make_documents_df(spark, EDGE_CASE_DOCUMENTS)


@pytest.fixture(scope="session")
def no_docs(spark):
    return make_documents_df(spark, [])
