import os

import pytest


@pytest.fixture(scope="session")
def tables():
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")


@pytest.fixture(scope="session")
def vocabulary():
    return os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


@pytest.fixture(scope="session")
def documents(tables):
    """The small documents table as Python rows."""
    import pyarrow.parquet as pq
    return pq.read_table(os.path.join(tables, "documents.parquet")).to_pylist()
