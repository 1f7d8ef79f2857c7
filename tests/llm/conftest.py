import os

import pytest


@pytest.fixture(scope="session")
def rank_file():
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_multi_50k.tiktoken")


@pytest.fixture(scope="session")
def docs(spark):
    """Makes a table of documents from (doc_id, text) pairs, with a further column that operators must leave alone."""
    def make(rows):
        return spark.createDataFrame([(i, t, "n", "s") for i, t in rows], "doc_id long, text string, n_words string, source string")
    return make
