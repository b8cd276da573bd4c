import os

import pytest


@pytest.fixture(scope="session")
def tokenizers():
    return os.environ["TOKENIZER_DIR"]


@pytest.fixture(scope="session")
def odd_texts(spark):
    """Null, empty, blank, repeated and very long texts, made up for these tests."""
    texts = [None, "", " \n\t ", "one", "One  two\n three", "same words here again", "same words here again",
             "naïve café ß 你好 \U0001f600", "x" * 5000, "ab" * 400, "word " * 3000, "a \n b   c\n\n d ", "1,2;3 don't </s>"]
    return spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
