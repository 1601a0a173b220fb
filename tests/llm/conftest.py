import os

import pytest
from changeyard.llm.deploy import share_package


@pytest.fixture(scope="session")
def llm_spark(spark):
    share_package(spark)
    return spark


@pytest.fixture(scope="session")
def odd_docs(llm_spark):
    """Null, empty, blank, repeated and long texts, with columns named like the operators' outputs."""
    texts = [None, "", " \n\t", "Une phrase, encore une phrase.", "Une phrase,  encore une phrase.", "word " * 30_000]
    texts += ["x" * 20_000, "Straße İstanbul ΟΔΟΣ <|endoftext|> 東京 🙂", "the cat sat on the mat " * 5, "the cat sat on the mat " * 5]
    rows = [(i, text, "en", 7, "k", i % 2) for i, text in enumerate(texts)] + [(3, texts[3], "en", 7, "k", 1)]
    return llm_spark.createDataFrame(rows, "doc_id long, text string, lang string, length long, salt string, bits int")


@pytest.fixture(scope="session")
def tokenizer_dir():
    return os.environ["TOKENIZER_DIR"]
