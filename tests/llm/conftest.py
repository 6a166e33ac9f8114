import os

import pytest
from pyspark.sql import DataFrame


@pytest.fixture(scope="session")
def corpus(spark) -> DataFrame:
    return spark.read.parquet(os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001", "documents.parquet"))


@pytest.fixture(scope="session")
def odd_corpus(spark) -> DataFrame:
    """Documents with nulls, repeated rows and repeated keys."""
    return spark.read.parquet(os.path.join(os.environ["TEST_DATA_DIR"], "odd", "documents.parquet"))


@pytest.fixture(scope="session")
def encode():
    """Ids of a text straight from the tokenizer, with the end id."""
    from tokenizers import Tokenizer

    tokenizer = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    return lambda text: [*tokenizer.encode(text or "", add_special_tokens=False).ids, 2]


@pytest.fixture(scope="session")
def data_folder():
    return lambda size: os.path.join(os.environ["TEST_DATA_DIR"], size)
