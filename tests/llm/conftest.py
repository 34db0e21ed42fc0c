import os

import pytest
from tokenizers import Tokenizer

from zonetally.llm.tokenizer import default_tokenizer_file


@pytest.fixture(scope="session")
def tokenizer_file() -> str:
    if "TOKENIZER_DIR" not in os.environ:
        pytest.skip("set TOKENIZER_DIR to the folder with the vocabulary files")
    return default_tokenizer_file()


@pytest.fixture(scope="session")
def plain_ids(tokenizer_file):
    """Return a reference encoder that converts a full text to token ids using ``tokenizers`` directly."""
    tokenizer = Tokenizer.from_file(tokenizer_file)
    return lambda text: tokenizer.encode(text or "", add_special_tokens=False).ids


@pytest.fixture
def no_broadcasts(spark):
    original_threshold = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    yield
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", original_threshold)
