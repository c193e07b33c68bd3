"""Shared fixtures for the text processing tests."""

import pytest

from rooftally.llm.queries import TOKENIZER_FILENAME
from rooftally.llm.tokenizing import resolve_tokenizer_path


@pytest.fixture(scope="session")
def tokenizer_path():
    return resolve_tokenizer_path(TOKENIZER_FILENAME)


@pytest.fixture(autouse=True)
def few_partitions(spark):
    """Use just enough shuffle partitions to exercise partition boundaries on small inputs."""
    original_partitions = spark.conf.get("spark.sql.shuffle.partitions")
    spark.conf.set("spark.sql.shuffle.partitions", "3")
    yield
    spark.conf.set("spark.sql.shuffle.partitions", original_partitions)
