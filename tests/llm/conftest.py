"""Shared text encoder fixtures."""

import pytest

from starledger.llm import queries
from starledger.llm.token_ids import TextEncoder


@pytest.fixture(scope="session")
def byte_encoder(spark) -> TextEncoder:
    return TextEncoder.from_file(
        spark, queries.resolve_vocabulary_path(queries.BYTE_VOCABULARY)
    )


@pytest.fixture(scope="session")
def word_encoder(spark) -> TextEncoder:
    return TextEncoder.from_file(
        spark, queries.resolve_vocabulary_path(queries.WORD_VOCABULARY)
    )
