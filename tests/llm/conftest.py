"""Shared fixtures for the corpus tests."""

import os

import pyarrow.parquet as pq
import pytest
import sentencepiece

from lakeferry.llm.vocabulary import DEFAULT_MODEL, Vocabulary, load_vocabulary


@pytest.fixture(scope="session")
def small_corpus() -> str:
    """Return the directory of the smallest sample corpus."""
    return f"{os.environ['TEST_DATA_DIR']}/sf0.001"


@pytest.fixture(scope="session")
def small_texts(small_corpus: str) -> list[str]:
    """Return the texts of the smallest sample corpus, ordered by ``doc_id``."""
    return (
        pq.read_table(f"{small_corpus}/documents.parquet")
        .sort_by("doc_id")["text"]
        .to_pylist()
    )


@pytest.fixture(scope="session")
def vocabulary() -> Vocabulary:
    """Load the default vocabulary."""
    return load_vocabulary()


@pytest.fixture(scope="session")
def processor() -> sentencepiece.SentencePieceProcessor:
    """Load the reference SentencePiece processor for the default vocabulary."""
    return sentencepiece.SentencePieceProcessor(
        f"{os.environ['TOKENIZER_DIR']}/{DEFAULT_MODEL}"
    )
