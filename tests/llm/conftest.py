"""Sample corpus fixtures for the corpus operator tests."""

import pyarrow.parquet as pq
import pytest

from tests.llm.made_up import Rows


@pytest.fixture(scope="session")
def corpus_dir(sample_data: str) -> str:
    """Return the directory of a 1,000-document corpus with its pages, labels and benchmark."""
    return f"{sample_data}/sf0.01"


@pytest.fixture(scope="session")
def corpus(corpus_dir: str) -> Rows:
    """Return the sample corpus as ``(doc_id, text)`` rows."""
    table = pq.read_table(f"{corpus_dir}/documents.parquet")
    return list(
        zip(table["doc_id"].to_pylist(), table["text"].to_pylist(), strict=True)
    )
