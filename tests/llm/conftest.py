from __future__ import annotations

import pyarrow.parquet as pq
import pytest
from tokenizers import Tokenizer

from fibreledger.llm.queries import default_tokenizer


@pytest.fixture(scope="session")
def library() -> Tokenizer:
    return Tokenizer.from_file(default_tokenizer())


@pytest.fixture(scope="session")
def sample_documents(sample_dir: str) -> list[dict]:
    return (
        pq.read_table(f"{sample_dir}/documents.parquet").sort_by("doc_id").to_pylist()
    )
