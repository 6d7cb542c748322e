from __future__ import annotations

import os

import pyarrow.parquet as pq
import pytest


@pytest.fixture(scope="session")
def corpus(folder: str) -> list[dict]:
    """Return the dataset's documents as dicts, sorted by `doc_id`."""
    return pq.read_table(f"{folder}/documents.parquet").sort_by("doc_id").to_pylist()


@pytest.fixture(scope="session")
def quality_labels(folder: str) -> dict[int, int]:
    rows = pq.read_table(f"{folder}/labels.parquet").to_pylist()
    return {row["doc_id"]: row["quality"] for row in rows if row["quality"] is not None}


@pytest.fixture(scope="session")
def ranks_path() -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")
