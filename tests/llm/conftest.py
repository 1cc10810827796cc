import pyarrow.parquet as pq
import pytest


@pytest.fixture(scope="session")
def sample_folder(data_folder):
    return f"{data_folder}/sf0.01"


@pytest.fixture(scope="session")
def sample_rows(sample_folder):
    """Return the sample documents as (doc_id, text) tuples."""
    table = pq.read_table(f"{sample_folder}/documents.parquet")
    return list(
        zip(table["doc_id"].to_pylist(), table["text"].to_pylist(), strict=True)
    )
