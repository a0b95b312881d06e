import pyarrow.parquet as pq
import pytest


@pytest.fixture(scope="session")
def sample_documents(sample_data: str) -> list[dict]:
    return pq.read_table(f"{sample_data}/documents.parquet").to_pylist()


@pytest.fixture(scope="session")
def sample_texts(sample_documents: list[dict]) -> list[tuple[int, str]]:
    return [(row["doc_id"], row["text"] or "") for row in sample_documents]
