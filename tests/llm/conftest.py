import os

import pyarrow.parquet as pq
import pytest

from epiledger.llm.queries import TOKENIZER_FILE


@pytest.fixture(scope="session")
def sample_rows(sample_folder):
    table = pq.read_table(f"{sample_folder}/documents.parquet")
    return list(zip(table["doc_id"].to_pylist(), table["text"].to_pylist()))


@pytest.fixture(scope="session")
def tokenizer_file():
    return os.path.join(os.environ["TOKENIZER_DIR"], TOKENIZER_FILE)
