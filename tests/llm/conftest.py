import random

import pyarrow.parquet as pq
import pytest
from tokenizers import Tokenizer

from hiretide.llm import queries
from hiretide.llm.word_cache import read_vocabulary


@pytest.fixture
def rng():
    return random.Random(7)


@pytest.fixture(scope="session")
def sample_dir(data_dir):
    return str(data_dir / "sf0.01")


@pytest.fixture(scope="session")
def sample_docs(sample_dir):
    return (
        pq.read_table(f"{sample_dir}/documents.parquet").sort_by("doc_id").to_pylist()
    )


@pytest.fixture(scope="session")
def encoder():
    return queries.load_byte_pair_encoder()


@pytest.fixture(scope="session")
def library_ids():
    """Return a function that encodes text to reference token ids with the tokenizers library."""
    tokenizer = Tokenizer.from_buffer(read_vocabulary(queries.BYTE_PAIR_FILE))
    return lambda text: tokenizer.encode(text or "", add_special_tokens=False).ids
