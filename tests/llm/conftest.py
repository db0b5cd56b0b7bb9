import pytest
from tokenizers import Tokenizer

from rowfold.llm.tokenizer import tokenizer_path
from tests.llm.support import documents, edge_case_rows


@pytest.fixture(scope="session")
def odd_docs(spark, tmp_path_factory):
    """Return edge-case documents with extra columns whose names collide with those the operators use."""
    path = str(tmp_path_factory.mktemp("odd") / "documents")
    documents(spark, edge_case_rows(), clashing=True).write.parquet(path)
    return spark.read.parquet(path)


@pytest.fixture(scope="session")
def no_docs(spark):
    return documents(spark, [])


@pytest.fixture(scope="session")
def encode():
    """Return a reference encoder that gets token IDs directly from the ``tokenizers`` library."""
    tokenizer = Tokenizer.from_file(tokenizer_path())
    return lambda text: tokenizer.encode(text or "", add_special_tokens=False).ids
