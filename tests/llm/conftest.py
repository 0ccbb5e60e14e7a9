import pytest

from tests.llm.corpus import EDGE_CASE_DOCUMENTS, write_tables


@pytest.fixture(scope="session")
def odd_corpus(tmp_path_factory) -> str:
    labels = [(doc_id, doc_id >= 100, doc_id % 2) for doc_id in range(160)]
    labels = [(doc_id, int(quality), toxic) for doc_id, quality, toxic in labels] + [
        (None, 1, 1),
        (101, None, 7),
        (3, 1, 0),
    ]
    return write_tables(
        tmp_path_factory.mktemp("corpus"), documents=EDGE_CASE_DOCUMENTS, labels=labels
    )


@pytest.fixture(scope="session")
def empty_corpus(tmp_path_factory) -> str:
    return write_tables(tmp_path_factory.mktemp("no-corpus"))


@pytest.fixture
def odd_documents(spark, odd_corpus):
    return spark.read.parquet(f"{odd_corpus}/documents.parquet")


@pytest.fixture
def as_documents(spark):
    """Return a factory that builds a documents DataFrame from texts, with sequential IDs starting at 0."""
    return lambda texts: spark.createDataFrame(
        list(enumerate(texts)), "doc_id bigint, text string"
    ).coalesce(2)
