import pytest

from tests.llm.corpus import EDGE_CASE_ROWS, make_documents


@pytest.fixture(scope="session")
def odd(spark, tmp_path_factory):
    """Return the edge-case documents as a Parquet table, including all conflicting columns."""
    path = str(tmp_path_factory.mktemp("corpus") / "documents.parquet")
    make_documents(spark, EDGE_CASE_ROWS).write.parquet(path)
    return spark.read.parquet(path)


@pytest.fixture(scope="session")
def empty(spark):
    return make_documents(spark, [])
