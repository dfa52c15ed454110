import pytest

from tests.llm import corpus


@pytest.fixture(scope="session")
def odd_docs(spark, tmp_path_factory):
    """Return edge-case documents stored in multiple files, with extra conflicting column names."""
    folder = str(tmp_path_factory.mktemp("odd") / "documents.parquet")
    docs = corpus.table(spark, corpus.make_edge_case_rows(), corpus.DOCUMENT_SCHEMA)
    corpus.with_conflicting_columns(docs).repartition(2).write.parquet(folder)
    return spark.read.parquet(folder)


@pytest.fixture(scope="session")
def no_docs(spark):
    return corpus.table(spark, [], corpus.DOCUMENT_SCHEMA)
