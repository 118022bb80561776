import pytest

DOCS = "doc_id bigint, text string, lang string, source string, n_chars bigint"


@pytest.fixture(scope="session")
def documents(spark):
    """A DataFrame like the documents table from (doc_id, text) pairs."""
    def make(rows):
        return spark.createDataFrame([(i, t, None, None, None) for i, t in rows], DOCS).repartition(3)
    return make


@pytest.fixture(scope="session")
def sample_docs(spark, data_root):
    """The (doc_id, text) rows of the smallest documents table."""
    rows = spark.read.parquet(f"{data_root}/sf0.001/documents.parquet").select("doc_id", "text").collect()
    return [(r.doc_id, r.text) for r in rows]
