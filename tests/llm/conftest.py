import pytest


@pytest.fixture(scope="session")
def table(spark):
    """Rows as a DataFrame with an id, a text and columns whose names clash with internal ones."""
    def make(texts, ids=None, **more):
        ids = range(len(texts)) if ids is None else ids
        rows = [(i, t, "x", None, 1.5) for i, t in zip(ids, texts, strict=True)]
        return spark.createDataFrame(rows, "doc_id long, text string, node string, hash string, size double")
    return make
