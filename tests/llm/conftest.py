import pytest

TEXT_SCHEMA = "doc_id bigint, text string, lang string, source string, n_chars bigint"


@pytest.fixture(scope="session")
def make_docs(spark):
    """Documents from a list of texts, or of (doc_id, text) pairs, made up for the test."""

    def make(texts, **extra):
        rows = [t if isinstance(t, tuple) else (i, t) for i, t in enumerate(texts)]
        return spark.createDataFrame([(i, t, "en", "src", len(t or "")) for i, t in rows], TEXT_SCHEMA).repartition(3)

    return make
