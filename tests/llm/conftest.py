import pytest


@pytest.fixture
def texts(spark):
    """A documents table of (doc_id, text, lang, source, n_chars) from a list of texts."""
    def table(values, sources=("a",), first=0):
        rows = [(first + i, t, "en", sources[i % len(sources)], len(t or "")) for i, t in enumerate(values)]
        return spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, n_chars long")
    return table
