import pytest


@pytest.fixture
def docs(spark):
    """Builds a documents table from texts (ids from 0) or (id, text) pairs, with a column whose name clashes with results."""

    def make(texts):
        rows = [t if isinstance(t, tuple) else (i, t) for i, t in enumerate(texts)]
        return spark.createDataFrame([(i, t, "x", 0.5, None) for i, t in rows], "doc_id long, text string, source string, score double, lang string")

    return make


#: Made up for the tests: null, empty, blank, repeated, one-word, non-ASCII and long texts.
ODD = [None, "", " \n\t ", "word", "word", "ß é 漢字    x", "a b c d e", "The the THE", "x" * 70_000, "one two three four five six " * 3_000, "\x00 \x1c 'tis"]


@pytest.fixture
def odd(docs):
    return docs(ODD)
