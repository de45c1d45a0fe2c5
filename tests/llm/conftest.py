import pytest


@pytest.fixture()
def texts(spark):
    """A table of documents from ``(doc_id, text)`` pairs, with columns that could clash with working names."""

    def made(rows):
        full = [(i, t, "en", "a", len(t or ""), "x", 1) for i, t in rows]
        return spark.createDataFrame(
            full, "doc_id long, text string, lang string, source string, n_chars long, key string, row int"
        )

    return made
