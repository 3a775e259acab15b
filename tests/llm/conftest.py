import pytest


@pytest.fixture(scope="session")
def documents(spark):
    """Make a documents table from texts; every column but the id may be null,
    and one more column has a name that the operators use themselves."""

    def make(texts, ids=None):
        rows = [(i, t, None if k % 3 == 0 else "en", None if k % 2 else "s", k) for k, (i, t) in enumerate(zip(ids or range(len(texts)), texts))]
        return spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, length long")

    return make


@pytest.fixture(scope="session")
def odd_texts():
    """Texts made up to be awkward: null, empty, blank, odd white space, repeats, one very long."""
    return [None, "", " \n\t", "word", "two words", "é à b 　 c", "x  y\r\n\r\nz ", "same text here", "same text here", "a b c d e f " * 20_000, "日本語 テスト 。", "<|endoftext|> 's"]
