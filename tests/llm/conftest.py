import pytest

#: Texts made up for the tests: null, empty, blank, one word, repeated and very long ones.
ODD = [None, "", " \n\t ", "Word", "12 34 !!", "tail " * 3 + "é\u00a0ß", "long " * 30_000, "long " * 30_000]


@pytest.fixture()
def odd_documents(spark):
    rows = [(k, text, "en" if k % 2 else None, "a" if k % 3 else None, None) for k, text in enumerate(ODD)]
    rows += [(3, "Word", "en", "a", 4), (None, "no id here", "en", "a", 10)]
    return spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, score long")


@pytest.fixture()
def no_documents(odd_documents):
    return odd_documents.limit(0)


@pytest.fixture()
def prose():
    """Made-up words in a fixed random order, ``prose(seed, n)``."""
    import random

    def write(seed, n, words="ab cd ef gh ij kl mn op qr st uv wx yz".split()):
        r = random.Random(seed)
        return " ".join("".join(r.choices(words, k=2)) for _ in range(n))

    return write
