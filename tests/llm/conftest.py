import pytest

DOCS = "doc_id long, text string, kept string, n_words string, start string"


@pytest.fixture
def documents(spark):
    """Builds documents from {doc_id: text} or pairs, with extra columns whose names results use too."""
    def build(texts):
        pairs = texts.items() if isinstance(texts, dict) else texts
        return spark.createDataFrame([(i, t, "x", None, "y") for i, t in pairs], DOCS)
    return build


# Made-up rows: nothing, only space, one word, no name, and a row that occurs twice.
ODD = [(1, None), (2, ""), (3, " \n\t"), (4, "word"), (None, "text of no name"), (5, "said twice"), (5, "said twice"), (6, "long " * 30000)]


@pytest.fixture
def odd_documents(documents):
    return documents(ODD)
