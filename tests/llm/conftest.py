import pytest

DOC = "doc_id long, text string"

# Made-up texts with what real tables hold besides prose: nothing, blanks, long runs, other scripts, repeated rows.
ODD = [(1, None), (2, ""), (3, " \n\t "), (4, "x"), (5, "word " * 3000), (6, "Ünï cödé ﬁ 中文 \U0001F600  end "), (7, "same row"),
       (7, "same row"), (None, "no id"), (9, "\x00\x1c odd\x85signs here")]


@pytest.fixture(scope="session")
def odd_docs(spark):
    """Odd rows, with columns whose names the operators use themselves."""
    rows = [(i, t, "c", 5, "b", 0.5) for i, t in ODD]
    return spark.createDataFrame(rows, DOC + ", chunk string, range int, body string, score double")


@pytest.fixture(scope="session")
def no_docs(spark):
    return spark.createDataFrame([], DOC)
