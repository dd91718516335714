import pytest
from pyspark.sql import Row

LONG = "the quick brown fox jumps over a lazy dog and runs far away from here. " * 400


@pytest.fixture(scope="session")
def odd_docs(spark):
    """Invented documents with nulls, empty and long texts, repeated rows and clashing column names."""
    texts = [None, "", "  \n\t", LONG, LONG, LONG.upper(), "one", "one two", "a b c d e", "a b c d e",
             "Ünïcode tëxt, with signs!! ### 123", "x" * 5000, "\n\n\n", "<|endoftext|> is only text here"]
    rows = [Row(doc_id=i, text=t, lang="en", source=[None, "b", "a"][i % 3], n_chars=len(t or ""), row=1, score="s",
                size=None, shard="x", fingerprint=None, lines="l", place=0.5) for i, t in enumerate(texts)]
    rows += [rows[8], rows[3]]  # repeated rows
    return spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, n_chars long, row int, "
                                       "score string, size int, shard string, fingerprint string, lines string, place double")


@pytest.fixture(scope="session")
def odd_labels(spark):
    return spark.createDataFrame([(1, 1, 0), (2, 0, 1), (3, None, None), (6, 1, 0), (7, 0, 1), (99, 1, 1)],
                                 "doc_id long, quality int, toxic int")
