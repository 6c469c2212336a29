import os

import pytest


@pytest.fixture(scope="session")
def vocabulary():
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


@pytest.fixture(scope="session")
def odd_docs(spark):
    """Documents made up for the tests: null and empty texts, copies, a repeated row, and extra columns."""
    prose = " ".join(f"word{i}" for i in range(60))
    rows = [(1, None, "x"), (2, "", None), (3, prose, "a"), (4, prose, "b"), (4, prose, "b"), (5, " \n\t ", "c"),
            (6, prose.replace("word7 ", "other "), "d"), (7, "short text", "e"), (None, prose, "f")]
    return spark.createDataFrame(rows, "doc_id long, text string, score string")


@pytest.fixture(scope="session")
def no_docs(spark):
    return spark.createDataFrame([], "doc_id long, text string, score string")
