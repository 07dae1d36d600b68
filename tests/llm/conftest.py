import os

import pytest

# Rows invented for these tests: missing, empty, repeated, very short and very
# long texts, and a disguised insult.
TEXTS = [
    None,
    "",
    " \n\t ",
    "one",
    "The quick brown fox jumps over the lazy dog near the old river bank today.",
    "The quick brown fox jumps over the lazy dog near the old river bank today.",
    "you are a w0rthl3ss i d i o t, it's 'llé \U0001f642 done",
    "Été 字字 123 !!! can't stop  \n\n now",
    "again and again the same five words " * 3000,
    "x" * 3000,
]


@pytest.fixture(scope="session")
def odd_docs(spark):
    """Documents with nulls in every column, a repeated row, and columns named like results."""
    rows = [(i, text, "src" if i % 3 else None, "taken", 1.5, i) for i, text in enumerate(TEXTS)]
    rows += [rows[4], (None, "text without an id, of more than a few words in all", None, None, None, None)]
    return spark.createDataFrame(rows, "doc_id long, text string, source string, items string, score double, n_words long")


@pytest.fixture(scope="session")
def tokenizer_folder():
    return os.environ["TOKENIZER_DIR"]
