import os

import pytest

ODD_TEXTS = [
    None, "", " \n\t ", "One line.", "One line.", "tab\tand  two spaces", "word", "x " * 5000, "é漢字 👩‍👩‍👧 ñ", "a\n\na\n", "<|endoftext|> as text",
]


@pytest.fixture(scope="session")
def odd(spark):
    """Made-up documents: nulls in every column, blank, repeated and long texts, and columns with clashing names."""
    rows = [(i, t, "en" if i % 2 else None, f"s{i % 3}" if i % 4 else None, len(t or "")) for i, t in enumerate(ODD_TEXTS)]
    rows += [(None, "no id", "en", "s1", 5), (3, "One line.", "en", "s0", 9)]
    names = "doc_id bigint, text string, lang string, source string, n_chars bigint"
    extra = "size int, row string, stats string, value int, component string, key string, a int, `drop` string"
    return spark.createDataFrame([r + (1, "x", "y", 2, "c", "k", 3, "d") for r in rows], f"{names}, {extra}")


@pytest.fixture
def tokenizer_dir():
    return os.environ["TOKENIZER_DIR"]
