"""Small documents, made up for the tests: copies, near copies, odd and empty texts."""

import os
import random

import pytest

SCHEMA = "doc_id long, text string, lang string, source string, n_chars int, n_words string"


def prose(seed: int, words: int) -> str:
    rng = random.Random(seed)
    return " ".join("".join(rng.choices("abcdeéñ", k=rng.randint(1, 6))) for _ in range(words))


@pytest.fixture(scope="session")
def texts() -> dict[int, str | None]:
    passage = prose(1, 60)
    long = prose(2, 5000)
    near = prose(3, 200).split()
    rows = [None, "", " \t\n", "one", "one two  three\n\nfour", "a a a a a a a a", " x 　 y ",
            prose(4, 80), prose(4, 80), long, long + " " + passage, passage + "\n" + prose(5, 70),
            prose(6, 30) + "  " + passage + "  ", " ".join(near), " ".join([*near[:100], "z", *near[101:]]),
            "# $ | <b>\nline\nline\n\nline two", "it's we'll 12.5 !!", "word " * 90, "\U0001f600 x" * 9]
    return dict(enumerate([*rows, *(prose(100 + i, 5 + 9 * i) for i in range(30))]))


@pytest.fixture(scope="session")
def docs(spark, texts):
    """Documents with a null source and a column whose name operators also use."""
    rows = [(i, t, "en", None if i % 7 == 3 else f"s{i % 3}", len(t or ""), "own") for i, t in texts.items()]
    return spark.createDataFrame(rows, SCHEMA).repartition(3).cache()


@pytest.fixture(scope="session")
def no_docs(spark):
    return spark.createDataFrame([], SCHEMA)


@pytest.fixture(scope="session")
def vocabulary():
    def path(name: str) -> str:
        return os.path.join(os.environ["TOKENIZER_DIR"], name)
    return path
