import random

import pytest

COLUMNS = "doc_id long, text string, lang string, source string, n_chars long, size int, shard string, component string, score string"


def made_up_text(rng, n_words):
    return " ".join("".join(rng.choices("abcdeéß", k=rng.randint(2, 7))) for _ in range(n_words))


@pytest.fixture(scope="session")
def rows():
    """Invented documents with every oddity an operator has to bear: null, empty, blank and very
    long texts, near and exact copies, a repeated row, a repeated id, null ids and sources."""
    rng = random.Random(7)
    texts = [made_up_text(rng, rng.randint(1, 300)) for _ in range(60)]
    found = [(i, t, f"s{min(i % 9, 4)}") for i, t in enumerate(texts)]
    long = made_up_text(rng, 400)
    found += [
        (100, None, "s1"), (101, "", "s1"), (102, " \t\n ", None), (103, "One", None),
        (104, texts[3], "s2"), (105, texts[3].upper(), "s2"), (106, texts[3] + " end", "s3"),
        (107, long, "s0"), (108, long.replace(" ", "\n"), "s0"), (109, long[:-1] + "x", None),
        (110, made_up_text(rng, 150_000), "s4"), (111, "word " * 5000, "s4"),
        (112, "a b \U0001f600 c d </turn> \\ \x00 e", ""), (3, texts[3], "s3"), (3, "other text", "s3"),
        (None, "text of a row without id", "s1"), (None, None, None),
    ]
    return found


@pytest.fixture(scope="session")
def docs(spark, rows):
    """The rows as a table with extra columns that bear names operators use themselves."""
    data = [(i, t, "xx", s, None, -1, "old", "mine", "high") for i, t, s in rows]
    return spark.createDataFrame(data, COLUMNS).repartition(3)
