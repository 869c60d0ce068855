"""Small documents made up for these tests: copies, near-copies, shared passages and odd rows."""

import random

import pytest

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, `text.id` string"


def made_up_documents(seed=1, n=120):
    rng = random.Random(seed)
    words = ["".join(rng.choices("abcdeéñ", k=rng.randint(2, 8))) for _ in range(400)]
    passage = " ".join(rng.choices(words, k=70))
    texts = [None, "", " \n\t", "one", "a b c", "xy " * 300, "\n".join(["same line here"] * 4), " ".join(rng.choices(words, k=9000))]
    while len(texts) < n:
        kind = rng.random()
        own = rng.choices(words, k=rng.randint(20, 200))
        if kind < 0.2:
            own = texts[rng.randrange(7, len(texts))].split()
            own[rng.randrange(len(own))] = rng.choice(words)
        elif kind < 0.3:
            own = texts[rng.randrange(7, len(texts))].split()
        elif kind < 0.5:
            own.insert(rng.randrange(len(own)), passage)
        texts.append(" ".join(own))
    order = list(range(n))
    rng.shuffle(order)
    return {i: texts[j] for i, j in enumerate(order)}


@pytest.fixture(scope="session")
def texts():
    return made_up_documents()


@pytest.fixture(scope="session")
def docs(spark, texts):
    rows = [(i, t, None, f"src{i % 3}", None if t is None else len(t), "extra") for i, t in texts.items()]
    return spark.createDataFrame(rows, SCHEMA).repartition(3).cache()


@pytest.fixture(scope="session")
def empty(spark):
    return spark.createDataFrame([], SCHEMA)


@pytest.fixture(scope="session")
def odd(spark):
    """Repeated rows, a missing id, one id with two texts."""
    long = "word " * 60 + "and token = 'Abcdefgh12345678'"
    rows = [(1, long, None, None, None, None)] * 2 + [(None, long, "en", "s", 3, "x"), (None, None, None, None, None, None), (2, "a b", "en", "s", 3, "x"), (2, "c d e", "en", "s", 5, "x")]
    return spark.createDataFrame(rows, SCHEMA)
