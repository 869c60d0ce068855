"""Spelling variants against a comparison of all pairs of words."""

import random
import re
from collections import Counter

from lottomart.llm.spellings import near_words, spelling_variants


def near(a, b):
    a, b = sorted((a, b), key=len)
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b, strict=True)) == 1
    return len(b) == len(a) + 1 and any(b[:i] + b[i + 1 :] == a for i in range(len(b)))


def test_near_words(spark):
    rng = random.Random(1)
    words = {"".join(rng.choices("abé", k=rng.randint(1, 6))) for _ in range(200)}
    long = "".join(rng.choices("abcdef", k=300))
    words |= {long, long[:5] + "x" + long[5:], long[:5] + "x" + long[6:], long[:200] + "yy" + long[202:]}
    words |= {"a" * n for n in range(30, 35)} | {"b" + "a" * 32}
    got = [tuple(r) for r in near_words(spark.createDataFrame([(w,) for w in words], "word string")).collect()]
    assert sorted(got) == sorted((a, b) for a in words for b in words if near(a, b))


def test_variants(spark):
    # Invented words: a chain of ever rarer spellings, a tie, an accent, upper case, and words too short or too rare.
    counts = {"kolbera": 130, "kolberra": 25, "kolberrä": 5, "Tomikula": 25, "tomikuly": 5, "tomikulb": 25, "abcde": 90, "einmalig": 4, "ÀBCDEFG": 5}
    texts = [" ".join([word] * n) for word, n in counts.items()] + [None, "", "1, 2; 3"]
    table = spark.createDataFrame([(i, t, 1) for i, t in enumerate(texts)], "doc_id long, text string, word int")
    got = {r.word: tuple(r)[1:] for r in spelling_variants(table).collect()}
    assert got == {
        "kolbera": (None, "kolbera", 130, 1, None),
        "kolberra": ("kolbera", "kolbera", 25, 2, 130),
        "kolberrä": ("kolberra", "kolbera", 5, 1, 25),
        "tomikula": (None, "tomikula", 25, 2, None),
        "tomikulb": (None, "tomikulb", 25, 2, None),
        "tomikuly": ("tomikula", "tomikula", 5, 2, 25),
        "Àbcdefg": (None, "Àbcdefg", 5, 0, None),
    }


def test_documents(docs, texts, odd, empty):
    counts = Counter(word for text in texts.values() for word in re.findall("[a-zà-ÿ]+", text or ""))
    words = {w: n for w, n in counts.items() if len(w) >= 6 and n >= 5}
    got = {r.word: (r.n, r.n_near) for r in spelling_variants(docs).collect()}
    assert got == {w: (n, sum(near(w, v) for v in words)) for w, n in words.items()}
    assert spelling_variants(empty).collect() == []
    assert [tuple(r)[:4] for r in spelling_variants(odd, least_count=3).collect()] == [("abcdefgh", None, "abcdefgh", 3)]
