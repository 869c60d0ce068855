"""All stages of the corpus pipeline over small made-up tables."""

import random

from pyspark.sql import functions as F

import corpus_pipeline


def save(docs, labels, folder):
    docs.write.parquet(f"{folder}/documents.parquet")
    labels.write.parquet(f"{folder}/labels.parquet")
    return str(folder)


def test_all_stages(spark, tmp_path):
    """"grumble" stands for an insult, and the token is invented."""
    rng = random.Random(9)
    words = [a + b + c for a in "bdfgklmn" for b in "aeiou" for c in "lmnrst"]
    texts = [" ".join(rng.choices(words, k=40) + ["grumble"] * (i % 5 == 0)) for i in range(300)]
    passage = " ".join(rng.choices(words, k=60))
    texts[1] = texts[2] = texts[3] + " same end"  # near-copies
    texts[6], texts[7] = texts[6] + " " + passage, texts[7] + " " + passage
    texts[8] += " password = Abcdefgh12345678"
    rows = [(i, text, "en", "s", len(text)) for i, text in enumerate(texts)] + [(300, None, None, None, None), (301, "", "en", "s", 0), (None, texts[9], "en", "s", 1), (None, "no id", "en", "s", 5)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, n_chars long")
    labels = spark.createDataFrame([(i, 1, int(i % 5 == 0)) for i in range(300)], "doc_id long, quality int, toxic int")
    packed = corpus_pipeline.run(spark, save(docs, labels, tmp_path)).orderBy("doc_id", "piece").collect()
    kept = {}
    for piece in packed:
        kept[piece.doc_id] = kept.get(piece.doc_id, "") + (piece.text or "")
    assert {i for i in range(300) if i not in kept} == {i for i in range(300) if i % 5 == 0} | {2, 3}
    assert {300, 301} <= set(kept) and kept[None] == "no id"  # the copy of document 9 has nothing of its own
    assert kept[6] == texts[6] and passage not in kept[7] and kept[7].startswith(texts[7][:150])
    assert "[secret]" in kept[8] and "Abcdefgh12345678" not in kept[8]
    assert kept[11] == texts[11]


def test_empty_tables(spark, empty, tmp_path):
    docs = empty.select("doc_id", "text", "lang", "source", "n_chars")
    labels = docs.select("doc_id", F.lit(1).alias("quality"), F.lit(1).alias("toxic"))
    assert corpus_pipeline.run(spark, save(docs, labels, tmp_path)).collect() == []
