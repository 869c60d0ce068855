"""Group spelling variants: words of a corpus that differ in one letter.

All words form a trie, stored as a distributed edge table. A frontier of states
(word, position, node, edits) descends it level by level: each join with the
edges of one depth follows the word's own letter, or spends the one edit on
another letter. A state that ends at a word of the trie with its edit spent has
found a neighbour. Near its root the trie branches too much for that, so words
are read in both directions and edits are only tried in the second half.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lottomart.llm.text import mix, slices
from lottomart.sources.workspace import materialize

#: Words counted in one task before their sums are passed on.
HELD_WORDS = 200_000
#: Words of this many letters or more are compared by splits, not level by level.
LONG = 32


def runs(least_length: int) -> re.Pattern[str]:
    """Maximal runs of so many Latin letters or more, in texts with A-Z in lower case."""
    return re.compile(f"[a-zÀ-ÿ]{{{least_length},}}")


def _count(least_length: int):
    find = runs(least_length).findall

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts: Counter[str] = Counter()

        def held() -> pa.RecordBatch:
            return pa.RecordBatch.from_arrays([pa.array(counts, pa.string()), pa.array(counts.values(), pa.int64())], ["word", "n"])

        for batch in slices(batches, "text"):
            for text in batch.column("text").to_pylist():
                counts.update(find((text or "").encode().lower().decode()))
            if len(counts) > HELD_WORDS:
                yield held()
                counts.clear()
        yield held()
    return count


def count_words(docs: DataFrame, *, text_col: str = "text", least_length: int = 6, least_count: int = 5) -> DataFrame:
    """(word, n): maximal runs of Latin letters with A-Z in lower case, and how often they occur."""
    counts = docs.select(F.col(text_col).alias("text")).mapInArrow(_count(least_length), "word string, n long")
    return counts.groupBy("word").agg(F.sum("n").alias("n")).where(F.col("n") >= least_count)


def _node(backwards: Column | str, prefix: Column) -> Column:
    """The trie node that a prefix leads to. Equal hashes of two prefixes would only add states, which the last check drops."""
    return F.xxhash64(backwards, prefix)


def _letter(place: str) -> Column:
    """The letter after so many letters of the string being read, or an empty string behind its end."""
    return F.expr(f"substring(read, {place} + 1, 1)")


def _mark(letter: Column) -> Column:
    """One of 64 bits for a letter; some letters share one."""
    return F.call_function("shiftleft", F.lit(1).cast("long"), F.ascii(letter) % 64)


def _near_short(words: DataFrame) -> DataFrame:
    """(word, near) for words one edit apart, from the shorter word or in both directions."""
    read = materialize(words.select("word", F.lit(False).alias("backwards"), F.col("word").alias("read"))
                       .union(words.select("word", F.lit(True), F.reverse("word"))).withColumn("size", F.length("read")))
    depths = (read.select("*", F.explode(F.expr("sequence(greatest(0, int(size div 2) - 1), size)")).alias("depth"))
              .withColumns({"node": _node("backwards", F.expr("left(read, depth)")), "letter": _letter("depth"), "child": _node("backwards", F.expr("left(read, depth + 1)"))}))
    # A word's end is an edge without a letter that names the word. ``ahead`` marks the letters that can follow an edge.
    edges = materialize(depths.groupBy("depth", "node", "letter", "child")
                        .agg(F.bit_or(_mark(_letter("depth + 1"))).alias("ahead"), F.max(F.when(F.col("letter") == "", F.col("word"))).alias("end")))
    least, most = read.agg(F.min("size"), F.max("size")).first()
    begin = (read.withColumn("position", F.expr("int(size div 2)"))
             .select("word", "read", "position", _node("backwards", F.expr("left(read, position)")).alias("node"), F.lit(0).alias("edits")))
    frontier, found = begin.limit(0), [words.select("word", F.col("word").alias("near")).limit(0)]
    for depth in range(least // 2, most + 2) if most else ():
        frontier = frontier.union(begin.where(F.col("position") == depth))
        own, after = _letter("position"), _letter("position + 1")
        waiting = frontier.withColumns({"own": own, "own_mark": _mark(own), "after_mark": _mark(after)})
        step = waiting.join(edges.where(F.col("depth") == depth).drop("depth"), (waiting["node"] == edges["node"]) & ((F.col("letter") == F.col("own")) | (F.col("edits") == 0))).drop("node")
        state = lambda letters, edits: F.struct((F.col("position") + letters).alias("position"), edits.alias("edits"))
        same, own_follows, after_follows = F.col("letter") == F.col("own"), F.expr("ahead & own_mark") != 0, F.expr("ahead & after_mark") != 0
        moves = F.array(F.when(same & after_follows, state(1, F.col("edits"))),
                        F.when(~same & (F.col("own") != "") & after_follows, state(1, F.lit(1))),  # another letter instead of the word's own
                        F.when(~same & own_follows, state(0, F.lit(1))))  # another letter before it
        useful = after_follows | ~same & own_follows
        step = materialize(step.where((same | (F.col("letter") != "")) & useful).withColumn("move", F.explode(F.array_compact(moves)))
                           .select("word", "read", "move.position", F.col("child").alias("node"), "move.edits", "end"))
        found.append(step.where("end is not null and edits = 1").select("word", F.col("end").alias("near")))
        frontier = step.where("end is null").drop("end")
    return reduce(DataFrame.union, found)


def _splits(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """For every place in a word, hashes of what precedes it together with what follows it or follows the letter there."""
    factor = np.uint64(0x9E3779B97F4A7C15)
    for batch in batches:
        for word in batch.column("word").to_pylist():
            letters = mix(np.frombuffer(word.encode("utf-32-le"), np.uint32).astype(np.uint64) + np.uint64(1))
            power = np.concatenate([np.ones(1, np.uint64), np.cumprod(np.full(len(letters), factor))])
            before, after = (np.concatenate([np.zeros(1, np.uint64), np.cumsum(x * power[:-1])]) for x in (letters, letters[::-1]))
            after = after[::-1]
            for skipped in (0, 1):
                place = np.arange(len(letters) + 1 - skipped)
                key = mix(mix(before[place]) + after[place + skipped] + place.astype(np.uint64))
                yield pa.RecordBatch.from_arrays([pa.array(key.view(np.int64)), pa.array([word] * len(key))], ["key", "word"])


def _near_long(words: DataFrame) -> DataFrame:
    """(word, near) for long words one edit apart: those equal before and after one place. One split has few different words."""
    splits = words.select("word").mapInArrow(_splits, "key long, word string")
    together = splits.groupBy("key").agg(F.collect_set("word").alias("words")).where(F.size("words") > 1)
    return together.select(F.explode("words").alias("word"), "words").select("word", F.explode("words").alias("near")).where("word <> near")


def near_words(words: DataFrame) -> DataFrame:
    """All pairs (word, near) of the distinct ``word`` values one inserted, deleted or replaced code point apart, in both directions."""
    pairs = _near_short(words.where(F.length("word") <= LONG)).union(_near_long(words.where(F.length("word") >= LONG)))
    both = pairs.union(pairs.select("near", "word")).distinct()
    return both.where(F.levenshtein("word", "near", 1) == 1)


def _roots(forms: DataFrame) -> DataFrame:
    """(word, root) from (word, form): where each chain of forms ends. Every pass doubles the steps taken."""
    roots = materialize(forms.select("word", F.col("form").alias("root"), F.lit(True).alias("moved")))
    while not roots.where("moved").isEmpty():
        ahead = roots.select(F.col("word").alias("root"), F.col("root").alias("further"))
        roots = materialize(roots.drop("moved").join(ahead, "root", "left")
                            .select("word", F.coalesce("further", "root").alias("root"), F.col("further").isNotNull().alias("moved")))
    return roots.drop("moved")


def spelling_variants(docs: DataFrame, *, text_col: str = "text", least_length: int = 6, least_count: int = 5, times: int = 5) -> DataFrame:
    """One row per word: word, form, root, n, n_near and form_n.

    Words are runs of Latin letters (A-Z count as a-z) of at least
    ``least_length`` letters that occur ``least_count`` times. n_near counts
    the words one edit away. The most frequent of them (ties: the first in
    code-point order) is the word's form if it occurs ``times`` as often as the
    word itself, else form is null. root is where following forms ends, the
    word itself without one. Null texts have no words.
    """
    words = materialize(count_words(docs, text_col=text_col, least_length=least_length, least_count=least_count))
    near = near_words(words).join(words.select(F.col("word").alias("near"), F.col("n").alias("near_n")), "near")
    best = near.groupBy("word").agg(F.count("*").alias("n_near"), F.min(F.struct((-F.col("near_n")).alias("less"), "near")).alias("best"))
    usual = -F.col("best.less") >= times * F.col("n")
    judged = materialize(words.join(best, "word", "left").select("word", "n", F.coalesce("n_near", F.lit(0)).alias("n_near"),
                                                                 F.when(usual, F.col("best.near")).alias("form"), F.when(usual, -F.col("best.less")).alias("form_n")))
    roots = _roots(judged.where("form is not null"))
    return judged.join(roots, "word", "left").select("word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n")
