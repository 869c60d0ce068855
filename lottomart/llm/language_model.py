"""Score texts with a hidden Markov language model learned from the corpus.

Latent states emit word classes, and classes emit words. The most frequent
words are classes of their own; all others share classes by their ending,
weighted by their counts over the whole corpus. Baum-Welch statistics are summed
across partitions; a scaled forward recursion gives the exact likelihood of a
text under the model.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lottomart.llm.repeats import whole_groups
from lottomart.llm.secrets import row_key
from lottomart.llm.text import BYTE_CODES, LOWER, mix, owners, row_sums, slices, span_hashes, text_buffer, words
from lottomart.sources.workspace import materialize

STATES, OWN_CLASSES, SHAPES = 8, 1024, 256
FREQUENT_WORDS = 1 << 16
SAMPLE_TEXTS, SAMPLE_CHARACTERS = 2_000, 1 << 25
SEGMENT = 64
SLICE = 1 << 22
BLOCK_ROWS = 2_000
END = np.uint64(SHAPES)  # no word has this key
CLASSES = 1 + OWN_CLASSES + SHAPES


def _word_keys(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Keys of all lower-case words and n + 1 row offsets; the low byte of a key tells the word's ending."""
    data, rows = text_buffer(texts)
    data = LOWER[data]
    starts, ends, rows = words(data, rows)
    last, before = data[ends - 1].astype(np.uint64), data[np.maximum(ends - 2, starts)].astype(np.uint64)
    shape = mix(last * np.uint64(256) + before) & np.uint64(SHAPES - 1)
    return span_hashes(BYTE_CODES[data], starts, ends) & ~np.uint64(SHAPES - 1) | shape, rows


def _find(table: np.ndarray, keys: np.ndarray) -> np.ndarray:
    """Positions of keys in a sorted table, -1 where missing."""
    if not len(table):
        return np.full(len(keys), -1)
    place = np.minimum(np.searchsorted(table, keys), len(table) - 1)
    return np.where(table[place] == keys, place, -1)


def _count_words(frequent: np.ndarray):
    """Training counts of frequent words for each task, and (word, row) pairs of all others."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        names, totals = ["word", "row", "n", "training"], np.zeros(len(frequent), np.int64)
        for batch in slices(batches, "text", SLICE):
            keys, rows = _word_keys(batch.column("text"))
            row, training = owners(rows), np.asarray(batch.column("training").cast(pa.int8())).astype(bool)
            place = _find(frequent, keys)
            totals += np.bincount(place[(place >= 0) & training[row]], minlength=len(frequent))
            keys, row = keys[place < 0], row[place < 0]
            order = np.lexsort((keys, row))
            keys, row = keys[order], row[order]
            new = np.flatnonzero(np.append(True, (keys[1:] != keys[:-1]) | (row[1:] != row[:-1]))) if len(keys) else np.empty(0, np.int64)
            yield pa.RecordBatch.from_arrays(
                [pa.array(keys[new].view(np.int64)), batch.column("row").take(pa.array(row[new])), pa.array(np.diff(np.append(new, len(keys)))), pa.array(training[row[new]])], names)
        yield pa.RecordBatch.from_arrays([pa.array(frequent.view(np.int64)), pa.nulls(len(frequent), pa.int64()), pa.array(totals), pa.array(np.ones(len(frequent), bool))], names)
    return count


LOOK_UP = "kind int, key long, amount double, known long, rows array<long>, amounts array<double>, knowns array<long>"


def _look_up(blocks: int):
    """From sorted words: kind 0, what rare words add to each block of rows; 1, totals of each class; 2, counts of frequent words."""
    def look_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table in whole_groups(batches, "word", 500_000):
            word, n = np.asarray(table["word"]), np.asarray(table["n"])
            listed = np.asarray(table["row"].is_null())
            row = np.asarray(table["row"].fill_null(0))
            keys, which = np.unique(word, return_inverse=True)
            count = np.bincount(which, n * np.asarray(table["training"].cast(pa.int8())))
            frequent = np.zeros(len(keys), bool)
            frequent[which[listed]] = True
            rows, at = np.unique(row[~listed], return_inverse=True)
            own = count[which[~listed]]
            added, known = np.bincount(at, n[~listed] * np.log10(own + 1), len(rows)), np.bincount(at, n[~listed] * (own > 0), len(rows))
            order = np.argsort(rows % blocks, kind="stable")
            block, first = np.unique(rows[order] % blocks, return_index=True)
            ends = pa.array(np.append(first, len(rows)), pa.int32())
            lists = [pa.ListArray.from_arrays(ends, pa.array(x[order], kind)) for x, kind in ((rows, pa.int64()), (added, pa.float64()), (known, pa.int64()))]
            shape, rare = (keys & (SHAPES - 1)).astype(np.int64), ~frequent
            none = np.zeros(len(block))
            parts = [(0, block, none, none, lists),
                     (1, np.arange(SHAPES), np.bincount(shape[rare], count[rare], SHAPES), np.bincount(shape[rare], count[rare] > 0, SHAPES), None),
                     (2, keys[frequent], count[frequent], count[frequent] > 0, None)]
            for kind, key, amount, some, more in parts:
                more = more or [pa.nulls(len(key), pa.list_(t)) for t in (pa.int64(), pa.float64(), pa.int64())]
                yield pa.RecordBatch.from_arrays(
                    [pa.array(np.full(len(key), kind, np.int32)), pa.array(key), pa.array(amount.astype(float)), pa.array(some.astype(np.int64)), *more],
                    ["kind", "key", "amount", "known", "rows", "amounts", "knowns"])
    return look_up


def _add_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Sums of the rare words' parts for each row, from the blocks of kind 0."""
    for table in whole_groups(batches, "key", 100):
        row, amount, known = (np.asarray(table[c].combine_chunks().flatten()) for c in ("rows", "amounts", "knowns"))
        rows, at = np.unique(row, return_inverse=True)
        yield pa.RecordBatch.from_arrays([pa.array(rows), pa.array(np.bincount(at, amount, len(rows))), pa.array(np.bincount(at, known, len(rows)).astype(np.int64))],
                                         ["row", "rare", "rare_known"])


@dataclass
class Model:
    """Word statistics and the parameters of the hidden Markov model."""

    frequent: np.ndarray
    counts: np.ndarray
    classes: np.ndarray
    spread: np.ndarray
    start: np.ndarray
    move: np.ndarray
    emit: np.ndarray

    def class_rows(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Classes of all tokens, each row closed by an end token; n + 1 offsets; places of the tokens in ``frequent``."""
        keys, rows = _word_keys(texts)
        keys = np.insert(keys, rows[1:], END)
        place = _find(self.frequent, keys)
        own = np.where(place >= 0, self.classes[place], -1)
        return np.where(own >= 0, own, 1 + OWN_CLASSES + (keys & np.uint64(SHAPES - 1)).astype(np.int64)), rows + np.arange(len(rows)), place

    def statistics(self, classes: np.ndarray, rows: np.ndarray) -> np.ndarray:
        """Expected starts, moves and emissions (one flat vector), over segments of at most SEGMENT tokens.

        Only the first segment of a text tells how texts start; later ones begin with the usual mix of states.
        """
        begin = np.concatenate([np.arange(a, b, SEGMENT) for a, b in zip(rows[:-1], rows[1:], strict=True)] or [np.empty(0, np.int64)])
        size = np.minimum(np.append(begin[1:], rows[-1]) - begin, SEGMENT)
        order = np.argsort(-size, kind="stable")
        begin, size = begin[order], size[order]
        first = np.isin(begin, rows[:-1])
        usual = np.linalg.matrix_power(self.move, 64)[0]
        enter = np.where(first[:, None], self.start, usual).astype(np.float32)
        live = [int(np.searchsorted(-size, -t, side="left")) for t in range(SEGMENT)]
        table, move = self.emit.T.astype(np.float32).copy(), self.move.astype(np.float32)
        forward, seen, scales = [], [], []
        for t in range(SEGMENT):
            if not live[t]:
                break
            seen.append(table[classes[begin[: live[t]] + t]])
            now = (enter if t == 0 else forward[-1][: live[t]] @ move) * seen[-1]
            scales.append(now.sum(1, keepdims=True))
            forward.append(now / scales[-1])
        starts, moves, emits = np.zeros(STATES), np.zeros((STATES, STATES)), np.zeros((CLASSES, STATES))
        back = np.ones((0, STATES), np.float32)
        for t in range(len(forward) - 1, -1, -1):
            full = np.ones((live[t], STATES), np.float32)
            if t + 1 < len(forward):
                ahead = seen[t + 1] * back / scales[t + 1]
                moves += forward[t][: live[t + 1]].T @ ahead
                full[: live[t + 1]] = ahead @ move.T
            back = full
            share, which = forward[t] * back, classes[begin[: live[t]] + t]
            for s in range(STATES):
                emits[:, s] += np.bincount(which, share[:, s], CLASSES)
            if t == 0:
                starts += share[first].sum(0)
        return np.concatenate([starts, (moves * self.move).ravel(), emits.T.ravel()])

    def update(self, total: np.ndarray) -> None:
        """New parameters from summed statistics, with a little weight for what was never seen."""
        cut = STATES + STATES**2
        usual = total[cut:].reshape(STATES, CLASSES).sum(0) + 0.01
        self.start, self.move, self.emit = (
            x / x.sum(-1, keepdims=True) for x in (total[:STATES] + 1, total[STATES:cut].reshape(STATES, STATES) + 0.1, total[cut:].reshape(STATES, CLASSES) + 10 * usual / usual.sum()))

    def likelihood(self, classes: np.ndarray, rows: np.ndarray) -> np.ndarray:
        """log10 of the model's probability of each row's classes, by the scaled forward recursion."""
        size, total = np.diff(rows), np.zeros(len(rows) - 1)
        order = np.argsort(-size, kind="stable")
        begin, falling, table, state = rows[:-1][order], -size[order], self.emit.T.copy(), None
        for t in range(int(-falling[0]) if len(order) else 0):
            n = int(np.searchsorted(falling, -t, side="left"))
            state = (self.start if state is None else state[:n] @ self.move) * table[classes[begin[:n] + t]]
            scale = state.sum(1, keepdims=True)
            state = state / scale
            total[order[:n]] += np.log10(scale[:, 0])
        return total

    def learn(self, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = 0
        for batch in slices(batches, "text", SLICE):
            total = total + self.statistics(*self.class_rows(batch.column("text"))[:2])
        if not isinstance(total, int):
            yield pa.RecordBatch.from_arrays([pa.array(np.arange(len(total))), pa.array(total)], ["cell", "amount"])

    def score(self, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Per row: tokens, known frequent tokens, log10 sums of frequent words for the base and the model."""
        for batch in slices(batches, "text", SLICE):
            classes, rows, place = self.class_rows(batch.column("text"))
            listed = place >= 0
            logs = np.where(listed, np.log10(self.counts[place] + 1), 0.0)
            shared = classes > OWN_CLASSES
            inner = np.where(listed & shared, logs, 0.0) - np.where(shared, np.log10(self.spread)[np.maximum(0, classes - OWN_CLASSES - 1)], 0.0)
            add = lambda x: np.add.reduceat(x, rows[:-1]) if len(x) else np.zeros(0)
            yield pa.RecordBatch.from_arrays(
                [batch.column("id"), batch.column("row"), batch.column("training"), pa.array(np.diff(rows)), pa.array(row_sums(listed & (self.counts[place] > 0), rows)),
                 pa.array(add(logs)), pa.array(self.likelihood(classes, rows) + add(inner))],
                ["id", "row", "training", "n_tokens", "known", "base", "model"])


def _first_states(model: Model, classes: np.ndarray, rows: np.ndarray) -> None:
    """Begin with one state for each cluster of sample texts that use similar words."""
    uses = np.stack([np.bincount(classes[a:b], minlength=CLASSES) for a, b in zip(rows[:-1], rows[1:], strict=True)]).astype(float)
    shape = np.sqrt(uses / uses.sum(1, keepdims=True))
    centres = shape[np.linspace(0, len(shape) - 1, STATES).astype(int)]
    for _ in range(10):
        nearest = (shape @ centres.T).argmax(1)
        centres = np.stack([shape[nearest == s].sum(0) + 1e-3 * shape.mean(0) for s in range(STATES)])
        centres /= np.linalg.norm(centres, axis=1, keepdims=True)
    emits = np.stack([uses[nearest == s].sum(0) for s in range(STATES)]) + uses.sum(0) * 0.02
    model.update(np.concatenate([np.ones(STATES), (np.eye(STATES) * 50 + 1).ravel(), emits.ravel()]))


def _sample(rows: DataFrame) -> pa.Array:
    """Texts of the rows with the smallest keys; keys are chosen first, so no task holds the texts of all others."""
    chosen, room = [], SAMPLE_CHARACTERS
    for key, size in rows.select("row", F.coalesce(F.length("text"), F.lit(0))).orderBy("row").limit(SAMPLE_TEXTS).collect():
        if size <= room:
            chosen.append(key)
            room -= size
    texts = rows.where(F.col("row").isin(chosen)).groupBy("row").agg(F.first("text").alias("text"))
    return texts.orderBy("row").select("text").toArrow()["text"].fill_null("").combine_chunks()


def score_texts(docs: DataFrame, training: Column, *, id_col: str = "doc_id", text_col: str = "text", rounds: int = 2) -> DataFrame:
    """One row per input row: id, training, n_tokens, n_known, train_tokens, base_score and score (log10 probabilities).

    ``training`` marks the rows to learn from. A null text counts as empty
    and has only its end token. Word counts and the ``rounds`` Baum-Welch passes
    cover all training rows; a sample of at most SAMPLE_TEXTS rows and
    SAMPLE_CHARACTERS characters only names frequent words and gives the first
    parameters.
    """
    rows = docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).alias("text"), row_key(F.col(id_col), F.col(text_col)).alias("row"),
                       F.coalesce(training, F.lit(False)).alias("training"))
    sample = _sample(rows.where("training"))
    keys, often = np.unique(_word_keys(sample)[0], return_counts=True)
    frequent = np.sort(keys[np.argsort(-often, kind="stable")[:FREQUENT_WORDS]])
    blocks = rows.count() // BLOCK_ROWS + 1
    pairs = rows.drop("id").mapInArrow(_count_words(frequent), "word long, row long, n long, training boolean")
    found = materialize(pairs.repartition("word").sortWithinPartitions("word").mapInArrow(_look_up(blocks), LOOK_UP))
    counted = found.where("kind = 2").select("key", "amount").toPandas()
    by_class = found.where("kind = 1").groupBy("key").agg(F.sum("amount").alias("n"), F.sum("known").alias("v")).orderBy("key").toPandas()
    n_ends = rows.where("training").count()
    frequent = np.append(counted["key"].to_numpy(np.int64).view(np.uint64), END)
    counts = np.append(counted["amount"].to_numpy(float), n_ends)
    order = np.argsort(frequent)
    frequent, counts = frequent[order], counts[order]
    classes = np.full(len(frequent), -1)
    top = np.argsort(-np.where(frequent == END, -1, counts), kind="stable")[: min(OWN_CLASSES, len(frequent) - 1)]
    classes[top], classes[frequent == END] = 1 + np.arange(len(top)), 0
    others, shape = classes < 0, (frequent & np.uint64(SHAPES - 1)).astype(np.int64)
    n, v = np.zeros(SHAPES), np.zeros(SHAPES)
    n[by_class["key"].to_numpy(int)], v[by_class["key"].to_numpy(int)] = by_class["n"], by_class["v"]
    tokens, distinct = counts.sum() + n.sum(), (counts > 0).sum() + v.sum()
    spread = n + v + np.bincount(shape[others], counts[others], SHAPES) + np.bincount(shape[others], counts[others] > 0, SHAPES) + 1
    even = np.full((STATES, CLASSES), 1 / CLASSES)
    model = Model(frequent, counts, classes, spread, np.full(STATES, 1 / STATES), np.full((STATES, STATES), 1 / STATES), even)
    if len(sample):
        some = model.class_rows(sample)[:2]
        _first_states(model, *some)
        for _ in range(10):
            model.update(model.statistics(*some))
    for _ in range(rounds if n_ends else 0):
        sums = rows.where("training").select("text").mapInArrow(model.learn, "cell long, amount double").groupBy("cell").agg(F.sum("amount").alias("amount"))
        model.update(sums.orderBy("cell").toPandas()["amount"].to_numpy())
    scored = materialize(rows.mapInArrow(model.score, "id long, row long, training boolean, n_tokens long, known long, base double, model double"))
    copies = scored.groupBy("row").agg(F.count("*").alias("copies"))
    rare = (found.where("kind = 0").select("key", "rows", "amounts", "knowns").repartition("key").sortWithinPartitions("key")
            .mapInArrow(_add_up, "row long, rare double, rare_known long"))
    each = lambda name: F.coalesce(F.col(name) / F.col("copies"), F.lit(0))
    return scored.join(copies.join(rare, "row", "left"), "row").select(
        F.col("id").alias(id_col), "training", "n_tokens", (F.col("known") + each("rare_known")).cast("long").alias("n_known"), F.lit(int(tokens)).cast("long").alias("train_tokens"),
        (F.col("base") + each("rare") - F.col("n_tokens") * float(np.log10(tokens + distinct + 1))).alias("base_score"), (F.col("model") + each("rare")).alias("score"))


def language_model_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """log10 probability of every document, learned from six sevenths of them."""
    part = F.coalesce(F.crc32(F.col("doc_id").cast("string")) % 7, F.lit(-1))
    scored = score_texts(spark.read.parquet(f"{data_dir}/documents.parquet"), part != 2)
    return scored.select("doc_id", (~F.col("training")).alias("held_out"), "n_tokens", "n_known", "train_tokens", "base_score", "score")
