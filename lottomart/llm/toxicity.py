"""Toxicity scores from the nearest labelled examples.

A bounded sample of labelled texts becomes a TF-IDF index over the words and
parts of words that tell the two labels apart. Postings are grouped in blocks of examples with the
greatest weight of each term; a block whose bound cannot reach the current
k-th best cosine is skipped, so the neighbours are exact. Closer neighbours
weigh more in the vote.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from lottomart.llm.text import BYTE_CODES, IS_LETTER, LOWER, mix, owners, slices, span_hashes, text_buffer, words
from lottomart.sources.workspace import materialize

PART = 5
#: Occurrences of a word part per word of the text; each share that is reached makes a term of its own.
SHARES = (1 / 256, 1 / 128, 1 / 64, 1 / 32)
MARKS = mix(np.arange(1, len(SHARES) + 1, dtype=np.uint64))
BANDS, BAND_ROWS = 4, 5


def _word_parts(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Start, end and word of every run of PART characters inside a word."""
    inside = np.zeros(len(data) + 1, np.int8)
    inside[starts] += 1
    inside[ends] -= 1
    at = np.flatnonzero((np.cumsum(inside[:-1], dtype=np.int8) > 0) & (data & 0xC0 != 0x80))  # first bytes of characters
    word = np.searchsorted(starts, at, side="right") - 1
    whole = np.flatnonzero(word[: len(at) - PART + 1] == word[PART - 1 :]) if len(at) >= PART else np.empty(0, np.int64)
    word = word[whole]
    after = np.append(at, len(data))[whole + PART]
    return at[whole], np.minimum(after, ends[word]), word


def _count(row: np.ndarray, term: np.ndarray, known: np.ndarray | None) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Distinct pairs of row and term, and how often each occurs; only terms among ``known``, if given."""
    if known is not None:
        hit = known[np.minimum(np.searchsorted(known, term), len(known) - 1)] == term
        row, term = row[hit], term[hit]
    order = np.lexsort((term, row))
    row, term = row[order], term[order]
    new = np.flatnonzero(np.append(True, (term[1:] != term[:-1]) | (row[1:] != row[:-1]))[: len(term)])
    return row[new], term[new], np.diff(np.append(new, len(term)))


def _terms(texts: pa.Array, known: np.ndarray | None = None) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Row, term and count of all distinct terms, sorted by row and term; with ``known`` at least those among them.

    Terms are the hashes of lower-case words, and of word parts that make up
    one of SHARES or more of the text: so a stem counts in all its forms, while
    a chance use of it in a long text does not.
    """
    data, rows = text_buffer(texts)
    data = LOWER[data]
    starts, ends, rows = words(data, rows, IS_LETTER)
    codes, row = BYTE_CODES[data], owners(rows)
    first, last, word = _word_parts(data, starts, ends)
    found = [_count(row, span_hashes(codes, starts, ends), known)]
    part_row, part, count = _count(row[word], span_hashes(codes, first, last), None if known is None else np.unique(known ^ MARKS[:, None]))
    for mark, share in zip(MARKS, SHARES, strict=True):
        often = count >= share * np.diff(rows)[part_row]
        found.append((part_row[often], part[often] ^ mark, count[often]))
    row, term, count = (np.concatenate(x) for x in zip(*found, strict=True))
    order = np.lexsort((term, row))
    return row[order], term[order], count[order]


def _describe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Distinct terms of labelled texts with their counts, and keys that texts with nearly equal terms share."""
    for batch in slices(batches, "text"):
        row, term, counts = _terms(batch.column("text"))
        edges = np.searchsorted(row, np.arange(batch.num_rows + 1))
        full = np.flatnonzero(np.diff(edges))
        bands = np.zeros((batch.num_rows, BANDS), np.uint64)
        for j in range(BANDS * BAND_ROWS):
            if len(full):
                bands[full, j // BAND_ROWS] = mix(bands[full, j // BAND_ROWS] + np.minimum.reduceat(mix(term ^ np.uint64(j)), edges[full]))
        lists = [pa.ListArray.from_arrays(pa.array(edges, pa.int32()), pa.array(x)) for x in (term.view(np.int64), counts)]
        bands = pa.FixedSizeListArray.from_arrays(pa.array(bands.view(np.int64).ravel()), BANDS).cast(pa.list_(pa.int64()))
        yield pa.RecordBatch.from_arrays([batch.column("doc_id"), batch.column("toxic"), bands, *lists], ["doc_id", "toxic", "bands", "terms", "counts"])


def _first_of_copies(rows: pa.Table) -> np.ndarray:
    """False for rows that share a band with an earlier row; copies would make chance terms look telling."""
    first = np.ones(len(rows), bool)
    if len(rows):
        bands = np.stack(rows["bands"].to_numpy())
        full = np.asarray(rows["full"].cast(pa.int8())).astype(bool)
        for band in bands.T:
            new = np.zeros(len(rows), bool)
            new[np.unique(band, return_index=True)[1]] = True
            first &= new | ~full
    return first


class ExampleIndex:
    """Block-max inverted index of labelled example texts: row, term and count of their telling terms."""

    def __init__(self, ids: np.ndarray, labels: np.ndarray, terms: np.ndarray, frequency: np.ndarray,
                 row: np.ndarray, term: np.ndarray, counts: np.ndarray, *, neighbours: int = 15, block: int = 64):
        self.terms, self.rarity = terms, np.log1p(len(labels) / np.maximum(1, frequency))
        weights = np.zeros((len(labels), len(terms)), np.float32)
        place = np.searchsorted(terms, term)
        weights[row, place] = (1 + np.log(counts)) * self.rarity[place]
        norms = np.linalg.norm(weights, axis=1)
        none = norms == 0
        self.prior = float((labels.mean() + labels[none].sum()) / (1 + none.sum())) if len(labels) else 0.0
        weights = weights[~none] / norms[~none, None]
        order = np.lexsort((ids[~none], weights.argmax(1))) if len(weights) and len(terms) else np.empty(0, np.int64)
        self.ids, self.labels, weights = ids[~none][order], labels[~none][order], weights[order]
        self.blocks = [weights[at : at + block] for at in range(0, len(order), block)]
        self.bounds = np.array([b.max(0) for b in self.blocks]) if self.blocks else np.zeros((0, len(terms)), np.float32)
        self.neighbours, self.block, self.seen = neighbours, block, {}

    def nearest(self, query: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Positions and cosines of the nearest examples, ties to the earlier position."""
        bounds = self.bounds @ query
        best, at = np.empty(0), np.empty(0, np.int64)
        for b in np.argsort(-bounds, kind="stable"):
            if bounds[b] <= 0 or len(best) == self.neighbours and bounds[b] < best[-1] - 1e-6:
                break
            scores = self.blocks[b] @ query
            best, at = np.append(best, scores), np.append(at, b * self.block + np.arange(len(scores)))
            keep = np.lexsort((at, -best))[: self.neighbours]
            best, at = best[keep], at[keep]
        return at[best > 0], best[best > 0]

    def score(self, terms: np.ndarray, counts: np.ndarray) -> tuple[float, list[int]]:
        """Weighted share of label 1 among the nearest examples of a text with these terms."""
        key = terms.tobytes() + counts.tobytes()
        if key not in self.seen:
            query = np.zeros(len(self.terms), np.float32)
            query[terms] = (1 + np.log(counts)) * self.rarity[terms]
            at, cosine = self.nearest(query / np.linalg.norm(query))
            weight = 1 / (1.05 - np.minimum(cosine, 1))
            if len(self.seen) > 100_000:
                self.seen.clear()
            self.seen[key] = (float((weight @ self.labels[at] + self.prior) / (weight.sum() + 1)), self.ids[at[:5]].tolist())
        return self.seen[key]

    def __call__(self, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, "text"):
            scores, nearest = np.full(batch.num_rows, self.prior), [[] for _ in range(batch.num_rows)]
            if len(self.terms):
                rows, term, counts = _terms(batch.column("text"), self.terms)
                place = np.minimum(np.searchsorted(self.terms, term), len(self.terms) - 1)
                hit = self.terms[place] == term
                rows, place, counts = rows[hit], place[hit], counts[hit]
                edges = np.flatnonzero(np.diff(rows, prepend=-1, append=-1))
                for a, b in zip(edges[:-1], edges[1:], strict=True):
                    scores[rows[a]], nearest[rows[a]] = self.score(place[a:b], counts[a:b])
            yield pa.RecordBatch.from_arrays([*batch.columns[1:], pa.array(scores), pa.array(nearest, pa.list_(pa.int64()))],
                                             [*batch.schema.names[1:], "score", "nearest"])


def example_index(labelled: DataFrame, *, examples: int = 8192, odds: float = 3.0, least: int = 5, most_terms: int = 1024) -> ExampleIndex:
    """Index at most ``examples`` rows of labelled(doc_id, text, toxic), half from each label, chosen by a hash of their id.

    Texts stay on the executors. A telling term occurs in ``least`` different
    examples of one label, ``odds`` times as often as in the other, and more
    one-sidedly than chance allows among so many terms; the ``most_terms``
    clearest ones reach the driver with their counts in each example.
    """
    half = [labelled.where(F.col("toxic") == y).orderBy(F.xxhash64("doc_id"), "doc_id").limit(examples // 2) for y in (0, 1)]
    described = materialize(half[0].union(half[1]).select(F.coalesce("doc_id", F.lit(-1)).cast("long").alias("doc_id"), F.coalesce("text", F.lit("")).alias("text"), F.col("toxic").cast("long").alias("toxic"))
                            .mapInArrow(_describe, "doc_id long, toxic long, bands array<long>, terms array<long>, counts array<long>")
                            .withColumn("row", F.monotonically_increasing_id()))
    rows = described.select("row", "doc_id", "toxic", "bands", (F.size("terms") > 0).alias("full")).orderBy("toxic", F.xxhash64("doc_id"), "doc_id", "row").toArrow()
    rows = rows.filter(pa.array(_first_of_copies(rows), pa.bool_()))
    labels = np.asarray(rows["toxic"]).astype(np.int64)
    kept = described.join(F.broadcast(described.sparkSession.createDataFrame([(r,) for r in rows["row"].to_pylist()], "row long")), "row")
    clean, toxic = np.bincount(labels, minlength=2).tolist()
    by_term = materialize(kept.select("toxic", F.explode("terms").alias("term")).groupBy("term").agg(F.count("*").alias("n"), F.sum("toxic").alias("n_toxic")))
    share = toxic / max(1, clean + toxic)
    ratio = (F.col("n_toxic") + 0.5) / (toxic + 1) * (clean + 1) / (F.col("n") - F.col("n_toxic") + 0.5)
    surprise = F.pow(F.col("n_toxic") - F.col("n") * share, 2) / F.greatest(F.lit(1e-9), F.col("n") * share * (1 - share))  # chi-square of term against label
    telling = (F.greatest("n_toxic", F.col("n") - F.col("n_toxic")) >= least) & (F.abs(F.log(ratio)) >= float(np.log(odds)))
    # By chance, one term in all would reach about twice the log of their number.
    chosen = by_term.where(telling & (surprise >= 2 * float(np.log(by_term.count() + 1)))).orderBy(surprise.desc(), "term").limit(most_terms).select("term", "n").toArrow()
    terms = np.asarray(chosen["term"]).astype(np.int64).view(np.uint64)
    order = np.argsort(terms)
    known = described.sparkSession.createDataFrame([(t,) for t in chosen["term"].to_pylist()], "term long")
    uses = (kept.select("row", F.explode(F.arrays_zip("terms", "counts")).alias("x")).select("row", F.col("x.terms").alias("term"), F.col("x.counts").alias("n"))
            .join(F.broadcast(known), "term").toArrow())
    number = np.asarray(rows["row"]).astype(np.int64)
    by_number = np.argsort(number)
    row = by_number[np.searchsorted(number[by_number], np.asarray(uses["row"]).astype(np.int64))] if len(uses) else np.empty(0, np.int64)
    return ExampleIndex(np.asarray(rows["doc_id"]), labels, terms[order], np.asarray(chosen["n"]).astype(np.int64)[order],
                        row, np.asarray(uses["term"]).astype(np.int64).view(np.uint64), np.asarray(uses["n"]).astype(np.int64))


def toxicity_scores(docs: DataFrame, labelled: DataFrame, *, examples: int = 8192, keep: Sequence[str] = ("doc_id",)) -> DataFrame:
    """The columns ``keep``, score (0 to 1) and nearest example ids for every row of documents(doc_id, text).

    ``labelled`` holds doc_id, text and toxic (0 or 1); see example_index for
    the bounded part of it that is used. A text without any telling term, an
    empty or a null one, gets the toxic share of such examples. Without labels
    every score is 0.
    """
    index = example_index(labelled, examples=examples)
    kept = [F.col(f"`{c}`").alias(f"c{i}") for i, c in enumerate(keep)]  # other columns may have any name
    scored = docs.select("text", *kept)
    schema = T.StructType([*scored.schema.fields[1:], T.StructField("score", T.DoubleType()), T.StructField("nearest", T.ArrayType(T.LongType()))])
    return scored.mapInArrow(index, schema).toDF(*keep, "score", "nearest")


def held_out(doc_id: str = "doc_id"):
    """True for the third of documents whose labels are kept for testing."""
    return F.coalesce(F.crc32(F.col(doc_id).cast("string")) % 3 == 1, F.lit(False))


def labelled_documents(docs: DataFrame, labels: DataFrame, *, examples: int = 8192) -> DataFrame:
    """Texts of a bounded, hash-chosen set of labelled documents outside the test third."""
    usable = labels.where(F.col("toxic").isin(0, 1) & F.col("doc_id").isNotNull() & ~held_out()).select("doc_id", "toxic").distinct()
    half = [usable.where(F.col("toxic") == y).orderBy(F.xxhash64("doc_id")).limit(examples // 2) for y in (0, 1)]
    return docs.select("doc_id", "text").join(F.broadcast(half[0].union(half[1])), "doc_id")


def toxicity_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Toxicity score and verdict of every document."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    scores = toxicity_scores(docs, labelled_documents(docs, spark.read.parquet(f"{data_dir}/labels.parquet")))
    return scores.select("doc_id", held_out().alias("held_out"), "score", (F.col("score") >= 0.7).cast("int").alias("predicted"), "nearest")
