"""Remove word passages that earlier documents already hold, by suffix automata.

Passages that may repeat are split into reference shards by their anchor. The
task that holds a shard builds its suffix automaton, streams the shard's
passages through it in document order and reads off matching statistics: for
every word, how long a passage ending there an earlier document has.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from itertools import compress

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lottomart.llm.repeats import NO_ID, SPAN, covered, repeated_spans, units, whole_groups
from lottomart.llm.text import slices, text_buffer

WINDOW, GRAM = 50, 20
SHARD_PASSAGES = 2_000


class SuffixAutomaton:
    """All word sequences of the passages added so far, each with the first document that held it.

    Passages must be added in ascending order of their documents.
    """

    def __init__(self) -> None:
        self.next: list[dict[int, int]] = [{}]
        self.link, self.length, self.owner = [-1], [0], [-1]

    def _state(self, moves: dict[int, int], link: int, length: int, owner: int) -> int:
        self.next.append(moves)
        self.link.append(link)
        self.length.append(length)
        self.owner.append(owner)
        return len(self.link) - 1

    def _split(self, p: int, word: int, q: int) -> int:
        """The state for the longest sequence that p reaches by word; parts it from longer ones if needed."""
        if self.length[q] == self.length[p] + 1:
            return q
        part = self._state(self.next[q].copy(), self.link[q], self.length[p] + 1, self.owner[q])
        self.link[q] = part
        while p >= 0 and self.next[p].get(word) == q:
            self.next[p][word] = part
            p = self.link[p]
        return part

    def add(self, passage: list[int], owner: int) -> None:
        last = 0
        for word in passage:
            known = self.next[last].get(word)
            if known is not None:
                last = self._split(last, word, known)
                continue
            new, p = self._state({}, 0, self.length[last] + 1, owner), last
            while p >= 0 and word not in self.next[p]:
                self.next[p][word] = new
                p = self.link[p]
            if p >= 0:
                self.link[new] = self._split(p, word, self.next[p][word])
            last = new

    def matches(self, passage: list[int], window: int, owner: int) -> list[bool]:
        """For each window of the passage: does a document before ``owner`` hold it."""
        state = matched = 0
        moves, link, length, owners = self.next, self.link, self.length, self.owner
        found = []
        for word in passage:
            while state and word not in moves[state]:
                state = link[state]
                matched = length[state]
            if word in moves[state]:
                state = moves[state][word]
                matched += 1
                while length[link[state]] >= window:
                    state = link[state]
                    matched = min(matched, length[state])
            found.append(matched >= window and owners[state] < owner)
        return found[window - 1 :]


def match_shards(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """(id, span) of all windows in the passages that an earlier document holds."""
    for table in whole_groups(batches, "anchor", SHARD_PASSAGES):
        table = table.sort_by([("id", "ascending"), ("span", "ascending")])
        codes, rows = units(*text_buffer(table["passage"].combine_chunks()), True)
        ids, spans = table["id"].to_pylist(), table["span"].to_pylist()
        automaton, out_ids, out_spans = SuffixAutomaton(), [], []
        for i, (owner, span) in enumerate(zip(ids, spans, strict=True)):
            passage = codes[rows[i] : rows[i + 1]].tolist()
            old = np.array(automaton.matches(passage, WINDOW, owner))
            edges = np.flatnonzero(np.diff(old, prepend=False, append=False))
            for a, b in edges.reshape(-1, 2).tolist():
                out_ids.append(owner)
                out_spans.append((span // SPAN + a) * SPAN + b - a)
            new = np.flatnonzero(~old)
            if len(new):  # windows already held need no second entry
                automaton.add(passage[new[0] : new[-1] + WINDOW], owner)
        yield pa.RecordBatch.from_arrays([pa.array(out_ids, pa.int64()), pa.array(out_spans, pa.int64())], ["id", "span"])


def _remove(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in slices(batches, "text"):
        data, rows = text_buffer(batch.column("text"))
        text, out = data.tobytes(), []
        for i, spans in enumerate(batch.column("spans")):
            own = text[rows[i] : rows[i + 1]].split()
            gone = covered(len(own), np.asarray(spans.values), WINDOW) if spans.is_valid else np.zeros(len(own), bool)
            kept = b" ".join(compress(own, (~gone).tolist()))
            out.append((len(own), int(gone.sum()), hashlib.sha256(kept).hexdigest(), kept.decode()))
        columns = list(zip(*out, strict=True))
        yield pa.RecordBatch.from_arrays([batch.column("id"), *(pa.array(c, pa.int64()) for c in columns[:2]), *map(pa.array, columns[2:])],
                                         ["id", "n_words", "n_removed", "kept_sha256", "kept"])


def remove_repeated_passages(docs: DataFrame, *, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per input row: id, n_words, n_removed, kept_sha256 and the words kept, joined by single spaces.

    A word goes when it lies in a passage of 50 words that also starts in a
    document with a smaller id. A null text has no words; a row without an id
    counts as the last document. Rows that share an id are one document.
    """
    docs = docs.select(F.coalesce(F.col(id_col).cast("long"), F.lit(NO_ID)).alias("id"), F.coalesce(F.col(text_col), F.lit("")).alias("text"))
    found = repeated_spans(docs, by_word=True, window=WINDOW, gram=GRAM, within=False, resolve=match_shards)
    cleaned = found.select("id", "text", "spans").mapInArrow(_remove, "id long, n_words long, n_removed long, kept_sha256 string, kept string")
    return cleaned.withColumn("id", F.nullif("id", F.lit(NO_ID))).withColumnRenamed("id", id_col)


def repeated_passages_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many words of every document earlier documents hold, and a digest of the rest."""
    return remove_repeated_passages(spark.read.parquet(f"{data_dir}/documents.parquet")).drop("kept")
