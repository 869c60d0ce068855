"""Find passages that repeat in a corpus, whatever their place and length.

Texts are sequences of units (bytes or words). A unit is repeated when it lies
in a window of fixed length whose content also starts earlier. Windows travel
as runs with a common anchor (see runs.py), in two steps:

1. Spark sorts runs by anchor and content. Runs with a unique anchor are
   unique. Of equal runs all but the first are repeats as a whole.
2. Runs that share an anchor but differ in content, as around an edit, are
   brought together with their text, and a resolver compares their windows.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lottomart.llm.runs import window_runs
from lottomart.llm.text import BYTE_CODES, slices, span_hashes, text_buffer, words
from lottomart.sources.workspace import materialize

NO_ID = 2**63 - 1
#: A span is start * SPAN + number of windows.
SPAN = 256
RUN_SCHEMA = "anchor long, content long, id long, span long, more_ids array<long>, more_spans array<long>"
CHUNK_ROWS = 20_000


def units(data: np.ndarray, rows: np.ndarray, by_word: bool) -> tuple[np.ndarray, np.ndarray]:
    """Codes of all units and the n + 1 offsets of the rows."""
    if not by_word:
        return BYTE_CODES[data], rows
    starts, ends, rows = words(data, rows)
    return span_hashes(BYTE_CODES[data], starts, ends), rows


def _cut(by_word: bool, window: int, gram: int):
    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, "text"):
            codes, rows = units(*text_buffer(batch.column("text")), by_word)
            runs = window_runs(codes, rows, window, gram)
            ids = np.asarray(batch.column("id"))[runs.row]
            span = (runs.start - rows[runs.row]) * SPAN + runs.windows
            order = np.lexsort((span, ids, runs.content))
            content, ids, span, anchor = runs.content[order], ids[order], span[order], runs.anchor[order]
            first = np.ones(len(order), bool)
            first[1:] = content[1:] != content[:-1]
            ends = np.append(np.flatnonzero(first), len(order))
            lists = pa.array(ends - np.arange(len(ends)), pa.int32())
            yield pa.RecordBatch.from_arrays(
                [pa.array(x[first].view(np.int64)) for x in (anchor, content, ids, span)]
                + [pa.ListArray.from_arrays(lists, pa.array(x[~first])) for x in (ids, span)],
                ["anchor", "content", "id", "span", "more_ids", "more_spans"])
    return cut


def whole_groups(batches: Iterator[pa.RecordBatch], key: str, least: int = CHUNK_ROWS) -> Iterator[pa.Table]:
    """Tables of at least ``least`` rows from batches sorted by ``key``, never parting rows of one key."""
    held: list[pa.RecordBatch] = []
    for batch in batches:
        if not batch.num_rows:
            continue
        keys = np.asarray(batch.column(key))
        change = np.flatnonzero(keys[1:] != keys[:-1]) + 1
        if held and sum(b.num_rows for b in held) >= least:
            if keys[0] != held[-1].column(key)[-1].as_py():
                yield pa.Table.from_batches(held)
                held = []
            elif len(change):
                yield pa.Table.from_batches([*held, batch.slice(0, change[0])])
                held, batch = [], batch.slice(change[0])
        held.append(batch)
    if held:
        yield pa.Table.from_batches(held)


def _sort_out(within: bool):
    def sort_out(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table in whole_groups(batches, "anchor"):
            anchor, content, ids, span = (np.asarray(table[c]) for c in ("anchor", "content", "id", "span"))
            new = np.ones(len(ids), bool)
            new[1:] = content[1:] != content[:-1]
            new[1:] |= anchor[1:] != anchor[:-1]
            first = np.flatnonzero(new)[np.cumsum(new) - 1]
            which, contents = np.unique(anchor[new], return_counts=True)
            several = contents[np.searchsorted(which, anchor)] > 1
            more = np.repeat(np.arange(len(ids)), np.asarray(table["more_ids"].combine_chunks().value_lengths()))
            row = np.concatenate([np.arange(len(ids)), more])
            all_ids = np.concatenate([ids, np.asarray(table["more_ids"].combine_chunks().flatten())])
            all_spans = np.concatenate([span, np.asarray(table["more_spans"].combine_chunks().flatten())])
            lead = first[row]
            later = all_ids > ids[lead]
            if within:
                later |= (all_ids == ids[lead]) & (all_spans > span[lead])
            keep = later | several[row]
            yield pa.RecordBatch.from_arrays(
                [pa.array(all_ids[keep]), pa.array(all_spans[keep]), pa.array(anchor[row][keep], mask=later[keep])], ["id", "span", "anchor"])
    return sort_out


def _passages(by_word: bool, window: int):
    def passages(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, "text"):
            data, rows = text_buffer(batch.column("text"))
            starts, ends = (np.arange(len(data)), np.arange(1, len(data) + 1))
            at = rows
            if by_word:
                starts, ends, at = words(data, rows)
            spans, anchors = batch.column("spans"), batch.column("anchors")
            row = np.repeat(np.arange(batch.num_rows), np.asarray(spans.value_lengths()))
            span, anchor = np.asarray(spans.flatten()), np.asarray(anchors.flatten())
            first = at[row] + span // SPAN
            last = first + span % SPAN + window - 2
            inside = last < at[row + 1]  # false only where rows with different texts share an id
            row, span, anchor, first, last = (x[inside] for x in (row, span, anchor, first, last))
            text = data.tobytes()
            yield pa.RecordBatch.from_arrays(
                [pa.array(anchor), pa.array(np.asarray(batch.column("id"))[row]), pa.array(span),
                 pa.array([text[a:b] for a, b in zip(starts[first].tolist(), ends[last].tolist(), strict=True)], pa.binary())],
                ["anchor", "id", "span", "passage"])
    return passages


def repeated_spans(docs: DataFrame, *, by_word: bool, window: int, gram: int, within: bool,
                   resolve: Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]) -> DataFrame:
    """The columns of docs(id, text, ...) and spans: the runs of windows that start earlier elsewhere.

    Earlier means a smaller id, or with ``within`` also an earlier start in
    the same text. ``resolve`` gets (anchor, id, span, passage) rows, sorted
    by anchor, and returns the (id, span) that repeat.
    """
    runs = docs.select("id", "text").mapInArrow(_cut(by_word, window, gram), RUN_SCHEMA)
    found = materialize(runs.repartition("anchor").sortWithinPartitions("anchor", "content", "id", "span")
                        .mapInArrow(_sort_out(within), "id long, span long, anchor long"))
    unsure = (found.where("anchor is not null").groupBy("id")
              .agg(F.collect_list(F.struct("span", "anchor")).alias("both")).select("id", "both.span", "both.anchor").toDF("id", "spans", "anchors"))
    passages = docs.join(unsure.hint("shuffle_hash"), "id").mapInArrow(_passages(by_word, window), "anchor long, id long, span long, passage binary")
    resolved = passages.repartition("anchor").sortWithinPartitions("anchor").mapInArrow(resolve, "id long, span long")
    spans = found.where("anchor is null").select("id", "span").union(resolved).groupBy("id").agg(F.collect_list("span").alias("spans"))
    return docs.join(spans.hint("shuffle_hash"), "id", "left")


def covered(n: int, spans: np.ndarray, window: int) -> np.ndarray:
    """Which of n units lie in any window of the spans."""
    change = np.zeros(n + 1, np.int64)
    start = np.minimum(spans // SPAN, n)
    np.add.at(change, start, 1)
    np.add.at(change, np.minimum(start + spans % SPAN + window - 1, n), -1)
    return np.cumsum(change[:-1]) > 0
