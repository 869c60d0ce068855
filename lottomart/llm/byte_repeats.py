"""Remove byte strings that repeat anywhere in the corpus, by prefix doubling.

Positions are ranked by ever longer prefixes. Spark sorts the sampled
positions by the pair (anchor, content around it); whoever is alone leaves.
Positions that remain tied near an edit are ranked by 25 bytes, then by pairs
of ranks 25 and 50 bytes apart, until they are unique or tied over the whole
100 bytes.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from lottomart.llm.repeats import NO_ID, SPAN, covered, repeated_spans, whole_groups
from lottomart.llm.text import BYTE_CODES, gram_hashes, slices, text_buffer

WINDOW, GRAM = 100, 25


def _rank(pairs: np.ndarray) -> np.ndarray:
    """Dense ranks of two-column rows; equal rows, equal rank."""
    order = np.lexsort((pairs[1], pairs[0]))
    a, b = pairs[0][order], pairs[1][order]
    new = np.zeros(len(order), np.int64)
    new[1:] = (a[1:] != a[:-1]) | (b[1:] != b[:-1])
    rank = np.empty(len(order), np.int64)
    rank[order] = np.cumsum(new)
    return rank


def double_prefixes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """(id, span) of all windows in the passages that also start earlier."""
    for table in whole_groups(batches, "anchor", 5_000):
        data, rows = text_buffer(table["passage"].combine_chunks())
        span, ids = np.asarray(table["span"]), np.asarray(table["id"])
        row = np.repeat(np.arange(len(span)), span % SPAN)
        step = np.arange(len(row)) - np.repeat(np.cumsum(span % SPAN) - span % SPAN, span % SPAN)
        at, start = rows[row] + step, span[row] // SPAN + step
        quarter = gram_hashes(BYTE_CODES[data], GRAM).view(np.int64)
        rank, length = None, GRAM
        while length < WINDOW:  # ranks over 25, 50 and 100 bytes; a position without an equal leaves
            if rank is None:
                pair = quarter[at], quarter[at + GRAM]
            else:
                pair = rank, _rank((quarter[at + length], quarter[at + length + GRAM]))
            length *= 2
            rank = _rank(pair)
            tied = np.bincount(rank)[rank] > 1
            rank, at, start, row = rank[tied], at[tied], start[tied], row[tied]
        order = np.lexsort((start, ids[row], rank))
        rank, start, owner = rank[order], start[order], ids[row][order]
        new = np.ones(len(rank), bool)
        new[1:] = rank[1:] != rank[:-1]
        lead = np.flatnonzero(new)[np.cumsum(new) - 1] if len(rank) else np.empty(0, np.int64)
        later = (owner > owner[lead]) | (start > start[lead])
        yield merge_windows(owner[later], start[later])


def merge_windows(ids: np.ndarray, starts: np.ndarray) -> pa.RecordBatch:
    """Neighbouring window starts of one id as spans."""
    order = np.lexsort((starts, ids))
    ids, starts = ids[order], starts[order]
    if len(ids):
        cut = np.flatnonzero((ids[1:] != ids[:-1]) | (starts[1:] > starts[:-1] + 1)) + 1
        pieces = np.concatenate([[0], cut, [len(ids)]])
        # A span holds fewer than SPAN windows.
        pieces = np.unique(np.concatenate([np.arange(a, b, SPAN // 2) for a, b in zip(pieces[:-1], pieces[1:], strict=True)] + [[len(ids)]])).astype(np.int64)
        last = pieces[1:] - 1
        ids, starts = ids[pieces[:-1]], starts[pieces[:-1]] * SPAN + starts[last] - starts[pieces[:-1]] + 1
    return pa.RecordBatch.from_arrays([pa.array(ids, pa.int64()), pa.array(starts, pa.int64())], ["id", "span"])


def _remove(with_text: bool):
    def remove(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, "text"):
            data, rows = text_buffer(batch.column("text"))
            out = []
            for i, spans in enumerate(batch.column("spans")):
                own = data[rows[i] : rows[i + 1]]
                gone = covered(len(own), np.asarray(spans.values), WINDOW) if spans.is_valid else np.zeros(len(own), bool)
                kept = own[~gone].tobytes()
                begins = int(gone[:1].sum() + (gone[1:] & ~gone[:-1]).sum())
                out.append((len(own), int(gone.sum()), begins, hashlib.sha256(kept).hexdigest(), kept.decode(errors="ignore") if with_text else None))
            columns = list(zip(*out, strict=True))
            rest = [c for c in batch.schema.names if c not in ("text", "spans")]
            yield pa.RecordBatch.from_arrays(
                [*(batch.column(c) for c in rest), *(pa.array(c, pa.int64()) for c in columns[:3]), *(pa.array(c, pa.string()) for c in columns[3:])],
                [*rest, "n_bytes", "n_removed", "n_spans", "kept_sha256", "kept"])
    return remove


def remove_repeated_bytes(docs: DataFrame, *, id_col: str = "doc_id", text_col: str = "text", keep: Sequence[str] = (), with_text: bool = True) -> DataFrame:
    """One row per input row: id, the columns ``keep``, n_bytes, n_removed, n_spans, kept_sha256 and the text kept.

    A byte goes when it lies in a 100-byte string that also starts earlier, in
    a document with a smaller id or further up in the same one. A null text
    counts as empty, a row without an id as the last document. Rows that share
    an id are one document: what repeats in one of them goes from all. The
    digest covers all bytes kept; ``kept`` omits what is left of a character
    that was cut in two, and is null unless ``with_text``.
    """
    others = [F.col(f"`{c}`").alias(f"c{i}") for i, c in enumerate(keep)]
    docs = docs.select(F.coalesce(F.col(id_col).cast("long"), F.lit(NO_ID)).alias("id"), F.coalesce(F.col(text_col), F.lit("")).alias("text"), *others)
    found = repeated_spans(docs, by_word=False, window=WINDOW, gram=GRAM, within=True, resolve=double_prefixes)
    new = [T.StructField(c, T.LongType()) for c in ("n_bytes", "n_removed", "n_spans")] + [T.StructField(c, T.StringType()) for c in ("kept_sha256", "kept")]
    schema = T.StructType([f for f in docs.schema.fields if f.name != "text"] + new)
    cleaned = found.mapInArrow(_remove(with_text), schema).withColumn("id", F.nullif("id", F.lit(NO_ID)))
    return cleaned.toDF(id_col, *keep, *(f.name for f in new))


def repeated_bytes_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """How much of every document repeats earlier text, and a digest of the rest."""
    return remove_repeated_bytes(spark.read.parquet(f"{data_dir}/documents.parquet"), with_text=False).drop("kept")


def drop_repeated_bytes(docs: DataFrame) -> DataFrame:
    """The same columns without repeated strings in ``text``; ``n_chars`` is counted anew where something went.

    Documents of which nothing is left are dropped; null and empty texts stay.
    Texts without an id are documents of their own and come after all others.
    """
    names = [f"own{i}" for i in range(len(docs.columns))]
    own = docs.toDF(*names)
    row_id, text, n_chars = (names[docs.columns.index(c)] for c in ("doc_id", "text", "n_chars"))
    own = own.withColumn("missing", F.col(text).isNull())
    others = [c for c in names if c != text]
    last = F.lit(2**62) + F.pmod(F.xxhash64(text), F.lit(2**62))
    cleaned = remove_repeated_bytes(own.withColumn("id", F.coalesce(F.col(row_id).cast("long"), last)), id_col="id", text_col=text, keep=[*others, "missing"])
    went = F.col("n_removed") > 0
    new = {text: F.when(~F.col("missing"), F.col("kept")), n_chars: F.when(went, F.length("kept")).otherwise(F.col(n_chars))}
    return (cleaned.where(~went | (F.col("n_removed") < F.col("n_bytes")))
            .select(*(new.get(c, F.col(c)).cast(f.dataType).alias(f.name) for c, f in zip(names, docs.schema.fields, strict=True))))
