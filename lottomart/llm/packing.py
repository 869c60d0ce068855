"""Pack documents into training sequences of several permitted lengths.

Longer pieces go first, each into the open sequence it fills best. When none
fits, the permitted length with the lowest expected cost for each token is
opened; at the end every sequence shrinks to the shortest permitted length
that holds it. Documents are packed in independent groups of bounded size.
"""

from __future__ import annotations

from bisect import bisect_left, insort
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lottomart.llm.secrets import row_key
from lottomart.llm.text import slices, text_buffer, words
from lottomart.sources.workspace import materialize

LENGTHS = (512, 1024, 2048, 4096, 8192)
OVERHEAD = 16
GROUP_PIECES = 20_000


def best_fit(sizes: np.ndarray, lengths: tuple[int, ...] = LENGTHS) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Sequence number and offset of every piece, and the length of every sequence.

    No piece may exceed the greatest length. The cost of a sequence is its
    length and a fixed overhead.
    """
    order = np.argsort(-sizes, kind="stable")
    ascending = sizes[order][::-1]
    mass = np.concatenate([[0], np.cumsum(ascending)])
    place, offset = np.zeros(len(sizes), np.int64), np.zeros(len(sizes), np.int64)
    room: list[tuple[int, int]] = []
    used: list[int] = []
    for done, i in enumerate(order):
        size = int(sizes[i])
        at = bisect_left(room, (size, -1))
        if at < len(room):
            left, target = room.pop(at)
        else:
            left_over = len(sizes) - done - 1

            def cost(length: int, size: int = size, left_over: int = left_over) -> float:
                fitting = min(left_over, int(np.searchsorted(ascending, length - size, side="right")))
                return (length + OVERHEAD) / (size + min(length - size, int(mass[fitting])))

            left, target = min((c for c in lengths if c >= size), key=cost), len(used)
            used.append(0)
        place[i], offset[i] = target, used[target]
        used[target] += size
        if left > size:
            insort(room, (left - size, target))
    permitted = np.array(sorted(lengths))
    return place, offset, permitted[np.searchsorted(permitted, used)]


def _pieces(most: int):
    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, "text"):
            data, rows = text_buffer(batch.column("text"))
            starts, _, at = words(data, rows)
            characters = np.zeros(len(data) + 1, np.int64)
            np.cumsum((data & 0xC0) != 0x80, out=characters[1:])
            tokens = np.diff(at) + 1  # and one to end the document
            count = -(-tokens // most)
            row = np.repeat(np.arange(len(tokens)), count)
            piece = np.arange(len(row)) - np.repeat(np.cumsum(count) - count, count)
            first = piece * most
            size = np.minimum(most, tokens[row] - first)
            word = np.append(starts, 0)
            begin = np.where(piece == 0, rows[row], word[np.minimum(at[row] + first, len(starts))])
            begin = np.where(at[row] + first >= at[row + 1], np.where(piece == 0, rows[row], rows[row + 1]), begin)
            end = np.where(piece + 1 == count[row], rows[row + 1], np.append(begin[1:], 0))
            yield pa.RecordBatch.from_arrays(
                [batch.column("id").take(pa.array(row)), *map(pa.array, (piece, size, characters[begin] - characters[rows[row]], characters[end] - characters[begin]))],
                ["id", "piece", "n_tokens", "char_start", "n_chars"])
    return cut


def _pack(lengths: tuple[int, ...]):
    def pack(group: pd.DataFrame) -> pd.DataFrame:
        group = group.sort_values(["id", "piece", "n_tokens", "n_chars"], ignore_index=True)
        place, offset, length = best_fit(group["n_tokens"].to_numpy(), lengths)
        return group.assign(sequence=group["part"] * (1 << 32) + place, token_offset=offset, sequence_length=length[place]).drop(columns="part")
    return pack


def pack_documents(docs: DataFrame, *, id_col: str = "doc_id", text_col: str = "text", lengths: tuple[int, ...] = LENGTHS) -> DataFrame:
    """One row per piece of a document: where it lies in its text and in which sequence.

    Tokens are words and one end mark for each document, so a null or empty
    text takes one token. A document longer than the greatest length is cut
    into pieces of that length; char_start and n_chars (code points) of its
    pieces cover its whole text.
    """
    pieces = materialize(docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).alias("text"))
                         .mapInArrow(_pieces(max(lengths)), "id long, piece long, n_tokens long, char_start long, n_chars long"))
    parts = -(-pieces.count() // GROUP_PIECES)
    spread = F.pmod(F.xxhash64("id", "piece", "n_tokens", "n_chars"), F.lit(max(1, parts)))
    schema = "id long, piece long, n_tokens long, char_start long, n_chars long, sequence long, token_offset long, sequence_length long"
    return pieces.withColumn("part", spread).groupBy("part").applyInPandas(_pack(tuple(lengths)), schema).withColumnRenamed("id", id_col)


def packing_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's place in the packed training sequences."""
    return pack_documents(spark.read.parquet(f"{data_dir}/documents.parquet"))


def packed_texts(docs: DataFrame, *, lengths: tuple[int, ...] = LENGTHS) -> DataFrame:
    """The packed pieces with their text; sorted by sequence and token_offset they are the training data."""
    keyed = docs.select(row_key(F.col("doc_id"), F.col("text")).alias("row_key"), "doc_id", "text")
    pieces = pack_documents(keyed, id_col="row_key", lengths=lengths)
    return (pieces.join(keyed.dropDuplicates(["row_key"]), "row_key").drop("row_key")
            .withColumn("text", F.substring("text", F.col("char_start") + 1, F.col("n_chars"))))
