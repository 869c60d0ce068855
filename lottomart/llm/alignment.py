"""Align the tokens of two tokenizers and measure how well their ids match.

Documents with the same text are brought together first, so each distinct text
is aligned once and counts as often as it occurs. Offsets where tokens of both
kinds end cut a text into groups; tokens of one group are linked. No token of
either kind goes on from one word into the space before the next, so a task
tokenizes and aligns each of its distinct words once. Pair counts are summed over
the corpus, go back to the texts, and from there to the documents.
"""

from __future__ import annotations

import hashlib
import json
import os
import re
from collections.abc import Iterator
from itertools import batched, chain, pairwise

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor

from lottomart.llm.text import owners, row_sums, slices
from lottomart.sources.workspace import materialize

#: How byte-level BPE vocabularies of this kind split a text before merging.
SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
#: Words with the spaces before them; a text is only cut between a letter or sign and a space.
WORD = re.compile(r" \s*+(?:\S++(?:[^\S ]\s*+)?+)*+")
#: So many bytes of text are aligned at a time. A task's memory grows with them: about 50 bytes for each.
SLICE, BLOCK = 1 << 21, 1 << 12
#: Groups with more links than this list each pair of ids once, with its number of links.
CROWDED = 1 << 12
ALIGNED = ("part string, text_keys array<string>, n_a array<long>, n_b array<long>, n_groups array<long>, n_links array<long>, digests array<string>, "
           "pairs array<long>, documents array<long>, ends array<long>, places array<int>, times array<int>")
MEASURES = ("n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum")


def byte_vocabulary(path: str) -> dict[bytes, int]:
    """The tokens of a byte-level BPE file as bytes; printable characters stand for themselves, others follow from 256 on."""
    with open(path, encoding="utf-8") as file:
        model = json.load(file)
    shown = [*range(33, 127), *range(161, 173), *range(174, 256)]
    byte = {chr(b): b for b in shown} | {chr(256 + i): b for i, b in enumerate(b for b in range(256) if b not in shown)}
    special = {token["content"] for token in model.get("added_tokens", []) if token["special"]}
    return {bytes(byte[c] for c in token): i for token, i in model["model"]["vocab"].items() if token not in special}


def piece_bytes(model: SentencePieceProcessor) -> list[bytes]:
    """What each piece of a SentencePiece model stands for."""
    pieces = [model.id_to_piece(i) for i in range(model.get_piece_size())]
    return [bytes([int(p[3:5], 16)]) if model.is_byte(i) else b"" if model.is_control(i) or model.is_unknown(i) else p.replace("▁", " ").encode()
            for i, p in enumerate(pieces)]


def _ranges(starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """start, start + 1, ... for each start, as many as its size, end to end."""
    return np.arange(sizes.sum()) - np.repeat(np.cumsum(sizes) - sizes - starts, sizes)


def _cross(group_a: np.ndarray, a: np.ndarray, group_b: np.ndarray, b: np.ndarray, n_groups: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Group, pair (a id in the upper half) and number of links for every a and b token of a group; sorted by group."""
    times_a, times_b = np.ones(len(a), np.int64), np.ones(len(b), np.int64)
    crowded = np.bincount(group_a, minlength=n_groups) * np.bincount(group_b, minlength=n_groups) > CROWDED
    if crowded.any():
        def condense(group: np.ndarray, ids: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
            few = ~crowded[group]
            keys, times = np.unique(group[~few] << 32 | ids[~few], return_counts=True)
            group, ids = np.concatenate([group[few], keys >> 32]), np.concatenate([ids[few], keys & 0xFFFFFFFF])
            order = np.argsort(group, kind="stable")
            return group[order], ids[order], np.concatenate([np.ones(few.sum(), np.int64), times])[order]
        (group_a, a, times_a), (group_b, b, times_b) = condense(group_a, a), condense(group_b, b)
    size = np.bincount(group_b, minlength=n_groups)
    left = np.repeat(np.arange(len(a)), size[group_a])
    right = _ranges((np.cumsum(size) - size)[group_a], size[group_a])
    return group_a[left], a[left] << 32 | b[right], times_a[left] * times_b[right]


class Aligner:
    """Tokenizes texts both ways and aligns the results, many texts at a time."""

    def __init__(self, byte_model_path: str, piece_model_path: str):
        self.vocabulary = byte_vocabulary(byte_model_path)
        with open(piece_model_path, "rb") as file:
            self.piece_model = file.read()

    def load(self) -> None:
        """Build the encoders, which only the process that uses them can hold."""
        self.bytes_model = tiktoken.Encoding("bytes", pat_str=SPLIT, mergeable_ranks=self.vocabulary, special_tokens={})
        self.pieces = SentencePieceProcessor(model_proto=self.piece_model)
        self.spelled = [[b""] * (1 + max(self.vocabulary.values())), piece_bytes(self.pieces)]
        for token, i in self.vocabulary.items():
            self.spelled[0][i] = token
        if any("▁" in self.pieces.id_to_piece(i).lstrip("▁") for i in range(self.pieces.get_piece_size())):
            raise ValueError("only SentencePiece models without pieces of several words can be aligned")
        self.sizes = [np.array([len(x) for x in spelled]) for spelled in self.spelled]
        ids = [str(i) for i in range(max(map(len, self.spelled)))]
        self.named = [i + mark for mark in ",|;" for i in ids]

    def tokens(self, words: list[str]) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]]:
        """Ids of both kinds and how many of them each word has; the words are read in one go. A word that either kind doesn't spell out has none."""
        text = "".join(words)
        # The piece model adds the first space itself, but not to nothing: a last space on its own is its piece for one space.
        pair, data = (self.bytes_model.encode_ordinary(text), self.pieces.encode(text[1:]) or [self.pieces.piece_to_id("▁")]), text.encode()
        if all(b"".join(map(spelled.__getitem__, ids)) == data for spelled, ids in zip(self.spelled, pair, strict=True)):
            ids = [np.array(own, np.int64) for own in pair]
            ends = np.cumsum([len(word.encode()) for word in words])
            yield *ids, *(np.diff(np.searchsorted(np.cumsum(size[own]), ends, side="right"), prepend=0) for size, own in zip(self.sizes, ids, strict=True))
        elif len(words) == 1:
            yield np.empty(0, np.int64), np.empty(0, np.int64), np.zeros(1, np.int64), np.zeros(1, np.int64)
        else:
            half = len(words) // 2
            yield from self.tokens(words[:half])
            yield from self.tokens(words[half:])

    def align(self, keys: list[str], copies: np.ndarray, texts: list[str]) -> pa.RecordBatch:
        """One row that holds the measures of many texts, their distinct pairs, and which text has which pair how often."""
        index: dict[str, int] = {}
        words = [np.array([index.setdefault(word, len(index)) for word in WORD.findall(f" {text}")]) for text in texts]
        word, text_of = np.concatenate(words), np.repeat(np.arange(len(texts)), list(map(len, words)))
        # What ends in spaces would join with the spaces of the next word, so it is read alone.
        open_end = np.array([own[-1].isspace() for own in index])
        order = np.argsort(open_end, kind="stable")
        word, names = np.argsort(order)[word], list(index)
        blocks = [*batched((names[i] for i in order[: (~open_end).sum()]), BLOCK), *((names[i],) for i in order[(~open_end).sum() :])]
        *ids, size_a, size_b = map(np.concatenate, zip(*chain.from_iterable(map(self.tokens, blocks)), strict=True))
        rows = [np.concatenate([[0], np.cumsum(size)]) for size in (size_a, size_b)]
        broken = np.unique(text_of[size_a[word] == 0])
        kept = ~np.isin(text_of, broken)
        word, text_of = word[kept], text_of[kept]
        text_rows = np.searchsorted(text_of, np.arange(len(texts) + 1))

        ends = [np.cumsum(size[i]) for size, i in zip(self.sizes, ids, strict=True)]
        cuts = np.intersect1d(*ends, assume_unique=True)
        group_a, group_b = (np.searchsorted(cuts, end) for end in ends)
        n_a, n_b = (np.bincount(group, minlength=len(cuts)) for group in (group_a, group_b))
        word_of = np.zeros(len(cuts), np.int64)
        word_of[group_a] = owners(rows[0])
        group_rows = np.searchsorted(word_of, np.arange(len(index) + 1))

        last_a, last_b = (np.append(group[1:] != group[:-1], True)[: len(group)] for group in (group_a, group_b))
        count = len(self.named) // 3
        marks = np.zeros(len(group_a) + len(group_b), np.int64)  # all a tokens of a group, then its b tokens
        marks[np.arange(len(group_a)) + (np.cumsum(n_b) - n_b)[group_a]] = ids[0] + last_a * count
        marks[np.arange(len(group_b)) + np.cumsum(n_a)[group_b]] = ids[1] + last_b * 2 * count
        named, edges = list(map(self.named.__getitem__, marks.tolist())), (rows[0] + rows[1]).tolist()
        shown = ["".join(named[a:b]) for a, b in pairwise(edges)]
        digests = [hashlib.sha256("".join(map(shown.__getitem__, word[a:b].tolist()))[:-1].encode()).hexdigest() if b > a else "" for a, b in pairwise(text_rows.tolist())]

        group, pair, times = _cross(group_a, ids[0], group_b, ids[1], len(cuts))
        pairs, place = np.unique(pair, return_inverse=True)
        pair_rows = np.searchsorted(word_of[group], np.arange(len(index) + 1))
        used, often = np.unique(text_of * len(index) + word, return_counts=True)
        text_of, own = np.divmod(used, max(1, len(index)))
        size = np.diff(pair_rows)[own]
        at = _ranges(pair_rows[own], size)
        held, which = np.unique(np.repeat(text_of, size) * len(pairs) + place[at], return_inverse=True)
        row, held_place = np.divmod(held, max(1, len(pairs)))
        measures = [np.diff(rows[0]), np.diff(rows[1]), np.diff(group_rows), row_sums(n_a * n_b, group_rows)]
        columns = [*(row_sums(measure[word], text_rows) for measure in measures), digests, pairs, np.bincount(held_place, copies[row], len(pairs)).astype(np.int64),
                   np.searchsorted(row, np.arange(len(texts) + 1)), held_place.astype(np.int32), np.bincount(which, times[at] * np.repeat(often, size), len(held)).astype(np.int32)]
        names = ["n_a", "n_b", "n_groups", "n_links", "digests", "pairs", "documents", "ends", "places", "times"]
        return pa.RecordBatch.from_arrays(
            [pa.array([keys[0]]), pa.array([keys]), *(pa.ListArray.from_arrays(pa.array([0, len(c)], pa.int32()), pa.array(c)) for c in columns)],
            ["part", "text_keys", *names])

    def __call__(self, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        self.load()
        for batch in slices(batches, "text", SLICE):
            yield self.align(batch.column("text_key").to_pylist(), np.asarray(batch.column("copies")), batch.column("text").to_pylist())


def _measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Measures of every text from its pairs and their counts in the whole corpus."""
    for batch in batches:
        for i in range(batch.num_rows):
            value = {name: batch.column(name)[i].values for name in batch.schema.names}
            counts, best = np.zeros(len(value["pairs"]), np.int64), np.zeros(len(value["pairs"]), np.int64)
            if value["scores"] is not None:
                place = np.asarray(value["scores"].field("place"))
                counts[place], best[place] = np.asarray(value["scores"].field("count")), np.asarray(value["scores"].field("best").cast(pa.int8()))
            places, times, ends = (np.asarray(value[name]) for name in ("places", "times", "ends"))
            yield pa.RecordBatch.from_arrays(
                [value["text_keys"], *(value[name] for name in MEASURES[:4]), pa.array(row_sums(times * best[places], ends)), pa.array(row_sums(times * counts[places], ends)), value["digests"]],
                ["text_key", *MEASURES, "groups_sha256"])


def align_tokens(docs: DataFrame, byte_model_path: str, piece_model_path: str, *, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per input row: id, n_a, n_b, n_groups, n_links, n_best, count_sum and groups_sha256.

    Tokens a are those of a byte-level BPE vocabulary (JSON), tokens b those of
    a SentencePiece model; both read the text after one space. The driver
    reads the two files. A pair's count is the number of rows whose text links
    it; n_best counts the links whose pair has the highest count of its a
    token, count_sum adds up the counts of all links. The digest covers the
    groups as ``a1,a2|b1;a3|b2``. Null and empty texts, and texts that either
    kind of tokens doesn't spell out exactly, have no tokens: all zeros and an
    empty digest.
    """
    key: Column = F.sha2("text", 256)
    docs = docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).alias("text"))
    distinct = docs.where("text <> ''").groupBy("text").agg(F.count("*").alias("copies")).select(key.alias("text_key"), "text", "copies")
    aligned = materialize(distinct.mapInArrow(Aligner(byte_model_path, piece_model_path), ALIGNED))
    counts = materialize(aligned.select(F.explode(F.arrays_zip("pairs", "documents")).alias("x")).groupBy(F.col("x.pairs").alias("pair"))
                         .agg(F.sum("x.documents").alias("count")).withColumn("a", F.shiftright("pair", 32)))
    highest = counts.groupBy("a").agg(F.max("count").alias("highest"))
    scores = counts.join(highest, "a").select("pair", "count", (F.col("count") == F.col("highest")).alias("best"))
    back = (aligned.select("part", F.posexplode("pairs").alias("place", "pair")).join(scores, "pair")
            .groupBy("part").agg(F.collect_list(F.struct("place", "count", "best")).alias("scores")))
    measured = (aligned.drop("documents").join(back, "part", "left").drop("part")
                .mapInArrow(_measure, "text_key string, " + ", ".join(f"{m} long" for m in MEASURES) + ", groups_sha256 string"))
    found = docs.select("id", key.alias("text_key")).join(measured, "text_key", "left")
    return found.select(F.col("id").alias(id_col), *(F.coalesce(m, F.lit(0)).alias(m) for m in MEASURES), F.coalesce("groups_sha256", F.lit("")).alias("groups_sha256"))


def alignment_report(spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """How the tokens of two public tokenizers match in every document; their files are in TOKENIZER_DIR unless given."""
    folder = tokenizer_dir or os.environ["TOKENIZER_DIR"]
    return align_tokens(spark.read.parquet(f"{data_dir}/documents.parquet"), os.path.join(folder, "byte_bpe_50k.json"), os.path.join(folder, "piece_bpe_32k.model"))
