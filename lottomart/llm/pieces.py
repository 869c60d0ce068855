"""Encode texts into SentencePiece ids and back, many words at a time.

The distinct words of a batch are grouped by length and advance together as
rows of one numpy matrix. Unigram models take the Viterbi path: hashes of all
substrings are looked up among the sorted piece hashes, and vectorised maxima
store the back-pointers. BPE models have no such path, since their ids follow
from the order of merges; there each step merges the best pair of every word.
"""

from __future__ import annotations

import hashlib
import os
import re
from collections.abc import Iterator
from heapq import heapify, heappop, heappush

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from sentencepiece import sentencepiece_model_pb2

from lottomart.llm.text import mix, slices

SPACE = "▁"
WORD = re.compile(f"{SPACE}*[^{SPACE}]+|{SPACE}+")
UNKNOWN_PENALTY = 10.0
LONG_WORD = 256
NORMAL, UNKNOWN, BYTE, UNIGRAM = 1, 2, 6, 1


def _extend(codes: np.ndarray, letters: np.ndarray) -> np.ndarray:
    """Hashes of strings grown by one character."""
    return mix(codes * np.uint64(31) + letters.astype(np.uint64) + np.uint64(1))


class PieceEncoder:
    """The pieces of one model file that does not rewrite its input."""

    def __init__(self, path: str):
        model = sentencepiece_model_pb2.ModelProto()
        with open(path, "rb") as file:
            model.ParseFromString(file.read())
        if model.normalizer_spec.precompiled_charsmap or model.normalizer_spec.remove_extra_whitespaces or not model.normalizer_spec.add_dummy_prefix:
            raise ValueError("only models that keep texts as they are can be used")
        self.pieces = [p.piece for p in model.pieces]
        self.scores = np.array([p.score for p in model.pieces])
        self.unigram = model.trainer_spec.model_type == UNIGRAM
        self.unknown = next(i for i, p in enumerate(model.pieces) if p.type == UNKNOWN)
        bytes_at = [i for i, p in enumerate(model.pieces) if p.type == BYTE]
        self.bytes = np.array(bytes_at) if len(bytes_at) == 256 else None
        normal = {p.piece: i for i, p in enumerate(model.pieces) if p.type == NORMAL}
        self.longest = max(map(len, normal))
        self.letters = {ord(p): i for p, i in normal.items() if len(p) == 1}
        if self.unigram:
            codes = np.array([self._code(p) for p in normal], np.uint64)
            order = np.argsort(codes)
            self.keys, self.values = codes[order], np.array(list(normal.values()))[order]
        else:
            merges = [(self._part(p[:cut], normal), self._part(p[cut:], normal), i) for p, i in normal.items() for cut in range(1, len(p))]
            table = np.array([(a << 32 | b, i) for a, b, i in merges if a is not None and b is not None])
            table = table[np.argsort(table[:, 0])]
            self.keys, self.values = table[:, 0].copy(), table[:, 1].copy()
            self.merges = dict(table.tolist())
        self.output = [b"" if p.type not in (NORMAL, BYTE) else bytes([int(p.piece[3:5], 16)]) if p.type == BYTE else p.piece.replace(SPACE, " ").encode()
                       for p in model.pieces]

    def _part(self, text: str, normal: dict[str, int]) -> int | None:
        """A piece's id; characters that are no piece can still merge and get ids above all pieces."""
        return normal.get(text, len(self.pieces) + ord(text) if len(text) == 1 else None)

    @staticmethod
    def _code(piece: str) -> np.uint64:
        code = np.zeros(1, np.uint64)
        for letter in piece:
            code = _extend(code, np.array([ord(letter)]))
        return code[0]

    def _find(self, keys: np.ndarray) -> np.ndarray:
        """Ids by key, -1 where there is none."""
        place = np.minimum(np.searchsorted(self.keys, keys), len(self.keys) - 1)
        return np.where(self.keys[place] == keys, self.values[place], -1)

    def _symbols(self, letters: np.ndarray) -> np.ndarray:
        distinct, which = np.unique(letters, return_inverse=True)
        return np.array([self.letters.get(c, len(self.pieces) + c) for c in distinct.tolist()])[which].reshape(letters.shape)

    def _merge(self, letters: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """(rows, ids) of equally long words by byte-pair merges; all ids of a row end up side by side."""
        symbols, rows = self._symbols(letters), np.arange(len(letters))
        merged = self._find(symbols[:, :-1] << 32 | symbols[:, 1:])
        while len(rows):
            score = np.where(merged >= 0, self.scores[merged], -np.inf)
            best = score.argmax(1) if symbols.shape[1] > 1 else np.zeros(len(rows), np.int64)
            going = merged[np.arange(len(rows)), best] >= 0 if symbols.shape[1] > 1 else np.zeros(len(rows), bool)
            yield rows[~going], symbols[~going]
            rows, symbols, merged, best = rows[going], symbols[going], merged[going], best[going]
            if not len(rows):
                break
            at = np.arange(len(rows))
            symbols[at, best] = merged[at, best]
            keep = np.ones(symbols.shape, bool)
            keep[at, best + 1] = False
            symbols = symbols[keep].reshape(len(rows), -1)
            merged = merged[keep[:, 1:]].reshape(len(rows), -1)  # then the pairs on both sides of the new piece
            for side in (best - 1, best):
                near = np.flatnonzero((side >= 0) & (side < merged.shape[1]))
                merged[near, side[near]] = self._find(symbols[near, side[near]] << 32 | symbols[near, side[near] + 1])

    def _merge_long(self, letters: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """As ``_merge``, word by word: a heap gives the next pair, so time grows with the length and not its square."""
        for row, symbols in enumerate(self._symbols(letters)):
            n = len(symbols)
            found = self._find(symbols[:-1] << 32 | symbols[1:])
            at = np.flatnonzero(found >= 0)
            ids, after, before = symbols.tolist(), list(range(1, n + 1)), list(range(-1, n - 1))
            heap = list(zip((-self.scores[found[at]]).tolist(), at.tolist(), symbols[at].tolist(), symbols[at + 1].tolist(), found[at].tolist(), strict=True))
            heapify(heap)
            while heap:
                _, left, first, second, piece = heappop(heap)
                right = after[left]
                if ids[left] != first or right == n or ids[right] != second:
                    continue  # one of the two has been merged since
                ids[left], ids[right], after[left] = piece, -1, after[right]
                if after[right] < n:
                    before[after[right]] = left
                for a, b in ((before[left], left), (left, after[left])):
                    if a >= 0 and b < n:
                        merged = self.merges.get(ids[a] << 32 | ids[b])
                        if merged is not None:
                            heappush(heap, (-self.scores[merged], a, ids[a], ids[b], merged))
            yield np.array([row]), np.array([[i for i in ids if i >= 0]])

    def _viterbi(self, letters: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """(rows, ids) of equally long words by the best-scoring path."""
        n, length = letters.shape
        best, back, piece = np.full((length + 1, n), -np.inf), np.zeros((length + 1, n), np.int64), np.zeros((length + 1, n), np.int64)
        best[0] = 0
        worst, single = self.scores[self.values].min() - UNKNOWN_PENALTY, self._symbols(letters)
        for start in range(length):
            code = np.zeros(n, np.uint64)
            for end in range(start + 1, min(length, start + self.longest) + 1):
                code = _extend(code, letters[:, end - 1])
                found = self._find(code)
                score = np.where(found >= 0, self.scores[found], worst if end == start + 1 else -np.inf) + best[start]
                better = score > best[end]
                best[end], back[end] = np.where(better, score, best[end]), np.where(better, start, back[end])
                piece[end] = np.where(better, np.where(found >= 0, found, single[:, start]), piece[end])
        path, at, rows = np.full((n, length), -1), np.full(n, length), np.arange(n)
        for place in range(length - 1, -1, -1):
            live = at > 0
            path[live, place] = piece[at[live], rows[live]]
            at = np.where(live, back[at, rows], 0)
        sizes = (path >= 0).sum(1)
        for size in np.unique(sizes):
            yield np.flatnonzero(sizes == size), path[sizes == size][:, length - size :]

    def encode_words(self, words: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """Ids of all words end to end, and the n + 1 offsets of the words."""
        lengths = np.fromiter(map(len, words), np.int64, len(words))
        sizes, parts = np.zeros(len(words), np.int64), []
        for length in np.unique(lengths):
            chosen = np.flatnonzero(lengths == length)
            letters = np.frombuffer("".join([words[i] for i in chosen.tolist()]).encode("utf-32-le"), np.uint32).reshape(-1, length).astype(np.int64)
            for rows, ids in (self._viterbi if self.unigram else self._merge if length < LONG_WORD else self._merge_long)(letters):
                sizes[chosen[rows]] = ids.shape[1]
                parts.append((chosen[rows], ids))
        offsets = np.concatenate([[0], np.cumsum(sizes)])
        flat = np.zeros(offsets[-1], np.int64)
        for rows, ids in parts:
            flat[offsets[rows][:, None] + np.arange(ids.shape[1])] = ids
        odd = np.flatnonzero(flat >= len(self.pieces))
        if len(odd):  # characters without a piece: their bytes, or the unknown piece
            spelled = [chr(c).encode("utf-8") if self.bytes is not None else b"?" for c in (flat[odd] - len(self.pieces)).tolist()]
            times = np.ones(len(flat), np.int64)
            times[odd] = list(map(len, spelled))
            bounds = np.concatenate([[0], np.cumsum(times)])
            is_odd = np.zeros(len(flat), bool)
            is_odd[odd] = True
            flat = np.repeat(flat, times)
            flat[np.repeat(is_odd, times)] = self.bytes[np.frombuffer(b"".join(spelled), np.uint8)] if self.bytes is not None else self.unknown
            offsets = bounds[offsets]
        return flat, offsets

    def encode(self, texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """Ids of all texts end to end, and the n + 1 offsets of the texts."""
        index: dict[str, int] = {}
        tokens, counts = [], []
        for text in texts:
            words = WORD.findall(SPACE + text.replace(" ", SPACE)) if text else []
            tokens += [index.setdefault(word, len(index)) for word in words]
            counts.append(len(words))
        ids, offsets = self.encode_words(list(index))
        token = np.array(tokens, np.int64)
        sizes = np.diff(offsets)[token]
        ends = np.concatenate([[0], np.cumsum(sizes)])
        return ids[np.arange(ends[-1]) - np.repeat(ends[:-1] - offsets[token], sizes)], ends[np.concatenate([[0], np.cumsum(counts)]).astype(np.int64)]

    def decode(self, ids: list[int]) -> str:
        """The text of a sequence of ids."""
        return b"".join(map(self.output.__getitem__, ids)).decode(errors="replace")[1:]

    def __call__(self, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, "text", 1 << 22):
            texts = [text or "" for text in batch.column("text").to_pylist()]
            ids, ends = self.encode(texts)
            same = [hashlib.sha256(self.decode(ids[a:b].tolist()).encode()).hexdigest() for a, b in zip(ends[:-1], ends[1:], strict=True)]
            yield pa.RecordBatch.from_arrays(
                [batch.column("id"), pa.array(np.diff(ends)), pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(ids, pa.int32())), pa.array(same)],
                ["id", "n_tokens", "token_ids", "decoded_sha256"])


def encode_texts(docs: DataFrame, model_path: str, *, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per input row: id, n_tokens, token_ids and the digest of the text decoded from them.

    The driver reads the model file. Empty and null texts have no tokens.
    """
    encoded = docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).alias("text")).mapInArrow(
        PieceEncoder(model_path), "id long, n_tokens long, token_ids array<int>, decoded_sha256 string")
    return encoded.withColumnRenamed("id", id_col)


def encoding_report(spark: SparkSession, data_dir: str, model_path: str | None = None) -> DataFrame:
    """Token ids of every document; the model is piece_bpe_32k.model in the folder TOKENIZER_DIR unless given."""
    path = model_path or os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    return encode_texts(spark.read.parquet(f"{data_dir}/documents.parquet"), path)
