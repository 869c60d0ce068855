"""Token alignment against a plain pass over every text and every pair of tokens."""

import hashlib
import os
from bisect import bisect_left
from collections import Counter
from itertools import accumulate, product

import pyarrow as pa
import pytest
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from lottomart.llm.alignment import Aligner, align_tokens, byte_vocabulary, piece_bytes


@pytest.fixture(scope="module")
def paths():
    return [os.path.join(os.environ["TOKENIZER_DIR"], name) for name in ("byte_bpe_50k.json", "piece_bpe_32k.model")]


def plain_alignment(texts, paths):
    first, second = Tokenizer.from_file(paths[0]), SentencePieceProcessor(model_file=paths[1])
    first.encode_special_tokens = True
    spelled = {i: token for token, i in byte_vocabulary(paths[0]).items()}, piece_bytes(second)
    groups, links = {}, {}
    for key, text in texts.items():
        ids = first.encode(f" {text}", add_special_tokens=False).ids, second.encode(text or "")
        if text and all(b"".join(names[i] for i in own) == f" {text}".encode() for names, own in zip(spelled, ids, strict=True)):
            ends = [list(accumulate(len(names[i]) for i in own)) for names, own in zip(spelled, ids, strict=True)]
            cuts = sorted({*ends[0]} & {*ends[1]})
            groups[key] = [([], []) for _ in cuts]
            for side in (0, 1):
                for i, end in zip(ids[side], ends[side], strict=True):
                    groups[key][bisect_left(cuts, end)][side].append(i)
            links[key] = Counter(pair for group in groups[key] for pair in product(*group))
    counts = Counter(pair for own in links.values() for pair in own)
    highest = {a: max(n for (b, _), n in counts.items() if a == b) for a, _ in counts}
    result = dict.fromkeys(texts, (0, 0, 0, 0, 0, 0, ""))
    for key, own in links.items():
        shown = ";".join("|".join(",".join(map(str, side)) for side in group) for group in groups[key])
        result[key] = (*(sum(len(group[side]) for group in groups[key]) for side in (0, 1)), len(groups[key]), own.total(),
                       sum(n for pair, n in own.items() if counts[pair] == highest[pair[0]]), sum(n * counts[pair] for pair, n in own.items()),
                       hashlib.sha256(shown.encode()).hexdigest())
    return result


def test_alignment(spark, texts, paths):
    odd = ["<|endoftext|> and </s>", "a ▁ b", "  \n", "\x00\x01", "日本語𠀀🙂" * 50, "a" * 5000, " " * 3000, "Same text again", "Same text again", None, ""]
    texts = texts | {1000 + i: text for i, text in enumerate(odd)}
    table = spark.createDataFrame([(i, t, 1, "x") for i, t in texts.items()], "doc_id long, text string, copies int, text_key string").repartition(5)
    got = {r.doc_id: tuple(r)[1:] for r in align_tokens(table, *paths).collect()}
    assert got == plain_alignment(texts, paths)
    assert got[1001] == (0, 0, 0, 0, 0, 0, "") and got[1007] == got[1008] != got[1001]


def test_odd_rows(odd, empty, paths):
    assert align_tokens(empty, *paths).collect() == []
    got = align_tokens(odd, *paths).collect()
    assert len(got) == 6 and sum(r.n_a == 0 for r in got) == 1


def test_a_last_space_is_a_token(spark, paths):
    texts = {1: "one two ", 2: "one two", 3: " ", 4: "a\n "}
    got = align_tokens(spark.createDataFrame([*texts.items()], "doc_id long, text string"), *paths).collect()
    assert {r.doc_id: tuple(r)[1:] for r in got} == plain_alignment(texts, paths)
    assert all(r.n_a and r.n_b for r in got)


def test_a_task_aligns_few_megabytes_at_a_time(paths, monkeypatch):
    held = []
    monkeypatch.setattr(Aligner, "align", lambda self, keys, copies, texts: held.append(sum(map(len, texts))))
    batch = pa.RecordBatch.from_arrays([pa.array(map(str, range(600))), pa.array(["made up text " * 1000] * 600), pa.array([1] * 600)], ["text_key", "text", "copies"])
    assert len([*Aligner(*paths)([batch])]) == len(held)
    assert sum(held) == 600 * 13000 and max(held) <= 2 << 20
