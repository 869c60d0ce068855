"""Repeated strings and passages and near-copies against brute force on small documents."""

import hashlib
import random
import re
from itertools import combinations

import pyarrow as pa

from lottomart.llm import near_duplicates
from lottomart.llm.byte_repeats import drop_repeated_bytes, remove_repeated_bytes
from lottomart.llm.near_duplicates import _compare, drop_near_duplicates, near_duplicate_groups
from lottomart.llm.passage_repeats import SuffixAutomaton, remove_repeated_passages


def test_repeated_bytes(docs, texts):
    seen, want = set(), {}
    for i in sorted(texts):
        data = (texts[i] or "").encode()
        gone = bytearray(len(data))
        for at in range(len(data) - 99):
            if data[at : at + 100] in seen:
                gone[at : at + 100] = b"\1" * 100
            seen.add(data[at : at + 100])
        kept = bytes(b for b, g in zip(data, gone) if not g)
        want[i] = (len(data), sum(gone), len(re.findall(b"\1+", bytes(gone))), hashlib.sha256(kept).hexdigest())
    got = {r.doc_id: (r.n_bytes, r.n_removed, r.n_spans, r.kept_sha256) for r in remove_repeated_bytes(docs).collect()}
    assert got == want
    assert sum(w[1] for w in want.values()) > 1000


def test_repeated_passages(docs, texts):
    first, want = {}, {}
    for i in sorted(texts):
        words = (texts[i] or "").encode().split()
        gone = [False] * len(words)
        for at in range(len(words) - 49):
            if first.setdefault(tuple(words[at : at + 50]), i) < i:
                gone[at : at + 50] = [True] * 50
        kept = b" ".join(w for w, g in zip(words, gone) if not g)
        want[i] = (len(words), sum(gone), hashlib.sha256(kept).hexdigest())
    got = {r.doc_id: (r.n_words, r.n_removed, r.kept_sha256) for r in remove_repeated_passages(docs).collect()}
    assert got == want
    assert sum(w[1] for w in want.values()) > 100


def test_automaton_finds_first_owner():
    automaton = SuffixAutomaton()
    automaton.add([1, 2, 3, 1, 2, 4], 5)
    automaton.add([9, 1, 2, 4], 7)
    assert automaton.matches([1, 2, 4, 9, 1], 2, 6) == [True, True, False, False]
    assert automaton.matches([1, 2, 4, 9, 1], 2, 8) == [True, True, False, True]
    assert automaton.matches([1, 2], 2, 5) == [False]


def test_near_duplicates(docs, texts):
    def shingles(text):
        words = (text or "").lower().split()
        return {tuple(words[i : i + 5]) for i in range(len(words) - 4)} or ({tuple(words)} if words else set())
    sets, root = {i: shingles(t) for i, t in texts.items()}, {i: i for i in texts}
    for _ in range(len(texts)):
        old = dict(root)
        for i in sets:
            for j in sets:
                if i < j and sets[i] and 100 * len(sets[i] & sets[j]) >= 85 * len(sets[i] | sets[j]):
                    root[i] = root[j] = min(root[i], root[j])
        if old == root:
            break
    got = {r.doc_id: (r.n_shingles, r.component_id) for r in near_duplicate_groups(docs, percent=85).collect()}
    assert got == {i: (len(sets[i]), root[i]) for i in texts}
    assert len(set(root.values())) < len(texts) - 10


def test_texts_that_lack_the_same_part_of_the_centre_meet_again():
    common = " ".join(f"w{i}" for i in range(160))
    centre, a, b = (common + "".join(f" {end}{i}" for i in range(n)) for end, n in (("c", 22), ("a", 12), ("b", 12)))
    batch = pa.record_batch([pa.array([2, 3]), pa.array([1, 1]), pa.array([a, b]), pa.array([centre, centre])], ["node", "hub", "text", "hub_text"])
    (result,) = _compare(85)(iter([batch]))
    first, second = result.column("rest").to_pylist()
    assert result.column("linked").to_pylist() == [False, False] and set(first) & set(second)


def test_families_of_related_texts(spark):
    """Made-up texts that each join 8 of the same 12 passages, so many are candidates and few are linked."""
    rng = random.Random(7)
    passages = [" ".join(rng.choices([f"w{i}" for i in range(3000)], k=rng.randint(15, 60))) for _ in range(12)]
    texts = [" ".join(rng.sample(passages, 8)) for _ in range(500)]
    sets = [{tuple(text.split()[i : i + 5]) for i in range(len(text.split()) - 4)} for text in texts]
    root = list(range(len(texts)))
    links = [(i, j) for i, j in combinations(root, 2) if 100 * len(sets[i] & sets[j]) >= 85 * len(sets[i] | sets[j])]
    old = None
    while old != root:
        old = root.copy()
        for i, j in links:
            root[i] = root[j] = min(root[i], root[j])
    table = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    assert {r.doc_id: r.component_id for r in near_duplicate_groups(table, percent=85).collect()} == dict(enumerate(root))
    assert 10 < len(links) < 5000


def test_large_groups_lose_no_links(spark, monkeypatch):
    """Made-up texts of which most share most passages; only groups of up to 24 are compared text by text here."""
    monkeypatch.setattr(near_duplicates, "BLOCK", 24)
    rng = random.Random(3)
    passages = [" ".join(f"p{i}w{j}" for j in range(12)) for i in range(12)]
    texts = sorted({" ".join(p for p in passages if rng.random() < 0.7) for _ in range(90)})
    sets = [{tuple(text.split()[i : i + 5]) for i in range(len(text.split()) - 4)} for text in texts]
    root, old = list(range(len(texts))), None
    while old != root:
        old = root.copy()
        for i, j in combinations(range(len(texts)), 2):
            if 100 * len(sets[i] & sets[j]) >= 85 * len(sets[i] | sets[j]):
                root[i] = root[j] = min(root[i], root[j])
    table = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    assert {r.doc_id: r.component_id for r in near_duplicate_groups(table, percent=85).collect()} == dict(enumerate(root))
    assert 10 < len(set(root)) < len(texts) - 5


def test_odd_and_empty_tables(odd, empty):
    for clean in (drop_repeated_bytes, drop_near_duplicates):
        assert clean(empty).collect() == []
        assert clean(odd).schema.names == odd.schema.names
    assert drop_repeated_bytes(odd).count() >= 5
    assert drop_near_duplicates(odd).count() == 6
    assert remove_repeated_passages(odd).count() == 6
