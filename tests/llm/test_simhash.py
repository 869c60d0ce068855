"""SimHash groups against fingerprints and links worked out one bit and one pair at a time."""

import random

import xxhash

from lottomart.llm.simhash import close_fingerprints, fingerprint, simhash_groups


def plain_fingerprint(text):
    words = (text or "").encode().lower().split()
    shingles = [b" ".join(words[i : i + 3]) for i in range(len(words) - 2)] or ([b" ".join(words)] if words else [])
    hashes = [xxhash.xxh64_intdigest(s, 42) for s in shingles]
    return sum(1 << bit for bit in range(64) if 2 * sum(h >> bit & 1 for h in hashes) > len(hashes))


def components(codes):
    root = {i: i for i in codes}
    for _ in codes:
        old = dict(root)
        for i in codes:
            for j in codes:
                if (codes[i] ^ codes[j]).bit_count() <= 2:
                    root[i] = root[j] = min(root[i], root[j])
        if old == root:
            return root


def test_groups(docs, texts):
    codes = {i: plain_fingerprint(t) for i, t in texts.items()}
    root = components(codes)
    got = {r.doc_id: (r.fingerprint, r.component_id) for r in simhash_groups(docs).collect()}
    assert got == {i: (f"{codes[i]:016x}", root[i]) for i in texts}
    assert len(set(root.values())) < len(texts)


def test_long_text():
    text = " ".join(random.Random(1).choices("abcdé", k=140_000))
    assert fingerprint(text) % (1 << 64) == plain_fingerprint(text)


def test_links_join_all_close_values(spark):
    rng = random.Random(2)
    centres = [rng.getrandbits(64) for _ in range(20)]
    values = {c ^ sum(1 << b for b in rng.sample(range(64), rng.randrange(4))) for c in centres for _ in range(20)}
    values |= {centres[0] ^ 1 << b for b in range(64)}
    codes = dict(enumerate(sorted(values)))
    signed = [(v - (1 << 64) if v >> 63 else v,) for v in codes.values()]
    links = [(r.a % (1 << 64), r.b % (1 << 64)) for r in close_fingerprints(spark.createDataFrame(signed, "fingerprint long")).collect()]
    assert all((a ^ b).bit_count() in (1, 2) for a, b in links)
    place, root = {v: i for i, v in codes.items()}, {i: i for i in codes}
    for _ in codes:
        for a, b in links:
            root[place[a]] = root[place[b]] = min(root[place[a]], root[place[b]])
    assert root == components(codes)


def test_odd_rows(odd, empty):
    assert simhash_groups(empty).collect() == []
    got = sorted((r.doc_id or 0, r.fingerprint, r.component_id) for r in simhash_groups(odd).where("doc_id is not null").collect())
    assert [(i, c) for i, _, c in got] == [(1, 1), (1, 1), (2, 2), (2, 2)]
    assert [r.component_id for r in simhash_groups(odd).where("doc_id is null").collect()] == [None, None]
