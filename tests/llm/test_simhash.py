import random

import numpy as np
import xxhash

from equitylake.llm.simhash import connected_components, fingerprint, fingerprint_links, link_buckets, near_duplicates


def plain_fingerprint(text, width=3):
    words = [w for w in "".join(chr(ord(c) + 32) if "A" <= c <= "Z" else c for c in text).translate(dict.fromkeys(range(9, 14), " ")).split(" ") if w]
    shingles = [" ".join(words[i : i + width]) for i in range(max(1, len(words) - width + 1))] if words else []
    hashes = [xxhash.xxh64_intdigest(s.encode(), 42) for s in shingles]
    value = sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))
    return value - 2**64 if value >= 2**63 else value


def components(values, radius):
    root = {v: v for v in values}

    def find(x):
        while root[x] != x:
            x = root[x]
        return x

    for a in values:
        for b in values:
            if a < b and bin((a ^ b) & 2**64 - 1).count("1") <= radius:
                a_, b_ = find(a), find(b)
                root[max(a_, b_)] = min(a_, b_)
    return {v: find(v) for v in values}


def scattered(n, seed):
    """Fingerprints in chains of one to three flipped bits."""
    rng, out = random.Random(seed), [0, -1]
    while len(out) < n:
        value = rng.choice(out) if rng.random() < 0.8 else rng.getrandbits(64) - 2**63
        for _ in range(rng.randint(1, 3)):
            bit = value & 2**64 - 1 ^ 1 << rng.randrange(64)
            value = bit - 2**64 if bit >= 2**63 else bit
        out.append(value)
    return sorted(set(out))


def test_fingerprints():
    for text in ["", " \t", "One", "one two", "One two three", "A b c d É é a b " * 50, "word " * 60_001, "x\x0by z\x1cw q"]:
        assert fingerprint(text, 3) == plain_fingerprint(text)


def test_all_links_are_found(spark):
    values = scattered(700, 1)
    links = fingerprint_links(spark.createDataFrame([(v,) for v in values], "fp long"), 2)
    got = {v: v for v in values} | {r.node: r.root for r in connected_components(links).collect()}
    assert got == components(values, 2)


def test_bucket_of_many_fingerprints():
    rng = np.random.default_rng(3)
    values = np.unique(rng.integers(0, 2**16, 3000)).astype(np.int64)
    links = link_buckets([values, values[:2] + 2**40], 2)
    want = components(values.tolist(), 2)
    got = {v: v for v in values.tolist()} | {a: b for a, b in links if a < 2**40}
    assert len(set(got.values())) == len(set(want.values()))


def test_documents(spark):
    text = "the quick brown fox jumps over the lazy dog and runs far away from here today " * 9
    rows = [(4, text), (2, text.upper()), (9, text + "again"), (3, None), (8, " "), (5, "something else"), (None, "no id at all"), (7, text), (7, text)]
    got = near_duplicates(spark.createDataFrame([(*r, "clash") for r in rows], "doc_id long, text string, fp string"))
    by_id = {r.doc_id: (r.fingerprint, r.component_id) for r in got.collect()}
    assert got.count() == len(rows)
    assert by_id[3] == by_id[8] == ("0" * 16, 3)
    assert by_id[4][1] == by_id[2][1] == by_id[7][1] == 2
    assert by_id[5][1] == 5 and by_id[None][1] is None
    assert near_duplicates(got.select("doc_id", "fingerprint").limit(0), text_col="fingerprint").count() == 0
