"""The similarity join against a comparison of all pairs, on small texts made up for the test."""

import random

import pytest

from equitylake.llm import jaccard_join
from equitylake.llm.jaccard_join import similar_documents


def plain(rows, percent, width):
    sets = []
    for _, text in rows:
        words = "".join(c.lower() if c.isascii() else c for c in text or "").replace("\t", " ").split(" ")
        words = [w for w in words if w]
        sets.append({tuple(words[i : i + width]) for i in range(max(1, len(words) - width + 1))} if words else set())
    root, links = list(range(len(rows))), [0] * len(rows)
    for i, a in enumerate(sets):
        for j, b in enumerate(sets):
            if i != j and a and b and 100 * len(a & b) >= percent * len(a | b):
                links[i] += 1
                old, new = max(root[i], root[j]), min(root[i], root[j])
                root = [new if r == old else r for r in root]
    ids = {r: min((rows[i][0] for i in range(len(rows)) if root[i] == r and rows[i][0] is not None), default=None) for r in root}
    return sorted(((rows[i][0], len(sets[i]), ids[root[i]], links[i]) for i in range(len(rows))), key=str)


def made_up_rows(seed, families, members):
    """Families of texts that differ from their first one, or from each other, in a few words."""
    rng, texts = random.Random(seed), [None, "", " \t", "one", "One", "one two", "É a b", "é a b"]
    for _ in range(families):
        family = [[f"w{rng.randrange(300)}" for _ in range(rng.choice([9, 11, 14, 20, 30, 60, 150]))]]
        for _ in range(rng.randrange(members)):
            words = list(rng.choice(family))
            for _ in range(rng.randrange(4)):
                at = rng.randrange(len(words))
                words[at : at + rng.randrange(2)] = [f"W{rng.randrange(300)}"] * rng.randrange(2) or words[at : at + 1]
            family.append(words)
        texts += [" ".join(words) for words in family]
    rows = list(enumerate(texts, 10))
    return rows + [(None, texts[-1]), (None, "nobody"), rows[-2], (11, texts[20])]


@pytest.mark.parametrize("percent, width, chance, tile", [(90, 3, 0.25, 500), (90, 1, 0.9, 500), (80, 3, 0.01, 2), (60, 2, 0.6, 3)])
def test_equals_comparison_of_all_pairs(spark, monkeypatch, percent, width, chance, tile):
    monkeypatch.setattr(jaccard_join, "CHANCE", chance)
    monkeypatch.setattr(jaccard_join, "TILE", tile)
    rows = made_up_rows(percent + width, 25, 12)
    found = similar_documents(spark.createDataFrame(rows, "doc_id long, text string"), percent, width)
    assert sorted(map(tuple, found.collect()), key=str) == plain(rows, percent, width)


def test_signatures_meet():
    """Sets within the tolerance share a signature, whatever the cost model picks."""
    rng = random.Random(3)
    for rows in (1, 10**4, 10**9, 10**15):
        for _ in range(150):
            size = rng.randint(9, 400)
            a = jaccard_join.shingle_set(" ".join(f"x{i}" for i in range(size)), 1)
            gone = rng.randint(0, size // 10)
            more = jaccard_join.shingle_set(" ".join(f"y{i}" for i in range(rng.randint(0, size // 10 - gone))), 1)
            b = jaccard_join.np.unique(jaccard_join.np.concatenate([jaccard_join.np.array(rng.sample(list(a), size - gone), a.dtype), more]))
            common = len(jaccard_join.np.intersect1d(a, b))
            if 100 * common >= 90 * (len(a) + len(b) - common):
                assert len(jaccard_join.np.intersect1d(jaccard_join.signatures(a, 90, rows), jaccard_join.signatures(b, 90, rows))) or size == len(b) == common


def test_empty_table(spark):
    assert similar_documents(spark.createDataFrame([], "doc_id long, text string")).collect() == []
    with pytest.raises(ValueError):
        similar_documents(spark.createDataFrame([], "doc_id long, text string"), min_percent=100)
