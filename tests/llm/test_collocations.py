"""Collocations against a plain count of all phrases, on small texts made up for the test."""

import random
import re
from collections import Counter

from equitylake.llm.collocations import find_collocations

SCHEMA = "doc_id long, text string, lang string, phrase string"


def plain(rows, max_words, min_count, percent, top):
    found = []
    for lang in {row[2] or "und" for row in rows}:
        f, n = Counter(), 0
        for _, text, own, _ in rows:
            if (own or "und") != lang:
                continue
            for piece in re.split("[.,;:!?\n-\r]", re.sub("[A-Z]", lambda c: c[0].lower(), text or "")):
                words = re.findall("[^ \t]+", piece)
                n += len(words)
                f.update(tuple(words[i : i + k]) for k in range(1, max_words + 1) for i in range(len(words) - k + 1))
        frequent = {p for p, a in f.items() if len(p) > 1 and a >= min_count}
        kept = []
        for p in frequent:
            longer = [q for q in frequent if len(q) > len(p) and any(q[i : i + len(p)] == p for i in range(len(q)))]
            if any(100 * f[q] >= percent * f[p] for q in longer):
                continue
            score, k = min((1000 * f[p] * n // (f[p[:k]] * f[p[k:]]), k) for k in range(1, len(p)))
            kept.append((-score, -f[p], " ".join(p).encode(), f[p[:k]], f[p[k:]]))
        for rank, (score, a, phrase, l, r) in enumerate(sorted(kept)[:top], 1):
            found.append((lang, rank, phrase.decode(), -a, l, r, n, -score))
    return sorted(found)


def made_up_rows(seed, docs):
    rng = random.Random(seed)
    words = ["the", "The", "of", "é", "É", "a b", "x\x00y", "\x1c", "\u00a0", "New York", "to be or not", "kick the bucket", "z"]
    rows = []
    for i in range(docs):
        text = "".join(rng.choice(words) + rng.choice([" ", " ", "  ", "\t", ", ", ".", "\n", "\x0b"]) for _ in range(rng.randint(0, 60)))
        rows.append((i, text, rng.choice(["en", "en", "en", "de", None, "und"]), "clash"))
    return rows + [(docs, None, "en", None), (docs + 1, "", None, None)] + rows[:3]


def test_equals_plain_count(spark, monkeypatch):
    for seed, block, percent in [(1, 16_000_000, 100), (2, 300, 100), (3, 300, 70)]:
        monkeypatch.setattr("equitylake.llm.collocations.BLOCK_BYTES", block)
        rows = made_up_rows(seed, 60)
        got = find_collocations(spark.createDataFrame(rows, SCHEMA).repartition(3), 5, 5, percent, 12)
        assert sorted(map(tuple, got.collect())) == plain(rows, 5, 5, percent, 12)


def test_nothing_frequent(spark):
    assert find_collocations(spark.createDataFrame([], SCHEMA)).collect() == []
    assert find_collocations(spark.createDataFrame([(1, "one two", None, "")], SCHEMA)).collect() == []
