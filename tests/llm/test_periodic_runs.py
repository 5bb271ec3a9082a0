"""Periodic runs against a direct search of every period, on small texts made up for the test."""

import random

import pytest

from equitylake.llm import periodic_runs
from equitylake.llm.periodic_runs import find_periodic_runs


def plain(words, min_length=6, min_repeats=4):
    found = []
    for period in range(1, len(words) // min_repeats + 1):
        at = 0
        while at + period < len(words):
            start = at
            while at + period < len(words) and words[at] == words[at + period]:
                at += 1
            run = words[start : at + period]
            if len(run) >= max(min_length, min_repeats * period) and not any(run[p:] == run[:-p] for p in range(1, period)):
                found.append((start, len(run), period))
            at = max(at, start + 1)
    return sorted(found, key=lambda run: (run[0], run[2]))


def made_up_text(rng):
    vocabulary = [f"w{i}" for i in range(rng.choice([1, 2, 2, 3, 40]))]
    words = [rng.choice(vocabulary) for _ in range(rng.randint(0, 70))]
    for _ in range(rng.randint(0, 3)):
        unit = [rng.choice(vocabulary) for _ in range(rng.randint(1, 20))]
        at = rng.randint(0, len(words))
        words[at:at] = (unit * 9)[: rng.randint(1, len(unit) * 9)]
    return words


@pytest.mark.parametrize("block_words", [50, 1 << 17])
def test_equals_direct_search(spark, monkeypatch, block_words):
    monkeypatch.setattr(periodic_runs, "BLOCK_WORDS", block_words)
    rng = random.Random(block_words)
    texts = {i: made_up_text(rng) for i in range(300)} | {300: ["deep", "well"] * 3000 + ["end"], 301: [f"n{i}" for i in range(700)] * 5}
    rows = [(i, rng.choice([" ", "\n\t "]).join(words), "clash") for i, words in texts.items()]
    found = find_periodic_runs(spark.createDataFrame(rows, "doc_id long, text string, runs string")).collect()
    assert len(found) == len(rows)
    for row in found:
        words = texts[row["doc_id"]]
        runs = [tuple(run) for run in row["runs"]]
        assert runs == ([(0, 6000, 2)] if row["doc_id"] == 300 else [(0, 3500, 700)] if row["doc_id"] == 301 else plain(words))
        gone = {i for start, length, period in runs for i in range(start + period, start + length)}
        assert row["collapsed_text"] == " ".join(w for i, w in enumerate(words) if i not in gone)


def test_odd_rows(spark):
    schema = "doc_id long, text string"
    assert find_periodic_runs(spark.createDataFrame([], schema)).collect() == []
    rows = [(1, None), (2, ""), (3, " \n"), (None, "a a a a a a"), (None, "a a a a a a"), (4, "É é É é")]
    found = find_periodic_runs(spark.createDataFrame(rows, schema)).collect()
    assert [len(r["runs"]) for r in found] == [0, 0, 0, 1, 1, 0]
    assert [r["collapsed_text"] for r in found] == ["", "", "", "a", "a", "É é É é"]
    with pytest.raises(ValueError):
        find_periodic_runs(spark.createDataFrame(rows, schema), min_repeats=2)
