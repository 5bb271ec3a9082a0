from collections import Counter

import numpy as np
import pytest

from equitylake.llm.source_mixing import draw_mix, plan_mix, source_targets, split_quotas


def test_targets():
    got = source_targets({"b": 100, None: 10, "a": 1000, "c": 0}, (3, 1, 2), 1.5, 2.0)
    assert list(got) == ["a", "b", "c", None]
    assert got["b"] == 200 and got[None] == 20 and got["c"] == 0 and got["a"] == pytest.approx(1665 - 220)
    assert source_targets({}, (3, 1, 2), 1.5, 2.0) == {}


def test_tree_keeps_quotas():
    quotas = np.array([1000, 0, 37])
    parts = split_quotas(quotas, 7, np.random.default_rng(1))
    assert (parts.sum(0) == quotas).all() and (parts >= 0).all() and np.ptp(parts.sum(1)) <= 2


@pytest.fixture(scope="module")
def docs(spark):
    rows = [(i, "w " * (i % 17) + ("x\x0b" * 4000 if i == 50 else ""), "hot" if i % 3 else f"s{i % 4}", "clash") for i in range(900)]
    rows += [(1000, None, None, ""), (1001, "one two", None, ""), (1001, "one two", None, "")]
    return spark.createDataFrame(rows, "doc_id long, text string, source string, mix_size string")


def test_mix_meets_its_targets(docs):
    got = plan_mix(docs, shards=5).toPandas()
    assert len(got) == 903 and (got.mix_taken <= 2 * got.mix_size).all()
    by_source = got.groupby("source", dropna=False).agg({"mix_taken": "sum", "mix_target": "first", "mix_source_size": "first", "mix_size": "sum"})
    largest = got.groupby("source", dropna=False).mix_size.max()
    assert ((by_source.mix_taken - by_source.mix_target).abs() <= largest / 2 + 1).all()
    assert (got.mix_taken % got.mix_size.clip(lower=1) == 0).all()
    assert (by_source.mix_source_size == by_source.mix_size).all()
    assert by_source.mix_target.sum() == pytest.approx(1.5 * got.mix_size.sum())
    again = plan_mix(docs.repartition(7), shards=5).toPandas()
    key = ["doc_id", "mix_taken"]
    assert got[key].sort_values(key).values.tolist() == again[key].sort_values(key).values.tolist()


def test_drawn_rows_hold_the_taken_words(docs):
    planned = plan_mix(docs, shards=5)
    taken, texts = Counter(), {r.doc_id: r.text for r in docs.collect()}
    for r in draw_mix(planned).collect():
        assert r.text == texts[r.doc_id]
        taken[r.doc_id] += len(r.text.split())
    want = Counter()
    for r in planned.collect():
        want[r.doc_id] += r.mix_taken
    assert +taken == +want


def test_empty_table(docs):
    assert draw_mix(plan_mix(docs.limit(0))).count() == 0
