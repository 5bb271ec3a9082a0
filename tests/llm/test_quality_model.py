import random

import numpy as np

from equitylake.llm.quality_model import FactorisationMachine, N_FEATURES, features, learn_quality, score_quality


def test_pair_sum_equals_all_pairs():
    rng = np.random.default_rng(1)
    machine = FactorisationMachine(0.1, rng.normal(size=N_FEATURES), rng.normal(size=(N_FEATURES, 4)))
    at, x = features("Some words, some MARKS!! 12", 20.0)
    pairs = sum(machine.factors[at[i]] @ machine.factors[at[j]] * x[i] * x[j] for i in range(len(at)) for j in range(i))
    want = 1 / (1 + np.exp(-(0.1 + machine.linear[at] @ x + pairs)))
    assert np.isclose(machine.scores([(at, x)])[0], want)


def made_up(i):
    rng = random.Random(i)
    words = [rng.choice(["lorem", "ipsum", "dolor", "sit", "amet", "elit", "magna"]) for _ in range(rng.randrange(5, 80))]
    return " ".join(words) if i % 3 else " ".join(w.upper() + "!!" for w in words)


def test_held_out_accuracy_and_odd_rows(spark):
    rows = [(i, made_up(i), float(len(made_up(i))), "clash") for i in range(600)]
    rows += [(1000, None, None, ""), (1001, "", -1.0, ""), (1002, "word " * 30_000, float("nan"), ""), (1003, "é\n" * 9, 1e300, "")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, n_chars double, score string")
    labels = spark.createDataFrame([(i, int(i % 3 > 0)) for i in range(300)] + [(301, None), (5000, 1)], "doc_id long, quality int")
    got = {r.doc_id: r for r in score_quality(docs, learn_quality(docs, labels, "quality"), 0.3).collect()}
    assert np.mean([got[i].predicted == int(i % 3 > 0) for i in range(300, 600)]) > 0.97
    assert all(0 <= r.score <= 1 for r in got.values()) and len(got) == 604


def test_nothing_to_learn(spark):
    docs = spark.createDataFrame([(1, "text", 4)], "doc_id long, text string, n_chars long")
    labels = spark.createDataFrame([], "doc_id long, quality int")
    model = learn_quality(docs, labels, "quality")
    assert abs(score_quality(docs, model, 0.3).first().score - 0.5) < 0.05
    assert score_quality(docs.limit(0), model, 0.3).count() == 0
