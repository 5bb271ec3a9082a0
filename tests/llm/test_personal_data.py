"""All addresses, numbers and credentials here are made up for the tests."""

import hashlib
import random
import re

import numpy as np
import pytest

from equitylake.llm.labelled_words import labelled_lines
from equitylake.llm.personal_data import LABELS, chain_labels, find_personal_data, passes_luhn, pattern_spans, train_tagger, viterbi

PLAIN = {
    "email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
    "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
    "card": r"[0-9]([\x20-]?[0-9])+",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}


def plain_spans(text):
    out = []
    for kind, pattern in PLAIN.items():
        for m in re.finditer(pattern, text):
            digits = re.sub("[^0-9]", "", m[0])
            fits = {
                "email": True, "ip": kind == "ip" and max(map(int, m[0].split("."))) <= 255 if kind == "ip" else False,
                "card": 16 <= len(digits) <= 19 and passes_luhn(digits), "phone": 8 <= len(digits) <= 15,
            }[kind]
            if fits:
                out.append((kind, *m.span()))
    return out


def test_patterns_equal_plain_search():
    rng, found = random.Random(2), 0
    for _ in range(4000):
        pieces = ["a", "b.c", "@", ".", "1", "25", "255.", "256", "+", "+1", " ", "-", "(", ")", "4111 1111 1111 1111", "4111111111111111", "é", "10.0.0.1", "00"]
        text = "".join(rng.choice(pieces) for _ in range(rng.randrange(14)))
        assert pattern_spans(text) == plain_spans(text), text
        found += len(plain_spans(text))
    assert found > 1000


def test_long_runs_take_linear_time():
    for text in ("a" * 300_000 + "@", "1" * 300_000, "@" * 300_000, "+1" + "(" * 300_000, "1." * 150_000):
        assert isinstance(pattern_spans(text), list)


def test_viterbi_finds_the_best_path():
    rng = np.random.default_rng(1)
    scores, moves = rng.normal(size=(4, 3, 3)), rng.normal(size=(3, 3))
    paths = np.array(np.meshgrid(*[range(3)] * 4)).reshape(4, -1).T
    for chain in range(3):
        totals = [sum(scores[t, chain, p[t]] for t in range(4)) + sum(moves[p[t], p[t + 1]] for t in range(3)) for p in paths]
        assert viterbi(scores, moves)[:, chain].tolist() == paths[int(np.argmax(totals))].tolist()


@pytest.fixture(scope="module")
def tagger():
    return train_tagger(labelled_lines())


def test_documents(spark, tagger):
    secret = "0a9b8c7d6e5f40312a3b4c5d6e7f80911a2b3c4d"
    texts = [None, "", f'été à jane@example.com, token = "{secret}"### then', "plain words of no harm " * 9000, "call +1 (212) 555-0188 or 10.1.2.3", "x" * 200_000]
    docs = spark.createDataFrame([(i, t, "clash") for i, t in enumerate(texts)], "doc_id long, text string, spans string")
    got = {r.doc_id: r for r in find_personal_data(docs, tagger).collect()}
    assert got[0].spans == got[1].spans == got[3].spans == got[5].spans == ""
    at = texts[2].index(secret)
    assert got[2].spans == f"email:6:22,secret:{at}:{at + 40}" and got[2].n_email == 1
    assert got[2].pattern_sha256 == hashlib.sha256(b"email:6:22").hexdigest()
    assert (got[4].n_ip, got[4].n_phone, got[4].n_card) == (1, 1, 0)
    assert find_personal_data(docs.limit(0), tagger).count() == 0


def found(spark, tagger, texts):
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").coalesce(1)
    rows = {r.doc_id: r.spans for r in find_personal_data(docs, tagger).collect()}
    spans = [[s.split(":") for s in rows[i].split(",") if s] for i in range(len(texts))]
    return [[(kind, text[int(a) : int(b)]) for kind, a, b in own] for text, own in zip(texts, spans)]


def test_text_that_fills_a_block(spark, tagger, monkeypatch):
    monkeypatch.setattr("equitylake.llm.personal_data.BLOCK_WORDS", 100)
    docs = spark.createDataFrame([(1, "short"), (2, "write to ann@example.org " * 60)], "doc_id int, text string").coalesce(1)
    assert [r.n_email for r in find_personal_data(docs, tagger).collect()] == [0, 60]


def test_field_adds_what_patterns_miss(spark, tagger):
    texts = [
        "see +1 (826) 555-0181 190.137.223.204 now", "paid by 4111111111111111 5500005555555559 today", "call me (917) 555-0133 tonight",
        "my phone 646-555-0172 is off", "on 2022-03-04 at 10:45:12 we met, 1914-1918 was war",
    ]
    assert found(spark, tagger, texts) == [
        [("ip", "190.137.223.204"), ("phone", "+1 (826) 555-0181")], [("card", "4111111111111111"), ("card", "5500005555555559")],
        [("phone", "(917) 555-0133")], [("phone", "646-555-0172")], [],
    ]


def test_keys_late_in_long_words(spark, tagger):
    key = "c0ffee11d00d22beef33cafe44face55b00c66ad"
    texts = [f"see https://example.com/{'path/' * 70}?id=5&token={key}&x=1", '{"user":"jane","note":"' + "a-b-" * 80 + f'","api_key":"{key}","n":1}}']
    assert found(spark, tagger, texts) == [[("secret", key)]] * 2


def test_chains_are_decoded_whole():
    rng = np.random.default_rng(3)
    for scale in (0.5, 2, 6):
        moves, sizes = rng.normal(size=(6, 6)), [1, 200, 2, 65, 131]
        scores = rng.normal(size=(sum(sizes), 6)) * scale
        scores[:, 0] += scale
        starts = np.cumsum([0, *sizes[:-1]])
        want = [viterbi(scores[a : a + n, None], moves)[:, 0] for a, n in zip(starts, sizes)]
        assert chain_labels(scores, starts, moves).tolist() == np.concatenate(want).tolist()


def test_held_out_secrets(tagger):
    """Leave-a-third-out: the field finds most secrets of lines it wasn't trained on and few others."""
    from equitylake.llm.personal_data import _Rows, secret_words

    lines, right, wrong, total = labelled_lines(), 0, 0, 0
    for part in range(3):
        rows = _Rows(train_tagger([x for i, x in enumerate(lines) if i % 3 != part]))
        for line, labels in lines[part::3]:
            want = {i for i, label in enumerate(labels.split()) if label == LABELS[-1]}
            got = set(secret_words([line], rows)[0].tolist())
            right, wrong, total = right + len(want & got), wrong + len(got - want), total + len(want)
    assert right >= 0.6 * total and wrong <= 0.2 * total
