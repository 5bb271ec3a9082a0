import random

from equitylake.llm.decontamination import benchmark_matches, words_of


def prose(n, seed):
    rng = random.Random(seed)
    return [f"{rng.choice('bcdfg')}{rng.choice('aeiou')}{rng.randrange(40)}" for _ in range(n)]


def similarity(a, b):
    width = min(5, len(b))
    shingles = [[tuple(x[i : i + width]) for i in range(len(x) - width + 1)] for x in (a, b)]
    common = sum(min(shingles[0].count(s), shingles[1].count(s)) for s in set(shingles[1]))
    return common / max(1, len(shingles[0]) + len(shingles[1]) - common)


def test_equals_brute_force(spark):
    rng = random.Random(4)
    items = [(i, " ".join(prose(rng.choice([1, 3, 5, 8, 30, 60]), i))) for i in range(40)]
    docs = []
    for d in range(120):
        words = prose(rng.randrange(80), 1000 + d)
        item = words_of(items[d % 40][1])
        item = [w.decode() for w in item]
        for _ in range(d % 4):
            item[rng.randrange(len(item))] = "changed"
        at = rng.randrange(len(words) + 1)
        docs.append((d, " ".join(words[:at]) + " \n" + ", ".join(item).upper() + "!! " + " ".join(words[at:])))
    want = {}
    for d, text in docs:
        words = words_of(text)
        for i, item in items:
            own = words_of(item)
            best = max((similarity(words[s : s + len(own)], own) for s in range(len(words) - len(own) + 1)), default=0)
            if best >= 0.8:
                want[d, i] = round(best, 9)
    odd = [(900, None), (901, ""), (902, "plain words " * 20_000)]
    frame = spark.createDataFrame([(*r, "clash") for r in docs + odd], "doc_id long, text string, item_id string")
    benchmark = spark.createDataFrame(items + [(98, None), (99, " ,. ")], "item_id long, text string")
    got = {(r.doc_id, r.item_id): round(r.similarity, 9) for r in benchmark_matches(frame, benchmark).collect()}
    assert got == want and len(want) > 40


def test_texts_shorter_than_the_item(spark):
    item = prose(40, 1)
    texts = [item[3:], item[:-2], item[:30], item[:4], []]
    docs = spark.createDataFrame([(i, " ".join(t)) for i, t in enumerate(texts)], "doc_id long, text string")
    got = benchmark_matches(docs, spark.createDataFrame([(7, " ".join(item))], "item_id long, text string")).collect()
    assert sorted((r.doc_id, r.first_word, r.n_words, round(r.similarity, 9)) for r in got) == [
        (i, 0, len(texts[i]), round(similarity(texts[i], item), 9)) for i in (0, 1)
    ]


def test_every_mark_separates_words():
    assert words_of("Été\u00a0“so–called” naïve_x…ß٣") == [w.encode() for w in "été so called naïve x ß٣".split()]


def test_empty_tables(spark):
    docs = spark.createDataFrame([(1, "some text")], "doc_id long, text string")
    items = spark.createDataFrame([(1, "some text")], "item_id long, text string")
    assert benchmark_matches(docs.limit(0), items).count() == 0
    assert benchmark_matches(docs, items.limit(0)).count() == 0
    assert benchmark_matches(docs, items).first().similarity == 1.0
