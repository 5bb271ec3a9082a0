import random

from equitylake.llm.language_id import GAP, identify_languages, learn_languages, letter_classes, suffix_table, _codes, _phrases

WORDS = {"aa": "the of and with that from this there".split(), "bb": "der die und mit nicht schon über ein".split()}


def prose(lang, n, seed):
    rng = random.Random(seed)
    return " ".join(rng.choice(WORDS[lang]) for _ in range(n))


def plain_phrases(text, known):
    count = at = 0
    while at < len(text):
        size = 1
        while at + size < len(text) and text[at : at + size + 1] in known:
            size += 1
        at, count = at + size, count + 1
    return count


def test_phrases_equal_longest_matches(spark):
    rows = [("aa", prose("aa", 60, 1)), ("bb", prose("bb", 60, 2))]
    model = learn_languages(spark.createDataFrame(rows, "lang string, text string"), excerpt_chars=5000)
    for seed in range(5):
        known, text = rows[0][1], prose("bb", 12, seed)[:200]
        codes = _codes(text, model.classes)
        assert _phrases(codes[:, None], suffix_table(_codes(known, model.classes))).sum() == plain_phrases(text, known)


def test_predictions(spark):
    rows = [(lang, prose(lang, 50, i)) for i in range(20) for lang in WORDS] + [(None, "ignored"), ("aa", None)]
    model = learn_languages(spark.createDataFrame(rows, "lang string, text string"))
    texts = [(1, prose("aa", 9, 99)), (2, prose("bb", 9, 98).upper() + "!!"), (3, None), (4, ""), (5, "123 $$$ ..."), (6, prose("bb", 30_000, 5)), (7, "漢字")]
    got = identify_languages(spark.createDataFrame([(*t, "clash") for t in texts], "doc_id int, text string, score string"), model).collect()
    by_id = {r.doc_id: r for r in got}
    assert [by_id[i].lang_pred for i in range(1, 7)] == ["aa", "bb", "und", "und", "und", "bb"]
    assert by_id[7].lang_pred in WORDS and all(0 <= r.score <= 1 for r in got)


def test_text_that_fills_a_block(spark, monkeypatch):
    monkeypatch.setattr("equitylake.llm.language_id.BLOCK_CHARS", 2000)
    rows = [(lang, prose(lang, 50, i)) for i in range(20) for lang in WORDS]
    model = learn_languages(spark.createDataFrame(rows, "lang string, text string"))
    got = identify_languages(spark.createDataFrame([("short",), (prose("bb", 3000, 5),)], "text string").coalesce(1), model)
    assert [r.lang_pred for r in got.collect()][1:] == ["bb"]


def test_lanes_count_like_one_reading(spark):
    rows = [("aa", prose("aa", 400, 1)), ("bb", prose("bb", 400, 2))]
    model = learn_languages(spark.createDataFrame(rows, "lang string, text string"), excerpt_chars=5000)
    text = prose("bb", 4000, 3)
    costs = [_phrases(_codes(text, model.classes)[:, None], table).sum() * bits for table, bits in zip(model.tables, model.phrase_bits)]
    found = identify_languages(spark.createDataFrame([(text,)], "text string"), model).first()
    assert abs(found.score - (1 - min(costs) / max(costs))) < 0.003


def test_many_scripts(spark):
    """Invented words in letters of their own: two small alphabets, and two languages of 400 signs each."""
    signs = {"latin": range(97, 123), "cyrillic": range(0x430, 0x450), "first": range(0x4E00, 0x4F90), "second": range(0x5000, 0x5190)}

    def text(lang, seed):
        rng = random.Random(seed)
        return "".join(chr(rng.choice(signs[lang])) + " " * (rng.random() < 0.2) for _ in range(200))

    model = learn_languages(spark.createDataFrame([(lang, text(lang, i)) for i in range(20) for lang in signs], "lang string, text string"))
    docs = spark.createDataFrame([(lang, text(lang, 100 + i)) for i in range(5) for lang in signs], "want string, text string")
    assert all(r.lang_pred == r.want for r in identify_languages(docs, model).collect())


def test_no_two_letters_share_classes():
    for n in (61, 62, 400, 9000):
        letters = [chr(c) for c in range(0x4E00, 0x4E00 + n)]
        classes = letter_classes(letters)
        assert len({_codes(c, classes).tobytes() for c in letters + ["a", "."]}) == n + 2


def test_nothing_learned(spark):
    empty = spark.createDataFrame([], "lang string, text string")
    model = learn_languages(empty)
    assert identify_languages(spark.createDataFrame([("abc",)], "text string"), model).first().lang_pred == "und"
    assert identify_languages(empty, model).count() == 0
