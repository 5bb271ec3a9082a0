import hashlib
import re
from collections import defaultdict

from equitylake.llm.exact_dedup import exact_duplicates

ROWS = [
    (5, "a  b\tc", "x"), (2, "a b c", "y"), (9, "a b c ", "y"), (1, None, "z"), (3, "", None), (4, "é\x0b ü", "q"), (7, "é ü", "q"),
    (8, "a b c", "q"), (6, "long " * 3000 + "end", "q"), (10, "long " * 3000 + "END", "q"), (2, "a b c", "repeated row"), (None, "a b c", "no id"), (None, "alone", "no id"),
]


def brute_force(rows):
    groups = defaultdict(list)
    for i, text, _ in rows:
        groups[re.sub(r"[\x20\x09-\x0D]+", " ", text or "")].append(i)
    out = []
    for i, text, _ in rows:
        body = re.sub(r"[\x20\x09-\x0D]+", " ", text or "")
        keep = min((x for x in groups[body] if x is not None), default=None)
        out.append((i, keep, len(groups[body]), hashlib.sha256(body.encode()).hexdigest()))
    return sorted(out, key=str)


def test_matches_brute_force_on_odd_rows(spark):
    docs = spark.createDataFrame(ROWS, "doc_id long, text string, digest string").repartition(3)
    got = exact_duplicates(docs, digest_all=True).collect()
    assert sorted([(r.doc_id, r.keep_id, r.group_size, r.digest) for r in got], key=str) == brute_force(ROWS)
    assert sum(r.kept for r in got) == len({r.digest for r in got})
    assert all(r.doc_id == r.keep_id for r in got if r.kept)


def test_digests_only_possible_copies(spark):
    docs = spark.createDataFrame(ROWS, "doc_id long, text string, digest string")
    got = {(r.doc_id, r.digest is None) for r in exact_duplicates(docs, prefix_chars=4).collect()}
    assert (4, False) in got and (8, True) in got and (6, False) in got


def test_empty_table(spark):
    docs = spark.createDataFrame([], "doc_id long, text string")
    assert exact_duplicates(docs).count() == 0
