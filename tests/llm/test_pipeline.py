import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from tests.conftest import data_dir

SCHEMA = "score double, doc_id long, text string, lang string, source string, mix_size string, component_id int"
ENGLISH = "the old man walked along the river and looked at the boats that were waiting there for {} to come back from the {}"
GERMAN = "der alte mann ging am fluss entlang und sah die boote die dort auf {} warteten bis sie aus der {} kamen"
#: Made-up documents: repeated rows, a repeated id with another text, and nulls in every column.
ODD = [
    (0.5, 1, ENGLISH.format("spring", "hills"), "en", "web", "a", 1),
    (0.6, 2, GERMAN.format("fritz", "stadt"), "de", None, "b", 2),
    (None, 3, ENGLISH.format("spring", "hills"), None, "web", None, None),
    (0.7, 3, ENGLISH.format("spring", "hills"), None, "web", None, None),
    (0.8, 4, ENGLISH.format("spring", "hills").upper(), "en", "web", "c", 4),
    (0.9, 4, GERMAN.format("anna und karl", "schule am berg"), None, "web", "d", 4),
    (1.0, None, GERMAN.format("niemand", "ferne"), "de", "books", "e", 5),
    (1.1, 6, None, "en", "web", "f", 6),
    (1.2, 7, "", "en", "web", "g", 7),
    (1.3, 8, "12 + 30 = 42", None, None, "h", 8),
    (1.4, 9, ENGLISH.format("summer", "sea") + " and went home" * 40_000, "en", "books", "i", 9),
]


def test_every_stage_takes_effect(spark):
    base = data_dir("sf0.001")
    docs = spark.read.parquet(f"{base}/documents.parquet")
    columns, kept = docs.columns, {r.doc_id for r in docs.select("doc_id").collect()}
    for name, stage in corpus_pipeline.STAGES[:-1]:
        docs = stage(spark, docs, base)
        assert docs.columns == columns, name
        left = {r.doc_id for r in docs.select("doc_id").collect()}
        assert left <= kept and len(left) > 0.5 * len(kept), name
        kept = left
    result = corpus_pipeline.run(spark, base)
    assert {r.doc_id for r in result.collect()} == kept


@pytest.fixture
def odd(spark):
    return spark.createDataFrame(ODD, SCHEMA).coalesce(2)


def scores(df):
    return sorted(r.score or 0.0 for r in df.collect())


def test_odd_rows_are_identified(spark, odd):
    got = corpus_pipeline.keep_identified(spark, odd, "")
    assert got.schema.simpleString() == odd.schema.simpleString()
    assert scores(got) == [0.0, 0.5, 0.6, 0.7, 0.8, 0.9, 1.0, 1.4]
    assert {r.doc_id: r.lang for r in got.filter("score IS NULL OR score = 0.9").collect()} == {3: "en", 4: "de"}


def test_odd_copies(spark, odd):
    got = corpus_pipeline.drop_near_duplicates(spark, odd, "")
    assert got.columns == odd.columns
    assert scores(got) == [0.5, 0.6, 0.8, 0.9, 1.0, 1.1, 1.3, 1.4]


def test_odd_leaks(spark, odd, tmp_path):
    items = [(1, GERMAN.format("fritz", "stadt")), (2, None), (None, "item without an id"), (3, "")]
    spark.createDataFrame(items, "item_id long, text string").write.parquet(f"{tmp_path}/benchmark.parquet")
    got = corpus_pipeline.drop_contaminated(spark, odd.filter("score != 0.9 AND score != 1.0"), str(tmp_path))
    assert got.columns == odd.columns and 2 not in {r.doc_id for r in got.collect()}
    assert got.count() == 7


def test_odd_mix(spark, odd):
    got = corpus_pipeline.mix_sources(spark, odd, "")
    assert got.schema.simpleString() == odd.schema.simpleString()
    times = {r["score"]: r["count"] for r in got.groupBy("score").count().collect()}
    assert set(times) <= {s for s, *_ in ODD} - {1.1, 1.2} and max(times.values()) <= 2


def test_odd_token_files(spark, odd):
    got = sorted((r.doc_id or 0, r.n_tokens) for r in corpus_pipeline.write_tokens(spark, odd, "").collect())
    assert [i for i, _ in got] == sorted(i or 0 for _, i, *_ in ODD)
    assert [n for i, n in got if i in (6, 7)] == [1, 1]


@pytest.mark.parametrize("name, stage", corpus_pipeline.STAGES)
def test_empty_table(spark, odd, tmp_path, name, stage):
    spark.createDataFrame([], "item_id long, text string").write.parquet(f"{tmp_path}/benchmark.parquet")
    assert stage(spark, odd.filter(F.lit(False)), str(tmp_path)).count() == 0
