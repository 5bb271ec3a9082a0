"""From raw documents to token files: the corpus operators run one after another.

``STAGES`` lists each stage's name and function of (spark, docs, sf_dir), where ``docs`` is what
the stage before kept and ``sf_dir`` the folder of the landed tables. Every result is written
to shared storage and read again, so a lost executor never repeats an earlier stage.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from equitylake.llm.common import read_table, staged, tokenizer_file
from equitylake.llm.decontamination import benchmark_matches
from equitylake.llm.jobs import END_ID
from equitylake.llm.language_id import UNDETERMINED, identify_languages, learn_languages
from equitylake.llm.simhash import near_duplicates
from equitylake.llm.source_mixing import draw_mix, plan_mix
from equitylake.llm.token_files import read_token_files, write_token_files
from equitylake.session import new_run_dir


#: Columns that stages read. Others pass through under names that no operator uses.
READ = ("doc_id", "text", "lang", "source")


def _apart(docs: DataFrame) -> DataFrame:
    return docs.withColumnsRenamed({c: f"column {i}" for i, c in enumerate(docs.columns) if c not in READ})


def _restored(rows: DataFrame, docs: DataFrame) -> DataFrame:
    """The columns of ``docs``, in its order, from rows whose other columns were set apart."""
    return rows.select(*[F.col(own).alias(c) for own, c in zip(_apart(docs).columns, docs.columns)])


def keep_identified(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents in no language, and fill in the language where none was given.

    Null texts and texts without a letter are in no language. Where no document names its
    language, none can be learned and all documents go.
    """
    found = identify_languages(_apart(docs), learn_languages(docs)).filter(F.col("lang_pred") != UNDETERMINED)
    return _restored(found.withColumn("lang", F.coalesce("lang", "lang_pred")), docs)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the document with the smallest id of each near-duplicate group.

    Texts without words are copies of each other. Rows that share an id share their fate and go
    only if every one of them is a copy of another document; rows without an id stay.
    """
    found = near_duplicates(docs, shingle_words=3, radius=2).filter("doc_id IS NOT NULL")
    copies = found.groupBy("doc_id").agg(F.bool_and(F.col("doc_id") != F.col("component_id")).alias("is_copy")).filter("is_copy")
    return docs.join(staged(copies.select("doc_id"), "near-copies"), "doc_id", "left_anti").select(docs.columns)


def drop_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that hold a benchmark item; rows that share an id go together, rows without an id stay."""
    leaks = benchmark_matches(docs, read_table(spark, sf_dir, "benchmark")).select("doc_id").distinct()
    return docs.join(staged(leaks, "leaks"), "doc_id", "left_anti").select(docs.columns)


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Draw the training mix; a document drawn twice is there twice, and one without words never.

    Null is a source of its own.
    """
    return _restored(draw_mix(plan_mix(_apart(docs))), docs)


def write_tokens(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Write the token files and describe each document, repeats included, as read back from them.

    Null and empty texts hold the end id alone; null ids come first.
    """
    manifest = write_token_files(docs, new_run_dir(spark, "pipeline-tokens"), tokenizer_file("byte_bpe_50k.json"), END_ID)
    return read_token_files(manifest)


STAGES = [
    ("language_id", keep_identified),
    ("near_duplicates", drop_near_duplicates),
    ("decontamination", drop_contaminated),
    ("source_mixing", mix_sources),
    ("token_files", write_tokens),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = staged(stage(spark, docs, sf_dir), f"pipeline-{name}")
    return docs
