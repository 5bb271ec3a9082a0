"""Corpus jobs: each applies one operator to the landed tables under ``base``."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from equitylake.llm.common import ASCII_WORD, read_table, staged, text_or_empty, tokenizer_file
from equitylake.llm.collocations import find_collocations
from equitylake.llm.decontamination import benchmark_matches
from equitylake.llm.exact_dedup import exact_duplicates
from equitylake.llm.html_text import extract_text
from equitylake.llm.jaccard_join import similar_documents
from equitylake.llm.labelled_words import labelled_lines
from equitylake.llm.language_id import identify_languages, learn_languages
from equitylake.llm.personal_data import find_personal_data, train_tagger
from equitylake.llm.quality_model import learn_quality, score_quality
from equitylake.llm.simhash import near_duplicates
from equitylake.llm.source_mixing import draw_mix, plan_mix
from equitylake.llm.token_counts import count_tokens
from equitylake.llm.token_files import read_token_files, write_token_files
from equitylake.session import new_run_dir

#: Id that ends each document in the token files.
END_ID = 2


def token_counts(spark: SparkSession, base: str) -> DataFrame:
    """Bytes and tokens of every document, and whether it exceeds a 2,048-token context."""
    return count_tokens(read_table(spark, base, "documents"), tokenizer_file("word_bpe_49k.json"))


def token_files(spark: SparkSession, base: str) -> DataFrame:
    """Encode all documents into token files and describe each document as read back from them."""
    manifest = write_token_files(read_table(spark, base, "documents"), new_run_dir(spark, "token-files"), tokenizer_file("byte_bpe_50k.json"), END_ID)
    return read_token_files(manifest)


def simhash_near_duplicates(spark: SparkSession, base: str) -> DataFrame:
    """Fingerprint and near-duplicate group of every document."""
    return near_duplicates(read_table(spark, base, "documents"), shingle_words=3, radius=2)


def exact_copies(spark: SparkSession, base: str) -> DataFrame:
    """For every document, the copy that stays and the SHA-256 of its normalised text."""
    found = exact_duplicates(read_table(spark, base, "documents"), digest_all=True)
    return found.withColumnRenamed("digest", "text_sha256").select("doc_id", "keep_id", "group_size", "kept", F.col("text_sha256"))


def _remainder(n: int) -> Column:
    """Deals documents into ``n`` fixed parts by their id."""
    return F.crc32(F.col("doc_id").cast("string")) % n


def document_languages(spark: SparkSession, base: str) -> DataFrame:
    """Language of every document, learned from three quarters of the labelled ones."""
    docs = read_table(spark, base, "documents").withColumn("held_out", F.coalesce(_remainder(4) == 2, F.lit(False)))
    model = learn_languages(docs.filter("NOT held_out"))
    return identify_languages(docs.select("doc_id", "held_out", "text"), model).select("doc_id", "held_out", "lang_pred", "score")


def source_mix(spark: SparkSession, base: str) -> DataFrame:
    """Words the training mix takes from every document, sources weighing 3, 1 and 2 in turn."""
    docs = read_table(spark, base, "documents")
    size = F.regexp_count(text_or_empty("text"), F.lit(ASCII_WORD)).cast("long")
    rows = staged(docs.select("doc_id", "source", size.alias("size")).withColumn("row", F.monotonically_increasing_id()), "document-sizes")
    planned = staged(plan_mix(rows, size_col="size"), "mix-plan")
    taken = draw_mix(planned).groupBy("row").agg(F.sum("size").alias("taken"))
    return planned.join(taken, "row", "left").select(
        "doc_id", "size", F.col("mix_source_size").alias("source_size"), F.col("mix_target").alias("target"),
        F.coalesce("taken", F.lit(0)).alias("taken"), F.col("mix_draws.shard").alias("shards"),
    )


def benchmark_leaks(spark: SparkSession, base: str) -> DataFrame:
    """Documents that hold a benchmark item, with the item and where it stands."""
    return benchmark_matches(read_table(spark, base, "documents"), read_table(spark, base, "benchmark"))


def document_quality(spark: SparkSession, base: str) -> DataFrame:
    """Quality score of every document, learned from four fifths of the labelled ones."""
    docs = read_table(spark, base, "documents").withColumn("held_out", F.coalesce(_remainder(5) == 0, F.lit(False)))
    model = learn_quality(docs, read_table(spark, base, "labels").filter(_remainder(5) != 0), "quality")
    return score_quality(docs, model, threshold=0.3).select("doc_id", "held_out", "score", "predicted")


def page_texts(spark: SparkSession, base: str) -> DataFrame:
    """Visible text of every web page."""
    return extract_text(read_table(spark, base, "pages")).select("page_id", "url", "text", "n_chars")


def personal_data(spark: SparkSession, base: str) -> DataFrame:
    """Personal data and secrets in every document."""
    found = find_personal_data(read_table(spark, base, "documents"), train_tagger(labelled_lines()))
    return found.withColumnRenamed("pattern_sha256", "base_sha256")


def collocations(spark: SparkSession, base: str) -> DataFrame:
    """The 2,000 strongest phrases of two to five words in each language of the documents."""
    return find_collocations(read_table(spark, base, "documents"))


def jaccard_links(spark: SparkSession, base: str) -> DataFrame:
    """Documents joined by a Jaccard similarity of 0.9 or more between their three-word shingles."""
    return similar_documents(read_table(spark, base, "documents"), min_percent=90, shingle_words=3)
