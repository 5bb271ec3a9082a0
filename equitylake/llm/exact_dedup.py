"""Exact deduplication by progressive refinement: length, then prefix hash, then full hash.

Two texts are equal when they are identical after each run of ASCII white space is
replaced by one space; null counts as empty. Most texts are told apart by their length
and the hash of their first characters; only the others are hashed whole.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from equitylake.llm.common import ASCII_SPACE, staged, text_or_empty


def exact_duplicates(
    docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", prefix_chars: int = 256, digest_all: bool = False
) -> DataFrame:
    """One row per input row: id, ``keep_id``, ``group_size``, ``kept``, ``digest``.

    Of equal texts the row with the smallest id stays (null ids come last, and of rows
    that repeat an id one stays). ``digest`` is the SHA-256 of the normalised text; a text
    that no other can equal has none, unless ``digest_all`` asks for it.
    """
    normalised = F.regexp_replace(text_or_empty(text_col), ASCII_SPACE, " ")
    keyed = docs.select(F.col(id_col).alias("id"), normalised.alias("body")).select(
        "id", "body", F.length("body").alias("n_chars"), F.xxhash64(F.substring("body", 1, prefix_chars)).alias("prefix")
    )
    suspects = staged(
        keyed.groupBy("n_chars", "prefix").count().filter("count > 1").select("n_chars", "prefix", F.lit(True).alias("suspect")),
        "exact-suspects",
    )
    full_hash = F.unhex(F.sha2("body", 256))
    if digest_all:  # hashed before the join, which then carries no text
        keyed = keyed.select("id", "n_chars", "prefix", full_hash.alias("digest"))
    rows = keyed.join(suspects, ["n_chars", "prefix"], "left")
    if not digest_all:
        rows = rows.withColumn("digest", F.when(F.col("suspect"), full_hash))
    rows = staged(
        rows.select("id", "digest", F.coalesce("suspect", F.lit(False)).alias("suspect"), F.monotonically_increasing_id().alias("row")),
        "exact-rows",
    )
    first = F.min(F.struct(F.col("id").isNull().alias("no_id"), "id", "row")).alias("first")
    groups = staged(rows.filter("suspect").groupBy("digest").agg(first, F.count("*").alias("group_size")), "exact-groups")
    copies = rows.filter("suspect").join(groups, "digest").select(
        "id", F.col("first.id").alias("keep_id"), "group_size", (F.col("row") == F.col("first.row")).alias("kept"), "digest"
    )
    single = rows.filter("NOT suspect").select("id", F.col("id").alias("keep_id"), F.lit(1).cast("long").alias("group_size"), F.lit(True).alias("kept"), "digest")
    return copies.unionByName(single).withColumnRenamed("id", id_col).withColumn("digest", F.lower(F.hex("digest")))
