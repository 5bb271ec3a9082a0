"""Helpers shared by the corpus operators: staged tables, tokenizer files, text defaults."""

from __future__ import annotations

import os
import re

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from equitylake.session import new_run_dir

#: One or more of the six ASCII white-space characters, as a Java and Python pattern.
ASCII_SPACE = r"[\x20\x09-\x0D]+"
#: A word: a run of anything else.
ASCII_WORD = r"[^\x20\x09-\x0D]+"

#: Letters that every Unicode version agrees on.
LATIN_WORD = re.compile("[A-Za-zÀ-ÖØ-öø-ɏ]+")
#: Byte-level vocabularies write bytes outside these ranges as the characters from 256 on.
PLAIN_BYTES = {*range(33, 127), *range(161, 173), *range(174, 256)}
BYTE_LEVEL = {b: 256 + i for i, b in enumerate(b for b in range(256) if b not in PLAIN_BYTES)}


def byte_level(word: str) -> str:
    """A word as byte-level vocabularies spell it."""
    return word if word.isascii() else word.encode("utf-8").decode("latin-1").translate(BYTE_LEVEL)


def load_tokenizer(tokenizer_json: str) -> Tokenizer:
    """A tokenizer for callers that remember results themselves: its own cache, which costs
    more than the merges of a new word, is off."""
    tokenizer = Tokenizer.from_str(tokenizer_json)
    tokenizer.model._resize_cache(0)
    return tokenizer


def staged(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` to a new folder of the shared storage and read it back.

    This cuts the lineage, survives lost executors, and gives the planner the true size
    of the table, so that later joins broadcast it only when it is small.
    """
    path = new_run_dir(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def text_or_empty(text_col: str) -> Column:
    return F.coalesce(F.col(text_col), F.lit(""))


def tokenizer_file(name: str, folder: str | None = None) -> str:
    """Path of a tokenizer file in ``folder``, by default the one TOKENIZER_DIR names."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


def read_table(spark: SparkSession, base: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{base}/{name}.parquet")
