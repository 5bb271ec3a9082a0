"""Token counts without a shuffle: a broadcast table of frequent words, then worker caches.

The tokenizer drops white space, so a text's count is the sum over its white-space
separated pieces. The lengths of the vocabulary's own whole words, bare and with a comma
or full stop, are broadcast; every other piece is encoded once per worker and remembered.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from equitylake.llm.common import LATIN_WORD, byte_level, load_tokenizer, text_or_empty

WORD_END = "</w>"
#: Pieces a worker remembers beyond the broadcast table before it starts afresh.
CACHED_PIECES = 1_000_000
#: str.split() also splits at these four controls, which the tokenizer encodes.
SPLIT_ONLY_BY_PYTHON = re.compile("[\x1c-\x1f]")


def frequent_lengths(tokenizer: Tokenizer) -> tuple[str, bytes]:
    """The vocabulary's whole words with their exact token counts, as joined text and bytes."""
    words = sorted(w.removesuffix(WORD_END) for w in tokenizer.get_vocab() if w.endswith(WORD_END) and w.isascii())
    pieces = [w + mark for w in words if w.isalpha() for mark in ("", ",", ".")]
    return " ".join(pieces), bytes(len(e) for e in tokenizer.encode_batch_fast(pieces, add_special_tokens=False))


class PieceLengths(dict):
    """Token count by white-space separated piece; unknown pieces are encoded on first use."""

    def __init__(self, tokenizer_json: str, frequent: tuple[str, bytes]):
        self.tokenizer = load_tokenizer(tokenizer_json)
        self.frequent = dict(zip(frequent[0].split(" "), frequent[1], strict=True)) if frequent[0] else {}
        super().__init__(self.frequent)

    def __missing__(self, piece: str) -> int:
        if len(self) > len(self.frequent) + CACHED_PIECES:
            self.clear()
            self.update(self.frequent)
        word = piece.lower()
        if piece[-1] in ",." and piece[-2:-1].isalpha():  # a mark after a letter is one token more
            n = self[piece[:-1]] + 1
        elif LATIN_WORD.fullmatch(word):  # a single word goes straight to the merges
            n = len(self.tokenizer.model.tokenize(byte_level(word)))
        else:
            n = len(self.tokenizer.encode(piece, add_special_tokens=False))
        self[piece] = n
        return n

    def count(self, text: str) -> int:
        if SPLIT_ONLY_BY_PYTHON.search(text):
            return len(self.tokenizer.encode(text, add_special_tokens=False))
        return sum(map(self.__getitem__, text.split()))


_lengths: dict[int, PieceLengths] = {}


def count_tokens(docs: DataFrame, tokenizer_path: str, id_col: str = "doc_id", text_col: str = "text", limit: int = 2048) -> DataFrame:
    """Per row: id, ``n_bytes`` (UTF-8), ``n_tokens`` and ``over_limit``; null counts as empty.

    ``tokenizer_path`` names a ``tokenizers`` file whose pre-tokenizer drops white space.
    No special tokens are added; their strings inside a text count as the file defines.
    """
    with open(tokenizer_path, encoding="utf-8") as f:
        tokenizer_json = f.read()
    shared = docs.sparkSession.sparkContext.broadcast((tokenizer_json, frequent_lengths(Tokenizer.from_str(tokenizer_json))))
    key = hash(tokenizer_json)

    @F.pandas_udf("long")
    def n_tokens(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        if key not in _lengths:
            _lengths[key] = PieceLengths(*shared.value)
        for texts in batches:
            yield pd.Series([_lengths[key].count(t) for t in texts], dtype="int64")

    text = text_or_empty(text_col)
    return docs.select(F.col(id_col), F.octet_length(text).cast("long").alias("n_bytes"), n_tokens(text).alias("n_tokens")).withColumn(
        "over_limit", F.col("n_tokens") > limit
    )
