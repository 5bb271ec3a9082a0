"""Finding benchmark items in documents: SimHash over item-sized windows, then exact similarity.

Words are runs of letters and digits, lower-cased; shingles are five words, or a whole item that
is shorter. A window is as long as an item, or the whole text if that is shorter. It is fingerprinted when enough of its shingles are
in items of its size for the required similarity to be possible at all. A multi-index of the items'
fingerprints finds every item within the radius: of eight byte blocks, one must lie within an
eighth of it. The weighted-shingle similarity of window and item decides.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator
from itertools import repeat

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from equitylake.llm.common import text_or_empty

SHINGLE_WORDS = 5
#: Texts of similarity 0.8 differ in about 10 of 64 bits, with a deviation of 3.
RADIUS = 23
#: Items indexed and broadcast at once; a larger benchmark takes several passes.
ITEMS_PER_PASS = 10_000
#: Characters other than letters and digits separate words: those outside ASCII, and ASCII bytes.
OTHER_MARKS = re.compile(r"[^\w\x00-\x7f]")
WORD_BYTES = bytes(b if b >= 128 or chr(b).isalnum() else 32 for b in range(256))
BITS_SET = np.array([bin(b).count("1") for b in range(256)], np.uint8)
#: Odd multipliers that hash the word codes of a shingle, and one that spreads the sum.
MULTIPLIERS = np.random.default_rng(5).integers(1, 2**63, SHINGLE_WORDS, np.uint64) * np.uint64(2) + np.uint64(1)


def words_of(text: str) -> list[bytes]:
    text = text.lower()
    if not text.isascii():
        text = OTHER_MARKS.sub(" ", text)
    return text.encode("utf-8", "surrogatepass").translate(WORD_BYTES).split()


def _shingles(codes: np.ndarray, width: int) -> np.ndarray:
    """A hash for each run of ``width`` word codes."""
    n = len(codes) - width + 1
    total = np.full(max(n, 0), width, np.uint64)
    for k in range(width if n > 0 else 0):
        total = (total + codes[k : k + n]) * MULTIPLIERS[k]
        total ^= total >> np.uint64(29)
    return total * MULTIPLIERS[0] ^ total >> np.uint64(32)


def _among(hashes: np.ndarray, known: np.ndarray) -> np.ndarray:
    """Which hashes are in ``known``, which is sorted and not empty."""
    return known[np.minimum(np.searchsorted(known, hashes), len(known) - 1)] == hashes


def _bits(hashes: np.ndarray) -> np.ndarray:
    return np.unpackbits(hashes.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little")


class ItemIndex:
    """Fingerprints and weighted shingles of benchmark items, grouped by their size in words."""

    def __init__(self, items: list[tuple[int, str]], radius: int):
        self.radius, self.codes, self.sizes = radius, {}, {}
        near = (BITS_SET[np.arange(256)[:, None] ^ np.arange(256)] <= radius // 8).astype(bool)
        by_size: dict[int, list] = {}
        for item_id, text in items:
            words = words_of(text)
            codes = np.array([self.codes.setdefault(w, len(self.codes) + 1) for w in words], np.uint64)
            if words:
                by_size.setdefault(len(words), []).append((item_id, _shingles(codes, min(SHINGLE_WORDS, len(words)))))
        for size, own in by_size.items():
            prints = np.array([np.packbits(2 * _bits(s).sum(0, dtype=int) > len(s), bitorder="little") for _, s in own])
            self.sizes[size] = own, prints, [near[:, prints[:, block]] for block in range(8)], np.unique(np.concatenate([x for _, x in own]))
        self.known = {w: np.unique(np.concatenate([k for size, (*_, k) in self.sizes.items() if min(SHINGLE_WORDS, size) == w])) for w in {min(SHINGLE_WORDS, size) for size in by_size}}

    def candidates(self, size: int, window: np.ndarray) -> Iterator[tuple[int, np.ndarray]]:
        """Items of this size whose fingerprint lies within the radius of the window's."""
        own, prints, tables, _ = self.sizes[size]
        maybe = np.logical_or.reduce([table[window[block]] for block, table in enumerate(tables)])
        for i in np.flatnonzero(maybe):
            if BITS_SET[prints[i] ^ window].sum() <= self.radius:
                yield own[i]

    def find(self, text: str, similarity: float) -> list[tuple[int, int, int, float]]:
        """(item, first word, words, similarity) of the best window for each item found."""
        words = words_of(text)
        codes, best = np.fromiter(map(self.codes.get, words, repeat(0)), np.uint64, len(words)), {}
        for width, known in self.known.items():
            shingles = _shingles(codes, width)
            hits = np.flatnonzero(_among(shingles, known))
            for size in self.sizes if len(hits) else ():
                n = size - width + 1
                held = min(n, len(shingles))
                if min(SHINGLE_WORDS, size) != width or held < similarity * n or not held:
                    continue
                own_hits = hits[_among(shingles[hits], self.sizes[size][-1])]
                if len(own_hits) < similarity * n:
                    continue
                count = np.cumsum(np.bincount(own_hits + 1, minlength=len(shingles) + 1))
                for start in np.flatnonzero(count[held:] - count[:-held] >= similarity * n).tolist():
                    own = shingles[start : start + held]
                    window = np.packbits(2 * _bits(own).sum(0, dtype=int) > held, bitorder="little")
                    for item_id, item in self.candidates(size, window):
                        common = (Counter(own.tolist()) & Counter(item.tolist())).total()
                        value = common / (held + n - common)
                        if value >= similarity and value > best.get(item_id, (0, 0, 0.0))[2]:
                            best[item_id] = start, min(size, len(words)), value
        return [(item, *found) for item, found in best.items()]


def benchmark_matches(
    docs: DataFrame, benchmark: DataFrame, similarity: float = 0.8, radius: int = RADIUS,
    id_col: str = "doc_id", text_col: str = "text", item_col: str = "item_id", item_text_col: str = "text",
) -> DataFrame:
    """One row per document and benchmark item found in it: id, ``item_id``, ``first_word`` and
    ``n_words`` of the most similar window (the first of equals), ``similarity``.

    Null texts are empty. Items without words are never found; items that repeat an id count as
    one. A benchmark of any size is taken in passes over the documents, each with a bounded index.
    """
    spark = docs.sparkSession
    items = benchmark.select(F.col(item_col).cast("long").alias("item_id"), F.col(item_text_col).alias("text")).filter("text IS NOT NULL")
    passes = -(-items.count() // ITEMS_PER_PASS)
    found = spark.createDataFrame([], "id long, item_id long, first_word long, n_words long, similarity double")
    rows = docs.select(F.col(id_col).alias("id"), text_or_empty(text_col).alias("text"))
    for k in range(passes):
        own = items.filter(F.pmod(F.xxhash64("text"), F.lit(passes)) == k)
        index = spark.sparkContext.broadcast(ItemIndex([tuple(r) for r in own.orderBy("item_id", "text").collect()], radius))

        def search(batches: Iterator[pd.DataFrame], index=index) -> Iterator[pd.DataFrame]:
            for batch in batches:
                hits = [(i, *hit) for i, text in zip(batch["id"], batch["text"]) for hit in index.value.find(text, similarity)]
                yield pd.DataFrame(hits, columns=["id", "item_id", "first_word", "n_words", "similarity"])

        found = found.union(rows.mapInPandas(search, found.schema))
    return found.withColumnRenamed("id", id_col)
