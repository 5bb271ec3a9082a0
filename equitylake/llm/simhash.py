"""SimHash near-duplicates: bit-sliced comparison inside buckets, then connected components.

A fingerprint has 64 bits. Two fingerprints within ``radius`` bits differ in at most
``radius`` of their eight bytes, so for some choice of that many bytes all the others agree.
Each fingerprint therefore joins one bucket per choice, keyed by the bytes left out of the
choice. Within a bucket the fingerprints' bits are stored as vertical planes, 64 fingerprints
to a machine word, and differences are added up by carry-save counters in whole words. A
bucket holds distinct fingerprints that differ in ``radius`` bytes at most: no group of copies,
however large, can make it exceed ``256 ** radius``.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from equitylake.llm.common import staged, text_or_empty

SEED = 42
#: Shingles whose bits are counted at once, which bounds memory on very long texts.
CHUNK = 50_000
#: Query and word pairs compared at once.
ENTRIES = 1 << 18


def fingerprint(text: str, shingle_words: int) -> int:
    """A bit is set if it is set in over half the XXH64 hashes of the text's word shingles.

    ASCII letters are lower-cased and words end at ASCII white space. A text with fewer
    words is one shingle; one without words has fingerprint zero.
    """
    words = text.encode("utf-8", "surrogatepass").lower().split()
    if not words:
        return 0
    body, width = b" ".join(words), min(shingle_words, len(words))
    sizes = np.fromiter(map(len, words), np.int64, len(words))
    ends = np.cumsum(sizes + 1) - 1
    starts, ends = (ends - sizes)[: len(words) - width + 1].tolist(), ends[width - 1 :].tolist()
    digest, counts = xxhash.xxh64_intdigest, np.zeros(64, np.int64)
    for i in range(0, len(starts), CHUNK):
        hashes = np.array([digest(body[a:b], SEED) for a, b in zip(starts[i : i + CHUNK], ends[i : i + CHUNK])], "<u8")
        counts += np.unpackbits(hashes.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").sum(0, dtype=np.int64)
    return int(np.packbits(2 * counts > len(starts), bitorder="little").view("<i8")[0])


def _planes(lanes: np.ndarray) -> np.ndarray:
    """Bit planes of 64-bit fingerprints: row b holds bit b of each, 64 fingerprints a word."""
    bits = np.unpackbits(lanes.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little")
    return np.packbits(np.ascontiguousarray(bits.T), axis=1, bitorder="little").view(np.uint64)


def _near_lanes(queries: np.ndarray, words: np.ndarray, planes: np.ndarray, used: np.ndarray, radius: int) -> tuple[np.ndarray, np.ndarray]:
    """For each (query, word) entry, the word's lanes within ``radius`` of the query.

    The counters start so that the first difference beyond the radius overflows them.
    Entries all of whose lanes have overflowed are abandoned every eight planes.
    """
    ones, zero = np.uint64(2**64 - 1), np.uint64(0)
    entry, width = np.arange(len(queries)), max(1, radius.bit_length())
    spare = 2**width - 1 - radius
    counters = [np.full(len(queries), ones if spare >> k & 1 else zero) for k in range(width)]
    over = ~used[words]
    for b in range(64):
        carry = planes[b][words[entry]] ^ (zero - (queries[entry] >> np.uint64(b) & np.uint64(1)))
        for k in range(width):
            counters[k], carry = counters[k] ^ carry, counters[k] & carry
        over |= carry
        if b % 8 == 7:
            live = over != ones
            if not live.all():
                entry, over, counters = entry[live], over[live], [c[live] for c in counters]
    return entry, ~over


def link_buckets(buckets: list[np.ndarray], radius: int) -> list[tuple[int, int]]:
    """Links that connect exactly what pairs within ``radius`` connect, at most one per member."""
    sizes = np.array([len(b) for b in buckets])
    n_words = -(-sizes // 64)
    first_word = np.cumsum(n_words) - n_words
    lanes, used = np.zeros(n_words.sum() * 64, np.uint64), np.zeros(n_words.sum() * 64, np.uint64)
    at = np.concatenate([np.arange(n) + w * 64 for n, w in zip(sizes, first_word)])
    lanes[at], used[at] = np.concatenate(buckets).astype(np.int64).view(np.uint64), 1
    planes, used = _planes(lanes), _planes(used)[0]
    parent = {}

    def root(x: int) -> int:
        while parent.setdefault(x, x) != x:
            parent[x] = x = parent[parent[x]]
        return x

    of = np.repeat(np.arange(len(sizes)), sizes)
    cost = np.cumsum(n_words[of])
    for lo, hi in _slices(cost):
        q = np.repeat(np.arange(lo, hi), n_words[of[lo:hi]])
        run = np.arange(len(q)) - np.repeat(cost[lo:hi] - n_words[of[lo:hi]] - (cost[lo - 1] if lo else 0), n_words[of[lo:hi]])
        words = first_word[of[q]] + run
        entry, near = _near_lanes(lanes[at[q]], words, planes, used, radius)
        hit, lane = np.nonzero(np.unpackbits(near.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little"))
        left, right = at[q[entry[hit]]], words[entry[hit]] * 64 + lane
        for a, b in zip(left[left < right].tolist(), right[left < right].tolist()):
            a, b = root(a), root(b)
            parent[max(a, b)] = min(a, b)
    signed = lanes.view(np.int64)
    return [(int(signed[x]), int(signed[root(x)])) for x in list(parent) if root(x) != x]


def _slices(cost: np.ndarray) -> Iterator[tuple[int, int]]:
    """Runs of queries whose entries number about ENTRIES."""
    lo = 0
    while lo < len(cost):
        hi = max(lo + 1, int(np.searchsorted(cost, (cost[lo - 1] if lo else 0) + ENTRIES, "right")))
        yield lo, hi
        lo = hi


def fingerprint_links(prints: DataFrame, radius: int) -> DataFrame:
    """Links (``a``, ``b``) between distinct fingerprints of column ``fp``: their connected
    components are those of all pairs within ``radius`` bits."""
    masks = [sum(0xFF << 8 * b for b in range(8) if b not in free) for free in combinations(range(8), radius)]
    signed = [m - 2**64 if m >= 2**63 else m for m in masks]
    keys = F.explode(F.array(*[F.struct(F.lit(i).cast("byte").alias("choice"), F.col("fp").bitwiseAND(F.lit(m)).alias("kept")) for i, m in enumerate(signed)]))
    buckets = prints.select("fp", keys.alias("key")).groupBy("key.choice", "key.kept").agg(F.collect_list("fp").alias("members")).filter(F.size("members") > 1)

    def link(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            if len(batch):
                yield pd.DataFrame(link_buckets(list(batch["members"]), radius), columns=["a", "b"], dtype="int64")

    return buckets.select("members").mapInPandas(link, "a long, b long").distinct()


def _star(edges: DataFrame, name: str) -> DataFrame:
    """Point all neighbours ``v`` of each ``u`` at the smallest of them and ``u``."""
    least = staged(edges.groupBy("u").agg(F.least(F.min("v"), F.col("u")).alias("m")), f"{name}-least")
    return edges.join(least, "u")


def connected_components(links: DataFrame) -> DataFrame:
    """``node`` and ``root`` (the smallest node of its component) for each node that has a link.

    Alternates large-star and small-star steps, each a pre-aggregated minimum and a join,
    until the links are stars around their roots. The rounds grow with the logarithm of the
    largest component; every round is written to shared storage.
    """
    pairs = links.filter("a != b").select(F.greatest("a", "b").alias("u"), F.least("a", "b").alias("v")).distinct()
    pairs, before = staged(pairs, "links"), None
    while True:
        both = pairs.union(pairs.select(F.col("v").alias("u"), F.col("u").alias("v")))
        large = staged(_star(both, "large-star").filter("v > u").select(F.col("v").alias("u"), F.col("m").alias("v")).distinct(), "large-star")
        small = _star(large, "small-star").select("u", "v", "m")
        pairs = staged(
            small.select("u", F.col("m").alias("v")).union(small.filter("v != m").select(F.col("v").alias("u"), F.col("m").alias("v"))).distinct(),
            "small-star",
        )
        state = pairs.agg(F.count("*"), F.sum(F.xxhash64("u", "v").cast("decimal(38,0)"))).first()
        if state == before or not state[0]:
            break
        before = state
    roots = pairs.select(F.col("v").alias("node"), F.col("v").alias("root")).distinct()
    return pairs.select(F.col("u").alias("node"), F.col("v").alias("root")).union(roots)


def near_duplicates(docs: DataFrame, shingle_words: int = 3, radius: int = 2, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per input row: id, ``fingerprint`` (16 hex digits) and ``component_id``, the
    smallest id that links of at most ``radius`` differing bits reach, its own included.

    Null texts are empty; texts without words share fingerprint zero and link like others.
    Null ids never name a component that holds another id.
    """

    @F.pandas_udf("long")
    def prints_of(texts: pd.Series) -> pd.Series:
        return pd.Series([fingerprint(t, shingle_words) for t in texts], dtype="int64")

    rows = staged(docs.select(F.col(id_col).alias("id"), prints_of(text_or_empty(text_col)).alias("fp")), "fingerprints")
    classes = staged(rows.groupBy("fp").agg(F.min("id").alias("least_id")), "fingerprint-classes")
    linked = classes.join(connected_components(fingerprint_links(classes.select("fp"), radius)).withColumnRenamed("node", "fp"), "fp")
    linked = staged(linked, "linked-fingerprints")
    named = linked.join(linked.groupBy("root").agg(F.min("least_id").alias("component_id")), "root").select("fp", "component_id")
    named = staged(classes.join(named, "fp", "left").select("fp", F.coalesce("component_id", "least_id").alias("component_id")), "components")
    return rows.join(named, "fp").select(F.col("id").alias(id_col), F.lpad(F.lower(F.hex("fp")), 16, "0").alias("fingerprint"), "component_id")
