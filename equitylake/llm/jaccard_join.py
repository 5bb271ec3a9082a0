"""Exact similarity join of documents by the Jaccard similarity of their word shingles.

Sets as similar as asked differ in few shingles, at most a ``tolerance`` that depends on their size.
So the shingles are dealt by hash into segments, and the differences can't reach all of them: with one
segment more than the tolerance, some segment is equal in both sets. A segment may also be indexed with
its one-deletion neighbourhood, that is, as it is and without each shingle in turn. Such segments
still meet with one difference and count as two, so fewer and larger ones do, which fewer unlike sets
share. Sizes form bands with a common number of segments; a cost model picks how many of them get
neighbourhoods. A set is indexed in its own band and in the next smaller one, where its smaller
partners are.

Equal sets count as one from the start. Sets that share an indexed segment form a bucket; buckets that overlap
become one while that stays small. In its bucket, each set is compared in full. Buckets return a root and a
number of links per set, never the pairs.
"""

from __future__ import annotations

from functools import lru_cache

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from equitylake.llm.common import staged, text_or_empty
from equitylake.llm.simhash import connected_components

STEP, HALF = np.uint64(0x9E3779B97F4A7C15), np.uint64(32)
#: Chance, for the cost model, that an unlike set has the same shingle; and the largest set size that bands cover.
CHANCE, LARGEST = 0.25, 2**31
#: Percentage of a band's largest size at which the band below ends. Wide bands need fewer entries, narrow ones have larger segments.
WIDTH = 80
#: Sets compared at once. A larger bucket is cut into tiles, and every two tiles meet in a bucket of their own.
TILE = 500


def _mixed(x: np.ndarray) -> np.ndarray:
    x = x * STEP
    return x ^ x >> HALF


def shingle_set(text: str, width: int) -> np.ndarray:
    """Distinct 64-bit codes of the shingles of ``width`` words, in order. A text with fewer words is
    one shingle, one without words has none. ASCII letters are lower-cased; words end at ASCII white space."""
    words = text.encode("utf-8", "surrogatepass").lower().split()
    width = min(width, len(words))
    codes, count = np.fromiter(map(xxhash.xxh64_intdigest, words), np.uint64, len(words)), len(words) - width + 1
    out = np.full(count if words else 0, width, np.uint64)
    for k in range(width):
        out = _mixed(out ^ codes[k : k + count])
    return np.unique(out)


@lru_cache(maxsize=4)
def band_tops(percent: int) -> np.ndarray:
    """Largest size of each band. Sets of the first band have no partner but their equals; the partners
    of any other set are in its own band or a neighbouring one."""
    tops = [-(-percent // (100 - percent)) - 1]
    while tops[-1] < LARGEST:
        tops.append(max(tops[-1] + 1, tops[-1] * 100 // min(percent, WIDTH)))
    return np.array(tops)


@lru_cache(maxsize=1024)
def allocation(top: int, percent: int, rows: int) -> tuple[int, int]:
    """Segments of a band and how many of them have neighbourhoods, at the least expected cost: the
    entries of a set plus the unlike sets among ``rows`` that it meets."""
    tolerance = top * (100 - percent) // percent
    near = np.arange((tolerance + 1) // 2 + 1)
    segments = tolerance + 1 - near
    load = top / segments
    meetings = rows * ((segments - near) * CHANCE**load + near * (1 + load) * CHANCE ** (load - 1))
    best = int(np.argmin(segments + near * load + meetings))
    return int(segments[best]), best


def signatures(shingles: np.ndarray, percent: int, rows: int) -> np.ndarray:
    """Codes of the indexed segments of a set."""
    tops, out = band_tops(percent), [np.empty(0, np.uint64)]
    own = int(np.searchsorted(tops, len(shingles)))
    below = own > 1 and len(shingles) <= int(tops[own - 1]) * 100 // percent
    for band in range(max(1, own - below), own + 1):
        segments, near = allocation(int(tops[band]), percent, rows)
        at = ((shingles >> HALF) % np.uint64(segments)).astype(np.int64)
        sums = _mixed(np.arange(segments, dtype=np.uint64) + np.uint64(band << 32))
        np.add.at(sums, at, shingles)
        out += [sums, sums[at[at < near]] - shingles[at < near]]
    return _mixed(np.concatenate(out))


def link_bucket(sets: list[np.ndarray], buckets: list[np.ndarray], copies: np.ndarray, bucket: int, percent: int) -> tuple[np.ndarray, np.ndarray]:
    """For each set of a bucket, the first one that links inside the bucket reach, and the number of documents
    it links to. A pair that also meets in an earlier bucket is counted only there."""
    sizes = np.array([len(s) for s in sets])
    owner, known = np.repeat(np.arange(len(sets)), sizes), np.unique(np.concatenate(sets), return_inverse=True)[1]
    earlier = [b[b < bucket] for b in buckets]
    b_owner, b_known = np.repeat(np.arange(len(sets)), [len(b) for b in earlier]), np.unique(np.concatenate(earlier), return_inverse=True)[1]
    root, links = np.arange(len(sets)), np.zeros(len(sets), np.int64)
    for i in range(len(sets)):
        mine = np.zeros(len(known), bool)
        mine[known[owner == i]] = True
        common = np.bincount(owner[mine[known]], minlength=len(sets))
        linked = 100 * common >= percent * (sizes + sizes[i] - common)
        roots = np.unique(root[linked])
        if len(roots) > 1:
            root[np.isin(root, roots)] = roots[0]
        linked[i] = False
        mine = np.zeros(len(b_known), bool)
        mine[b_known[b_owner == i]] = True
        linked[b_owner[mine[b_known]]] = False
        links[i] = copies[linked].sum()
    return root, links


def _buckets(met: DataFrame) -> DataFrame:
    """Buckets (``bucket``, ``node``) of two or more sets, given the sets (``node``) that have each ``signature``.

    Buckets of the same members are one, and so are buckets that overlap, unless they would hold over a tile of
    sets together. No bucket has more than two tiles.
    """
    tiles = F.ceil(F.col("n") / TILE).cast("int")
    entries = met.join(met.groupBy("signature").agg(F.count("*").alias("n")), "signature").withColumn("own", F.pmod(F.xxhash64("node"), tiles).cast("int"))
    entries = entries.withColumn("other", F.explode(F.sequence(F.lit(0), tiles - 1)))
    members = entries.groupBy("signature", F.least("own", "other").alias("a"), F.greatest("own", "other").alias("b")).agg(F.sort_array(F.collect_set("node")).alias("members"))
    members = staged(members.filter(F.size("members") > 1).select("members").distinct().withColumn("bucket", F.monotonically_increasing_id()), "buckets")
    rows = members.select("bucket", F.get("members", F.lit(0)).alias("a"), F.explode("members").alias("node"))
    groups = staged(connected_components(rows.select("a", F.col("node").alias("b"))), "bucket-groups")
    small = groups.groupBy("root").count().filter(F.col("count") <= TILE).select("root")
    small = staged(groups.join(small, "root").select((-1 - F.col("root")).alias("bucket"), "node"), "small-groups")
    return small.unionByName(rows.join(small.select("node"), "node", "left_anti").select("bucket", "node"))


def similar_documents(docs: DataFrame, min_percent: int = 80, shingle_words: int = 5, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per input row: id, ``n_shingles``, ``component_id`` (the smallest id that links reach,
    its own included) and ``n_links``, the number of other rows it links to.

    Two rows link when their sets' intersection is at least ``min_percent`` percent (50 to 99) of the union.
    Null and empty texts, and those without words, have no shingles and link to nothing. Repeated
    rows link to each other. A null id names a component only if all its ids are null. An empty table
    gives an empty result; other columns are ignored.
    """
    if not 50 <= min_percent <= 99:
        raise ValueError("min_percent must be from 50 to 99")
    n_rows = docs.count()
    docs = docs.select(F.col(id_col).alias("id"), text_or_empty(text_col).alias("text"))

    @F.pandas_udf("n long, digest binary, code long, signatures array<long>")
    def describe(texts: pd.Series) -> pd.DataFrame:
        sets = [shingle_set(t, shingle_words) for t in texts]
        digests = [xxhash.xxh3_128_digest(s.tobytes()) if len(s) else None for s in sets]
        codes = [int.from_bytes((digest or b"")[:8], "little", signed=True) for digest in digests]
        return pd.DataFrame({"n": map(len, sets), "digest": digests, "code": codes, "signatures": [signatures(s, min_percent, n_rows).view(np.int64) for s in sets]})

    @F.pandas_udf("digest binary, shingles binary")
    def full_set(texts: pd.Series) -> pd.DataFrame:
        sets = [shingle_set(t, shingle_words).tobytes() for t in texts]
        return pd.DataFrame([(xxhash.xxh3_128_digest(s), s) for s in sets], columns=["digest", "shingles"])

    def link(key: tuple, rows: pd.DataFrame) -> pd.DataFrame:
        sets = [np.frombuffer(s, np.uint64) for s in rows["shingles"]]
        root, links = link_bucket(sets, list(rows["buckets"]), rows["copies"].to_numpy(), key[0], min_percent)
        return pd.DataFrame({"a": rows["node"], "b": rows["node"].to_numpy()[root], "links": links})

    described = staged(docs.select("id", describe("text").alias("d")).select("id", "d.*"), "shingle-sets")
    classes = described.filter("digest IS NOT NULL").groupBy("digest").agg(F.min("id").alias("least_id"), F.count("*").alias("copies"))
    classes = staged(classes.withColumn("node", F.monotonically_increasing_id()), "shingle-classes")
    entries = described.select("digest", "code", F.explode("signatures").alias("signature"))
    shared = entries.groupBy("signature").agg(F.min("code").alias("low"), F.max("code").alias("high")).filter("low < high").select("signature")
    met = entries.join(staged(shared, "shared-signatures"), "signature").select("signature", "digest").distinct()
    buckets = _buckets(staged(met.join(classes, "digest").select("signature", "node"), "shared-entries"))

    held = buckets.groupBy("node").agg(F.collect_list("bucket").alias("buckets"))
    held = staged(held.join(classes, "node"), "bucket-members")
    wanted = held.select(F.col("least_id").alias("id")).distinct()
    texts = docs.join(wanted, docs["id"].eqNullSafe(wanted["id"]), "left_semi")
    sets = staged(texts.select(full_set("text").alias("s")).select("s.*").join(held, "digest").dropDuplicates(["node"]), "compared-sets")
    found = sets.withColumn("bucket", F.explode("buckets")).groupBy("bucket").applyInPandas(link, "a long, b long, links long")
    found = staged(found, "bucket-links")

    linked = connected_components(found.select("a", "b"))
    linked = staged(classes.join(linked, "node", "left").withColumn("root", F.coalesce("root", "node")), "linked-classes")
    named = linked.join(linked.groupBy("root").agg(F.min("least_id").alias("component_id")), "root")
    links = found.groupBy(F.col("a").alias("node")).agg(F.sum("links").alias("links"))
    named = named.join(links, "node", "left").select("digest", "component_id", (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("n_links"))
    rows = described.select("id", "n", "digest").join(staged(named, "components"), "digest", "left")
    return rows.select(F.col("id").alias(id_col), F.col("n").alias("n_shingles"), F.when(F.col("digest").isNull(), F.col("id")).otherwise(F.col("component_id")).alias("component_id"), F.coalesce("n_links", F.lit(0)).cast("long").alias("n_links"))
