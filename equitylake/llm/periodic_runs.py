"""Periodic runs: stretches of a text that repeat the same few words over and over.

A run of period ``q`` is longer than three periods, so for the power of two ``B`` with
``B <= q < 2B`` it holds a whole aligned block of ``B`` words, and that block comes again ``q``
words later. At each such scale every block is compared with all starts in the window after it:
the sum of squared differences of their word codes is zero only where they agree, and a number
theoretic transform gives all these sums at once, exactly modulo a prime. A zero may still be a
multiple of the prime, so each distance found is only a seed: the words themselves are compared
around it, which gives the run's true ends. Blocks with a word that doesn't come again within the
window can't match and are not compared.

Texts are joined, longest first, so that a scale reads only the texts long enough for it.
"""

from __future__ import annotations

from functools import lru_cache

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from equitylake.llm.common import text_or_empty

#: A prime with roots of unity of order 2**26, one of its generators, and 2**32 modulo the prime.
PRIME, GENERATOR = 469762049, 3
RADIX = 2**32 % PRIME
P, TWO_P = np.uint64(PRIME), np.uint64(2 * PRIME)
LOW, HALF = np.uint64(2**32 - 1), np.uint64(32)
NEGATIVE_INVERSE = np.uint64(-pow(PRIME, -1, 2**32) % 2**32)
#: Words searched together, and numbers transformed together; one longer text goes alone.
BLOCK_WORDS, CELLS = 1 << 17, 1 << 16

RUNS = "array<struct<start: long, length: long, period: long>>"


def _reduced(x: np.ndarray) -> np.ndarray:
    """``x / 2**32`` modulo the prime, below twice the prime, for ``x`` below ``PRIME * 2**32``."""
    t = x * NEGATIVE_INVERSE
    t &= LOW
    t *= P
    t += x
    t >>= HALF
    return t


def _below(x: np.ndarray, bound: np.uint64) -> np.ndarray:
    """``x`` less ``bound`` where it reaches it; smaller values wrap around and lose."""
    return np.minimum(x, x - bound)


@lru_cache(maxsize=64)
def _roots(half: int, inverse: bool) -> np.ndarray:
    """Powers of the root of order ``2 * half``, times 2**32, as a column."""
    root = pow(GENERATOR, (PRIME - 1) // (2 * half), PRIME)
    root = pow(root, -1, PRIME) if inverse else root
    powers = np.array([RADIX], np.uint64)
    while len(powers) < half:
        powers = np.concatenate([powers, powers * np.uint64(pow(root, len(powers), PRIME)) % P])
    return powers[:, None]


def _transform(a: np.ndarray) -> None:
    """Forward transform of each column in place; the order of its rows is bit-reversed."""
    half = len(a) // 2
    while half:
        pairs = a.reshape(-1, 2, half, a.shape[1])
        u, v = pairs[:, 0], pairs[:, 1]
        difference = u - v
        difference += TWO_P
        pairs[:, 0] = _below(u + v, TWO_P)
        pairs[:, 1] = _reduced(difference * _roots(half, False))
        half //= 2


def _transform_back(a: np.ndarray) -> None:
    """Inverse of ``_transform``, times the number of rows."""
    half = 1
    while half < len(a):
        pairs = a.reshape(-1, 2, half, a.shape[1])
        u, v = pairs[:, 0], _reduced(pairs[:, 1] * _roots(half, True))
        difference = u - v
        difference += TWO_P
        pairs[:, 0] = _below(u + v, TWO_P)
        pairs[:, 1] = _below(difference, TWO_P)
        half *= 2


def gaps_to_next(words: np.ndarray) -> np.ndarray:
    """How far ahead each word comes again; for its last occurrence, more than any distance."""
    order = np.argsort(words, kind="stable")
    gaps = np.full(len(words), np.iinfo(np.int64).max)
    again = words[order[1:]] == words[order[:-1]]
    gaps[order[:-1][again]] = np.diff(order)[again]
    return gaps


def block_matches(codes: np.ndarray, gaps: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Aligned blocks of ``size`` codes and the distances from ``size`` to ``2 * size - 1`` at
    which they come again. No match is missed; a few may be false."""
    blocks = len(codes) // size
    able = np.flatnonzero(gaps[: blocks * size].reshape(-1, size).max(1) < 2 * size)
    if not len(able):
        return able, able
    padded = np.concatenate([codes[: blocks * size], np.zeros(2 * size, np.uint64)])
    tail = codes[blocks * size :]
    padded[blocks * size : blocks * size + len(tail)] = tail
    grid = padded.reshape(-1, size).T
    sums = np.concatenate([[np.uint64(0)], np.cumsum(padded * padded % P)])
    sums = (sums[size:] - sums[:-size]) % P
    scale = np.uint64(RADIX * RADIX * pow(2 * size, -1, PRIME) % PRIME)
    found = []
    step = max(1, CELLS // (2 * size))
    for lo in range(0, len(able), step):
        some = able[lo : lo + step]
        own, window = np.zeros((2 * size, len(some)), np.uint64), np.empty((2 * size, len(some)), np.uint64)
        own[:size] = grid[::-1, some]
        window[:size], window[size:] = grid[:, some + 1], grid[:, some + 2]
        _transform(own)
        _transform(window)
        own = _reduced(own * window)
        _transform_back(own)
        products = _below(_reduced(own[size - 1 : 2 * size - 1] * scale), P)
        starts = some * size
        squares = sums[starts] + sums[starts + size + np.arange(size)[:, None]]
        distance, block = np.nonzero(_below(squares, P) == _below(products + products, P))
        found.append((some[block], distance + size))
    return tuple(np.concatenate(part) for part in zip(*found))


def runs_of(words: np.ndarray, reach_of: list[int], min_length: int, min_repeats: int) -> list[tuple[int, int, int]]:
    """Start, length and period of every run in ``words``, word numbers of joined texts.

    ``reach_of`` gives, for block sizes 1, 2, 4 and so on, how many of the words belong to
    texts long enough for them. A stretch with period ``d`` inside a run of a smaller period is
    that run again, so it is left out.
    """
    codes = np.random.default_rng(5).integers(0, PRIME, int(words.max(initial=0)) + 1, np.uint64)[words]
    gaps, runs = gaps_to_next(words), []
    covered = np.zeros(len(words), np.int64)
    for k, reach in enumerate(reach_of):
        size, fresh = 1 << k, set()
        block, distance = block_matches(codes[:reach], gaps, size)
        inside = covered[block * size] >= (block + 1) * size + distance
        block, distance = block[~inside], distance[~inside]
        order = np.lexsort((block, distance))
        block, distance = block[order], distance[order]
        first = np.ones(len(block), bool)
        first[1:] = (np.diff(block) != 1) | (np.diff(distance) != 0)
        at = np.flatnonzero(first)
        count = np.diff(np.append(at, len(block)))
        needed = np.maximum(min_length, min_repeats * distance[at]) - distance[at]
        long_enough = count * size + 2 * (size - 1) >= needed
        for b, n, d, least in zip(block[at][long_enough], count[long_enough], distance[at][long_enough], needed[long_enough]):
            lo, hi = max(0, b * size - size + 1), min(reach - d, (b + n + 1) * size - 1)
            same = np.concatenate([[False], words[lo:hi] == words[lo + d : hi + d], [False]])
            edges = np.flatnonzero(same[1:] != same[:-1])
            fresh.update((int(lo + a), int(e - a + d), int(d)) for a, e in zip(edges[::2], edges[1::2]) if e - a >= least)
        if fresh:
            runs += fresh
            for start, length, _ in fresh:
                covered[start] = max(covered[start], start + length)
            covered = np.maximum.accumulate(covered)
    return runs


def _search(texts: list[list[bytes]], min_length: int, min_repeats: int) -> list[list[tuple[int, int, int]]]:
    """Runs of each text, by start, then period."""
    order = sorted(range(len(texts)), key=lambda i: -len(texts[i]))
    joined: list[object] = []
    first = []
    for i in order:
        first.append(len(joined))
        joined += texts[i]
        joined.append(i)
    number = {word: n for n, word in enumerate(dict.fromkeys(joined))}
    words = np.fromiter(map(number.__getitem__, joined), np.int64, len(joined))
    lengths = np.array([len(texts[i]) for i in order])
    reach, size = [], 1
    while (deep := int((lengths >= max(min_length, min_repeats * size)).sum())):
        reach.append(first[deep] if deep < len(first) else len(joined))
        size *= 2
    found: list[list[tuple[int, int, int]]] = [[] for _ in texts]
    for start, length, period in runs_of(words, reach, min_length, min_repeats):
        at = int(np.searchsorted(first, start, "right")) - 1
        found[order[at]].append((start - first[at], length, period))
    return [sorted(runs, key=lambda run: (run[0], run[2])) for runs in found]


def _collapsed(words: list[bytes], runs: list[tuple[int, int, int]]) -> str:
    keep = np.ones(len(words), bool)
    for start, length, period in runs:
        keep[start + period : start + length] = False
    return b" ".join(words if keep.all() else [words[i] for i in np.flatnonzero(keep)]).decode("utf-8", "surrogatepass")


def find_periodic_runs(docs: DataFrame, min_length: int = 6, min_repeats: int = 4, text_col: str = "text") -> DataFrame:
    """Add ``runs`` and ``collapsed_text`` to every row.

    A run is a stretch of words with smallest period ``period``, at least ``min_length`` words and
    ``min_repeats`` (three or more) periods long, that no neighbouring word extends. Words end at
    ASCII white space and are compared as they are; runs may overlap. ``collapsed_text`` has the
    words, joined by one space, without those that a run repeats after its first period.

    Null and empty texts have no runs and an empty ``collapsed_text``. Every row is judged by
    itself, so repeated rows get equal results; an empty table gives an empty one. Columns that
    already have one of the two names are replaced.
    """
    if min_repeats < 3:
        raise ValueError("min_repeats must be at least 3")

    @F.pandas_udf(f"runs {RUNS}, collapsed string")
    def search(texts: pd.Series) -> pd.DataFrame:
        out, held, size = [], [], 0

        def flush() -> None:
            found = _search(held, min_length, min_repeats)
            out.extend(([dict(zip(("start", "length", "period"), run)) for run in runs], _collapsed(words, runs)) for words, runs in zip(held, found))
            held.clear()

        for text in texts:
            held.append(text.encode("utf-8", "surrogatepass").split())
            size += len(held[-1])
            if size > BLOCK_WORDS:
                flush()
                size = 0
        flush()
        return pd.DataFrame(out, columns=["runs", "collapsed"])

    found = docs.withColumn("runs", search(text_or_empty(text_col)))
    return found.withColumn("collapsed_text", F.col("runs.collapsed")).withColumn("runs", F.col("runs.runs"))


def summarise_runs(found: DataFrame, id_col: str = "doc_id") -> DataFrame:
    """Per row of ``find_periodic_runs``: ``n_runs``; ``start``, ``length``, ``period`` and
    ``exponent_milli`` (thousandths of length by period) of the run that repeats most, null without
    one; SHA-256 digests of all runs and of the collapsed text.

    Ties go to the run that starts first, then to the shorter period.
    """

    def order(a: Column, b: Column) -> Column:
        gain = b["length"] * a["period"] - a["length"] * b["period"]
        later = F.when(a["start"] != b["start"], F.signum(a["start"] - b["start"])).otherwise(F.signum(a["period"] - b["period"]))
        return F.when(gain != 0, F.signum(gain)).otherwise(later).cast("int")

    best = F.get(F.array_sort("runs", order), F.lit(0))
    lines = F.transform("runs", lambda run: F.concat_ws(",", run["start"], run["length"], run["period"]))
    listed = F.array_join(F.transform(lines, lambda line: F.concat(line, F.lit("\n"))), "")
    rows = found.select(id_col, F.size("runs").cast("long").alias("n_runs"), best.alias("best"), F.sha2(listed, 256).alias("runs_sha256"), F.sha2("collapsed_text", 256).alias("collapsed_sha256"))
    milli = F.expr("1000 * best.length div best.period")
    return rows.select(id_col, "n_runs", "best.start", "best.length", "best.period", milli.alias("exponent_milli"), "runs_sha256", "collapsed_sha256")
