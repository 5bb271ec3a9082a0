"""Text quality from a factorisation machine over hashed words, structure and metadata.

The score of a text is a logistic function of a linear part plus, for every pair of its features,
the product of the two features' low-rank vectors. The sum over all pairs takes linear time, as
half of the square of the sum less the sum of squares in each factor.
"""

from __future__ import annotations

import zlib
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from equitylake.llm.common import text_or_empty

WORD_BUCKETS = 1 << 14
#: Steps into which each structure statistic is cut; every step is a feature of its own.
STEPS = 16
UPPER, DIGITS = bytes(range(65, 91)), bytes(range(48, 58))
MARKS = bytes(b for b in range(33, 127) if not chr(b).isalnum() and chr(b) not in ".,'")
N_STATISTICS = 9
N_FEATURES = WORD_BUCKETS + N_STATISTICS * STEPS
CACHED_WORDS = 500_000


class _Buckets(dict):
    """Hash bucket by word, remembered for the words a worker has seen."""

    def __missing__(self, word: bytes) -> int:
        if len(self) > CACHED_WORDS:
            self.clear()
        self[word] = bucket = zlib.crc32(word.lower()) % WORD_BUCKETS
        return bucket


_buckets = _Buckets()


def features(text: str, length: float | None) -> tuple[np.ndarray, np.ndarray]:
    """Feature numbers and values; words share one unit of length, each statistic has its own.

    ``length`` is the document's recorded length; none, or one that is no number, is a step of
    its own.
    """
    body = text.encode("utf-8", "surrogatepass")
    words, lines = body.split(), body.split(b"\n")
    n, counts = max(1, len(body)), Counter(words)
    share = lambda kind: 1 - len(body.translate(None, kind)) / n if body else 0.0
    levels = [
        8 * share(UPPER), 8 * share(DIGITS), 8 * share(MARKS), len(counts) / max(1, len(words)), len(set(lines)) / len(lines),
        len(body) / max(1, len(words)) / 24, np.log2(1 + len(words)) / STEPS, max(counts.values(), default=0) / max(1, len(words)),
        (1 + np.log2(1 + length)) / 24 if length is not None and 0 <= length < np.inf else 0.0,
    ]
    steps = [WORD_BUCKETS + i * STEPS + min(STEPS - 1, int(level * STEPS)) for i, level in enumerate(levels)]
    hashed = np.fromiter(map(_buckets.__getitem__, counts), np.int64, len(counts))
    weights = np.log1p(np.fromiter(counts.values(), np.float64, len(counts)))
    return np.concatenate([hashed, steps]), np.concatenate([weights / max(1e-9, np.sqrt((weights**2).sum())), np.ones(len(steps))])


@dataclass
class FactorisationMachine:
    bias: float
    linear: np.ndarray
    factors: np.ndarray

    def scores(self, rows: list[tuple[np.ndarray, np.ndarray]]) -> np.ndarray:
        sums = np.array([self._sum(at, x) for at, x in rows]).reshape(len(rows))
        return 1 / (1 + np.exp(-np.clip(sums, -30, 30)))

    def _sum(self, at: np.ndarray, x: np.ndarray) -> float:
        terms = self.factors[at] * x[:, None]
        return self.bias + self.linear[at] @ x + 0.5 * float((terms.sum(0) ** 2).sum() - (terms**2).sum())


def fit_machine(rows: list[tuple[np.ndarray, np.ndarray]], labels: np.ndarray, rank: int = 8, epochs: int = 12, rate: float = 0.05, decay: float = 1e-5, seed: int = 3) -> FactorisationMachine:
    """Logistic fit by mini-batches with per-weight step sizes (AdaGrad)."""
    rng = np.random.default_rng(seed)
    share = np.clip(labels.mean(), 0.01, 0.99) if len(labels) else 0.5
    weights = np.concatenate([np.zeros((N_FEATURES, 1)), rng.normal(0, 0.01, (N_FEATURES, rank))], axis=1)
    bias, seen = float(np.log(share / (1 - share))), np.full_like(weights, 1e-8)
    for order in (rng.permutation(len(rows)) for _ in range(epochs if rows else 0)):
        for batch in np.array_split(order, max(1, len(order) // 64)):
            at, x = (np.concatenate([rows[i][k] for i in batch]) for k in (0, 1))
            row = np.repeat(np.arange(len(batch)), [len(rows[i][0]) for i in batch])
            first = np.searchsorted(row, np.arange(len(batch)))
            terms = weights[at] * x[:, None]
            sums = np.add.reduceat(terms, first)
            squares = np.add.reduceat(terms[:, 1:] ** 2, first)
            score = bias + sums[:, 0] + 0.5 * (sums[:, 1:] ** 2 - squares).sum(1)
            error = (1 / (1 + np.exp(-np.clip(score, -30, 30))) - labels[batch]) / len(batch)
            slope = np.concatenate([np.ones((len(at), 1)), sums[row, 1:] - terms[:, 1:]], axis=1) * (x * error[row])[:, None]
            touched, where = np.unique(at, return_inverse=True)
            step = np.stack([np.bincount(where, slope[:, k]) for k in range(rank + 1)], axis=1) + decay * weights[touched]
            seen[touched] += step**2
            weights[touched] -= rate * step / np.sqrt(seen[touched])
            bias -= rate * float(error.sum())
    return FactorisationMachine(bias, weights[:, 0].copy(), weights[:, 1:].copy())


def learn_quality(
    docs: DataFrame, labels: DataFrame, label_col: str, max_rows: int = 6000, id_col: str = "doc_id", text_col: str = "text", length_col: str = "n_chars", seed: int = 3
) -> FactorisationMachine:
    """Fit on at most ``max_rows`` labelled documents, drawn over all labels by a seeded hash.

    Null labels teach nothing. Without any label every score is one half.
    """
    chosen = labels.filter(F.col(label_col).isNotNull()).select(F.col(id_col).alias("label_id"), F.col(label_col).cast("double").alias("label"))
    chosen = docs.sparkSession.createDataFrame(chosen.orderBy(F.xxhash64("label_id", F.lit(seed)), "label").limit(max_rows).collect(), chosen.schema)
    rows = docs.select(F.col(id_col).alias("id"), text_or_empty(text_col).alias("text"), F.col(length_col).cast("double").alias("length"))

    def extract(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            found = [features(t, n) for t, n in zip(batch["text"], batch["length"])]
            yield pd.DataFrame({"id": batch["id"], "label": batch["label"], "at": [a for a, _ in found], "x": [x for _, x in found]})

    labelled = rows.join(F.broadcast(chosen), F.col("id") == F.col("label_id")).select("id", "text", "length", "label")
    table = labelled.mapInPandas(extract, "id long, label double, at array<long>, x array<double>").toPandas().sort_values(["id", "label"], ignore_index=True)
    return fit_machine([(np.asarray(a), np.asarray(x)) for a, x in zip(table["at"], table["x"])], table["label"].to_numpy())


def score_quality(docs: DataFrame, model: FactorisationMachine, threshold: float, text_col: str = "text", length_col: str = "n_chars") -> DataFrame:
    """Add ``score`` (0 to 1, higher is better) and ``predicted`` (1 from ``threshold`` on).

    Null texts are scored as empty ones. Columns that already have one of the names are replaced.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)

    @F.pandas_udf("double")
    def score(texts: pd.Series, lengths: pd.Series) -> pd.Series:
        return pd.Series(np.concatenate([shared.value.scores([features(t, n)]) for t, n in zip(texts, lengths)]) if len(texts) else [], dtype="float64")

    scored = docs.withColumn("score", score(text_or_empty(text_col), F.col(length_col).cast("double")))
    return scored.withColumn("predicted", (F.col("score") >= threshold).cast("int"))
