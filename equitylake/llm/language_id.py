"""Language identification by cross-parsing: the language that needs fewest phrases wins.

A suffix automaton of labelled text per language knows every substring of it. Reading a
text through the automaton cuts it into phrases, each the longest that occurs in the
labelled text. Related text needs few phrases, foreign text many. Letters are lower-cased
and everything else counts as one gap between words, so marks and digits carry no weight.

Texts are read in parallel lanes of fixed length. A lane first reads the characters before it, without
counting, so that it enters its own in the middle of a phrase as one single reading would.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from equitylake.llm.common import text_or_empty

UNDETERMINED = "und"
#: Characters a lane counts, those before them that it also reads, and characters coded at once.
LANE, RUN_IN = 256, 64
BLOCK_CHARS = 2_000_000
#: Character classes: the padding, the gap, any letter that no labelled text has, then the learned letters.
PAD, GAP, RARE, N_CLASSES = 0, 1, 2, 64
#: Where there are more letters than classes, the rarer ones are spelled: a first class and one or
#: more further ones, each out of this many. Four classes spell more letters than Unicode has.
DIGITS = 20
FURTHER, FIRST = N_CLASSES - DIGITS, N_CLASSES - 2 * DIGITS
#: Counts, in the high bits of a transition, the phrases it ends.
CUT_BIT = 28
CUT = 1 << CUT_BIT


@dataclass
class LanguageModel:
    """Names in ascending order; the class of each code point, or its
    classes padded to one length; per language its closed
    transition table (next row offset by row offset and class) and the bits a phrase costs."""

    languages: list[str]
    classes: np.ndarray
    tables: list[np.ndarray]
    phrase_bits: list[float]


def _codes(text: str, classes: np.ndarray) -> np.ndarray:
    """Character classes of lower-cased text, runs of gaps reduced to one."""
    codes = classes[np.frombuffer(text.encode("utf-32-le", "surrogatepass"), "<u4")]
    if codes.ndim > 1:
        codes = codes[codes != PAD]
    keep = codes != GAP
    keep[1:] |= codes[:-1] != GAP
    return codes[keep]


def suffix_table(codes: np.ndarray) -> np.ndarray:
    """Transitions of the suffix automaton of ``codes``, closed: where no longer match
    exists, the phrase is cut and the next one starts with the current character. A character
    that ``codes`` lacks is a phrase by itself."""
    moves, link, longest, last = [{}], [-1], [0], 0
    for c in codes.tolist():
        new, at = len(moves), last
        moves.append({})
        longest.append(longest[last] + 1)
        link.append(0)
        while at >= 0 and c not in moves[at]:
            moves[at][c] = new
            at = link[at]
        if at >= 0:
            to = moves[at][c]
            if longest[at] + 1 != longest[to]:
                moves.append(dict(moves[to]))
                longest.append(longest[at] + 1)
                link.append(link[to])
                link[to] = split = len(moves) - 1
                while at >= 0 and moves[at].get(c) == to:
                    moves[at][c] = split
                    at = link[at]
                to = split
            link[new] = to
        last = new
    table = np.full((len(moves), N_CLASSES), -1, np.int32)
    for row, own in enumerate(moves):
        table[row, list(own)] = list(own.values())
    restart = np.where(table[0] >= 0, table[0] * N_CLASSES + CUT, 2 * CUT)
    table = np.where(table >= 0, table * N_CLASSES, restart)
    table[0, table[0] >= CUT] = CUT
    table[:, PAD] = np.arange(len(moves)) * N_CLASSES
    return table.astype(np.int32).ravel()


def letter_classes(letters: list[str]) -> np.ndarray:
    """Classes of every code point, given the learned letters from the most frequent on; no two of these share theirs."""
    classes = np.fromiter((RARE if chr(c).isalpha() else GAP for c in range(0x110000)), np.uint8, 0x110000)
    single = len(letters) if len(letters) < N_CLASSES - RARE else FIRST - RARE - 1
    for i, letter in enumerate(sorted(letters[:single]), RARE + 1):
        classes[ord(letter)] = i
    spelled = np.array([ord(letter) for letter in sorted(letters[single:])], np.int64)
    if not len(spelled):
        return classes
    width = next(n for n in (2, 3, 4) if DIGITS**n >= len(spelled))
    classes = np.pad(classes[:, None], ((0, 0), (0, width - 1)), constant_values=PAD)
    classes[spelled] = np.stack(np.unravel_index(np.arange(len(spelled)), (DIGITS,) * width), 1) + [FIRST, *[FURTHER] * (width - 1)]
    return classes


def learn_languages(
    labelled: DataFrame, text_col: str = "text", lang_col: str = "lang", excerpts: int = 120, excerpt_chars: int = 250, seed: int = 7
) -> LanguageModel:
    """Fit on a bounded sample: about ``excerpts`` passages of ``excerpt_chars`` per language.

    Rows without text or language teach nothing. Only the sample reaches the driver.
    """
    known = labelled.select(F.col(text_col).alias("text"), F.col(lang_col).cast("string").alias("lang")).filter("lang IS NOT NULL AND text IS NOT NULL")
    rows = {r["lang"]: r["count"] for r in known.groupBy("lang").count().collect()}
    start = (F.rand(seed) * F.greatest(F.length("text") - excerpt_chars, F.lit(0))).cast("int") + 1
    sample = known.sampleBy("lang", {lang: min(1.0, excerpts / n) for lang, n in rows.items()}, seed)
    texts: dict[str, list[str]] = {}
    for lang, text in sample.select("lang", F.substring("text", start, F.lit(excerpt_chars))).collect():
        texts.setdefault(lang, []).append(text.lower())
    joined = {lang: "\n".join(sorted(texts[lang])) for lang in sorted(texts)}
    letters = Counter(c for text in joined.values() for c in text if c.isalpha())
    classes = letter_classes([letter for letter, _ in letters.most_common()])
    coded = {lang: _codes(text, classes) for lang, text in joined.items()}
    coded = {lang: codes for lang, codes in coded.items() if (codes != GAP).any()}
    return LanguageModel(list(coded), classes, [suffix_table(c) for c in coded.values()], [float(np.log2(1 + len(c))) for c in coded.values()])


def _phrases(codes: np.ndarray, table: np.ndarray, run_in: int = 0) -> np.ndarray:
    """Phrases that end in each lane after its ``run_in``, and the one it leaves open in a last row; ``codes`` has one column a lane."""
    state, count = np.zeros(codes.shape[1], np.int32), np.zeros(codes.shape[1], np.int32)
    for i, step in enumerate(codes):
        state = table[state + step]
        if i >= run_in:
            count += state >> CUT_BIT
        state &= CUT - 1
    return np.stack([count, state > 0])


def _predict(texts: list[str], model: LanguageModel) -> Iterator[tuple[str, float]]:
    if not texts:
        return
    coded = [_codes(t.lower(), model.classes) for t in texts]
    lanes = np.array([max(1, -(-len(c) // LANE)) for c in coded])
    grid = np.zeros((lanes.sum(), RUN_IN + LANE), np.uint8)
    last = np.cumsum(lanes) - 1
    for at, n, codes in zip(last, lanes, coded):
        padded = np.zeros(RUN_IN + n * LANE, np.uint8)
        padded[RUN_IN : RUN_IN + len(codes)] = codes
        grid[at - n + 1 : at + 1] = np.lib.stride_tricks.sliding_window_view(padded, RUN_IN + LANE)[::LANE]
    steps = np.ascontiguousarray(grid.T)
    costs = np.empty((len(model.tables), len(texts)))
    for i, (table, bits) in enumerate(zip(model.tables, model.phrase_bits)):
        ended, open_ = _phrases(steps, table, RUN_IN)
        costs[i] = (np.add.reduceat(ended, last - lanes + 1) + open_[last]) * bits
    for codes, cost in zip(coded, costs.T):
        if not len(cost) or not (codes > GAP).any():
            yield UNDETERMINED, 0.0
        elif len(cost) == 1:
            yield model.languages[0], 1.0
        else:
            best, second = np.partition(cost, 1)[:2]
            yield model.languages[int(cost.argmin())], float(1 - best / second)


def identify_languages(docs: DataFrame, model: LanguageModel, text_col: str = "text") -> DataFrame:
    """Add ``lang_pred`` and ``score``, the saving over the second-best language (0 to 1).

    A text that is null or has no letter, and any text when no language was learned, is
    ``und`` with score 0. Equal costs go to the first language by name. Columns that already
    have one of the two names are replaced.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)

    @F.pandas_udf("lang string, score double")
    def predict(texts: pd.Series) -> pd.DataFrame:
        out, held, size = [], [], 0
        for text in texts:
            held.append(text)
            size += len(text)
            if size > BLOCK_CHARS:
                out += _predict(held, shared.value)
                held, size = [], 0
        return pd.DataFrame(out + list(_predict(held, shared.value)), columns=["lang", "score"])

    # Marked nondeterministic so that a filter on the result doesn't run the parsing twice.
    found = docs.withColumn("lang_pred", predict.asNondeterministic()(text_or_empty(text_col)))
    return found.withColumn("score", F.col("lang_pred.score")).withColumn("lang_pred", F.col("lang_pred.lang"))
