"""Collocations: phrases whose words stand together far more often than their parts would by chance.

Phrases are counted with stripes. A stripe belongs to a prefix and counts the words that follow it.
Each task merges the stripes of its texts, and Spark adds up the same entries of all tasks. The
stripes of very frequent prefixes travel in parts, so that each keeps many tasks busy. The result holds everything the scores need: an entry is an extended phrase, the stripe of the
shorter prefix has the prefix's own total, and the largest entry around a phrase tells whether
a longer phrase subsumes it.

Words are counted first, then pairs, then all longer phrases. A phrase can only be frequent if everything
inside it is, so pairs leave out rare words and longer phrases leave out rare pairs. The tasks know the frequent
ones from a bitmap of fixed size; two phrases that share a bit cost some needless counting but change no result.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from equitylake.llm.common import staged, text_or_empty

UNKNOWN_LANGUAGE = "und"
#: Characters that end a piece of text; no phrase spans them. The mark is no byte of any UTF-8 text.
PIECE_ENDS, MARK = b".,;:!?\n\x0b\x0c\r", b"\xff"
TO_MARK = bytes.maketrans(PIECE_ENDS, MARK * len(PIECE_ENDS))
#: Bytes of text whose stripes a task merges at once.
BLOCK_BYTES = 16_000_000
#: Parts of the one stripe with an empty prefix, which counts single words, and of those whose prefix has only hot
#: words. A word is hot if it makes up this share of its language, so a language has 500 of them at most.
WORD_PARTS, HOT_PARTS, HOT_SHARE = 4096, 256, 0.002
#: Bits of the map of frequent phrases (16 MB) and of each of the parts it is built from.
MAP_BITS, PART_BITS = 27, 15
STEP = np.uint64(0x9E3779B97F4A7C15)
#: Parts that a language's phrases are ranked in before the best of all parts are ranked together.
RANK_PARTS = 64


def _slots(codes: np.ndarray, lang: str) -> np.ndarray:
    """Map positions of phrases, given the codes of their words in one column a word."""
    mixed = np.full(codes.shape[1], xxhash.xxh64_intdigest(lang.encode()), np.uint64)
    for word in codes:
        mixed = (mixed ^ word) * STEP
        mixed ^= mixed >> np.uint64(32)
    return (mixed * STEP) >> np.uint64(64 - MAP_BITS)


def _word_codes(words: list[bytes]) -> np.ndarray:
    return np.fromiter(map(xxhash.xxh64_intdigest, words), np.uint64, len(words))


def _stripes(texts: list[bytes], lang: str, lengths: range, inner: int, frequent: np.ndarray | None, hot: frozenset[bytes]) -> Iterator[pa.RecordBatch]:
    """Stripes of the phrases of ``lengths`` words whose parts of ``inner`` words are all on the map of frequent ones."""
    body = MARK.join(texts).lower().translate(TO_MARK).replace(MARK, b" " + MARK + b" ")
    words = pc.ascii_split_whitespace(pa.array([body], pa.binary()).view(pa.string())).values.dictionary_encode()
    known, ids = words.dictionary, words.indices.to_numpy().astype(np.int64)
    spelled = known.view(pa.binary()).to_pylist()
    codes, usable = _word_codes(spelled), np.array([word not in (b"", MARK) for word in spelled])[ids]
    is_hot = np.array([word in hot for word in spelled], bool)
    starts, width = np.flatnonzero(usable), 1
    if inner:
        for k in range(1, inner):
            starts = starts[starts + k < len(ids)]
            starts = starts[usable[starts + k]]
        slots = _slots(codes[np.stack([ids[starts + k] for k in range(inner)])], lang)
        starts = starts[frequent[slots >> np.uint64(3)] >> (slots & np.uint64(7)).astype(np.uint8) & 1 == 1]
        usable, width = np.zeros(len(ids) + max(lengths), bool), inner
        usable[starts] = True
    prefix = np.zeros(len(starts), np.int64)
    for k in range(width - 1):
        prefix = np.unique(prefix * len(known) + ids[starts + k], return_inverse=True)[1]
    for length in lengths:
        if length > width:
            more = usable[starts + length - inner]
            starts, prefix = starts[more], np.unique((prefix * len(known) + ids[starts + length - 2])[more], return_inverse=True)[1]
        _, at, counts = np.unique(prefix * len(known) + ids[starts + length - 1], return_index=True, return_counts=True)
        entries = ids[np.stack([starts[at] + k for k in range(length)])]
        parts = np.where(is_hot[entries[:-1]].all(0), HOT_PARTS if length > 1 else WORD_PARTS, 1)
        part = (codes[entries[-1]] >> np.uint64(40)).astype(np.int64) % parts
        stripe = prefix[at] * WORD_PARTS + part
        order = np.argsort(stripe, kind="stable")
        first = np.flatnonzero(np.diff(stripe[order], prepend=-1))
        bounds = pa.array(np.append(first, len(order)).astype(np.int32))
        heads = [known.take(pa.array(word)) for word in entries[:-1, order[first]]]
        prefixes = pc.binary_join_element_wise(*heads, " ") if heads else pa.array([""] * len(first), pa.string())
        following = pc.binary_join(pa.ListArray.from_arrays(bounds, known.take(pa.array(entries[-1, order]))), " ")
        merged = pa.ListArray.from_arrays(bounds, pa.array(counts[order].astype(np.int32)))
        fixed = [pa.array([lang] * len(first), pa.string()), pa.array(np.full(len(first), length, np.int32))]
        columns = [*fixed, prefixes, pa.array(part[order[first]].astype(np.int32)), following, merged]
        yield pa.RecordBatch.from_arrays(columns, ["lang", "words", "prefix", "part", "following", "counts"])


def merged_stripes(texts: DataFrame, lengths: range, inner: int = 0, frequent: Broadcast | None = None, hot: dict[str, frozenset[bytes]] | None = None) -> DataFrame:
    """Entries (``lang``, ``words``, ``phrase``, ``n``) of the stripes of all ``texts``; the phrase is a prefix and its next word."""

    hot = hot or {}

    def merge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: dict[str, list[bytes]] = {}
        sizes: dict[str, int] = {}
        bits = None if frequent is None else np.frombuffer(frequent.value, np.uint8)
        for batch in batches:
            for lang, text in zip(batch["lang"].to_pylist(), batch["text"].view(pa.binary()).to_pylist()):
                held.setdefault(lang, []).append(text)
                sizes[lang] = sizes.get(lang, 0) + len(text)
                if sizes[lang] > BLOCK_BYTES:
                    yield from _stripes(held.pop(lang), lang, lengths, inner, bits, hot.get(lang, frozenset()))
                    del sizes[lang]
        for lang in held:
            yield from _stripes(held[lang], lang, lengths, inner, bits, hot.get(lang, frozenset()))

    key = ["lang", "words", "prefix", "part"]
    stripes = texts.mapInArrow(merge, "lang string, words int, prefix string, part int, following string, counts array<int>").repartition(*key)
    entry = F.explode(F.arrays_zip(F.split("following", " ").alias("next"), F.col("counts").alias("n"))).alias("entry")
    merged = stripes.select(*key, entry).groupBy(*key, F.col("entry.next").alias("next")).agg(F.sum("entry.n").alias("n"))
    return merged.select("lang", "words", F.when(F.col("words") == 1, F.col("next")).otherwise(F.concat_ws(" ", "prefix", "next")).alias("phrase"), "n")


def _words(start: Column, size: Column) -> Column:
    """``size`` words of ``phrase`` from word ``start`` on."""
    return F.array_join(F.slice(F.split("phrase", " "), start, size), " ")


def map_of(phrases: DataFrame) -> bytearray:
    """The bitmap of phrases (``lang``, ``phrase``). Its size is fixed, whatever their number."""

    @F.pandas_udf("long")
    def slot(langs: pd.Series, texts: pd.Series) -> pd.Series:
        out = np.zeros(len(texts), np.int64)
        split = [t.encode("utf-8", "surrogatepass").split(b" ") for t in texts]
        for lang in set(langs):
            rows = np.flatnonzero(langs == lang)
            for width in {len(split[i]) for i in rows}:
                same = [i for i in rows if len(split[i]) == width]
                out[same] = _slots(np.stack([_word_codes([split[i][k] for i in same]) for k in range(width)]), lang)
        return pd.Series(out)

    slots = phrases.select(slot("lang", "phrase").alias("slot"))
    part = F.shiftright("slot", PART_BITS)
    bits = F.bitmap_construct_agg(F.col("slot").bitwiseAND(2**PART_BITS - 1)).alias("bits")
    whole = bytearray(2 ** (MAP_BITS - 3))
    for row in slots.groupBy(part.alias("part")).agg(bits).collect():
        at = row["part"] << PART_BITS - 3
        whole[at : at + len(row["bits"])] = row["bits"]
    return whole


def phrase_counts(texts: DataFrame, max_words: int, min_count: int) -> tuple[DataFrame, DataFrame]:
    """Phrases of up to ``max_words`` words that occur ``min_count`` times or more (``lang``,
    ``phrase``, ``words``, ``f``), and the words of each language (``lang``, ``n``)."""
    def frequent(stripes: DataFrame, name: str) -> DataFrame:
        return staged(stripes.filter(F.col("n") >= min_count).select("lang", "phrase", "words", F.col("n").alias("f")), name)

    def shared(phrases: DataFrame) -> Broadcast:
        return texts.sparkSession.sparkContext.broadcast(bytes(map_of(phrases)))

    stripes = staged(merged_stripes(texts, range(1, 2)), "word-counts")
    totals = staged(stripes.groupBy("lang").agg(F.sum("n").alias("n")), "language-words")
    words = frequent(stripes, "frequent-words")
    hot: dict[str, frozenset[bytes]] = {}
    for lang, word in words.join(F.broadcast(totals), "lang").filter(F.col("f") >= HOT_SHARE * F.col("n")).select("lang", "phrase").collect():
        hot[lang] = hot.get(lang, frozenset()) | {word.encode()}
    pairs = frequent(merged_stripes(texts, range(2, 3), 1, shared(words), hot), "frequent-pairs")
    out = words.unionByName(pairs)
    if max_words > 2:
        out = out.unionByName(frequent(merged_stripes(texts, range(3, max_words + 1), 2, shared(pairs), hot), "frequent-phrases"))
    return out, totals


def find_collocations(
    docs: DataFrame, max_words: int = 5, min_count: int = 100, subsume_percent: int = 100, top: int = 2000,
    text_col: str = "text", lang_col: str = "lang",
) -> DataFrame:
    """The ``top`` phrases of two to ``max_words`` words per language: ``lang``, ``rank``,
    ``phrase``, ``a`` (its occurrences), ``l``, ``r``, ``n`` and ``score``.

    ASCII letters are lower-cased, words end at spaces and tabs, and no phrase spans a line end or one of
    ``.,;:!?``. With ``n`` words in the language, a phrase cut into parts that occur ``l`` and ``r`` times
    scores ``floor(1000 * a * n / (l * r))`` at its worst cut. Phrases under ``min_count`` occurrences don't
    count, nor do those inside a longer one that occurs at least ``subsume_percent`` percent as often.
    Ties go to the more frequent phrase, then to the first by its UTF-8 bytes.

    Null texts are empty; a null language is ``und``. Repeated rows count each time. An empty
    table, or one without frequent phrases, gives an empty result. Other columns are ignored.
    """
    texts = docs.select(F.coalesce(F.col(lang_col).cast("string"), F.lit(UNKNOWN_LANGUAGE)).alias("lang"), text_or_empty(text_col).alias("text"))
    phrases, totals = phrase_counts(texts, max_words, min_count)
    cuts = phrases.filter("words > 1").withColumn("k", F.explode(F.sequence(F.lit(1), F.col("words") - 1)))
    cuts = cuts.select("lang", "phrase", "words", F.col("f").alias("a"), "k", _words(F.lit(1), F.col("k")).alias("left"), _words(F.col("k") + 1, F.col("words") - F.col("k")).alias("right"))
    f = phrases.select("lang", "phrase", "f")
    cuts = cuts.join(f.select("lang", F.col("phrase").alias("left"), F.col("f").alias("l")), ["lang", "left"])
    cuts = staged(cuts.join(f.select("lang", F.col("phrase").alias("right"), F.col("f").alias("r")), ["lang", "right"]).join(F.broadcast(totals), "lang"), "cuts")
    wide = {c: f"cast({c} as decimal(15,0))" for c in ("a", "l", "r", "n")}
    score = F.expr("1000BD * {a} * {n} div ({l} * {r})".format(**wide))
    worst = cuts.groupBy("lang", "phrase", "a", "n").agg(F.min(F.struct(score.alias("score"), "k", "l", "r")).alias("cut"))
    inner = cuts.filter("words > 2").select("lang", "a", F.explode(F.array(F.when(F.col("k") == 1, F.col("right")), F.when(F.col("k") == F.col("words") - 1, F.col("left")))).alias("phrase"))
    around = inner.filter("phrase IS NOT NULL").groupBy("lang", "phrase").agg(F.max("a").alias("longer"))
    kept = worst.join(around, ["lang", "phrase"], "left").filter(F.coalesce(100 * F.col("longer") < subsume_percent * F.col("a"), F.lit(True)))
    kept = kept.select("lang", "phrase", "a", "cut.l", "cut.r", "n", "cut.score")
    best = [F.desc("score"), F.desc("a"), F.asc("phrase")]
    place = F.row_number().over(Window.partitionBy("lang", F.pmod(F.xxhash64("phrase"), F.lit(RANK_PARTS))).orderBy(*best))
    kept = kept.withColumn("place", place).filter(F.col("place") <= top)
    ranked = kept.withColumn("rank", F.row_number().over(Window.partitionBy("lang").orderBy(*best)).cast("long")).filter(F.col("rank") <= top)
    return ranked.select("lang", "rank", "phrase", "a", "l", "r", "n", "score")
