"""Mixing sources to target weights, drawn block by block along a splitting tree.

Every source is dealt into numbered blocks by a seeded hash of its documents. Its target says
how many blocks the mix draws, in whole passes over the source and part of a last one. A tree
then splits these block quotas among the output shards: at each node the left half receives a
multivariate-hypergeometric draw, so shards are exact in size and random in composition. Each
shard draws the next blocks of every source, none twice, and is shuffled on its own, in as many
parts as its size asks for. Documents are drawn whole.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from equitylake.llm.common import ASCII_WORD, staged, text_or_empty

#: Blocks of a source.
BLOCKS = 4096
#: Columns that a plan adds.
ADDED = ["mix_size", "mix_source_size", "mix_target", "mix_taken", "mix_draws", "mix_place"]
#: Words that one task shuffles.
PART_WORDS = 4_000_000


def source_targets(sizes: dict[str | None, int], weights: tuple[float, ...], share: float, limit: float) -> dict[str | None, float]:
    """Words to take from each source.

    Weights repeat over the sources by code point, null last. All sources together get
    ``share`` times all words; none gets over ``limit`` times its own, and what it can't
    take goes to the others by weight.
    """
    order = sorted(sizes, key=lambda s: (s is None, s or ""))
    weight = {s: weights[i % len(weights)] for i, s in enumerate(order)}
    targets, left, open_ = {}, share * sum(sizes.values()), [s for s in order if sizes[s]]
    while open_:
        unit = left / sum(weight[s] for s in open_)
        full = [s for s in open_ if unit * weight[s] > limit * sizes[s]]
        for s in full or open_:
            targets[s] = limit * sizes[s] if full else unit * weight[s]
        left -= sum(targets[s] for s in full)
        open_ = [s for s in open_ if s not in targets]
    return {s: targets.get(s, 0.0) for s in order}


def split_quotas(quotas: np.ndarray, shards: int, rng: np.random.Generator) -> np.ndarray:
    """Blocks of each source (columns) that each shard (rows) draws."""
    if shards == 1:
        return quotas[None]
    half = shards // 2
    left = rng.multivariate_hypergeometric(quotas, int(quotas.sum()) * half // shards, method="marginals")
    return np.concatenate([split_quotas(left, half, rng), split_quotas(quotas - left, shards - half, rng)])


def plan_mix(
    docs: DataFrame, weights: tuple[float, ...] = (3, 1, 2), share: float = 1.5, limit: float = 2.0, shards: int = 64, seed: int = 11,
    id_col: str = "doc_id", text_col: str = "text", source_col: str = "source", size_col: str | None = None,
) -> DataFrame:
    """Add to each row its words (``mix_size``), its source's (``mix_source_size``) and target
    (``mix_target``), the words the mix takes from it, repeats counted (``mix_taken``), and
    ``mix_draws``, an array of (``shard``, ``part``), one entry each time it is taken, and ``mix_place``,
    the seeded hash that orders the draws.

    Documents are taken whole, so a source misses its target by half a document at most. Rows that
    share an id are taken together in the last pass. The same rows give the same mix, and an empty
    table an empty one. Null texts have no words and are never drawn; null is a source of its own;
    columns with the added names are replaced. ``size_col`` names a column that has the words
    already. One row per source reaches the driver.
    """
    spark = docs.sparkSession
    place = F.xxhash64(F.col(id_col), F.lit(seed))
    size = F.col(size_col) if size_col else F.regexp_count(text_or_empty(text_col), F.lit(ASCII_WORD)).cast("long")
    dealt = docs.withColumns({
        "mix_size": size,
        "mix_place": place,
        "mix_block": F.pmod(place, F.lit(BLOCKS)).cast("int"),
    })
    source = F.col(source_col).cast("string")
    blocks = staged(dealt.groupBy(source.alias("source"), "mix_block").agg(F.sum("mix_size").alias("words")), "mix-blocks")
    sizes = {r.source: r.words for r in blocks.groupBy("source").agg(F.sum("words").alias("words")).collect()}
    targets = source_targets(sizes, weights, share, limit)
    names = list(targets)
    passes = {s: divmod(round(targets[s]), sizes[s]) if sizes[s] else (0, 0) for s in names}

    by_source = spark.createDataFrame([(s, passes[s][1]) for s in names], "name string, rest long")
    before = F.sum("words").over(Window.partitionBy("source").orderBy("mix_block")) - F.col("words")
    last = blocks.withColumn("before", before).join(by_source, F.col("source").eqNullSafe(F.col("name")))
    last = staged(last.filter("before < rest AND before + words >= rest").select("source", "mix_block", (F.col("rest") - F.col("before")).alias("words")), "mix-last-blocks")
    ends = last.select(F.col("source").alias("name"), F.col("mix_block").alias("end_block"), F.col("words").alias("end_words"))
    ending = dealt.select(source.alias("source"), "mix_block", "mix_place", "mix_size").join(F.broadcast(ends), F.col("source").eqNullSafe(F.col("name")) & (F.col("mix_block") == F.col("end_block")))
    places = ending.groupBy("source", "mix_place", "end_words").agg(F.sum("mix_size").alias("words"))
    half = F.sum("words").over(Window.partitionBy("source").orderBy("mix_place")) - F.col("words") / 2
    places = places.withColumn("half", half).filter("half <= end_words").groupBy("source").agg(F.max("mix_place").alias("place"))
    end_place = {r.source: r.place for r in places.collect()}
    cut = {r.source: (r.mix_block, end_place.get(r.source)) for r in last.collect()}

    quotas = np.array([passes[s][0] * BLOCKS + (cut[s][0] + 1 if s in cut else 0) for s in names], np.int64)
    drawn = np.cumsum(split_quotas(quotas, shards, np.random.default_rng(seed)), axis=0) if names else np.zeros((shards, 0), np.int64)
    plan = spark.createDataFrame(
        [(s, sizes[s], targets[s], passes[s][0], *cut.get(s, (-1, None)), drawn[:, i].tolist()) for i, s in enumerate(names)],
        "mix_source string, mix_source_size long, mix_target double, passes int, end_block int, end_place long, drawn array<long>",
    )
    rows = dealt.join(plan, source.eqNullSafe(F.col("mix_source")))
    drawn_again = (F.col("mix_block") < F.col("end_block")) | ((F.col("mix_block") == F.col("end_block")) & F.coalesce(F.col("mix_place") <= F.col("end_place"), F.lit(False)))
    parts = max(1, round(sum(targets.values()) / shards / PART_WORDS))
    draws = F.expr(f"""transform(sequence(0, times - 1), pass -> named_struct(
        'shard', size(filter(drawn, n -> n <= pass * {BLOCKS} + mix_block)),
        'part', pmod(xxhash64(mix_place, pass), {parts})))""")
    mixed = rows.withColumn("times", F.when(F.col("mix_size") > 0, F.col("passes") + drawn_again.cast("int")).otherwise(0))
    mixed = mixed.withColumns({"mix_taken": F.col("times") * F.col("mix_size"), "mix_draws": F.when(F.col("times") > 0, draws).otherwise(F.array())})
    return mixed.select(*[c for c in docs.columns if not c.startswith("mix_")], *ADDED)


def draw_mix(planned: DataFrame, seed: int = 11) -> DataFrame:
    """The mix itself: a row for each time a document is drawn, in its shard's shuffled order.

    Has the columns that ``plan_mix`` was given.
    """
    columns = [c for c in planned.columns if c not in ADDED]
    drawn = planned.withColumn("mix_draw", F.explode("mix_draws")).repartition("mix_draw.shard", "mix_draw.part")
    return drawn.sortWithinPartitions("mix_draw.shard", "mix_draw.part", F.xxhash64("mix_place", "mix_draw.shard", F.lit(seed))).select(columns)
