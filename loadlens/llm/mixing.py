"""Mixing sources to target weights.

Every source has a weight and a limit on how often its text may repeat; the mix
has a size in words.  The documents of a source are put in a random but fixed
order, and the mix takes that line of words from its start up to the source's
target, going round again where the target exceeds the source.  The line is cut
into equal blocks.  A splitting tree deals each source's blocks to the output
shards: every node divides its blocks between its two halves by a multivariate
hypergeometric draw, so shards hold the sources in the proportions of a true
shuffle while each source keeps its exact quota.
"""

from __future__ import annotations

import math
from dataclasses import dataclass
from functools import lru_cache

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from loadlens.session import materialized

SEED = 20
GAPS = r"[\x20\x09-\x0D]+"
_WHITE = " \t\n\x0b\f\r"


def word_count(text: Column) -> Column:
    """Number of words between ASCII white space; 0 for null."""
    inner = F.btrim(text, F.lit(_WHITE))
    return F.when(F.coalesce(inner, F.lit("")) == "", 0).otherwise(F.size(F.split(inner, GAPS))).cast("long")


def capped_targets(sizes: list[int], weights: list[float], total: float, max_repeats: float) -> list[float]:
    """Share ``total`` by weight; what exceeds ``max_repeats`` times a size is shared out again by weight."""
    targets, left = [0.0] * len(sizes), total
    order = sorted(range(len(sizes)), key=lambda i: max_repeats * sizes[i] / weights[i])
    weight = sum(weights)
    for i in order:
        targets[i] = min(max_repeats * sizes[i], left * weights[i] / weight)
        left, weight = left - targets[i], weight - weights[i]
    return targets


@dataclass(frozen=True)
class SplittingTree:
    """Deals ``quotas`` blocks of each source to ``shards`` shards of equal size."""

    quotas: tuple[int, ...]
    shards: int

    def shard_of(self, source: np.ndarray, block: np.ndarray) -> np.ndarray:
        """Shard of the n-th block of a source.  Each node's draw depends on its place alone, so all tasks agree."""
        @lru_cache(maxsize=65536)
        def left_half(first: int, last: int, blocks: tuple[int, ...]) -> tuple[int, ...]:
            share = sum(blocks) * ((last - first) // 2) // (last - first)
            draw = np.random.default_rng([SEED, first, last]).multivariate_hypergeometric
            return tuple(draw(blocks, share, method="marginals").tolist())

        out = np.zeros(len(source), np.int64)
        for n, (s, b) in enumerate(zip(source.tolist(), block.tolist())):
            first, last, blocks = 0, self.shards, self.quotas
            while last - first > 1:
                left, middle = left_half(first, last, blocks), first + (last - first) // 2
                if b < left[s]:
                    last, blocks = middle, left
                else:
                    b, first, blocks = b - left[s], middle, tuple(x - y for x, y in zip(blocks, left))
            out[n] = first
        return out


def plan_mix(docs: DataFrame, *, weights: tuple[float, ...] = (5, 2, 1), share: float = 1.5,
             max_repeats: int = 2, shard_words: int = 2_000_000, max_sources: int = 100_000) -> DataFrame:
    """``docs`` with what the mix takes of each document.

    Adds ``size`` (words), ``source_size``, ``target`` (words of the source that
    the mix wants), ``taken`` (words taken of this document, repeats counted) and
    ``draws``: for each time it is taken, ``shard``, ``place`` (sort by it within
    the shard) and ``words`` (fewer than ``size`` only for the document at which a
    source reaches its target).

    ``weights`` go to the sources in order of code points, null last, and repeat.
    ``share`` is the size of the mix relative to all words.  Sources are settings
    of the mix: more than ``max_sources`` of them raise an error.  Rows with equal
    ``doc_id`` are documents of their own.
    """
    # a source in 4096 parts: no task orders all documents of a large source
    place = F.xxhash64(F.coalesce("doc_id", F.lit(-1)), F.lit(SEED))
    rows = docs.withColumns({
        "size": word_count(F.col("text")), "_source": F.coalesce(F.concat(F.lit("="), "source"), F.lit("")),
        "_place": place, "_part": F.shiftrightunsigned(place, 52)})
    parts = materialized(rows.groupBy("_source", "_part").agg(F.sum("size").alias("words")))
    sizes = {r["_source"]: r["words"] for r in
             parts.groupBy("_source").agg(F.sum("words").alias("words")).limit(max_sources + 1).collect()}
    if len(sizes) > max_sources:
        raise ValueError(f"the mix has more than {max_sources} sources")
    names = sorted(sizes, key=lambda s: (s == "", s))
    total = sum(sizes.values())
    targets = capped_targets([sizes[s] for s in names], [weights[i % len(weights)] for i in range(len(names))],
                             share * total, max_repeats) if names else []
    wanted = [round(t) for t in targets]
    block = max(64, math.ceil(sum(wanted) / 5e8))  # the draws are exact below 1e9 blocks
    tree = SplittingTree(tuple(math.ceil(w / block) for w in wanted), max(1, math.ceil(sum(wanted) / shard_words)))

    @F.pandas_udf("int")
    def shard(source: pd.Series, word: pd.Series) -> pd.Series:
        return pd.Series(tree.shard_of(source.to_numpy(), word.to_numpy() // block), dtype="int32")

    table = docs.sparkSession.createDataFrame(
        [(s, i, sizes[s], float(t), w) for i, (s, t, w) in enumerate(zip(names, targets, wanted))],
        "_source string, _number int, source_size long, target double, _wanted long")
    before = Window.partitionBy("_source").orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = parts.select("_source", "_part", F.coalesce(F.sum("words").over(before), F.lit(0)).alias("_offset")
                           ).join(F.broadcast(table), "_source")
    inside = Window.partitionBy("_source", "_part").orderBy("_place", "doc_id", F.xxhash64("text")).rowsBetween(
        Window.unboundedPreceding, -1)
    rows = rows.withColumn("_before", F.coalesce(F.sum("size").over(inside), F.lit(0))).join(
        offsets, ["_source", "_part"])
    draws = []
    for turn in range(max_repeats):
        start = F.col("_offset") + F.col("_before") + turn * F.col("source_size")
        words = F.least(F.col("size"), F.col("_wanted") - start)
        draws.append(F.when(words > 0, F.struct(
            shard(F.col("_number"), F.when(words > 0, start).otherwise(0)).alias("shard"),
            F.xxhash64("_place", F.lit(turn)).alias("place"), words.alias("words"))))
    rows = rows.withColumn("draws", F.array_compact(F.array(*draws)))
    return rows.withColumn("taken", F.aggregate("draws", F.lit(0).cast("long"), lambda a, x: a + x["words"])).drop(
        "_source", "_place", "_part", "_before", "_offset", "_number", "_wanted")


def mixture(docs: DataFrame, **settings) -> DataFrame:
    """The mixed documents, one row each time one is taken, with ``shard`` and ``place``.

    Settings are those of ``plan_mix``.  A document of which only some words are
    taken holds those words, with the white space between them.
    """
    rows = plan_mix(docs, **settings).withColumn("_draw", F.explode("draws"))
    words = F.split(F.btrim("text", F.lit(_WHITE)), r"(?<=[\x20\x09-\x0D])(?=[^\x20\x09-\x0D])")  # with the gap after each
    some = F.btrim(F.array_join(F.slice(words, F.lit(1), F.col("_draw.words")), ""), F.lit(_WHITE))
    return rows.withColumns({
        "text": F.when(F.col("_draw.words") < F.col("size"), some).otherwise(F.col("text")),
        "shard": F.col("_draw.shard"), "place": F.col("_draw.place"),
    }).drop("_draw", "draws", "size", "source_size", "target", "taken")
