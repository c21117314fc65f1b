"""Near-duplicate embeddings by spherical-cap filters.

Filters are directions on the sphere; a vector belongs to every filter that it
points along closely enough, so close vectors share filters.  The directions form
a random product code (Becker, Ducas, Gama and Laarhoven, 2016): a filter joins
one code word from each block of coordinates, which lets a vector's filters be
listed by extending and pruning partial sums instead of trying each one.  Vectors
meet in their filters and are compared exactly there.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from loadlens.llm.components import connected_components
from loadlens.llm.storage import written


class ProductCode:
    """Up to ``words ** blocks`` filter directions for vectors of ``width`` numbers.

    A vector gets the filters whose inner product with it reaches ``cap`` or lies within ``slack`` of its best,
    both in standard deviations.  Vectors at a cosine of 0.9 then share a filter in over 99 of 100 cases.
    """

    def __init__(self, width: int, *, blocks: int = 2, words: int = 256, cap: float = 3.6, slack: float = 0.5, seed: int = 11):
        random, self.width = np.random.default_rng([seed, width]), width
        blocks = min(blocks, width)
        self.turn = np.linalg.qr(random.normal(size=(width, width)))[0]
        self.parts = np.array_split(np.arange(width), blocks)
        self.codes = []
        for part in self.parts:
            # short vectors need few directions, and would belong to most of many
            code = random.normal(size=(min(words, 2 ** min(len(part), 30)), len(part)))
            self.codes.append(code / np.linalg.norm(code, axis=1, keepdims=True) / np.sqrt(blocks))
        self.cap, self.slack = cap / np.sqrt(width), slack / np.sqrt(width)

    def filters(self, vectors: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Pairs of row and filter whose inner product reaches the cap, and every row's closest filter."""
        turned = vectors @ self.turn
        sums = [turned[:, part] @ code.T for part, code in zip(self.parts, self.codes)]
        best = [s.argmax(axis=1) for s in sums]
        rest = np.zeros((len(sums) + 1, len(vectors)))  # the most that later blocks can add
        for n in range(len(sums) - 1, -1, -1):
            rest[n] = rest[n + 1] + sums[n].max(axis=1)
        row, code, total = np.arange(len(vectors)), np.zeros(len(vectors), np.int64), np.zeros(len(vectors))
        cap = np.minimum(self.cap, rest[0] - self.slack)  # a vector far from all directions takes the closest ones
        for n, score in enumerate(sums):
            reached = total[:, None] + score[row]
            at, word = np.nonzero(reached + rest[n + 1][row][:, None] >= cap[row][:, None])
            row, code, total = row[at], code[at] * score.shape[1] + word, reached[at, word]
        return row, code


def _unit(vectors: pd.Series) -> np.ndarray:
    rows = np.array(vectors.tolist(), np.float64)
    rows /= np.abs(rows).max(axis=1, keepdims=True)
    return rows / np.linalg.norm(rows, axis=1, keepdims=True)


def _links(group: pd.DataFrame, filter_: int, across: bool, min_cosine: float) -> pd.DataFrame:
    """Links inside one filter, or across its two parts: their number and a common label for linked vectors.

    A link counts only in the first filter that both vectors belong to.
    """
    vectors = _unit(group["vector"])
    a, b = np.nonzero(np.triu(vectors @ vectors.T >= min_cosine, 1))
    if across:
        part = group["part"].to_numpy()
        a, b = a[part[a] != part[b]], b[part[a] != part[b]]
    row = np.repeat(np.arange(len(group)), [len(f) for f in group["filters"]])
    held = np.concatenate(group["filters"].tolist())
    row, held = row[held < filter_], held[held < filter_]
    earlier, column = np.unique(held, return_inverse=True)
    member = np.zeros((len(group), len(earlier)), np.float32)
    member[row, column] = 1
    new = (member @ member.T)[a, b] == 0 if len(a) else np.zeros(0, bool)
    copies = group["copies"].to_numpy()
    count = np.bincount(a[new], copies[b[new]], len(group)) + np.bincount(b[new], copies[a[new]], len(group))
    label = group["id"].to_numpy().copy()
    while len(a):
        before = label.copy()
        np.minimum.at(label, a, label[b])
        np.minimum.at(label, b, label[a])
        if (before == label).all():
            break
    keep = np.zeros(len(group), bool)
    keep[a] = keep[b] = True
    return pd.DataFrame({"id": group["id"].to_numpy()[keep], "links": count[keep].astype(np.int64), "label": label[keep]})


def linked_embeddings(table: DataFrame, *, min_cosine: float = 0.9, part_rows: int = 1024) -> DataFrame:
    """``vec_id``, ``n_links``, ``component_id`` and ``kept`` of every row (``vec_id``, ``embedding``).

    Rows link at a cosine of ``min_cosine`` or more in double precision.
    ``n_links`` counts the other rows linked directly, ``component_id`` is the
    smallest ``vec_id`` that links reach, and ``kept`` marks the row that bears
    it.  Null, empty and zero vectors and those holding null or non-finite
    numbers link with nothing, nor do vectors of different lengths.

    Equal vectors are compared once.  A filter of more than ``part_rows`` vectors
    is split in parts, and each pair of parts is a group of its own.
    """
    odd = F.exists("embedding", lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf")))
    sound = F.coalesce(~odd & F.exists("embedding", lambda x: x != 0), F.lit(False))
    rows = table.select("vec_id", F.when(sound, F.col("embedding")).alias("vector")).withColumns(
        {"_a": F.xxhash64("vector"), "_b": F.hash("vector")})
    single = rows.where("vector is not null").groupBy("_a", "_b").agg(
        F.min("vec_id").alias("id"), F.count("*").alias("copies"), F.any_value("vector").alias("vector"))

    @F.pandas_udf("array<long>")
    def filters(vectors: pd.Series) -> pd.Series:
        out = [None] * len(vectors)
        widths = vectors.map(len).to_numpy()
        for width in np.unique(widths):
            at = np.flatnonzero(widths == width)
            code = ProductCode(int(width))
            for some in np.array_split(at, max(1, len(at) // 500)):
                row, found = code.filters(_unit(vectors.iloc[some]))
                for i, own in zip(some, np.split(found, np.flatnonzero(np.diff(row)) + 1)):
                    out[i] = own
        return pd.Series(out)

    single = written(single.withColumn("filters", filters("vector")), "filtered-vectors")
    own = single.select("*", F.size("vector").alias("width"), F.explode("filters").alias("filter"))
    # as many rows as there are filters and vector lengths
    sizes = own.groupBy("width", "filter").agg(F.ceil(F.count("*") / part_rows).cast("int").alias("parts"),
                                               F.count("*").alias("n")).where("n > 1").drop("n")
    part = F.pmod(F.xxhash64("id"), F.col("parts")).cast("int")
    met = (own.join(sizes, ["width", "filter"]).withColumn("part", part)
           .withColumn("other", F.explode(F.sequence(F.lit(0), F.col("parts") - 1)))
           .select("width", "filter", F.least("part", "other").alias("p"), F.greatest("part", "other").alias("q"),
                   "part", "id", "copies", "vector", "filters"))
    key = ["width", "filter", "p", "q"]

    def compare(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        rest = None
        for batch in batches:
            rest = batch if rest is None else pd.concat([rest, batch], ignore_index=True)
            change = (rest[key].to_numpy()[1:] != rest[key].to_numpy()[:-1]).any(axis=1)
            cuts = [0, *(np.flatnonzero(change) + 1).tolist()]
            yield from groups(rest, cuts)
            rest = rest.iloc[cuts[-1]:]  # the last group may go on
        if rest is not None and len(rest):
            yield from groups(rest, [0, len(rest)])

    def groups(rows: pd.DataFrame, cuts: list[int]) -> Iterator[pd.DataFrame]:
        for a, b in zip(cuts, cuts[1:]):
            group = rows.iloc[a:b]
            first = group.iloc[0]
            found = _links(group, first["filter"], first["p"] != first["q"], min_cosine)
            if len(found):
                yield found

    tasks = int(table.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    found = written(met.repartition(tasks, *key).sortWithinPartitions(*key)
                    .mapInPandas(compare, "id long, links long, label long"), "embedding-links")
    links = found.groupBy("id").agg(F.sum("links").alias("links"))
    groups_ = connected_components(found.select(F.col("id").alias("a"), F.col("label").alias("b")))
    placed = single.select("_a", "_b", "id", "copies").join(links, "id", "left").join(
        groups_.withColumnRenamed("node", "id"), "id", "left").select(
        "_a", "_b", (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("n_links"),
        F.coalesce("component", "id").alias("component_id"))
    # rows without a sound vector have the hash of null, which no vector in ``placed`` has
    return rows.join(placed, ["_a", "_b"], "left").select(
        "vec_id", F.when(F.col("vector").isNotNull(), F.col("n_links")).otherwise(0).alias("n_links"),
        F.when(F.col("vector").isNotNull(), F.col("component_id")).otherwise(F.col("vec_id")).alias("component_id"),
    ).withColumn("kept", F.col("vec_id") == F.col("component_id"))
