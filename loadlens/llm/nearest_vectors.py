"""Nearest neighbours by a tree of means.

A tree of k-means clusters is fitted to a sample; every vector belongs to one leaf.  A
query walks the tree best bin first: a priority queue holds the branches seen so far,
and the one whose mean lies closest is opened next.  How many leaves a query visits is
calibrated, not guessed: for some of the queries the true neighbours are found by
comparison with all vectors, and visits widen until the leaves opened hold the wanted
share of them.  Queries and vectors then meet by leaf.
"""

from __future__ import annotations

import heapq
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from loadlens.llm.storage import written
from loadlens.llm.vectors import is_sound, longest, matrix, padded


def unit(vectors: np.ndarray) -> np.ndarray:
    """Rows scaled to length 1; a power of two first keeps squares in range without rounding."""
    vectors = np.ldexp(vectors, -np.frexp(np.abs(vectors).max(axis=1, keepdims=True, initial=0))[1])
    return vectors / np.sqrt((vectors ** 2).sum(axis=1, keepdims=True))


def cosines(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Cosine of each row of ``a`` with the same row of ``b``."""
    a, b = (np.ldexp(x, -np.frexp(np.abs(x).max(axis=1, keepdims=True, initial=0))[1]) for x in (a, b))
    return (a * b).sum(axis=1) / (np.sqrt((a * a).sum(axis=1)) * np.sqrt((b * b).sum(axis=1)))


class MeansTree:
    """Hierarchical k-means over unit vectors; leaves hold about ``leaf`` of the vectors it is fitted to."""

    def __init__(self, sample: np.ndarray, *, leaf: int, branches: int = 8, rounds: int = 8, seed: int = 3):
        self.means, self.children = [np.zeros(sample.shape[1])], [[]]
        random, open_ = np.random.default_rng(seed), [(0, sample)]
        while open_:
            node, own = open_.pop()
            count = min(branches, len(own) // leaf)
            if count < 2:
                continue
            means = own[random.choice(len(own), count, replace=False)]
            for _ in range(rounds):
                nearest = (own @ means.T).argmax(axis=1)
                sums = np.zeros_like(means)
                np.add.at(sums, nearest, own)
                size = np.linalg.norm(sums, axis=1, keepdims=True)
                means = np.where(size > 0, sums / np.where(size > 0, size, 1), means)
            nearest = (own @ means.T).argmax(axis=1)
            groups = [g for g in range(count) if (nearest == g).any()]
            if len(groups) < 2:  # copies of one vector
                continue
            for g in groups:
                self.means.append(means[g])
                self.children.append([])
                self.children[node].append(len(self.means) - 1)
                open_.append((len(self.means) - 1, own[nearest == g]))
        self.means = np.array(self.means)
        self.leaves = [n for n, below in enumerate(self.children) if not below]

    def leaf_of(self, vectors: np.ndarray) -> np.ndarray:
        """The leaf that each vector belongs to: at every node the closest branch."""
        out, open_ = np.zeros(len(vectors), np.int32), [(0, np.arange(len(vectors)))]
        while open_:
            node, rows = open_.pop()
            below = self.children[node]
            if not below or not len(rows):
                out[rows] = node
                continue
            nearest = (vectors[rows] @ self.means[below].T).argmax(axis=1)
            open_ += [(child, rows[nearest == n]) for n, child in enumerate(below)]
        return out

    def visits(self, vectors: np.ndarray, count: int) -> list[list[int]]:
        """The first ``count`` leaves of each vector, best bin first."""
        out = []
        for near in -(vectors @ self.means.T):
            queue, found = [(0.0, 0)], []
            while queue and len(found) < count:
                node = heapq.heappop(queue)[1]
                if not self.children[node]:
                    found.append(node)
                for child in self.children[node]:
                    heapq.heappush(queue, (near[child], child))
            out.append(found)
        return out


def _closest(queries: np.ndarray, rows: np.ndarray, ids: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Query, row and cosine of the ``k`` nearest rows of each query, ties to the smaller id."""
    near = unit(queries) @ unit(rows).T
    least = np.partition(near, -k, axis=1)[:, -k] if k < near.shape[1] else np.full(len(near), -2.0)
    query, row = np.nonzero(near >= least[:, None] - 1e-12)  # the product rounds in its own way
    score = cosines(queries[query], rows[row])
    order = np.lexsort((ids[row], -score, query))
    query, row, score = query[order], row[order], score[order]
    first = np.searchsorted(query, query)
    keep = np.arange(len(query)) - first < k
    return query[keep], row[keep], score[keep]


def nearest_vectors(table: DataFrame, queries: DataFrame, *, k: int = 5, recall: float = 0.95, leaf_rows: int = 128,
                    max_sample: int = 1 << 23, calibration: int = 400, part_rows: int = 4096) -> DataFrame:
    """The ``k`` rows of ``table`` whose vectors have the largest cosine with each query.

    Both tables have ``vec_id`` and ``embedding``.  Returns ``query_id``, ``rank`` from
    1, ``vec_id`` and ``score``, the cosine in double precision; ties go to the smaller
    id.  Rows with the query's own id are no neighbours of it.  Null and zero vectors
    and those with null or non-finite components take no part, nor do rows without
    id.  Shorter vectors count as ending in zeros.  Queries of equal id are answered
    as one, by the nearest to any of them.

    Every row is indexed.  The tree is fitted to vectors of about ``max_sample``
    components in all, chosen by a hash of their ids; its leaves hold ``leaf_rows``
    rows or the square root of the table's rows, if that is more.  The number
    of visits is that at which ``calibration`` queries find the share ``recall`` of their
    neighbours.
    """
    spark = table.sparkSession
    sound = is_sound("embedding") & F.exists("embedding", lambda x: x != 0) & F.col("vec_id").isNotNull()
    table, queries = (t.where(sound).select(F.col("vec_id").cast("long").alias("id"), "embedding") for t in (table, queries))
    width = max(longest(table, "embedding"), longest(queries, "embedding"), 1)
    table, queries = (t.select("id", padded("embedding", width).alias("vector")) for t in (table, queries))
    # of equal vectors only the smallest ids can be among the nearest, one more than k as a query leaves itself out
    copies = Window.partitionBy(F.xxhash64("vector"), F.hash("vector")).orderBy("id")
    few = table.withColumn("_copy", F.row_number().over(copies)).where(F.col("_copy") <= k + 1).drop("_copy")
    single = written(few.groupBy(F.xxhash64("vector").alias("_a"), F.hash("vector").alias("_b")).agg(
        F.sort_array(F.collect_list("id")).alias("ids"), F.any_value("vector").alias("vector")).select("ids", "vector"),
        "distinct-vectors")
    total = single.count()
    share = F.pmod(F.xxhash64(F.col("ids")[0]), F.lit(1 << 30)) < int((1 << 30) * min(max_sample / width / max(total, 1), 1))
    sample = single.where(share).select("ids", "vector").toArrow()
    sample = sample.take(np.argsort([i[0] for i in sample["ids"].to_pylist()])) if len(sample) else sample
    tree = MeansTree(unit(matrix(sample["vector"].combine_chunks(), width)), leaf=max(round(max(leaf_rows, total ** 0.5) * len(sample) / max(total, 1)), 8))
    shared = spark.sparkContext.broadcast(tree)

    def placed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            leaf = shared.value.leaf_of(unit(matrix(batch.column("vector"), width)))
            yield pa.RecordBatch.from_arrays([pa.array(leaf), batch.column("ids"), batch.column("vector")], ["leaf", "ids", "vector"])

    number = table.schema["vector"].dataType.simpleString()
    index = written(single.mapInArrow(placed, f"leaf int, ids array<long>, vector {number}"), "vector-leaves")
    queries = written(queries, "query-vectors")
    visits = _calibrated(index, queries, shared, width, k, recall, calibration)

    # a leaf of many vectors is dealt to several groups, each visited by the leaf's queries; one number for each leaf
    sizes = {r["leaf"]: -(-r["count"] // part_rows) for r in index.groupBy("leaf").count().collect()}

    def visitors(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first in range(0, len(batch), 256):
                some = batch.slice(first, 256)
                found = shared.value.visits(unit(matrix(some.column("vector"), width)), visits)
                goal = [(n, leaf, part) for n, leaves in enumerate(found) for leaf in leaves for part in range(sizes.get(leaf, 0))]
                row, leaf, part = np.array(goal, np.int32).reshape(-1, 3).T
                ids = pa.ListArray.from_arrays(pa.array(np.arange(len(row) + 1, dtype=np.int32)), some.column("id").take(pa.array(row)))
                yield pa.RecordBatch.from_arrays([pa.array(leaf), pa.array(part), pa.array(np.ones(len(row), np.int32)), ids,
                                                  some.column("vector").take(pa.array(row))], ["leaf", "part", "query", "ids", "vector"])

    def met(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        group, rows, ids, best = None, [], [], []
        for batch in batches:
            leaf, part, query = (batch.column(c).to_numpy() for c in ("leaf", "part", "query"))
            change = np.flatnonzero((np.diff(leaf) != 0) | (np.diff(part) != 0) | (np.diff(query) != 0)) + 1
            for a, b in zip([0, *change], [*change, len(batch)] if len(batch) else []):
                if group != (leaf[a], part[a]):
                    group, rows, ids = (leaf[a], part[a]), [], []
                some = batch.slice(a, b - a)
                if not query[a]:  # the vectors of a group come first
                    rows.append(matrix(some.column("vector"), width))
                    ids.append(some.column("ids"))
                elif rows:
                    rows, ids = [np.concatenate(rows)], [pa.concat_arrays(ids)]
                    least = ids[0].flatten().take(ids[0].offsets.slice(0, len(ids[0]))).to_numpy()
                    for first in range(0, b - a, 1024):
                        own = some.slice(first, 1024)
                        n, row, score = _closest(matrix(own.column("vector"), width), rows[0], least, k + 1)
                        best.append(pa.RecordBatch.from_arrays(
                            [own.column("ids").flatten().take(pa.array(n)), ids[0].take(pa.array(row)), pa.array(score)],
                            ["query_id", "ids", "score"]))
                        if sum(map(len, best)) > 1 << 19:  # a query meets many leaves in one task
                            best = _best(best, k + 1)
                            if sum(map(len, best)) > 1 << 18:
                                yield from best
                                best = []
        yield from _best(best, k + 1)

    parts = index.groupBy("leaf").agg(F.ceil(F.count("*") / part_rows).alias("parts"))
    kept = index.join(parts, "leaf").select(
        "leaf", F.pmod(F.xxhash64(F.col("ids")[0]), "parts").cast("int").alias("part"), F.lit(0).alias("query"), "ids", "vector")
    visiting = queries.mapInArrow(visitors, f"leaf int, part int, query int, ids array<long>, vector {number}")
    tasks = int(spark.conf.get("spark.sql.shuffle.partitions"))
    found = kept.union(visiting).repartition(tasks, "leaf", "part").sortWithinPartitions("leaf", "part", "query").mapInArrow(
        met, "query_id long, ids array<long>, score double")
    return _ranked(found, k)


def _best(found: list[pa.RecordBatch], k: int) -> list[pa.RecordBatch]:
    """The ``k`` best rows of each query, ties to the smaller id."""
    if not found:
        return []
    rows = pa.Table.from_batches(found).combine_chunks()
    ids = rows["ids"].combine_chunks()
    query, least = rows["query_id"].to_numpy(), ids.flatten().take(pa.array(np.cumsum(ids.value_lengths()) - ids.value_lengths().to_numpy()))
    order = np.lexsort((least.to_numpy(), -rows["score"].to_numpy(), query))
    place = np.arange(len(order)) - np.searchsorted(query[order], query[order])
    return rows.take(pa.array(order[place < k])).combine_chunks().to_batches()


def _ranked(found: DataFrame, k: int) -> DataFrame:
    """The ``k`` best of the neighbours found (``query_id``, ``ids`` of equal vectors, ``score``)."""
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    pairs = found.select("query_id", F.explode("ids").alias("vec_id"), "score").where("vec_id != query_id")
    best = pairs.groupBy("query_id", "vec_id").agg(F.max("score").alias("score"))
    return best.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")


def _calibrated(index: DataFrame, queries: DataFrame, shared, width: int, k: int, recall: float, count: int) -> int:
    """The least number of visits at which ``count`` of the queries find the share ``recall`` of their neighbours."""
    chosen = queries.orderBy(F.xxhash64("id"), "id").limit(count).toArrow()
    if not len(chosen):
        return 0
    vectors, ids = matrix(chosen["vector"].combine_chunks(), width), chosen["id"].to_numpy()

    def compared(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if len(batch):
                least = np.array([i[0] for i in batch.column("ids").to_pylist()])
                n, row, score = _closest(vectors, matrix(batch.column("vector"), width), least, k + 1)
                yield pa.RecordBatch.from_arrays([pa.array(n), batch.column("leaf").take(pa.array(row)), batch.column("ids").take(
                    pa.array(row)), pa.array(score)], ["query", "leaf", "ids", "score"])

    order = Window.partitionBy("query").orderBy(F.desc("score"), F.col("ids")[0])
    # of each query a few more than wanted, as its own vector is among them
    best = index.mapInArrow(compared, "query long, leaf int, ids array<long>, score double").withColumn(
        "rank", F.row_number().over(order)).where(F.col("rank") <= k + 1).orderBy("query", "rank").collect()
    tree, places = shared.value, []  # at which visit each true neighbour is found
    ranks = [{leaf: place for place, leaf in enumerate(own, 1)} for own in tree.visits(unit(vectors), len(tree.leaves))]
    wanted = np.full(len(ids), k)
    for row in best:
        others = sum(i != ids[row["query"]] for i in row["ids"])
        places += [ranks[row["query"]][row["leaf"]]] * min(others, int(wanted[row["query"]]))
        wanted[row["query"]] -= min(others, int(wanted[row["query"]]))
    return int(np.quantile(places, recall, method="higher")) if places else 1
