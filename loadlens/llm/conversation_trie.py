"""The trie of conversation openings.

Conversations that begin with the same turns share those turns' nodes, which tells
how much text a trainer saves by reading shared openings once.  Conversations are
sorted by their turns, so those that share an opening stand together.  Each task
takes a run of them and joins neighbours by union-find, those with the longest common
opening first: every merge makes a branching node (or adds to one as deep), and the
turns between two such nodes form a chain.  Only the openings that a run shares with
the runs beside it stay open.  These few nodes are merged across the runs.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from loadlens.llm.storage import written
from loadlens.session import materialized

_DIGEST = 16  # bytes that stand for a turn in a path
_NO_ENDS = hashlib.sha256(b"").hexdigest()
_NODE = ("part int, depth long, conv_id long, parent_conv_id long, n_convs long, n_children long, n_leaves long, "
         "saved_tokens long, ends_sha256 string, last_bytes long, key binary, parent_key binary")


def _shared_turns(a: bytes, b: bytes) -> int:
    """Number of turns that two paths have in common at their start."""
    n = min(len(a), len(b)) // _DIGEST
    x, y = (np.frombuffer(p, np.uint8, n * _DIGEST).reshape(n, _DIGEST) for p in (a, b))
    other = np.flatnonzero((x != y).any(axis=1))
    return int(other[0]) if len(other) else n


def merged_neighbours(depths: list[int], shared: np.ndarray) -> tuple[list[int], list[int], list[int]]:
    """Union-find over sorted paths: depth, parent and one path of every ending or branching node.

    ``shared[i]`` tells how many turns paths i and i + 1 share.  Nodes 0 to n - 1
    are the ends of the paths; a node without a parent has -1.
    """
    depth, parent, path = list(depths), [-1] * len(depths), list(range(len(depths)))
    first = list(range(len(depths)))  # towards the first path of a component
    top = list(range(len(depths)))    # the upmost node of the component that begins at a path
    for edge in np.argsort(-shared, kind="stable").tolist():
        left, at = edge, int(shared[edge])
        while first[left] != left:
            first[left] = first[first[left]]
            left = first[left]
        a, b = top[left], top[edge + 1]
        if depth[a] != at:
            depth.append(at)
            parent.append(-1)
            path.append(path[a])
            parent[a], a = len(depth) - 1, len(depth) - 1
        parent[b], top[left], first[edge + 1] = a, a, left
    return depth, parent, path


def _keys(path: bytes, depth: int) -> list[bytes]:
    """A key for each opening of ``path`` down to ``depth`` turns."""
    keys = [bytes(_DIGEST)]
    for n in range(depth):
        keys.append(hashlib.blake2b(keys[-1] + path[n * _DIGEST:(n + 1) * _DIGEST], digest_size=_DIGEST).digest())
    return keys


def _forest(paths: list[bytes], sizes: np.ndarray, starts: np.ndarray, convs: np.ndarray, ids: np.ndarray,
            ends: list[str], before: int, after: int) -> dict[str, list]:
    """All nodes of one sorted run of different paths.

    ``before`` and ``after`` tell how many turns the run shares with its neighbours
    (-1: none, not even the root).  Nodes on those openings get a ``key`` and only
    what other nodes of the run don't count.
    """
    shared = np.array([_shared_turns(a, b) for a, b in zip(paths, paths[1:])], np.int64)
    lengths = [len(p) // _DIGEST for p in paths]
    depth, parent, path = (np.array(x, np.int64) for x in merged_neighbours(lengths, shared))
    m, n = len(paths), len(depth)
    count, least = np.zeros(n, np.int64), np.full(n, np.iinfo(np.int64).max)
    count[:m], least[:m] = convs, ids
    upward = np.argsort(-depth, kind="stable")
    upward = upward[parent[upward] >= 0].tolist()
    count, least, up = count.tolist(), least.tolist(), parent.tolist()
    for v in upward:
        count[up[v]] += count[v]
        least[up[v]] = min(least[up[v]], least[v])
    count, least = np.array(count), np.array(least)

    # every turn between a node and its parent is a node too
    top = np.where(parent >= 0, depth[parent] + 1, 0)
    last = np.cumsum(depth - top + 1) - 1
    node = np.repeat(np.arange(n), depth - top + 1)
    level = np.arange(len(node)) - np.repeat(last - depth, depth - top + 1)
    above = np.where(level > top[node], np.arange(len(node)) - 1, np.where(parent[node] >= 0, last[parent[node]], -1))
    size = np.where(level > 0, sizes[np.minimum(starts[path[node]] + level - 1, max(len(sizes) - 1, 0))] if len(sizes) else 0, 0)

    open_, key = np.zeros(len(node), bool), {}
    for at, turns in ((0, before), (m - 1, after)):
        names = _keys(paths[at], max(turns, 0))
        v = at
        while v >= 0:
            for e in range(last[v] - depth[v] + top[v], last[v] + 1):
                if level[e] <= turns:
                    open_[e], key[e] = True, names[level[e]]
            v = int(parent[v])

    children = np.bincount(above[above >= 0], minlength=len(node))
    leaves = ((children == 0) & ~open_).astype(np.int64)
    saved = np.where(open_, 0, (count[node] - 1) * size)
    # sums over subtrees: first along each chain, then from node to node
    chain_leaves, chain_saved = (np.add.reduceat(x, last - depth + top) for x in (leaves, saved))
    under_leaves, under_saved = chain_leaves.tolist(), chain_saved.tolist()
    for v in upward:
        under_leaves[up[v]] += under_leaves[v]
        under_saved[up[v]] += under_saved[v]
    passed = last[node] - depth[node] + top[node]  # the first of the chain
    all_leaves = np.array(under_leaves)[node] - (np.cumsum(leaves) - leaves - (np.cumsum(leaves) - leaves)[passed])
    all_saved = np.array(under_saved)[node] - (np.cumsum(saved) - saved - (np.cumsum(saved) - saved)[passed])
    inner = np.flatnonzero(open_ & (above >= 0))  # an open node's parent is open: keep the two apart
    own_leaves, own_saved, own_children = all_leaves.copy(), all_saved.copy(), children.copy()
    np.subtract.at(own_leaves, above[inner], all_leaves[inner])
    np.subtract.at(own_saved, above[inner], all_saved[inner])
    np.subtract.at(own_children, above[inner], 1)

    under_open = (above >= 0) & open_[above]
    end = (node < m) & (level == depth[node])
    return {
        "depth": level, "conv_id": least[node],
        "parent_conv_id": pa.array(least[node[above]], mask=(above < 0) | under_open), "n_convs": count[node], "n_children": own_children,
        "n_leaves": own_leaves, "saved_tokens": own_saved,
        "ends_sha256": [ends[v] if e else None for v, e in zip(node.tolist(), end.tolist())], "last_bytes": size,
        "key": pa.array([key.get(e) for e in range(len(node))], pa.binary()),
        "parent_key": pa.array([key[a] if h else None for a, h in zip(above.tolist(), under_open.tolist())], pa.binary())}


def _distinct_paths(turns: DataFrame, conversations: DataFrame | None) -> DataFrame:
    """Each distinct sequence of turns: its path, turn sizes, number and smallest id of conversations, digest of all ids."""
    role, text = (F.coalesce(F.col(c).cast("string"), F.lit("")) for c in ("role", "text"))
    turn = F.struct(F.col("turn"), role.alias("role"), F.md5(F.concat(F.octet_length(role).cast("string"), F.lit(":"), role, text)
                                                           .cast("binary")).alias("digest"), F.octet_length(text).cast("long").alias("size"))
    rows = turns.select("conv_id", turn.alias("said"))
    if conversations is not None:
        rows = rows.union(conversations.select("conv_id", F.lit(None).cast(rows.schema["said"].dataType)))
    said = rows.where("conv_id is not null").groupBy("conv_id").agg(F.sort_array(F.collect_list("said")).alias("said"))
    paths = said.select("conv_id", F.unhex(F.array_join("said.digest", "")).alias("path"), F.col("said.size").alias("sizes"))
    # conversations of equal turns are gathered in blocks of ids, each one row
    blocks = paths.groupBy("path", F.shiftright("conv_id", 9).alias("block")).agg(
        F.any_value("sizes").alias("sizes"), F.count("*").alias("convs"), F.min("conv_id").alias("id"),
        F.array_join(F.sort_array(F.collect_list("conv_id")).cast("array<string>"), ",").alias("ids"))

    def digests(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        path = None
        for batch in batches:
            done = []
            for row in zip(*(batch.column(c).to_pylist() for c in ("path", "sizes", "convs", "id", "ids"))):
                if row[0] != path:
                    done += [] if path is None else [(path, sizes, convs, least, ids.hexdigest())]
                    path, sizes, convs, least, ids = *row[:4], hashlib.sha256(row[4].encode())
                else:
                    convs, least = convs + row[2], min(least, row[3])
                    ids.update(b"," + row[4].encode())
            yield out(done)
        if path is not None:
            yield out([(path, sizes, convs, least, ids.hexdigest())])

    def out(rows: list[tuple]) -> pa.RecordBatch:
        kinds = (pa.binary(), pa.list_(pa.int64()), pa.int64(), pa.int64(), pa.string())
        return pa.RecordBatch.from_arrays([pa.array([r[i] for r in rows], kind) for i, kind in enumerate(kinds)],
                                          ["path", "sizes", "convs", "id", "ends"])

    return blocks.repartition("path").sortWithinPartitions("path", "block").mapInArrow(
        digests, "path binary, sizes array<long>, convs long, id long, ends string")


def opening_nodes(turns: DataFrame, conversations: DataFrame | None = None, *, run_turns: int = 1 << 18) -> DataFrame:
    """One row for every distinct opening of the conversations in ``turns`` (``conv_id``, ``turn``, ``role``, ``text``).

    An opening of ``depth`` turns is a node; the root has none.  Returns ``conv_id``
    (the smallest of the conversations that begin so), ``depth``, ``parent_conv_id``
    (null for the root), ``n_convs``, ``n_children``, ``n_leaves`` (nodes without
    children at or below this one), ``saved_tokens`` (UTF-8 bytes of last turns that
    need no second reading, at or below this one) and ``ends_sha256`` (of the ids,
    ascending and joined by commas, of the conversations that end here).

    Turns are in the order of ``turn``, null first, then by role and by a digest of
    the text; repeated rows are turns of their own.  Null roles and texts count as
    empty.  Rows without ``conv_id`` are left out.  Ids of ``conversations`` that have
    no turns end at the root; without any conversation there is no node.

    A conversation's turns are one row of 24 bytes a turn; texts are not shuffled.
    A task takes about ``run_turns`` turns.
    """
    spark = turns.sparkSession
    paths = written(_distinct_paths(turns, conversations), "conversation-paths")
    total = paths.agg(F.sum(F.size("sizes") + F.lit(1).cast("long"))).first()[0] or 0
    runs = max(int(spark.conf.get("spark.sql.shuffle.partitions")), -(-total // run_turns))
    ordered = materialized(paths.repartitionByRange(runs, "path").sortWithinPartitions("path")
                           .withColumn("part", F.spark_partition_id()))

    @F.pandas_udf("long")
    def shared_turns(a: pd.Series, b: pd.Series) -> pd.Series:
        return pd.Series([-1 if x is None else _shared_turns(x, y) for x, y in zip(a, b)])

    # two paths of each run, and one number of each to the driver
    rims = ordered.groupBy("part").agg(F.min("path").alias("first"), F.max("path").alias("last"))
    rims = rims.withColumn("before", F.lag("last").over(Window.orderBy("part"))).select(
        "part", shared_turns("before", "first").alias("shared")).orderBy("part").collect()
    shared = {r["part"]: (r["shared"], after["shared"] if after else -1) for r, after in zip(rims, [*rims[1:], None])}

    def nodes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held = [b for b in batches if len(b)]
        if not held:
            return
        rows = pa.Table.from_batches(held)
        sizes, part = rows["sizes"].combine_chunks(), rows["part"][0].as_py()
        starts = np.append(0, np.cumsum(sizes.value_lengths().to_numpy()))[:-1]
        found = _forest(rows["path"].to_pylist(), sizes.flatten().to_numpy(), starts, rows["convs"].to_numpy(),
                        rows["id"].to_numpy(), rows["ends"].to_pylist(), *shared[part])
        found = {"part": pa.array(np.full(len(found["depth"]), part, np.int32)), **found}
        yield from pa.table(found).to_batches(max_chunksize=1 << 16)

    found = written(ordered.mapInArrow(nodes, _NODE), "opening-nodes")
    return _joined_runs(found)


def _joined_runs(found: DataFrame) -> DataFrame:
    """Merge the open nodes of all runs and give their children the right parent."""
    names = ["conv_id", "depth", "parent_conv_id", "n_convs", "n_children", "n_leaves", "saved_tokens", "ends_sha256"]
    shared = found.where("key is not null")
    merged = shared.groupBy("key").agg(
        F.min("parent_key").alias("parent_key"), F.min("depth").alias("depth"), F.min("conv_id").alias("conv_id"),
        F.max("ends_sha256").alias("ends_sha256"), F.max("last_bytes").alias("last_bytes"),
        *(F.sum(c).alias(c) for c in ("n_convs", "n_children", "n_leaves", "saved_tokens")))

    def totals(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        below: dict[bytes, np.ndarray] = {}  # children, leaves and saved bytes under nodes yet to come
        for rows in batches:
            sums = rows[["n_children", "n_leaves", "saved_tokens"]].to_numpy(np.int64)
            sums[:, 2] += (rows["n_convs"] - 1) * rows["last_bytes"]
            for own, key, parent in zip(sums, rows["key"], rows["parent_key"]):
                own += below.pop(key, 0)
                own[1] += own[0] == 0
                if parent is not None:
                    below[parent] = below.get(parent, 0) + np.array([1, own[1], own[2]])
            yield rows.assign(n_children=sums[:, 0], n_leaves=sums[:, 1], saved_tokens=sums[:, 2])

    # a few nodes for each run, the deepest first
    merged = written(merged.repartition(1).sortWithinPartitions(F.desc("depth")).mapInPandas(totals, merged.schema), "shared-openings")
    ids = merged.select("key", F.col("conv_id").alias("parent_conv_id"))
    top = merged.join(ids.withColumnRenamed("key", "parent_key"), "parent_key", "left")
    # joined by run as well, as most first turns hang from one root
    ids = shared.select("part", "key").join(ids, "key").withColumnRenamed("key", "parent_key")
    inner = found.where("key is null")
    hanging = inner.where("parent_key is not null").drop("parent_conv_id").join(ids, ["part", "parent_key"])
    nodes = inner.where("parent_key is null").select(names).union(hanging.select(names)).union(top.select(names))
    return nodes.fillna({"ends_sha256": _NO_ENDS})
