"""Removal of long byte strings that already stand earlier in the corpus.

A byte goes when a string of ``length`` bytes that covers it also starts earlier.
Every window of ``length`` bytes has an anchor, its piece with the smallest hash,
so equal windows have equal anchors.  The text around each anchor, which holds
all windows of that anchor, is its context; contexts of one anchor meet in one
task, and no other text need be compared with them.

There the contexts are indexed by a run-length compressed Burrows-Wheeler
transform with suffix positions sampled at the run starts (the r-index of Gagie,
Navarro and Prezza, 2018).  From the samples, matching statistics stream over all
positions: how long the text matches its neighbour in suffix order.  Windows
joined by matches of full length are equal, and all but the first of them go.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from loadlens.llm.repeats import passes, repeated_hashes
from loadlens.llm.storage import written
from loadlens.llm.text_arrays import SpanHashes, mixed, text_slices, window_minima

_SPANS = "doc_id long, first long, last long"


class RunLengthIndex:
    """Run-length compressed Burrows-Wheeler transform of a byte array.

    Keeps one sample for each run of the transform: the text position at the run's
    start, the neighbour before it in suffix order, and the length of their match.
    """

    def __init__(self, text: np.ndarray):
        n = len(text)
        order, ranks = self._sorted_suffixes(text)
        before = text[order - 1].astype(np.int64)
        before[order == 0] = -1
        starts = np.flatnonzero(np.append(True, before[1:] != before[:-1]))
        starts = np.union1d(starts, np.flatnonzero(before < 0) + 1)  # the end of text forms a run of its own
        starts = starts[starts < n]
        self.runs = len(starts)
        at = order[starts]
        neighbour = np.where(starts > 0, order[starts - 1], -1)
        match = self._match(text, ranks, at, neighbour)
        by_place = np.argsort(at)
        self.samples, self.neighbours, self.matches = at[by_place], neighbour[by_place], match[by_place]
        self.size = n

    @staticmethod
    def _sorted_suffixes(text: np.ndarray) -> tuple[np.ndarray, list[tuple[int, np.ndarray]]]:
        """Suffix order by prefix doubling, and the ranks of all prefixes of each doubled length."""
        n, width = len(text), 7
        padded = np.zeros(n + width, np.int64)
        padded[:n] = text.astype(np.int64) + 1
        key = np.zeros(n, np.int64)
        for j in range(width):
            key = (key << 9) | padded[j:j + n]
        # a rank is the number of smaller prefixes, so sorting a group of equal ones leaves the other ranks alone
        rank, tied, ranks = np.zeros(n + 1, np.int64), np.arange(n), []
        rank[n] = -1  # the end of text comes first
        while True:
            by = np.argsort(key)
            tied, key = tied[by], key[by]
            old = rank[tied]
            place = np.arange(len(tied))
            group = np.maximum.accumulate(np.where(np.append(True, old[1:] != old[:-1])[:len(old)], place, 0))
            new = np.append(True, key[1:] != key[:-1])[:len(key)]
            inner = np.maximum.accumulate(np.where(new, place, 0))
            rank[tied] = old + inner - group
            ranks.append((width, rank[:n].astype(np.int32)))
            alone = new & np.append(new[1:], True)[:len(new)]
            tied = tied[~alone]
            if not len(tied):
                order = np.empty(n, np.int64)
                order[rank[:n]] = np.arange(n)
                return order, ranks
            key = rank[tied] * (n + 1) + rank[np.minimum(tied + width, n)] + 1
            width *= 2

    @staticmethod
    def _match(text: np.ndarray, ranks, a: np.ndarray, b: np.ndarray) -> np.ndarray:
        """Length of the match of suffixes ``a`` and ``b``: by ranks, longest first, then by single bytes."""
        n, length, a, b = len(ranks[0][1]), np.zeros(len(a), np.int64), a.copy(), b.copy()
        open_ = b >= 0
        for width, rank in [ranks[-1], *reversed(ranks)]:
            same = open_ & (a < n) & (b < n)
            same[same] = rank[a[same]] == rank[b[same]]
            length[same] += width
            a[same] += width
            b[same] += width
        for _ in range(ranks[0][0] - 1):
            open_ &= (a < n) & (b < n)
            open_[open_] = text[a[open_]] == text[b[open_]]
            for x in (length, a, b):
                x[open_] += 1
        return length

    def matching_statistics(self) -> tuple[np.ndarray, np.ndarray]:
        """For every position, its neighbour in suffix order and the length of their match.

        Inside a run both follow from the sample before: one step on in the text
        moves the neighbour one step on and shortens the match by one.
        """
        place = np.arange(self.size)
        k = np.searchsorted(self.samples, place, side="right") - 1
        on = place - self.samples[k]
        return self.neighbours[k] + on, self.matches[k] - on


def _equal_windows(places: np.ndarray, neighbour: np.ndarray, linked: np.ndarray) -> np.ndarray:
    """One position that stands for all positions joined by links to neighbours."""
    root = np.where(linked, neighbour, places)
    while True:
        up = root[root]
        if (up == root).all():
            return root
        root = up


def later_windows(docs: np.ndarray, firsts: np.ndarray, texts: list[bytes], length: int) -> pd.DataFrame:
    """Spans of the windows of these contexts that equal an earlier window of them."""
    sizes = np.array([len(t) for t in texts])
    text = np.frombuffer(b"".join(t + b"\xff" for t in texts), np.uint8)  # 255 never occurs in UTF-8
    ends = np.cumsum(sizes + 1) - 1
    starts = ends - sizes
    neighbour, match = RunLengthIndex(text).matching_statistics()
    place = np.arange(len(text))
    context = np.searchsorted(ends, place, side="left")
    window = ends[context] - place >= length
    root = _equal_windows(place, neighbour, window & (match >= length))
    order = np.empty(len(docs), np.int64)
    order[np.lexsort((firsts, docs))] = np.arange(len(docs))
    place = place[window]
    context, root = context[place], root[place]
    offset = firsts[context] + place - starts[context]
    by = np.lexsort((offset, docs[context], root))
    later = np.zeros(len(by), bool)
    later[by[1:]] = root[by[1:]] == root[by[:-1]]
    doc, offset = docs[context][later], offset[later]
    new = np.append(True, (doc[1:] != doc[:-1]) | (offset[1:] != offset[:-1] + 1))[:len(doc)]
    first = np.flatnonzero(new)
    last = np.append(first[1:], len(doc)) - 1 if len(first) else first
    return pd.DataFrame({"doc_id": doc[first], "first": offset[first], "last": offset[last] + length})


def anchor_groups(batches: Iterator[pd.DataFrame], least: int) -> Iterator[pd.DataFrame]:
    """Rows in order of ``anchor``, dealt anew into groups of whole anchors that just reach ``least`` rows."""
    rest = None
    for batch in batches:
        rest = batch if rest is None else pd.concat([rest, batch], ignore_index=True)
        anchor, done = rest["anchor"].to_numpy(), 0
        starts = np.flatnonzero(anchor[1:] != anchor[:-1]) + 1
        while (k := int(np.searchsorted(starts, done + least))) < len(starts):  # the last anchor may go on
            yield rest.iloc[done:starts[k]]
            done = int(starts[k])
        rest = rest.iloc[done:]
    if rest is not None and len(rest):
        yield rest


def _anchors(data: np.ndarray, offsets: np.ndarray, length: int, piece: int):
    """Hash of each anchor, and the first and last start of the windows it stands for."""
    ends = np.repeat(offsets[1:], np.diff(offsets))
    at = np.arange(max(len(data) - piece + 1, 0))
    hashes = SpanHashes(data).of(at, at + piece) if len(at) else np.zeros(0, np.uint64)
    place, first, last = window_minima(hashes, length - piece + 1, ends[:len(at)] - piece + 1)
    return mixed(hashes[place], 7), first, last  # the smallest hashes are alike in their first bits


def repeated_spans(docs: DataFrame, *, length: int = 100, piece: int = 40, filter_bits: int = 26,
                   crowd: int = 10_000) -> DataFrame:
    """Spans ``first`` to ``last`` (bytes, end excluded) of each ``doc_id`` covered by earlier strings.

    Spans may overlap.  ``filter_bits`` sets the fixed size of the filter of
    repeated anchors that all tasks get; what it lets through by chance is sorted
    out later.  Anchors with more than ``crowd`` different contexts, such as those
    of a line on every page, don't go to one task: their windows are compared by
    an aggregation.
    """
    texts = docs.where("doc_id is not null and text is not null").select("doc_id", F.col("text").cast("binary").alias("text"))

    def anchor_hashes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for _, offsets, data in text_slices(batch.column("text"), 1 << 17):
                found, n = np.unique(_anchors(data, offsets, length, piece)[0], return_counts=True)
                yield pa.RecordBatch.from_arrays([pa.array(found.view(np.int64)), pa.array(n)], ["value", "n"])

    present = repeated_hashes(texts.select("text").mapInArrow(anchor_hashes, "value long, n long"), filter_bits)
    shared = docs.sparkSession.sparkContext.broadcast(present)

    def contexts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids = batch.column("doc_id").to_numpy(zero_copy_only=False)
            for row, offsets, data in text_slices(batch.column("text"), 1 << 17):
                anchor, first, last = _anchors(data, offsets, length, piece)
                keep = passes(shared.value, anchor)
                anchor, first, last = anchor[keep], first[keep], last[keep] + length
                if len(anchor):
                    own, raw = np.searchsorted(offsets, first, side="right") - 1, data.tobytes()
                    yield pa.RecordBatch.from_arrays(
                        [pa.array(anchor.view(np.int64)), pa.array(ids[row + own]), pa.array(first - offsets[own]),
                         pa.array([raw[a:b] for a, b in zip(first.tolist(), last.tolist())], pa.binary())],
                        ["anchor", "doc_id", "first", "context"])

    found = written(texts.mapInArrow(contexts, "anchor long, doc_id long, first long, context binary")
                    .withColumns({"a": F.xxhash64("context"), "b": F.hash("context")}), "anchor-contexts")
    # Of equal contexts only the earliest must be compared; all windows of the others are repeats.  A filter of
    # the earliest ones tells them apart without moving contexts; one that passes by chance is compared too.
    place = F.xxhash64("a", "b", "doc_id", "first")
    earliest = found.groupBy("a", "b").agg(F.min(F.struct("doc_id", "first")).alias("e")).select("a", "b", "e.*")
    first_ones = docs.sparkSession.sparkContext.broadcast(
        repeated_hashes(earliest.select(place.alias("value"), F.lit(2).alias("n")), filter_bits))

    @F.pandas_udf("boolean")
    def may_be_earliest(places: pd.Series) -> pd.Series:
        return pd.Series(passes(first_ones.value, places.to_numpy(np.int64)))

    again = found.where(~may_be_earliest(place)).select(
        "doc_id", "first", (F.col("first") + F.length("context")).alias("last"))
    distinct = found.where(may_be_earliest(place)).select("anchor", "doc_id", "first", "context")
    crowds = written(distinct.groupBy("anchor").count().where(F.col("count") > crowd).select("anchor"), "crowded-anchors")

    def indexed(rows: pd.DataFrame) -> pd.DataFrame:
        same = rows["anchor"].to_numpy()[1:] == rows["anchor"].to_numpy()[:-1]
        rows = rows[np.append(same, False) | np.append(False, same)]  # others have nothing to compare with
        return later_windows(rows["doc_id"].to_numpy(), rows["first"].to_numpy(), rows["context"].tolist(), length)

    def compare(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for rows in anchor_groups(batches, 3000):  # an index takes some hundred times the memory of its texts
            yield indexed(rows)

    # a stated number, as indexing takes more time than the size of its input suggests
    tasks = int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    few = (distinct.join(crowds, "anchor", "left_anti")
           .repartition(tasks, "anchor").sortWithinPartitions("anchor").mapInPandas(compare, _SPANS))
    step = F.explode(F.sequence(F.lit(0), F.length("context") - F.lit(length)))
    many = (distinct.join(crowds, "anchor").select("doc_id", "first", "context", step.alias("step"))
            .select("doc_id", (F.col("first") + F.col("step")).alias("first"),
                    F.expr(f"substring(context, step + 1, {length})").alias("window"))
            .select("doc_id", "first", F.xxhash64("window").alias("a"), F.hash("window").alias("b")))
    leader = many.groupBy("a", "b").agg(F.min(F.struct("doc_id", "first")).alias("earliest"), F.count("*").alias("n")).where("n > 1")
    many = many.join(leader, ["a", "b"]).where(F.col("earliest") != F.struct("doc_id", "first")).select(
        "doc_id", "first", (F.col("first") + length).alias("last"))
    return again.union(few).union(many)


def _joined(spans, size: int) -> list[tuple[int, int]]:
    out: list[list[int]] = []
    for first, last in sorted((s["first"], min(s["last"], size)) for s in spans):
        if out and first <= out[-1][1]:
            out[-1][1] = max(out[-1][1], last)
        elif first < last:
            out.append([first, last])
    return [tuple(x) for x in out]


def remove_repeated_bytes(docs: DataFrame, *, length: int = 100) -> DataFrame:
    """``docs`` with what is left of ``text`` after removing bytes covered by earlier strings.

    Adds ``kept`` (binary; a cut may fall inside a character), ``n_bytes`` of the
    input, ``n_removed`` and ``n_spans``.  Earlier means a smaller ``doc_id``, or
    an earlier start in the same document; removed bytes still count as earlier
    text.  Null texts count as empty.  Rows of equal ``doc_id`` count as one
    document, each of them losing what any of them loses; rows without ``doc_id``
    lose nothing.
    """
    spans = written(repeated_spans(docs, length=length).groupBy("doc_id").agg(
        F.collect_set(F.struct("first", "last")).alias("_spans")), "repeated-spans")
    own = F.xxhash64("doc_id")
    listed = docs.sparkSession.sparkContext.broadcast(
        repeated_hashes(spans.select(own.alias("value"), F.lit(2).alias("n")), 24))

    @F.pandas_udf("boolean")
    def may_have_spans(ids: pd.Series) -> pd.Series:
        return pd.Series(passes(listed.value, ids.to_numpy(np.int64)))

    @F.pandas_udf("kept binary, n_removed long, n_spans long")
    def cut(texts: pd.Series, removed: pd.Series) -> pd.DataFrame:
        rows = []
        for text, own in zip(texts, removed):
            gone = _joined(own, len(text)) if own is not None else []
            edges = [0, *(x for span in gone for x in span), len(text)]
            rows.append((b"".join(text[a:b] for a, b in zip(edges[::2], edges[1::2])),
                         sum(b - a for a, b in gone), len(gone)))
        return pd.DataFrame(rows, columns=["kept", "n_removed", "n_spans"])

    text = F.coalesce(F.col("text"), F.lit("")).cast("binary")
    # texts that lose nothing need not be moved to join their spans, nor be copied to Python and back
    none = F.lit(0).cast("long")
    rows = docs.where(may_have_spans(own)).join(spans, "doc_id", "left").withColumn("_cut", cut(text, F.col("_spans"))).drop(
        "_spans").unionByName(docs.where(~may_have_spans(own)).withColumn(
            "_cut", F.struct(text.alias("kept"), none.alias("n_removed"), none.alias("n_spans"))))
    return rows.withColumns({
        "kept": F.col("_cut.kept"), "n_bytes": F.length(text).cast("long"),
        "n_removed": F.col("_cut.n_removed"), "n_spans": F.col("_cut.n_spans")}).drop("_cut")
