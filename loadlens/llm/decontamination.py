"""Benchmark decontamination by greedy string tiling.

A document is contaminated by a test item when passages copied from the item
cover most of it, in whatever order they stand.  Shared runs of words (seeds) are
hashed by Karp-Rabin and joined; of every document and item that share enough of
them, the longest match is marked first, and marked words are used once (running
Karp-Rabin greedy string tiling, Wise, 1993).
"""

from __future__ import annotations

import heapq
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from loadlens.llm.repeats import passes, repeated_hashes
from loadlens.llm.storage import written
from loadlens.llm.text_arrays import SpanHashes, mixed, text_slices, word_spans

_STEP = np.uint64(0x9E3779B97F4A7C15)
#: Scripts written without spaces between words; each of their characters counts as a word.
UNSPACED = ("Han", "Hiragana", "Katakana", "Thai", "Lao", "Khmer", "Myanmar")


def _runs(words: np.ndarray, length: int) -> np.ndarray:
    """Rolling hash of every run of ``length`` words."""
    n = len(words) - length + 1
    total = np.zeros(max(n, 0), np.uint64)
    for j in range(length if n > 0 else 0):
        total = total * _STEP + words[j:j + n]
    return total


def _useful(doc: np.ndarray, at: np.ndarray, size: int, shortest: int) -> np.ndarray:
    """``at`` without places whose next ``size`` words stand so often before that no tile needs them.

    All tiles together cover at most ``size`` words of the document, so they touch a
    limited number of such places.  This keeps texts that repeat one word for ever cheap.
    """
    most = size * (size // shortest + 2)
    if len(at) <= most:
        return at
    ahead = _runs(np.append(doc, np.zeros(size, np.uint64)), size)[at]
    order = np.argsort(ahead, kind="stable")
    new = np.append(True, ahead[order[1:]] != ahead[order[:-1]])
    number = np.arange(len(at)) - np.maximum.accumulate(np.where(new, np.arange(len(at)), 0))
    return at[np.sort(order[number < most])]


def tiles(item: np.ndarray, doc: np.ndarray, shortest: int) -> list[tuple[int, int, int]]:
    """Greedy tiling of two word arrays: (start in item, start in document, length), longest first.

    Tiles don't overlap in either array and have at least ``shortest`` words.
    Ties go to the earliest start in the item, then in the document.
    """
    seeds, runs = _runs(item, shortest), _runs(doc, shortest)
    order = np.argsort(seeds, kind="stable")
    first, last = (np.searchsorted(seeds[order], runs, side) for side in ("left", "right"))
    at = _useful(doc, np.flatnonzero(first < last), len(item), shortest)
    if not len(at):
        return []
    n = last[at] - first[at]
    i = order[np.arange(n.sum()) + np.repeat(first[at] - np.cumsum(n) + n, n)]
    shift = np.repeat(at, n) - i
    by_shift = np.lexsort((i, shift))
    i, shift = i[by_shift], shift[by_shift]
    begin = np.flatnonzero(np.append(True, (shift[1:] != shift[:-1]) | (i[1:] != i[:-1] + 1)))
    end = np.append(begin[1:], len(i)) - 1
    found = list(zip((i[begin] - i[end] - shortest).tolist(), i[begin].tolist(), (i[begin] + shift[begin]).tolist()))
    heapq.heapify(found)
    used_item, used_doc, out = np.zeros(len(item), bool), np.zeros(len(doc), bool), []
    while found:
        size, i, j = heapq.heappop(found)
        taken = used_item[i:i - size] | used_doc[j:j - size]
        if not taken.any():
            used_item[i:i - size] = used_doc[j:j - size] = True
            out.append((i, j, -size))
            continue
        edges = np.flatnonzero(np.diff(np.concatenate([[True], taken, [True]]).astype(np.int8)))
        for a, b in zip(edges[::2].tolist(), edges[1::2].tolist()):  # what the marked words leave of it
            if b - a >= shortest:
                heapq.heappush(found, (a - b, i + a, j + a))
    return out


def _words(text: Column) -> Column:
    """Lower-case words of letters and digits, separated by spaces."""
    unspaced = "".join(rf"\p{{Is{script}}}" for script in UNSPACED)
    lower = F.lower(F.coalesce(text, F.lit("")))
    # looking up the script of each character is slow, so only texts beyond these ranges need it
    some = lower.rlike(r"[\x{E00}-\x{1FFF}\x{2E80}-\x{10FFFF}]")
    apart = F.when(some, F.regexp_replace(lower, f"([{unspaced}])", " $1 ")).otherwise(lower)
    return F.regexp_replace(apart, r"[^\p{L}\p{N}]+", " ").cast("binary")


def _word_hashes(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Hash of every word, never 0, and the row that holds it."""
    starts, ends, row = word_spans(data, offsets)
    return np.maximum(SpanHashes(data).of(starts, ends), np.uint64(1)), row


def _lists(rows: np.ndarray, values: np.ndarray, wanted: np.ndarray) -> pa.ListArray:
    """The values of each wanted row; ``rows`` ascend."""
    cuts = np.append(np.searchsorted(rows, wanted), len(rows)).astype(np.int32)
    return pa.ListArray.from_arrays(pa.array(cuts), pa.array(values.view(np.int64)))


def _item_words(items: DataFrame) -> DataFrame:
    """``item`` (a number of its own for each row), ``item_id`` and ``words`` as hashes."""
    def hashed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first, offsets, data in text_slices(batch.column("text")):
                words, row = _word_hashes(data, offsets)
                n = len(offsets) - 1
                yield pa.RecordBatch.from_arrays(
                    [batch.column("item_id").slice(first, n), _lists(row, words, np.arange(n))], ["item_id", "words"])

    kind = items.schema["item_id"].dataType.simpleString()
    return written(items.select("item_id", _words(F.col("text")).alias("text"))
                   .mapInArrow(hashed, f"item_id {kind}, words array<long>")
                   .withColumn("item", F.monotonically_increasing_id()), "benchmark-items")


def _item_seeds(items: DataFrame, shortest: int) -> DataFrame:
    """``seed`` and how often (``n``) it stands in each ``item``."""
    @F.pandas_udf("array<long>")
    def seeds(words: pd.Series) -> pd.Series:
        return pd.Series([mixed(_runs(w.view(np.uint64), min(len(w), shortest)), min(len(w), shortest)).view(np.int64)
                          for w in words])

    return written(items.select("item", F.explode(seeds("words")).alias("seed")).groupBy("item", "seed")
                   .agg(F.count("*").alias("n")), "benchmark-seeds")


def _shared_parts(texts: DataFrame, seeds: DataFrame, lengths: list[int]) -> DataFrame:
    """For each text with seeds of any item: its ``seeds``, and the ``words`` they cover with a 0 for each gap.

    Tiles consist of seeds, so the words left out can't belong to one.
    """
    shared = texts.sparkSession.sparkContext.broadcast(
        repeated_hashes(seeds.select(F.col("seed").alias("value"), F.lit(2).alias("n"))))

    def parts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start, offsets, data in text_slices(batch.column("text"), 1 << 17):
                words, row = _word_hashes(data, offsets)
                edges, rows, found = np.zeros(len(words) + 1, np.int64), [], []
                for k in lengths:
                    own = mixed(_runs(words, k), k)
                    at = np.flatnonzero((row[:len(own)] == row[k - 1:][:len(own)]) & passes(shared.value, own))
                    edges += np.bincount(at, minlength=len(edges)) - np.bincount(at + k, minlength=len(edges))
                    rows.append(row[at])
                    found.append(own[at])
                rows, found = np.concatenate(rows), np.concatenate(found)
                wanted = np.unique(rows)
                if not len(wanted):
                    continue
                order = np.lexsort((found, rows))
                rows, found = rows[order], found[order]
                new = np.append(True, (rows[1:] != rows[:-1]) | (found[1:] != found[:-1]))
                kept = np.flatnonzero(np.cumsum(edges)[:-1])
                gaps = np.flatnonzero(np.append(True, (np.diff(kept) > 1) | (np.diff(row[kept]) > 0)))
                yield pa.RecordBatch.from_arrays(
                    [*(batch.column(c).take(pa.array(start + wanted)) for c in ("_hash", "_check")),
                     _lists(rows[new], found[new], wanted),
                     _lists(np.insert(row[kept], gaps, row[kept][gaps]), np.insert(words[kept], gaps, 0), wanted)],
                    ["_hash", "_check", "seeds", "words"])

    found = texts.mapInArrow(parts, "_hash long, _check int, seeds array<long>, words array<long>")
    found = written(found.dropDuplicates(["_hash", "_check"]), "texts-with-seeds")
    shared.unpersist()
    return found


def with_benchmark_matches(docs: DataFrame, benchmark: DataFrame, *, shortest: int = 5, fewest: int = 3,
                           min_coverage: float = 0.8) -> DataFrame:
    """``docs`` with ``matches``: an array of ``item_id``, ``coverage`` and ``tiles``, by ``item_id``.

    An item of ``benchmark`` (``item_id``, ``text``) matches when tiles of at
    least ``shortest`` words cover ``min_coverage`` of its words.  A shorter item
    matches where it stands whole; one of less than ``fewest`` words, which any text may
    hold by chance, matches nothing.  In scripts without spaces a character counts
    as a word.  Null and empty texts and items without an id match nothing.  A repeated
    item matches as often.  A column of ``docs`` named ``matches`` is replaced.
    """
    items = _item_words(benchmark.where("item_id is not null")).where(F.size("words") >= fewest)
    size = F.least(F.size("words"), F.lit(shortest))
    lengths = sorted(r[0] for r in items.select(size).distinct().collect())  # at most ``shortest`` numbers
    kind = f"array<struct<item_id: {items.schema['item_id'].dataType.simpleString()}, coverage: double, tiles: int>>"
    if not lengths:
        return docs.withColumn("matches", F.array().cast(kind))
    seeds = _item_seeds(items, shortest)
    # equal texts are compared once
    key = {"_hash": F.xxhash64("text"), "_check": F.hash("text")}
    texts = _shared_parts(docs.where("text is not null").select(
        *(c.alias(name) for name, c in key.items()), _words(F.col("text")).alias("text")), seeds, lengths)

    # a tile of t words holds t - size + 1 seeds, which is t / size or more
    enough = F.ceil(F.lit(min_coverage) * F.size("words") / size - 1e-9)
    pairs = (texts.select("_hash", "_check", F.explode("seeds").alias("seed")).join(seeds, "seed")
             .groupBy("_hash", "_check", "item").agg(F.sum("n").alias("n"))
             .join(items.select("item", "item_id", F.col("words").alias("item_words"), enough.alias("enough")), "item")
             .where("n >= enough").join(texts.select("_hash", "_check", "words"), ["_hash", "_check"]))

    @F.pandas_udf("coverage double, tiles int")
    def tiled(item: pd.Series, text: pd.Series) -> pd.DataFrame:
        out = []
        for a, b in zip(item, text):
            marked = tiles(a.view(np.uint64), b.view(np.uint64), min(len(a), shortest))
            out.append((sum(n for _, _, n in marked) / len(a), len(marked)))
        return pd.DataFrame(out, columns=["coverage", "tiles"])

    found = written(pairs.withColumn("t", tiled("item_words", "words")).where(F.col("t.coverage") >= min_coverage)
                    .groupBy("_hash", "_check").agg(F.sort_array(F.collect_list(F.struct(
                        "item_id", "t.coverage", "t.tiles"))).alias("matches")), "benchmark-matches")
    return docs.drop("matches").withColumns(key).join(found, ["_hash", "_check"], "left").drop("_hash", "_check").withColumn(
        "matches", F.coalesce("matches", F.array().cast(kind)))
