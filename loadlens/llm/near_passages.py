"""Near-duplicate passages by compact windows.

Word shingles get min-hashes.  The smallest hash of a passage stays the same while
the passage moves or grows without losing it, so all passages of a document fall
into few compact windows, one for each node of the Cartesian tree of its hashes
whose subtree is long enough (Peng, Wang and Deng, 2023).  Compact windows that
share their smallest shingle are candidates; where their intervals overlap once
aligned, the passages are compared shingle by shingle.

A window resembles another only if most of its shingles occur elsewhere too.  All shingles are
counted first, and windows with too many that occur once are left out from the start.

Each window is compared with the earliest of its key.  Two later windows that are alike
either both resemble the earliest one, or share a shingle that it lacks.  So each window
gets a new key from every such shingle.  The earliest windows of such a key are compared with
all others, and those after the last of them go on in the same way, until none is left.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from loadlens.llm.repeats import packed_hashes, passes, repeated_hashes, repeated_packed
from loadlens.llm.storage import written
from loadlens.llm.text_arrays import LOWER, SpanHashes, mixed, text_slices, window_minima, word_spans

_SLICE = 1 << 17
_PAIRS = 1 << 14
_STEP = np.uint64(0x9E3779B97F4A7C15)


def _shingles(data: np.ndarray, offsets: np.ndarray, words: int) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all shingles of ``words`` words, and the row bounds; a row of fewer words has none."""
    starts, ends, row = word_spans(data, offsets)
    word = SpanHashes(LOWER[data]).of(starts, ends)
    n = max(len(word) - words + 1, 0)
    total = np.zeros(n, np.uint64)
    for j in range(words if n else 0):
        total = total * _STEP + word[j:j + n]
    whole = row[:n] == row[words - 1:][:n]
    return mixed(total[whole]), np.searchsorted(row[:n][whole], np.arange(len(offsets)))


def without_cycles(shingles: np.ndarray, bounds: np.ndarray, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Places of the shingles that are left when long stretches of repeated words are shortened, and their row bounds.

    A stretch that repeats itself after at most ``width`` shingles keeps two windows and
    loses whole cycles, so its text has the same windows as before, each less often.  The cut
    lies where only windows inside the stretch cross it.
    """
    at = np.arange(len(shingles))
    for cycle in range(1, width + 1):
        own = shingles[at]
        probe = own[cycle::width] == own[:-cycle:width]
        if not (probe[1:] & probe[:-1]).any():
            continue  # a stretch of more than two windows would show
        row = np.searchsorted(bounds, at, side="right")
        breaks = np.flatnonzero((own[cycle:] != own[:-cycle]) | (row[cycle:] != row[:-cycle]))
        first, end = np.append(0, breaks + 1), np.append(breaks, len(own) - cycle) + cycle
        spare = (end - first - 2 * width) // cycle * cycle
        keep = np.ones(len(own), bool)
        for a, n in zip(first[spare > 0].tolist(), spare[spare > 0].tolist()):
            keep[a + width:a + width + n] = False
        at = at[keep]
    return at, np.searchsorted(at, bounds)


def open_windows(shingles: np.ndarray, present: np.ndarray, width: int, least: float) -> np.ndarray:
    """Number of windows before each start, and in all, that may resemble one elsewhere.

    A shingle that occurs once (not ``present``) is missing in every other window.
    """
    lone = np.append(0, np.cumsum(~passes(present, shingles.astype(np.uint64) << np.uint64(32))))
    return np.append(0, np.cumsum(lone[width:] - lone[:max(len(lone) - width, 0)] <= (1 - least) * width + 1e-9))


def _narrowed(open_: np.ndarray, first: np.ndarray, last: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Which ranges of starts hold any of the ``open_windows``, and the first and last of those in each such range."""
    some = open_[last + 1] > open_[first]
    at = np.flatnonzero(np.diff(open_))
    return np.flatnonzero(some), at[open_[first[some]]], at[open_[last[some] + 1] - 1]


def compact_windows(shingles: np.ndarray, bounds: np.ndarray, width: int, functions: int) -> tuple[np.ndarray, ...]:
    """Key, place of the smallest shingle, and first and last start of the windows of ``width`` shingles with that key."""
    ends, out = np.repeat(bounds[1:], np.diff(bounds)), []
    for f in range(functions):
        place, first, last = window_minima(mixed(shingles, f + 1), width, ends)
        out.append((mixed(shingles[place], 100 + f), place, first, last))
    return tuple(np.concatenate(x) for x in zip(*out))


def windows_without(own: np.ndarray, common: np.ndarray, bounds: np.ndarray, first: np.ndarray, width: int) -> tuple[np.ndarray, ...]:
    """For each shingle that is not ``common``: its part, its place, and first and last start of the windows that hold it.

    ``bounds`` cuts the shingles into parts, each of which starts at ``first`` of its text.
    """
    at = np.flatnonzero(~common)
    part = np.searchsorted(bounds, at, side="right") - 1
    place, last = at - bounds[part] + first[part], first[part] + np.diff(bounds)[part] - width
    return part, own[at], place, np.maximum(first[part], place - width + 1), np.minimum(last, place)


def _first_nearby(values: np.ndarray, width: int) -> np.ndarray:
    """Whether a value differs from the ``width - 1`` values before it."""
    order = np.argsort(values, kind="stable")
    new = np.ones(len(values), bool)
    new[order[1:][(np.diff(order) < width) & (values[order[1:]] == values[order[:-1]])]] = False
    return new


def window_similarity(own: np.ndarray, other: np.ndarray, width: int, least: float) -> np.ndarray:
    """Jaccard similarity of each window of ``own`` to the window of ``other`` at the same place; 0 if below ``least``."""
    n = len(own) - width + 1
    if np.array_equal(own, other):
        return np.ones(n)
    _, i, j = np.intersect1d(own, other, return_indices=True)
    if len(np.unique(own)) == len(own) and len(np.unique(other)) == len(other):
        # without repeats, a shared value counts in all windows that hold both of its places
        low, high = np.maximum(np.maximum(i, j) - width + 1, 0), np.minimum(np.minimum(i, j), n - 1)
        some = low <= high
        both = np.cumsum(np.bincount(low[some], minlength=n + 1) - np.bincount(high[some] + 1, minlength=n + 1))[:n]
        alike = both / (2 * width - both)
        return np.where(alike >= least, alike, 0.0)

    def in_windows(marks: np.ndarray) -> np.ndarray:
        sums = np.append(0, np.cumsum(marks))
        return sums[width:] - sums[:-width]

    # distinct values that the other side lacks, at least: they bound the similarity from above
    lone = in_windows(_first_nearby(own, width) & ~np.isin(own, other))
    lacked = in_windows(_first_nearby(other, width) & ~np.isin(other, own))
    most = width - np.maximum(lone, lacked)
    open_ = np.flatnonzero(most >= least * (most + lone + lacked) - 1e-9)
    out = np.zeros(n)
    same = in_windows(own == other) == width
    out[same] = 1.0
    for at in open_[~same[open_]].tolist():
        a, b = set(own[at:at + width].tolist()), set(other[at:at + width].tolist())
        both = len(a & b)
        alike = both / (len(a) + len(b) - both)
        out[at] = alike if alike >= least else 0.0
    return out


def _runs(alike: np.ndarray, first: int, width: int) -> list[tuple[int, int, float]]:
    """Neighbouring windows of any similarity as spans; the first window starts at ``first``."""
    starts = np.flatnonzero(alike)
    if not len(starts):
        return []
    whole = starts[-1] - starts[0] + 1 == len(starts)
    runs = [starts] if whole else np.split(starts, np.flatnonzero(np.diff(starts) > 1) + 1)
    return [(first + int(run[0]), first + int(run[-1]) + width, float(alike[run].min())) for run in runs]


def _merged(spans: list[tuple[int, int, float]]) -> list[tuple[int, int, float]]:
    merged: list[tuple[int, int, float]] = []
    for first, last, alike in sorted(spans):
        if merged and first <= merged[-1][1]:
            merged[-1] = (merged[-1][0], max(last, merged[-1][1]), min(alike, merged[-1][2]))
        else:
            merged.append((first, last, alike))
    return merged


def _similar_spans(own: np.ndarray, begin: int, other: np.ndarray, pairs: list[tuple], width: int,
                   least: float) -> tuple[list[tuple[int, int, float]], np.ndarray]:
    """Windows of ``own`` that resemble the aligned window of ``other``: as spans, and marked at their starts.

    ``own`` holds the document's shingles from ``begin`` on.  A pair tells how far the
    texts are shifted, all starts of the own window, and those that both windows have in
    common; neighbouring pairs of one shift are compared together.  A span has its
    first shingle, its last shingle and its similarity.
    """
    found, similar, ranges = [], np.zeros(len(own), bool), []
    for shift, _, _, low, high in pairs:
        if ranges and ranges[-1][0] == shift and low <= ranges[-1][2] + width:
            ranges[-1][1:] = min(low, ranges[-1][1]), max(high, ranges[-1][2])
        else:
            ranges.append([shift, low, high])
    for shift, low, high in ranges:
        if similar[low - begin:high - begin + 1].all():
            continue  # found at another shift
        alike = window_similarity(own[low - begin:high - begin + width], other[low - shift:high - shift + width], width, least)
        found += _runs(alike, low, width)
        similar[low - begin:high - begin + 1] |= alike > 0
    return _merged(found), similar


def _joined(ranges: list[tuple[int, int]]) -> list[tuple[int, int]]:
    out: list[tuple[int, int]] = []
    for first, last in sorted(ranges):
        if out and first <= out[-1][1] + 1:
            out[-1] = (out[-1][0], max(last, out[-1][1]))
        else:
            out.append((first, last))
    return out


def _distinct(values: np.ndarray, some: np.ndarray, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Number of distinct values in each window, and of those among them that are ``some``."""
    n, at = len(values), np.arange(len(values))
    order = np.argsort(values, kind="stable")
    again = values[order[1:]] == values[order[:-1]]
    first = np.maximum(at - width + 1, 0)  # a value counts in the windows that hold it but not its last occurrence before
    first[order[1:][again]] = np.maximum(first[order[1:][again]], order[:-1][again] + 1)
    return tuple(np.cumsum(np.bincount(first[w], minlength=n + 1) - np.bincount(at[w] + 1, minlength=n + 1))[:n]
                 for w in (slice(None), some))


def _hopeful(own: list[np.ndarray], begin: list[int], other: list[np.ndarray], pairs: list[tuple], width: int,
             least: float) -> tuple[np.ndarray, list[np.ndarray]]:
    """Which pairs may hold similar windows, and which shingles of each row stand in the aligned text.

    The shingles that one side of an aligned pair has and the other lacks bound the
    similarity of its windows from above.  All pairs of a batch are looked at together;
    the few that are left get compared.
    """
    x, y, ranges, of = [], [], [], []  # neighbouring pairs of one shift form a range
    for row, shift, first, last, _, _ in pairs:
        if ranges and ranges[-1][:2] == [row, shift] and first <= ranges[-1][3] + 1:
            ranges[-1][3] = max(ranges[-1][3], last)
        else:
            ranges.append([row, shift, first, last])
        of.append(len(ranges) - 1)
    for row, shift, first, last in ranges:
        a, z, text = first - shift, last - shift + width, other[row]
        x.append(own[row][first - begin[row]:last - begin[row] + width])
        y.append(text[a:z] if a >= 0 and z <= len(text) else np.pad(
            text[max(a, 0):z], (max(-a, 0), max(z - len(text), 0)), constant_values=0xFFFFFFFF))
    start = np.append(0, np.cumsum([len(part) for part in x]))
    number = np.repeat(np.arange(len(ranges), dtype=np.uint64) << np.uint64(32), np.diff(start))
    x, y = np.concatenate(x) | number, np.concatenate(y) | number  # equal shingles of different ranges differ

    def stands_in(values: np.ndarray, others: np.ndarray) -> np.ndarray:
        others = np.sort(others)
        return others[np.minimum(np.searchsorted(others, values), len(others) - 1)] == values

    shared = stands_in(x, y)
    (own_all, own_both), (other_all, other_both) = _distinct(x, shared, width), _distinct(y, stands_in(y, x), width)
    both = np.minimum(own_both, other_both)
    open_ = np.append(0, np.cumsum(both >= least * (own_all + other_all - both) - 1e-9))
    low, high = np.array(pairs).T[4:]
    at = (start[:-1] - np.array(ranges)[:, 2])[of]
    hope = (low <= high) & (open_[at + np.maximum(high, low) + 1] > open_[at + low])
    common = [np.zeros(len(part), bool) for part in own]
    for (row, _, first, last), a, z in zip(ranges, start, start[1:]):
        common[row][first - begin[row]:last - begin[row] + width] |= shared[a:z]
    return hope, common


def _compared_batch(batch: pa.RecordBatch, present: np.ndarray, width: int, least: float) -> pa.RecordBatch:
    """For each row its similar spans, and new windows around the shingles that the other text lacks."""
    own, other = ([np.frombuffer(x.as_buffer(), np.uint32) for x in batch.column(c)] for c in ("shingles", "other_shingles"))
    begin, some = batch.column("begin").to_pylist(), batch.column("pairs")
    row = np.repeat(np.arange(len(batch)), some.value_lengths().to_numpy())
    columns = [row, *(some.flatten().field(c).to_numpy() for c in ("shift", "first", "last", "low", "high"))]
    crowded = some.flatten().field("crowded").to_numpy(zero_copy_only=False)
    columns[1] = columns[1] + batch.column("other_begin").to_numpy()[row]  # the other text's part starts there
    order = np.lexsort(columns[::-1])
    pairs = list(zip(*(c[order].tolist() for c in columns)))
    hope, common = _hopeful(own, begin, other, pairs, width, least)
    close, starts, found = defaultdict(list), defaultdict(list), []
    for (row, *pair), likely, more in zip(pairs, hope.tolist(), crowded[order].tolist()):
        if more:
            starts[row].append(tuple(pair[1:3]))
        if likely:
            close[row].append(pair)
    similar = [np.zeros(len(part), bool) for part in own]
    for row, own_pairs in close.items():
        spans, similar[row] = _similar_spans(own[row], begin[row], other[row], own_pairs, width, least)
        found += [(row, *span) for span in spans]
    parts = [(row, first, first - begin[row], last - begin[row] + width)
             for row in sorted(starts) for first, last in _joined(starts[row])]
    rest = [np.zeros(0, np.int64)] * 5 + [np.zeros(0, bool)]
    if parts:
        rows, firsts = np.array([p[:2] for p in parts]).T
        bounds = np.append(0, np.cumsum([z - a for _, _, a, z in parts]))
        shingles, shared, alike = (np.concatenate([x[row][a:z] for row, _, a, z in parts]) for x in (own, common, similar))
        once = ~passes(present, shingles.astype(np.uint64) << np.uint64(32))  # meets no other window
        part, shingle, *places = windows_without(shingles, shared | once, bounds, firsts, width)
        unlike, start = np.append(0, np.cumsum(~alike)), (bounds[:-1] - firsts)[part]
        unlike = unlike[start + places[2] + 1] > unlike[start + places[1]]
        open_ = open_windows(shingles, present, width, least)
        keep, first, last = _narrowed(open_, start + places[1], start + places[2])
        part, shingle, unlike = part[keep], shingle[keep], unlike[keep]
        places = [places[0][keep], first - start[keep], last - start[keep]]
        # only windows that were compared with the same text meet again, so each time with a later one
        compared = mixed(batch.column("other_id").to_numpy().view(np.uint64))[rows[part]]
        rest = [rows[part], mixed(shingle.astype(np.uint64) ^ compared).view(np.int64), *places, unlike]

    def lists(rows: np.ndarray, fields: dict[str, pa.Array]) -> pa.ListArray:
        cuts = np.searchsorted(rows, np.arange(len(batch) + 1)).astype(np.int32)
        return pa.ListArray.from_arrays(pa.array(cuts), pa.StructArray.from_arrays(list(fields.values()), list(fields)))

    row, first, last, alike = zip(*sorted(found)) if found else [()] * 4
    spans = lists(np.array(row, np.int64), {"first": pa.array(first, pa.int32()), "last": pa.array(last, pa.int32()),
                                            "similarity": pa.array(alike, pa.float64())})
    windows = lists(rest[0], {"key": pa.array(rest[1])} | {
        c: pa.array(x.astype(np.int32)) for c, x in zip(("place", "first", "last"), rest[2:5])} | {"unlike": pa.array(rest[5])})
    return pa.RecordBatch.from_arrays([batch.column("doc_id"), batch.column("other_id"), spans, windows],
                                      ["doc_id", "other_id", "spans", "rest"])


def repeated_passages(docs: DataFrame, *, min_words: int = 50, shingle: int = 5, functions: int = 3,
                      min_similarity: float = 0.8, leaders: int = 200) -> DataFrame:
    """Passages of ``min_words`` words or more that resemble a passage of an earlier document.

    Returns ``doc_id``, the earlier ``other_id``, the passage's ``first_word`` and
    ``last_word`` (from 0, end excluded) and ``similarity``: the Jaccard similarity
    of the shingles, the least of the windows that make up the passage.  Documents
    without such a passage, without ``doc_id`` or with fewer words have no row.
    Of different texts with equal ``doc_id`` the smallest is read.  With 3 ``functions``
    over 99 % of passages at a similarity of 0.8 are found (97 % with 2), exact
    copies always.  A passage that resembles several earlier ones may be listed with
    some of them only; these link it to the others, directly or through further rows.
    Keys of more than ``leaders`` windows take further steps, with the same links.
    """
    width, spark = min_words - shingle + 1, docs.sparkSession
    texts = docs.where("doc_id is not null and text is not null").select("doc_id", F.col("text").cast("binary").alias("text"))
    twice = written(texts.groupBy("doc_id").count().where("count > 1").select("doc_id"), "repeated-ids")
    if not twice.isEmpty():
        texts = texts.join(twice, "doc_id", "left_anti").union(
            texts.join(twice, "doc_id", "left_semi").groupBy("doc_id").agg(F.min("text").alias("text")))

    def sliced(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[pa.Array, np.ndarray, np.ndarray, np.ndarray]]:
        for batch in batches:
            for row, offsets, data in text_slices(batch.column("text"), _SLICE):
                shingles, bounds = _shingles(data, offsets, shingle)
                at, kept = without_cycles(shingles, bounds, width)
                yield batch.column("doc_id").slice(row, len(offsets) - 1), shingles[at], kept, at - bounds[:-1].repeat(np.diff(kept))

    def counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        some, n = [], 0
        for _, shingles, _, _ in sliced(batches):
            some.append((shingles >> np.uint64(32)).astype(np.uint32))
            n += len(shingles)
            if n >= 8 * _SLICE:
                yield packed_hashes(np.concatenate(some))
                some, n = [], 0
        if some:
            yield packed_hashes(np.concatenate(some))

    present = spark.sparkContext.broadcast(repeated_packed(texts.select("doc_id", "text").mapInArrow(counted, "part int, hashes binary")))

    def windows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for ids, shingles, bounds, origin in sliced(batches):
            key, place, first, last = compact_windows(shingles, bounds, width, functions)
            upper = (shingles >> np.uint64(32)).astype(np.uint32)
            open_ = open_windows(upper, present.value, width, min_similarity)
            keep, first, last = _narrowed(open_, first, last)
            row = np.searchsorted(bounds, place[keep], side="right") - 1
            order = np.argsort(row, kind="stable")
            row, *found = (x[order] for x in (row, key[keep].view(np.int64), place[keep], first, last))
            rows = np.unique(row)
            if not len(rows):
                continue
            cut = np.flatnonzero(np.diff(origin) > 1) + 1
            cut = cut[~np.isin(cut, bounds)]

            def lists(of: np.ndarray, **fields: np.ndarray) -> pa.ListArray:
                ends = np.append(np.searchsorted(of, rows), np.searchsorted(of, rows[-1], side="right")).astype(np.int32)
                return pa.ListArray.from_arrays(pa.array(ends), pa.StructArray.from_arrays(
                    [pa.array(x) for x in fields.values()], list(fields)))

            place, first, last = ((x - bounds[row]).astype(np.int32) for x in found[1:])
            cut_row = np.searchsorted(bounds, cut, side="right") - 1
            on = np.isin(cut_row, rows)
            cut, cut_row = cut[on], cut_row[on]
            yield pa.RecordBatch.from_arrays([
                ids.take(pa.array(rows)), pa.array([upper[bounds[r]:bounds[r + 1]].tobytes() for r in rows], pa.binary()),
                lists(row, key=found[0], place=place, first=first, last=last),
                lists(cut_row, at=(cut - bounds[cut_row]).astype(np.int32), gone=(origin[cut] - origin[cut - 1] - 1).astype(np.int32)),
            ], ["doc_id", "shingles", "windows", "cuts"])

    found = written(texts.mapInArrow(
        windows, "doc_id long, shingles binary, windows array<struct<key: long, place: int, first: int, last: int>>, "
        "cuts array<struct<at: int, gone: int>>"), "compact-windows")
    pairs = _candidates(found.select("doc_id", F.explode("windows").alias("w")).select("doc_id", "w.*"), width)
    text = found.select("doc_id", "shingles")
    own_text, spans = _met(text, pairs), None
    while True:
        compared = _compared(pairs, own_text, present, width, min_similarity)
        alike = compared.select("doc_id", "other_id", F.explode("spans").alias("s"))
        spans = alike if spans is None else spans.union(alike)
        rest = compared.select("doc_id", F.explode("rest").alias("w")).select("doc_id", "w.*")
        again = _may_repeat(spark, rest.groupBy(F.col("key").alias("value")).agg(F.count("*").alias("n"), F.max("unlike").alias("unlike"))
                            .where("unlike").select("value", "n"), _filter_bits(64 * pairs.count()))
        pairs = _candidates(rest.where(again("key")), width, leaders)
        if pairs.isEmpty():
            break
        own_text = _met(text, pairs)

    @F.pandas_udf("array<struct<first: int, last: int, similarity: double>>")
    def merged(spans: pd.Series) -> pd.Series:
        return pd.Series([[{"first": a, "last": z, "similarity": s} for a, z, s in _merged(
            [(x["first"], x["last"], x["similarity"]) for x in own])] for own in spans])

    spans = (spans.groupBy("doc_id", "other_id").agg(F.collect_set("s").alias("spans"))
             .select("doc_id", "other_id", F.explode(merged("spans")).alias("s")))
    def before(place: Column) -> Column:
        """Shingles that the shortened stretches up to a place have lost."""
        return F.coalesce(F.aggregate(F.filter("cuts", lambda c: c["at"] <= place), F.lit(0), lambda n, c: n + c["gone"]), F.lit(0))

    first, last = F.col("s.first"), F.col("s.last")
    return spans.join(found.where(F.size("cuts") > 0).select("doc_id", "cuts"), "doc_id", "left").select(
        "doc_id", "other_id", (first + before(first)).alias("first_word"),
        (last + before(last - 1) + shingle - 1).alias("last_word"), F.col("s.similarity").alias("similarity"))


def _filter_bits(hashes: int) -> int:
    """Size of a filter in which few of so many hashes pass by chance."""
    return min(max((16 * hashes).bit_length(), 16), 26)


def _may_repeat(spark: SparkSession, counts: DataFrame, bits: int) -> Callable[[Column | str], Column]:
    """A condition on hashes: false only for those (``value``, ``n``) that occur once."""
    present = spark.sparkContext.broadcast(repeated_hashes(counts, bits))

    @F.pandas_udf("boolean")
    def may_repeat(hashes: pd.Series) -> pd.Series:
        return pd.Series(passes(present.value, hashes.to_numpy(np.int64)))

    return may_repeat


def _met(texts: DataFrame, pairs: DataFrame) -> DataFrame:
    """The texts that stand in ``pairs``, and a few others."""
    ids = pairs.select("doc_id").union(pairs.select("other_id"))
    listed = _may_repeat(texts.sparkSession, ids.select(F.xxhash64("doc_id").alias("value"), F.lit(2).alias("n")),
                         min(_filter_bits(2 * pairs.count()), 24))
    return texts.where(listed(F.xxhash64("doc_id")))


def _candidates(windows: DataFrame, width: int, leaders: int = 1) -> DataFrame:
    """Each document's windows, paired with the earliest windows of their key, by document of the latter.

    Later windows of a key meet again through the last of its ``leaders``, marked ``crowded``.
    """
    order = Window.partitionBy("key").orderBy("doc_id", "place", "first", "last")
    own = F.struct("doc_id", "place", "first", "last")
    if leaders == 1:  # reads a key's windows in order and holds only the first, however many there are
        windows = windows.withColumn("e", F.first(own).over(
            order.rowsBetween(Window.unboundedPreceding, Window.currentRow))).withColumn("crowded", F.lit(True))
    else:
        ranked = windows.withColumn("rank", F.row_number().over(order))
        early = ranked.where(F.col("rank") <= leaders).select("key", own.alias("e"), F.col("rank").alias("early"))
        windows = ranked.join(early, "key").where("early < rank").withColumn("crowded", F.col("early") == leaders)
    # aligned at the shared shingle, the two windows have these starts in common
    shift = F.col("place") - F.col("e.place")
    low, high = F.greatest("first", F.col("e.first") + shift), F.least("last", F.col("e.last") + shift)
    return written(windows.where((F.col("doc_id") != F.col("e.doc_id")) & (F.col("crowded") | (low <= high)))
                   .groupBy("doc_id", F.col("e.doc_id").alias("other_id"))
                   .agg(F.collect_set(F.struct(low.alias("low"), high.alias("high"), shift.alias("shift"), "first", "last", "crowded")).alias("pairs")),
                   "passage-pairs")


def _compared(pairs: DataFrame, text: DataFrame, present: Broadcast, width: int, least: float) -> DataFrame:
    """``spans`` in which the documents of a pair are alike, and new windows for the ``rest``."""
    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            # long texts have many pairs of windows, so fewer of them go together
            size = np.cumsum(batch.column("pairs").value_lengths().to_numpy()) // _PAIRS
            cuts = np.union1d(np.flatnonzero(np.diff(size)) + 1, np.arange(0, len(batch) + 1024, 1024).clip(max=len(batch)))
            for first, end in zip(cuts.tolist(), cuts[1:].tolist()):
                yield _compared_batch(batch.slice(first, end - first), present.value, width, least)

    # only the parts with candidates go on, so that one long text in many pairs fills no memory
    begin, end = F.array_min("pairs.first"), F.array_max("pairs.last") + width
    own = pairs.join(text, "doc_id").select("doc_id", "other_id", "pairs", begin.alias("begin"), F.substring(
        "shingles", 4 * begin + 1, 4 * (end - begin)).alias("shingles"))
    other_begin = F.greatest(F.array_min(F.transform("pairs", lambda p: p["first"] - p["shift"])), F.lit(0))
    other_end = F.array_max(F.transform("pairs", lambda p: p["last"] - p["shift"])) + width
    both = own.join(text.toDF("other_id", "other_shingles"), "other_id").withColumn("other_begin", other_begin).withColumn(
        "other_shingles", F.substring("other_shingles", 4 * F.col("other_begin") + 1, 4 * (other_end - F.col("other_begin"))))
    return written(both.mapInArrow(
        compare, "doc_id long, other_id long, spans array<struct<first: int, last: int, similarity: double>>, "
        "rest array<struct<key: long, place: int, first: int, last: int, unlike: boolean>>"), "compared-passages")
