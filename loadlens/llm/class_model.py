"""Scoring text with a class-based bigram model (Brown et al., 1992).

Words are put into classes by exchange clustering.  The probability of a word is
that of its class after the class before it, times that of the word within its
class.  Frequent words take part in the clustering; all other words, unknown ones
included, form one class in which counts are smoothed.

Exchange passes run over the whole corpus as Spark jobs: tasks count how often
each word stands beside each class, and every word moves to the class that makes
the corpus most probable (Uszkoreit and Brants, 2008, likewise move all words of a
pass at once).  What the driver holds depends on the number of frequent words and
classes, not on the corpus.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from loadlens.llm.storage import written
from loadlens.llm.text_arrays import LOWER, SpanHashes, text_slices, word_spans

_SLICE = 1 << 18


def _word_hashes(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Hash of every word (A-Z as a-z) and the row that holds it."""
    starts, ends, row = word_spans(data, offsets)
    return SpanHashes(LOWER[data]).of(starts, ends).view(np.int64), row


def word_counts(texts: DataFrame) -> DataFrame:
    """``word`` (hash) and its number ``n`` in the binary column ``text``."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        words, n = np.zeros(0, np.int64), np.zeros(0, np.int64)

        def out():
            return pa.RecordBatch.from_arrays([pa.array(words), pa.array(n)], ["word", "n"])

        for batch in batches:
            for _, offsets, data in text_slices(batch.column("text"), 1 << 21):
                more, k = np.unique(_word_hashes(data, offsets)[0], return_counts=True)
                words, where = np.unique(np.concatenate([words, more]), return_inverse=True)
                n = np.bincount(where, np.concatenate([n, k]), len(words)).astype(np.int64)
                if len(words) > 1_000_000:
                    yield out()
                    words, n = words[:0], n[:0]
        yield out()

    return texts.select("text").mapInArrow(count, "word long, n long").groupBy("word").agg(F.sum("n").alias("n"))


@dataclass
class ClassModel:
    """Counts of a class bigram model; class 0 ends a text, class 1 holds all infrequent words."""

    words: np.ndarray        # hashes of the frequent words, sorted
    counts: np.ndarray       # their counts
    classes: np.ndarray      # their classes, from 2
    follows: np.ndarray      # follows[a, b]: how often class b comes after class a
    texts: int               # training texts, so the count of text ends
    tokens: int              # training tokens
    types: int               # distinct training tokens
    rare_tokens: int
    rare_types: int

    def transitions(self) -> np.ndarray:
        smooth = self.follows + 0.5
        return np.log10(smooth / smooth.sum(axis=1, keepdims=True))

    def frequent_in_class(self) -> np.ndarray:
        total = np.bincount(self.classes, self.counts, self.follows.shape[0])
        return np.log10(self.counts / total[self.classes])


def _exchange(beside: np.ndarray, follows: np.ndarray) -> np.ndarray:
    """The class that makes each word's neighbours most probable, given all other words' classes.

    ``beside[0][w, c]`` counts class c before word w, ``beside[1][w, c]`` after it.
    """
    log = np.log(follows + 0.1)
    total = np.maximum(follows.sum(axis=1), 1)
    gain = beside[0] @ log + beside[1] @ log.T - 2 * beside[0].sum(axis=1, keepdims=True) * np.log(total)
    return 2 + gain[:, 2:].argmax(axis=1)


def _neighbour_counts(tokens: DataFrame, classes: np.ndarray, n_classes: int, block: int = 4096) -> DataFrame:
    """How often each class stands before and after each frequent word, over all training texts; a row for each block of words."""
    n = len(classes)
    table = np.append(np.append(classes, 1), 0).astype(np.int64)  # then any infrequent word, and the end
    sc = tokens.sparkSession.sparkContext
    shared = sc.broadcast(table)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        of, sums = shared.value, np.zeros((2, (n + 2) * n_classes), np.int64)
        for batch in batches:
            for _, offsets, data in text_slices(batch.column("words"), 1 << 22):
                word = data.view(np.int32).astype(np.int64) if len(data) else np.zeros(0, np.int64)
                kind = of[word]
                before = np.append(0, kind[:-1])[:len(word)]  # every text ends with class 0
                after = np.append(kind[1:], 0)[:len(word)]
                after[word == n + 1] = 0
                sums[0] += np.bincount(word * n_classes + before, minlength=sums.shape[1])
                sums[1] += np.bincount(word * n_classes + after, minlength=sums.shape[1])
        both = sums.reshape(2, n + 2, n_classes)
        starts = range(0, n + 2, block)
        yield pa.RecordBatch.from_arrays(
            [pa.array(list(starts), pa.int64()), pa.array([both[:, a:a + block].tobytes() for a in starts], pa.binary())],
            ["first", "sums"])

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        first, total = [], {}
        for batch in batches:
            for a, part in zip(batch.column("first").to_pylist(), batch.column("sums")):
                part = np.frombuffer(part.as_buffer(), np.int64)
                total[a] = total[a] + part if a in total else part
        first = sorted(total)
        yield pa.RecordBatch.from_arrays(
            [pa.array(first, pa.int64()), pa.array([total[a].tobytes() for a in first], pa.binary())], ["first", "sums"])

    kind = "first long, sums binary"
    parts = tokens.where("train").select("words").mapInArrow(count, kind)
    # first by groups of tasks, so no task adds up what all others have counted
    parts = parts.repartition(32, F.spark_partition_id() % 32, "first").mapInArrow(add, kind)
    parts = written(parts.repartition(16, "first").mapInArrow(add, kind), "neighbour-counts")
    shared.unpersist()
    return parts


def _by_block(beside: DataFrame, n_classes: int, work) -> list[np.ndarray]:
    """``work(first, counts)`` for each block of words, done by tasks; the results in the order of words."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            first = batch.column("first").to_pylist()
            sums = [np.frombuffer(x.as_buffer(), np.int64).reshape(2, -1, n_classes) for x in batch.column("sums")]
            yield pa.RecordBatch.from_arrays(
                [pa.array(first, pa.int64()), pa.array([work(*x).tobytes() for x in zip(first, sums)], pa.binary())],
                ["first", "result"])

    rows = beside.mapInArrow(run, "first long, result binary").collect()
    return [np.frombuffer(r["result"], np.int64) for r in sorted(rows, key=lambda r: r["first"])]


def _class_follows(beside: DataFrame, classes: np.ndarray, n_classes: int) -> np.ndarray:
    """How often each class comes after each class."""
    of = beside.sparkSession.sparkContext.broadcast(np.append(classes, [1, 0]))

    def add(first: int, counts: np.ndarray) -> np.ndarray:
        out = np.zeros((n_classes, n_classes), np.int64)
        np.add.at(out, of.value[first:first + counts.shape[1]], counts[1])
        return out

    return sum(_by_block(beside, n_classes, add), np.zeros(n_classes ** 2)).reshape(n_classes, n_classes)


def _exchanged(beside: DataFrame, words: int, follows: np.ndarray) -> np.ndarray:
    """The new class of each frequent word."""
    def best(first: int, counts: np.ndarray) -> np.ndarray:
        return _exchange(counts[:, :max(words - first, 0)].astype(np.float64), follows).astype(np.int64)

    return np.concatenate([np.zeros(0, np.int64), *_by_block(beside, len(follows), best)])


def score_texts(docs: DataFrame, *, frequent: int = 1 << 17, classes: int = 16, passes: int = 4) -> DataFrame:
    """Log-probability of every text; the model learns from the rows where ``train`` is true.

    Returns ``doc_id``, ``train`` and per text ``n_tokens`` (words and one end),
    ``n_known`` (tokens seen in training), ``train_tokens`` (all training tokens),
    ``base_score`` (smoothed unigram model) and ``score`` (class model), both base
    10.  Null texts count as empty and hold just the end.  ``frequent`` bounds the
    number of clustered words; the counts of all others are joined, not broadcast.
    """
    docs = docs.select("doc_id", F.coalesce("train", F.lit(False)).alias("train"),
                       F.coalesce("text", F.lit("")).cast("binary").alias("text"))
    counts = written(word_counts(docs.where("train")), "word-counts")
    texts = docs.where("train").count()
    level = (F.log2("n") * 16).cast("int")
    levels = counts.groupBy(level.alias("level")).agg(F.count("*").alias("types")).orderBy(F.desc("level")).collect()
    reach, least = 0, 1 << 30
    for r in levels:
        reach += r["types"]
        if reach > frequent:
            break
        least = r["level"]
    top = counts.where(level >= least).toPandas().sort_values("word")
    rest = counts.where(level < least)
    rare = rest.agg(F.count("*").alias("types"), F.coalesce(F.sum("n"), F.lit(0)).alias("tokens")).first()
    words, n = top["word"].to_numpy(np.int64), top["n"].to_numpy(np.int64)
    shared = docs.sparkSession.sparkContext.broadcast(words)

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known = shared.value
        for batch in batches:
            ids, train = batch.column("doc_id"), batch.column("train")
            for first, offsets, data in text_slices(batch.column("text"), _SLICE):
                hashes, row = _word_hashes(data, offsets)
                rows = len(offsets) - 1
                at = np.minimum(np.searchsorted(known, hashes), max(len(known) - 1, 0))
                found = known[at] == hashes if len(known) else np.zeros(len(hashes), bool)
                size = np.bincount(row, minlength=rows)
                cuts = np.cumsum(size)
                number = np.insert(np.where(found, at, len(known)).astype(np.int32), cuts, len(known) + 1)
                others, other_cuts = hashes[~found], np.append(0, np.cumsum(np.bincount(row[~found], minlength=rows)))
                cuts = np.append(0, cuts + np.arange(1, rows + 1))
                raw = number.tobytes()
                yield pa.RecordBatch.from_arrays(
                    [ids.slice(first, rows), train.slice(first, rows),
                     pa.array([raw[4 * a:4 * b] for a, b in zip(cuts[:-1], cuts[1:])], pa.binary()),
                     pa.ListArray.from_arrays(pa.array(other_cuts, pa.int32()), pa.array(others))],
                    ["doc_id", "train", "words", "others"])

    tokens = written(docs.mapInArrow(encode, "doc_id long, train boolean, words binary, others array<long>")
                     .withColumn("row", F.monotonically_increasing_id()), "encoded-texts")
    kinds = classes + 2
    place = np.argsort(np.argsort(-n, kind="stable"), kind="stable")
    of = np.where(place < classes - 1, place + 2, classes + 1)  # the commonest words begin as classes of their own
    for turn in range(passes + 1):
        beside = _neighbour_counts(tokens, of, kinds)
        follows = _class_follows(beside, of, kinds)
        if turn < passes:
            of = _exchanged(beside, len(of), follows)
    total = int(n.sum()) + rare["tokens"] + texts
    model = ClassModel(words, n, of, follows, texts, total, len(n) + rare["types"] + (texts > 0), rare["tokens"], rare["types"])
    return _scored(tokens, rest, model)


def _scored(tokens: DataFrame, rest: DataFrame, model: ClassModel) -> DataFrame:
    n = len(model.words)
    share = np.log10(model.tokens + 0.5 * (model.types + 1))
    base = np.append(np.log10(model.counts + 0.5), [0.0, np.log10(model.texts + 0.5)]) - share
    inside = np.append(model.frequent_in_class(), [-np.log10(model.rare_tokens + 0.5 * (model.rare_types + 1)), 0.0])
    kind = np.append(model.classes, [1, 0]).astype(np.int64)
    shared = tokens.sparkSession.sparkContext.broadcast((base, inside, kind, model.transitions()))

    @F.pandas_udf("n long, base double, score double")
    def frequent_part(texts: pd.Series) -> pd.DataFrame:
        base, inside, kind, step = shared.value
        out = []
        for raw in texts:
            word = np.frombuffer(raw, np.int32)
            own = kind[word]
            out.append((len(word), base[word].sum(), inside[word].sum() + step[np.append(0, own[:-1]), own].sum()))
        return pd.DataFrame(out, columns=["n", "base", "score"])

    # infrequent words: their log counts come by a join on the word
    seen = (tokens.select("row", F.explode("others").alias("word")).groupBy("row", "word").agg(F.count("*").alias("k"))
            .join(rest, "word", "left").groupBy("row")
            .agg(F.sum(F.col("k") * F.log10(F.coalesce("n", F.lit(0)) + 0.5)).alias("log"),
                 F.sum(F.when(F.col("n").isNull(), F.col("k")).otherwise(0)).alias("unknown")))
    log, unknown = F.coalesce("log", F.lit(0.0)), F.coalesce("unknown", F.lit(0))
    return tokens.select("row", "doc_id", "train", frequent_part("words").alias("p")).join(seen, "row", "left").select(
        "doc_id", "train", F.col("p.n").alias("n_tokens"),
        (F.col("p.n") - unknown - F.lit(0 if model.texts else 1)).alias("n_known"),
        F.lit(model.tokens).cast("long").alias("train_tokens"),
        (F.col("p.base") + log).alias("base_score"), (F.col("p.score") + log).alias("score"))
