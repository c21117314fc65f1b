"""Compression of vectors to short codes.

Vectors are cut into equal parts, and each part is replaced by the number of the
nearest entry of its position's codebook.  The codebooks are learnt by Lloyd's
rounds over all vectors.  A round does little for parts that are settled: where the
entry that a part has did not move, its stored distance still holds and only entries
that moved can be nearer; all other parts are compared with the whole codebook.

Components are integers, so sums and distances are exact and every run gives the same
codes, however the rows are dealt to tasks.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import LongType

from loadlens.llm.storage import Successive
from loadlens.llm.vectors import is_sound, longest, matrix, padded


def reassigned(parts: np.ndarray, code: np.ndarray, distance: np.ndarray, entries: np.ndarray,
               moved: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Nearest entry and squared distance of each part of one position; ties go to the lower number.

    ``code`` and ``distance`` are those of the round before; ``moved`` marks the
    entries that have changed since.
    """
    lost = moved[code]  # the own entry moved, so the stored distance is void: compare with all entries
    distance = np.where(lost, np.iinfo(np.int64).max, distance)
    code = np.where(lost, len(entries), code)
    for n in range(len(entries)):
        rows = slice(None) if moved[n] else np.flatnonzero(lost)
        far = ((parts[rows] - entries[n]) ** 2).sum(axis=1)
        nearer = (far < distance[rows]) | ((far == distance[rows]) & (n < code[rows]))
        distance[rows] = np.where(nearer, far, distance[rows])
        code[rows] = np.where(nearer, n, code[rows])
    return code, distance


def compressed_vectors(table: DataFrame, *, parts: int = 8, entries: int = 16, rounds: int = 6,
                       scale: int = 4096) -> tuple[DataFrame, np.ndarray]:
    """Codes of all vectors of ``table`` (``vec_id``, ``embedding``, ``label``), and the codebooks.

    The rows hold ``vec_id``, ``label``, ``code`` (binary, one byte for each part) and
    ``error`` (squared distance between the vector and what its code stands for).  The
    codebooks are an array by part, entry and component.  A component x counts as
    the integer floor(scale * x).  Codebooks start from the vectors of the smallest
    ids and are replaced ``rounds`` times by the means of their parts, rounded down;
    entries without parts stay.

    Null vectors and those with null or non-finite components are left out.  Shorter
    vectors count as ending in zeros, and so do all whose length ``parts`` does not
    divide.  Integers beyond 2**30 / sqrt(length) are set to that limit, so that no
    sum of squares overflows.  With fewer vectors than ``entries`` the codebooks are
    shorter; without any they are empty.  Rows of equal ``vec_id`` are vectors of
    their own.
    """
    if not 1 <= entries <= 256:
        raise ValueError("a code has one byte for each part, so a codebook has 1 to 256 entries")
    rows = table.where(is_sound("embedding")).select(F.col("vec_id").cast("long").alias("vec_id"), "label", "embedding")
    width = max(-(-longest(rows, "embedding") // parts), 1)
    kind = f"vec_id long, label {table.schema['label'].dataType.simpleString()}, numbers binary, code binary, distances binary"
    tables = Successive("vector-codes")
    state = tables.write(_integers(rows.withColumn("embedding", padded("embedding", parts * width)), parts, width, scale, kind))
    first = state.orderBy(F.asc_nulls_last("vec_id"), "numbers").limit(entries).select("numbers").collect()
    books = np.array([np.frombuffer(r["numbers"], np.int32) for r in first], np.int64).reshape(len(first), parts, width)
    books = books.swapaxes(0, 1)
    moved = np.ones(books.shape[:2], bool)
    for left in range(rounds, -1, -1) if len(first) else ():
        state = tables.write(_assigned(state, books, moved, kind))
        if left:
            means = _means(state, books)
            books, moved = means, (means != books).any(axis=2)
    return state.select("vec_id", "label", "code", _total("distances").alias("error")), books


def _batch(ids: pa.Array, labels: pa.Array, numbers: np.ndarray, code: np.ndarray, distances: np.ndarray) -> pa.RecordBatch:
    packed = [pa.array([row.tobytes() for row in x], pa.binary()) for x in (numbers, code, distances)]
    return pa.RecordBatch.from_arrays([ids, labels, *packed], ["vec_id", "label", "numbers", "code", "distances"])


def _unpacked(column: pa.Array, kind: type, *shape: int) -> np.ndarray:
    return np.frombuffer(b"".join(column.to_pylist()), kind).reshape(len(column), *shape)


def _integers(rows: DataFrame, parts: int, width: int, scale: int, kind: str) -> DataFrame:
    limit = int(2 ** 30 / (parts * width) ** 0.5)

    def convert(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            numbers = np.clip(np.floor(scale * matrix(batch.column("embedding"), parts * width)), -limit, limit).astype(np.int32)
            none = np.zeros((len(batch), parts), np.int64)
            yield _batch(batch.column("vec_id"), batch.column("label"), numbers, none.astype(np.uint8), none)

    return rows.mapInArrow(convert, kind)


def _assigned(state: DataFrame, books: np.ndarray, moved: np.ndarray, kind: str) -> DataFrame:
    parts, _, width = books.shape

    def assign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            numbers = _unpacked(batch.column("numbers"), np.int32, parts, width).astype(np.int64)
            code, distances = _unpacked(batch.column("code"), np.uint8, parts), _unpacked(batch.column("distances"), np.int64, parts)
            found = [reassigned(numbers[:, p], code[:, p], distances[:, p], books[p], moved[p]) for p in range(parts)]
            code, distances = (np.stack(x, axis=1) for x in zip(*found))
            yield _batch(batch.column("vec_id"), batch.column("label"), numbers.astype(np.int32), code.astype(np.uint8), distances)

    return state.mapInArrow(assign, kind)


def _means(state: DataFrame, books: np.ndarray) -> np.ndarray:
    """The mean part of every entry, rounded down; an entry without parts stays."""
    parts, entries, width = books.shape

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums = np.zeros((parts * entries, width + 1), np.int64)  # the last column counts
        for batch in batches:
            numbers = _unpacked(batch.column("numbers"), np.int32, parts, width).astype(np.int64)
            code = _unpacked(batch.column("code"), np.uint8, parts) + np.arange(parts) * entries
            np.add.at(sums[:, :width], code, numbers)
            sums[:, width] += np.bincount(code.reshape(-1), minlength=len(sums))
        yield pa.RecordBatch.from_arrays([pa.array(np.arange(sums.size)), pa.array(sums.reshape(-1))], ["cell", "value"])

    # as many rows for each task as the codebooks have numbers
    cells = state.select("numbers", "code").mapInArrow(add, "cell long, value long").groupBy("cell").agg(F.sum("value").alias("value"))
    sums = np.zeros(parts * entries * (width + 1), np.int64)
    for row in cells.collect():
        sums[row["cell"]] = row["value"]
    sums = sums.reshape(parts, entries, width + 1)
    count = sums[:, :, width:]
    return np.where(count > 0, sums[:, :, :width] // np.maximum(count, 1), books)


@F.pandas_udf(LongType())
def _total(distances: pd.Series) -> pd.Series:
    return pd.Series([int(np.frombuffer(d, np.int64).sum()) for d in distances], dtype="int64")
