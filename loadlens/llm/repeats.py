"""A filter of fixed size that tells which hashes occur more than once in a corpus."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: The filter is built in so many parts, each by one task.
_PARTS = 64


def repeated_hashes(counts: DataFrame, bits: int = 26) -> np.ndarray:
    """One bit for each of ``2 ** bits`` ranges of hashes: set where a hash (``value``, ``n``) adds up to 2 or more.

    The filter has the same size for every corpus.  A hash that occurs once may
    pass by chance; one that repeats always passes.
    """
    size = (1 << bits) // _PARTS

    def fill(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        parts: dict[int, np.ndarray] = {}
        for batch in batches:
            at = batch.column("value").to_numpy(zero_copy_only=False).view(np.uint64) >> np.uint64(64 - bits)
            for part in np.unique(at // np.uint64(size)).tolist():
                own = at[at // np.uint64(size) == part] % np.uint64(size)
                parts.setdefault(part, np.zeros(size, bool))[own] = True
        yield pa.RecordBatch.from_arrays([pa.array(list(parts), pa.int64()), pa.array(
            [np.packbits(p, bitorder="little").tobytes() for p in parts.values()], pa.binary())], ["part", "bits"])

    repeated = counts.groupBy("value").agg(F.sum("n").alias("n")).where("n > 1").select("value")
    found = repeated.repartition(_PARTS, F.shiftrightunsigned("value", 58)).mapInArrow(fill, "part long, bits binary")
    present = np.zeros((_PARTS, size // 8), np.uint8)
    for row in found.collect():
        present[row["part"]] = np.frombuffer(row["bits"], np.uint8)
    return present.reshape(-1)


def packed_hashes(hashes: np.ndarray) -> pa.RecordBatch:
    """32-bit hashes as rows for ``repeated_packed``: one for each first byte, with three bytes a hash."""
    hashes = np.sort(hashes)
    cuts = 3 * np.searchsorted(hashes, np.arange(257, dtype=np.uint64) << np.uint64(24)).astype(np.int32)
    rest = hashes.astype("<u4").view(np.uint8).reshape(-1, 4)[:, :3].tobytes()
    return pa.RecordBatch.from_arrays([pa.array(range(256), pa.int32()), pa.Array.from_buffers(
        pa.binary(), 256, [None, pa.py_buffer(cuts), pa.py_buffer(rest)])], ["part", "hashes"])


def repeated_packed(hashes: DataFrame, bits: int = 26) -> np.ndarray:
    """The filter of ``repeated_hashes`` for rows of ``packed_hashes``, which take a fraction of their space.

    The hashes are the upper halves of those that ``passes`` gets.
    """
    def fill(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def result() -> pa.RecordBatch:
            found = twice.reshape(1 << (bits - 8), -1).any(axis=1)
            return pa.RecordBatch.from_arrays([pa.array([part], pa.int32()), pa.array(
                [np.packbits(found, bitorder="little").tobytes()], pa.binary())], ["part", "bits"])

        part, once, twice = None, np.zeros(1 << 24, bool), np.zeros(1 << 24, bool)
        for batch in batches:
            for own, some in zip(batch.column("part").to_pylist(), batch.column("hashes")):
                if own != part:
                    if part is not None:
                        yield result()
                    part, once[:], twice[:] = own, False, False
                low, middle, high = np.frombuffer(some.as_buffer(), np.uint8).reshape(-1, 3).astype(np.int32).T
                at = low | middle << 8 | high << 16
                twice[at[once[at]]] = True
                twice[at[1:][at[1:] == at[:-1]]] = True
                once[at] = True
        if part is not None:
            yield result()

    present = np.zeros((256, 1 << (bits - 11)), np.uint8)
    for row in hashes.repartition("part").sortWithinPartitions("part").mapInArrow(fill, "part int, bits binary").collect():
        present[row["part"]] = np.frombuffer(row["bits"], np.uint8)
    return present.reshape(-1)


def passes(present: np.ndarray, hashes: np.ndarray) -> np.ndarray:
    """Whether each hash may occur more than once."""
    bits = (8 * len(present)).bit_length() - 1
    at = hashes.view(np.uint64) >> np.uint64(64 - bits)
    return (present[at >> np.uint64(3)] >> (at & np.uint64(7)).astype(np.uint8)) & np.uint8(1) == 1
