"""Near-duplicate documents by SimHash fingerprints.

A fingerprint is 64 bits, each the majority vote of the hashes of a document's
word shingles (Charikar, 2002).  Fingerprints link when few bits differ.

Links are found through an embedding: the fingerprint is cut into 32 segments of
two bits, and each segment is replaced by its number of set bits.  The Manhattan
distance between two embeddings never exceeds the number of differing bits, so a
range join there misses no link.  Embeddings within distance d differ in at most d
segments, so they agree wholly on a cell, a set of segments, that holds none of
these.  The grid of that join has a cell for every choice of d segments.
"""

from __future__ import annotations

from itertools import combinations

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from loadlens.llm.components import connected_components
from loadlens.llm.storage import written

SEED = 42


def _fingerprint(text: bytes, shingle: int) -> int:
    words = text.lower().split()  # for bytes: A-Z, and the six ASCII white-space bytes
    if not words:
        return 0
    joined, digest = b" ".join(words), xxhash.xxh64_intdigest
    ends = np.cumsum([len(w) + 1 for w in words])
    starts, ends = [0, *ends[:-1].tolist()], (ends - 1).tolist()
    last = ends[min(shingle, len(words)) - 1:]
    hashes = np.fromiter((digest(joined[a:b], SEED) for a, b in zip(starts, last)), "<u8", len(last))
    votes = np.zeros(64, np.int64)
    for at in range(0, len(hashes), 1 << 16):
        bits = np.unpackbits(hashes[at:at + (1 << 16)].view(np.uint8), bitorder="little")
        votes += bits.reshape(-1, 64).sum(axis=0, dtype=np.int64)
    return int(np.packbits(2 * votes > len(hashes), bitorder="little").view("<i8")[0])


def fingerprint(text: Column, shingle: int = 4) -> Column:
    """SimHash of a text as a long; null and blank texts give zero.

    Words end at ASCII white space and A-Z count as a-z.  Fewer words than
    ``shingle`` form one shingle; repeated shingles vote again.
    """
    @F.pandas_udf("long")
    def fingerprints(texts: pd.Series) -> pd.Series:
        return pd.Series([_fingerprint(t, shingle) for t in texts], dtype="int64")

    return fingerprints(F.coalesce(text, F.lit("")).cast("binary"))


def _set_bits_by_segment(bits: Column) -> Column:
    """32 two-bit fields, each the number of set bits (0 to 2) of one segment."""
    odd = F.lit(0x5555555555555555)
    low, high = bits.bitwiseAND(odd), F.shiftrightunsigned(bits, 1).bitwiseAND(odd)
    return low.bitwiseXOR(high).bitwiseOR(F.shiftleft(low.bitwiseAND(high), 1))


def _manhattan(a: Column, b: Column) -> Column:
    """Distance between two packed embeddings: 01 and 11 differ by one, 10 by two."""
    x = a.bitwiseXOR(b)
    low, high = F.lit(0x5555555555555555), F.shiftrightunsigned(x, 1)
    return F.bit_count(x.bitwiseAND(low)) + 2 * F.bit_count(high.bitwiseAND(low).bitwiseAND(F.bitwise_not(x)))


def _signed(x: int) -> int:
    return x - (1 << 64) if x >> 63 else x


def _cells(max_bits: int) -> list[int]:
    """Bit masks of segments: whichever ``max_bits`` segments are chosen, one mask holds none of them.

    For three or four, the segments form 16 groups, and each of 15 parities of a group's number
    halves these.  Four groups always stand on one side of some parity: that they agree on it
    asks three things of four bits, so bits other than all zeros do.  The other side is the cell.
    """
    if 3 <= max_bits <= 4:
        width = 4
        cells = [[g for g in range(16) if (g & parity).bit_count() % 2 == side] for parity in range(1, 16) for side in (0, 1)]
    else:
        width = 8
        cells = combinations(range(8), 8 - max_bits)
    return [_signed(sum(((1 << width) - 1) << (width * g) for g in groups)) for groups in cells]


def linked_fingerprints(fingerprints: DataFrame, max_bits: int = 4) -> DataFrame:
    """Pairs ``a``, ``b`` (a < b) of distinct values of ``fingerprint`` with at most ``max_bits`` differing bits.

    Each pair comes once: it is taken only in the first cell on which the two embeddings agree.
    """
    if not 0 <= max_bits <= 7:
        raise ValueError("max_bits must lie between 0 and 7")
    cells = _cells(max_bits)
    rows = fingerprints.select("fingerprint").distinct().select(
        "fingerprint", F.explode(F.array(*map(F.lit, cells))).alias("cell"))
    # Spark takes the rows for as few as the fingerprints and would broadcast them, though each stands in every cell
    a, b = rows.alias("a"), rows.hint("merge").alias("b")
    counts_a, counts_b = (_set_bits_by_segment(F.col(f"{side}.fingerprint")) for side in "ab")

    def key(counts: Column, cell: Column) -> Column:
        """The counts in a cell; segments outside read 3, which is no count, so keys of two cells differ."""
        return counts.bitwiseOR(F.bitwise_not(cell))

    x = counts_a.bitwiseXOR(counts_b)
    first = F.coalesce(*(F.when(x.bitwiseAND(F.lit(cell)) == 0, F.lit(cell)) for cell in cells))
    # both sides move the same two columns, so one exchange serves them; the keys are worked out after it
    return a.join(b, (key(counts_a, F.col("a.cell")) == key(counts_b, F.col("b.cell")))
                  & (F.col("a.fingerprint") < F.col("b.fingerprint"))
                  & (_manhattan(counts_a, counts_b) <= max_bits)
                  & (F.bit_count(F.col("a.fingerprint").bitwiseXOR(F.col("b.fingerprint"))) <= max_bits)
                  & (first == F.col("a.cell"))
                  ).select(F.col("a.fingerprint").alias("a"), F.col("b.fingerprint").alias("b"))


def near_duplicate_groups(docs: DataFrame, *, shingle: int = 4, max_bits: int = 4) -> DataFrame:
    """``doc_id``, ``fingerprint`` (long) and ``component_id`` of every document.

    ``component_id`` is the smallest ``doc_id`` that links reach, the document's
    own included.  Blank texts share fingerprint zero and link like any other.
    Copies meet as one fingerprint, so a group of any size is one row in the join.
    """
    own = written(docs.select("doc_id", fingerprint(F.col("text"), shingle).alias("fingerprint")), "fingerprints")
    groups = connected_components(linked_fingerprints(own, max_bits))
    first = own.groupBy("fingerprint").agg(F.min("doc_id").alias("first"))
    placed = first.join(groups, first.fingerprint == groups.node, "left").select(
        "fingerprint", "first", F.coalesce("component", "fingerprint").alias("component"))
    smallest = placed.groupBy("component").agg(F.min("first").alias("component_id"))
    return own.join(placed.join(smallest, "component").select("fingerprint", "component_id"), "fingerprint").select(
        "doc_id", "fingerprint", "component_id")
