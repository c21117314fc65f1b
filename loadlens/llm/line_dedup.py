"""Removal of boilerplate lines that spread across many sites.

A line is boilerplate when it stands on many distinct sites and in as many distinct
texts: a document copied to many sites keeps its lines, and a site that mirrors others
neither adds to a line's spread nor takes from it.  HyperLogLog sketches
per line hash estimate both numbers; sketches merge by aggregation, so a line on
every page costs one small row per task.  Lines whose estimate lies near the
threshold are counted exactly.  Only built-in Spark functions are used.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from loadlens.llm.storage import written


def _line_hash(line: Column) -> Column:
    return F.xxhash64(F.trim(line))


def boilerplate_lines(lines: DataFrame, *, min_sites: int = 10, sketch_bits: int = 11,
                      near: float = 0.15) -> DataFrame:
    """Hashes ``line`` that stand on at least ``min_sites`` distinct values of ``site``, and of ``whole``.

    The smaller of the two counts.  Estimates within the share ``near`` of the threshold
    (over six standard errors of a sketch of 2**11 registers) are replaced by exact
    counts.  Rows without a site count for none.
    """
    lines = lines.where("site is not null")
    estimates = [F.hll_sketch_estimate(F.hll_sketch_agg(c, sketch_bits)) for c in ("site", "whole")]
    spread = lines.groupBy("line").agg(F.least(*estimates).alias("sites"))
    spread = written(spread.where(F.col("sites") >= min_sites * (1 - near)).select("line", "sites"), "line-spread")
    doubtful = spread.where(F.col("sites") <= min_sites * (1 + near)).select("line")
    exact = (lines.join(doubtful, "line").groupBy("line")
             .agg(F.least(F.count_distinct("site"), F.count_distinct("whole")).alias("sites"))
             .where(F.col("sites") >= min_sites))
    return spread.where(F.col("sites") > min_sites * (1 + near)).select("line").union(exact.select("line"))


def remove_boilerplate(docs: DataFrame, *, site: str = "source", min_sites: int = 10) -> DataFrame:
    """``docs`` with boilerplate lines cut from ``text``, and ``lines_removed``.

    Lines are compared without surrounding spaces; blank lines stay.  Null texts stay null.
    """
    whole = F.xxhash64("text")
    lines = written(docs.where("text is not null").select(
        whole.alias("whole"), F.col(site).cast("string").alias("site"), F.explode(F.split("text", "\n")).alias("line"))
        .where(F.trim("line") != "").select("whole", "site", _line_hash(F.col("line")).alias("line")).distinct(), "lines")
    cut = lines.join(boilerplate_lines(lines, min_sites=min_sites), "line").groupBy(F.col("whole").alias("_whole")).agg(
        F.collect_set("line").alias("_cut"))
    kept = F.filter(F.split("text", "\n"), lambda x: (F.trim(x) == "") | ~F.array_contains("_cut", _line_hash(x)))
    rows = (docs.withColumn("_whole", whole).join(cut, "_whole", "left")
            .withColumn("_kept", F.when(F.col("_cut").isNotNull(), kept)))
    clean = F.col("_kept").isNotNull()
    return rows.withColumns({
        "lines_removed": F.when(clean, F.size(F.split("text", "\n")) - F.size("_kept")).otherwise(0),
        "text": F.when(clean, F.array_join("_kept", "\n")).otherwise(F.col("text")),
    }).drop("_whole", "_cut", "_kept")
