"""A training corpus from raw documents: filter, clean, deduplicate, decontaminate and mix.

``STAGES`` lists the steps in order.  Each takes all documents that the step before
it kept and returns what it keeps, with the columns of the documents; the last
returns the mix, one row each time a document is taken, with its output shard and
its place there.

Documents have ``doc_id``, ``text``, ``lang`` and ``source``, each of which may be null
or repeat.  All other columns pass through unread, whatever their names; only the mix
replaces columns named ``shard`` and ``place``.  An empty table stays empty.
"""

from __future__ import annotations

from collections.abc import Callable
from functools import wraps

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from loadlens.llm.decontamination import with_benchmark_matches
from loadlens.llm.language_id import identify_language
from loadlens.llm.line_dedup import remove_boilerplate
from loadlens.llm.mixing import mixture
from loadlens.llm.simhash import near_duplicate_groups
from loadlens.llm.storage import written


Stage = Callable[[SparkSession, DataFrame, str], DataFrame]
READ = ("doc_id", "text", "lang", "source")


def with_other_columns(stage: Stage) -> Stage:
    """Let a stage see only the columns it reads; the others travel in one struct, so none clashes with a result."""
    @wraps(stage)
    def run_stage(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
        own = [c for c in docs.columns if c in READ]
        others = [c for c in docs.columns if c not in READ]
        packed = docs.select(*own, F.struct(*others).alias("_others")) if others else docs
        kept = stage(spark, packed, folder)
        added = [c for c in kept.columns if c not in packed.columns]
        return kept.select(*own, *(F.col("_others")[c].alias(c) for c in others if c not in added), *added)

    return run_stage


@with_other_columns
def known_language(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop documents whose language can't be told, null and empty texts among them."""
    return identify_language(docs, docs).where("accepted").select(*docs.columns)


@with_other_columns
def without_boilerplate(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Cut lines that stand on many sites."""
    return remove_boilerplate(docs).select(*docs.columns)


@with_other_columns
def without_near_duplicates(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep the document with the smallest id of each group; documents without an id stay."""
    groups = near_duplicate_groups(docs, shingle=4, max_bits=4)
    return docs.join(groups.where("doc_id != component_id").select("doc_id"), "doc_id", "left_anti").select(*docs.columns)


@with_other_columns
def without_benchmarks(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop documents that hold an item of the benchmark; null texts hold none."""
    found = with_benchmark_matches(docs, spark.read.parquet(f"{folder}/benchmark.parquet"))
    return found.where(F.size("matches") == 0).select(*docs.columns)


@with_other_columns
def mixed_sources(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Take each source up to its share of the mix and deal it to shards."""
    return mixture(docs)


STAGES = [
    ("language identification", known_language),
    ("line deduplication", without_boilerplate),
    ("near-duplicate removal", without_near_duplicates),
    ("benchmark decontamination", without_benchmarks),
    ("source mixing", mixed_sources),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents of a folder; each stage's result is written before the next begins."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for name, stage in STAGES:
        docs = written(stage(spark, docs, sf_dir), name.replace(" ", "-"))
    return docs
