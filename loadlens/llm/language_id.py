"""Language identification by compression.

A text is closest to the language whose sample text helps most to compress it
(Benedetto, Caglioti and Loreto, 2002).  For each language a bounded sample of
labelled rows becomes a raw-content zstandard dictionary.  Every text is encoded
whole, in blocks so that a long text cannot become its own dictionary, once with
each language's dictionary; the smallest total wins.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import zstandard
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

#: Prediction for texts that are null or hold no letter.
UNDETERMINED = "und"
#: Ends every block.  zstandard stores a block as it is when encoding saves too little;
#: with this easy ending, the same for all languages, it encodes short texts too.
_ENDING = b" " * 64


def _letters(text: Column) -> Column:
    """Lower-case words only: case, digits and symbols tell layouts apart, not languages."""
    return F.regexp_replace(F.lower(text), r"[^\p{L}]+", " ")


def learn_dictionaries(labelled: DataFrame, *, rows_per_language: int = 96,
                       chars_per_row: int = 4096) -> dict[str, bytes]:
    """Sample text of each language in ``labelled`` (``doc_id``, ``text``, ``lang``).

    The sample is the ``rows_per_language`` rows with the lowest hash of
    ``doc_id`` and at most ``chars_per_row`` characters of each, so what reaches
    the driver depends on the number of languages alone.
    """
    order = Window.partitionBy("lang").orderBy(F.xxhash64("doc_id"), "doc_id")
    chosen = [r.doc_id for r in labelled.where("lang is not null and doc_id is not null").select("doc_id", "lang")
              .withColumn("n", F.row_number().over(order)).where(F.col("n") <= rows_per_language).collect()]
    rows = (labelled.where(F.col("doc_id").isin(chosen) & F.col("lang").isNotNull() & F.col("text").isNotNull())
            .select("doc_id", "lang", _letters(F.substring("text", 1, chars_per_row)).alias("text")).collect())
    samples: dict[str, list[str]] = {}
    for r in sorted(rows, key=lambda r: (r.lang, r.doc_id, r.text)):
        samples.setdefault(r.lang, []).append(r.text)
    return {lang: "\n".join(texts).encode() for lang, texts in samples.items()}


def _encoded_sizes(texts: pd.Series, encoders: list, block: int) -> np.ndarray:
    sizes = np.zeros((len(texts), len(encoders)))
    for i, text in enumerate(texts):
        for at in range(0, len(text), block):
            part = text[at:at + block] + _ENDING
            sizes[i] += [len(e.compress(part)) for e in encoders]
    return sizes


def language_of(text: Column, dictionaries: dict[str, bytes], *, block: int = 4096, level: int = 6) -> Column:
    """Struct of ``lang``, ``score`` and ``margin`` for a text column.

    ``margin`` is the share of bytes that the best language saves against the
    second best.  ``score`` is the best language's share of probability when a
    text of n encoded bits has probability 2**-n.  Ties go to the language first
    in order.  Null texts and texts without a letter give ``und`` and zeros.
    """
    langs = sorted(k for k, v in dictionaries.items() if v)

    @F.pandas_udf("lang string, score double, margin double")
    def predict(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        encoders = []
        for lang in langs:
            words = zstandard.ZstdCompressionDict(dictionaries[lang], dict_type=zstandard.DICT_TYPE_RAWCONTENT)
            words.precompute_compress(level=level)
            encoders.append(zstandard.ZstdCompressor(dict_data=words, write_content_size=False, write_dict_id=False))
        for texts in batches:
            sizes = _encoded_sizes(texts, encoders, block)
            best = sizes.argmin(axis=1)
            saved = sizes - sizes.min(axis=1, keepdims=True)
            second = np.partition(saved, 1, axis=1)[:, 1] if len(langs) > 1 else sizes[:, 0]
            yield pd.DataFrame({"lang": np.array(langs, object)[best],
                                "score": 1 / np.exp2(-8 * saved).sum(axis=1),
                                "margin": second / np.maximum(1, sizes.min(axis=1) + second)})

    none = F.struct(F.lit(UNDETERMINED).alias("lang"), F.lit(0.0).alias("score"), F.lit(0.0).alias("margin"))
    if not langs:
        return none
    has_letter = F.coalesce(text.rlike(r"\p{L}"), F.lit(False))
    found = predict(F.when(has_letter, _letters(text)).otherwise(F.lit("")).cast("binary"))
    return F.when(has_letter, found).otherwise(none)


def identify_language(docs: DataFrame, labelled: DataFrame, *, min_margin: float = 0.01) -> DataFrame:
    """``docs`` with ``lang_pred``, ``score`` and ``margin``, and ``accepted``.

    ``accepted`` is false for undetermined texts and where the best language
    saves less than ``min_margin`` of the bytes against the second best.
    """
    found = docs.withColumn("_found", language_of(F.col("text"), learn_dictionaries(labelled)))
    return found.withColumns({
        "lang_pred": F.col("_found.lang"), "score": F.col("_found.score"), "margin": F.col("_found.margin"),
        "accepted": (F.col("_found.lang") != UNDETERMINED) & (F.col("_found.margin") >= min_margin),
    }).drop("_found")
