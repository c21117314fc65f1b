"""Every stage of the corpus pipeline on a small table of made-up documents with odd rows."""

import random

import pytest
from pyspark.sql import functions as F

import corpus_pipeline

COLUMNS = "doc_id long, size string, text string, lang string, source string, matches string, score string"
STEMS = {"aa": ("the", "and", "ing", "ough", "ed"), "bb": ("der", "und", "ung", "sch", "ein")}


def _text(rng, lang, words):
    return " ".join("".join(rng.choices(STEMS[lang], k=rng.randint(2, 5))) for _ in range(words))


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    path = str(tmp_path_factory.mktemp("corpus"))
    rng = random.Random(5)
    item = _text(rng, "aa", 30)
    rows = [(i, _text(rng, lang, rng.randint(40, 90)) + "\nsome more", lang) for i in range(60) for lang in [("aa", "bb")[i % 2]]]
    rows += [(100, rows[0][1], "aa"), (101, rows[2][1] + " " + item, "aa"), (102, None, "aa"), (103, "", None),
             (None, rows[4][1] + " ending", None), (7, _text(rng, "bb", 50), "bb"), (104, _text(rng, "aa", 5000), "aa")]
    spark.createDataFrame([(i, f"size {i}", t, lang, None if n % 9 == 0 else f"s{n % 3}", f"matches {i}", f"score {i}")
                           for n, (i, t, lang) in enumerate(rows)], COLUMNS).write.parquet(f"{path}/documents.parquet")
    spark.createDataFrame([(1, item), (2, None)], "item_id long, text string").write.parquet(f"{path}/benchmark.parquet")
    return path


def test_stages_keep_clean_documents_and_all_their_columns(spark, folder):
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    gone = {}
    for name, stage in corpus_pipeline.STAGES[:-1]:
        kept = stage(spark, docs, folder)
        assert set(kept.columns) == set(docs.columns)
        found = kept.collect()
        assert all((r["size"], r["matches"], r["score"]) == tuple(f"{c} {r.doc_id}" for c in ("size", "matches", "score"))
                   for r in found)
        gone[name] = {r.doc_id for r in docs.collect()} - {r.doc_id for r in found}
    assert gone["language identification"] >= {102, 103} and len(gone["language identification"]) < 10
    assert gone["line deduplication"] == set()
    assert gone["near-duplicate removal"] == {100, 103}  # texts without words are alike
    assert gone["benchmark decontamination"] == {101}


def test_the_whole_pipeline_mixes_what_is_left(spark, folder):
    mixed = corpus_pipeline.run(spark, folder)
    rows = mixed.collect()
    assert set(mixed.columns) == {"doc_id", "size", "text", "lang", "source", "matches", "score", "shard", "place"}
    assert not {100, 101, 102, 103} & {r.doc_id for r in rows} and len({r.doc_id for r in rows}) > 30
    assert all(r["size"] == f"size {r.doc_id}" for r in rows)
    assert any("\n" in r.text for r in rows)


def test_an_empty_table_stays_empty(spark, folder):
    docs = spark.read.parquet(f"{folder}/documents.parquet").where(F.lit(False))
    for _, stage in corpus_pipeline.STAGES:
        assert stage(spark, docs, folder).count() == 0
