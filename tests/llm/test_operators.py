"""Each operator against a plain version of itself, on small tables with odd rows."""

import hashlib
import inspect
import itertools
import random
import re
import zlib

import numpy as np
import pandas as pd
import pytest
import xxhash
from pyspark.sql import functions as F

from loadlens.llm import (
    class_model, decontamination, embedding_links, language_id, line_dedup, mixing, near_passages, repeated_bytes,
    simhash, url_filter)

DOCS = "doc_id long, text string, lang string, source string"


def _words(rng, n, stems=("ka", "lo", "mi", "ru", "te", "so")):
    return " ".join("".join(rng.choices(stems, k=rng.randint(2, 5))) for _ in range(n))


@pytest.fixture(scope="module")
def texts():
    """Made-up texts: copies, shared passages, one long text, blank and null ones."""
    rng = random.Random(3)
    passage, long = _words(rng, 70), _words(rng, 9000)
    rows = [_words(rng, rng.randint(1, 160)) for _ in range(40)]
    rows += [rows[0], rows[1] + " Extra", _words(rng, 30) + "\n" + passage, passage + " " + _words(rng, 12), long,
             long[5000:9000], "ab" * 300, "", None, "  \t\n ", "é" * 120, "é" * 130, passage.upper()]
    return {i * 3 + 1: t for i, t in enumerate(rows)}


@pytest.fixture(scope="module")
def docs(spark, texts):
    """With a column named like a result column."""
    rows = [(i, t, "xx" if i % 2 else None, None if i % 5 == 0 else f"s{i % 4}") for i, t in texts.items()]
    return spark.createDataFrame(rows, DOCS).withColumn("fingerprint", F.lit("mine")).repartition(3)


@pytest.fixture(scope="module")
def empty(spark):
    return spark.createDataFrame([], DOCS)


def _components(nodes, links):
    label = {n: n for n in nodes}
    changed = True
    while changed:
        changed = False
        for a, b in links:
            low = min(label[a], label[b])
            changed |= label[a] != low or label[b] != low
            label[a] = label[b] = low
    return label


def test_repeated_bytes_match_a_scan_of_all_strings(docs, texts, empty):
    seen, expected = set(), {}
    for i, text in sorted(texts.items()):
        raw = (text or "").encode()
        gone = bytearray(len(raw))
        for s in range(len(raw) - 99):
            if raw[s:s + 100] in seen:
                gone[s:s + 100] = b"\1" * 100
            seen.add(raw[s:s + 100])
        expected[i] = (len(raw), sum(gone), hashlib.sha256(bytes(b for b, g in zip(raw, gone) if not g)).hexdigest())
    rows = repeated_bytes.remove_repeated_bytes(docs).select("doc_id", "n_bytes", "n_removed", F.sha2("kept", 256)).collect()
    assert {r[0]: tuple(r[1:]) for r in rows} == expected
    assert repeated_bytes.remove_repeated_bytes(empty).count() == 0


def test_crowded_anchors_give_the_same_spans(docs):
    def covered(crowd):
        spans = repeated_bytes.repeated_spans(docs, crowd=crowd).distinct().collect()
        return {(d, b) for d, first, last in spans for b in range(first, last)}
    assert covered(1) == covered(10_000)


def test_only_texts_with_repeats_are_cut(docs):
    """Texts that lose nothing join the result past the Python step, which would hold whole batches of them."""
    plan = repeated_bytes.remove_repeated_bytes(docs)._jdf.queryExecution().optimizedPlan().toString()
    assert plan.count("cut(") == 1


def test_contexts_are_indexed_in_small_groups_of_whole_anchors():
    anchors = np.repeat(np.arange(400), np.arange(400) % 7 + 1)
    rows = pd.DataFrame({"anchor": anchors, "first": np.arange(len(anchors))})
    groups = list(repeated_bytes.anchor_groups((rows[a:a + 700] for a in range(0, len(rows), 700)), 50))
    assert pd.concat(groups)["first"].tolist() == rows["first"].tolist()
    assert max(map(len, groups)) < 50 + 7
    assert sum(g["anchor"].nunique() for g in groups) == 400


def test_run_length_index_knows_every_longest_match():
    text = np.frombuffer(b"banana bandana \xff ananas banana", np.uint8)
    neighbour, match = repeated_bytes.RunLengthIndex(text).matching_statistics()
    raw = text.tobytes()
    order = sorted(range(len(raw)), key=lambda i: raw[i:])
    for before, i in zip(order, order[1:]):
        n = 0
        while max(before, i) + n < len(raw) and raw[before + n] == raw[i + n]:
            n += 1
        assert (neighbour[i], match[i]) == (before, n)


def test_simhash_groups_match_all_pairs(docs, texts, empty):
    prints = {}
    for i, text in texts.items():
        words = (text or "").encode().lower().split()
        shingles = [b" ".join(words[k:k + 4]) for k in range(max(1, len(words) - 3))] if words else []
        hashes = [xxhash.xxh64_intdigest(s, 42) for s in shingles]
        prints[i] = sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))
    links = [(a, b) for a in prints for b in prints if (prints[a] ^ prints[b]).bit_count() <= 4]
    label = _components(prints, links)
    rows = simhash.near_duplicate_groups(docs).collect()
    assert {r.doc_id: (r.fingerprint % (1 << 64), r.component_id) for r in rows} == {i: (prints[i], label[i]) for i in prints}
    assert simhash.near_duplicate_groups(empty).count() == 0


def test_linked_fingerprints_come_once_each(spark):
    rng = random.Random(5)
    values = {rng.getrandbits(64) for _ in range(20)}
    for v in list(values):
        values |= {v ^ sum(1 << b for b in rng.sample(range(64), k)) for k in (1, 2, 4, 5)}
    signed = [v - (1 << 64) if v >> 63 else v for v in values]
    found = simhash.linked_fingerprints(spark.createDataFrame([(v,) for v in signed], "fingerprint long")).collect()
    expected = {(a, b) for a in signed for b in signed if a < b and ((a ^ b) % (1 << 64)).bit_count() <= 4}
    assert len(found) == len(expected) and {tuple(r) for r in found} == expected


def test_fingerprint_cells_are_never_broadcast(spark):
    """A fingerprint stands in 30 cells, so a table that looks small enough to broadcast is not."""
    links = simhash.linked_fingerprints(spark.range(50).toDF("fingerprint"))
    assert "Broadcast" not in links._jdf.queryExecution().executedPlan().toString()


def test_fingerprint_cells_avoid_any_changed_segments():
    cells = [cell % (1 << 64) for cell in simhash._cells(4)]
    assert len(cells) == 30 and all(cell.bit_count() == 32 for cell in cells)
    for groups in itertools.combinations(range(16), 4):
        assert any(not any(cell >> (4 * g) & 15 for g in groups) for cell in cells)


@pytest.mark.parametrize("max_bits", [0, 3, 5, 7])
def test_linked_fingerprints_for_other_distances(spark, max_bits):
    rng = random.Random(7)
    values = {rng.getrandbits(64) for _ in range(5)} | {0}
    for v in list(values):
        values |= {v ^ sum(1 << b for b in rng.sample(range(64), k)) for k in range(1, 9)}
    signed = [v - (1 << 64) if v >> 63 else v for v in values]
    rows = [(v,) for v in [*signed, *signed[:9], None, None]]  # values that repeat and nulls link nothing more
    found = simhash.linked_fingerprints(spark.createDataFrame(rows, "fingerprint long"), max_bits).collect()
    assert sorted(map(tuple, found)) == sorted(
        (a, b) for a in signed for b in signed if a < b and ((a ^ b) % (1 << 64)).bit_count() <= max_bits)


def test_fingerprints_are_dealt_to_their_cells_once(spark):
    """Both sides of the join read one exchange of two columns."""
    links = simhash.linked_fingerprints(spark.range(50).toDF("fingerprint"))
    links.collect()
    plan = links._jdf.queryExecution().executedPlan().toString().partition("Initial Plan")[0]
    assert re.search(r"ReusedExchange \[fingerprint#\d+L, cell#\d+L\]", plan)


def test_embeddings_match_all_pairs(spark):
    rng = np.random.default_rng(1)
    base = rng.normal(size=(60, 32))
    near = base[:25] + 0.3 * rng.normal(size=(25, 32)) / 2
    vectors = [*base.tolist(), *near.tolist(), base[0].tolist(), (2 * base[1]).tolist()]
    odd = [None, [], [0.0] * 32, [float("nan")] * 32, [float("inf")] + [1.0] * 31, [None] + [1.0] * 31, [1.0, 2.0], [2.0, 4.0]]
    table = spark.createDataFrame([(i, v) for i, v in enumerate(vectors + odd)], "vec_id long, embedding array<double>")
    unit = np.array(vectors) / np.linalg.norm(vectors, axis=1, keepdims=True)
    links = {(int(a), int(b)) for a, b in np.argwhere(unit @ unit.T >= 0.9) if a != b} | {(93, 94), (94, 93)}
    rows = {r.vec_id: r for r in embedding_links.linked_embeddings(table, part_rows=8).collect()}
    found = sum(r.n_links for r in rows.values())
    assert len(rows) == len(vectors) + len(odd) and 0.95 * len(links) <= found <= len(links)
    assert all(rows[i].n_links == 0 and rows[i].component_id == i and rows[i].kept for i in range(87, 93))
    assert rows[94].component_id == 93 and rows[85].component_id == 0 and rows[86].component_id == 1
    assert embedding_links.linked_embeddings(table.limit(0)).count() == 0


def test_languages_are_told_apart_and_odd_texts_undetermined(spark, empty):
    rng = random.Random(8)
    stems = {"aa": ("the", "and", "ing", "ough", "ed"), "bb": ("der", "und", "ung", "sch", "ein")}
    rows = [(i, _words(rng, rng.randint(8, 60), stems[lang]), lang, None) for i in range(120) for lang in [("aa", "bb")[i % 2]]]
    train, test = spark.createDataFrame(rows[:80], DOCS), spark.createDataFrame(
        rows[80:] + [(900, None, None, None), (901, "12 + 3!", "aa", None), (902, "", None, None)], DOCS)
    found = {r.doc_id: r for r in language_id.identify_language(test, train).collect()}
    assert sum(found[i].lang_pred == lang for i, _, lang, _ in rows[80:]) >= 38
    assert all(found[i].lang_pred == "und" and not found[i].accepted for i in (900, 901, 902))
    assert all(0 <= r.score <= 1 for r in found.values())
    assert {r.lang_pred for r in language_id.identify_language(test, empty).collect()} == {"und"}


def test_reordered_benchmark_passages_are_found(spark):
    rng = random.Random(4)
    item = _words(rng, 40).split()
    clean = _words(rng, 200)
    moved = " ".join(item[20:]) + ". " + clean + " " + " ".join(item[:20]).upper()
    table = spark.createDataFrame([(1, clean), (2, moved), (3, clean + " " + " ".join(item[:20])), (4, None), (5, "")],
                                  "doc_id long, text string")
    tests = spark.createDataFrame([(7, " ".join(item)), (8, None), (9, "two words")], "item_id long, text string")
    rows = {r.doc_id: r.matches for r in decontamination.with_benchmark_matches(table, tests).collect()}
    assert [(m.item_id, m.coverage, m.tiles) for m in rows[2]] == [(7, 1.0, 2)]
    assert not any(rows[i] for i in (1, 3, 4, 5))
    assert not any(r.matches for r in decontamination.with_benchmark_matches(table, tests.limit(0)).collect())


def test_short_items_and_scripts_without_spaces_are_found(spark):
    """Made-up items of four words and of Chinese characters, each copied whole once."""
    tests = spark.createDataFrame([(1, "Why is water wet?"), (2, "水在什么温度下会沸腾"), (2, "水在什么温度下会沸腾"), (3, "wet")],
                                  "item_id long, text string")
    table = spark.createDataFrame([
        (1, "They asked: why is WATER wet, again", "mine"), (2, "请问水在什么温度下会沸腾？谢谢", "mine"), (3, "why is water so wet", None),
        (4, "水在这里", None), (None, "why is water wet", None), (1, "nothing", None)], "doc_id long, text string, tiles string")
    found = decontamination.with_benchmark_matches(table, tests)
    assert found.columns == ["doc_id", "text", "tiles", "matches"]
    assert {r.text[:4]: [m.item_id for m in r.matches] for r in found.where("size(matches) > 0").collect()} == {
        "They": [1], "请问水在": [2, 2], "why ": [1]}
    assert found.count() == 6 and found.where("tiles = 'mine'").count() == 2


def _plain_coverage(item, doc, shortest):
    """Greedy tiling that looks at all pairs of places before each tile."""
    used_item, used_doc, total = set(), set(), 0
    while True:
        best = (0, 0, 0)
        for i in range(len(item)):
            for j in range(len(doc)):
                n = 0
                while (i + n < len(item) and j + n < len(doc) and item[i + n] == doc[j + n]
                       and i + n not in used_item and j + n not in used_doc):
                    n += 1
                if n > best[0]:
                    best = (n, i, j)
        n, i, j = best
        if n < shortest:
            return total / len(item)
        used_item |= set(range(i, i + n))
        used_doc |= set(range(j, j + n))
        total += n


def test_benchmark_matches_equal_a_plain_tiling(spark):
    rng = random.Random(12)
    items = {i: [rng.choice("abcdefghijkl") for _ in range(rng.randint(3, 16))] for i in range(25)}
    texts = {0: ["a"] * 60}
    for d in range(1, 40):
        parts = [w[a:a + rng.randint(3, 12)] for w in rng.choices(list(items.values()), k=4) for a in [rng.randint(0, 4)]]
        texts[d] = [w for part in parts for w in part + ["x"] * rng.randint(0, 1)]
    items[25], items[26] = ["a"] * 12, items[3]
    found = decontamination.with_benchmark_matches(
        spark.createDataFrame([(d, " ".join(t)) for d, t in texts.items()], "doc_id long, text string"),
        spark.createDataFrame([(i, " ".join(t)) for i, t in items.items()], "item_id long, text string")).collect()
    expected = {(d, i): c for d, t in texts.items() for i, item in items.items()
                for c in [_plain_coverage(item, t, min(5, len(item)))] if c >= 0.8}
    assert {(r.doc_id, m.item_id): m.coverage for r in found for m in r.matches} == pytest.approx(expected)
    assert len(expected) > 20


def test_a_word_repeated_for_ever_is_tiled_quickly():
    item, doc = np.ones(60, np.uint64), np.ones(1_000_000, np.uint64)
    assert decontamination.tiles(item, doc, 5) == [(0, 0, 60)]


def test_tiles_take_the_longest_match_first():
    item, doc = np.array([1, 2, 3, 4, 5, 6, 7], np.uint64), np.array([1, 2, 3, 9, 3, 4, 5, 6, 7], np.uint64)
    assert decontamination.tiles(item, doc, 2) == [(2, 4, 5), (0, 0, 2)]


def test_boilerplate_lines_go_and_copied_documents_stay(spark, empty):
    rng = random.Random(6)
    rows = [(i, f"{_words(rng, 20)}\n  Accept all cookies \n\n{_words(rng, 9)}", None, f"site{i}") for i in range(12)]
    rows += [(50 + i, "a page copied\nto every site", None, f"site{i}") for i in range(12)]
    rows += [(90 + i, "one site only\n" + _words(rng, 20), None, "site1") for i in range(12)]
    rows += [(200, None, None, "site1"), (None, "Accept all cookies\n" + "x" * 90, None, None)]
    found = line_dedup.remove_boilerplate(spark.createDataFrame(rows, DOCS)).collect()
    by_id = {r.doc_id: r for r in found}
    for i, text, _, _ in rows[:12]:
        assert by_id[i].text == text.replace("  Accept all cookies \n", "") and by_id[i].lines_removed == 1
    assert all(by_id[i].text == text and not by_id[i].lines_removed for i, text, _, _ in rows[12:37])
    assert len(found) == len(rows) and line_dedup.remove_boilerplate(empty).count() == 0


def test_short_pages_lose_their_boilerplate(spark):
    """Made-up pages that are mostly menu and notice, and one page copied to every site."""
    menu = "Home | News | Contact | Imprint\nAll rights reserved by the owners of this page"
    rows = [(i, f"{menu}\nnote {i}", None, f"site{i}") for i in range(12)]
    rows += [(50 + i, f"{menu}\nthe same story", None, f"site{i}") for i in range(12)]
    found = {r.doc_id: r for r in line_dedup.remove_boilerplate(spark.createDataFrame(rows, DOCS)).collect()}
    assert all(found[i].text == f"note {i}" and found[i].lines_removed == 2 for i in range(12))
    assert all(found[50 + i].text == "the same story" for i in range(12))


def test_url_rules_and_classifier(spark):
    urls = ["http://A.Example.ORG/en/15?x=1", "https://example.org/es/", "http://x.com/de/1", "http://x.com/fr/1#a",
            "http://best-casino.example.net/en/3", "http://city-library.example.net/en/3", None, "no scheme", "://"]
    rows = url_filter.judge_urls(spark.createDataFrame(list(enumerate(urls)), "page_id int, url string"),
                                 url_filter.labelled_urls(spark)).orderBy("page_id").collect()
    assert [(r.host, r.path, r.rule, r.verdict) for r in rows[:6]] == [
        ("a.example.org", "/en/15", "example.org/en/1", "block"), ("example.org", "/es/", "example.org/es/", "block"),
        ("x.com", "/de/1", "com/de/", "block"), ("x.com", "/fr/1", "com/fr/", "allow"),
        ("best-casino.example.net", "/en/3", None, "block"), ("city-library.example.net", "/en/3", None, "allow")]
    assert [(r.host, r.path, r.rule) for r in rows[6:]] == [("", "", None)] * 3


def test_mix_reaches_each_target(docs, texts, empty):
    plan = mixing.plan_mix(docs, shard_words=3000).collect()
    assert {r.doc_id: r.size for r in plan} == {i: len((t or "").encode().split()) for i, t in texts.items()}
    by_source = {}
    for r in plan:
        assert r.taken <= 2 * r.size
        by_source.setdefault(r.source, []).append(r)
    assert all(abs(sum(r.taken for r in rows) - rows[0].target) <= 1 for rows in by_source.values())
    assert abs(sum(rows[0].target for rows in by_source.values()) - 1.5 * sum(r.size for r in plan)) < 1
    mixed = mixing.mixture(docs, shard_words=3000).collect()
    words = sum(len(r.text.encode().split()) for r in mixed)
    assert words == sum(r.taken for r in plan) and len({r.shard for r in mixed}) > 3
    assert mixing.plan_mix(empty).count() == 0
    squeezed = {t.strip(" \t\n") for t in texts.values() if t}  # a text cut at the target keeps its line breaks
    assert all(any(t.startswith(r.text.strip(" \t\n")) for t in squeezed) for r in mixed)


def test_class_model_counts_and_gains(spark, docs, texts, empty):
    train = docs.withColumn("train", F.pmod(F.crc32(F.col("doc_id").cast("string").cast("binary")), F.lit(5)) != 1)
    tokens = {i: (t or "").encode().lower().split() for i, t in texts.items()}
    learnt = [i for i in tokens if zlib.crc32(str(i).encode()) % 5 != 1]
    counts = {}
    for w in (w for i in learnt for w in tokens[i]):
        counts[w] = counts.get(w, 0) + 1
    total, types = sum(counts.values()) + len(learnt), len(counts) + 1

    def log(c):
        return np.log10((c + 0.5) / (total + 0.5 * (types + 1)))

    for frequent in (200, 1 << 17):
        for r in class_model.score_texts(train, frequent=frequent, classes=4, passes=2).collect():
            own = tokens[r.doc_id]
            assert r.n_tokens == len(own) + 1 and r.train_tokens == total
            assert r.n_known == sum(w in counts for w in own) + 1
            assert r.base_score == pytest.approx(sum(log(counts.get(w, 0)) for w in own) + log(len(learnt)))
            assert np.isfinite(r.score) and r.score < 0
    assert class_model.score_texts(empty.withColumn("train", F.lit(True))).count() == 0


def test_shared_passages_are_found(spark, docs, empty):
    found = near_passages.repeated_passages(docs).collect()
    pairs = {(r.doc_id, r.other_id) for r in found}
    assert {(124, 4), (130, 127), (136, 133), (157, 127)} <= pairs  # changed copy, passage, part of a text, upper case
    assert not any(r.doc_id < 121 for r in found) and all(r.last_word - r.first_word >= 50 for r in found)
    assert near_passages.repeated_passages(empty).count() == 0


def test_short_passages_are_found_between_different_texts(spark):
    """Exact and edited copies of 50 to 60 words; the texts are made up."""
    rng = random.Random(12)
    rows, exact, edited = [], set(), set()
    for i in range(120):
        passage = _words(rng, 50 + i % 11).split()
        copy = list(passage)
        if i % 2:
            copy[2] = "changed"
        rows += [(2 * i, " ".join([_words(rng, 60), *passage, _words(rng, 60)])),
                 (2 * i + 1, " ".join([_words(rng, 45), *copy, _words(rng, 70)]))]
        (edited if i % 2 else exact).add((2 * i + 1, 2 * i))
    found = {(r.doc_id, r.other_id): r for r in near_passages.repeated_passages(
        spark.createDataFrame(rows, "doc_id long, text string")).collect()}
    assert set(found) <= exact | edited
    assert len(exact & set(found)) == len(exact) and len(edited & set(found)) >= 0.95 * len(edited)
    assert all(r.similarity >= 0.8 for r in found.values())


def test_window_similarity_matches_plain_sets():
    rng = np.random.default_rng(2)
    for own in (rng.integers(0, 40, 90).astype(np.uint32), rng.permutation(90).astype(np.uint32)):  # with repeats and without
        other = np.where(rng.random(90) < 0.08, np.arange(100, 190), own).astype(np.uint32)
        other[50:] = np.roll(other[50:], 1)
        plain = [len(a & b) / len(a | b) for k in range(71) for a, b in [(set(own[k:k + 20]), set(other[k:k + 20]))]]
        found = near_passages.window_similarity(own, other, 20, 0.8)
        assert found.tolist() == [x if x >= 0.8 else 0.0 for x in plain] and 0 < np.count_nonzero(found) < 71


def test_long_repetitions_keep_all_their_windows():
    rng, width = np.random.default_rng(6), 10
    parts = [rng.integers(100, 1 << 40, 30), np.full(5000, 7), rng.integers(100, 1 << 40, 15), np.tile([1, 2, 3], 900),
             np.full(400, 8)]
    text, bounds = np.concatenate(parts).astype(np.uint64), np.array([0, 2000, 2000, 5045, 8145])
    at, kept = near_passages.without_cycles(text, bounds, width)

    def windows(values, cuts):
        return [{frozenset(values[k:k + width].tolist()) for k in range(a, z - width + 1)} for a, z in zip(cuts, cuts[1:])]

    assert windows(text[at], kept) == windows(text, bounds) and len(at) < 200
    assert len(near_passages.compact_windows(text[at], kept, width, 1)[0]) < 120


def test_passages_of_one_word_are_found_whole(spark):
    """Made-up texts that repeat a word thousands of times between other words."""
    rng = random.Random(14)
    start, end = _words(rng, 60), _words(rng, 60)
    rows = [(1, f"{start} {'la ' * 3000}{end}"), (2, f"{start} {'la ' * 3000}{end}"), (3, f"{_words(rng, 80)} {'la ' * 2000}{_words(rng, 70)}")]
    found = {(r.doc_id, r.other_id): r for r in near_passages.repeated_passages(
        spark.createDataFrame(rows, "doc_id long, text string")).collect()}
    assert (found[2, 1].first_word, found[2, 1].last_word) == (0, 3120)
    own = found[3, 1]
    assert 65 <= own.first_word <= 80 and 2080 <= own.last_word <= 2095


def test_edited_passages_share_a_key():
    """At a similarity of 0.8, the hardest case that counts as alike."""
    rng, width, found = np.random.default_rng(4), 46, 0
    functions = inspect.signature(near_passages.repeated_passages).parameters["functions"].default
    for _ in range(1000):
        own = rng.integers(0, 1 << 63, width).astype(np.uint64)
        other = own.copy()
        other[20:25] = rng.integers(0, 1 << 63, 5)
        keys = [near_passages.compact_windows(x, np.array([0, width]), width, functions)[0] for x in (own, other)]
        found += bool(np.intersect1d(*keys).size)
    assert found >= 985


def test_passages_around_a_common_line_are_found(spark):
    """Pairs of made-up texts share a passage around a line that stands in every text."""
    rng = random.Random(9)
    lines, rows = [_words(rng, 30) for _ in range(8)], []
    for i in range(1, 81):
        passage = [*_words(rng, 14).split(), *lines[i % 8].split(), *_words(rng, 14).split()]
        edited = [*passage[:10], "changed", *passage[11:]]
        rows += [(2 * i + k, " ".join([_words(rng, 50), *p, _words(rng, 50)])) for k, p in enumerate((passage, edited))]
    # with one hash function, most pairs share no key but that of the line
    found = near_passages.repeated_passages(spark.createDataFrame(rows, "doc_id long, text string"), functions=1).collect()
    pairs = {(r.doc_id, r.other_id) for r in found}
    expected = {(2 * i + 1, 2 * i) for i in range(1, 81)}
    assert pairs <= expected and len(pairs) >= 68


def test_texts_unlike_the_earliest_still_meet(spark):
    """Made-up chains of edits around a line of all texts: each text resembles the one before, not the first."""
    rng = random.Random(21)
    line, rows = _words(rng, 20).split(), []
    for i in range(30):
        text = [*_words(rng, 15).split(), *line, *_words(rng, 15).split()]
        for k, edited in enumerate((None, 1, 48, 8, 41)):
            if edited is not None:
                text[edited] = f"changed{i}"
            rows.append((k * 100 + i, " ".join(text)))
    found = near_passages.repeated_passages(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    label = _components([i for i, _ in rows], [(r.doc_id, r.other_id) for r in found])
    assert all(label[i] == i % 100 for i, _ in rows)


@pytest.mark.parametrize("mirror", [False, True])
def test_a_mirror_hides_no_boilerplate(spark, mirror):
    """Made-up pages of 20 sites with a common notice, and a site that copies them all and sorts first."""
    pages = [(i, f"own text {i}\nwe use cookies", f"site{i:02d}") for i in range(20)]
    pages += [(100 + i, text, "archive") for i, text, _ in pages] if mirror else []
    pages += [(200 + i, "one text\non many sites", f"site{i:02d}") for i in range(20)]
    spread = {}
    for doc, text, site in pages:
        for line in text.split("\n"):
            sites, texts = spread.setdefault(line, (set(), set()))
            sites.add(site)
            texts.add(text)
    common = {line for line, both in spread.items() if min(map(len, both)) >= 10}
    found = line_dedup.remove_boilerplate(spark.createDataFrame(pages, "doc_id long, text string, source string"))
    assert common == {"we use cookies"}
    assert {r.doc_id: r.text for r in found.collect()} == {
        doc: "\n".join(x for x in text.split("\n") if x not in common) for doc, text, _ in pages}
