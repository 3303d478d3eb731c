"""Corpus operators on small tables built here, against plain computations of the same results."""

from __future__ import annotations

import base64
import contextlib
import hashlib
import io
import os
import random
import re
import textwrap
from collections import Counter
from itertools import product

import numpy as np
import pytest
import zstandard
from pyspark.sql import functions as F

from vitrine.llm import (archives, contamination, languages, licences, mixing, near_duplicates, neighbours, sharding, tokens,
                         toxicity)
from vitrine.llm.shingles import shingle_set
from vitrine.plans.lineage import run_dir

DOCS = "doc_id long, text string, lang string, source string, n_chars long, size long, shard int, component string"


def words(seed: int, count: int, start: str = "w") -> str:
    r = random.Random(seed)
    return " ".join(f"{start}{r.randrange(4000)}" for _ in range(count))


def docs(spark, rows):
    """Documents (doc_id, text, lang, source) with further columns whose names the operators use themselves."""
    return spark.createDataFrame([(*r, None, 7, 7, "x")[:8] for r in ((tuple(r) + (None,) * 4)[:4] for r in rows)], DOCS)


ODD = [(1, None), (2, ""), (3, " \n "), (None, "an odd row"), (4, "a"), (4, "a"), (5, words(1, 30_000)), (6, "é ß 漢字 🙂")]


def test_archives_round_trip(spark):
    rows = [(3, "http://a/3", "same"), (1, "http://a/1", "same"), (2, None, None), (4, "u", ""), (4, "u", ""), (None, "x", "same"),
            (7, "http://a/7", "ü" * 5000)]
    pages = spark.createDataFrame(rows, "page_id long, url string, html string")
    index = archives.write_archives(pages, run_dir(spark, "archive-test"), frame_bytes=2000)
    got = sorted(archives.read_records(index).collect(), key=str)
    assert sorted(((r.page_id, r.url) for r in got), key=str) == sorted(((p, u) for p, u, _ in rows), key=str)
    html = {p: (h or "").encode() for p, _, h in rows}
    for r in got:
        assert (r.payload_bytes, r.payload_digest) == (len(html[r.page_id]), base64.b32encode(hashlib.sha1(html[r.page_id]).digest()).decode())
        assert r.payload is None if r.record_type == "revisit" else bytes(r.payload) == html[r.page_id]
    assert {(r.page_id, r.refers_to) for r in got if r.record_type == "revisit"} == {(3, 1), (4, 2)}
    archive = index.first().archive.removeprefix("file:")
    with open(archive, "rb") as f:
        plain = zstandard.ZstdDecompressor().stream_reader(f, read_across_frames=True).read()
    assert plain.startswith(b"WARC/1.1\r\n")
    assert archives.read_records(archives.write_archives(pages.limit(0), run_dir(spark, "archive-test"))).count() == 0


def shared_out(sizes: dict, weights: dict, most: float) -> dict:
    target, open_, left = {}, set(sizes), float(sum(sizes.values()))
    while open_:
        level = left / sum(weights[s] for s in open_)
        full = {s for s in open_ if most * sizes[s] <= level * weights[s]}
        if not full:
            return target | {s: level * weights[s] for s in open_}
        target |= {s: most * sizes[s] for s in full}
        left -= sum(most * sizes[s] for s in full)
        open_ -= full
    return target


def test_mix_meets_its_targets(spark):
    rows = [(i, words(i, 5 + i % 40), None, None if i % 11 == 0 else f"s{min(i % 7, 3)}") for i in range(600)]
    rows += [(1000, "one two three", None, "a tiny source"), (1001, None, None, "an empty source")]
    got = mixing.mix_sources(docs(spark, rows)).collect()
    sizes: dict = {}
    for _, text, _, source in rows:
        sizes[source] = sizes.get(source, 0) + len((text or "").split())
    order = sorted(sizes, key=lambda s: (s is None, s or ""))
    want = shared_out(sizes, {s: (5, 2, 1)[i % 3] for i, s in enumerate(order)}, 3)
    taken = dict.fromkeys(sizes, 0)
    for r in got:
        assert r.source_size == sizes[r.source] and r.target == pytest.approx(want[r.source]) and r.taken <= 3 * r["size"]
        taken[r.source] += r.taken
    assert len(got) == len(rows) and all(abs(taken[s] - want[s]) <= 25 for s in sizes)
    assert sorted(map(str, got)) == sorted(map(str, mixing.mix_sources(docs(spark, rows).repartition(5)).collect()))


def linked(rows, threshold=85):
    sets = {i: set(shingle_set(t).tolist()) for i, t in rows}
    root = {i: i for i in sets}
    changed = True
    while changed:
        changed = False
        for a in sets:
            for b in sets:
                both = len(sets[a] & sets[b])
                if both and 100 * both >= threshold * len(sets[a] | sets[b]) and root[a] > root[b]:
                    root[a], changed = root[b], True
    return root


def test_near_duplicates_match_all_pairs(spark):
    rows, r = [], random.Random(5)
    for i in range(8):
        base = words(i, 60).split()
        for _ in range(9):
            copy = list(base)
            for _ in range(r.randrange(4)):
                copy[r.randrange(60)] = "changed"
            rows.append((len(rows), " ".join(copy)))
    rows += [(100, "two words"), (101, "Two  WORDS"), (102, ""), (103, None), (104, "")]
    got = {x.doc_id: x for x in near_duplicates.near_duplicates(docs(spark, rows)).collect()}
    assert {i: x.component_id for i, x in got.items()} == linked(rows)
    assert all(x.n_shingles == len(shingle_set(dict(rows)[i])) and x.kept == (i == x.component_id) for i, x in got.items())


def test_shingle_sets_are_sorted_and_hold_repeated_phrases_once():
    assert shingle_set(None).tolist() == shingle_set(" \n ").tolist() == []
    assert len(shingle_set("a a")) == len(shingle_set("a a a a a a a")) == 1
    phrase = "one two three four five six "
    shingles = shingle_set(phrase * 50).tolist()
    assert len(shingles) == 6 and shingles == sorted(set(shingles)) == shingle_set(phrase.upper() * 9).tolist()


def test_estimated_similarity_counts_equal_low_bits_in_compilable_code(spark):
    r = np.random.default_rng(2)
    ones = r.integers(0, 1 << 32, (20, near_duplicates.MINIMA), np.uint32)
    others = np.where(r.random(ones.shape) < np.linspace(0, 1, 20)[:, None], ones, r.integers(0, 1 << 32, ones.shape, np.uint32))
    packed = lambda low: near_duplicates.packed_bits(low).tolist()
    rows = [(i, packed(a), packed(b)) for i, (a, b) in enumerate(zip(ones, others, strict=True))]
    pairs = spark.createDataFrame(rows, "id int, a array<long>, b array<long>")
    estimate = near_duplicates.estimated_similarity(F.col("a"), F.col("b"))
    got = [x.s for x in pairs.select("id", estimate.alias("s")).orderBy("id").collect()]
    differ = ((ones ^ others) % 2 ** near_duplicates.KEPT_BITS != 0).mean(axis=1)
    assert np.allclose(got, 1 - differ / (1 - 2.0 ** -near_duplicates.KEPT_BITS))

    # The JVM only compiles methods of up to 8,000 bytes; a join's condition is part of one.
    joined = pairs.select("id", "a").hint("merge").join(pairs.select("id", "b"), "id").where(estimate >= 0.7)
    joined.collect()
    with contextlib.redirect_stdout(io.StringIO()) as plan:
        joined.explain("codegen")
    sizes = [int(n) for n in re.findall(r"maxMethodCodeSize:(\d+)", plan.getvalue())]
    assert sizes and max(sizes) < 8000, sizes


def test_corpus_keeps_one_of_copies_that_are_four_fifths_the_same(spark):
    import corpus_pipeline

    rows = []
    for i in range(30):
        base = words(i, 104).split()
        # Two changed words take 10 of 100 shingles from each side: 90 of 110 are shared.
        copy = [w if n not in (30, 60) else "changed" for n, w in enumerate(base)]
        rows += [(2 * i, " ".join(base)), (2 * i + 1, " ".join(copy))]
    kept = corpus_pipeline.drop_near_duplicates(spark, docs(spark, rows), "").collect()
    assert sorted(r.doc_id for r in kept) == list(range(0, 60, 2))


def test_searches_and_counts_of_empty_tables_are_empty(spark):
    none = docs(spark, [])
    assert languages.identify_languages(none, none).count() == 0
    assert licences.find_licences(none).count() == 0
    assert tokens.count_tokens(none, os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")).count() == 0
    vectors = spark.createDataFrame([], "vec_id long, embedding array<double>")
    assert neighbours.nearest_vectors(vectors, vectors).count() == 0
    # Vectors to search in, but none to search for, and the other way round.
    one = spark.createDataFrame([(1, [1.0, 2.0])], vectors.schema)
    assert neighbours.nearest_vectors(one, vectors).count() == neighbours.nearest_vectors(vectors, one).count() == 0


def test_isolated_vectors_find_their_neighbours_among_many_copies(spark, monkeypatch):
    monkeypatch.setattr(neighbours, "BUCKET_ROWS", 30)
    r = np.random.default_rng(3)
    copies = np.repeat(r.standard_normal((300, 24)), 8, axis=0) + 0.05 * r.standard_normal((2400, 24))
    x = np.concatenate([copies, r.standard_normal((300, 24))])
    vectors = spark.createDataFrame([(i, v.tolist()) for i, v in enumerate(x)], "vec_id long, embedding array<double>")
    got = neighbours.nearest_vectors(vectors, vectors.where("vec_id >= 2400"), k=5).collect()
    unit = x / np.linalg.norm(x, axis=1)[:, None]
    cosines = unit[2400:] @ unit.T
    np.fill_diagonal(cosines[:, 2400:], -2)
    true = {(i, int(j)) for i, row in enumerate(cosines, 2400) for j in np.argsort(-row)[:5]}
    assert len(got) == 1500
    assert len(true & {(g.query_id, g.vec_id) for g in got}) >= 0.9 * len(true)


def test_nearest_vectors_match_brute_force(spark):
    r = np.random.default_rng(2)
    x = np.concatenate([r.standard_normal((3000, 24)), np.repeat(r.standard_normal((1, 24)), 40, axis=0)])
    rows = [(i, v.tolist()) for i, v in enumerate(x)] + [(9001, None), (9002, [0.0] * 24), (9003, [float("nan")] * 24), (9004, [1.0])]
    vectors = spark.createDataFrame(rows, "vec_id long, embedding array<double>")
    got = neighbours.nearest_vectors(vectors, vectors.where("vec_id % 50 = 0"), k=5).collect()
    unit = x / np.linalg.norm(x, axis=1)[:, None]
    near, total = 0, 0
    for q in range(0, len(x), 50):
        score = unit @ unit[q]
        score[q] = -2
        best = set(np.lexsort((np.arange(len(x)), -score.round(12)))[:5].tolist())
        found = sorted((g for g in got if g.query_id == q), key=lambda g: g["rank"])
        assert [g["rank"] for g in found] == [1, 2, 3, 4, 5] and all(g.score == pytest.approx(score[g.vec_id]) for g in found)
        near, total = near + len(best & {g.vec_id for g in found}), total + 5
    assert near / total >= 0.9


def test_shards_are_stable_and_gapless(spark):
    assert sharding.jump_hash(np.array([256], np.uint64), 1024).tolist() == [520]
    got = sharding.assign_shards(docs(spark, [(i, "ä") for i in range(3000)] + ODD), 40).collect()
    assert {r.grown_shard for r in got if r.shard != r.grown_shard} == {40}
    for s in range(40):
        assert sorted(r.slot for r in got if r.shard == s) == list(range(sum(r.shard == s for r in got)))
    assert {r["size"] for r in got if r.doc_id == 1} == {18, 16}


def test_tokens_equal_the_library(spark):
    sentencepiece = pytest.importorskip("sentencepiece")
    path = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    encoder, r = sentencepiece.SentencePieceProcessor(model_file=path), random.Random(3)
    rows = ODD + [(100 + i, "".join(r.choice([" ", "  ", "a", "▁", "th", "\n", "<s>", "é", "　", "the "]) for _ in range(r.randrange(12))))
                  for i in range(500)]
    got = tokens.count_tokens(docs(spark, rows), path).collect()
    assert sorted((str(x.doc_id), x.n_bytes, x.n_tokens) for x in got) == sorted(
        (str(i), len((t or "").encode()), len(encoder.encode(t or ""))) for i, t in rows)


def test_long_words_have_the_same_tokens_in_parts():
    path = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    with open(path, "rb") as model:
        counter = tokens.TokenCounter(model.read())
    r = random.Random(4)
    # Words made up for the test, of known and unknown characters, with some that combine.
    scripts = ["的一是不了人我在有他这中大来上", "abcdefghijklmnopqrstuvwxyz", "のにはをたがでて゛\u3099か", "漢\u1100\u1161가é\u0301🙂,.\n1"]
    split = 0
    for n in range(400):
        word = "".join(r.choices(scripts[n % 4] if n % 3 else "".join(scripts), k=r.randrange(1, 300)))
        parts = counter.parts(word, most=20)
        assert "".join(parts) == word
        assert sum(len(counter.encoder.encode(p)) for p in parts) - len(parts) + 1 == len(counter.encoder.encode(word))
        split += len(parts) > 1
    assert split > 100
    long = "".join(r.choices("".join(scripts), k=250_000))
    assert counter.count([long, "a b"]) == [len(counter.encoder.encode(long)), len(counter.encoder.encode("a b"))]


def test_near_duplicates_of_repeated_ids(spark):
    # Document 1 comes twice as it is, document 2 with two texts, of which either may be the one that signs for it.
    text, other = words(1, 80), words(2, 80)
    rows = [(1, text), (1, text), (2, text + " end"), (2, other), (3, other + " end"), (None, text), (4, None), (4, None)]
    got = near_duplicates.near_duplicates(docs(spark, rows)).collect()
    assert len(got) == len(rows)
    component = {x.doc_id: x.component_id for x in got}
    assert component == {1: 1, 2: 2, 3: 2, 4: 4, None: None}


def test_near_duplicates_take_few_jobs(spark):
    # Every job leaves plans and task records with the driver. A chain of texts, each close to the next one.
    text = words(3, 600).split()
    rows = [(i, " ".join(text[i * 5:i * 5 + 300])) for i in range(60)]
    spark.sparkContext.setJobGroup("near-duplicates", "near duplicates of a chain")
    try:
        got = near_duplicates.near_duplicates(docs(spark, rows)).collect()
    finally:
        spark.sparkContext.setLocalProperty("spark.jobGroup.id", None)
    assert {r.component_id for r in got} == {0}
    jobs = len(spark.sparkContext.statusTracker().getJobIdsForGroup("near-duplicates"))
    assert jobs <= 60, jobs


def test_removing_near_duplicates_takes_few_jobs(spark):
    text = words(3, 600).split()
    rows = [(i, " ".join(text[i * 5:i * 5 + 300])) for i in range(60)]
    spark.sparkContext.setJobGroup("deduplicated", "first text of a chain")
    try:
        got = near_duplicates.deduplicated(docs(spark, rows)).collect()
    finally:
        spark.sparkContext.setLocalProperty("spark.jobGroup.id", None)
    assert [r.doc_id for r in got] == [0]
    jobs = len(spark.sparkContext.statusTracker().getJobIdsForGroup("deduplicated"))
    assert jobs <= 50, jobs


def test_usual_texts_are_measured_on_all_documents(spark):
    # Made-up words of two languages; more documents than a small sample would hold.
    r = random.Random(5)
    rows = [(i, "".join(r.choices("abcde" if i % 3 else "vwxyz", k=r.randrange(4, 12))), "a" if i % 3 else "v") for i in range(15_000)]
    table = docs(spark, rows)
    found = languages.identify_languages(table, table).collect()
    for lang in "av":
        limit = np.percentile([x.cross_entropy for x in found if x.lang_pred == lang], 99.9)
        assert all(x.usual == (x.cross_entropy <= limit) for x in found if x.lang_pred == lang)


def test_languages_are_told_apart(spark):
    made = {"xa": "ka lo mi ", "xb": "str pfl gn ", "xc": "oui eau aux "}
    rows = [(i, "".join(random.Random(i).choices(made[lang].split(" "), k=60)), lang) for i, lang in enumerate(list(made) * 60)]
    table = docs(spark, rows + [(1000, None, "xa"), (1001, "12 34!", None), (None, "kalomi kalo", None)])
    got = {r.doc_id: r for r in languages.identify_languages(table, table.where("doc_id < 120")).collect()}
    assert all(got[i].lang_pred == lang for i, _, lang in rows)
    assert got[1000].lang_pred == got[1001].lang_pred == "und" and got[None].lang_pred == "xa"
    assert {r.lang_pred for r in languages.identify_languages(table, table.limit(0)).collect()} == {"und"}


def test_language_model_sums_to_one(spark):
    table = docs(spark, [(1, "abca abba cab", "x"), (2, "bcd dcb", "y")])
    models = languages.learn_languages(table)
    seen = [ord(c) for c in " abcd"]
    before = np.array([[ord(c) for c in " ab"]] * len(seen), np.uint32)
    p = models.probabilities(np.column_stack([before, np.array(seen, np.uint32)]))
    assert (p.sum(axis=0) <= 1 + 1e-6).all() and (p.sum(axis=0) > 0.8).all()


def test_language_probabilities_equal_a_plain_computation(spark):
    texts = [("x", "abca abba cab"), ("x", "bac"), ("y", "bcd dcb")]
    counts = {}
    for lang in "xy":
        padded = [f"   {t} " for own, t in texts if own == lang]
        counts[lang, 4] = Counter(t[i:i + 4] for t in padded for i in range(len(t) - 3))
        for size in (3, 2, 1):
            counts[lang, size] = Counter(g[1:] for g in counts[lang, size + 1])
    characters = len({*counts["x", 1], *counts["y", 1]})

    def plain(lang, ngram):
        p = 1 / (characters + 1)
        for size in range(1, 5):
            same = {g: n for g, n in counts[lang, size].items() if g[:-1] == ngram[-size:-1]}
            if same:
                p = (max(same.get(ngram[-size:], 0) - 0.75, 0) + 0.75 * len(same) * p) / sum(same.values())
        return p

    models = languages.learn_languages(docs(spark, [(i, t, lang) for i, (lang, t) in enumerate(texts)]))
    ngrams = ["".join(g) for g in product(" abcde", repeat=4)]
    got = models.probabilities(np.array([[ord(c) for c in g] for g in ngrams], np.uint32))
    np.testing.assert_allclose(got, [[plain(lang, g) for lang in "xy"] for g in ngrams], rtol=1e-5)
    assert all((np.diff(t.hashes) > 0).all() for t in models.ngrams.values())


def test_texts_count_alike_wherever_they_stand():
    texts = ["abca abba", "", "x", None, "漢字", "abca abba"]
    starts, counts = languages.own_windows(*languages.code_points(texts))
    assert len(starts) == counts.sum() and counts[0] == counts[-1] == len("abca abba") + 1


def test_language_model_knows_every_ngram(spark):
    # Random characters made up for the test: nearly every 4-gram is new.
    r = random.Random(8)
    text = "".join(chr(r.randrange(0x4E00, 0x9FA5)) for _ in range(130_000))
    padded = f"   {text} "
    models = languages.learn_languages(docs(spark, [(1, text, "x"), (2, "abc", "y")]))
    for size in (2, 3, 4):
        seen = {padded[i:i + size] for i in range(3, len(text) - size)}
        assert len(models.ngrams[size].hashes) >= len(seen) > 100_000


def test_toxicity_finds_held_out_texts(spark):
    # Insults made up for the test: inflected stems that only toxic texts have.
    rows = [(i, words(i, 40) + (f" grobla{chr(97 + i % 5)} zutzi{chr(97 + i % 3)}" if i % 5 == 0 else "")) for i in range(1500)]
    labels = spark.createDataFrame([(i, int(i % 5 == 0)) for i in range(1000)] + [(1, None)], "doc_id long, toxic int")
    model = toxicity.learn_toxicity(docs(spark, rows), labels)
    scores = list(model.scores(t for _, t in rows[1000:]))
    assert all((s >= toxicity.TOXIC) == (i % 5 == 0) for s, (i, _) in zip(scores, rows[1000:], strict=True))
    nothing = toxicity.learn_toxicity(docs(spark, ODD), labels.limit(0))
    assert list(nothing.scores([None, "", "x"])) == [0.5] * 3


def test_passages_are_found_despite_edits(spark):
    items = [(i, words(i, 30, "q")) for i in range(40)] + [(99, "too short")]
    rows = [(i, f"{words(900 + i, 20)} {' '.join(t.split()[:12])}, Edited {' '.join(t.split()[13:])} {words(700 + i, 20)}")
            for i, t in items[:40]] + [(500, words(3, 300)), *((i + 600 if i else i, t) for i, t in ODD)]
    benchmark = spark.createDataFrame(items, "item_id long, text string")
    found = {(r.doc_id, r.item_id, r.edits) for r in contamination.contaminated(docs(spark, rows), benchmark).collect()}
    assert found == {(i, i, 1) for i in range(40)}
    assert contamination.decontaminated(docs(spark, rows), benchmark).count() == len(rows) - 40


def test_short_passages_are_found():
    items = [(n, words(n, n, "q")) for n in range(1, 40)]
    first_replaced = [" ".join(["before", "new", *t.split()[1:], "after"]) for _, t in items]
    finder = contamination.PassageFinder(items)
    assert all({"item_id": i, "start": 1, "edits": 0} in found
               for (i, _), found in zip(items, finder.find(f"before {t} after" for _, t in items), strict=True))
    assert all(any(m["item_id"] == i and m["edits"] == 1 for m in found) == (i >= 5)
               for (i, _), found in zip(items, finder.find(first_replaced), strict=True))


def test_every_allowed_edit_is_found():
    r = random.Random(4)
    items = [(n, words(n, 8 + n % 50, "q")) for n in range(300)]
    edited = []
    for _, text in items:
        changed = text.split()
        for place in r.sample(range(len(changed)), len(changed) // 5):
            changed[place] = r.choice(["", "new", f"new {changed[place]}"])
        edited.append(" ".join(["before", *changed, "after"]))
    found = contamination.PassageFinder(items).find(edited)
    assert all(i in {m["item_id"] for m in matches} for (i, _), matches in zip(items, found, strict=True))


def test_passages_without_spaces_are_found():
    finder = contamination.PassageFinder([(1, "今天天气很好我们去公园"), (2, "สวัสดีครับ"), (3, "?!"), (4, "")])
    found = list(finder.find(["他说:今天天气真好,我们去公园。", "x สวัสดีครับ y", "今天", "?!", None]))
    assert [[(m["item_id"], m["edits"]) for m in matches] for matches in found] == [[(1, 1)], [(2, 0)], [], [], []]


def test_licence_notices(spark):
    rows = [(1, "Some text. Released under the MIT License. More."), (2, "licensed UNDER the apache-license version 2.0"),
            (3, "The software is released in spring."), *((i + 10 if i else i, t) for i, t in ODD)]
    assert {(r.doc_id, r.licence) for r in licences.find_licences(docs(spark, rows)).collect()} == {(1, "MIT"), (2, "Apache-2.0")}


def test_wrapped_licence_notices(spark):
    notices = [(licence, text) for licence, text in licences.TEMPLATES if len(text) > 100]
    rows = [(n, "A title\nby someone\n\n" + "\n".join(f" * {line}" for line in textwrap.wrap(text, 50)) + "\n\nimport os\n")
            for n, (_, text) in enumerate(notices)]
    rows += [(100, "Released under the MIT License\nLicensed under CC BY 4.0\nand more"), (101, notices[0][1])]
    got = licences.find_licences(docs(spark, rows)).collect()
    assert sorted((r.doc_id, r.licence) for r in got) == [
        *((n, licence) for n, (licence, _) in enumerate(notices)), (100, "CC-BY-4.0"), (100, "MIT"), (101, notices[0][0])]
    assert {(r.place, r.sentence) for r in got if r.doc_id == 100} == {
        (0, "Released under the MIT License"), (1, "Licensed under CC BY 4.0")}


def test_pipeline_stages_keep_columns_and_take_odd_rows(spark, tmp_path):
    import corpus_pipeline

    spark.createDataFrame([(1, 0), (4, 1)], "doc_id long, toxic int").write.parquet(f"{tmp_path}/labels.parquet")
    spark.createDataFrame([(1, words(9, 20))], "item_id long, text string").write.parquet(f"{tmp_path}/benchmark.parquet")
    for rows in (ODD, []):
        for name, stage in corpus_pipeline.STAGES:
            table = docs(spark, rows)
            got = stage(spark, table, str(tmp_path))
            assert set(table.columns) <= set(got.columns), name
            got.collect()


def test_toxicity_reads_long_words_and_unspaced_writing(spark):
    # Insults made up for the test, inside texts without spaces and at the end of a very long word.
    r = random.Random(6)
    plain = lambda: "".join(chr(r.randrange(0x4E00, 0x4E00 + 600)) for _ in range(300))
    rows = []
    for i in range(1200):
        text, toxic = plain(), i % 4 == 0
        rows.append((i, text[:100] + "蠢猪滚蛋" * toxic + text[100:]))
    labels = spark.createDataFrame([(i, int(i % 4 == 0)) for i in range(800)], "doc_id long, toxic int")
    model = toxicity.learn_toxicity(docs(spark, rows), labels)
    assert [s >= toxicity.TOXIC for s in model.scores(t for _, t in rows[800:])] == [i % 4 == 0 for i, _ in rows[800:]]
    assert toxicity.distinct_words("Ab ก้ 我x " + "y" * 90) == {"ab", "ก้", "我", "x", "y" * 90}


def test_blocks_of_a_mix_stay_even_for_texts_of_little_prose(spark, monkeypatch):
    from pyspark.sql import functions as F

    seen = []
    total = mixing.with_running_total
    monkeypatch.setattr(mixing, "with_running_total", lambda rows, *names: seen.append(rows) or total(rows, *names))
    rows = [(i, "1234567890 " * 5 if i % 3 else words(i, 9), None, "s") for i in range(3000)]
    mixing.mix_sources(docs(spark, rows)).count()
    blocks = [r["count"] for r in seen[0].groupBy(F.floor(F.col("_place") * 20)).count().collect()]
    assert len(blocks) == 20 and max(blocks) < 2 * 3000 / 20


def test_mixed_documents_keep_any_column(spark):
    rows = spark.createDataFrame([(i, f"text {i}", "s", 7, "x", "y") for i in range(9)],
                                 "doc_id long, text string, source string, _id int, copies string, `a.b` string")
    got = mixing.mixed_documents(rows)
    assert got.columns == rows.columns and sorted(map(tuple, got.collect())) == sorted(map(tuple, rows.collect()))


def test_pipeline_goes_on_from_its_last_complete_stage(spark, tmp_path, monkeypatch):
    import corpus_pipeline

    tables, folder = f"{tmp_path}/tables", f"{tmp_path}/run"
    rows = [(i, words(i % 80, 60), "en", f"s{i % 3}") for i in range(100)]
    docs(spark, rows).write.parquet(f"{tables}/documents.parquet")
    spark.createDataFrame([(i, 0) for i in range(50)], "doc_id long, toxic int").write.parquet(f"{tables}/labels.parquet")
    spark.createDataFrame([(1, words(5, 30))], "item_id long, text string").write.parquet(f"{tables}/benchmark.parquet")
    stages = list(corpus_pipeline.STAGES)

    def fails(*_):
        raise RuntimeError("stopped")

    monkeypatch.setattr(corpus_pipeline, "STAGES", [*stages[:3], ("mixing", fails), stages[4]])
    with pytest.raises(RuntimeError):
        corpus_pipeline.run(spark, tables, folder)
    monkeypatch.setattr(corpus_pipeline, "STAGES", [*((name, fails) for name, _ in stages[:3]), *stages[3:]])
    got = corpus_pipeline.run(spark, tables, folder).collect()
    assert {r.doc_id for r in got} <= set(range(80)) - {5} and all(0 <= r.shard < 40 for r in got)
    kept = spark.read.parquet(f"{folder}/3-decontamination")
    assert sorted(r.doc_id for r in kept.collect()) == [i for i in range(80) if i != 5]


def test_few_passages_with_the_most_edits_are_missed():
    r = random.Random(8)
    items = [(n, words(10_000 + n, 5 + n % 14, "q")) for n in range(2000)]
    edited = []
    for _, text in items:
        changed = text.split()
        for place in r.sample(range(len(changed)), len(changed) // 5):
            changed[place] = r.choice(["", "new", f"new {changed[place]}"])
        edited.append(" ".join(["before", *changed, "after"]))
    found = contamination.PassageFinder(items).find(edited)
    assert sum(i in {m["item_id"] for m in matches} for (i, _), matches in zip(items, found, strict=True)) >= 0.99 * len(items)
