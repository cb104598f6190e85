"""Corpus operators against brute force, exact rules or held-out accuracy, on small made-up documents."""

import math
import random
import tracemalloc
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from lakegraph.llm.batches import add_columns, is_held_out
from lakegraph.llm import fingerprints, language, licenses, mixing, near_copies, near_vectors, perplexity, toxicity

DOCS = "doc_id long, text string, source string, count long"


def _words(rng, n, letters="abcdefgh"):
    return " ".join("".join(rng.choices(letters, k=rng.randrange(2, 7))) for _ in range(n))


@pytest.fixture(scope="module")
def rows():
    """Copies, edited copies, shared passages, repeated rows, nulls, signs only and one long text, made up for the test."""
    rng = random.Random(11)
    base, passage = _words(rng, 80), _words(rng, 30)
    out = [(i, _words(rng, rng.randrange(1, 60)), f"s{i % 4}", 1) for i in range(30)]
    out += [(100 + i, base.replace(" ", f" x{i} ", 1 + i % 4), "s1", 1) for i in range(10)]
    out += [(200 + i, f"{_words(rng, 20)} {passage} é{_words(rng, 9)}", "s2", 1) for i in range(8)]
    out += [(300, base, None, 1), (301, base, "s0", 1), (301, base, "s0", 1), (302, None, "s0", 1), (303, "", "s0", 1),
            (304, "?! --", "s0", 1), (None, base, "s0", 1), (305, _words(rng, 20_000), "s3", 1), (306, "one two", None, 1)]
    return out


@pytest.fixture(scope="module")
def docs(spark, rows):
    return spark.createDataFrame(rows, DOCS)


def test_near_copies_match_all_pairs(docs, rows):
    sets = {}
    for doc, text, *_ in rows:
        words = (text or "").lower().split()
        if doc is not None and words:
            sets[doc] = {tuple(words[i:i + 5]) for i in range(max(1, len(words) - 4))}
    part = {d: d for d in sets}
    changed = True
    while changed:
        changed = False
        for a in sets:
            for b in sets:
                if part[a] < part[b] and 100 * len(sets[a] & sets[b]) >= 75 * len(sets[a] | sets[b]):
                    part[b], changed = part[a], True
    got = near_copies.near_copies(docs).collect()
    assert len(got) == len(rows)
    for r in got:
        if r.doc_id is not None:
            assert (r.n_shingles, r.component_id) == (len(sets.get(r.doc_id, ())), part.get(r.doc_id, r.doc_id))
        assert r.kept == (r.doc_id == r.component_id)
    left = near_copies.without_near_copies(docs)
    assert left.columns == docs.columns
    assert sorted(r.doc_id for r in left.where("doc_id IS NOT NULL").collect()) == sorted(
        {r.doc_id for r in got if r.kept and r.doc_id is not None})


def test_mix_meets_targets_within_a_document_and_repeats_itself(docs, rows):
    mixed = mixing.mix_sources(docs)
    assert mixed.columns == [*docs.columns, "size", "source_size", "target", "copies"]
    got = mixed.collect()
    assert len(got) == len(rows) and sorted(map(str, got)) == sorted(map(str, mixing.mix_sources(docs).collect()))
    sums = {s: (sum(r.size * r.copies for r in got if r.source == s), t) for s, t in {(r.source, r.target) for r in got}}
    assert all(0 <= r.copies <= 3 for r in got)
    assert all(abs(taken - target) <= max(3, 0.05 * target) for s, (taken, target) in sums.items() if s != "s3"), sums
    assert abs(sum(t for _, t in sums.values()) - sum(r.size for r in got)) < 1


def test_mix_tilts_rates_by_length(spark):
    sizes = {"a": [2, 5, 50] * 200, "b": [4, 20, 90] * 300, "c": [3, 30] * 50}
    docs = spark.createDataFrame([(s, "w " * n) for s, all_sizes in sizes.items() for n in all_sizes], "source string, text string")
    got = mixing.mix_sources(docs).groupBy("source", "size").agg(F.sum("copies").alias("copies"), F.first("target").alias("target")).collect()
    for source, all_sizes in sizes.items():
        target = next(r.target for r in got if r.source == source)
        low, high = -10.0, 10.0
        for _ in range(100):
            beta = (low + high) / 2
            words = sum(n * min(3, math.exp(beta * n)) for n in all_sizes)
            low, high = (beta, high) if words < target else (low, beta)
        for r in got:
            if r.source == source:
                assert abs(r.copies - all_sizes.count(r.size) * min(3, math.exp(beta * r.size))) <= 3, (r, beta)


def test_licence_places_and_labels(spark):
    texts = ["Under the MIT License. under the mit-license", "Apache License, Version 2.0", "CC BY-NC", "mit under the license", None, ""]
    got = licenses.scan_licenses(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")).orderBy("doc_id").collect()
    assert [(r.n_words, r.n_base, r.first_word, r.last_word, r.base_labels) for r in got] == [
        (8, 2, 0, 4, "mit"), (5, 1, 0, 0, "apache-2"), (3, 1, 0, 0, "cc-by-nc"), (4, 0, None, None, ""), (0, 0, None, None, ""), (0, 0, None, None, "")]


def test_fingerprints_and_neighbours(docs, rows):
    got = fingerprints.add_fingerprints(docs, {"text": "prints"}).collect()
    by_text = {}
    for r in got:
        assert by_text.setdefault(r.text, r.prints) == r.prints and bool(r.prints) == bool(r.text)
    near = fingerprints.similar_documents(docs.where("doc_id IS NOT NULL")).collect()
    assert {(r.a, r.b) for r in near} >= {(300, 301)} and all(r.a < r.b and r.likeness >= 0.75 for r in near)
    following = fingerprints.with_next(docs.where("doc_id < 300")).orderBy(F.desc("doc_id")).collect()
    assert [r.next.text for r in following] == [r.text for r in [*following[1:], following[0]]]


def test_vectors_link_by_cosine(spark):
    rng = random.Random(4)
    base = [[rng.gauss(0, 1) for _ in range(32)] for _ in range(40)]
    near = [[x + rng.gauss(0, 0.05) for x in v] for v in base[:20]]
    odd = [None, [], [0.0] * 32, [float("nan")] * 32, [1.0, None]]
    vectors = [*base, *near, base[0], *odd]
    got = near_vectors.link_vectors(spark.createDataFrame(list(enumerate(vectors)), "vec_id long, embedding array<float>")).collect()
    links = {r.vec_id: (r.n_links, r.component_id) for r in got}
    assert len(got) == len(vectors) and links[0] == (2, 0) and links[60] == (2, 0)
    assert sum(links[40 + i] == (1 + (i == 0), i) for i in range(20)) >= 18
    assert all(links[61 + i] == (0, 61 + i) for i in range(5))


@pytest.mark.parametrize("size", [600, 10_000, 1_000_000])
def test_pairs_at_the_cosine_share_a_cap(size):
    rng = np.random.default_rng(size)
    a, b = rng.standard_normal((2, 3000, 64)) * np.repeat([3.0, 1.0], 32)  # most energy in one half
    a /= np.linalg.norm(a, axis=1, keepdims=True)
    b -= (a * b).sum(1, keepdims=True) * a
    b /= np.linalg.norm(b, axis=1, keepdims=True)
    caps = near_vectors.Caps.for_size(size, 64, 0.95)
    words, rotations = caps.codewords(), caps.rotations()
    (x, i), (y, j) = (caps.decode(v.astype(np.float32), words, rotations) for v in (a, 0.951 * a + (1 - 0.951 ** 2) ** 0.5 * b))
    met = sum(bool(np.intersect1d(x[i[k]:i[k + 1]], y[j[k]:j[k + 1]]).size) for k in range(3000))
    assert met >= 0.997 * 3000


def test_separate_pairs_are_linked(spark):
    rng = np.random.default_rng(3)
    a, b = rng.standard_normal((2, 2000, 64))
    a /= np.linalg.norm(a, axis=1, keepdims=True)
    b -= (a * b).sum(1, keepdims=True) * a
    b *= (1 - 0.955 ** 2) ** 0.5 / np.linalg.norm(b, axis=1, keepdims=True)
    vectors = [*enumerate(a.tolist()), *enumerate((0.955 * a + b).tolist(), 2000)]
    got = near_vectors.link_vectors(spark.createDataFrame(vectors, "vec_id long, embedding array<double>")).collect()
    assert sum((r.n_links, r.component_id) == (1, r.vec_id % 2000) for r in got) >= 0.997 * 4000


def test_language_toxicity_and_loss_difference_learn_from_labels(spark):
    # Two made-up languages with their own letters, and an invented insult in a third of the texts.
    rng = random.Random(8)
    rows = []
    for i in range(240):
        bad = i % 3 == 0
        words = _words(rng, 40, "abcdef" if i % 2 else "ghijkl").split()
        rows.append((i, " ".join(words[:20] + ["zorgul" + rng.choice("xyz")] * bad + words[20:]), "ab" if i % 2 else "gh", int(bad)))
    docs = spark.createDataFrame(rows + [(500, None, None, None), (501, "12 !", None, None)], "doc_id long, text string, lang string, toxic int")
    model = language.fit_languages(docs)
    got = language.identify_languages(docs, model).collect()
    assert all(r.lang_pred == (r.lang or "und") and 0 <= r.score <= 1 for r in got)
    lexicon = toxicity.fit_lexicon(docs, docs.select("doc_id", "toxic"))
    scored = toxicity.score_toxicity(docs, lexicon).collect()
    assert all((r.toxicity >= 0.3) == bool(r.toxic) for r in scored)
    assert toxicity.Lexicon({" idiot ": 4.0}).density("an 1D10T") > 0 == toxicity.Lexicon({" idiot ": 4.0}).density("idiot proof")
    words = perplexity.shared_vocabulary(docs, 50)
    good, rest = perplexity.bigram_counts(docs.withColumn("target", F.col("lang") == "ab"), words)
    assert good.sum() + rest.sum() == sum(len((r.text or "").split()) for r in docs.collect())


def test_documents_stay_where_no_language_is_named(spark):
    docs = spark.createDataFrame([(1, "some words", None), (2, "12 !", None), (3, None, None)], "doc_id long, text string, lang string")
    assert [r.doc_id for r in corpus_pipeline.known_language(spark, docs, "").collect()] == [1]


def test_loss_difference_matches_plain_counts(spark, rows):
    docs = spark.createDataFrame([(*r, r[0] % 3 == 0 if r[0] is not None else None, "kept") for r in rows],
                                 DOCS + ", target boolean, loss string")
    common = perplexity.shared_vocabulary(docs, 20)
    tables = perplexity.bigram_counts(docs, common)
    lost, number = [perplexity.losses(tables[1]), perplexity.losses(tables[0])], perplexity.Numbering(common)
    totals, uses, pairs = [Counter(), Counter()], [Counter(), Counter()], [Counter(), Counter()]  # background, target
    length = lambda w: min(len(w), perplexity.CLASSES)
    texts = [((r[1] or "").lower().split(), int(r[0] is not None and r[0] % 3 == 0)) for r in rows]
    for words, good in texts:
        uses[good].update(w for w in words if w not in common)
        totals[good].update(length(w) for w in words if w not in common)
        pairs[good].update(zip([None, *words], words))
    follows = [Counter(), Counter()]
    for m in (0, 1):
        for (u, _), n in pairs[m].items():
            follows[m][u] += n
    want = []
    for (doc, text, *_), (words, good) in zip(rows, texts):
        ids, own, own_pairs, loss = number(text), Counter(words), Counter(zip([None, *words], words)), 0
        own_first = Counter([None, *words[:-1]])
        for k, (u, w) in enumerate(zip([None, *words], words)):
            chance = [math.exp(-lost[m][ids[k], ids[k + 1]]) for m in (0, 1)]
            if w not in common and uses[0][w] + uses[1][w] > own[w]:
                n = length(w)
                rest = 0.5 * (uses[0][w] + uses[1][w]) / (totals[0][n] + totals[1][n])
                chance = [chance[m] * (0.5 * (uses[m][w] - own[w] * (m == good)) / max(1, totals[m][n]) + rest) for m in (0, 1)]
            both = [pairs[m][u, w] - own_pairs[u, w] * (m == good) for m in (0, 1)]
            if sum(both) and (w not in common or u not in (None, *common)):
                first = [follows[m][u] - own_first[u] * (m == good) if u in (None, *common)
                         else uses[m][u] - own[u] * (m == good) for m in (0, 1)]
                pooled, trust = sum(both) / sum(first), 0.7 * sum(first) / (sum(first) + 5)
                chance = [trust * 0.5 * ((both[m] / first[m] if first[m] else pooled) + pooled) + (1 - trust) * chance[m] for m in (0, 1)]
            loss += math.log(chance[0]) - math.log(chance[1])
        want.append((doc or -1, len(words), loss / max(1, len(words))))
    got = perplexity.compare_models(docs, 20)
    assert got.columns == ["doc_id", "source", "count", "target", "loss", "n_words", "loss_difference"]
    found = sorted((r.doc_id or -1, r.n_words, r.loss_difference) for r in got.where("loss = 'kept'").collect())
    assert [f[:2] for f in found] == [w[:2] for w in sorted(want)]
    assert [f[2] for f in found] == pytest.approx([w[2] for w in sorted(want)], abs=1e-5)
    assert perplexity.compare_models(docs.limit(0)).count() == 0


def test_added_columns_are_passed_on_before_a_batch_ends(spark):
    class Made(str):
        held = 0

        def __del__(self):
            Made.held -= 1

    def make():
        def row(text):
            Made.held += 1
            return Made.held, Made(text)

        return row

    docs = spark.range(0, 5000, 1, 1).select(F.col("id").cast("string").alias("text"))
    got = add_columns(docs, "held long, copy string", make)
    assert got.where("copy = text").count() == 5000
    assert got.agg(F.max("held")).first()[0] <= 2000


def test_compared_documents_are_computed_once(spark):
    computed = spark.sparkContext.accumulator(0)

    def count(batches):
        for batch in batches:
            computed.add(batch.num_rows)
            yield batch

    rows = [(i, f"plain words and number {i % 7}", i % 2 == 1) for i in range(60)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, target boolean")
    assert perplexity.compare_models(docs.mapInArrow(count, docs.schema), 5).count() == 60
    assert computed.value == 60


def test_order_of_rare_words_tells_target_from_background(spark):
    # Made-up words of one length; the target has them in one order, the background in the other.
    rows = [(i, "common " * 9 + ("zebra quilt" if i % 2 else "quilt zebra"), i % 2 == 1) for i in range(40)]
    got = perplexity.compare_models(spark.createDataFrame(rows, "doc_id long, text string, target boolean"), 1).collect()
    assert all((r.loss_difference < -0.01) if r.target else (r.loss_difference > 0.01) for r in got)


def test_cuts_leave_whole_characters_and_the_marks_of_the_text(spark):
    """The texts are made up for the test: the passages start and end inside two-byte characters."""
    passage = "x" * 60
    docs = spark.createDataFrame([(1, f"é{passage}é"), (2, f"a\ufffdb é{passage}é c"), (3, f"\ufffdĩ{passage}ê d")], "doc_id long, text string")
    got = {r.doc_id: r.text for r in corpus_pipeline.first_of_each_passage(spark, docs.withColumn("n_chars", F.lit(0)), "").collect()}
    assert got == {1: f"é{passage}é", 2: "a\ufffdb  c", 3: "\ufffd d"}


def test_vectors_of_each_length_match_all_pairs(spark):
    """Vectors of three lengths, made up for the test, some with a close neighbour or an exact copy."""
    rng = np.random.default_rng(3)
    rows = []
    for d, n in ((8, 60), (12, 40), (3, 2)):
        base = rng.normal(size=(n, d))
        rows += [*base, *(base[:n // 2] + rng.normal(scale=0.08, size=(n // 2, d))), base[0]]
    docs = spark.createDataFrame([(i, [float(x) for x in v]) for i, v in enumerate(rows)], "vec_id long, embedding array<double>")
    near = lambda a, b: len(a) == len(b) and a @ b / np.linalg.norm(a) / np.linalg.norm(b) >= 0.95
    expected = {i: sum(near(a, b) for b in rows) - 1 for i, a in enumerate(rows)}
    got = {r.vec_id: r.n_links for r in near_vectors.link_vectors(docs).collect()}
    assert sum(expected.values()) > 100 and got == expected


def test_held_out_texts_teach_no_language(spark):
    """Texts made up for the test: only those of held-out documents, and of documents without a language, differ."""
    rows = [(i, f"{'abc def' if i % 2 else 'xyz uvw'} {i}", "ab" if i % 2 else "xy") for i in range(60)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    other = docs.withColumn("text", F.when(is_held_out(), "something else entirely").otherwise(F.col("text"))).unionByName(
        docs.select("doc_id", F.lit("no language").alias("text"), F.lit(None).cast("string").alias("lang")))
    first, second = language.fit_languages(docs), language.fit_languages(other)
    assert first.languages == second.languages and np.array_equal(first.weights, second.weights) and np.array_equal(first.bias, second.bias)
