"""Quality measures against plain counts, and the bounds on lost documents."""

import math
import random
import re

import pytest

from lakegraph.llm import quality

SCHEMA = "doc_id long, lang string, text string, kept string, n_lines int, source string"


def _plain(text):
    words = re.findall(r"[^\x20\x09-\x0D]+", text or "")
    lines = [x for x in (text or "").split("\n") if re.search(r"[^\x20\x09-\x0D]", x)]
    windows = [tuple(words[i:i + 8]) for i in range(len(words) - 7)]
    covered = {j for i, w in enumerate(windows) if windows.count(w) > 1 for j in range(i, i + 8)}
    return (len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text or "")), len(lines) - len(set(lines)), len(covered), len(lines))


def test_measures_match_plain_counts():
    rng = random.Random(1)
    texts = [None, "", " \n\t", "é" * 40, "a b c d e f g h " * 2, "a " * 9, "x y z\x0bw\x1fv\x85u", "a\n a\na\n\n\n a"]
    for _ in range(300):
        texts.append("".join(rng.choices(["a", "é", "#", " ", "\n", "b ", "\t", "<"], [4, 1, 1, 8, 1, 6, 1, .3], k=rng.randrange(150))))
    for text in texts:
        assert quality.measures(text) == _plain(text), text


def test_binomial_tail_is_exact():
    for n, p in ((12, 0.3), (40, 0.02), (40, 0.9)):
        for k in range(n + 1):
            exact = sum(math.comb(n, i) * p ** i * (1 - p) ** (n - i) for i in range(k + 1))
            assert quality.at_most(k, n, p) == pytest.approx(exact, rel=1e-9)


@pytest.fixture(scope="module")
def judged(spark):
    """Good and bad documents, made up for the test; one language has few labels, one has none."""
    rng = random.Random(8)
    rows, labels = [], []
    for i in range(9000):
        lang = ["en", "fr", None][i % 3] if i < 7500 else "de" if i < 7600 else "es"
        bad = rng.random() < 0.2
        words = ["".join(rng.choices("abcdefgh", k=rng.randrange(2, 9))) + ("#%" if bad or rng.random() < 0.01 else "") for _ in range(30)]
        rows.append((i, lang, " ".join(words), "old", -1, "s"))
        if i < 7600:
            labels.append((i, 1 - bad, 0))
    rows += [(9001, "en", None, "", 0, ""), (9002, "en", "", "", 0, ""), (9003, "en", "same words again " * 4000, "", 0, ""),
             (None, "en", rows[0][2], "", 0, ""), (0, "en", rows[0][2], "", 0, "")]
    docs, labels = spark.createDataFrame(rows, SCHEMA), spark.createDataFrame(labels + labels[:5], "doc_id long, quality int, toxic int")
    return docs, labels, {r.doc_id: r.quality for r in labels.collect()}, quality.judge_quality(docs, labels).collect()


def test_few_good_documents_are_lost_in_each_language(judged):
    _, _, labels, got = judged
    assert len(got) == 9005
    for lang in ("en", "fr", None):
        own = [r for r in got if r.lang == lang and r.doc_id in labels]
        lost = [not r.kept for r in own if labels[r.doc_id]]
        caught = [not r.kept for r in own if not labels[r.doc_id]]
        assert sum(lost) <= 0.02 * len(lost) and sum(caught) > 0.95 * len(caught), lang


def test_unproven_cutoffs_reject_nothing(judged):
    _, _, _, got = judged
    assert all(r.kept and not r.failed for r in got if r.lang in ("de", "es"))


def test_odd_rows_and_empty_tables(judged):
    docs, labels, _, got = judged
    rows = {r.doc_id: r for r in got}
    assert rows[9001].base_failed and rows[9002].n_words == 0 and not rows[9003].kept and rows[9003].n_repeat_words == 12000
    assert rows[None].kept == rows[0].kept and sum(r.doc_id == 0 for r in got) == 2
    assert quality.judge_quality(docs.where("doc_id < 0"), labels).collect() == []
    unlabelled = quality.judge_quality(docs.where("doc_id < 100"), labels.where("doc_id < 0"))
    assert all(r.kept and r.source == "s" for r in unlabelled.where("doc_id > 0").collect())
