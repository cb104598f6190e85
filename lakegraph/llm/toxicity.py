"""Toxicity from a weighted lexicon, matched by Aho-Corasick on folded text.

Texts are folded first: lower case, homoglyphs of other scripts and digit or sign substitutions
become plain letters, so ``1d10t`` reads ``idiot``. The lexicon holds words and word beginnings
with a weight each, learned as log-odds from labelled documents. One automaton finds all of them
in one pass; hits inside exception phrases don't count. A document's weight, normalised by its
length, becomes a probability through a logistic curve fitted on the same labelled sample.
"""

from __future__ import annotations

import math
import re
from dataclasses import dataclass, field

import ahocorasick
import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lakegraph.llm.batches import add_columns, is_held_out, task_totals
from lakegraph.sources.store import materialize

#: Letters of other scripts that look Latin, and digits and signs that stand for letters, each with its letter.
LOOKALIKE = "аaеeоoрpсcуyхxіiјjѕsԁdɡgһhոnνvαaοoρpτtκk0o1i3e4a5s7t@a$s"
FOLD = str.maketrans(dict(zip(LOOKALIKE[::2], LOOKALIKE[1::2])))
#: Harmless phrases around words that are insults elsewhere.
EXCEPTIONS = ("idiot proof", "trash can", "trash bin", "trash bag", "clown fish", "pond scum", "scum filter",
              "stupid simple", "sore loser rule")
#: Common insults, which count even where no labelled document holds them.
INSULTS = ("idiot", "idiots", "moron", "morons", "imbecile", "stupid", "dumb", "scum", "filth", "pathetic", "worthless",
           "loser", "losers", "disgusting", "bastard", "jerk", "dummkopf", "arschloch", "abschaum", "idiota", "estupido",
           "imbecil", "connard", "salaud", "cretin", "abruti")
LETTERS = re.compile(r"[^\W_]+")
BEGINNINGS = (5, 6, 7, 8)


def folded(text: str | None) -> str:
    """A text's words in folded form, each between single spaces."""
    return f" {' '.join(LETTERS.findall((text or '').lower().translate(FOLD)))} "


@dataclass
class Lexicon:
    """Patterns with weights (a leading space anchors them at a word's start) and the logistic curve."""

    weights: dict[str, float]
    slope: float = 4.0
    middle: float = 0.5
    exceptions: tuple[str, ...] = EXCEPTIONS
    _found: ahocorasick.Automaton = field(default=None, repr=False)

    def density(self, text: str | None) -> float:
        """Weight of all hits outside exception phrases, normalised by text length."""
        if self._found is None:
            self._found = ahocorasick.Automaton()
            for p in self.exceptions:
                self._found.add_word(f" {p} ", (len(p) + 2, 0.0))
            for p, w in self.weights.items():
                self._found.add_word(p, (len(p), w))
            self._found.make_automaton()
        if not len(self._found):
            return 0.0
        plain = folded(text)
        hits, spared = {}, []
        for end, (n, w) in self._found.iter(plain):
            start = end - n + 1
            if w:
                hits[start] = max(hits.get(start, 0.0), w)  # the strongest pattern of a word counts
            else:
                spared.append((start, end))
        total = sum(w for s, w in hits.items() if not any(a <= s < b for a, b in spared))
        return math.log1p(total) / math.log2(8 + len(plain) / 1000)

    def score(self, text: str | None) -> float:
        return 1 / (1 + math.exp(-max(-50.0, min(50.0, self.slope * (self.density(text) - self.middle)))))


def fit_lexicon(docs: DataFrame, labels: DataFrame, per_class: int = 5000, min_documents: int = 4,
                most: int = 20_000) -> Lexicon:
    """Learn patterns, weights and curve from labelled documents that are not held out.

    docs: ``doc_id``, ``text``; labels: ``doc_id``, ``toxic``. The fit uses a hashed sample of
    about ``per_class`` documents of each label, one of those that share their longest line, as
    copies would make any of their words telling. A pattern needs ``min_documents`` toxic ones,
    strong odds and a likelihood ratio beyond chance; the ``most`` strongest join the common
    insults. Without examples of both labels those are the whole lexicon.
    """
    common = {f" {w} ": 4.0 for w in INSULTS}
    marks = labels.where("toxic IS NOT NULL").groupBy("doc_id").agg(F.max("toxic").alias("toxic"))
    marks = marks.where(~is_held_out())
    counts = {r.toxic: r.n for r in marks.groupBy("toxic").agg(F.count("*").alias("n")).collect()}
    if not counts.get(1) or not counts.get(0):
        return Lexicon(common)
    unit = F.pmod(F.xxhash64("doc_id"), F.lit(1_000_003)) / F.lit(1_000_003.0)
    sample = marks.where(unit < F.when(F.col("toxic") == 1, per_class / counts[1]).otherwise(per_class / counts[0]))
    lines = F.transform(F.split(F.coalesce("text", F.lit("")), "\n"), lambda x: F.struct(F.length(x), x))
    sample = (docs.select("doc_id", "text").join(F.broadcast(sample), "doc_id")  # about 2 * per_class ids
              .withColumn("line", F.array_max(lines)).groupBy("toxic", "line").agg(F.min("text").alias("text")))
    sample = materialize(sample.select("toxic", "text"), "toxicity-sample")

    def make():
        gathered: dict[tuple[str, int], int] = {}

        def take(toxic, text):
            words = set(folded(text).split())
            for p in {f" {w} " for w in words} | {f" {w[:n]}" for n in BEGINNINGS for w in words if len(w) >= n} | {""}:
                gathered[p, toxic] = gathered.get((p, toxic), 0) + 1
            return len(gathered)

        def hand_over():
            out = dict(gathered)
            gathered.clear()
            return out

        return take, hand_over

    held = (task_totals(sample.select("toxic", "text"), "pattern string, toxic int", make)
            .groupBy("pattern").agg(F.sum(F.when(F.col("toxic") == 1, F.col("n")).otherwise(0)).alias("bad"),
                                    F.sum(F.when(F.col("toxic") == 0, F.col("n")).otherwise(0)).alias("good")))
    total = held.where("pattern = ''").first()
    odds = F.log((F.col("bad") + 0.1) / (total.bad + 1.0)) - F.log((F.col("good") + 0.5) / (total.good + 1.0))
    chance = total.bad / (total.bad + total.good)
    ratio = F.expr(f"bad * ln(bad / ((bad + good) * {chance})) + "
                   f"if(good = 0, 0, good * ln(good / ((bad + good) * {1 - chance})))")
    found = (held.where(f"pattern <> '' AND bad >= {min_documents}").withColumn("odds", odds)
             .where(ratio > 12).where("odds > 2")
             .orderBy(F.desc("odds"), "pattern").limit(most).collect())
    strong = {r.pattern: r.odds for r in found}
    # A longer pattern adds nothing where a beginning of it is as telling.
    kept = {p: w for p, w in strong.items() if not any(strong.get(p[:n + 1], 0) >= w for n in BEGINNINGS if n + 1 < len(p))}
    lexicon = Lexicon(common | kept)
    rows = add_columns(sample, "density double", lambda: lambda text: (lexicon.density(text),)).select("density", "toxic").collect()
    return fit_curve(lexicon, np.array([r.density for r in rows]), np.array([r.toxic for r in rows], float))


def fit_curve(lexicon: Lexicon, density: np.ndarray, toxic: np.ndarray) -> Lexicon:
    """Logistic curve over densities by Newton steps, clean documents weighing three times the toxic ones, with a small ridge."""
    weight = np.where(toxic == 1, 0.25 / max(1, toxic.sum()), 0.75 / max(1, (1 - toxic).sum()))
    x, beta = np.stack([density, np.ones_like(density)], 1), np.zeros(2)
    for _ in range(50):
        p = 1 / (1 + np.exp(-x @ beta))
        gradient = x.T @ (weight * (toxic - p)) - 1e-4 * beta
        step = np.linalg.solve((x * (weight * p * (1 - p))[:, None]).T @ x + 1e-4 * np.eye(2), gradient)
        beta += step
        if np.abs(step).max() < 1e-8:
            break
    if beta[0] > 1e-6:
        lexicon.slope, lexicon.middle = float(beta[0]), float(-beta[1] / beta[0])
    return lexicon


def score_toxicity(docs: DataFrame, lexicon: Lexicon) -> DataFrame:
    """Adds ``toxicity`` (0 to 1) to documents (``text``, any others); only the text counts, null as empty."""
    words, slope, middle, spared = lexicon.weights, lexicon.slope, lexicon.middle, lexicon.exceptions

    def make():
        own = Lexicon(words, slope, middle, spared)
        return lambda text: (own.score(text),)

    return add_columns(docs, "toxicity double", make)


def toxicity_scores(spark: SparkSession, source_dir: str, threshold: float = 0.3) -> DataFrame:
    """Toxicity of every document, learned from labels of the documents that are not held out."""
    docs = spark.read.parquet(f"{source_dir}/documents.parquet").select("doc_id", "text")
    lexicon = fit_lexicon(docs, spark.read.parquet(f"{source_dir}/labels.parquet"))
    return score_toxicity(docs, lexicon).select(
        "doc_id", is_held_out().alias("held_out"), F.col("toxicity").alias("score"),
        (F.col("toxicity") >= threshold).cast("int").alias("predicted"))
