"""Quality rules whose cutoffs are proven to reject few good documents.

Each rule measures a text, and rejects it above a cutoff. Cutoffs are chosen on labelled documents,
for each language by itself, from fixed levels. Going from lenient to strict, a cutoff is allowed
while an exact binomial test rules out that more than a stated share of the language's good documents
would be lost. The share is divided among the rules, and the error of the tests among all rules and
languages (Bonferroni); levels tested in this order need no further correction. So with a confidence
of 95%, no language loses more than 2% of its good documents, whatever the corpus looks like. Where
too few documents are labelled to prove that, a rule rejects nothing.
"""

from __future__ import annotations

import math

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lakegraph.llm.batches import add_columns
from lakegraph.sources.store import materialize

WINDOW = 8
MEASURES = "n_words long, word_chars long, n_symbols long, n_dup_lines long, n_repeat_words long, n_lines long"
# Shares that are low in good texts.
RULES = {
    "symbols": ("n_symbols", "n_words"),
    "repeated lines": ("n_dup_lines", "n_lines"),
    "repeated words": ("n_repeat_words", "n_words"),
    "long words": ("word_chars", "n_words"),
}


def repeated_words(words: list[bytes]) -> int:
    """Words that lie in an eight-word window found twice or more, the first one included."""
    numbers = {w: i for i, w in enumerate(dict.fromkeys(words))}
    if len(words) <= WINDOW or len(numbers) == len(words):
        return 0
    runs, width, count = np.fromiter(map(numbers.__getitem__, words), np.int64, len(words)), 1, len(numbers)
    while width < WINDOW:  # number the runs of two, four and eight words
        kinds, runs, uses = np.unique(runs[:-width] * count + runs[width:], return_inverse=True, return_counts=True)
        width, count = 2 * width, len(kinds)
        if count == len(runs):
            return 0
    starts = np.flatnonzero(uses[runs] > 1)
    edges = np.zeros(len(words) + 1, np.int64)
    np.add.at(edges, starts, 1)
    np.add.at(edges, starts + WINDOW, -1)
    return int(np.count_nonzero(edges.cumsum()))


def measures(text: str | None) -> tuple[int, ...]:
    """The values of MEASURES. Words are runs without ASCII white space; lines count if they hold a word."""
    data = (text or "").encode("utf-8", "surrogatepass")
    words = data.split()
    lines = [line for line in data.split(b"\n") if line.strip()]
    chars = len(text or "") - (len(data) - sum(map(len, words)))
    symbols = len(data) - len(data.translate(None, b"#*$%&|<>"))
    return len(words), chars, symbols, len(lines) - len(set(lines)), repeated_words(words), len(lines)


def at_most(k: int, n: int, p: float) -> float:
    """Probability of k successes or fewer in n trials that succeed with probability p."""
    if k >= n:
        return 1.0
    term = math.exp(math.lgamma(n + 1) - math.lgamma(k + 1) - math.lgamma(n - k + 1) + k * math.log(p) + (n - k) * math.log1p(-p))
    total = term
    while k and (term > total * 1e-17 or k > n * p):
        term *= k * (1 - p) / ((n - k + 1) * p)
        total, k = total + term, k - 1
    return min(total, 1.0)


def _level(rule: str) -> Column:
    """A rule's value on a scale of fixed steps of about 9%, finer below 0.01."""
    part, whole = RULES[rule]
    return F.floor(8 * F.log2(1 + 100 * F.coalesce(F.try_divide(part, whole), F.lit(0.0)))).cast("int")


def base_failed() -> Column:
    """Too short, or more than 30% of the words in repeated windows."""
    return (F.col("n_words") < 20) | (100 * F.col("n_repeat_words") > 30 * F.col("n_words"))


def cutoffs(measured: DataFrame, labels: DataFrame, stratum: str = "lang", loss: float = 0.02, error: float = 0.05) -> DataFrame:
    """``stratum``, ``rule``, ``cutoff`` (the highest level to keep), ``lost`` of ``good`` labelled documents.

    ``measured`` holds doc_id, the stratum and MEASURES; ``labels`` doc_id and ``quality`` (1: good).
    Documents that fail the base rules anyway aren't counted.
    """
    good = labels.where("doc_id IS NOT NULL").groupBy("doc_id").agg(F.min("quality").alias("q")).where("q = 1").select("doc_id")
    levels = F.explode(F.array(*[F.struct(F.lit(r).alias("rule"), _level(r).alias("level")) for r in RULES]))
    counts = (measured.where(~base_failed()).join(good, "doc_id").select(F.col(stratum).alias("stratum"), levels.alias("x"))
              .groupBy("stratum", "x.rule", "x.level").agg(F.count("*").alias("n")))
    strata = measured.select(stratum).distinct().count()
    share, bound = loss / len(RULES), error / len(RULES) / max(strata, 1)

    def choose(rows: pd.DataFrame) -> pd.DataFrame:
        rows = rows.sort_values("level", ascending=False)
        total, lost, best = int(rows.n.sum()), 0, None
        for level, n in zip(rows.level, rows.n):  # cutting at a level loses what lies above it
            if at_most(lost, total, share) > bound:
                break
            best, lost = (int(level), lost), lost + int(n)
        chosen = [(rows.stratum.iloc[0], rows.rule.iloc[0], *best, total)] if best else []
        return pd.DataFrame(chosen, columns=["stratum", "rule", "cutoff", "lost", "good"])

    return counts.groupBy("stratum", "rule").applyInPandas(choose, "stratum string, rule string, cutoff int, lost long, good long")


def judge_quality(docs: DataFrame, labels: DataFrame, stratum: str = "lang", loss: float = 0.02, error: float = 0.05) -> DataFrame:
    """Documents without their text, with MEASURES, ``base_failed``, ``failed`` (names of rules) and ``kept``.

    Columns of docs with these names are replaced. Null and empty texts have no words and fail. Rows
    that share an id are judged one by one; a null stratum is one of its own.
    """
    measured = materialize(add_columns(docs.withColumn("_stratum", F.col(stratum).cast("string")), MEASURES, lambda: measures)
                           .drop("text", "base_failed", "failed", "kept"), "quality-measures")
    chosen = cutoffs(measured, labels, "_stratum", loss, error).groupBy(F.col("stratum").alias("_of")).agg(
        F.map_from_entries(F.collect_list(F.struct("rule", "cutoff"))).alias("_cutoffs"))
    above = [F.when(_level(r) > F.try_element_at("_cutoffs", F.lit(r)), F.lit(r)) for r in RULES]
    failed = F.array_compact(F.array(*above))
    return (measured.join(chosen, F.col("_stratum").eqNullSafe(F.col("_of")), "left")
            .withColumn("base_failed", base_failed()).withColumn("failed", failed)
            .withColumn("kept", ~F.col("base_failed") & (F.size("failed") == 0)).drop("_stratum", "_of", "_cutoffs"))


def document_quality(spark: SparkSession, source_dir: str) -> DataFrame:
    """Measures and verdict of every document, with cutoffs from the labelled ones."""
    docs, labels = [spark.read.parquet(f"{source_dir}/{t}.parquet") for t in ("documents", "labels")]
    return judge_quality(docs.select("doc_id", "lang", "text"), labels).select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept", "failed")
