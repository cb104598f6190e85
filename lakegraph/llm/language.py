"""Language identification: sparse multinomial logistic regression on TF-IDF character n-grams.

Texts become relative frequencies of character 1- to 3-grams, hashed into a fixed number of slots
and weighted by inverse document frequency over the whole corpus. Follow-the-regularised-leader
with an elastic-net penalty learns one weight per slot and language, most of them exactly zero.
A temperature fitted on texts kept out of that training then calibrates the probabilities.

The model is a fixed-size table, so scoring a corpus is one pass without a shuffle.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lakegraph.llm.batches import add_columns, is_held_out, task_totals

SLOTS = 1 << 16
CHUNK = 1 << 18
ODD = (np.uint32(2654435761), np.uint32(2246822519), np.uint32(3266489917))


def gram_slots(text: str):
    """Slots of the character 1- to 3-grams of a text in lower case, in bounded chunks."""
    for start in range(0, len(text), CHUNK):
        part = text[max(0, start - 2):start + CHUNK].lower()
        c = np.frombuffer(part.encode("utf-32-le", "surrogatepass"), np.uint32)
        for n in (1, 2, 3):
            if len(c) >= n:
                h = np.full(len(c) - n + 1, n, np.uint32)
                for k in range(n):
                    h = (h ^ c[k:len(c) - n + 1 + k]) * ODD[k]
                    h ^= h >> np.uint32(15)
                yield h & np.uint32(SLOTS - 1)


def term_frequencies(text: str) -> tuple[np.ndarray, np.ndarray]:
    """Distinct slots of a text and their shares of all its n-grams."""
    counts = np.zeros(SLOTS, np.int64)
    for slots in gram_slots(text):
        counts += np.bincount(slots, minlength=SLOTS)
    held = np.flatnonzero(counts)
    return held, counts[held] / max(1, counts.sum())


def document_frequencies(docs: DataFrame) -> np.ndarray:
    """Number of documents that hold each slot; the last entry counts all documents."""
    def make():
        held, total = np.zeros(SLOTS + 1, np.int64), [0]

        def take(text):
            seen = np.zeros(SLOTS, bool)
            for slots in gram_slots(text or ""):
                seen[slots] = True
            held[:SLOTS] += seen
            held[SLOTS] += 1
            return 0

        def hand_over():
            at = np.flatnonzero(held)
            return {(int(i),): int(n) for i, n in zip(at, held[at])}

        return take, hand_over

    out = np.zeros(SLOTS + 1)
    for r in task_totals(docs.select("text"), "slot int", make).collect():  # one row a slot at most
        out[r.slot] = r.n
    return out


@dataclass
class LanguageModel:
    """Weights (slot x language) that include the inverse document frequencies, biases and a temperature."""

    languages: list[str]
    weights: np.ndarray
    bias: np.ndarray
    temperature: float = 1.0

    def predict(self, text: str | None) -> tuple[str, float]:
        """The likeliest language and its probability; ``und`` and 0 for a text without letters."""
        if not self.languages or not text or not any(map(str.isalpha, text)):
            return "und", 0.0
        total, n = np.zeros(len(self.languages)), 0
        for slots in gram_slots(text):
            total += self.weights[slots].sum(0, dtype=np.float64)
            n += len(slots)
        p = softmax((total / n + self.bias) / self.temperature)
        best = int(p.argmax())
        return self.languages[best], float(p[best])


def softmax(z: np.ndarray) -> np.ndarray:
    e = np.exp(z - z.max())
    return e / e.sum()


def train(examples: list[tuple[np.ndarray, np.ndarray, int]], languages: list[str], idf: np.ndarray, epochs: int = 8,
          rate: float = 0.5, l1: float = 0.02, l2: float = 0.05) -> LanguageModel:
    """Follow the regularised leader over the examples (slots, frequencies, language index).

    Every fifth example is kept out of the updates and fits the temperature.
    """
    k = len(languages)
    z, n = np.zeros((SLOTS + 1, k)), np.zeros((SLOTS + 1, k))

    def weights(at):
        zs = z[at]
        return np.where(np.abs(zs) <= l1, 0.0, (np.sign(zs) * l1 - zs) / ((1.0 + np.sqrt(n[at])) / rate + l2))

    rows = []
    for slots, share, y in examples:
        x = share * idf[slots]
        x = np.append(x / (np.linalg.norm(x) or 1.0), 1.0)
        rows.append((np.append(slots, SLOTS), x, np.append(share, 1.0), y))
    fit, kept = [r for i, r in enumerate(rows) if i % 5], rows[::5]
    for epoch in range(epochs):
        for i in np.random.default_rng(epoch).permutation(len(fit)):
            at, x, _, y = fit[i]
            w = weights(at)
            g = np.outer(x, softmax(x @ w) - np.eye(k)[y])
            z[at] += g - (np.sqrt(n[at] + g * g) - np.sqrt(n[at])) / rate * w
            n[at] += g * g
    w = weights(slice(None))
    # Scoring sums raw frequencies, so the usual length of a TF-IDF vector goes into the table.
    norm = np.median([np.linalg.norm(share[:-1] * idf[at[:-1]]) for at, _, share, _ in rows]) if rows else 1.0
    table = (w[:-1] * idf[:, None] / (norm or 1.0)).astype(np.float32)
    logits = [(share[:-1] @ table[at[:-1]] + w[-1], y) for at, _, share, y in kept or rows]
    scales = np.geomspace(0.02, 5, 60)
    loss = [sum(-np.log(max(softmax(l / t)[y], 1e-12)) for l, y in logits) for t in scales]
    return LanguageModel(languages, table, w[-1], float(scales[int(np.argmin(loss))]) if rows else 1.0)


def fit_languages(docs: DataFrame, per_language: int = 400) -> LanguageModel:
    """Learn from documents (``doc_id``, ``text``, ``lang``) that are not held out.

    Document frequencies cover all of them that name a language. The classifier itself is fitted on a hashed sample
    of about ``per_language`` texts of each language, which bounds what the driver holds.
    """
    usable = docs.where(F.col("lang").isNotNull() & F.col("text").isNotNull() & ~is_held_out())
    frequency = document_frequencies(usable)
    idf = np.log((frequency[-1] + 1) / (frequency[:-1] + 1)) + 1.0
    counts = {r.lang: r.n for r in usable.groupBy("lang").agg(F.count("*").alias("n")).collect()}
    languages = sorted(counts)
    if not languages:
        return LanguageModel([], np.zeros((SLOTS, 0), np.float32), np.zeros(0))
    share = F.create_map(*[F.lit(v) for k in languages for v in (k, min(1.0, per_language / counts[k]))])
    unit = F.pmod(F.xxhash64("doc_id", "text"), F.lit(1_000_003)) / F.lit(1_000_003.0)

    def features():
        def row(text):
            slots, shares = term_frequencies(text)
            return slots, shares

        return row

    sample = add_columns(usable.where(unit < F.try_element_at(share, F.col("lang"))).select("doc_id", "lang", "text"),
                         "slots array<int>, shares array<double>", features)
    rows = sorted(sample.select("doc_id", "lang", "slots", "shares").toArrow().to_pylist(),
                  key=lambda r: (r["doc_id"] is None, r["doc_id"], len(r["slots"])))
    return train([(np.array(r["slots"], np.int64), np.array(r["shares"]), languages.index(r["lang"])) for r in rows],
                 languages, idf)


def identify_languages(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """Adds ``lang_pred`` and ``score`` to documents (``text``, any others); only the text counts.

    Null texts and texts without letters get ``und`` and 0. The model travels with the tasks; its
    size is fixed by the slots and the number of languages.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)
    return add_columns(docs, "lang_pred string, score double", lambda: shared.value.predict)


def language_predictions(spark: SparkSession, source_dir: str) -> DataFrame:
    """Predicted language of every document, learned from the documents that are not held out."""
    docs = spark.read.parquet(f"{source_dir}/documents.parquet")
    model = fit_languages(docs.select("doc_id", "text", "lang"))
    return (identify_languages(docs.select("doc_id", "text"), model)
            .select("doc_id", is_held_out().alias("held_out"), "lang_pred", "score"))
