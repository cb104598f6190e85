"""Licence notices in texts, found through a positional index of rare words.

Each notice is a short template with a key phrase that must stand word for word. A pass over the
corpus counts in how many documents every template word occurs; each key phrase is then looked
up by its rarest word only. An occurrence of that word at position p proposes that the template
starts at p minus the word's place in it. A proposal holds if the key phrase stands there; the
other words of the notice at their relative positions decide the score.

All of it is array expressions within a document's row: no shuffle except the word counts.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

WORD = r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+"
UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


@dataclass(frozen=True)
class Notice:
    """A licence's usual wording and the part of it that must stand word for word."""

    label: str
    words: str
    key: str
    base: bool = False


#: Wording of public licence notices, lower case without punctuation; base ones are counted by place.
NOTICES = (
    Notice("mit", "released under the mit license", "under the mit license", base=True),
    Notice("apache-2", "licensed under the apache license version 2 0", "apache license version 2", base=True),
    Notice("cc-by-nc", "licensed under cc by nc 4 0", "cc by nc", base=True),
    Notice("mit", "permission is hereby granted free of charge to any person obtaining a copy of this software",
           "permission is hereby granted free of charge"),
    Notice("bsd", "redistribution and use in source and binary forms with or without modification are permitted",
           "redistribution and use in source and binary forms"),
    Notice("gpl", "licensed under the gnu general public license", "gnu general public license"),
    Notice("lgpl", "licensed under the gnu lesser general public license", "gnu lesser general public license"),
    Notice("agpl", "licensed under the gnu affero general public license", "gnu affero general public license"),
    Notice("mpl-2", "subject to the terms of the mozilla public license v 2 0", "mozilla public license"),
    Notice("cc-by", "licensed under a creative commons attribution 4 0 international license",
           "creative commons attribution"),
    Notice("cc-by-sa", "licensed under cc by sa 4 0", "cc by sa"),
    Notice("cc0", "released under cc0 1 0 universal", "cc0 1 0"),
    Notice("unlicense", "this is free and unencumbered software released into the public domain",
           "free and unencumbered software"),
    Notice("all-rights-reserved", "all rights reserved", "all rights reserved"),
)


def words_of(text: Column) -> Column:
    """Words of a text with A-Z in lower case: runs of digits, letters a-z and non-ASCII characters."""
    return F.regexp_extract_all(F.translate(F.coalesce(text, F.lit("")), UPPER, LOWER), F.lit(WORD), F.lit(0))


def notice_idf(docs: DataFrame, notices: tuple[Notice, ...] = NOTICES) -> dict[str, float]:
    """Inverse document frequency over all documents of every word in the notices (a few dozen)."""
    vocabulary = sorted({w for n in notices for w in n.words.split()})
    held = F.array_distinct(F.filter(words_of(F.col("text")), lambda w: w.isin(vocabulary)))
    counts = dict(docs.select(F.explode(held).alias("word")).groupBy("word").count().collect())
    total = docs.count()
    return {w: math.log((total + 1) / (counts.get(w, 0) + 0.5)) for w in vocabulary}


def _literal(words: list[str]) -> Column:
    return F.array(*[F.lit(w) for w in words])


def _matches(notice: Notice, idf: dict[str, float]) -> Column:
    """(start, score, label, base) of every place where the notice's key phrase stands; start counts words from 0."""
    key, words = notice.key.split(), notice.words.split()
    rare = max(range(len(key)), key=lambda i: (idf[key[i]], -i))
    ahead = next(i for i in range(len(words)) if words[i:i + len(key)] == key)
    hits = F.filter("rare", lambda h: h["word"] == key[rare])
    starts = F.filter(F.transform(hits, lambda h: h["at"] - rare),
                      lambda s: (s >= 0) & (F.slice("words", F.greatest(s, F.lit(0)) + 1, len(key)) == _literal(key)))
    weight = sum(idf[w] for w in words) or 1.0

    def score(start: Column) -> Column:
        there = F.lit(0.0)
        for i, w in enumerate(words):
            at = start + (i - ahead)
            there = there + F.when((at >= 0) & (F.get("words", at) == w), idf[w]).otherwise(0.0)
        return F.least(there / weight, F.lit(1.0))

    return F.transform(starts, lambda s: F.struct(s.alias("start"), score(s).alias("score"),
                                                  F.lit(notice.label).alias("label"), F.lit(notice.base).alias("base")))


def scan_licenses(docs: DataFrame, notices: tuple[Notice, ...] = NOTICES) -> DataFrame:
    """Adds to documents (``text``, any others) the licence notices in them.

    n_words; n_base (places of base phrases), first_word and last_word (smallest and largest start
    of one, else null); base_labels and labels (distinct, sorted, comma-joined; empty if none);
    score (0 to 1: the IDF-weighted share of the best matching notice's words that stand in
    place). Null texts count as empty. Rows are judged on their own, so repeats agree.
    """
    made = {"words", "rare", "found", "base", "n_words", "n_base", "first_word", "last_word", "base_labels",
            "labels", "score"}
    docs = docs.drop(*made)
    idf = notice_idf(docs, notices)
    anchors = sorted({max(n.key.split(), key=lambda w: (idf[w], -n.key.split().index(w))) for n in notices})
    rare = F.filter(F.transform("words", lambda w, i: F.when(w.isin(anchors), F.struct(w.alias("word"), i.alias("at")))),
                    lambda h: h.isNotNull())
    found = F.flatten(F.array(*[_matches(n, idf) for n in notices]))
    none = F.expr("CAST(array() AS array<struct<start: int, score: double, label: string, base: boolean>>)")
    listed = docs.withColumn("words", words_of(F.col("text"))).withColumn("rare", rare)
    matched = listed.withColumn("found", F.when(F.size("rare") > 0, found).otherwise(none))
    base = F.filter("found", lambda m: m["base"])
    labels = lambda of: F.array_join(F.array_sort(F.array_distinct(F.transform(of, lambda m: m["label"]))), ",")
    starts = F.transform("base", lambda m: m["start"].cast("long"))
    return (matched.withColumn("base", base)
            .select(*docs.columns, F.size("words").cast("long").alias("n_words"),
                    F.size("base").cast("long").alias("n_base"),
                    F.array_min(starts).alias("first_word"), F.array_max(starts).alias("last_word"),
                    labels(F.col("base")).alias("base_labels"), labels(F.col("found")).alias("labels"),
                    F.coalesce(F.array_max(F.transform("found", lambda m: m["score"])), F.lit(0.0)).alias("score")))


def license_scan(spark: SparkSession, source_dir: str) -> DataFrame:
    """Licence notices of every document: doc_id, word and place counts, labels and score."""
    docs = spark.read.parquet(f"{source_dir}/documents.parquet")
    return scan_licenses(docs.select("doc_id", "text")).drop("text")
