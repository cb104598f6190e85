"""Prepare a text corpus for training: from raw documents to token ids, stage by stage.

Each stage takes (spark, docs, source_dir) and returns the documents it leaves; ``run`` writes each
result as Parquet on shared storage and reads it again for the next stage, so a lost executor never
costs more than the stage at work.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lakegraph.llm.language import fit_languages, identify_languages
from lakegraph.llm.mixing import mix_sources
from lakegraph.llm.near_copies import without_near_copies
from lakegraph.llm.pieces import encode_documents
from lakegraph.llm.repeats import without_repeats
from lakegraph.sources.store import materialize


def known_language(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """Drop documents without letters and those whose likeliest language gets less than half the probability.

    Where no document names a language to learn from, all with letters stay.
    """
    model = fit_languages(docs)
    if not model.languages:
        return docs.where(F.col("text").rlike(r"\p{L}"))
    judged = identify_languages(docs, model)
    return judged.where("lang_pred <> 'und' AND score >= 0.5").select(*docs.columns)


def one_of_each_group(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """Keep one document of each group of near-copies."""
    return without_near_copies(docs)


def first_of_each_passage(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """Cut passages that an earlier document holds; a document of which nothing is left goes."""
    cut = without_repeats(docs, whole_characters=True)
    text = F.when(F.col("n_removed") > 0, F.col("kept_bytes").cast("string")).otherwise(F.col("text"))
    return (cut.withColumn("text", text).withColumn("n_chars", F.length("text").cast("long"))
            .where("n_removed = 0 OR trim(text) <> ''").select(*docs.columns))


def mixed_sources(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """Repeat and leave out documents so that each source meets its target share of words."""
    mix = mix_sources(docs).where("copies > 0")
    return mix.withColumn("copy", F.explode(F.sequence(F.lit(1), F.col("copies").cast("int")))).select(*docs.columns)


def token_ids(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """Token ids of each document, with its id, language and source."""
    coded = encode_documents(docs, os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"))
    return coded.select("doc_id", "lang", "source", F.size("ids").cast("long").alias("n_tokens"), "ids")


STAGES = [
    ("language", known_language),
    ("near-copies", one_of_each_group),
    ("repeated passages", first_of_each_passage),
    ("source mix", mixed_sources),
    ("tokens", token_ids),
]


def run(spark: SparkSession, source_dir: str) -> DataFrame:
    """All stages over ``documents``: the token ids of the prepared corpus."""
    docs = spark.read.parquet(f"{source_dir}/documents.parquet")
    for name, stage in STAGES:
        docs = materialize(stage(spark, docs, source_dir), f"corpus-{name.replace(' ', '-')}")
    return docs
