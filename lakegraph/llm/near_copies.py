"""Groups of near-copies among documents: minwise signatures and a multi-index Hamming join.

A document is the set of its five-word shingles. Its signature holds, for each of 40 hash orders,
16 bits of the smallest shingle; two signatures differ in about as large a share of places as the
sets do. The signatures are cut into ten chunks of four places. By the pigeonhole principle two
signatures that differ in at most 19 places have a chunk with at most one difference, so the join
enumerates that difference: each chunk gives one key per place left out. Pairs farther apart are
usually found too; at a similarity of 0.75 about one pair in a million shares no key.

Only components are wanted, so a key's documents are first compared with one of them alone, its
pivot, and not with each other. Keys of one group fall to a few different pivots, which joins most
of it at once. Documents of keys that still span several components then meet only where they share
one of their rarest shingles, as similar sets must: a passage that thousands of documents share
makes no pairs. There too each meets a few others first, and all others only if these leave them in
different components. Every link is confirmed on the whole sets.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from lakegraph.llm.batches import add_columns, in_slices, releasing
from lakegraph.operators.components import component_stars
from lakegraph.sources.store import materialize

WORDS = 5
PLACES, CHUNK = 40, 4
FARTHEST = 24
_rng = np.random.default_rng(20)
ORDERS = _rng.integers(0, 1 << 63, (2, PLACES, 1), np.uint64) * np.uint64(2) + np.uint64(1)
MIXERS = _rng.integers(0, 1 << 63, 8, np.uint64) * np.uint64(2) + np.uint64(1)


def mixed(x: np.ndarray) -> np.ndarray:
    x = (x ^ (x >> np.uint64(31))) * MIXERS[6]
    return x ^ (x >> np.uint64(29))


class WordHashes(dict):
    """64-bit hashes of words, remembered up to a bound."""

    def __missing__(self, word: bytes) -> int:
        if len(self) > 300_000:
            self.clear()
        h = self[word] = xxhash.xxh3_64_intdigest(word)
        return h


def shingles(text: str | None, hashes: WordHashes) -> np.ndarray:
    """Sorted distinct hashes of a text's five-word shingles; a shorter text is one shingle as a whole.

    Words are runs without ASCII white space, A-Z in lower case.
    """
    words = (text or "").encode("utf-8", "surrogatepass").lower().split()
    ids = np.fromiter(map(hashes.__getitem__, words), np.uint64, len(words))
    if not len(ids):
        return ids
    n = min(WORDS, len(ids))
    sums = np.full(len(ids) - n + 1, n, np.uint64)
    for k in range(n):
        sums = sums * MIXERS[5] + mixed(ids[k:len(ids) - n + 1 + k] * MIXERS[k])
    return np.unique(mixed(sums))


def signature(sets: np.ndarray) -> np.ndarray:
    """16 bits of the smallest shingle in each hash order."""
    least = np.full((PLACES, 1), np.iinfo(np.uint64).max)
    for start in range(0, len(sets), 4096):
        least = np.minimum(least, ((sets[start:start + 4096] ^ ORDERS[0]) * ORDERS[1]).min(1, keepdims=True))
    return mixed(least[:, 0]) & np.uint64(0xFFFF)


def keys(sig: np.ndarray) -> np.ndarray:
    """One key for each place of each chunk: the chunk's number, the place left out and the other places."""
    chunks = sig.reshape(-1, CHUNK)
    out = []
    for skip in range(CHUNK):
        key = np.arange(len(chunks), dtype=np.uint64) * np.uint64(CHUNK) + np.uint64(skip)
        for place in range(CHUNK):
            if place != skip:
                key = (key << np.uint64(16)) | chunks[:, place]
        out.append(key)
    return mixed(np.concatenate(out)).view(np.int64)


def signed(docs: DataFrame) -> DataFrame:
    """Adds ``n_shingles``, ``set_id`` (null if empty) and ``places`` (the signature) to documents."""
    def make():
        hashes = WordHashes()

        def row(text):
            s = shingles(text, hashes)
            if not len(s):
                return 0, None, None
            return len(s), xxhash.xxh3_128_digest(s.tobytes()), signature(s).astype(np.uint16).view(np.int16)

        return row

    return add_columns(docs, "n_shingles long, set_id binary, places array<short>", make)


def _confirmed(pairs: DataFrame, texts: DataFrame, percent: int) -> DataFrame:
    """The pairs (``a``, ``b``) whose whole shingle sets reach the similarity."""
    both = (pairs.join(texts.selectExpr("doc_id AS b", "text AS text_b"), "b")
            .join(texts.selectExpr("doc_id AS a", "text AS text_a"), "a").select("a", "b", "text_a", "text_b"))

    @releasing
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hashes, last, own = WordHashes(), None, None
        for batch in batches:
            good = []
            for text_a, text_b in zip(batch.column(2), batch.column(3)):
                if (text := text_a.as_py()) != last:  # rows of one document follow each other
                    last, own = text, shingles(text, hashes)
                other = shingles(text_b.as_py(), hashes)
                same = len(np.intersect1d(own, other, assume_unique=True))
                good.append(bool(same) and 100 * same >= percent * (len(own) + len(other) - same))
            yield batch.select([0, 1]).filter(pa.array(good, pa.bool_()))

    return both.mapInArrow(run, both.select("a", "b").schema)


def _near(pairs: DataFrame, signs: DataFrame, percent: int) -> DataFrame:
    """Distinct pairs whose sizes allow the similarity and whose signatures aren't too far apart."""
    sized = (pairs.distinct().join(signs.selectExpr("doc_id AS a", "n_shingles AS na", "places AS pa"), "a")
             .join(signs.selectExpr("doc_id AS b", "n_shingles AS nb", "places AS pb"), "b"))
    differ = F.size(F.filter(F.zip_with("pa", "pb", lambda x, y: x != y), lambda d: d))
    return sized.where((100 * F.least("na", "nb") >= percent * F.greatest("na", "nb")) & (differ <= FARTHEST)).select("a", "b")


@releasing
def _key_rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in in_slices(batches):
        made = [keys(np.array(p.as_py(), np.int16).view(np.uint16).astype(np.uint64)) for p in batch.column(1)]
        ids = np.repeat(batch.column(0).to_numpy(), [len(k) for k in made])
        yield pa.RecordBatch.from_arrays([pa.array(np.concatenate([*made, np.zeros(0, np.int64)])), pa.array(ids)],
                                         ["key", "doc_id"])


def _between_parts(members: DataFrame, parts: DataFrame) -> DataFrame:
    """Members (``key``, ``node``) with their component as ``part``, of keys that span several components."""
    placed = materialize(members.select("key", "node").join(parts, "node", "left")
                         .select("key", "node", F.coalesce("component", "node").alias("part")), "near-parts")
    apart = placed.groupBy("key").agg(F.min("part").alias("low"), F.max("part").alias("high")).where("low < high")
    return materialize(placed.join(apart.select("key"), "key"), "near-members")


@releasing
def _shingle_rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    hashes = WordHashes()
    for batch in in_slices(batches, 200):
        sets = [shingles(t.as_py(), hashes).view(np.int64) for t in batch.column(2)]
        sizes = [len(s) for s in sets]
        yield pa.RecordBatch.from_arrays([*[pa.array(np.repeat(c.to_numpy(), sizes)) for c in batch.columns[:2]],
                                          pa.array(np.repeat(sizes, sizes)), pa.array(np.concatenate(sets))],
                                         ["node", "part", "n", "print"])


def _rarest(texts: DataFrame, percent: int) -> DataFrame:
    """(``node``, ``part``, ``n``, ``place``, ``print``): of each document the rarest shingles, one of which any similar set shares.

    ``n`` is the size of the document's set, ``place`` the shingle's in order of rarity. Shingles
    without a second use come first in the order and can't match, so only their number counts.
    """
    rows = texts.select("node", "part", "text").mapInArrow(_shingle_rows, "node long, part long, n long, print long")
    uses = materialize(rows.groupBy("print").agg(F.count("*").alias("uses")).where("uses > 1"), "near-uses")
    of = Window.partitionBy("node")
    place = F.col("n") - F.count("*").over(of) + F.row_number().over(of.orderBy("uses", "print"))
    return (rows.join(uses, "print").withColumn("place", place)
            .where(F.col("place") <= F.col("n") - F.ceil(F.col("n") * percent / 100) + 1)
            .select("node", "part", "n", "place", "print"))


def _sharing(left: DataFrame, right: DataFrame, percent: int) -> DataFrame:
    """Pairs (``a``, ``b``) of different components that share a rare shingle and can still be similar.

    Sets must be of like size. If a shingle is the rarest that both hold, they have in common at most
    that one and those after it in the shorter rest, which must be enough for the similarity.
    """
    once = left is right
    left, right = [rare.select("print", *[F.col(c).alias(f"{c}_{side}") for c in ("node", "part", "n", "place")])
                   for rare, side in ((left, "a"), (right, "b"))]
    common = 1 + F.least(F.col("n_a") - F.col("place_a"), F.col("n_b") - F.col("place_b"))
    able = ((100 * F.least("n_a", "n_b") >= percent * F.greatest("n_a", "n_b"))
            & ((100 + percent) * common >= percent * (F.col("n_a") + F.col("n_b"))))
    apart = F.col("part_a") < F.col("part_b") if once else F.col("part_a") != F.col("part_b")
    return left.join(right, (left["print"] == right["print"]) & apart & able).select(
        F.least("node_a", "node_b").alias("a"), F.greatest("node_a", "node_b").alias("b"))


def _few(rare: DataFrame) -> DataFrame:
    """Of each rare shingle up to four documents, others for each shingle: a large group is joined by these mostly."""
    one = F.min_by(F.struct("node", "part", "n", "place"), F.xxhash64("node", "print")).alias("one")
    return rare.groupBy("print", F.pmod(F.xxhash64("node"), F.lit(4)).alias("quarter")).agg(one).select("print", "one.*")


def _joined(stars: DataFrame, links: DataFrame) -> DataFrame:
    """Components (``node``, ``component``) after further links (``a``, ``b``)."""
    return component_stars(stars.selectExpr("component AS src", "node AS dst").unionByName(links.selectExpr("a AS src", "b AS dst")))


def near_copies(docs: DataFrame, percent: int = 75) -> DataFrame:
    """``doc_id``, ``n_shingles``, ``component_id``, ``kept`` for every row of documents (``doc_id``, ``text``).

    Documents are linked if 100 times their common shingles reach ``percent`` times their united
    ones; component_id is the smallest id reachable over links, and kept marks its document. Null
    texts and texts without words link with nothing. Rows with equal ids are one document with
    several texts and share their links; rows with a null id stay alone and kept.
    """
    docs = docs.select("doc_id", "text")
    signs = materialize(signed(docs).drop("text"), "near-signatures")
    held = signs.where("doc_id IS NOT NULL AND set_id IS NOT NULL")
    classes = materialize(held.groupBy("set_id").agg(F.min("doc_id").alias("head")), "near-classes")
    classed = held.join(classes, "set_id")
    equal = classed.where("doc_id <> head").selectExpr("head AS src", "doc_id AS dst")
    heads = materialize(classed.where("doc_id = head").dropDuplicates(["set_id"])
                        .select("doc_id", "n_shingles", "places"), "near-heads")

    spread = heads.select("doc_id", "places").mapInArrow(_key_rows, "key long, doc_id long")
    shared = materialize(spread.groupBy("key").count().where("count > 1").select("key"), "near-keys")
    loose = materialize(spread.join(shared, "key").select("key", F.col("doc_id").alias("node"), F.col("doc_id").alias("part")),
                        "near-members")
    texts = materialize(docs.join(loose.select(F.col("node").alias("doc_id")).distinct(), "doc_id", "left_semi"), "near-texts")
    chosen = F.min_by("node", F.xxhash64("node", F.pmod("key", F.lit(4))))
    pivots = materialize(loose.groupBy("key").agg(chosen.alias("pivot")), "near-pivots")
    pairs = loose.join(pivots, "key").where("node <> pivot").selectExpr("least(node, pivot) AS a", "greatest(node, pivot) AS b")
    found = materialize(_confirmed(_near(pairs, heads, percent), texts, percent), "near-links")
    stars = component_stars(equal.unionByName(found.selectExpr("a AS src", "b AS dst")))
    parts = _between_parts(loose, stars).select("node", "part").distinct()
    rare = materialize(_rarest(texts.join(parts, F.col("doc_id") == F.col("node")), percent), "near-rare")
    stars = _joined(stars, _confirmed(_near(_sharing(rare, _few(rare), percent), heads, percent), texts, percent))
    rare = materialize(rare.drop("part").join(stars, "node", "left").withColumn("part", F.coalesce("component", "node")), "near-rare")
    groups = _joined(stars, _confirmed(_near(_sharing(rare, rare, percent), heads, percent), texts, percent))
    component = F.coalesce("component", "doc_id")
    return (signs.select("doc_id", "n_shingles").join(groups.withColumnRenamed("node", "doc_id"), "doc_id", "left")
            .select("doc_id", "n_shingles", component.alias("component_id"),
                    F.coalesce(F.col("doc_id") == component, F.lit(True)).alias("kept")))


def without_near_copies(docs: DataFrame, percent: int = 75) -> DataFrame:
    """Documents (``doc_id``, ``text``, any others) with one document of each group of near-copies, all columns kept.

    Of rows that share an id, one stays; rows with a null id all stay.
    """
    judged = materialize(near_copies(docs, percent), "near-judged")
    out = docs.join(judged.where("NOT kept").select("doc_id").distinct(), "doc_id", "left_anti").select(*docs.columns)
    if judged.where("doc_id IS NOT NULL").groupBy("doc_id").count().where("count > 1").isEmpty():
        return out
    return out.where("doc_id IS NOT NULL").dropDuplicates(["doc_id"]).unionByName(out.where("doc_id IS NULL"))


def near_copy_groups(spark: SparkSession, source_dir: str) -> DataFrame:
    """Group of near-copies of every document; the documents to keep are marked."""
    return near_copies(spark.read.parquet(f"{source_dir}/documents.parquet"))
