"""Near-duplicate embeddings through spherical-cap filters.

Random directions cut caps off the unit sphere; vectors with a small angle fall into common caps.
The directions come from product codes: each is a codeword for the first half of the dimensions
joined with one for the second half. A vector's caps are then decoded from two short lists of
products instead of one product per direction. Directions of one code have codewords in common, so
a pair shares many of its caps or none. Several codes are used therefore, each after a random
rotation of its own, which makes their misses independent; the miss chance of one code, measured on
random pairs, says how many it takes. Vectors that meet in a cap are compared exactly, in double
precision. Caps get narrower as vectors grow in number, so that each holds a few unrelated ones.

Equal vectors are folded first. A cap with very many vectors is split into blocks, and each pair of
blocks is compared on its own, so the size of a group never decides the size of a task.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from math import ceil, log
from statistics import NormalDist

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lakegraph.operators.components import component_stars
from lakegraph.operators.integrity import union_all
from lakegraph.sources.store import materialize

BLOCK = 1500


@dataclass(frozen=True)
class Caps:
    """``codes`` product codes of ``words`` x ``words`` directions, with caps from ``height`` standard deviations on."""

    dimensions: int
    words: int
    height: float
    codes: int = 1

    @classmethod
    def for_size(cls, vectors: int, dimensions: int, cosine: float, missed: float = 0.0005, strangers: float = 32.0) -> Caps:
        """Caps that hold ``strangers`` unrelated vectors; a pair at the cosine shares none with chance ``missed``."""
        share = min(0.02, strangers / max(1, vectors))
        height = NormalDist().inv_cdf(1 - share)
        u = np.linspace(height, height + 6, 4000)
        weight = np.exp(-u * u / 2)
        spread = (1 - cosine * cosine) ** 0.5
        both = np.array([1 - NormalDist().cdf((height - cosine * x) / spread) for x in u])
        one = cls(dimensions, ceil((2 / (share * (both @ weight) / weight.sum())) ** 0.5), height)  # a pair shares 2 on average
        return cls(dimensions, one.words, height, ceil(log(missed) / log(one.miss_chance(cosine))))

    @property
    def room(self) -> int:
        """Dimensions of the codes; short vectors are turned into a larger space, where caps spread evenly."""
        return max(16, self.dimensions)

    def miss_chance(self, cosine: float, pairs: int = 4000) -> float:
        """Share of random pairs at the cosine that have no cap of one code in common."""
        rng = np.random.default_rng(5)
        a, b = rng.standard_normal((2, pairs, self.room))
        a /= np.linalg.norm(a, axis=1, keepdims=True)
        b -= (a * b).sum(1, keepdims=True) * a
        b *= (1 - cosine * cosine) ** 0.5 / np.linalg.norm(b, axis=1, keepdims=True)
        words, met = self.codewords(), 0
        for s in range(0, pairs, 500):
            keys = [row * self.words ** 2 + cap for row, cap in (self._caught(v[s:s + 500], words) for v in (a, cosine * a + b))]
            met += len(np.unique(np.intersect1d(*keys) // self.words ** 2))
        return min(max(1 - met / pairs, 1 / pairs), 1 - 1 / pairs)

    def codewords(self) -> list[np.ndarray]:
        rng, half = np.random.default_rng(7), self.room // 2
        return [rng.standard_normal((n, self.words)).astype(np.float32) for n in (half, self.room - half)]

    def rotations(self) -> np.ndarray:
        """One random rotation per code."""
        rng, out = np.random.default_rng(11), np.empty((self.codes, self.dimensions, self.room), np.float32)
        for turn in out:
            q, r = np.linalg.qr(rng.standard_normal((self.room, self.room)))
            turn[:] = (q * np.sign(np.diag(r)))[:self.dimensions]
        return out

    def _caught(self, turned: np.ndarray, words: list[np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
        """Rows of turned unit vectors and the caps of one code that hold them."""
        half = self.room // 2
        first, second = (turned[:, :half] @ words[0]).astype(np.float64), (turned[:, half:] @ words[1]).astype(np.float64)
        order = np.argsort(-second, axis=1)
        row, i = np.nonzero(first + second.max(1, keepdims=True) >= self.height)
        # Rows are set apart by more than any product, so one search serves them all.
        apart = 2 * (np.abs(first).max() + np.abs(second).max() + abs(self.height)) + 1
        falling = -np.take_along_axis(second, order, 1) + apart * np.arange(len(second))[:, None]
        fits = np.searchsorted(falling.ravel(), first[row, i] - self.height + apart * row, side="right") - row * self.words
        rank = np.arange(fits.sum()) - np.repeat(np.cumsum(fits) - fits, fits)
        row, i = np.repeat(row, fits), np.repeat(i, fits)
        return row, i * self.words + order[row, rank]

    def decode(self, vectors: np.ndarray, words: list[np.ndarray], rotations: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The numbers of all caps that hold each unit vector, ascending, end to end, and where each vector's begin."""
        found = [self._caught(vectors @ turn, words) for turn in rotations]
        row = np.concatenate([r for r, _ in found])
        cap = np.concatenate([c + k * self.words ** 2 for k, (_, c) in enumerate(found)])
        order = np.lexsort((cap, row))
        return cap[order], np.searchsorted(row[order], np.arange(len(vectors) + 1))


def _units(column: pa.Array, dimensions: int) -> np.ndarray:
    v = column.flatten().to_numpy(zero_copy_only=False).astype(np.float64).reshape(-1, dimensions)
    return v / np.linalg.norm(v, axis=1, keepdims=True)


def _in_common(lists: pa.Array) -> np.ndarray:
    """Which pairs of lists have a number in common."""
    numbers, counts = lists.flatten().to_numpy(), lists.value_lengths().to_numpy()
    owner = np.repeat(np.arange(len(lists)), counts)
    _, column, uses = np.unique(numbers, return_inverse=True, return_counts=True)
    shared = uses > 1
    owner, column = owner[shared[column]], (np.cumsum(shared) - 1)[column[shared[column]]]
    out = np.zeros((len(lists), len(lists)), bool)
    for start in range(0, int(shared.sum()), 2048):
        part = (column >= start) & (column < start + 2048)
        held = np.zeros((len(lists), min(2048, int(shared.sum()) - start)), np.float32)
        held[owner[part], column[part] - start] = 1
        out |= held @ held.T > 0
    return out


def _linked(vectors: np.ndarray, weights: np.ndarray, earlier: pa.Array, side: np.ndarray, within: bool, cosine: float):
    """Of one block pair of a cap: links each vector gains here, and its smallest partner group.

    A pair is counted in the first cap that it shares, so no pair counts twice; ``earlier`` lists
    each vector's caps before this one.
    """
    near = vectors @ vectors.T >= cosine
    np.fill_diagonal(near, False)
    if not within:
        near &= side[:, None] != side[None, :]
    at, to = np.nonzero(near)
    if not len(at):
        return None
    first = ~_in_common(earlier)[at, to]
    gained = np.bincount(at[first], weights[to[first]], len(vectors)).astype(np.int64)
    root = np.arange(len(vectors))
    while True:
        low = root.copy()
        np.minimum.at(low, at, root[to])
        low = np.minimum(low, low[low])
        if (low == root).all():
            return gained, root
        root = low


def _linked_heads(folded: DataFrame, d: int, n: int, cosine: float) -> DataFrame:
    """(``head``, ``links``, ``root``) of the links found among n distinct vectors of length d."""
    caps = Caps.for_size(n, d, cosine)
    rotations = folded.sparkSession.sparkContext.broadcast(caps.rotations())

    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        words = caps.codewords()
        for batch in batches:
            for start in range(0, batch.num_rows, 500):
                part = batch.slice(start, 500)
                found, begin = caps.decode(_units(part.column(0), d).astype(np.float32), words, rotations.value)
                lists = pa.ListArray.from_arrays(pa.array(begin, pa.int32()), pa.array(found, pa.int64()))
                yield pa.RecordBatch.from_arrays([*part.columns, lists], ["embedding", "head", "weight", "caps"])

    caught = materialize(folded.mapInArrow(decode, "embedding array<double>, head long, weight long, caps array<long>"), "vector-caps")
    held = caught.select("*", F.posexplode("caps").alias("place", "cap")).withColumn("earlier", F.expr("slice(caps, 1, place)")).drop("caps", "place")
    crowded = materialize(held.groupBy("cap").count().where(f"count > {BLOCK}")
                          .select("cap", F.ceil(F.col("count") / BLOCK).alias("blocks")), "vector-crowds")
    blocked = held.join(crowded, "cap", "left").withColumn("blocks", F.coalesce("blocks", F.lit(1)))
    side = F.pmod(F.xxhash64("head"), F.col("blocks"))
    cells = (blocked.withColumn("side", side).select("*", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)).alias("other"))
             .select("cap", F.least("side", "other").alias("low"), F.greatest("side", "other").alias("high"),
                     "side", "head", "weight", "earlier", "embedding"))

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        waiting: list[pa.RecordBatch] = []

        def finish(rows: pa.Table) -> pa.RecordBatch:
            out = []
            cell = np.stack([rows.column(i).to_numpy() for i in range(3)], 1)
            starts = [0, *(np.flatnonzero((cell[1:] != cell[:-1]).any(1)) + 1), len(cell)]
            for a, b in zip(starts, starts[1:]):
                if b - a > 1:
                    part = rows.slice(a, b - a).combine_chunks()
                    heads = part["head"].to_numpy()
                    made = _linked(_units(part["embedding"].combine_chunks(), d), part["weight"].to_numpy(),
                                   part["earlier"].combine_chunks(), part["side"].to_numpy(), cell[a, 1] == cell[a, 2], cosine)
                    if made:
                        out += [(h, g, heads[r]) for h, g, r in zip(heads, *made) if g or h != heads[r]]
            return pa.RecordBatch.from_arrays([pa.array([r[i] for r in out], pa.int64()) for i in range(3)], ["head", "links", "root"])

        for batch in batches:  # sorted by cell; the last cell of what has come may go on in the next batch
            if not batch.num_rows:
                continue
            rows = pa.Table.from_batches([*waiting, batch])
            cell = np.stack([rows.column(i).to_numpy() for i in range(3)], 1)
            cut = int(np.flatnonzero((cell != cell[-1]).any(1)).max(initial=-1)) + 1
            if cut:
                yield finish(rows.slice(0, cut))
            waiting = rows.slice(cut).to_batches()
        if waiting:
            yield finish(pa.Table.from_batches(waiting))

    return materialize(cells.repartition("cap", "low", "high").sortWithinPartitions("cap", "low", "high")
                        .mapInArrow(compare, "head long, links long, root long"), "vector-links")


def link_vectors(vectors: DataFrame, cosine: float = 0.95) -> DataFrame:
    """``vec_id``, ``n_links``, ``component_id``, ``kept`` for every row of vectors (``vec_id``, ``embedding``).

    n_links counts the other vectors at ``cosine`` or above, component_id is the smallest id
    reachable over links, and kept marks its vector. Null, zero and empty vectors and those with
    null or non-finite components link with nothing; vectors link only with those of their own length.
    Rows with a null id stay alone; rows with equal ids count as vectors of their own but share a component.
    """
    vectors = vectors.select("vec_id", F.col("embedding").cast("array<double>").alias("embedding"))
    usable = vectors.where("vec_id IS NOT NULL AND exists(embedding, x -> x <> 0)").where(
        "forall(embedding, x -> x IS NOT NULL AND NOT isnan(x) AND abs(x) < 1e300D)")
    folded = materialize(usable.groupBy("embedding").agg(F.min("vec_id").alias("head"), F.count("*").alias("weight")), "vector-heads")
    lengths = folded.groupBy(F.size("embedding")).count().collect()
    if not lengths:
        return vectors.selectExpr("vec_id", "0L AS n_links", "vec_id AS component_id", "true AS kept")
    found = union_all([_linked_heads(folded.where(F.size("embedding") == d), d, n, cosine) for d, n in lengths])
    links = found.groupBy("head").agg(F.sum("links").alias("links"))
    stars = component_stars(found.selectExpr("head AS src", "root AS dst"))
    heads = materialize(folded.join(links, "head", "left").join(stars.withColumnRenamed("node", "head"), "head", "left")
                        .select("embedding", (F.coalesce("links", F.lit(0)) + F.col("weight") - 1).alias("n_links"),
                                F.coalesce("component", "head").alias("component_id")), "vector-groups")
    own = F.coalesce("component_id", "vec_id")
    return (vectors.join(heads, (vectors.embedding == heads.embedding) & vectors.vec_id.isNotNull(), "left")
            .select("vec_id", F.coalesce("n_links", F.lit(0)).alias("n_links"), own.alias("component_id"),
                    F.coalesce(F.col("vec_id") == own, F.lit(True)).alias("kept")))


def near_vector_groups(spark: SparkSession, source_dir: str) -> DataFrame:
    """Links and group of every embedding."""
    return link_vectors(spark.read.parquet(f"{source_dir}/embeddings.parquet"))
