"""Cross-entropy difference of documents between a target and a background language model.

Both models are of the same form over one shared vocabulary, all words of the corpus: bigrams of
all words, interpolated with bigrams between the most frequent words and classes by length, which
hold all others, times the share of a word in its class. The target model counts documents marked
as good, the background model all the others. A document's score is the mean over its words of the
target loss minus the background loss: below zero it reads like the target.

Counts cover every document, word and pair of words. The table of frequent words and classes has a
fixed size and travels with the tasks. Counts of the other words and their pairs grow with the
corpus: blocks of documents sum their own uses, exchange them by ranges of keys, and get back the sums.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Callable, Iterator
from functools import cache, partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from lakegraph.llm.batches import from_planes, task_totals, to_planes
from lakegraph.sources.store import exchanges_released, materialize

CLASSES = 16
START = 0
START_KEY = xxhash.xxh3_64_intdigest(b"")


def words_of(text: str | None) -> list[str]:
    return (text or "").lower().split()


def documents_in(stream: pa.Scalar) -> pa.Table:
    return pa.ipc.open_stream(stream.as_buffer()).read_all()


def read_columns(docs: DataFrame, *names: str) -> tuple[DataFrame, Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]]:
    """What to read for some columns of documents, which may be packed (``in_blocks``), and how tasks get these from it."""
    if docs.columns != ["block", "docs"]:
        return docs.select(*names), iter

    def unpack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for stream in batch["docs"]:
                yield from documents_in(stream).select(names).to_batches()

    return docs.select("docs"), unpack


def shared_vocabulary(docs: DataFrame, size: int = 1000) -> list[str]:
    """The ``size`` most frequent words of all documents, packed or not; ties in code point order."""
    def make():
        gathered: Counter = Counter()

        def take(text):
            gathered.update(words_of(text))
            return len(gathered)

        def hand_over():
            out = {(w,): n for w, n in gathered.items()}
            gathered.clear()
            return out

        return take, hand_over

    texts, read = read_columns(docs, "text")
    with exchanges_released(docs.sparkSession):
        counts = task_totals(texts, "word string", make, read=read)
        return [r.word for r in counts.orderBy(F.desc("n"), "word").limit(size).collect()]


class Numbering:
    """Token ids: 0 starts a text, then vocabulary words, then length classes of all other words."""

    def __init__(self, vocabulary: list[str]):
        self.ids = {w: i for i, w in enumerate(vocabulary, 1)}
        self.size = 1 + len(vocabulary) + CLASSES

    def __call__(self, text: str | None) -> np.ndarray:
        first, get = self.size - CLASSES, self.ids.get
        ids = [START, *[get(w) or first + min(len(w), CLASSES) - 1 for w in words_of(text)]]
        return np.array(ids, np.int64)


def bigram_counts(docs: DataFrame, vocabulary: list[str]) -> tuple[np.ndarray, np.ndarray]:
    """Bigram counts of target documents and of the others (``text``, ``target`` boolean), packed or not."""
    size = Numbering(vocabulary).size

    def make():
        number, gathered = Numbering(vocabulary), np.zeros((2, size * size), np.int64)

        def take(text, target):
            ids = number(text)
            np.add.at(gathered[int(bool(target))], ids[:-1] * size + ids[1:], 1)
            return 0

        def hand_over():
            return {(int(m), int(i)): int(gathered[m, i]) for m, i in zip(*np.nonzero(gathered))}

        return take, hand_over

    out = np.zeros((2, size * size))
    texts, read = read_columns(docs, "text", "target")
    with exchanges_released(docs.sparkSession):
        table = task_totals(texts, "model int, pair int", make, read=read).toArrow()  # at most 2 * size ** 2 rows
    np.add.at(out, (table["model"].to_numpy(), table["pair"].to_numpy()), table["n"].to_numpy())
    return out[1].reshape(size, size), out[0].reshape(size, size)


def losses(counts: np.ndarray, own: float = 0.7) -> np.ndarray:
    """Loss in nats of each word after each other one: bigram estimates mixed with smoothed word shares."""
    words = counts.sum(0) + 0.5
    words /= words.sum()
    after = counts.sum(1, keepdims=True)
    weight = own * after / (after + 5.0)
    return -np.log(weight * counts / np.maximum(after, 1) + (1 - weight) * words)


class WordKeys(dict):
    """64-bit keys of words, remembered up to a bound: a hash whose last four bits are the length class."""

    def __missing__(self, word: str) -> int:
        if len(self) > 300_000:
            self.clear()
        h = xxhash.xxh3_64_intdigest(word.encode("utf-8", "surrogatepass"))
        key = self[word] = (h >> 4 << 4) | (min(len(word), CLASSES) - 1)
        return key


class Block:
    """Tokens of some documents, and the uses of their rare words and of pairs with one.

    ``keys`` are the distinct rare words and pairs in order, ``uses`` counts them in target and
    background documents. ``at`` leads from each rare word (``rare``) and then from each pair that
    has one (``paired``, places in ``word``) to its key; ``tokens`` are their places.
    """

    def __init__(self, known: np.ndarray, numbers: np.ndarray, classes: int, hashes: WordKeys,
                 texts: list[str | None], target: np.ndarray):
        lists = [words_of(t) for t in texts]
        sizes = np.array([len(words) + 1 for words in lists])
        every = np.fromiter((k for words in lists for k in (START_KEY, *map(hashes.__getitem__, words))), np.uint64, sizes.sum())
        place = np.minimum(np.searchsorted(known, every), len(known) - 1)
        self.ids = np.where(known[place] == every, numbers[place], classes + (every & np.uint64(15)).astype(np.int64))
        self.doc = np.repeat(np.arange(len(texts)), sizes)
        self.side = np.stack([target, ~target])[:, self.doc]
        self.word = np.flatnonzero(self.ids != START)
        self.rare = np.flatnonzero(self.ids >= classes)
        before = self.word - 1
        self.paired = np.flatnonzero((self.ids[before] >= classes) | (self.ids[self.word] >= classes))
        first, second = every[before[self.paired]], every[self.word[self.paired]]
        pairs = (first ^ (first >> np.uint64(29))) * np.uint64(0x9E3779B97F4A7C15) + second
        self.tokens = np.concatenate([self.rare, self.word[self.paired]])
        self.keys, self.at = np.unique(np.concatenate([every[self.rare], pairs]), return_inverse=True)
        self.uses = np.stack([np.bincount(self.at, s, len(self.keys)) for s in self.side[:, self.tokens]])


def same_document(doc: np.ndarray, value: np.ndarray) -> np.ndarray:
    """For each entry, how many of its document hold the same value."""
    _, at, counts = np.unique(doc * (value.max(initial=0) + 1) + value, return_inverse=True, return_counts=True)
    return counts[at]


@cache
def block_maker(vocabulary: tuple[str, ...]) -> Callable[[list[str | None], np.ndarray], Block]:
    """Makes blocks; one maker serves all blocks of a process, as it remembers the keys of words."""
    hashes = WordKeys()
    keys = np.array([START_KEY, *map(hashes.__getitem__, vocabulary)], np.uint64)
    order = np.argsort(keys)
    return partial(Block, keys[order], order, len(keys), hashes)


def in_blocks(docs: DataFrame, size: int) -> DataFrame:
    """``block``, ``docs``: documents that follow each other in a task, as one compressed Arrow stream.

    A block holds up to ``size`` bytes of text, or one longer text.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        gathered, held, block = [], 0, TaskContext.get().partitionId() << 32

        def flush():
            sink = pa.BufferOutputStream()
            with pa.ipc.new_stream(sink, gathered[0].schema, options=pa.ipc.IpcWriteOptions(compression="zstd")) as out:
                out.write_table(pa.Table.from_batches(gathered).combine_chunks())
            gathered.clear()
            return pa.RecordBatch.from_arrays([pa.array([block]), pa.array([sink.getvalue().to_pybytes()])], ["block", "docs"])

        for batch in batches:
            start = 0
            for i, n in enumerate(pc.binary_length(batch["text"]).fill_null(0).to_pylist()):
                if held and held + n > size:
                    gathered.append(batch.slice(start, i - start))
                    yield flush()
                    start, held, block = i, 0, block + 1
                held += n + 100
            gathered.append(batch.slice(start))
        if held:
            yield flush()

    return docs.mapInArrow(run, "block long, docs binary")


def packed_counts(values: np.ndarray) -> bytes:
    """Counts, most of them 0 or 1, in about a bit each; the length comes first."""
    return len(values).to_bytes(8, "little") + pa.compress(to_planes(values.astype(np.int64)), "zstd", asbytes=True)


def unpacked_counts(data: bytes) -> np.ndarray:
    size = 8 * int.from_bytes(data[:8], "little")
    return from_planes(pa.decompress(data[8:], size, "zstd", asbytes=True), np.int64)


def rare_uses(blocks: DataFrame, vocabulary: list[str], parts: int) -> DataFrame:
    """Uses in each block of words outside the vocabulary and of pairs with one, packed by range of keys (``part``)."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        make = block_maker(tuple(vocabulary))
        for batch in batches:
            for block, stream in zip(batch["block"].to_pylist(), batch["docs"]):
                docs = documents_in(stream)
                made = make(docs["text"].to_pylist(), docs["target"].to_numpy())
                part = ((made.keys >> np.uint64(32)) * np.uint64(parts)) >> np.uint64(32)
                edges = [0, *(np.flatnonzero(np.diff(part)) + 1), len(part)] if len(part) else []
                cuts = [slice(i, j) for i, j in zip(edges, edges[1:])]
                yield pa.RecordBatch.from_arrays(
                    [pa.array([int(part[c.start]) for c in cuts], pa.int64()), pa.array([block] * len(cuts), pa.int64()),
                     pa.array([to_planes(np.diff(made.keys[c], prepend=np.uint64(0))) for c in cuts], pa.binary()),
                     *[pa.array([packed_counts(u[c]) for c in cuts], pa.binary()) for u in made.uses]],
                    ["part", "block", "keys", "good", "rest"])

    return blocks.mapInArrow(run, "part long, block long, keys binary, good binary, rest binary")


def corpus_uses(table: pa.Table) -> pa.Table:
    """The packed uses of one range of keys, summed over all blocks: each block gets the sums of its keys in their order."""
    keys = [np.cumsum(from_planes(k.as_py(), np.uint64), dtype=np.uint64) for k in table["keys"]]
    _, at = np.unique(np.concatenate(keys), return_inverse=True)
    cuts = np.cumsum([len(k) for k in keys])[:-1]
    sums = []
    for name in ("good", "rest"):
        uses = np.bincount(at, np.concatenate([unpacked_counts(u.as_py()) for u in table[name]]))
        sums.append(pa.array([packed_counts(u) for u in np.split(uses[at], cuts)], pa.binary()))
    return pa.table([table["block"], table["part"], *sums], ["block", "part", "good", "rest"])


class Comparison:
    """Number of words and summed loss difference of each text of a block, given the corpus's counts.

    A document's own uses don't count for it, so a word or pair that no other document holds makes
    no difference. Both models trust the pairs after a word to the same degree, by its uses in the
    corpus: else the smaller model would seem to expect what neither has seen.
    """

    def __init__(self, target: np.ndarray, background: np.ndarray):
        self.chances = [np.exp(-losses(m)).astype(np.float32) for m in (target, background)]
        self.after = np.stack([target.sum(1), background.sum(1)])
        self.totals = np.stack([target.sum(0), background.sum(0)])

    def __call__(self, block: Block, uses: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """``uses`` counts the block's keys in the target and background documents of the whole corpus."""
        ids, doc, side, word = block.ids, block.doc, block.side, block.word
        counts = uses[:, block.at]
        own, several = np.ones(len(block.at), np.int64), counts.sum(0) > 1
        own[several] = same_document(doc[block.tokens[several]], block.at[several])
        shared = counts.sum(0) > own  # other documents hold it too
        elsewhere = np.where(shared, counts - own * side[:, block.tokens], 0)

        rare, before = len(block.rare), word - 1
        others, shares = np.zeros((2, len(ids))), np.ones((2, len(ids)))
        others[:, block.rare] = elsewhere[:, :rare]
        classes = self.totals[:, ids[block.rare]]
        smoothed = 0.5 * elsewhere[:, :rare] / np.maximum(1, classes) + 0.5 * counts[:, :rare].sum(0) / np.maximum(1, classes.sum(0))
        shares[:, block.rare] = np.where(shared[:rare], smoothed, 1)
        chance = np.stack([m[ids[before], ids[word]].astype(np.float64) for m in self.chances]) * shares[:, word]

        own = same_document(doc[before], ids[before])
        first = self.after[:, ids[before]] - own * side[:, before]
        after_rare = np.isin(before, block.rare, assume_unique=True)
        first[:, after_rare] = others[:, before[after_rare]]
        seen, pairs = block.paired[shared[rare:]], elsewhere[:, rare:][:, shared[rare:]]
        first, backed = first[:, seen], chance[:, seen]
        pooled = pairs.sum(0) / first.sum(0)
        follows = 0.5 * np.where(first > 0, pairs / np.maximum(1, first), pooled) + 0.5 * pooled
        trust = 0.7 * first.sum(0) / (first.sum(0) + 5)
        chance[:, seen] = trust * follows + (1 - trust) * backed
        texts = doc[-1] + 1
        return np.bincount(doc[word], minlength=texts), np.bincount(doc[word], np.log(chance[1]) - np.log(chance[0]), texts)


def compare_models(docs: DataFrame, size: int = 1000, block_size: int = 4_000_000) -> DataFrame:
    """Replaces ``text`` by ``n_words``, ``loss_difference`` in documents (``text``, ``target`` boolean, any others).

    Every row counts and is scored on its own, repeated ids too. Null texts and texts without words
    get 0; a null target counts as background. ``size`` words have bigrams of their own. Documents
    exchange the counts of all other words and pairs in blocks of ``block_size`` bytes of text. The
    documents are computed once, into these blocks, which all steps read.
    """
    others = [c for c in docs.columns if c not in ("text", "n_words", "loss_difference")]
    read = docs.select(F.struct(*others).alias("others"), F.coalesce("target", F.lit(False)).alias("target"), "text")
    blocks = materialize(in_blocks(read, block_size), "model-documents")
    vocabulary = shared_vocabulary(blocks, size)
    target, background = bigram_counts(blocks, vocabulary)
    parts = max(64, int(target.sum() + background.sum()) // 2_000_000)  # a task holds one part of the keys
    uses = materialize(rare_uses(blocks, vocabulary, parts).groupBy("part")
                       .applyInArrow(corpus_uses, "block long, part long, good binary, rest binary"), "model-uses")
    model = docs.sparkSession.sparkContext.broadcast(Comparison(target, background))

    def score(block: pa.Table, uses: pa.Table) -> pa.Table:
        docs, uses = documents_in(block["docs"][0]), uses.sort_by("part")
        made = block_maker(tuple(vocabulary))(docs["text"].to_pylist(), docs["target"].to_numpy())
        counts = [np.concatenate([np.zeros(0, np.int64), *[unpacked_counts(u.as_py()) for u in uses[c]]]) for c in ("good", "rest")]
        n, loss = model.value(made, np.stack(counts))
        return pa.table({"others": docs["others"], "n_words": n, "loss_difference": loss / np.maximum(1, n)})

    scored = StructType([read.schema["others"]]).add("n_words", "long").add("loss_difference", "double")
    return (blocks.groupBy("block").cogroup(uses.groupBy("block")).applyInArrow(score, scored)
            .select("others.*", "n_words", "loss_difference"))


def quality_by_language_model(spark: SparkSession, source_dir: str) -> DataFrame:
    """Loss difference of every document between the documents labelled good and all others."""
    docs = spark.read.parquet(f"{source_dir}/documents.parquet").select("doc_id", "text")
    good = (spark.read.parquet(f"{source_dir}/labels.parquet").where("quality = 1 AND doc_id IS NOT NULL")
            .select("doc_id").distinct().withColumn("target", F.lit(True)))
    return compare_models(docs.join(good, "doc_id", "left")).drop("target")
