"""Document fingerprints from spot signatures.

Very common words mark spots in a text: the chain of content words that follows such a spot is one
signature, and the set of all signatures is the document's fingerprint. Boilerplate such as menus
and lists has few common words, so it adds little, while running prose keeps most of its
signatures through edits elsewhere.

Fingerprints compare by Jaccard similarity. For a join of all documents, sets are partitioned by
length: sets that differ too much in length can't be similar, so only neighbouring length classes
meet, and there only sets that share one of their rarest signatures. All of it is DataFrame code.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from lakegraph.sources.store import materialize

#: Function words of English, German, French and Spanish that mark spots.
SPOTS = ("a an and are as at be been but by for from had has have he her his in is it its not of on or she that the their "
         "they this to was were which will with you "
         "auf aus bei das dem den der des die ein eine einen er es für hat ich im ist mit nicht sich sie sind und von war "
         "wie wir zu zum "
         "au aux avec ce ces dans de du elle est et il je la le les leur mais ne ou par pas pour que qui sur un une "
         "como con del el en lo los las más no o para pero por se si sin su y").split()


def _one_of(words: list[str]) -> str:
    """A pattern for any of the words that looks at each first letter once."""
    by_letter: dict[str, set[str]] = {}
    for w in words:
        by_letter.setdefault(w[0], set()).add(w[1:])
    return "|".join(f"{c}(?:{'|'.join(sorted(rest, reverse=True))})" for c, rest in sorted(by_letter.items()))


def _glued_words(text: Column) -> Column:
    """Content words of a text, each with the spot words before it glued on; null for an empty text."""
    plain = F.concat(F.lit("^ "), F.trim(F.regexp_replace(F.lower(text), r"[^\p{L}\p{M}\p{N}]+", " ")))
    # Glue each spot word to the word after it; the rest of the text is then content words.
    marked = F.regexp_replace(plain, rf"(?<![^ ])(\^|{_one_of(SPOTS)}) (?=[^ ])", "$1_")
    return F.when(F.length(text) > 0, F.split(marked, " "))


def _chains(words: Column, text: Column, chain: int) -> Column:
    """Sorted distinct 64-bit signatures: each spot with the next ``chain`` content words.

    The text's start counts as a spot, so every text with a word has a signature; a text of signs
    only has one of its own, and null and empty texts have none.
    """
    at = lambda w, i: F.when(F.instr(w, "_") > 0, F.xxhash64(w, *[F.get(words, i + k) for k in range(1, chain)]))
    made = F.array_sort(F.array_distinct(F.filter(F.transform(words, at), lambda h: h.isNotNull())))
    none = F.expr("CAST(array() AS array<bigint>)")
    return F.when(words.isNull(), none).when(F.size(made) == 0, F.array(F.xxhash64(text))).otherwise(made)


def add_fingerprints(df: DataFrame, columns: dict[str, str], chain: int = 2) -> DataFrame:
    """Adds a column of signature sets for each text column, as {text column: new column}."""
    for text, name in columns.items():
        df = df.withColumn(f"_{name}", _glued_words(F.col(text)))
    return df.select("*", *[_chains(F.col(f"_{n}"), F.col(t), chain).alias(n) for t, n in columns.items()]).drop(
        *[f"_{n}" for n in columns.values()])


def likeness(a: Column, b: Column) -> Column:
    """Jaccard similarity of two signature sets; two empty ones are alike."""
    both = F.size(F.array_intersect(a, b))
    every = F.size(a) + F.size(b) - both
    return F.when(every == 0, F.lit(1.0)).otherwise(both / every)


def readable(prints: Column) -> Column:
    """A fingerprint as text: the number of signatures and a digest of the sorted set."""
    return F.concat_ws("-", F.size(prints), F.substring(F.sha2(F.array_join(prints.cast("array<string>"), ",").cast("binary"), 256), 1, 32))


def similar_documents(docs: DataFrame, least: float = 0.75, chain: int = 2) -> DataFrame:
    """Pairs ``a`` < ``b`` of documents (``doc_id``, ``text``) with ``likeness`` of at least ``least``.

    Documents with equal sets are one class, represented by the smallest id and joined once; their
    copies follow as pairs with that representative. Sets fall into length classes whose bounds grow
    by 1/least, so partners lie in the same or the next class. Within a class, sets sorted from the
    rarest signature on can only be similar if they share one of the first few.
    """
    sets = add_fingerprints(docs.select("doc_id", "text"), {"text": "prints"}, chain).where("size(prints) > 0")
    sets = materialize(sets.select("doc_id", "prints", F.xxhash64("prints").alias("class")), "spot-sets")
    heads = materialize(sets.groupBy("class").agg(F.min("doc_id").alias("a")), "spot-classes")
    copies = sets.join(heads, "class").where("a < doc_id").selectExpr("a", "doc_id AS b", "1D AS likeness").distinct()
    own = sets.join(heads, "class").where("a = doc_id").select("doc_id", "prints").dropDuplicates(["doc_id"])
    spread = own.select("doc_id", F.size("prints").alias("n"), F.explode("prints").alias("print"))
    often = materialize(spread.groupBy("print").agg(F.count("*").alias("uses")).where("uses > 1"), "spot-uses")
    place = F.row_number().over(Window.partitionBy("doc_id").orderBy("uses", "print"))
    held = F.count("*").over(Window.partitionBy("doc_id"))
    # Signatures without a second use come first in the order and can't match.
    first = (spread.join(often, "print").withColumn("place", place + F.col("n") - held)
             .where(F.col("place") <= F.col("n") - F.ceil(F.col("n") * least) + 1)
             .withColumn("length", F.floor(F.log(F.col("n")) / F.log(F.lit(1 / least)) + 1e-9)))
    left = first.select("print", "length", F.col("doc_id").alias("a"), F.col("n").alias("na"))
    right = first.select("print", F.explode(F.array(F.col("length") - 1, "length", F.col("length") + 1)).alias("length"),
                         F.col("doc_id").alias("b"), F.col("n").alias("nb"))
    close = left.join(right, ["print", "length"]).where(
        (F.col("a") < F.col("b")) & (F.least("na", "nb") >= F.greatest("na", "nb") * least)).select("a", "b").distinct()
    checked = (close.join(own.selectExpr("doc_id AS a", "prints AS pa"), "a")
               .join(own.selectExpr("doc_id AS b", "prints AS pb"), "b")
               .select("a", "b", likeness(F.col("pa"), F.col("pb")).alias("likeness")).where(F.col("likeness") >= least))
    return checked.unionByName(copies)


def _range_of(key: Column, cuts: list, low: int = 0) -> Column:
    """Number of the range between sorted cuts that holds the key, as a balanced tree of comparisons."""
    if not cuts:
        return F.lit(low)
    half = len(cuts) // 2
    return (F.when(key >= cuts[half], _range_of(key, cuts[half + 1:], low + half + 1))
            .otherwise(_range_of(key, cuts[:half], low)))


def with_next(docs: DataFrame) -> DataFrame:
    """Adds ``next``: the columns but ``doc_id`` of the document next in descending order of it, the first after the last.

    Ids are cut at approximate quantiles into as many ranges as the session has shuffle partitions.
    Each range sorts on its own and also holds the first document of the range below, so no task
    sees all documents. Null ids come last; equal ids are ordered by text.
    """
    key = F.coalesce(F.col("doc_id"), F.lit(-(1 << 63)))
    ranges = min(1000, int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions")))
    shares = [i / ranges for i in range(1, ranges)] or [0.5]
    cuts = sorted(set(docs.agg(F.percentile_approx(key, shares, 10_000)).first()[0] or []))
    others = [c for c in docs.columns if c != "doc_id"]
    ranged = docs.select("*", _range_of(key, cuts).alias("range"))
    tops = {r[0]: r[1] for r in ranged.groupBy("range").agg(F.max(key)).collect()}  # one row a range
    order = sorted(tops, reverse=True)
    above = {k: order[i - 1] for i, k in enumerate(order)}
    listed = lambda values: F.array(*[F.lit(values.get(k)).cast("long") for k in range(len(cuts) + 1)])
    is_top = key == F.get(listed(tops), F.col("range"))
    at = F.when(is_top, F.array(F.col("range").cast("long"), F.get(listed(above), F.col("range")))).otherwise(
        F.array(F.col("range").cast("long")))
    rows = ranged.select(*docs.columns, F.posexplode(at).alias("guest", "at"))
    down = Window.partitionBy("at").orderBy("guest", F.desc_nulls_last("doc_id"), "text")
    return rows.withColumn("next", F.lead(F.struct(*others)).over(down)).where("guest = 0").select(*docs.columns, "next")


def spot_fingerprints(spark: SparkSession, source_dir: str) -> DataFrame:
    """Fingerprints of every document and of an edited form of it, with their likeness.

    The edited text has its last third replaced by the beginning of the next document.
    """
    docs = spark.read.parquet(f"{source_dir}/documents.parquet").select("doc_id", F.coalesce("text", F.lit("")).alias("text"))
    cut = F.floor(F.length("text") / 3).cast("int")
    edited = with_next(add_fingerprints(docs, {"text": "own"})).withColumn("edited", F.concat(
        F.substring("text", F.lit(1), F.length("text") - cut), F.substring("next.text", F.lit(1), cut)))
    prints = add_fingerprints(edited, {"edited": "changed"})
    return prints.select("doc_id", F.length("text").cast("long").alias("n_chars"),
                         F.sha2(F.col("edited").cast("binary"), 256).alias("edited_sha256"),
                         readable(F.col("own")).alias("fingerprint"), readable(F.col("changed")).alias("edited_fingerprint"),
                         likeness(F.col("own"), F.col("changed")).alias("near_edited"),
                         likeness(F.col("own"), F.col("next.own")).alias("near_next"))
