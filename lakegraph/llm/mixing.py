"""Mix document sources to target weights by entropy balancing.

Every source gets a target number of words. Entropy balancing then looks for document rates
between 0 and the largest number of copies that stay as close as possible to 1 (in relative
entropy) while each source meets its target words. The dual of that problem is concave with one
multiplier per source, and its solution tilts the rates exponentially by length:
``rate = min(cap, exp(beta * length))``. Newton's method solves the dual; an iteration is one
grouped aggregate over (source, size) counts, whose cost doesn't depend on how many documents
share a size. The rates are then rounded into whole copies, so that the words of each source
come within about one document of its target.

Everything is DataFrame expressions. Only a residual per iteration reaches the driver.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from lakegraph.sources.store import materialize

WORD = r"[^\x20\x09-\x0D]+"
ROWS_PER_SPLIT = 1_000_000


def word_count(text: Column) -> Column:
    """Words between ASCII white space; 0 for null."""
    return F.coalesce(F.regexp_count(text, F.lit(WORD)), F.lit(0)).cast("long")


def _per_source(left: DataFrame, right: DataFrame) -> DataFrame:
    """Join on ``source``, null matching null; right has one row per source."""
    return (left.join(right.withColumnRenamed("source", "_source"), F.expr("source <=> _source"))
            .drop("_source"))


def capped_targets(sources: DataFrame, weights: tuple[float, ...] = (1, 2, 3), cap: float = 3.0) -> DataFrame:
    """``source``, ``source_size``, ``target``: shares of all words by weight, none above ``cap`` times the source.

    sources: ``source``, ``source_size``, one row each. The weights repeat over the names in
    code point order, null last. The excess of capped sources goes to the others by weight until
    none is above its cap. With sources in order of cap per weight the capped ones come first, so
    running sums find the common level of words per weight in one pass.
    """
    by_name = Window.orderBy(F.col("source").asc_nulls_last())
    cycle = F.array(*[F.lit(float(w)) for w in weights])
    weighted = (sources.withColumn("weight", F.element_at(cycle, (F.row_number().over(by_name) - 1) % len(weights) + 1))
                .withColumn("most", F.col("source_size") * F.lit(float(cap)))
                .withColumn("ratio", F.col("most") / F.col("weight")))
    order = Window.orderBy("ratio", F.col("source").asc_nulls_last())
    earlier = F.coalesce(F.sum("most").over(order.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0.0))
    left = F.sum("source_size").over(Window.partitionBy()) - earlier
    level = left / F.sum("weight").over(order.rowsBetween(0, Window.unboundedFollowing))
    settled = weighted.withColumn("level", level)
    first = F.min(F.when(F.col("ratio") >= F.col("level"), F.struct("ratio", "level"))).over(Window.partitionBy())
    return (settled.withColumn("free", first["level"])
            .select("source", "source_size",
                    F.coalesce(F.least("most", F.col("weight") * F.col("free")), "most").alias("target")))


def balanced_rates(cells: DataFrame, targets: DataFrame, cap: float = 3, tolerance: float = 1e-7) -> DataFrame:
    """``source``, ``beta``, ``mean``: multiplier of the tilted rate min(cap, exp(beta * size / mean)).

    cells: ``source``, ``size``, ``n`` (documents). Each round sums the tilted words of every source
    and takes a Newton step on their logarithm. The multiplier lies between 0 and the one at which
    even the shortest document has the rate target / source size; steps that leave what is known of
    this range, or follow one that didn't halve the miss, go to its middle instead. Rounds end when
    every source meets its words within ``tolerance``.
    """
    moments = cells.where("size > 0").groupBy("source").agg(
        F.sum(F.col("size") * F.col("n")).alias("words"), (F.sum(F.col("size") * F.col("n")) / F.sum("n")).alias("mean"),
        F.min("size").alias("shortest"))
    state = materialize(_per_source(moments, targets).selectExpr(
        "source", "mean", "target / mean AS want", "ln(target / words) AS flat", "ln(target / words) * mean / shortest AS far",
        f"target >= words * {cap}D * (1 - 1e-12D) AS full").selectExpr(
        "source", "mean", "want", "if(full, far, flat) AS beta", "least(0D, far) AS low", "greatest(0D, far) AS high",
        "double('inf') AS miss"), "mix-state")
    while True:
        tilted = _per_source(cells.where("size > 0"), state).selectExpr(
            "source", "size / mean AS z", f"n * size / mean * least({cap}D, exp(beta * size / mean)) AS w",
            f"exp(beta * size / mean) < {cap}D AS free")
        sums = tilted.groupBy("source").agg(F.sum("w").alias("got"), F.sum(F.expr("if(free, w * z, 0D)")).alias("slope"))
        stepped = materialize(_per_source(state, sums).selectExpr(
            "source", "mean", "want", "beta", "miss AS before", "abs(got / want - 1) AS miss",
            "if(got < want, beta, low) AS low", "if(got > want, beta, high) AS high",
            "beta + ln(want / nullif(got, 0D)) * got / nullif(slope, 0D) AS step").selectExpr(
            "source", "mean", "want", f"CASE WHEN miss <= {tolerance}D THEN beta WHEN step > low AND step < high "
            "AND miss <= before / 2 THEN step ELSE (low + high) / 2 END AS beta", "low", "high", "miss"), "mix-state")
        miss = stepped.agg(F.max("miss")).first()[0]
        state = stepped
        if miss is None or miss <= tolerance:
            return state.select("source", "beta", "mean")


def copies_per_cell(cells: DataFrame, rates: DataFrame, targets: DataFrame, cap: int = 3) -> DataFrame:
    """``source``, ``size``, ``copies``: whole copies for all documents of each size together.

    Running sums from the longest size down are rounded, so errors cancel along the way. Two
    corrections then add or drop one copy of the size nearest to what a source still lacks.
    """
    down = Window.partitionBy("source").orderBy(F.desc("size"))
    wanted = _per_source(cells.where("size > 0"), rates).withColumn(
        "sum", F.sum(F.expr(f"n * least({cap}D, exp(beta * size / mean))")).over(down))
    out = wanted.withColumn("copies", F.floor(F.col("sum") + 0.5)
                            - F.coalesce(F.floor(F.lag("sum").over(down) + 0.5), F.lit(0)))
    out = _per_source(out.selectExpr("source", "size", "n", f"least(copies, {cap} * n) AS copies"),
                      targets.select("source", "target"))
    each = Window.partitionBy("source")
    for _ in range(2):
        lack = out.withColumn("lack", F.col("target") - F.sum(F.col("size") * F.col("copies")).over(each))
        can = F.expr(f"if(lack > 0, copies < {cap} * n, copies > 0) AND abs(abs(lack) - size) < abs(lack)")
        best = lack.withColumn("best", F.min(F.when(can, F.struct(F.abs(F.abs("lack") - F.col("size")), "size"))).over(each))
        out = best.selectExpr("source", "size", "n", "target",
                              "copies + if(size = best.size, cast(signum(lack) AS long), 0L) AS copies")
    return out.select("source", "size", "copies")


def mix_sources(docs: DataFrame, weights: tuple[float, ...] = (1, 2, 3), cap: int = 3) -> DataFrame:
    """Adds ``size``, ``source_size``, ``target`` and ``copies`` to documents (``source``, ``text``, any others).

    size counts the text's words (null: 0), source_size and target those of the document's
    source, and copies says how often the mix takes the document, from 0 to ``cap``. Which of
    several documents of one length get a further copy depends on a hash of the whole row, so
    reruns agree. Documents without words get one copy, as they change no total. Rows that
    repeat are separate documents; an empty table gives an empty result. A source or length that
    holds most rows is dealt over many tasks: ranks are taken within hashed splits of it.
    """
    made = ["size", "source_size", "target", "copies", "_order", "_split", "_rank"]
    docs = docs.drop(*made)
    sized = docs.withColumn("size", word_count(F.col("text"))).withColumn("_order", F.xxhash64(*docs.columns))
    rows = sized.select("source", "size", "_order")
    fine = materialize(rows.groupBy("source", "size", F.pmod("_order", F.lit(4096)).alias("part"))
                       .agg(F.count("*").alias("n")), "mix-sizes")
    total = fine.agg(F.sum("n")).first()[0] or 0
    splits = min(4096, 1 << (total // ROWS_PER_SPLIT).bit_length())
    split = F.pmod("_order", F.lit(splits)).alias("_split")
    cells = fine.groupBy("source", "size").agg(F.sum("n").alias("n"))
    targets = materialize(capped_targets(cells.groupBy("source").agg(
        F.sum(F.col("size") * F.col("n")).alias("source_size")), weights, cap), "mix-targets")
    copies = copies_per_cell(cells, balanced_rates(cells, targets, cap), targets, cap)
    # Deal each size's copies over its splits in proportion to their documents.
    along = Window.partitionBy("source", "size").orderBy("_split")
    within = fine.groupBy("source", "size", F.pmod("part", F.lit(splits)).alias("_split")).agg(F.sum("n").alias("m"))
    dealt = (within.join(cells.selectExpr("source AS _s", "size AS _z", "n"), F.expr("source <=> _s AND size = _z"))
             .drop("_s", "_z")
             .join(copies.selectExpr("source AS _s", "size AS _z", "copies AS all"),
                   F.expr("source <=> _s AND size = _z"), "left").drop("_s", "_z")
             .withColumn("done", F.expr("CASE WHEN size = 0 THEN n ELSE all END"))
             .withColumn("run", F.sum("m").over(along))
             .selectExpr("source", "size", "_split", "m",
                         "floor(done * run / n + 1e-9) - floor(done * (run - m) / n + 1e-9) AS got"))
    plan = materialize(_per_source(dealt, targets).selectExpr(
        "source AS _s", "size AS _z", "_split AS _p", "m", "got", "source_size", "target"), "mix-plan")
    place = F.row_number().over(Window.partitionBy("source", "size", "_split").orderBy("_order"))
    ranked = sized.withColumn("_split", split).withColumn("_rank", place)
    return (ranked.join(plan, F.expr("source <=> _s AND size = _z AND _split = _p"))
            .withColumn("copies", F.expr("got div m + if(_rank <= got % m, 1L, 0L)"))
            .select(*docs.columns, "size", "source_size", "target", "copies"))


def source_mix(spark: SparkSession, source_dir: str) -> DataFrame:
    """What a mix of all ``documents`` takes of each: doc_id, size, source_size, target, taken words, copies."""
    docs = spark.read.parquet(f"{source_dir}/documents.parquet")
    return mix_sources(docs.select("doc_id", "source", "text")).selectExpr(
        "doc_id", "size", "source_size", "target", "copies * size AS taken", "copies")
