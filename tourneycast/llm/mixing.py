"""Mixing sources to target weights by entropy balancing.

Among all document rates that meet a source's word target, entropy balancing
takes the ones closest (in relative entropy) to one copy each. The solution is
an exponential tilt, rate = min(cap, exp(lambda * size / mean size)), with one
dual variable per source, found by Newton steps. Each step is one grouped sum
over a (source, size, documents) histogram. Rates are then rounded to copies.

Nulls: a null text has size 0, a null source is a source of its own. Documents
of size 0 keep one copy. Rows that repeat a doc_id get equal copies.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tourneycast.llm.tables import documents, stored

WORD = r"[^\x20\x09-\x0D]+"
TOLERANCE = 1e-7
MAX_STEPS = 60
POOL_PER_CLASS = 32


def source_targets(sizes: DataFrame, weights: tuple[int, ...], cap: int) -> DataFrame:
    """Share the total size among sources by weight; no target above `cap` times the source's size.

    `sizes` holds one row per source (source, source_size). Sources take the
    weights in code-point order, null last. What a full source cannot take is
    shared again by weight: sorted by how soon they fill up, all sources from
    some point on end at one common level per unit of weight.
    """
    at = (F.row_number().over(Window.orderBy(F.asc_nulls_last("source"))) - 1) % len(weights)
    weighted = sizes.withColumn("weight", F.element_at(F.array(*map(F.lit, weights)), (at + 1).cast("int")))
    fills = Window.orderBy(F.col("source_size") / F.col("weight"), F.asc_nulls_last("source"))
    before, rest = fills.rowsBetween(Window.unboundedPreceding, -1), fills.rowsBetween(0, Window.unboundedFollowing)
    total = F.sum("source_size").over(Window.partitionBy())
    level = ((total - cap * F.coalesce(F.sum("source_size").over(before), F.lit(0)))
             / F.sum("weight").over(rest))
    fits = F.when(level * F.col("weight") < cap * F.col("source_size"), level)
    everyone = fills.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    most = cap * F.col("source_size")
    return (weighted.withColumn("fits", fits)
            .withColumn("share", F.first("fits", ignorenulls=True).over(everyone) * F.col("weight"))
            .select("source", "source_size",
                    F.coalesce(F.least(most, F.col("share")), most).cast("double").alias("target"),
                    F.coalesce(most <= F.col("share"), F.lit(True)).alias("full")))


def _rate(tilt: Column, scaled: Column, cap: int) -> Column:
    return F.least(F.exp(F.least(tilt * scaled, F.lit(50.0))), F.lit(float(cap)))


def solve_tilts(histogram: DataFrame, targets: DataFrame, cap: int) -> DataFrame:
    """Add `tilt`, the dual variable, to each source that is not full.

    The words taken rise with the tilt, so each step also narrows a bracket;
    a Newton step that leaves the bracket is replaced by its middle.
    """
    means = histogram.groupBy("source").agg((F.sum(F.col("size") * F.col("n")) / F.sum("n")).alias("mean"))
    state = stored(targets.join(means, targets.source.eqNullSafe(means.source)).drop(means.source)
                   .select("*", F.lit(0.0).alias("tilt"), F.lit(-1e4).alias("low"), F.lit(1e4).alias("high"),
                           F.col("full").alias("solved")))
    for _ in range(MAX_STEPS):
        scaled = F.col("size") / F.col("mean")
        rate = _rate(F.col("tilt"), scaled, cap)
        words = F.col("n") * F.col("size")
        sums = (histogram.join(state.select(F.col("source").alias("s"), "mean", "tilt"),
                               F.col("source").eqNullSafe(F.col("s")))
                .groupBy("s").agg(F.sum(words * rate).alias("taken"),
                                  F.sum(F.when(rate < cap, words * rate * scaled).otherwise(0.0)).alias("slope")))
        gap = F.col("taken") - F.col("target")
        low = F.when(gap < 0, F.col("tilt")).otherwise(F.col("low"))
        high = F.when(gap > 0, F.col("tilt")).otherwise(F.col("high"))
        newton = F.col("tilt") - gap / F.greatest(F.col("slope"), F.lit(1e-300))
        solved = F.col("solved") | (F.abs(gap) <= TOLERANCE * F.col("target"))
        state = stored(state.join(sums, state.source.eqNullSafe(sums.s)).select(
            "source", "source_size", "target", "full", "mean",
            F.when(solved, F.col("tilt")).when((newton > low) & (newton < high), newton)
            .otherwise((low + high) / 2).alias("tilt"),
            low.alias("low"), high.alias("high"), solved.alias("solved")))
        if state.filter("not solved").isEmpty():
            break
    return state.select("source", "source_size", "target", "full", "mean", F.round("tilt", 10).alias("tilt"))


def _settle(pool):
    """Move one source's remaining error into a few documents, largest first."""
    error, changes = float(pool["error"].iloc[0]), []
    for doc, size, copies, cap in pool.sort_values(["size", "doc_id"], ascending=[False, True])[
            ["doc_id", "size", "copies", "cap"]].itertuples(index=False):
        new = copies
        while error > size / 2 and new < cap:
            new, error = new + 1, error - size
        while error < -size / 2 and new > 0:
            new, error = new - 1, error + size
        if new != copies:
            changes.append((doc, new))
    return pool.iloc[:len(changes)][["doc_id"]].assign(
        doc_id=[d for d, _ in changes], settled=[c for _, c in changes])


def mix_sources(docs: DataFrame, weights: tuple[int, ...] = (1, 2, 3), cap: int = 3) -> DataFrame:
    """Add size, source_size, target and copies to every row of `docs` (doc_id, text, source, ...).

    Copies round the tilted rate up or down by a hash of the doc_id, which is
    right on average. What is left of the error goes into a pool of at most
    `POOL_PER_CLASS` documents per source and power-of-two size class.
    """
    docs = docs.drop("size", "source_size", "target", "copies")
    size = F.coalesce(F.regexp_count("text", F.lit(WORD)), F.lit(0)).cast("long")
    sizes = stored(docs.select("doc_id", "source", size.alias("size")))
    histogram = stored(sizes.groupBy("source", "size").agg(F.count("*").alias("n")))
    totals = histogram.groupBy("source").agg(F.sum(F.col("size") * F.col("n")).alias("source_size"))
    tilts = solve_tilts(histogram, source_targets(totals, weights, cap), cap)
    tilts = tilts.withColumnRenamed("source", "tilted")

    chance = F.pmod(F.xxhash64("doc_id"), F.lit(1 << 40)) / float(1 << 40)
    rate = (F.when(F.col("size") == 0, 1.0).when(F.col("full"), float(cap))
            .otherwise(_rate(F.col("tilt"), F.col("size") / F.col("mean"), cap)))
    rounded = (sizes.join(tilts, F.col("source").eqNullSafe(F.col("tilted")))
               .select("doc_id", "source", "size", "source_size", "target",
                       F.floor(rate + chance).cast("long").alias("copies")))
    errors = rounded.groupBy(F.col("source").alias("tilted")).agg(
        (F.first("target") - F.sum(F.col("copies") * F.col("size"))).alias("error"))
    in_class = Window.partitionBy("source", "class").orderBy(F.xxhash64("doc_id"), "doc_id")
    pool = (rounded.filter("size > 0 and doc_id is not null")
            .withColumn("class", F.floor(F.log2("size")))
            .withColumn("nth", F.row_number().over(in_class)).filter(F.col("nth") <= POOL_PER_CLASS)
            .join(errors, F.col("source").eqNullSafe(F.col("tilted")))
            .select("source", "doc_id", "size", "copies", "error", F.lit(cap).alias("cap")))
    settled = stored(pool.groupBy("source").applyInPandas(_settle, "doc_id long, settled long")
                     .groupBy("doc_id").agg(F.max("settled").alias("settled"))
                     .withColumnRenamed("doc_id", "settled_id"))
    # Packed into one column, the caller's columns cannot clash with those of the joined tables.
    return (docs.select("doc_id", "source", size.alias("size"), F.struct("*").alias("row"))
            .join(tilts, F.col("source").eqNullSafe(F.col("tilted")))
            .join(settled, F.col("doc_id") == F.col("settled_id"), "left")
            .select("row.*", "size", "source_size", "target",
                    F.coalesce("settled", F.floor(rate + chance)).cast("long").alias("copies")))


def source_mix(spark, folder: str) -> DataFrame:
    """Words that an evenly cycled 1-2-3 weighting of the sources takes from each document."""
    mixed = mix_sources(documents(spark, folder).select("doc_id", "text", "source"))
    return mixed.select("doc_id", "size", "source_size", "target", (F.col("copies") * F.col("size")).alias("taken"),
                        "copies")
