"""Skew-safe "prior rows" aggregates over an ordered history.

`Window.partitionBy(key).orderBy(...)` sends every row of a key to one task.
A team that plays every edition of every competition holds a large share of
all rows, so that plan does not scale. This operator computes the same
expanding aggregates (count, mean, max, sample stddev and the previous
value over strictly earlier rows) as a two-level prefix scan:

1. Range-partition the rows by (key, order). Range bounds are sampled from
   the data, so a hot key's rows are spread over many partitions, each a
   contiguous run of its history. The result is checkpointed, so each
   row's partition ("chunk") stays fixed if a task is recomputed.
2. Aggregate every (chunk, key) run (map-side combined, tiny output) and
   take an exclusive prefix of those run totals per key. A key has at
   most one run per chunk, so this window is bounded by the chunk count.
3. Run the ordinary window inside each (chunk, key) run, which is bounded
   by the chunk size, and add the offset of the earlier runs.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import DecimalType, IntegralType

from tourneycast.session import cut_lineage

KINDS = ("count", "sum", "mean", "max", "prev", "stddev")


@dataclass(frozen=True)
class Prior:
    """One output column: `kind` of `source` over strictly earlier rows.

    count  - number of earlier rows (source ignored), 0 on the first row
    sum    - sum of non-null earlier values, null if none
    mean   - mean of non-null earlier values, null if none
    max    - maximum of earlier values, null if none
    prev   - value of the immediately preceding row, null on the first row
    stddev - sample standard deviation of earlier values, null below two
    """

    name: str
    kind: str
    source: str | None = None

    def __post_init__(self) -> None:
        if self.kind not in KINDS:
            raise ValueError(f"unknown prior kind {self.kind!r}")
        if self.kind != "count" and not self.source:
            raise ValueError(f"{self.kind} needs a source column")


def _exact(c: Column, integral: bool) -> Column:
    return c.cast("bigint") if integral else c.cast("double")


def prior_aggregates(df: DataFrame, key: list[str], order: list[str],
                     specs: list[Prior], chunks: int | None = None) -> DataFrame:
    """Add one column per spec, computed over the key's strictly earlier rows.

    (key, order) must identify a row. `chunks` defaults to the session's
    shuffle partition count.
    """
    spark = df.sparkSession
    n_chunks = chunks or int(spark.conf.get("spark.sql.shuffle.partitions"))
    sources = sorted({s.source for s in specs if s.source})
    integral = {c: isinstance(df.schema[c].dataType, IntegralType) for c in sources}
    needs_sq = {s.source for s in specs if s.kind == "stddev"}
    needs_max = {s.source for s in specs if s.kind == "max"}
    needs_prev = {s.source for s in specs if s.kind == "prev"}
    needs_sum = {s.source for s in specs if s.kind in ("sum", "mean", "stddev")}

    staged = cut_lineage(
        df.repartitionByRange(n_chunks, *key, *order)
        .withColumn("_chunk", F.spark_partition_id()))

    # Totals of every (chunk, key) run, then the exclusive prefix per key.
    run_aggs = [F.count(F.lit(1)).alias("_n")]
    for c in sources:
        x = F.col(c)
        run_aggs.append(F.count(x).alias(f"_cnt_{c}"))
        if c in needs_sum:
            run_aggs.append(F.sum(_exact(x, integral[c])).alias(f"_sum_{c}"))
        if c in needs_sq:
            run_aggs.append(F.sum(_exact(x, integral[c]) * _exact(x, integral[c])).alias(f"_ss_{c}"))
        if c in needs_max:
            run_aggs.append(F.max(x).alias(f"_max_{c}"))
        if c in needs_prev:
            run_aggs.append(F.max_by(x, F.struct(*order)).alias(f"_last_{c}"))
    runs = staged.groupBy("_chunk", *key).agg(*run_aggs)

    by_run = Window.partitionBy(*key).orderBy("_chunk")
    before_run = by_run.rowsBetween(Window.unboundedPreceding, -1)
    offsets = [F.coalesce(F.sum("_n").over(before_run), F.lit(0)).alias("_pn")]
    for c in sources:
        offsets.append(F.coalesce(F.sum(f"_cnt_{c}").over(before_run), F.lit(0)).alias(f"_pcnt_{c}"))
        if c in needs_sum:
            offsets.append(F.sum(f"_sum_{c}").over(before_run).alias(f"_psum_{c}"))
        if c in needs_sq:
            offsets.append(F.sum(f"_ss_{c}").over(before_run).alias(f"_pss_{c}"))
        if c in needs_max:
            offsets.append(F.max(f"_max_{c}").over(before_run).alias(f"_pmax_{c}"))
        if c in needs_prev:
            offsets.append(F.lag(f"_last_{c}").over(by_run).alias(f"_plast_{c}"))
    run_offsets = runs.select("_chunk", *key, *offsets)

    # Running window inside each run.
    in_run = Window.partitionBy("_chunk", *key).orderBy(*order)
    before = in_run.rowsBetween(Window.unboundedPreceding, -1)
    local = [(F.row_number().over(in_run) - 1).alias("_ln")]
    for c in sources:
        x = F.col(c)
        local.append(F.count(x).over(before).alias(f"_lcnt_{c}"))
        if c in needs_sum:
            local.append(F.sum(_exact(x, integral[c])).over(before).alias(f"_lsum_{c}"))
        if c in needs_sq:
            local.append(F.sum(_exact(x, integral[c]) * _exact(x, integral[c])).over(before).alias(f"_lss_{c}"))
        if c in needs_max:
            local.append(F.max(x).over(before).alias(f"_lmax_{c}"))
        if c in needs_prev:
            local.append(F.lag(x).over(in_run).alias(f"_lprev_{c}"))
    rows = staged.select("*", *local).join(run_offsets, ["_chunk", *key], "left")

    out = []
    for s in specs:
        c = s.source
        if s.kind == "count":
            out.append((F.col("_pn") + F.col("_ln")).alias(s.name))
            continue
        cnt = F.col(f"_pcnt_{c}") + F.col(f"_lcnt_{c}")
        if s.kind == "sum":
            total = (F.coalesce(F.col(f"_psum_{c}"), F.lit(0))
                     + F.coalesce(F.col(f"_lsum_{c}"), F.lit(0)))
            out.append(F.when(cnt > 0, total.cast("bigint" if integral[c] else "double"))
                       .alias(s.name))
        elif s.kind == "mean":
            total = (F.coalesce(F.col(f"_psum_{c}"), F.lit(0))
                     + F.coalesce(F.col(f"_lsum_{c}"), F.lit(0)))
            out.append(F.when(cnt > 0, total.cast("double") / cnt).alias(s.name))
        elif s.kind == "max":
            out.append(F.greatest(F.col(f"_pmax_{c}"), F.col(f"_lmax_{c}")).alias(s.name))
        elif s.kind == "prev":
            out.append(F.when(F.col("_ln") > 0, F.col(f"_lprev_{c}"))
                       .otherwise(F.col(f"_plast_{c}")).alias(s.name))
        elif s.kind == "stddev":
            total = (F.coalesce(F.col(f"_psum_{c}"), F.lit(0))
                     + F.coalesce(F.col(f"_lsum_{c}"), F.lit(0)))
            squares = (F.coalesce(F.col(f"_pss_{c}"), F.lit(0))
                       + F.coalesce(F.col(f"_lss_{c}"), F.lit(0)))
            if integral[c]:
                # Exact integer numerator n*sum(x^2) - sum(x)^2, then one division.
                n, whole = cnt.cast(DecimalType(19, 0)), total.cast(DecimalType(19, 0))
                numer = (n * squares - whole * whole).cast("double")
                var = numer / (cnt.cast("double") * (cnt - 1).cast("double"))
            else:
                var = ((squares - total * total / cnt) / (cnt - 1)).cast("double")
            out.append(F.when(cnt >= 2, F.sqrt(F.greatest(var, F.lit(0.0)))).alias(s.name))
    helper = [c for c in rows.columns if c.startswith("_")]
    return rows.select(*[c for c in rows.columns if c not in helper], *out)
