"""Percentiles by group."""

from __future__ import annotations

from collections.abc import Sequence
from fractions import Fraction

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from quarry.operators.joins import bounded_broadcast
from quarry.sources.store import materialize



def nearest_rank(df: DataFrame, groups: Sequence[str], value: str,
                 percents: dict[str, float], bucket_width: float) -> DataFrame:
    """Exact nearest-rank percentiles: for each fraction p, the smallest value v such that
    at least p of the group's values are at most v.

    Works in two passes so that no task ever sorts a whole group:
    1. counts per (group, value bucket of ``bucket_width``), cumulated over buckets
       (one row per bucket, small), locate the bucket holding the wanted rank;
    2. only rows of those buckets are counted per distinct value to pick the exact one.

    Returns one row per group with ``n`` (non-null values) and one column per name in
    ``percents``.
    """
    groups = list(groups)
    names = list(percents)
    v = df.select(*groups, F.col(value).alias("_v")).where(F.col("_v").isNotNull())
    v = v.withColumn("_b", F.floor(F.col("_v") / F.lit(bucket_width)))
    # Both passes read the values; compute them once.
    v = materialize(v, "percentile-values")

    hist = v.groupBy(*groups, "_b").agg(F.count("*").alias("_c"))
    by_group = Window.partitionBy(*groups)
    cum = Window.partitionBy(*groups).orderBy("_b").rowsBetween(Window.unboundedPreceding, 0)
    hist = hist.withColumn("_n", F.sum("_c").over(by_group)).withColumn(
        "_cum", F.sum("_c").over(cum)
    )
    # rank k = ceil(p * n), computed in integers to avoid floating point edge cases
    pct = F.explode(F.array(*[
        F.struct(F.lit(name).alias("name"),
                 F.lit(Fraction(p).limit_denominator(1_000_000).numerator).alias("num"),
                 F.lit(Fraction(p).limit_denominator(1_000_000).denominator).alias("den"))
        for name, p in percents.items()
    ]))
    hist = hist.withColumn("_p", pct)
    k = F.greatest(
        F.lit(1),
        ((F.col("_p.num") * F.col("_n") + F.col("_p.den") - 1) / F.col("_p.den")).cast("bigint"),
    )
    hist = hist.withColumn("_k", k)
    targets = hist.where((F.col("_cum") - F.col("_c") < F.col("_k")) & (F.col("_k") <= F.col("_cum")))
    targets = targets.select(
        *groups, "_b", F.col("_p.name").alias("_name"), "_n",
        (F.col("_k") - (F.col("_cum") - F.col("_c"))).alias("_k_in"),
    )

    # Pass 2: only the rows inside target buckets (one bucket per group and percentile).
    # one row per (group, percentile): broadcast unless there are very many groups
    t = bounded_broadcast(targets.select(*[F.col(g).alias(f"_t_{g}") for g in groups],
                                         F.col("_b").alias("_t_b"), "_name", "_k_in"))
    cond = F.col("_b") == F.col("_t_b")
    for g in groups:
        cond = cond & F.col(g).eqNullSafe(F.col(f"_t_{g}"))
    inside = v.join(t, cond).select(*groups, "_v", "_name", "_k_in")
    counts = inside.groupBy(*groups, "_name", "_k_in", "_v").agg(F.count("*").alias("_c"))
    wv = Window.partitionBy(*groups, "_name").orderBy("_v").rowsBetween(Window.unboundedPreceding, 0)
    counts = counts.withColumn("_cum", F.sum("_c").over(wv))
    picked = counts.where((F.col("_cum") >= F.col("_k_in")) & (F.col("_cum") - F.col("_c") < F.col("_k_in")))

    sizes = hist.select(*groups, "_n").distinct()
    wide = picked.groupBy(*groups).pivot("_name", names).agg(F.first("_v"))
    wide = wide.select(*[F.col(g).alias(f"_w_{g}") for g in groups], *names)
    cond = None
    for g in groups:
        e = sizes[g].eqNullSafe(wide[f"_w_{g}"])
        cond = e if cond is None else cond & e
    out = sizes.join(wide, cond, "left")
    return out.select(*groups, F.col("_n").alias("n"), *names)
