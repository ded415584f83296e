"""Grouped statistics as built-in aggregate expressions.

All operators return aggregate Columns or DataFrames built from
``groupBy(...).agg(...)`` so Spark computes partial aggregates map-side and
shuffles only one row per group and task.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from almanac.operators.graph import cut_lineage


def covariance(x: Column, y: Column) -> Column:
    """Mean product of the deviations from both means, over the rows where neither side is NULL."""
    return F.covar_pop(x, y)


def pearson(x: Column, y: Column, name: str = "r") -> list[Column]:
    """Pearson correlation over complete pairs as one aggregate column.

    Population covariance over the product of population deviations; NULL
    with fewer than two pairs or a constant side (where ``corr`` would
    divide by zero).  Only rows where both sides are non-NULL count.
    """
    both = x.isNotNull() & y.isNotNull()
    xs, ys = F.when(both, x), F.when(both, y)
    vx, vy = F.var_pop(xs), F.var_pop(ys)
    r = F.when((F.count(xs) >= 2) & (vx > 0) & (vy > 0),
               covariance(xs, ys) / F.sqrt(vx * vy))
    return [r.alias(name)]


def population_spread(df: DataFrame, col: str, by: Sequence[str] = ()) -> DataFrame:
    """Variance and standard deviation with divisor n, per group."""
    return df.groupBy(*by).agg(F.count(col).alias("n"), F.var_pop(col).alias("variance"),
                               F.stddev_pop(col).alias("stddev"))


def weighted_mean(df: DataFrame, x: str, w: str | Column, by: Sequence[str] = ()) -> DataFrame:
    """Sum of x*w over sum of w on complete pairs; NULL when the weights sum to 0."""
    wc = F.col(w) if isinstance(w, str) else w
    both = F.col(x).isNotNull() & wc.isNotNull()
    num = F.sum(F.when(both, F.col(x) * wc))
    den = F.sum(F.when(both, wc))
    return df.groupBy(*by).agg(F.when(den != 0, num / den).alias("weighted_mean"),
                               F.count(F.when(both, 1)).alias("pairs"))


def fixed_bin(x: Column, lo: Column | float, width: Column | float, n: int) -> Column:
    """Bin 1..n of ``lo + (b-1)*width <= x < lo + b*width``, with ``x = hi`` in bin n.

    The bin is first estimated by division, then moved by one where
    rounding put it on the wrong side of an edge, so the edges are exactly
    those of the definition.
    """
    lo_c = lo if isinstance(lo, Column) else F.lit(lo)
    w_c = width if isinstance(width, Column) else F.lit(width)
    b0 = F.least(F.lit(n), F.greatest(F.lit(1), F.floor((x - lo_c) / w_c).cast("long") + 1))
    return (F.when((x < lo_c + (b0 - 1) * w_c) & (b0 > 1), b0 - 1)
            .when((x >= lo_c + b0 * w_c) & (b0 < n), b0 + 1)
            .otherwise(b0))


def histogram_auto(df: DataFrame, col: str, bins: int, by: Sequence[str]) -> DataFrame:
    """Histogram with ``bins`` equal bins spanning each group's own min to max.

    Equal values are counted first, so the rows are read once; bounds and bins
    come from the counts.  A constant group gets one bin holding all its values.
    """
    x = F.col(col)
    values = cut_lineage(df.where(x.isNotNull()).groupBy(*by, col).agg(F.count(F.lit(1)).alias("count")))
    bounds = (values.groupBy(*by).agg(F.min(x).alias("lo"), F.max(x).alias("hi"))
              .withColumn("width", (F.col("hi") - F.col("lo")) / bins))
    joined = values.join(bounds, list(by))
    b = F.when(F.col("lo") == F.col("hi"), F.lit(1).cast("long")) \
        .otherwise(fixed_bin(x, F.col("lo"), F.col("width"), bins))
    counted = joined.groupBy(*by, b.alias("bin"), "lo", "hi", "width").agg(F.sum("count").alias("count"))
    lo, w = F.col("lo"), F.col("width")
    return counted.select(
        *by, F.col("bin").cast("int").alias("bin"),
        (lo + (F.col("bin") - 1) * w).alias("bin_low"),
        (lo + F.col("bin") * w).alias("bin_high"), "count")


def histogram_fixed(df: DataFrame, col: str, lo: float, hi: float, bins: int,
                    by: Sequence[str] = ()) -> DataFrame:
    """Fixed-edge histogram: bins 1..n over [lo, hi], ``hi`` in bin n, 0 below, n+1 above."""
    x = F.col(col)
    width = (hi - lo) / bins
    b = (F.when(x < lo, F.lit(0).cast("long"))
         .when(x > hi, F.lit(bins + 1).cast("long"))
         .otherwise(fixed_bin(x, lo, width, bins)))
    counted = (df.where(x.isNotNull()).groupBy(*by, b.alias("bin"))
               .agg(F.count(F.lit(1)).alias("count")))
    return counted.select(
        *by, F.col("bin").cast("int").alias("bin"),
        F.when(F.col("bin") >= 1, F.lit(lo) + (F.col("bin") - 1) * width).alias("bin_low"),
        "count")


def confusion_counts(df: DataFrame, label: str, prediction: str, by: Sequence[str] = ()) -> DataFrame:
    """Rows per (group, label, prediction)."""
    return df.groupBy(*by, label, prediction).agg(F.count(F.lit(1)).alias("n"))


def weighted_f1(df: DataFrame, label: str, prediction: str, by: Sequence[str] = ()) -> DataFrame:
    """Accuracy and per-class F1 weighted by true class size, per group.

    F1 of class c is 2*tp / (predicted c + actual c), which equals
    2PR/(P+R) and is 0 when the class is never predicted.
    """
    counts = confusion_counts(df, label, prediction, by)
    actual = counts.groupBy(*by, F.col(label).alias("c")).agg(F.sum("n").alias("actual"))
    predicted = counts.groupBy(*by, F.col(prediction).alias("c")).agg(F.sum("n").alias("predicted"))
    tp = counts.where(F.col(label) == F.col(prediction)).select(*by, F.col(label).alias("c"),
                                                                F.col("n").alias("tp"))
    per_class = (actual.join(predicted, [*by, "c"], "full")
                 .join(tp, [*by, "c"], "left")
                 .na.fill(0, ["actual", "predicted", "tp"]))
    f1 = F.when(F.col("actual") + F.col("predicted") > 0,
                2.0 * F.col("tp") / (F.col("actual") + F.col("predicted"))).otherwise(0.0)
    out = per_class.groupBy(*by).agg(
        F.sum("actual").alias("pairs"),
        F.sum("tp").alias("correct"),
        F.sum(F.col("actual") * f1).alias("wf1"))
    return out.select(*by, "pairs", (F.col("correct") / F.col("pairs")).alias("accuracy"),
                      (F.col("wf1") / F.col("pairs")).alias("weighted_f1"))


def weighted_f1_binary(df: DataFrame, label: str, prediction: str, by: Sequence[str] = ()) -> DataFrame:
    """Weighted F1 for 0/1 labels in a single aggregate per group."""
    a, p = F.col(label), F.col(prediction)

    def cnt(cond):
        return F.count(F.when(cond, 1))

    agg = df.groupBy(*by).agg(
        F.count(F.lit(1)).alias("pairs"), cnt(a == p).alias("correct"),
        cnt(a == 1).alias("a1"), cnt(a == 0).alias("a0"),
        cnt(p == 1).alias("p1"), cnt(p == 0).alias("p0"),
        cnt((a == 1) & (p == 1)).alias("t1"), cnt((a == 0) & (p == 0)).alias("t0"))
    c = F.col

    def f1(t, ac, pc):
        return F.when(c(ac) + c(pc) > 0, 2.0 * c(t) / (c(ac) + c(pc))).otherwise(0.0)

    return agg.select(
        *by, "pairs", (c("correct") / c("pairs")).alias("accuracy"),
        ((c("a1") / c("pairs")) * f1("t1", "a1", "p1")
         + (c("a0") / c("pairs")) * f1("t0", "a0", "p0")).alias("weighted_f1"))


def rank_auc(df: DataFrame, label: str, score: str, by: Sequence[str] = ()) -> DataFrame:
    """Area under the ROC curve by the rank-sum form, ties counted one half.

    Scores are first collapsed to (group, score) with positive and negative
    counts, so the window that accumulates negatives below each score runs
    over distinct scores, not rows.
    """
    from pyspark.sql import Window

    per_score = (df.where(F.col(score).isNotNull() & F.col(label).isNotNull())
                 .groupBy(*by, score)
                 .agg(F.count(F.when(F.col(label) == 1, 1)).alias("pos"),
                      F.count(F.when(F.col(label) != 1, 1)).alias("neg")))
    w = (Window.partitionBy(*by).orderBy(score)
         .rowsBetween(Window.unboundedPreceding, -1)) if by else \
        Window.orderBy(score).rowsBetween(Window.unboundedPreceding, -1)
    below = F.coalesce(F.sum("neg").over(w), F.lit(0))
    scored = per_score.withColumn("wins", F.col("pos") * (below + 0.5 * F.col("neg")))
    out = scored.groupBy(*by).agg(F.sum("pos").alias("positives"), F.sum("neg").alias("negatives"),
                                  F.sum("wins").alias("wins"))
    return out.select(*by, "positives", "negatives",
                      F.when((F.col("positives") > 0) & (F.col("negatives") > 0),
                             F.col("wins") / (F.col("positives") * F.col("negatives"))).alias("auc"))
