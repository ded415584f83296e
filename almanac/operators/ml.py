"""Model preparation, fitting and scoring on DataFrames with Spark MLlib.

Only model parameters (means, coefficients, importances) reach the driver;
training data and predictions stay distributed.
"""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
from pyspark.ml.clustering import KMeans
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

SPLIT_SEED = 20240607
_HASH_SPAN = float(1 << 53)


def unit_hash(seed: int, *cols: str | Column) -> Column:
    """A uniform number in [0, 1) that depends only on the columns and the seed."""
    h = F.xxhash64(F.lit(seed), *[F.col(c) if isinstance(c, str) else c for c in cols])
    return F.pmod(h, F.lit(1 << 53)).cast("double") / _HASH_SPAN


def hashed_split(df: DataFrame, key: Sequence[str], seed: int = SPLIT_SEED,
                 train_fraction: float = 0.8, name: str = "is_train") -> DataFrame:
    """Mark rows for training by a hash of their key and the seed.

    A row's side depends only on its key and the seed, never on partitioning,
    order or other rows, so new rows leave existing assignments unchanged.
    """
    return df.withColumn(name, unit_hash(seed, *key) < train_fraction)


def training_means(train: DataFrame, cols: Sequence[str]) -> dict[str, float]:
    """Column means over the training rows (0 for a column NULL everywhere)."""
    row = train.agg(*[F.avg(c).alias(c) for c in cols]).first()
    return {c: (0.0 if row[c] is None else float(row[c])) for c in cols}


def impute(df: DataFrame, means: dict[str, float]) -> DataFrame:
    """Fill NULL features with the given means."""
    return df.select(*[F.coalesce(F.col(c), F.lit(means[c])).alias(c) if c in means else F.col(c)
                       for c in df.columns])


def assemble(df: DataFrame, features: Sequence[str], out: str = "features") -> DataFrame:
    """Put feature columns into one MLlib vector column."""
    return VectorAssembler(inputCols=list(features), outputCol=out).transform(df)


def prepared_split(df: DataFrame, label: str, features: Sequence[str], key: Sequence[str],
                   seed: int = SPLIT_SEED) -> tuple[DataFrame, DataFrame]:
    """Drop unlabelled rows, split by hash, impute with training means only, assemble.

    Splitting comes first so test rows never inform the imputed means.
    """
    labelled = df.where(F.col(label).isNotNull())
    split = hashed_split(labelled, key, seed)
    train = split.where(F.col("is_train"))
    test = split.where(~F.col("is_train"))
    means = training_means(train, features)
    train = assemble(impute(train, means), features).select(label, "features")
    test = assemble(impute(test, means), features).select(label, "features")
    return train, test


def regression_metrics(pred: DataFrame, label: str, prediction: str = "prediction") -> DataFrame:
    """Root mean squared error and R squared (about the mean of the labels)."""
    err = F.col(label) - F.col(prediction)
    agg = pred.agg(F.count(F.lit(1)).alias("n"), F.sum(err * err).alias("sse"),
                   F.var_pop(label).alias("var"))
    sst = F.col("var") * F.col("n")
    return agg.select("n", F.sqrt(F.col("sse") / F.col("n")).alias("rmse"),
                      F.when(sst > 0, 1 - F.col("sse") / sst).alias("r2"))


def binary_auc(pred: DataFrame, label: str, score: str) -> float | None:
    """Exact area under the ROC curve with ties counted half.

    ``numBins=0`` keeps every distinct score (no down-sampling); the curve is
    built from a distributed sort, and its trapezoid area is the rank-sum
    statistic with tied scores counted one half.
    """
    counts = pred.agg(F.count(F.when(F.col(label) == 1, 1)).alias("p"),
                      F.count(F.when(F.col(label) != 1, 1)).alias("n")).first()
    if not counts["p"] or not counts["n"]:
        return None
    evaluator = BinaryClassificationEvaluator(rawPredictionCol=score, labelCol=label,
                                              metricName="areaUnderROC", numBins=0)
    return float(evaluator.evaluate(pred))


def importances(model, features: Sequence[str]) -> list[tuple[str, float]]:
    """(feature, importance) pairs of a tree model, largest first, ties by name."""
    values = model.featureImportances.toArray()
    pairs = [(f, float(v)) for f, v in zip(features, values)]
    return sorted(pairs, key=lambda p: (-p[1], p[0]))


def least_squares(df: DataFrame, target: str, features: Sequence[str],
                  intercept: bool = True, rcond: float = 1e-10) -> dict:
    """Ordinary least squares through one aggregate of the normal equations.

    Columns are centred with their means (first pass) so the sums of
    products stay well conditioned; the small (p x p) system is solved on
    the driver.  Returns coefficients (None when the weights are not unique),
    the intercept, rows and R squared.
    """
    cols = list(features)
    complete = df.where(F.col(target).isNotNull())
    for c in cols:
        complete = complete.where(F.col(c).isNotNull())
    means_row = complete.agg(F.count(F.lit(1)).alias("_n"), F.avg(target).alias("_y"),
                             *[F.avg(c).alias(c) for c in cols]).first()
    n = int(means_row["_n"])
    if n == 0:
        return {"rows": 0, "coefficients": None, "intercept": None, "r2": None}
    mx = [float(means_row[c]) for c in cols] if intercept else [0.0] * len(cols)
    my = float(means_row["_y"]) if intercept else 0.0
    xs = [F.col(c) - F.lit(m) for c, m in zip(cols, mx)]
    y = F.col(target) - F.lit(my)
    exprs = []
    for i in range(len(cols)):
        for j in range(i, len(cols)):
            exprs.append(F.sum(xs[i] * xs[j]).alias(f"x{i}_{j}"))
        exprs.append(F.sum(xs[i] * y).alias(f"y{i}"))
    exprs.append(F.sum(y * y).alias("yy"))
    s = complete.agg(*exprs).first()
    p = len(cols)
    xtx = np.zeros((p, p))
    xty = np.zeros(p)
    for i in range(p):
        for j in range(i, p):
            xtx[i, j] = xtx[j, i] = s[f"x{i}_{j}"]
        xty[i] = s[f"y{i}"]
    yy = float(s["yy"])
    rank = np.linalg.matrix_rank(xtx, tol=rcond * max(1.0, float(np.abs(xtx).max()))) if p else 0
    if rank < p or (intercept and n < p + 1):
        return {"rows": n, "coefficients": None, "intercept": None, "r2": None}
    beta = np.linalg.solve(xtx, xty) if p else np.zeros(0)
    sse = yy - 2 * float(beta @ xty) + float(beta @ xtx @ beta)
    b0 = my - float(beta @ np.array(mx)) if intercept else 0.0
    r2 = (1 - sse / yy) if yy > 0 else None
    return {"rows": n, "coefficients": [float(b) for b in beta], "intercept": b0, "r2": r2}


def kmeans_clusters(assembled: DataFrame, k: int, seed: int, rounds: int) -> DataFrame:
    """Add ``cluster``: MLlib's k-means, with as many clusters as distinct points if those are fewer."""
    points = len(assembled.select("features").distinct().limit(k).collect())
    if points < 2:
        return assembled.withColumn("cluster", F.lit(0))
    model = KMeans(k=points, seed=seed, maxIter=rounds, tol=0.0, predictionCol="cluster").fit(assembled)
    return model.transform(assembled)
