"""Least squares on any list of basis functions, group by group.

Each task reduces the rows that it holds of a group to a small triangular
matrix by a QR decomposition.  The matrices of a group are stacked and
decomposed once more, which gives the same as all its rows at once.  Unlike
sums of products, this keeps full precision for nearly dependent functions.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

#: Functions count as dependent when a unit combination of them, each scaled to length 1, is shorter than this.
DEPENDENT = 1e-10


def _reduced(rows: np.ndarray) -> np.ndarray:
    """The triangular factor of the rows, which has all that the fit needs."""
    return np.linalg.qr(rows, mode="r")


def fit_basis(df: DataFrame, by: Sequence[str], target: Column, basis: Sequence[Column]) -> DataFrame:
    """(by, weights): the weights of ``basis`` whose sum comes nearest to ``target`` in each group.

    Rows with a NULL anywhere do not count.  ``weights`` is NULL if they are
    not unique, as for groups with too few different rows.
    """
    by, size = list(by), len(basis)
    rows = df.select(*by, F.array(*[c.cast("double") for c in [*basis, target]]).alias("row")).where(
        F.forall("row", lambda x: x.isNotNull()))
    keys = StructType([rows.schema[c] for c in by])

    def reduce(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            parts = [(*key, _reduced(np.stack(part["row"])).ravel()) for key, part in batch.groupby(by, dropna=False)]
            yield pd.DataFrame(parts, columns=[*by, "part"])

    def solve(group: pd.DataFrame) -> pd.DataFrame:
        whole = _reduced(np.concatenate([part.reshape(-1, size + 1) for part in group["part"]]))
        matrix, values = whole[:, :size], whole[:, size]
        lengths = np.linalg.norm(matrix, axis=0)
        weights = None
        if len(matrix) >= size and lengths.all():
            u, s, v = np.linalg.svd(matrix / lengths, full_matrices=False)
            if s[-1] > DEPENDENT:
                weights = (v.T @ (u.T @ values / s)) / lengths
        return pd.DataFrame([[*group[by].iloc[0], weights]], columns=[*by, "weights"])

    parts = rows.mapInPandas(reduce, StructType([*keys, *StructType.fromDDL("part array<double>")]))
    return parts.groupBy(*by).applyInPandas(solve, StructType([*keys, *StructType.fromDDL("weights array<double>")]))


def weighted(weights: Column, basis: Sequence[Column], places: Sequence[int]) -> Column:
    """The sum of the chosen functions times their weights."""
    total = F.lit(0.0)
    for i in places:
        total = total + weights[i] * basis[i]
    return total
