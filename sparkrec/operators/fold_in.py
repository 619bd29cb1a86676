"""Factor vectors for users a fitted model does not know, from their own ratings.

With the item factors fixed, a user's vector is the solution of one small
regularised least squares problem. Its normal equations are sums over the user's
ratings, so they are combined map-side like any other aggregate: a user with very
many ratings never has to fit into one task. Only the solving, of one small system
for each user, runs in numpy.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

REG_PARAM = 0.1


def fold_in(ratings: DataFrame, user: str, rank: int, reg_param: float = REG_PARAM) -> DataFrame:
    """(user, features) for every user in ``ratings``.

    ``ratings`` holds one row for each user and item: ``features`` of the item,
    the number of ratings ``n`` and their sum ``total``. The vector x minimises
    the squared errors plus ``reg_param`` times the user's ratings times |x|^2.
    """
    y = [F.col("features")[i].cast("double") for i in range(rank)]
    upper = [(i, j) for i in range(rank) for j in range(i, rank)]
    sums = ratings.groupBy(user).agg(
        F.sum("n").cast("double").alias("ratings"),
        F.array(*[F.sum(F.col("n") * y[i] * y[j]) for i, j in upper]).alias("products"),
        F.array(*[F.sum(F.col("total") * y[i]) for i in range(rank)]).alias("targets"),
    )
    rows, columns = np.array(upper).T

    @F.pandas_udf("array<float>")
    def solved(n: pd.Series, products: pd.Series, targets: pd.Series) -> pd.Series:
        if n.empty:
            return pd.Series([], dtype=object)
        left = np.zeros((len(n), rank, rank))
        left[:, rows, columns] = left[:, columns, rows] = np.stack(products.to_list())
        left += reg_param * n.to_numpy()[:, None, None] * np.eye(rank)
        x = np.linalg.solve(left, np.stack(targets.to_list())[:, :, None])[:, :, 0]
        return pd.Series(list(x.astype(np.float32)), index=n.index)

    return sums.select(user, solved("ratings", "products", "targets").alias("features"))
