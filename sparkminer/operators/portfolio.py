"""Portfolio analytics: return moments per portfolio and minimum-variance weights (Markowitz 1952).

Moments are grouped aggregates and a self-join on (portfolio, period); the optimisation solves
one small linear system per portfolio inside ``applyInPandas``, so many portfolios and targets
are solved in parallel while each task holds only one portfolio's n x n moments.
"""

from __future__ import annotations

import sys

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark import cloudpickle

# Python workers receive this module's functions by value, so executors need not install the package.
cloudpickle.register_pickle_by_value(sys.modules[__name__])


def return_moments(returns: DataFrame) -> DataFrame:
    """``(portfolio_id, asset_i, asset_j, mean_i, mean_j, n, cov)`` for every ordered asset pair.

    Repeated rows count once and null returns are ignored. cov is the sample covariance over the
    n periods where both assets have a return (null when n < 2).
    """
    r = returns.where(F.col("ret").isNotNull()).select("portfolio_id", "period", "asset", "ret").distinct()
    means = r.groupBy("portfolio_id", "asset").agg(F.avg("ret").alias("mean"))
    a = r.select("portfolio_id", "period", F.col("asset").alias("asset_i"), F.col("ret").alias("ri"))
    b = r.select("portfolio_id", "period", F.col("asset").alias("asset_j"), F.col("ret").alias("rj"))
    co = a.join(b, ["portfolio_id", "period"]).groupBy("portfolio_id", "asset_i", "asset_j").agg(
        F.count(F.lit(1)).alias("n"), F.covar_samp("ri", "rj").alias("cov"))
    mi = means.select("portfolio_id", F.col("asset").alias("asset_i"), F.col("mean").alias("mean_i"))
    mj = means.select("portfolio_id", F.col("asset").alias("asset_j"), F.col("mean").alias("mean_j"))
    pairs = mi.join(mj, "portfolio_id")
    out = pairs.join(co, ["portfolio_id", "asset_i", "asset_j"], "left")
    return out.select("portfolio_id", "asset_i", "asset_j", "mean_i", "mean_j",
                      F.coalesce("n", F.lit(0)).cast("bigint").alias("n"),
                      F.when(F.col("n") >= 2, F.col("cov")).alias("cov"))


WEIGHTS_SCHEMA = "portfolio_id long, asset string, target double, weight double, variance double"


def solve_min_variance(cov: np.ndarray, means: np.ndarray, target: float) -> np.ndarray | None:
    """Weights minimising w'Cw with m.w = target and 1.w = 1, from the stationarity system

    C w - a m - b 1 = 0, m.w = target, 1.w = 1. Returns None for a singular system.
    """
    n = len(means)
    k = np.zeros((n + 2, n + 2))
    k[:n, :n] = cov
    k[:n, n] = -means
    k[:n, n + 1] = -1.0
    k[n, :n] = means
    k[n + 1, :n] = 1.0
    rhs = np.zeros(n + 2)
    rhs[n] = target
    rhs[n + 1] = 1.0
    if not np.all(np.isfinite(k)):
        return None
    # returns are tiny next to the ones, so rows and columns are scaled before the rank is judged
    rows = np.abs(k).max(1, keepdims=True)
    if not rows.all():
        return None
    columns = np.abs(k / rows).max(0)
    scaled = k / rows / columns
    if np.linalg.matrix_rank(scaled) < n + 2:
        return None
    return (np.linalg.solve(scaled, rhs / rows[:, 0]) / columns)[:n]


def _solve_group(pdf: pd.DataFrame) -> pd.DataFrame:
    assets = sorted(set(pdf["asset_i"]))
    idx = {a: i for i, a in enumerate(assets)}
    n = len(assets)
    cov = np.full((n, n), np.nan)
    means = np.full(n, np.nan)
    for r in pdf.itertuples(index=False):
        i, j = idx[r.asset_i], idx[r.asset_j]
        cov[i, j] = np.nan if r.cov is None or pd.isna(r.cov) else r.cov
        means[i] = r.mean_i
    target = float(np.mean(means))
    w = solve_min_variance(cov, means, target) if not np.isnan(cov).any() else None
    var = float(w @ cov @ w) if w is not None else None
    return pd.DataFrame({
        "portfolio_id": [int(pdf["portfolio_id"].iloc[0])] * n,
        "asset": assets,
        "target": [target] * n,
        "weight": list(w) if w is not None else [None] * n,
        "variance": [var] * n,
    })


def min_variance_portfolios(moments: DataFrame) -> DataFrame:
    """``(portfolio_id, asset, target, weight, variance)`` per portfolio; target = mean of asset means.

    A singular system, or a null covariance, gives null weights for that portfolio only.
    """
    return moments.groupBy("portfolio_id").applyInPandas(_solve_group, WEIGHTS_SCHEMA)
