"""Stock summaries, JDBC round trips, portfolio weights and the gradient-descent fixture."""

import datetime as dt
import os
import tempfile
from decimal import Decimal

import numpy as np
import pytest
from pyspark.sql import functions as F

from sparkminer.operators import classify as M
from sparkminer.operators import portfolio as Q

UTC = dt.timezone.utc


def stock_rows(spark, rows):
    return spark.createDataFrame(rows, "id long, stock_date timestamp, warehouse_id string, item_name string, "
                                 "opening_stock int, receipts int, issues int, unit_value decimal(10,2)")


def test_three_asset_portfolio():
    cov = np.array([[0.04, 0.01, 0.0], [0.01, 0.09, 0.0], [0.0, 0.0, 0.16]])
    w = Q.solve_min_variance(cov, np.array([0.05, 0.10, 0.15]), 0.10)
    assert w == pytest.approx([0.326923, 0.346154, 0.326923], abs=1e-6)
    assert float(w @ cov @ w) == pytest.approx(0.034423, abs=1e-6)
    assert Q.solve_min_variance(np.zeros((2, 2)), np.array([0.1, 0.1]), 0.1) is None


def test_moments_and_weights_meet_constraints(spark):
    rng = np.random.default_rng(1)
    rows = []
    for p in (1, 2):
        for t in range(40):
            for a in ("A", "B", "C"):
                rows.append((p, dt.date(2025, 1, 1) + dt.timedelta(days=t), a, float(rng.normal(0.01 * (ord(a) - 64), 0.02))))
    rows.append(rows[0])
    rows.append((1, dt.date(2025, 1, 1), "D", None))
    df = spark.createDataFrame(rows, "portfolio_id long, period date, asset string, ret double")
    mom = Q.return_moments(df)
    assert mom.count() == 18
    w = Q.min_variance_portfolios(mom).collect()
    for p in (1, 2):
        ws = [r for r in w if r.portfolio_id == p]
        assert sum(r.weight for r in ws) == pytest.approx(1.0)
        means = {r.asset_i: r.mean_i for r in mom.where(F.col("portfolio_id") == p).collect()}
        assert sum(r.weight * means[r.asset] for r in ws) == pytest.approx(ws[0].target)


def test_gradient_descent_fixture(spark):
    pts = spark.createDataFrame([(1.0, [1.0, 2.0]), (1.0, [2.0, 1.0]), (0.0, [-1.0, -1.5]), (0.0, [-2.0, 0.5])],
                                "y double, x array<double>")
    w = {r.feature: r.weight for r in M.logistic_gradient_descent(pts, 2, iterations=10, tol=0.0).collect()}
    assert w[0] == pytest.approx(1.334953, abs=1e-6) and w[1] == pytest.approx(0.813493, abs=1e-6)
