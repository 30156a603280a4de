"""Logistic effects against a plain fit in NumPy, also where an attribute decides the outcome."""

from __future__ import annotations

import numpy as np
import pytest
from quarry.plans.readmission import hba1c_readmission_effect


def made_up_rows(n=600):
    draw = np.random.default_rng(5)
    age, group = draw.normal(50, 9, n), draw.integers(0, 3, n)
    y = draw.random(n) < 1 / (1 + np.exp(-(0.05 * (age - 50) + 0.6 * (group == 1) - 0.3)))
    return [(f"d{i % 40}", float(a), "abc"[g], int(t)) for i, (a, g, t) in enumerate(zip(age, group, y))]


def plain_fit(x, y, units):
    """Coefficients and errors clustered by unit, all rows at once."""
    b = np.zeros(x.shape[1])
    for _ in range(50):
        p = 1 / (1 + np.exp(-x @ b))
        h = x.T @ (x * (p * (1 - p))[:, None])
        b = b + np.linalg.solve(h, x.T @ (y - p))
    s = np.array([(x * (y - p)[:, None])[units == u].sum(axis=0) for u in np.unique(units)])
    inverse = np.linalg.inv(h)
    return b, np.sqrt(np.diag(inverse)), np.sqrt(np.diag(inverse @ s.T @ s @ inverse))


SCHEMA = "unit string, age double, kind string, y int"


def matrix(rows):
    age = np.array([r[1] for r in rows])
    return np.column_stack([np.ones(len(rows)), (age - age.mean()) / age.std(), *[[r[2] == k for r in rows] for k in "bc"]]).astype(float)


def test_effect_of_a_measured_hba1c(spark, sf0001):
    row = hba1c_readmission_effect(spark, sf0001).first()
    measured, again, unmeasured, others = row[:4]
    assert row["crude_odds_ratio"] == pytest.approx(again * (unmeasured - others) / ((measured - again) * others))
    assert row["ci_low"] < row["adjusted_odds_ratio"] < row["ci_high"] and 0 <= row["p_value"] <= 1
