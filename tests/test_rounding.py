"""Rounding of decimal ties that doubles hold a hair too low, and of values that merely come close to a tie."""

from __future__ import annotations

from tickwise.functions.exprs import round_half_away

CASES = [
    (1.005, 2, 1.01),
    (-1.005, 2, -1.01),
    (7.0149999995, 2, 7.01),
    ((5000.25 - 5000.0) / 5000.0 * 100, 2, 0.01),
    (0.004999, 2, 0.0),
    (123456789.0, 4, 123456789.0),
    (None, 2, None),
]


def test_ties_and_near_ties(spark):
    rows = spark.createDataFrame([(i, v) for i, (v, _, _) in enumerate(CASES)], "i int, v double")
    for i, (value, digits, want) in enumerate(CASES):
        assert rows.where(f"i = {i}").select(round_half_away("v", digits)).first()[0] == want, value
