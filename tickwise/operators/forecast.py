"""Forecasts of volatility over the next trading days, from a linear model shared by all symbols.

Volatility comes in calm and wild stretches and returns slowly to its usual
level.  So the logarithm of the coming volatility is explained by those of the
last month, quarter and year; logarithms keep single wild months from ruling
the fit.  A model is five numbers and is kept as a one-row table.
"""

from __future__ import annotations

import datetime as dt
import math
from dataclasses import dataclass

from pyspark.ml.feature import VectorAssembler
from pyspark.ml.regression import LinearRegression
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tickwise.functions.exprs import series_window
from tickwise.operators.analytics import ANNUALISE

HORIZON = 20
SPANS = (20, 60, 250)  # returns looked back upon: a month, a quarter, a year
LEAST, MOST = 0.01, 1e6  # volatility in percent a year that a logarithm is taken of


@dataclass
class VolatilityModel:
    """Weights of the past volatilities, all as logarithms, and what is added to them."""

    intercept: float
    weights: list[float]
    trained_before: dt.date

    SCHEMA = "intercept double, weights array<double>, trained_before date"

    def forecast(self) -> Column:
        terms = [F.log(f"vol_{n}") * w for n, w in zip(SPANS, self.weights)]
        # A forecast stays among the volatilities that the model can know.
        return F.greatest(F.lit(LEAST), F.exp(F.least(sum(terms, F.lit(self.intercept)), F.lit(math.log(MOST)))))


def volatility_history(returns: DataFrame) -> DataFrame:
    """Each date with the volatilities up to it and the one that followed.

    Takes symbol, date and daily_return.  Dates with fewer than 20 earlier ones
    are left out; longer spans use what there is.  ``actual_vol`` is NULL
    until 20 returns have followed, the last of them on ``known_on``.
    """
    series = series_window("date")

    def spread(first: int, last: int) -> Column:
        return F.stddev_samp("daily_return").over(series.rowsBetween(first, last)) * 100 * ANNUALISE

    past = [F.least(F.greatest(F.coalesce(spread(1 - n, 0), F.lit(LEAST)), F.lit(LEAST)), F.lit(MOST)).alias(f"vol_{n}") for n in SPANS]
    known_on = F.lead("date", HORIZON).over(series)
    rows = returns.select(
        "symbol", "date", *past, known_on.alias("known_on"), F.row_number().over(series).alias("_n"),
        F.when(known_on.isNotNull(), spread(1, HORIZON)).alias("actual_vol"),
    )
    return rows.where(F.col("_n") > HORIZON).drop("_n")


def train_volatility(history: DataFrame, split: dt.date) -> VolatilityModel:
    """Fit the model to all rows whose outcome was known before ``split``; without any, last month's volatility is the forecast."""
    known = history.where((F.col("known_on") < F.lit(split)) & F.col("actual_vol").isNotNull())
    if known.isEmpty():
        return VolatilityModel(0.0, [1.0] + [0.0] * (len(SPANS) - 1), split)
    logs = known.select(*[F.log(f"vol_{n}").alias(f"vol_{n}") for n in SPANS], F.log(F.greatest("actual_vol", F.lit(LEAST))).alias("label"))
    rows = VectorAssembler(inputCols=[f"vol_{n}" for n in SPANS], outputCol="features").transform(logs)
    fitted = LinearRegression(regParam=1e-4).fit(rows)
    return VolatilityModel(float(fitted.intercept), [float(w) for w in fitted.coefficients], split)
