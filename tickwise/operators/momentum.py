"""Momentum indicators, the signals read off them, and trades on crossover signals."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tickwise.functions.exprs import round_half_away, series_window

RSI_BARS = 14
BAND_BARS, BAND_WIDTH = 20, 2
BLOCK = 1024  # rows; what an average held before that many bars weighs less than double precision resolves


def running_averages(rows: DataFrame, columns: dict[str, tuple[str, float]], first: int = 1) -> DataFrame:
    """Exponential averages of several columns: ``e = x·a + previous·(1 − a)``, starting at a symbol's bar ``first``.

    ``columns`` maps each new column to its source and ``a``, which should be
    at least 0.05; ``rows`` carries the bar number ``rn``.  In each block of
    bars the average is a running weighted sum, to which the previous block's
    end is added.  So all of it is running windows by symbol, without joins.
    """
    series = series_window()
    before = series.rowsBetween(Window.unboundedPreceding, -1)
    upto = series.rowsBetween(Window.unboundedPreceding, 0)
    number = F.col("rn") - (first - 1)
    rows = rows.withColumn("_block", F.floor((number - 1) / BLOCK)).withColumn("_t", number - F.col("_block") * BLOCK)
    within = Window.partitionBy("symbol", "_block").orderBy("timestamp").rowsBetween(Window.unboundedPreceding, 0)
    sums = {}
    for name, (source, a) in columns.items():
        q = F.lit(1 - a)
        value = F.when(number >= 1, F.col(source))
        sums[f"_{name}"] = a * F.pow(q, F.col("_t")) * F.sum(value * F.pow(q, -F.col("_t"))).over(within)
    rows = rows.withColumns(sums)
    averages = {}
    for name, (source, a) in columns.items():
        end = F.last(F.when(F.col("_t") == BLOCK, F.col(f"_{name}")), ignorenulls=True).over(before)
        start = F.first(F.when(number >= 1, F.col(source)), ignorenulls=True).over(upto)
        averages[name] = F.col(f"_{name}") + F.pow(F.lit(1 - a), F.col("_t")) * F.coalesce(end, start)
    return rows.withColumns(averages).drop("_block", "_t", *sums)


def momentum_indicators(clean: DataFrame) -> DataFrame:
    """RSI over 14 bars, MACD (12, 26, 9) and Bollinger Bands (20 bars, 2 deviations) of each clean bar.

    RSI is NULL for a symbol's first 14 bars and where its close has not moved;
    the bands are NULL for the first 19.  Results are rounded to 4 decimals at the end.
    """
    series = series_window()
    change = F.col("close") - F.lag("close").over(series)
    rows = clean.select("symbol", "timestamp", "close", F.row_number().over(series).alias("rn"), change.alias("_change"))
    # The first average is the mean of the first 14 changes; later changes enter one by one.
    opening = series.rowsBetween(1 - RSI_BARS, 0)
    for name, move in (("_rise", F.greatest("_change", F.lit(0.0))), ("_fall", F.greatest(-F.col("_change"), F.lit(0.0)))):
        rows = rows.withColumn(name, move)
        rows = rows.withColumn(name, F.when(F.col("rn") == RSI_BARS + 1, F.avg(name).over(opening)).otherwise(F.col(name)))
    rows = running_averages(rows, {"_gain": ("_rise", 1 / RSI_BARS), "_loss": ("_fall", 1 / RSI_BARS)}, first=RSI_BARS + 1)
    rows = running_averages(rows, {"_fast": ("close", 2 / 13), "_slow": ("close", 2 / 27)}).withColumn("macd", F.col("_fast") - F.col("_slow"))
    rows = running_averages(rows, {"macd_signal": ("macd", 2 / 10)})
    last = series.rowsBetween(1 - BAND_BARS, 0)
    mean, spread = F.avg("close").over(last), BAND_WIDTH * F.stddev_pop("close").over(last)
    full = F.col("rn") >= BAND_BARS
    results = {
        "rsi_14": F.when(F.col("rn") > RSI_BARS, 100 * F.try_divide(F.col("_gain"), F.col("_gain") + F.col("_loss"))),
        "macd": F.col("macd"),
        "macd_signal": F.col("macd_signal"),
        "macd_hist": F.col("macd") - F.col("macd_signal"),
        "bb_upper": F.when(full, mean + spread),
        "bb_lower": F.when(full, mean - spread),
    }
    rows = rows.select("symbol", "timestamp", "close", *[c.alias(n) for n, c in results.items()])
    return rows.select("symbol", "timestamp", "close", *[round_half_away(n, 4).alias(n) for n in results])


def momentum_signals(momentum: DataFrame) -> DataFrame:
    """Bars on which RSI leaves 30 to 70 or the MACD histogram changes sign, against the symbol's previous bar."""
    series = series_window()
    rsi, hist = F.col("rsi_14"), F.col("macd_hist")
    rows = momentum.withColumn("_rsi", F.lag("rsi_14").over(series)).withColumn("_hist", F.lag("macd_hist").over(series))

    def signal(found: Column, name: str, bullish: bool) -> Column:
        return F.when(found, F.struct(F.lit(name).alias("signal_type"), F.lit(bullish).alias("is_bullish")))

    found = F.array(
        signal((rsi > 70) & (F.col("_rsi") <= 70), "RSI Overbought", False),
        signal((rsi < 30) & (F.col("_rsi") >= 30), "RSI Oversold", True),
        signal((hist > 0) & (F.col("_hist") <= 0), "MACD Bullish", True),
        signal((hist < 0) & (F.col("_hist") >= 0), "MACD Bearish", False),
    )
    rows = rows.select("symbol", "timestamp", "close", F.explode(F.array_compact(found)).alias("s"))
    return rows.select("symbol", "timestamp", "s.signal_type", "close", "s.is_bullish")


def crossover_trades(events: DataFrame, clean: DataFrame, benchmark: str) -> DataFrame:
    """Trades from golden to death cross, each with the benchmark's change over the same time.

    ``events`` holds one pair's crosses (symbol, timestamp, close, is_bullish).  A
    trade still open is valued at the symbol's last clean bar.
    """
    series = series_window()
    turns = events.withColumn("_before", F.lag("is_bullish").over(series))
    turns = turns.where(F.col("is_bullish") != F.coalesce("_before", F.lit(False)))  # golden, death, golden, ...
    turns = turns.withColumn("_exit", F.lead(F.struct("timestamp", "close")).over(series)).where("is_bullish")
    last = clean.groupBy("symbol").agg(F.max(F.struct("timestamp", "close")).alias("_last"))
    end = F.coalesce("_exit", "_last")
    trades = turns.join(last, "symbol").select(
        "symbol", F.col("timestamp").alias("entry_time"), F.col("close").alias("entry_close"),
        end["timestamp"].alias("exit_time"), end["close"].alias("exit_close"), F.col("_exit").isNull().alias("is_open"),
    )
    # One row for each date on which a benchmark bar is the newest, so that trades find it by date.
    until = F.lead("timestamp").over(series).alias("until")
    bars = clean.where(F.col("symbol") == benchmark).select("timestamp", "close", until)
    final = clean.agg(F.max("timestamp")).scalar()
    dates = F.explode(F.sequence(F.to_date("timestamp"), F.to_date(F.coalesce("until", F.greatest("timestamp", final)))))
    bars = bars.select("timestamp", "until", "close", dates.alias("date"))
    for side in ("entry", "exit"):
        at = F.col(f"{side}_time")
        known = bars.select(*[F.col(c).alias(f"_{side}_{c}") for c in bars.columns])
        fits = (F.to_date(at) == F.col(f"_{side}_date")) & (at >= F.col(f"_{side}_timestamp"))
        fits &= F.col(f"_{side}_until").isNull() | (at < F.col(f"_{side}_until"))
        trades = trades.join(known, fits, "left")
    return trades.select(
        "symbol", "entry_time", "entry_close", "exit_time", "exit_close", "is_open",
        ((F.col("exit_close") / F.col("entry_close") - 1) * 100).alias("return_pct"),
        ((F.col("_exit_close") / F.col("_entry_close") - 1) * 100).alias("benchmark_pct"),
    )
