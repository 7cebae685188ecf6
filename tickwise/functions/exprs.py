"""Column expressions shared by every job.

All helpers return ``Column`` objects built from Spark built-ins, so they stay
inside whole-stage code generation and never call back into Python.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, Window
from pyspark.sql import functions as F


def col_of(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def nan_to_null(c: Column | str) -> Column:
    """NaN becomes NULL; every other value, NULL included, passes through."""
    c = col_of(c)
    return F.when(F.isnan(c), F.lit(None).cast("double")).otherwise(c)


def volume_to_long(c: Column | str) -> Column:
    """Delivered volume (a double) as ``bigint``: truncated toward zero.

    NaN, infinities and values outside the ``bigint`` range become NULL instead
    of raising under ANSI mode.
    """
    c = col_of(c)
    return F.when(F.isnan(c), F.lit(None).cast("bigint")).otherwise(c.try_cast("bigint"))


# Whether rounding absorbs floating-point noise (decimal intent, the default)
# or rounds the binary value exactly as stored.
NOISE_ALLOWANCE = True
NOISE = 1e-12  # as a share of the value: sums over hundreds of prices differ by less
LEAST_NOISE = 1e-9  # in units of the last digit: small differences of large prices carry the noise of these


def round_half_away(c: Column | str, digits: int) -> Column:
    """Round half away from zero, as decimal arithmetic on the printed value does.

    Doubles carry summation noise in their last bits, so a value meant to be
    ``x.xx5`` may be stored a hair below it.  A tiny excess over one half
    absorbs that noise (set ``NOISE_ALLOWANCE`` to False to round the stored
    binary value instead).  Whole numbers stay as they are at any size.
    Adding ``0.0`` turns a negative zero into zero.  NULL stays NULL.
    """
    c = col_of(c)
    scale = float(10 ** digits)
    scaled = F.abs(c) * F.lit(scale)
    excess = scaled * F.lit(NOISE) + F.lit(LEAST_NOISE) if NOISE_ALLOWANCE else F.lit(0.0)
    rounded = F.signum(c) * F.floor(scaled + F.lit(0.5) + excess) / F.lit(scale)
    return F.when(F.rint(c) == c, c).otherwise(rounded) + F.lit(0.0)


def fixed_text(c: Column | str, digits: int) -> Column:
    """Text with exactly ``digits`` decimals after half-away rounding; NULL stays NULL."""
    rounded = round_half_away(c, digits)
    return F.when(rounded.isNotNull(), F.format_string(f"%.{digits}f", rounded))


def plain_text(c: Column | str, digits: int) -> Column:
    """Shortest plain text of a value rounded to ``digits`` decimals: 101.5, 12."""
    fixed = fixed_text(c, digits)
    return F.regexp_replace(fixed, r"\.?0+$", "") if digits > 0 else fixed


def series_window(time_col: str = "timestamp") -> Window:
    """Per-symbol window ordered by time: the frame every series operator uses."""
    return Window.partitionBy("symbol").orderBy(time_col)


def ntz(value) -> Column:
    """A wall-clock timestamp literal (``timestamp_ntz``) from a datetime, date or ISO text.

    Built from text, so the value never passes through the Python process's
    local time zone.
    """
    if isinstance(value, dt.datetime):
        text = value.replace(tzinfo=None).isoformat(sep=" ")
    elif isinstance(value, dt.date):
        text = value.isoformat() + " 00:00:00"
    else:
        text = str(value)
    return F.lit(text).cast("timestamp_ntz")


def date_text(c: Column | str) -> Column:
    return F.date_format(col_of(c), "yyyy-MM-dd")
