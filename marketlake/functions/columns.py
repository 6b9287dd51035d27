"""Column expressions used across the operators."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# ISO-8601 instants as delivered: fraction of 1-6 digits optional, 'Z' or an offset.
ISO_INSTANT = "yyyy-MM-dd'T'HH:mm:ss[.SSSSSS]XXX"


def as_of_literal(as_of: str) -> Column:
    """A UTC timestamp literal for the run time (never the wall clock)."""
    return F.to_timestamp(F.lit(as_of))


def parse_iso_instant(col: Column | str) -> Column:
    """Parse an ISO-8601 instant; empty or unparsable text gives NULL."""
    c = F.col(col) if isinstance(col, str) else col
    return F.try_to_timestamp(c, F.lit(ISO_INSTANT))


def nan_to_null(col: Column | str) -> Column:
    """Treat NaN as NULL, so it passes no comparison and sorts lowest."""
    c = F.col(col) if isinstance(col, str) else col
    return F.nanvl(c, F.lit(None).cast("double"))


def clean_ticker(col: Column | str) -> Column:
    """Trimmed, upper-cased ticker text (NULL stays NULL)."""
    c = F.col(col) if isinstance(col, str) else col
    return F.upper(F.trim(c))


def ticker_list(tickers: str | list[str] | None) -> list[str]:
    """A comma list of tickers as clean names; empty means all tickers."""
    if tickers is None:
        return []
    items = tickers.split(",") if isinstance(tickers, str) else list(tickers)
    out: list[str] = []
    for item in items:
        name = item.strip().upper()
        if name and name not in out:
            out.append(name)
    return out


# Prices carry at most 8 decimals, so they are exact integers in units of 1e-8.
PRICE_UNITS = 100_000_000


def price_units(col: Column | str) -> Column:
    """A price as an exact count of 1e-8 units (long)."""
    c = F.col(col) if isinstance(col, str) else col
    return F.round(c * F.lit(PRICE_UNITS)).cast("long")


def half_up_quotient(total: Column, count: Column) -> Column:
    """round(total / count) half away from zero, in exact integer arithmetic (long or whole DECIMAL operands)."""
    return F.call_function("div", F.abs(total) * 2 + count, count * 2) * F.signum(total).cast("long")


def units_to_price(units: Column) -> Column:
    return units.cast("double") / F.lit(float(PRICE_UNITS))


def _split(a: Column) -> tuple[Column, Column]:
    """Veltkamp split of a double into two halves whose products are exact."""
    c = a * F.lit(134217729.0)  # 2**27 + 1
    hi = c - (c - a)
    return hi, a - hi


def _exact_product(a: Column, b: float) -> tuple[Column, Column]:
    """Dekker's error-free product: a * b == p + e exactly, in plain double arithmetic."""
    a_hi, a_lo = _split(a)
    bb = F.lit(float(b))
    b_hi, b_lo = _split(bb)
    p = a * bb
    e = ((a_hi * b_hi - p) + a_hi * b_lo + a_lo * b_hi) + a_lo * b_lo
    return p, e


def py_round(col: Column | str, digits: int) -> Column:
    """Round as Python's ``round`` does on a double: the exact binary value to ``digits`` places, ties to even.

    Spark's ``round`` rounds the shortest decimal text half-up, which differs
    on values such as 1.005 (binary value just below the tie). Here the exact
    product |x| * 10**digits is held as p + e (error-free), so the side of the
    half-way point is decided exactly; all of it is built-in double arithmetic.
    """
    x = F.col(col) if isinstance(col, str) else col
    scale = 10.0 ** digits
    a = F.abs(x)
    p, e = _exact_product(a, scale)
    # Below 2**52 the product keeps fractional bits: decide the side of .5 from p - floor(p) and e.
    whole = F.floor(p).cast("double")
    d = (p - whole) - F.lit(0.5)
    up = (d > 0) | ((d == 0) & (e > 0))
    tie = (d == 0) & (e == 0)
    even = F.pmod(whole, F.lit(2.0)) == 0
    units = F.when(up | (tie & ~even), whole + 1).otherwise(whole)
    small = units / F.lit(scale)
    # From 2**52 on, p is whole and the fraction lives in e: round p + e in integers, then parse
    # the decimal text, which is correctly rounded to the nearest double.
    pl = p.cast("long")
    ef = F.floor(e)
    frac = e - ef.cast("double")
    base = pl + ef.cast("long")
    big_units = base + F.when(frac > 0.5, F.lit(1)).when(
        (frac == 0.5) & (F.pmod(base, F.lit(2)) == 1), F.lit(1)).otherwise(F.lit(0)).cast("long")
    ten = F.lit(10 ** digits).cast("long")
    text = F.concat((big_units / ten).cast("long").cast("string"), F.lit("."),
                    F.lpad(F.pmod(big_units, ten).cast("string"), digits, "0"))
    big = text.cast("double") if digits > 0 else big_units.cast("double")
    # Past 2**62 the spacing of doubles exceeds 10**-digits many times over: x is its own rounding.
    rounded = (F.when(p < F.lit(2.0 ** 52), small)
               .when(p < F.lit(2.0 ** 62), big)
               .otherwise(a))
    return F.when(x.isNull() | F.isnan(x), x).otherwise(F.when(x < 0, -rounded).otherwise(rounded))
