"""Numeric parsing and money rounding."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Sign, digits with an optional point, optional exponent. Nothing else: no
# thousands separators, hex floats, 'inf' or 'NaN', which Spark's own cast accepts.
PLAIN_NUMBER = r"^[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?\z"

# The same, without numbers that DECIMAL(38,18) would round: those with a digit other than
# zero behind the 18th decimal, or divided by ten more than 18 times.
EXACT_NUMBER = (r"^(?![^eE]*\.\d{18}\d*[1-9])(?![^eE]*[1-9][^eE]*[eE]-0*(19|[2-9]\d|[1-9]\d\d))" + PLAIN_NUMBER.removeprefix("^"))

MONEY = "decimal(18,2)"


def to_double(c: Column) -> Column:
    """A finite plain decimal number as DOUBLE, else NULL."""
    d = F.when(c.rlike(PLAIN_NUMBER), c.try_cast("double"))
    return F.when(F.abs(d) < F.lit(float("inf")), d)


def integral(ok: Column, dec: Column) -> Column:
    """From an EXACT_NUMBER guard and its DECIMAL(38,18) value: the BIGINT when the
    value is integral and fits, else NULL."""
    return F.when(ok & (dec == F.floor(dec)), dec.try_cast("bigint"))


def finite(ok: Column, value: Column) -> Column:
    """From a number guard and its DOUBLE value: the value when finite."""
    return F.when(ok & (F.abs(value) < F.lit(float("inf"))), value)


def line_total(quantity: Column, unit_price: Column) -> Column:
    """quantity x price x 100 in doubles, rounded half to even, over 100.

    ``rint`` rounds ties to even (0.125 -> 0.12), unlike ``round``.
    """
    return F.rint(quantity.cast("double") * unit_price * F.lit(100.0)) / F.lit(100.0)


def to_money(c: Column, label: str = "value") -> Column:
    """DECIMAL(18,2), halves away from zero. A value that does not fit fails
    the query, whether or not the session runs in ANSI mode."""
    money = c.try_cast(MONEY)
    overflow = F.raise_error(F.concat(F.lit(f"{label} does not fit {MONEY}: "), c.cast("string")))
    return F.when(c.isNotNull() & money.isNull(), overflow.cast(MONEY)).otherwise(money)


def money_gap_exceeds(line_total_col: Column, quantity: Column, unit_price: Column,
                      tolerance: str = "0.01") -> Column:
    """True when |line_total - round(quantity x unit_price, 2)| > tolerance in
    exact decimals (half away from zero), or when a value is missing or the
    product overflows."""
    product = F.try_multiply(quantity.cast("decimal(20,0)"), unit_price)
    gap = F.abs(line_total_col - F.round(product, 2))
    missing = quantity.isNull() | unit_price.isNull() | line_total_col.isNull() | product.isNull()
    return missing | (gap > F.lit(tolerance).cast("decimal(10,2)"))
