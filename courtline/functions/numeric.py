"""The three rounding rules the league reports use.

- ``round_half_away``: half away from zero on the decimal value, as SQL
  reports round averages and percentages.
- ``round_scaled_even``: half to even of ``x * 10^d``, as the statistics
  tables round (count, mean, deviation, quartiles, correlations).
- ``round_nearest``: to the decimal nearest the exact binary value, exact
  halves to even, as season metric averages and playing time are rounded.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def round_half_away(c: Column, digits: int) -> Column:
    return F.round(c, digits)


def round_scaled_even(c: Column, digits: int) -> Column:
    scale = float(10 ** digits)
    return F.rint(c * F.lit(scale)) / F.lit(scale)


def round_nearest(c: Column, digits: int) -> Column:
    """Round to the decimal nearest the double's exact binary value, exact
    halves to even (the rule of Python's ``round``), for up to 7 digits.

    Only a product ``p = x * 10^d`` that looks like a tie needs more than
    ``rint``. There its error ``e`` is formed exactly (Dekker's two-product, in
    plain double arithmetic), so a value whose shortest decimal text looks
    like a tie, such as ``0.0685``, rounds by the side its binary value
    actually lies on.
    """
    scale = F.lit(float(10 ** digits))
    p = c * scale
    wide = c * F.lit(134217729.0)
    high = wide - (wide - c)  # the upper 26 bits of c
    e = (high * scale - p) + (c - high) * scale
    tie = F.abs(p - F.rint(p)) == 0.5
    return (F.when(tie & (e != 0), F.rint(p + F.signum(e) * 0.25)).otherwise(F.rint(p)) + 0.0) / scale


_COARSE = 2.0 ** 20
_FINE = 2.0 ** 72
_FINE_INT = 2 ** 72


def mean_round_nearest(c: Column, digits: int) -> Column:
    """Aggregate: the exact mean of ``c`` rounded to ``digits`` decimals,
    exact halves to even, independent of the order rows are summed in.

    Each double is split exactly into a coarse part on a 2^-20 grid and a
    fine remainder on a 2^-72 grid; both scale to integers, which are
    summed exactly as decimals. The mean's side of the rounding tie is then
    decided in integer arithmetic. Exact for values from 2^-20 to 2^43 in
    magnitude, and within one unit in the last place below that.
    """
    scale = 10 ** digits
    coarse = F.rint(c * F.lit(_COARSE))
    fine = (c - coarse / F.lit(_COARSE)) * F.lit(_FINE)
    big = "decimal(38,0)"
    coarse_sum = F.sum(coarse.cast("bigint").cast(big))
    fine_sum = F.sum(fine.cast("bigint").cast(big))
    n = F.count(c)
    numerator = coarse_sum * F.lit(2 ** 52).cast("decimal(20,0)") + fine_sum
    approx = numerator.cast("double") / (n.cast("double") * F.lit(_FINE))
    k = F.floor(approx * F.lit(float(scale)))
    lhs = numerator * F.lit(2 * scale).cast("decimal(10,0)")
    rhs = (k * 2 + 1).cast(big) * n.cast(big) * F.lit(str(_FINE_INT)).cast("decimal(24,0)")
    rounded = (F.when(lhs > rhs, k + 1).when(lhs < rhs, k)
               .otherwise(F.when(F.pmod(k, F.lit(2)) == 0, k).otherwise(k + 1)))
    return F.when(n > 0, rounded.cast("double") / F.lit(float(scale)))
