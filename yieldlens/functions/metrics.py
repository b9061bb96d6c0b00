"""Aggregate column builders for yield and measurement statistics.

Rounded results are computed so that they do not depend on row order or on
how Spark splits the work: yields and means use exact integer and decimal
arithmetic and are rounded half up once, at the end.
"""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import Column, WindowSpec
from pyspark.sql import functions as F

# Readings are summed exactly as decimals with this many fraction digits.
MEASUREMENT_SCALE = 9
_REST = "decimal(36,25)"


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def rows() -> Column:
    return F.count(F.lit(1))


def count_true(c: str | Column) -> Column:
    """Rows where the condition is TRUE; NULL does not count."""
    return F.count_if(F.coalesce(_col(c), F.lit(False)))


def count_false(c: str | Column) -> Column:
    """Rows where the condition is FALSE; NULL does not count."""
    return F.count_if(F.coalesce(~_col(c), F.lit(False)))


def count_null(c: str | Column) -> Column:
    return F.count_if(_col(c).isNull())


def _int_div(num: Column, den: Column) -> Column:
    """Exact floor division of non-negative integers (long or decimal)."""
    return (num - num % den) / den


def pct_half_up(part: str | Column, whole: str | Column, digits: int = 2) -> Column:
    """100 * part / whole rounded half up, from integer counts, as a double.

    Exact for any counts: floor((2 * 10^(d+2) * part + whole) / (2 * whole)).
    NULL when whole is zero.
    """
    part = _col(part).cast("decimal(38,0)")
    whole = _col(whole).cast("decimal(38,0)")
    scale = 10 ** digits
    num = part * F.lit(2 * 100 * scale) + whole
    den = whole * F.lit(2)
    q = F.when(whole != 0, _int_div(num, den))
    return q.cast("double") / F.lit(float(scale))


def diff_rounded(a: str | Column, b: str | Column, digits: int = 2) -> Column:
    """a - b for values that already have `digits` decimals, exactly."""
    dec = f"decimal(38,{digits})"
    return (_col(a).try_cast(dec) - _col(b).try_cast(dec)).cast("double")


def _nan_count(c: Column) -> Column:
    return F.count_if(F.isnan(c))


def _pos_inf_count(c: Column) -> Column:
    return F.count_if(c == F.lit(float("inf")))


def _neg_inf_count(c: Column) -> Column:
    return F.count_if(c == F.lit(float("-inf")))


def exact_mean_parts(c: str | Column, prefix: str) -> list[Column]:
    """Partial aggregates for `exact_mean`.

    The readings are summed as exact decimals of MEASUREMENT_SCALE digits,
    kept as an integer count of 10^-9 units.  What rounding to such units
    takes from a finer reading, or adds to it, is summed apart down to 25
    digits.  Both sums are independent of order and of partitioning.  NaN and
    infinities are counted apart.  Readings too large for such a decimal are
    counted; a group with one gets the mean in double precision.
    """
    c = _col(c)
    unit = Decimal(10) ** MEASUREMENT_SCALE
    finite = F.when(~F.isnan(c) & (F.abs(c) != F.lit(float("inf"))), c)
    rounded = finite.try_cast("decimal(27,9)")
    units = (rounded * F.lit(unit).cast("decimal(10,0)")).cast("decimal(38,0)")
    # A double of 10^8 or more has no digits that nine decimals can't hold.
    below = finite.try_cast("decimal(38,25)") % F.lit(1 / unit).cast("decimal(9,9)")
    half = F.lit(1 / unit / 2).cast("decimal(10,10)")
    rest = below - F.when(below >= half, half * 2).when(below <= -half, half * -2).otherwise(half * 0)
    return [
        F.sum(units).alias(f"{prefix}_units"),
        F.sum(F.when(rounded.cast("double") != finite, rest)).cast(_REST).alias(f"{prefix}_rest"),
        F.count(finite).alias(f"{prefix}_n"),
        F.count_if(finite.isNotNull() & units.isNull()).alias(f"{prefix}_large"),
        F.avg(finite).alias(f"{prefix}_avg"),
        _nan_count(c).alias(f"{prefix}_nan"),
        _pos_inf_count(c).alias(f"{prefix}_pinf"),
        _neg_inf_count(c).alias(f"{prefix}_ninf"),
    ]


def merged_mean_parts(prefix: str, into: str, over: WindowSpec) -> dict[str, Column]:
    """The parts of `exact_mean_parts` over all rows of a window, from the
    parts that each row has."""
    total = lambda part: F.sum(f"{prefix}_{part}").over(over)
    parts = {f"{into}_{p}": total(p) for p in ("units", "n", "large", "nan", "pinf", "ninf")}
    weighted = F.sum(F.col(f"{prefix}_avg") * F.col(f"{prefix}_n")).over(over)
    return parts | {f"{into}_rest": total("rest").cast(_REST), f"{into}_avg": F.try_divide(weighted, total("n"))}


def exact_mean_from_parts(prefix: str, digits: int = 3) -> Column:
    """Mean of the readings rounded half up to `digits` decimals.

    NaN when any reading is NaN or both infinities occur, else +/-Infinity
    when one occurs, else NULL when there is no reading.
    """
    units, rest = F.col(f"{prefix}_units"), F.coalesce(F.col(f"{prefix}_rest") * 10**MEASUREMENT_SCALE, F.lit(0))
    # Half a step is a whole number of units for any n, so only whole units of
    # the rest can move the result.
    down = units + F.floor(rest)
    units = F.when(down < 0, units + F.ceil(rest)).otherwise(down)
    n = F.col(f"{prefix}_n").cast("decimal(20,0)")
    step = F.lit(Decimal(10) ** (MEASUREMENT_SCALE - digits)).cast("decimal(10,0)")
    num = F.abs(units) * F.lit(2) + n * step
    den = n * step * F.lit(2)
    q = _int_div(num, den)
    signed = F.when(units < 0, -q).otherwise(q)
    value = signed.cast("double") / F.lit(float(10 ** digits))
    nan, pinf, ninf = (F.col(f"{prefix}_{k}") for k in ("nan", "pinf", "ninf"))
    return (
        F.when((nan > 0) | ((pinf > 0) & (ninf > 0)), F.lit(float("nan")))
        .when(pinf > 0, F.lit(float("inf")))
        .when(ninf > 0, F.lit(float("-inf")))
        .when(F.col(f"{prefix}_large") > 0, F.round(F.col(f"{prefix}_avg"), digits))
        .when(F.col(f"{prefix}_n") > 0, value)
    )


def stddev_rounded(c: str | Column, digits: int = 3) -> Column:
    """Sample standard deviation rounded half up; NULL for one row, NaN when
    any reading is NaN or infinite."""
    return F.round(F.stddev_samp(_col(c)), digits)


def no_negative_zero(c: str | Column) -> Column:
    """Turn -0.0 into 0.0 so equal values print and hash alike."""
    return _col(c) + F.lit(0.0)
