"""Column predicates of the curation checks.

Every predicate returns a boolean Column that is never NULL: a check on a
NULL value fails.  Spark evaluates them inside whole-stage code generation,
and the NULL and range checks reach the Parquet scan as pushed filters.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql import functions as F

# Shape of a chip id: one upper-case letter, digits, a dash, digits.  As in
# Java's default `$`, one final line feed may follow the last digit.
CHIP_ID_PATTERN = r"\A[A-Z][0-9]+-[0-9]+\n?\z"

# Lowest acceptable reading; there is no upper bound.
MIN_MEASUREMENT = 0.0


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def not_null(c: str | Column) -> Column:
    """True when the value is present; the empty string counts as present."""
    return _col(c).isNotNull()


def matches(c: str | Column, pattern: str = CHIP_ID_PATTERN) -> Column:
    """True when the text matches the (Java) regular expression."""
    return F.coalesce(_col(c).rlike(pattern), F.lit(False))


def at_least(c: str | Column, bound: float = MIN_MEASUREMENT) -> Column:
    """True when the value is present and not below the bound.

    Spark orders NaN above every number, so NaN, +Infinity and -0.0 pass a
    bound of zero.
    """
    return F.coalesce(_col(c) >= F.lit(bound), F.lit(False))


def one_of(c: str | Column, values: Iterable[str]) -> Column:
    """True when the text equals one of the values exactly."""
    values = list(values)
    if not values:
        return F.lit(False)
    return F.coalesce(_col(c).isin(values), F.lit(False))


def check_columns(known_fabs: Iterable[str]) -> dict[str, Column]:
    """The five checks by flag name, in the order the job evaluates them."""
    return {
        "has_event_id": not_null("event_id"),
        "chip_id_ok": matches("chip_id"),
        "has_measurement": not_null("measurement"),
        "measurement_ok": at_least("measurement"),
        "fab_ok": one_of("fab", known_fabs),
    }


def filter_predicate(known_fabs: Iterable[str]) -> Column:
    """The five checks as a filter condition.

    In a filter a NULL result already drops the row, so the checks are left
    bare; Spark then pushes the NULL, range and IN parts into the scan.
    """
    known_fabs = list(known_fabs)
    return (
        F.col("event_id").isNotNull()
        & F.col("chip_id").rlike(CHIP_ID_PATTERN)
        & F.col("measurement").isNotNull()
        & (F.col("measurement") >= F.lit(MIN_MEASUREMENT))
        & (F.col("fab").isin(known_fabs) if known_fabs else F.lit(False))
    )


def is_valid(known_fabs: Iterable[str]) -> Column:
    """Conjunction of the five checks; never NULL."""
    checks = list(check_columns(known_fabs).values())
    out = checks[0]
    for c in checks[1:]:
        out = out & c
    return out
