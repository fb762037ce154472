"""Numbers written as text.

A *numeric literal* is optional surrounding white space, an optional sign,
digits with an optional fraction (or a bare fraction such as ``.5``) and an
optional exponent, or the words NaN and Infinity. Anything else - thousands
separators, an empty text, Spark's own suffixes such as ``1d`` - is not a
number. Spark's ``try_cast`` alone is more lenient than that, so each reader
checks the form first and only then converts.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from quoteflow.functions._util import as_column

DECIMAL_LITERAL = r"^\s*[+-]?(\d+(\.\d*)?|\.\d+)([eE][+-]?\d+)?\s*$"
NAN_LITERAL = r"^\s*[+-]?NaN\s*$"
POSITIVE_INFINITY_LITERAL = r"^\s*\+?Infinity\s*$"
NEGATIVE_INFINITY_LITERAL = r"^\s*-Infinity\s*$"
# Integer part of an optionally fractional number; the fraction is dropped toward zero.
INTEGER_WITH_FRACTION = r"^\s*([+-]?\d+)(\.\d+)?\s*$"


def numeric_double(c: Column | str) -> Column:
    """The nearest double of a numeric literal, else NULL."""
    c = as_column(c)
    return (
        F.when(c.rlike(DECIMAL_LITERAL), c.try_cast("double"))
        .when(c.rlike(NAN_LITERAL), F.lit(float("nan")))
        .when(c.rlike(POSITIVE_INFINITY_LITERAL), F.lit(float("inf")))
        .when(c.rlike(NEGATIVE_INFINITY_LITERAL), F.lit(float("-inf")))
    )


def lenient_long(c: Column | str) -> Column:
    """A 64-bit integer from digits with an optional fraction, truncated toward zero.

    ``1200.0`` and ``1200.9`` give 1200 and ``-1.9`` gives -1; an exponent,
    a separator, NaN, an empty text or a value beyond 64 bits give NULL.
    """
    c = as_column(c)
    return F.regexp_extract(c, INTEGER_WITH_FRACTION, 1).try_cast("long")


def finite(c: Column | str) -> Column:
    """The number itself, or NULL when it is NaN or infinite."""
    c = as_column(c)
    return F.when(F.abs(c) < F.lit(float("inf")), c)
