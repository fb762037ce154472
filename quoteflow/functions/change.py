"""The daily change, written as ``amount(percent %)`` such as ``-0.1(-0.09 %)``."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from quoteflow.functions._util import as_column
from quoteflow.functions.numbers import numeric_double

# Anchored at the start: a signed amount, '(', a signed percent, optional blanks, '%'.
CHANGE_PATTERN = r"^([-0-9.]+)\(([-0-9.]+)\s*%"
# First maximal run of digits and dots.
MAGNITUDE_RUN = "[0-9.]+"


def change_magnitude(c: Column | str) -> Column:
    """Unsigned size of the change, as the wide table stores it.

    The first run of digits and dots read as a double: the sign and the
    percent are ignored, so ``-0.1(-0.09 %)`` gives 0.1. NULL when there is
    no run or it is not a number (``1.2.3``).
    """
    c = as_column(c)
    return F.regexp_substr(c, F.lit(MAGNITUDE_RUN)).try_cast("double")


def change_matches(c: Column | str) -> Column:
    """True when the text has the ``amount(percent %)`` form (NULL for NULL)."""
    return as_column(c).rlike(CHANGE_PATTERN)


def change_amount(c: Column | str) -> Column:
    """Signed amount of the change; NULL when the form does not match."""
    c = as_column(c)
    return F.when(change_matches(c), numeric_double(F.regexp_extract(c, CHANGE_PATTERN, 1)))


def change_percent(c: Column | str) -> Column:
    """Signed percent of the change, not divided by 100; NULL when the form does not match."""
    c = as_column(c)
    return F.when(change_matches(c), numeric_double(F.regexp_extract(c, CHANGE_PATTERN, 2)))
