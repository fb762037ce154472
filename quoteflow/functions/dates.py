"""Trading dates written day first, as ``dd/MM/yyyy``."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from quoteflow.functions._util import as_column

PADDED_DATE = r"^\d{2}/\d{2}/\d{4}$"
FLEXIBLE_DATE = r"^\d{1,2}/\d{1,2}/\d{4}$"


def padded_date(c: Column | str) -> Column:
    """Date of exactly ``dd/mm/yyyy`` text naming a real day, else NULL.

    This is the wide table's reading: ``5/1/2024``, ``31/02/2024``,
    ISO dates, two-digit years and surrounding white space all give NULL.
    """
    c = as_column(c)
    return F.when(c.rlike(PADDED_DATE), F.try_to_date(c, "dd/MM/yyyy"))


def flexible_date(c: Column | str) -> Column:
    """Date of ``d/m/yyyy`` text with optional zero padding, else NULL.

    This is the relational table's reading; a NULL here means the strict
    path refuses the row.
    """
    c = as_column(c)
    return F.when(c.rlike(FLEXIBLE_DATE), F.try_to_date(c, "d/M/yyyy"))
