"""Date rules of the cleaning step."""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import Column
from pyspark.sql import functions as F

# Years whose transactions the cleaning moves forward by one year.
SHIFT_FIRST_YEAR = 2016
SHIFT_LAST_YEAR = 2021


def in_year(date_col: Column, year: int) -> Column:
    """``year(date) = year`` written as a date range, so Parquet can skip row groups."""
    return (date_col >= F.lit(_dt.date(year, 1, 1))) & (date_col < F.lit(_dt.date(year + 1, 1, 1)))


def in_years(date_col: Column, first: int, last: int) -> Column:
    """``year(date)`` between ``first`` and ``last`` inclusive, as a date range."""
    return (date_col >= F.lit(_dt.date(first, 1, 1))) & (date_col < F.lit(_dt.date(last + 1, 1, 1)))


def shift_years(date_col: Column, first: int = SHIFT_FIRST_YEAR, last: int = SHIFT_LAST_YEAR, by: int = 1) -> Column:
    """Move a date in ``first``..``last`` forward ``by`` years; other dates and NULL stay.

    ``add_months`` keeps month and day and clamps 29 February to 28 February in
    a non-leap target year. Each date moves at most once, whatever ``by`` is.
    """
    return F.when(in_years(date_col, first, last), F.add_months(date_col, 12 * by)).otherwise(date_col)
