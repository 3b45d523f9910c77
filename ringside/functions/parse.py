"""Parsers for the numbers that scraped tables store as text.

Every parser returns SQL NULL for missing markers (``--``, ``---``), empty or
unparsable text, so the ANSI mode of Spark never raises on dirty cells.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Full English month names accepted in card dates such as "March 04, 2019".
MONTHS = ("January February March April May June July August September October "
          "November December").split()


def _c(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def group_int(c: Column | str, pattern: str, idx: int = 1) -> Column:
    """Integer captured by ``pattern`` (Java regex), else null."""
    return F.regexp_extract(_c(c), pattern, idx).try_cast("int")


def landed(c: Column | str) -> Column:
    """``12 of 30`` gives 12."""
    return group_int(c, r"^\s*(\d+) of (\d+)\s*$", 1)


def attempted(c: Column | str) -> Column:
    """``12 of 30`` gives 30."""
    return group_int(c, r"^\s*(\d+) of (\d+)\s*$", 2)


def integer(c: Column | str) -> Column:
    """A whole number written as text, else null."""
    return group_int(c, r"^\s*(\d+)\s*$", 1)


def clock_seconds(c: Column | str) -> Column:
    """``m:ss`` gives minutes * 60 + seconds, else null."""
    pat = r"^\s*(\d+):(\d{1,2})\s*$"
    return group_int(c, pat, 1) * 60 + group_int(c, pat, 2)


def round_number(c: Column | str) -> Column:
    """``Round 2`` gives 2."""
    return group_int(c, r"(\d+)", 1)


def card_date(c: Column | str) -> Column:
    """``March 04, 2019`` (full month, two-digit day) to a date, else null."""
    c = _c(c)
    ok = c.rlike(r"^(" + "|".join(MONTHS) + r") \d{2}, \d{4}$")
    return F.when(ok, F.try_to_date(c, "MMMM dd, yyyy"))


def birth_date(c: Column | str) -> Column:
    """``Jul 03, 1990`` to a date, else null (``--`` included)."""
    c = _c(c)
    ok = c.rlike(r"^[A-Z][a-z]{2} \d{2}, \d{4}$")
    return F.when(ok, F.try_to_date(c, "MMM dd, yyyy"))


def iso_date(c: Column | str) -> Column:
    """``2019-03-04`` to a date, else null."""
    c = _c(c)
    return F.when(c.rlike(r"^\d{4}-\d{2}-\d{2}$"), F.try_to_date(c, "yyyy-MM-dd"))


def length_inches(c: Column | str) -> Column:
    """``5' 11"`` or ``72"`` in whole inches, else null."""
    c = _c(c)
    feet = r"""^\s*(\d+)' ?(\d+)"\s*$"""
    inches = r"""^\s*(\d+)"\s*$"""
    return F.coalesce(group_int(c, feet, 1) * 12 + group_int(c, feet, 2), group_int(c, inches, 1))


def pounds(c: Column | str) -> Column:
    """``155 lbs.`` gives 155, else null."""
    return group_int(c, r"^\s*(\d+) lbs\.?\s*$", 1)


def nan_to_null(c: Column | str) -> Column:
    """NaN becomes null, so that comparisons such as ``NaN >= x`` cannot pass."""
    c = _c(c)
    return F.when(~F.isnan(c), c)


def implied_probability(american: Column | str) -> Column:
    """American odds ``a`` imply ``-a/(100-a)`` if negative, else ``100/(100+a)``.

    The bookmaker's margin stays in.  Null or NaN odds give null.
    """
    a = nan_to_null(american).cast("double")
    return F.when(a < 0, -a / (F.lit(100.0) - a)).when(a >= 0, F.lit(100.0) / (F.lit(100.0) + a))
