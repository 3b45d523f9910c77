"""Text normalisation expressions used to build join keys from scraped text."""

from __future__ import annotations

import re

from pyspark.sql import Column
from pyspark.sql import functions as F

# Characters removed at both ends of scraped text (plain ``trim`` keeps tabs).
EDGE_WHITESPACE = " \t\r\n"


def strip(c: Column | str) -> Column:
    """Remove spaces, tabs and line breaks at both ends, without a regex."""
    return F.trim(F.col(c) if isinstance(c, str) else c, F.lit(EDGE_WHITESPACE))


def squeeze_spaces(c: Column | str) -> Column:
    """Make each run of spaces one space; the regex runs only on text that has a run."""
    c = F.col(c) if isinstance(c, str) else c
    return F.when(c.contains("  "), F.regexp_replace(c, " {2,}", " ")).otherwise(c)


def bout_title(c: Column | str) -> Column:
    """Normalised bout title: stripped, with space runs collapsed."""
    return squeeze_spaces(strip(c))


def standardize_name(name: str) -> str:
    """Standardise a raw column header.

    In order: lower-case, ``.`` to space, ``%`` to ``pct``, strip, spaces to
    ``_``, then one pass replacing ``__`` by ``_``.
    """
    out = name.lower().replace(".", " ").replace("%", "pct").strip()
    out = out.replace(" ", "_")
    return out.replace("__", "_")


def snake(c: Column) -> Column:
    """Lower-case a label and replace spaces by underscores."""
    return F.regexp_replace(F.lower(c), " ", "_")


def reversed_title(c: Column) -> Column:
    """``A vs. B`` becomes ``B vs. A``; other titles give null."""
    a = F.regexp_extract(c, r"^(.*) vs\. (.*)$", 1)
    b = F.regexp_extract(c, r"^(.*) vs\. (.*)$", 2)
    return F.when(c.rlike(r" vs\. "), F.concat(b, F.lit(" vs. "), a))


def java_quote(s: str) -> str:
    """Escape a literal for use inside a Java regular expression."""
    return re.sub(r"([\\^$.|?*+()\[\]{}])", r"\\\1", s)
