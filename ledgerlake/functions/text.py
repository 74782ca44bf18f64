"""Text normalisation: label match keys, filer numbers and lake names."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def strip_ws(col: Column) -> Column:
    """Remove leading and trailing white space of any kind (not only blanks)."""
    return F.btrim(col, F.lit(" \t\n\v\f\r"))


def label_key(col: Column) -> Column:
    """Match key of an item label.

    Lower-case; drop every parenthesised group (shortest match); '&' -> 'and'; '/' and '-' ->
    space; drop characters that are neither word characters (any script) nor white space;
    collapse white space and trim. NULL gives the empty key.
    """
    s = F.lower(F.coalesce(col, F.lit("")))
    s = F.regexp_replace(s, r"\(.*?\)", "")
    s = F.regexp_replace(s, "&", "and")
    s = F.regexp_replace(s, "[/-]", " ")
    s = F.regexp_replace(s, r"(?U)[^\w\s]", "")
    s = F.regexp_replace(s, r"(?U)\s+", " ")
    return F.trim(s)


def normalize_cik(raw: Column) -> Column:
    """Ten-digit filer number from the raw screener text, or NULL when it cannot be valid.

    Trim white space, remove one trailing '.0', left-pad 1 to 10 ASCII digits with zeros.
    Longer codes are never cut, so they stay invalid.
    """
    s = F.regexp_replace(strip_ws(raw), r"\.0$", "")
    padded = F.when(s.rlike(r"^[0-9]{1,10}$"), F.lpad(s, 10, "0")).otherwise(s)
    return F.when(padded.rlike(r"^[0-9]{10}$"), padded)


def clean_name(col: Column) -> Column:
    """Lake name: lower-case, runs of characters outside a-z and 0-9 become '_', trim '_'."""
    s = F.regexp_replace(F.lower(col), "[^a-z0-9]+", "_")
    return F.regexp_replace(s, "^_+|_+$", "")


def clean_name_py(name: str) -> str:
    """Python twin of :func:`clean_name` for table names known on the driver."""
    import re

    return re.sub("^_+|_+$", "", re.sub("[^a-z0-9]+", "_", name.lower()))
