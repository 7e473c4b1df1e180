"""Symbol text rules of the watchlists and the wide US download."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def clean_symbol(c) -> Column:
    """Trim surrounding white space and upper-case; blank text becomes null."""
    cleaned = F.upper(F.regexp_replace(_col(c), r"^\s+|\s+$", ""))
    return F.when(F.length(cleaned) > 0, cleaned)


def column_name_to_symbol(name: str) -> str:
    """Symbol of a wide-download column: upper case, '_' read as '-'."""
    return name.upper().replace("_", "-")


def symbol_column_key(c) -> Column:
    """Column name of a symbol in the wide download: lower case, '-' as '_'."""
    return F.replace(F.lower(_col(c)), F.lit("-"), F.lit("_"))
