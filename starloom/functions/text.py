"""String normalisation used for code matching and key comparison.

The source system compares strings without regard to case and ignores
trailing spaces in equality.  Two normal forms reproduce that:

* :func:`code` for short codes: outer spaces removed, upper case;
* :func:`fold` for keys: trailing spaces removed, upper case (leading spaces
  still matter, as they do in the source's equality).

Both trim the space character only; tabs and carriage returns survive.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def as_col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def code(c) -> Column:
    """Normal form of a code: ``upper(trim(c))``."""
    return F.upper(F.trim(as_col(c)))


def fold(c) -> Column:
    """Normal form of a key: ``upper(rtrim(c))``."""
    return F.upper(F.rtrim(as_col(c)))


def is_blank(c) -> Column:
    """True for an empty or all-space string, NULL for NULL."""
    return F.trim(as_col(c)) == F.lit("")
