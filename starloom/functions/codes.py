"""Code tables of the cleaning rules and the expression that applies them."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column
from pyspark.sql import functions as F

from starloom.functions.text import as_col, code

#: Label for a value the cleaning cannot decode, spelled correctly.
UNKNOWN = "Unavailable"
#: The same label as the source system spells it at four of its five sites
#: (customer marital status and gender, product line, country).  Gold compares
#: against the correct spelling, so with this label the ERP gender fallback
#: never fires.  It is the default to reproduce the source's published data.
UNKNOWN_AS_WRITTEN = "Unavalable"

# Code -> label tables.  Keys are matched on code(value): outer spaces removed,
# upper case.
MARITAL_STATUS = {"M": "Married", "S": "Single"}
CUSTOMER_GENDER = {"M": "Male", "F": "Female"}
PRODUCT_LINE = {"M": "Mountain", "R": "Road", "T": "Touring", "S": "Other Sales"}
ERP_GENDER = {"M": "Male", "MALE": "Male", "F": "Female", "FEMALE": "Female"}
COUNTRY = {"US": "United States", "USA": "United States", "DE": "Germany"}


def decode(c, mapping: Mapping[str, str], default: Column | str | None) -> Column:
    """Map ``code(c)`` through ``mapping``; anything else gives ``default``.

    ``default`` may be a label or a column (for pass-through standardisation).
    """
    normal = code(c)
    expr = None
    for key, label in mapping.items():
        cond = normal == F.lit(key)
        expr = F.when(cond, F.lit(label)) if expr is None else expr.when(cond, F.lit(label))
    fallback = default if isinstance(default, Column) else F.lit(default)
    return fallback if expr is None else expr.otherwise(fallback)


def is_decoded(c, mapping: Mapping[str, str]) -> Column:
    """True where :func:`decode` finds ``c`` in ``mapping`` (never NULL)."""
    return F.coalesce(code(as_col(c)).isin(list(mapping)), F.lit(False))
