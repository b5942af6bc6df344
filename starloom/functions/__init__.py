"""Column expressions shared by the operators (all JVM built-ins, no UDFs)."""

from starloom.functions.codes import UNKNOWN, UNKNOWN_AS_WRITTEN, decode
from starloom.functions.text import as_col, code, fold, is_blank

__all__ = ["UNKNOWN", "UNKNOWN_AS_WRITTEN", "as_col", "code", "decode", "fold", "is_blank"]
