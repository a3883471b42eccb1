"""String expressions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Leading or trailing runs of any Unicode white space (tabs included).
_EDGE_WHITESPACE = r"(?U)^\s+|\s+$"


def strip_whitespace(col: Column | str) -> Column:
    """Remove leading and trailing white space; ``trim`` alone keeps tabs."""
    return F.regexp_replace(F.col(col) if isinstance(col, str) else col, _EDGE_WHITESPACE, "")


def starts_with_return_mark(invoice: Column) -> Column:
    """A return invoice starts with an upper-case ``C``."""
    return invoice.startswith("C")


def contains_return_mark(invoice: Column) -> Column:
    """Labels exclude any invoice holding an upper-case ``C`` anywhere."""
    return invoice.contains("C")
