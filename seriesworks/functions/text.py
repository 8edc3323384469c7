"""Text clean-up expressions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Leading or trailing Unicode white space, including the ideographic space U+3000.
_EDGE_SPACE = r"(?U)^[\s\p{Z}]+|[\s\p{Z}]+$"


def trim_unicode(col: Column) -> Column:
    """Remove Unicode white space from both ends of a string."""
    return F.regexp_replace(col, _EDGE_SPACE, "")


def normalize_category(col: Column) -> Column:
    """Trim Unicode white space, lower-case, and turn empty text into NULL."""
    t = F.lower(trim_unicode(col))
    return F.when(t != F.lit(""), t)


def normalize_code(col: Column) -> Column:
    """Trim Unicode white space and upper-case a code such as a currency."""
    return F.upper(trim_unicode(col))
