"""Parsing of raw text cells into numbers and packed vectors.

Cells are kept as text exactly as written in the recording file. A cell parses when,
after trimming spaces, it is a plain decimal number (optional sign, decimal point and
exponent). Everything else -- the missing marker ``-``, ``NaN``, decimal commas, unit
labels -- is null. The test is a regular expression followed by a cast, so it stays a
native expression instead of a Python function.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# A plain decimal number: sign, digits with an optional point, optional exponent.
DECIMAL_PATTERN = r"^[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?$"

MISSING_MARKER = "-"


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def parse_number(c) -> Column:
    """Double value of a text cell, or null when it is not a plain decimal number."""
    text = F.trim(_col(c))
    return F.when(text.rlike(DECIMAL_PATTERN), text.cast("double"))


def parse_number_sql(name: str) -> str:
    """SQL text of :func:`parse_number` for the column ``name``."""
    cell = "trim(`" + name.replace("`", "``") + "`)"
    return f"CASE WHEN {cell} RLIKE '{DECIMAL_PATTERN}' THEN CAST({cell} AS DOUBLE) END"


def is_bad_number_sql(name: str) -> str:
    """SQL text of :func:`is_bad_number` for the column ``name``."""
    quoted = "`" + name.replace("`", "``") + "`"
    return (f"({quoted} IS NOT NULL AND {quoted} <> '{MISSING_MARKER}' "
            f"AND ({parse_number_sql(name)}) IS NULL)")


def is_missing(c) -> Column:
    """The cell is the file's missing-value marker."""
    return _col(c) == F.lit(MISSING_MARKER)


def is_bad_number(c) -> Column:
    """A non-null cell that is neither the missing marker nor a decimal number."""
    cell = _col(c)
    return cell.isNotNull() & ~is_missing(cell) & parse_number(cell).isNull()


def unpack_vector(c, size: int) -> list[Column]:
    """Components of a comma-packed vector cell.

    All components are null unless the cell splits into exactly ``size`` parts that each
    parse as decimal numbers.
    """
    parts = F.split(_col(c), ",")
    values = [parse_number(F.get(parts, i)) for i in range(size)]
    complete = F.size(parts) == size
    for v in values:
        complete = complete & v.isNotNull()
    return [F.when(complete, v) for v in values]


def is_bad_vector(c, size: int) -> Column:
    """A non-null packed cell without ``size`` parseable parts (the marker counts as bad)."""
    first = unpack_vector(c, size)[0]
    return _col(c).isNotNull() & first.isNull()
