"""Text parsing expressions: integers and dates written as text."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# An integer field: optional sign, digits (leading zeros allowed), optionally
# a '.' followed only by zeros ('3.0'), surrounding white space ignored.
INTEGER_TEXT = r"^[+-]?[0-9]+(\.0*)?$"

# A text date: 'YYYY-MM-DD', optionally followed by a space and a time of day.
DATE_TEXT = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}( ([01]?[0-9]|2[0-3]):[0-5][0-9](:[0-5][0-9](\.[0-9]+)?)?)?$"


# Characters counted as surrounding white space.
WHITE_SPACE = " \t\n\r\x0b\x0c"


def strip(text: Column) -> Column:
    """Remove surrounding white space (spaces, tabs, line breaks)."""
    return F.trim(text, F.lit(WHITE_SPACE))


def is_blank(text: Column) -> Column:
    return strip(text) == F.lit("")


def parse_integer(text: Column) -> Column:
    """The 64-bit integer a field holds, or null when it is blank or not an integer.

    Never passes through a double, so IDs keep all 64 bits; values outside the
    signed 64-bit range are not integers.
    """
    core = strip(text)
    # The pattern allows only zeros after a '.', so the integer is the part before it.
    digits = F.substring_index(core, ".", 1)
    # Most fields read exactly as their number is printed; only the others need the pattern.
    plain = text.try_cast("long")
    return F.when(plain.cast("string") == text, plain).otherwise(F.when(core.rlike(INTEGER_TEXT), digits.try_cast("long")))


def parse_text_date(text: Column) -> Column:
    """The calendar date of a 'YYYY-MM-DD[ time]' text, or null for anything else."""
    core = strip(text)
    return F.when(core.rlike(DATE_TEXT), F.substring(core, 1, 10).try_cast("date"))
