"""Splitting, trimming and parsing the fields of tick CSV lines."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Characters stripped from both ends of every field: space, tab, CR, LF.
FIELD_BLANKS = " \t\r\n"

# Accepted text forms, checked before any cast so that nothing is rounded.
DATE8 = r"^[0-9]{8}\z"
TIME6 = r"^[0-9]{6}\z"
PRICE_TEXT = r"^-?[0-9]+(\.[0-9]{1,3})?$"
INT_TEXT = r"^-?[0-9]+$"


def strip_blanks(text: Column) -> Column:
    return F.btrim(text, F.lit(FIELD_BLANKS))


def line_fields(line: Column) -> Column:
    """Split at every comma (no quoting) and strip each piece; empty pieces kept."""
    return F.transform(F.split(line, ",", -1), strip_blanks)


def field(fields: Column, position: int) -> Column:
    """The 1-based ``position``-th field, or null when the line is shorter."""
    return F.try_element_at(fields, F.lit(position))


def raw_pieces(line: Column, separator_pattern: str = ",") -> Column:
    """The unstripped pieces of ``line`` split at every separator."""
    return F.split(line, separator_pattern, -1)


def piece(line: Column, position: int, separator_pattern: str = ",") -> Column:
    """The stripped 1-based ``position``-th piece of ``line``, or null when it is shorter.

    Unlike :func:`line_fields` this needs no lambda: the split is one generated
    expression shared by every piece of the row, and stripping happens only for
    the pieces that are read.
    """
    return strip_blanks(F.try_element_at(raw_pieces(line, separator_pattern), F.lit(position)))


def parse_tick_time(date_text: Column, time_text: Column) -> Column:
    """``yyyyMMdd`` plus ``HHmmss`` on a 24-hour clock as a UTC timestamp, else null.

    The parser is strict: a day that does not exist, hour 24 or second 60 give null.
    """
    shaped = date_text.rlike(DATE8) & time_text.rlike(TIME6)
    part = lambda text, start, length=2: F.substring(text, start, length)
    # A cast reads this form much faster than a parser with a pattern does.
    written = F.concat(part(date_text, 1, 4), F.lit("-"), part(date_text, 5), F.lit("-"), part(date_text, 7), F.lit(" "),
                       part(time_text, 1), F.lit(":"), part(time_text, 3), F.lit(":"), part(time_text, 5))
    return F.when(shaped, written.try_cast("timestamp"))


def parse_price(text: Column) -> Column:
    """An optional minus, digits and up to three decimals, as decimal(19,3), else null."""
    return F.when(text.rlike(PRICE_TEXT), text.try_cast("decimal(19,3)"))


def parse_volume(text: Column) -> Column:
    """An optional minus and digits within the 32-bit range, else null."""
    return F.when(text.rlike(INT_TEXT), text.try_cast("int"))
