"""String expressions: Unicode trimming, ASCII case folding, header lookup, grouping keys."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Every character Python's str.isspace() accepts (tab, no-break space, ideographic
# space, ...), derived from the rule rather than listed by hand.
UNICODE_WHITESPACE = "".join(ch for ch in map(chr, range(0x110000)) if ch.isspace())

# The same characters as a regular-expression class for SQL engines (\x{..} escapes).
SQL_WHITESPACE_CLASS = "[" + "".join(f"\\x{{{ord(ch):x}}}" for ch in UNICODE_WHITESPACE) + "]"

_UPPER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
_LOWER = "abcdefghijklmnopqrstuvwxyz"

# Case- and accent-insensitive comparison at Unicode primary strength.
GROUPING_COLLATION = "UNICODE_CI_AI"


def trim_ws(col: Column | str) -> Column:
    """Remove leading and trailing Unicode white space."""
    return F.btrim(F.col(col) if isinstance(col, str) else col, F.lit(UNICODE_WHITESPACE))


def rtrim_ws(col: Column | str) -> Column:
    """Remove trailing Unicode white space."""
    return F.rtrim(F.col(col) if isinstance(col, str) else col, F.lit(UNICODE_WHITESPACE))


def ascii_lower(col: Column) -> Column:
    """Lower-case ASCII letters only, leaving every other character as it is."""
    return F.translate(col, _UPPER, _LOWER)


def header_names(headers: Column | str) -> Column:
    """The header names lower-cased in ASCII, in list order (computed once per row)."""
    headers = F.col(headers) if isinstance(headers, str) else headers
    return F.transform(headers, lambda h: ascii_lower(h["name"]))


def header_lookup(headers: Column | str, names: Column | str, name: str) -> Column:
    """Value of the first header whose name equals ``name`` ignoring ASCII case, given
    the array of lower-cased names from :func:`header_names`.

    Missing headers (and null values) give ``''``; the value is trimmed of
    Unicode white space and otherwise kept as sent.
    """
    headers = F.col(headers) if isinstance(headers, str) else headers
    names = F.col(names) if isinstance(names, str) else names
    pos = F.array_position(names, F.lit(name.lower()))
    value = F.when(pos > 0, F.try_element_at(headers, pos.cast("int"))["value"])
    return trim_ws(F.coalesce(value, F.lit("")))


def header_value(headers: Column | str, name: str) -> Column:
    """:func:`header_lookup` for a single header (names lower-cased inline)."""
    return header_lookup(headers, header_names(headers), name)


def grouping_key(col: Column | str) -> Column:
    """Key under which case and accent variants of one text fall together."""
    return F.collate(F.col(col) if isinstance(col, str) else col, GROUPING_COLLATION)


def is_ascii_integer(col: Column) -> Column:
    """True when the text is an optional sign followed by ASCII digits."""
    return col.rlike(r"^[+-]?[0-9]+$")


def parse_ascii_int(col: Column, dtype: str = "int") -> Column:
    """The integer written by the text after trimming, or null when it is not one or overflows."""
    trimmed = trim_ws(col)
    return F.when(is_ascii_integer(trimmed), trimmed.try_cast(dtype))
