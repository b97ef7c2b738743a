"""Link parsing: numeric ``href`` targets in page HTML, as array expressions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Python's str.isspace() set adds the four information separators to Java's
# Unicode white space class.
_WS = r"[\s\x1c-\x1f]"

# An href attribute (in any tag, any case): optional spaces around '=', an
# optional quote, then the value up to a quote, '>' or white space.
HREF_PATTERN = r"""(?iU)href""" + _WS + r"""*=""" + _WS + r"""*["']?([^"'>\s\x1c-\x1f]+)"""


def href_values(html: Column) -> Column:
    """Every href value of the page, in text order."""
    return F.regexp_extract_all(F.coalesce(html, F.lit("")), F.lit(HREF_PATTERN), 1)


def link_target(value: Column) -> Column:
    """Page id named by an href value: its text before the first '.' as a signed
    64-bit integer; null when that text is not an integer."""
    head = F.substring_index(value, ".", 1)
    return F.when(head.rlike(r"^[+-]?[0-9]+$"), head.try_cast("long"))


def link_targets(html: Column) -> Column:
    """Array of numeric link targets in text order, repeats kept."""
    targets = F.transform(href_values(html), link_target)
    return F.filter(targets, lambda t: t.isNotNull())
