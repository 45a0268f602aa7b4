"""Text helpers: Unicode stripping, number guards, percentages, join keys and stamps."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Unicode whitespace as Python's str.strip() sees it: Java's White_Space class plus the
# four ASCII separators U+001C..U+001F.
_WS = r"[\s\x{1c}-\x{1f}]"
_STRIP = r"(?U)^" + _WS + r"+|" + _WS + r"+\z"

# An unsigned ASCII decimal: digits, optionally a point and more digits.
ASCII_DECIMAL = r"\A[0-9]+(\.[0-9]+)?\z"


def ustrip(c: Column) -> Column:
    """Strip Unicode whitespace (newlines and no-break spaces included) from both ends."""
    return F.regexp_replace(c, _STRIP, "")


def collapse_spaces(c: Column) -> Column:
    """Runs of Unicode whitespace as one space, none at the ends."""
    return F.trim(F.regexp_replace(c, "(?U)" + _WS + "+", " "))


def is_blank(c: Column) -> Column:
    """True when the text is empty or only whitespace; null stays null."""
    return ustrip(c) == F.lit("")


def ascii_decimal(c: Column, dtype: str = "double") -> Column:
    """Cast text to a number only when it is an ASCII decimal; anything else becomes null.

    Spark would otherwise accept forms such as ``12d``, ``NaN`` or ``inf``.
    """
    return F.when(c.rlike(ASCII_DECIMAL), c.try_cast(dtype))


def percent(n: Column, total: Column, digits: int = 1) -> Column:
    """``100 * n / total`` rounded half up; null when total is 0."""
    return F.round(F.try_divide(n.cast("double") * F.lit(100.0), total.cast("double")), digits)


def ellipsize(c: Column, n: int) -> Column:
    """Cut to ``n`` characters and append ``...``, only when the text is longer."""
    return F.when(F.length(c) > n, F.concat(F.substring(c, 1, n), F.lit("..."))).otherwise(c)


def name_key(c: Column) -> Column:
    """Join key that ignores Arabic spelling variants and all whitespace.

    Alef with hamza above, below or madda becomes a bare alef, final alef maqsura becomes
    yaa, the tatweel is dropped, then every whitespace character is removed.
    """
    folded = F.translate(c, "أإآىـ", "اااي")
    return F.regexp_replace(folded, r"(?U)\s+", "")


def iso_stamp(ts: Column) -> Column:
    """``yyyy-MM-ddTHH:mm:ss`` text for a zone-free timestamp."""
    return F.date_format(ts, "yyyy-MM-dd'T'HH:mm:ss")


def clean_lines(c: Column) -> Column:
    """Split text into lines, strip each, drop blank ones and join the rest with newlines."""
    lines = F.transform(F.split(c, r"\r\n|\r|\n"), ustrip)
    return F.array_join(F.filter(lines, lambda ln: ln != ""), "\n")
