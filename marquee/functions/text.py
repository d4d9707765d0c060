"""Column expressions for cleaning and cutting text.

All of these are built-in Spark SQL expressions, so they run inside whole-stage code
generation and never leave the JVM.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Characters U+0000 to U+0020: what a Java-style trim removes from both ends of a value.
CONTROL_AND_SPACE = "".join(chr(code) for code in range(0x21))

MAX_INT32 = 2147483647


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def strip_controls(c: Column | str) -> Column:
    """Remove every character from U+0000 to U+0020 at both ends (Spark's ``trim`` only drops spaces).

    Most values have nothing to strip, and a trim over a 33-character set is costly, so the
    trim runs only when the first or last character is at most U+0020. Strings compare by
    UTF-8 bytes, and every character above U+007F starts with a byte above 0x20, so the
    one-character comparison is exact.
    """
    s = _col(c)
    space = F.lit(" ")
    at_edge = (F.substring(s, 1, 1) <= space) | (F.substring(s, -1, 1) <= space)
    return F.when(at_edge, F.trim(s, F.lit(CONTROL_AND_SPACE))).otherwise(s)


def parse_int32_id(c: Column | str) -> Column:
    """Parse a stripped text id of ASCII digits with value at most 2^31 - 1 into a bigint.

    Anything else (signs, fractions such as ``7.0``, empty text, words, larger values) gives
    null. Leading zeros are allowed. Only digits pass the character check, and the 32-bit
    ``try_cast`` turns any larger value into null rather than an error.
    """
    s = _col(c)
    only_digits = (F.length(s) > 0) & (F.length(F.translate(s, "0123456789", "")) == 0)
    return F.when(only_digits, s.try_cast("int").cast("bigint"))


def parse_decimal(c: Column | str) -> Column:
    """Parse plain decimal text (optional sign, digits, optional fraction) into a double.

    ``NaN``, ``Infinity``, exponents, commas and empty text give null, even though a cast would
    accept some of them.
    """
    s = _col(c)
    return F.when(s.rlike(r"^[+-]?[0-9]+(\.[0-9]+)?$"), s.try_cast("double"))


def first_field(c: Column | str, sep: str = ",") -> Column:
    """Text before the first ``sep``, or the whole value when it has none; quotes are not special."""
    return F.substring_index(_col(c), sep, 1)


def title_year(c: Column | str) -> Column:
    """Release year of a catalog title: four ASCII digits directly before a closing bracket that
    is followed only by white space to the end of the title; null otherwise."""
    digits = F.regexp_extract(_col(c), r"([0-9]{4})\)[ \t\n\r]*$", 1)
    return F.when(digits != "", digits.cast("int"))


def genre_list(c: Column | str) -> Column:
    """Split a ``|``-joined genre text in order, dropping empty entries; null stays null."""
    return F.array_remove(F.split(_col(c), r"\|", -1), "")


def after_marker(c: Column | str, marker: str) -> Column:
    """The text after the first occurrence of the literal ``marker``; null when it is absent."""
    s = _col(c)
    pos = F.instr(s, marker)
    return F.when(pos > 0, F.substring(s, pos + F.lit(len(marker)), F.lit(2**31 - 1)))


def before_marker(c: Column | str, marker: str) -> Column:
    """The text before the first occurrence of the literal ``marker``; null when it is absent."""
    s = _col(c)
    pos = F.instr(s, marker)
    return F.when(pos > 0, F.substring(s, F.lit(1), pos - F.lit(1)))


def extract_between(c: Column | str, start: str, end: str, trim: bool = True) -> Column:
    """Text between the first literal ``start`` and the next literal ``end``.

    Markers are case-sensitive. A missing start or end marker gives null. With ``trim`` the
    result is stripped of U+0000 to U+0020 at both ends.
    """
    value = before_marker(after_marker(c, start), end)
    return strip_controls(value) if trim else value


def folded(c: Column | str) -> Column:
    """Lower case by simple (one-to-one) case mapping.

    Spark's ``lower`` uses full case mapping, which turns a capital dotted I into two characters
    and a final capital sigma into a final small sigma; mapping those two letters first keeps
    the result to simple per-letter case folding.
    """
    return F.lower(F.translate(_col(c), "İΣ", "iσ"))


def contains_ignoring_case(c: Column | str, text: Column | str) -> Column:
    """Case-insensitive literal substring test; ``%`` and ``_`` are ordinary characters."""
    return folded(c).contains(folded(text if isinstance(text, Column) else F.lit(text)))
