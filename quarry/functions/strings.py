"""String expressions with Java string semantics, kept on the JVM side.

Inputs to these jobs were first processed by JVM programs, so splitting,
trimming and lengths follow ``java.lang.String`` rules:

* ``split(regex)`` drops trailing empty pieces, keeps a leading one, returns
  ``[""]`` for an empty string and ``[]`` for a non-empty string made only of
  delimiters.
* ``trim()`` removes characters up to U+0020, tabs and control characters
  included (``F.trim`` removes spaces only).
* ``length()`` counts UTF-16 code units, so a character outside the basic
  plane counts 2.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Java's \s: space, tab, line feed, vertical tab, form feed, carriage return.
WHITESPACE = r"[ \t\n\x0B\f\r]"
# Java's \W without UNICODE_CHARACTER_CLASS: anything but ASCII letters, digits, underscore.
NON_WORD = r"[^A-Za-z0-9_]"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def split_keep_leading(c: Column | str, delimiter: str) -> Column:
    """``String.split(delimiter)`` for one character: drop trailing empty pieces.

    ``F.split`` keeps trailing empties, so trailing delimiters are trimmed
    first, in time that grows with the length of the text; a non-empty string
    that strips to nothing yields an empty array.
    """
    c = _col(c)
    stripped = F.rtrim(c, F.lit(delimiter))
    return F.when((stripped == F.lit("")) & (c != F.lit("")), F.array().cast("array<string>")).otherwise(
        F.split(stripped, rf"\Q{delimiter}\E", -1)
    )


def strip_low(c: Column | str) -> Column:
    """``String.trim()``: remove leading and trailing characters up to U+0020."""
    return F.regexp_replace(_col(c), r"\A[\x00-\x20]+|[\x00-\x20]+\z", "")


def utf16_length(c: Column | str) -> Column:
    """Length in UTF-16 code units (``String.length()``)."""
    return F.shiftright(F.octet_length(F.encode(_col(c), "UTF-16BE")), 1).cast("long")


def parse_long(c: Column | str) -> Column:
    """Strict ``Long.parseLong``: optional sign and ASCII digits, else NULL.

    ``try_cast`` alone would accept padding spaces, so the shape is checked
    first; overflow still yields NULL.
    """
    c = _col(c)
    return F.when(c.rlike(r"\A[+-]?[0-9]+\z"), c.try_cast("bigint"))


def parse_int(c: Column | str) -> Column:
    """Strict ``Integer.parseInt``: optional sign and ASCII digits, else NULL."""
    c = _col(c)
    return F.when(c.rlike(r"\A[+-]?[0-9]+\z"), c.try_cast("int"))


def word_tokens(c: Column | str) -> Column:
    """Lower-case word tokens of a line: split on runs of non-word characters.

    ``café`` gives ``caf``; an empty line gives one empty token; a line of
    only punctuation gives none.  Only ASCII is left when lower-casing.
    """
    spaced = F.regexp_replace(_col(c), NON_WORD + "+", " ")
    return split_keep_leading(F.lower(spaced), " ")


def nonblank_tokens(c: Column | str) -> Column:
    """Maximal runs of non-whitespace characters (Java ``\\s`` whitespace)."""
    return F.filter(F.split(_col(c), WHITESPACE + "+", -1), lambda t: t != F.lit(""))
