"""String expressions: digit tests and the two label-cleaning profiles.

Everything here is a plain ``Column`` expression, so it stays inside
whole-stage code generation and never leaves the JVM.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# A value is a valid measure when it is one or more ASCII digits 0-9 and
# nothing else (no sign, point, space or other digit script).
ASCII_DIGITS = r"^[0-9]+\z"

# Punctuation that both cleaning profiles turn into a space: ^[],.!?"/:;@_(){}$&
PUNCTUATION_CLASS = r'[\^\[\],.!?"/:;@_(){}$&]'
# The delete-last profile also turns a backslash into a space.
PUNCTUATION_WITH_BACKSLASH_CLASS = r'[\\\^\[\],.!?"/:;@_(){}$&]'
# Characters both profiles delete outright: apostrophe and hyphen.
DELETED_CLASS = r"['-]"

# Trim sets.  The delete-first profile trims every character up to U+0020;
# the delete-last profile trims Unicode whitespace, i.e. the characters for
# which Python's str.isspace() holds.
CONTROL_AND_SPACE = r"[\x00-\x20]"
UNICODE_WHITESPACE = (
    r"[\t\n\x0b\x0c\r\x1c-\x1f \x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000]"
)

STRICT = "delete_first"
LOOSE = "delete_last"


def _trim_class(col: Column, char_class: str) -> Column:
    return F.regexp_replace(col, f"^{char_class}+|{char_class}+$", "")


def clean_label(col: Column | str, profile: str = STRICT) -> Column:
    """Normalize a label with one of the two cleaning profiles.

    ``delete_first``: delete ' and -, turn the punctuation into spaces,
    lower-case, trim characters up to U+0020, collapse runs of spaces.

    ``delete_last``: turn the punctuation and backslash into spaces,
    lower-case, trim Unicode whitespace, only then delete ' and -, and
    collapse runs of spaces.  Because trimming comes before deletion,
    ``'- lunch'`` keeps its leading space.
    """
    c = F.col(col) if isinstance(col, str) else col
    if profile == STRICT:
        c = F.regexp_replace(c, DELETED_CLASS, "")
        c = F.regexp_replace(c, PUNCTUATION_CLASS, " ")
        c = F.lower(c)
        c = _trim_class(c, CONTROL_AND_SPACE)
    elif profile == LOOSE:
        c = F.regexp_replace(c, PUNCTUATION_WITH_BACKSLASH_CLASS, " ")
        c = F.lower(c)
        c = _trim_class(c, UNICODE_WHITESPACE)
        c = F.regexp_replace(c, DELETED_CLASS, "")
    else:
        raise ValueError(f"unknown cleaning profile {profile!r}")
    return F.regexp_replace(c, " {2,}", " ")


def is_ascii_integer(col: Column | str) -> Column:
    """True when the string is one or more ASCII digits that fit in 64 bits."""
    return ascii_integer(col).isNotNull()


def ascii_integer(col: Column | str) -> Column:
    """The string as a 64-bit integer when it is plain ASCII digits, else null."""
    c = F.col(col) if isinstance(col, str) else col
    return F.when(c.rlike(ASCII_DIGITS), c.try_cast("long"))


def signed_ascii_integer(col: Column | str) -> Column:
    """An optional minus sign and ASCII digits as a 64-bit integer, else null."""
    c = F.col(col) if isinstance(col, str) else col
    return F.when(c.rlike(r"^-?[0-9]+\z"), c.try_cast("long"))


def finite_number(col: Column | str) -> Column:
    """A decimal number, with or without an exponent, as a finite double, else null."""
    c = F.col(col) if isinstance(col, str) else col
    value = F.when(c.rlike(r"^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?\z"), c.try_cast("double"))
    return F.when(F.abs(value) != float("inf"), value)
