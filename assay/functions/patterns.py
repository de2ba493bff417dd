"""Regular expressions of the content checks (card numbers, e-mail, URL, SSN).

They avoid look-around so that the same text runs in Java regexes and in
RE2-style engines; "not adjoining digits" is written as a non-digit or a text
boundary on each side.  A value holds a match when ``regexp_extract`` of the
whole pattern is non-empty.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

_NO_DIGIT_BEFORE = r"(^|[^0-9])"
_NO_DIGIT_AFTER = r"([^0-9]|$)"

# Visa (16 digits from 4) and Mastercard (16 digits from 51-55) in groups of four,
# American Express (15 digits from 34 or 37) as 4-6-5; a group may be split off
# by one space or dash.
CREDIT_CARD = (_NO_DIGIT_BEFORE
               + r"((4[0-9]{3}|5[1-5][0-9]{2})([ -]?[0-9]{4}){3}|3[47][0-9]{2}[ -]?[0-9]{6}[ -]?[0-9]{5})"
               + _NO_DIGIT_AFTER)

# local@domain.tld; the local part of letters, digits and ._%+-, a top-level
# domain of two or more letters.
EMAIL = r"[A-Za-z0-9._%+-]+@[A-Za-z0-9.-]+[.][A-Za-z]{2,}"

# An http, https or ftp scheme (any case) followed by a non-space.
URL = r"([Hh][Tt][Tt][Pp][Ss]?|[Ff][Tt][Pp])://[^ \t\r\n\f]"

# US social security number ddd-dd-dddd: area not 000, 666 or 900-999,
# group not 00, serial not 0000.
SSN = (_NO_DIGIT_BEFORE
       + r"(00[1-9]|0[1-9][0-9]|[1-5][0-9]{2}|6[0-5][0-9]|66[0-57-9]|6[7-9][0-9]|[78][0-9]{2})"
       + r"-(0[1-9]|[1-9][0-9])-(000[1-9]|00[1-9][0-9]|0[1-9][0-9]{2}|[1-9][0-9]{3})"
       + _NO_DIGIT_AFTER)


# Text that any match of a pattern contains; checking for it first skips the
# regex on most values (a fast substring search instead of a backtracking scan).
REQUIRED_TEXT = {EMAIL: "@", URL: "://", SSN: "-"}


def contains_match(c: Column, pattern: str) -> Column:
    """True when the text holds a non-empty match of ``pattern``; null text gives null."""
    t = c.cast("string")
    hit = F.regexp_extract(t, pattern, 0) != F.lit("")
    need = REQUIRED_TEXT.get(pattern)
    if need is None:
        return hit
    return F.when(t.contains(need), hit).when(t.isNotNull(), F.lit(False))
