"""Text helpers for captured order-confirmation text."""

from __future__ import annotations

import sys
import unicodedata

from pyspark.sql import Column
from pyspark.sql import functions as F


def _decimal_digit_table() -> tuple[str, str]:
    """Every Unicode decimal digit that is not ASCII, and its ASCII digit.

    Built from the Unicode database by rule, so full-width and other scripts'
    digits read as numbers.
    """
    src, dst = [], []
    for cp in range(0x80, sys.maxunicode + 1):
        ch = chr(cp)
        d = unicodedata.decimal(ch, None)
        if d is not None:
            src.append(ch)
            dst.append(str(d))
    return "".join(src), "".join(dst)


_DIGITS_FROM, _DIGITS_TO = _decimal_digit_table()

# A price line: optional sign, digits with at most one decimal point and at
# least one digit, optional exponent. \p{Nd} is any Unicode decimal digit.
PRICE_LINE = r"^[+-]?(\p{Nd}+\.?\p{Nd}*|\.\p{Nd}+)([eE][+-]?\p{Nd}+)?$"
LINE_BREAK = r"\r\n|\r|\n"
EDGE_SPACE = r"^[\s\p{Z}]+|[\s\p{Z}]+$"


def lines(text: Column) -> Column:
    """Split text at line feeds and carriage returns; null text gives no lines."""
    return F.coalesce(F.split(text, LINE_BREAK, -1), F.array().cast("array<string>"))


def trimmed(s: Column) -> Column:
    """Text without leading or trailing white space (Unicode spaces included)."""
    return F.regexp_replace(s, EDGE_SPACE, "")


def ascii_digits(s: Column) -> Column:
    """Text with every Unicode decimal digit replaced by its ASCII digit."""
    return F.translate(s, _DIGITS_FROM, _DIGITS_TO)


def price_lines(text: Column) -> Column:
    """Values of the lines that are prices, in line order."""
    kept = F.filter(F.transform(lines(text), trimmed), lambda s: s.rlike(PRICE_LINE))
    return F.transform(kept, lambda s: ascii_digits(s).cast("double"))
