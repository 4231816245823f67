"""Scalar cleaning expressions for landed text and numbers."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Unicode white space at either end ((?U) makes \s Unicode-aware, so tabs,
# no-break and ideographic spaces are removed too).
_EDGE_SPACE = r"(?U)^\s+|\s+$"

# ASCII decimal text: optional sign, digits, optional fraction and exponent.
_ASCII_NUMBER = r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?$"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def ustrip(c: Column | str) -> Column:
    """Remove Unicode white space at both ends."""
    return F.regexp_replace(_col(c), _EDGE_SPACE, "")


def ascii_number(c: Column | str) -> Column:
    """Text to double when it is plain ASCII decimal text, else NULL.

    ``try_cast`` alone would accept ``nan``, ``inf`` and ``1d``; the pattern
    keeps only what a price feed means as a number.
    """
    text = _col(c)
    return F.when(text.rlike(_ASCII_NUMBER), text.try_cast("double"))


def nan_to_null(c: Column | str) -> Column:
    """NaN becomes NULL so that comparisons and aggregates ignore it."""
    x = _col(c)
    return F.when(~F.isnan(x), x)


def date_prefix(c: Column | str) -> Column:
    """The first ten characters read strictly as yyyy-MM-dd, else NULL.

    Trading dates arrive with or without a time and an offset; the date is
    always the first ten characters, so no time-zone shift is applied.
    """
    return F.try_to_date(F.substring(_col(c), 1, 10), "yyyy-MM-dd")


def market_of(ticker: Column | str) -> Column:
    """JP for tickers ending in '.T' (case-sensitive), else US."""
    return F.when(_col(ticker).endswith(".T"), F.lit("JP")).otherwise(F.lit("US"))


# Spreadsheet sentinels that stand for an empty cell.
MISSING_TEXT = ["nan", "None", "NaN"]


def blank_sentinels(c: Column | str, extra: tuple[str, ...] = ()) -> Column:
    """Strip the text and turn NULL and sentinel spellings into ''."""
    text = ustrip(c)
    return F.when(text.isNull() | text.isin(*MISSING_TEXT, *extra), F.lit("")).otherwise(text)

