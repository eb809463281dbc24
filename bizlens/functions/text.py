"""Column expressions for dirty text: placeholders, units and delimited lists.

Everything here is a built-in Spark expression, so it runs inside whole-stage
code generation on the executors; no row ever goes through Python.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql import functions as F

# Texts that source systems write instead of leaving a value empty.
PLACEHOLDER_TOKENS = ("", "null")


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def is_placeholder(c: str | Column, tokens: Iterable[str] = PLACEHOLDER_TOKENS) -> Column:
    """True when the text is NULL or, trimmed and lower-cased, one of ``tokens``."""
    c = _col(c)
    return c.isNull() | F.lower(F.trim(c)).isin(*tokens)


def clean_text(c: str | Column, tokens: Iterable[str] = PLACEHOLDER_TOKENS) -> Column:
    """Trimmed text, or NULL for a placeholder."""
    return F.when(~is_placeholder(c, tokens), F.trim(_col(c)))


def leading_decimal(c: str | Column, precision: int = 8, scale: int = 2) -> Column:
    """The leading decimal number of a trimmed text such as ``'13.4 km'`` or ``' 20km '``.

    Placeholders and texts without a leading number give NULL; a failed parse
    never fails the job.
    """
    digits = F.regexp_extract(F.trim(_col(c)), r"^([0-9]+(\.[0-9]+)?)", 1)
    return F.when(~is_placeholder(c) & (digits != ""),
                  digits.try_cast(f"decimal({precision},{scale})"))


def leading_integer(c: str | Column) -> Column:
    """The leading whole number of a trimmed text such as ``'25mins'`` or ``'40'``."""
    digits = F.regexp_extract(F.trim(_col(c)), r"^([0-9]+)", 1)
    return F.when(~is_placeholder(c) & (digits != ""), digits.try_cast("int"))


def parse_int_list(c: str | Column, sep: str = ",") -> Column:
    """Parse a delimited list such as ``'2, 6'`` into ``array<int>``.

    A placeholder gives an empty list.  Pieces are trimmed; pieces that are not
    whole numbers are dropped; the input order is kept.
    """
    pieces = F.transform(F.split(_col(c), sep), lambda p: F.trim(p))
    ints = F.transform(pieces, lambda p: F.when(p.rlike(r"^[+-]?[0-9]+$"), p.try_cast("int")))
    parsed = F.filter(ints, lambda x: x.isNotNull())
    return F.when(is_placeholder(c), F.array().cast("array<int>")).otherwise(parsed)
