"""Scalar column helpers.

Everything here returns a ``Column`` made of built-in expressions, so it stays inside
whole-stage code generation and never leaves the JVM.
"""

from __future__ import annotations

import re

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

# Raw amount text: optional minus, 1 to 16 integer digits, optionally '.' and one or two digits.
AMOUNT_PATTERN = r"^-?[0-9]{1,16}(\.[0-9]{1,2})?\z"
# Raw date text: exactly yyyy-MM-dd (the calendar check is done by the parse).
DATE_PATTERN = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}\z"


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def amount_text_ok(c: str | Column) -> Column:
    """True when non-null text is a plain decimal amount; null stays null."""
    c = _col(c)
    return c.rlike(AMOUNT_PATTERN)


def parse_amount(c: str | Column, precision: int = 18, scale: int = 2) -> Column:
    """Strictly parse amount text to DECIMAL; anything else (symbols, separators) gives null."""
    c = _col(c)
    return F.when(amount_text_ok(c), c.try_cast(T.DecimalType(precision, scale)))


def parse_date(c: str | Column) -> Column:
    """Strictly parse 'yyyy-MM-dd' text that names a real calendar date; else null."""
    c = _col(c)
    return F.when(c.rlike(DATE_PATTERN), F.try_to_date(c, "yyyy-MM-dd"))


def date_text_ok(c: str | Column) -> Column:
    c = _col(c)
    return parse_date(c).isNotNull()


def id_text(c: str | Column) -> Column:
    """Node and edge ids: the integral key written as decimal text."""
    return _col(c).cast("bigint").cast("string")


def iso_date_text(c: str | Column) -> Column:
    return F.date_format(_col(c), "yyyy-MM-dd")


def iso_timestamp_text(c: str | Column) -> Column:
    """'yyyy-MM-ddTHH:mm:ss', plus '.' and six fraction digits only when the fraction is non-zero."""
    c = _col(c)
    base = F.date_format(c, "yyyy-MM-dd'T'HH:mm:ss")
    frac = F.date_format(c, "SSSSSS")
    return F.when(c.isNull(), F.lit(None).cast("string")).otherwise(
        F.when(frac == F.lit("000000"), base).otherwise(F.concat(base, F.lit("."), frac))
    )


def norm_code(c: str | Column) -> Column:
    """Code values compared regardless of case and outer spaces."""
    return F.upper(F.trim(_col(c)))


_NON_WORD = re.compile(r"[^0-9a-zA-Z_]+")


def property_name(column_name: str) -> str:
    """Graph property name: runs outside [0-9a-zA-Z_] become '_', outer '_' stripped, ASCII lower case."""
    return _NON_WORD.sub("_", column_name).strip("_").lower()


def row_fingerprint(columns: list[str]) -> Column:
    """A null-safe identity of a whole row, for 'distinct rows, nulls equal' comparisons.

    ``struct`` keeps nulls positionally distinct, so ('a', NULL) and (NULL, 'a') differ.
    """
    return F.struct(*[F.col(c) for c in columns])


def epoch_micros(c: str | Column) -> Column:
    """Microseconds since 1970-01-01 of a zone-less timestamp, independent of the session time zone."""
    epoch = F.lit("1970-01-01 00:00:00").cast("timestamp_ntz")
    return F.timestamp_diff("MICROSECOND", epoch, _col(c).cast("timestamp_ntz"))


def ntz_literal(value) -> Column:
    """A zone-less timestamp literal from a naive ``datetime``, independent of any time zone."""
    return F.lit(value.strftime("%Y-%m-%d %H:%M:%S.%f")).cast("timestamp_ntz")
