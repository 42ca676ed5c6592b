"""Scalar column functions: code mapping, text, numbers and dates.

All of them build native Catalyst expressions, so they stay inside whole-stage codegen.
"""

from __future__ import annotations

import unicodedata
from collections.abc import Mapping
from functools import cache
from itertools import chain

from pyspark.sql import Column
from pyspark.sql import functions as F

from ..schemas import MONEY

ColumnOrName = Column | str

MONEY_BOUND = "99999999999999.99"
# A decimal number, optionally signed, with an optional exponent.
NUMBER_PATTERN = r"^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?$"


def _col(c: ColumnOrName) -> Column:
    return F.col(c) if isinstance(c, str) else c


def code_map(mapping: Mapping) -> Column:
    """A literal map expression for a small, fixed code table."""
    return F.create_map(*[F.lit(x) for x in chain.from_iterable(mapping.items())])


def map_codes(c: ColumnOrName, mapping: Mapping, null_label: str | None = None) -> Column:
    """Code -> label; an unknown code is NULL, a NULL code gives ``null_label``."""
    looked_up = F.try_element_at(code_map(mapping), _col(c))
    if null_label is None:
        return looked_up
    return F.when(_col(c).isNull(), F.lit(null_label)).otherwise(looked_up)


def first_present(*cols: ColumnOrName) -> Column:
    """The first non-NULL value; an empty string counts as present."""
    return F.coalesce(*[_col(c) for c in cols])


def first_nonblank(*cols: ColumnOrName) -> Column:
    """The first value that is neither NULL nor empty."""
    return F.coalesce(*[F.nullif(_col(c), F.lit("")) for c in cols])


def override_unless_sentinel(base: ColumnOrName, override: ColumnOrName, sentinel: str = "0") -> Column:
    """``override`` unless it is NULL or exactly the sentinel text, else ``base``."""
    return F.coalesce(F.nullif(_col(override), F.lit(sentinel)), _col(base))


def clean_money(c: ColumnOrName) -> Column:
    """Order total text -> DECIMAL(16,2): junk is NULL; half-even rounding; clamped.

    Values too large for DECIMAL(38,18) but still valid numbers are clamped by sign.
    """
    text = F.trim(_col(c))
    valid = F.coalesce(text.rlike(NUMBER_PATTERN), F.lit(False))
    exact = text.try_cast("decimal(38,18)")
    bound = F.lit(MONEY_BOUND).cast("decimal(16,2)")
    rounded = F.bround(exact, 2)
    clamped = F.least(F.greatest(rounded, -bound), bound)
    huge = F.when(text.try_cast("double") > 0, bound).otherwise(-bound)
    return (F.when(~valid, F.lit(None))
            .when(exact.isNotNull(), clamped)
            .otherwise(huge)).cast(MONEY)


def to_money(c: ColumnOrName) -> Column:
    """Text -> DECIMAL(16,2) as a plain cast would read it; junk or overflow is NULL."""
    return _col(c).try_cast("decimal(16,2)")


def to_long(c: ColumnOrName) -> Column:
    """Text -> BIGINT after trimming spaces; anything unreadable is NULL."""
    return F.trim(_col(c)).try_cast("bigint")


def iso_datetime(c: ColumnOrName) -> Column:
    """Timestamp as ``yyyy-MM-dd'T'HH:mm:ss'Z'``, as stored: formatting would convert through the session's zone."""
    return F.concat(date_text(c), F.lit("T"), time_text(c), F.lit("Z"))


def date_text(c: ColumnOrName) -> Column:
    return F.substring(_col(c).cast("string"), 1, 10)


def time_text(c: ColumnOrName) -> Column:
    return F.substring(_col(c).cast("string"), 12, 8)


def split_full_name(c: ColumnOrName) -> Column:
    """Struct(first, last, valid): trimmed text split at its first run of white space."""
    trimmed = F.regexp_replace(_col(c), r"^[ \t\r\n]+|[ \t\r\n]+$", "")
    parts = F.split(trimmed, r"[ \t\r\n]+", 2)
    valid = trimmed.rlike(r"[ \t\r\n]")
    return F.struct(
        F.when(valid, F.try_element_at(parts, F.lit(1))).alias("first"),
        F.when(valid, F.try_element_at(parts, F.lit(2))).alias("last"),
        F.coalesce(valid, F.lit(False)).alias("valid"),
    )


@cache
def _accented() -> tuple[str, str]:
    """Letters that Unicode takes apart into one letter and marks, with that letter; the marks alone come last."""
    apart = {chr(i): unicodedata.normalize("NFD", chr(i)) for i in range(0xC0, 0xD800)}
    letters = {c: d[0] for c, d in apart.items()
               if len(d) > 1 and not unicodedata.combining(c) and all(map(unicodedata.combining, d[1:]))}
    marks = "".join(c for c in apart if unicodedata.combining(c))
    return "".join(letters) + marks, "".join(letters.values())


def plain_letters(c: ColumnOrName) -> Column:
    """Text in lower case, without accents and without spaces at either end, to compare names."""
    return F.lower(F.translate(F.trim(_col(c)), *_accented()))


def blank_null(c: ColumnOrName) -> Column:
    """Any value as text for a text sink; NULL becomes ""."""
    return F.coalesce(_col(c).cast("string"), F.lit(""))


def csv_field(c: ColumnOrName) -> Column:
    """One CSV field: NULL empty; quoted (inner quotes doubled) if it holds , " CR or LF."""
    text = _col(c).cast("string")
    quoted = F.concat(F.lit('"'), F.replace(text, F.lit('"'), F.lit('""')), F.lit('"'))
    return F.when(text.isNull(), F.lit("")).when(text.rlike('[,"\r\n]'), quoted).otherwise(text)


def csv_line(cols: list[str]) -> Column:
    return F.concat_ws(",", *[csv_field(c) for c in cols])
