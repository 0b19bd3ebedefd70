"""Typed conversions used when raw lending files are staged.

Raw files arrive with inferred types, so the same logical column may be a long,
a double or text depending on the load. Each conversion inspects the input's
Spark type at plan time and emits one JVM-side expression; nothing runs in
Python per row.

Money and scores are exact decimals. ``MONEY`` is ``decimal(24, 9)`` rather
than ``decimal(38, 9)`` on purpose: Spark keeps only 6 fractional digits when
it divides two ``decimal(38, 9)`` values, which would round affordability
ratios wrongly, while ``decimal(24, 9)`` quotients keep 14.
"""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

MONEY = T.DecimalType(24, 9)
MONEY_TOTAL = T.DecimalType(38, 9)
_WIDE = T.DecimalType(38, 9)

# Days in an average calendar year, used to turn day offsets into whole years.
DAYS_PER_YEAR = Decimal("365.25")

# Raw DAYS_EMPLOYED value that means "not employed" rather than a tenure.
NOT_EMPLOYED_SENTINEL = 365243


def _is_integral(dtype: T.DataType) -> bool:
    return isinstance(dtype, (T.ByteType, T.ShortType, T.IntegerType, T.LongType))


def _is_fractional(dtype: T.DataType) -> bool:
    return isinstance(dtype, (T.FloatType, T.DoubleType, T.DecimalType))


def strict_int(col: Column, dtype: T.DataType) -> Column:
    """Cast to a long; a value that is no whole number fails the query, whatever the ANSI setting.

    ``-1180.0`` and ``"7.0"`` are accepted; ``2.5`` and ``"abc"`` are not, because a
    rounded or dropped id would move a record to another applicant or to none.
    """
    if _is_integral(dtype):
        return col.cast("long")
    number = col.try_cast(_WIDE)
    refused = F.raise_error(F.concat(F.lit("not a whole number: "), col.cast("string"))).cast("long")
    return F.when(col.isNull(), F.lit(None).cast("long")).when(number == F.floor(number), number.cast("long")).otherwise(refused)


def lenient_int(col: Column, dtype: T.DataType) -> Column:
    """Cast to a long; an unreadable or out-of-range value becomes null."""
    if _is_integral(dtype):
        return col.cast("long")
    if _is_fractional(dtype):
        return F.round(col, 0).try_cast("long")
    return F.round(col.try_cast(_WIDE), 0).try_cast("long")


def lenient_decimal(col: Column, dtype: T.DataType | None = None) -> Column:
    """Exact ``decimal(24, 9)`` of the raw value; an unreadable value becomes null."""
    return col.try_cast(MONEY)


def recode(col: Column, old: str, new: str) -> Column:
    """Replace one exact value; everything else, null included, passes through."""
    return F.when(col == F.lit(old), F.lit(new)).otherwise(col)


def parse_flag(col: Column) -> Column:
    """Yes/no flag: true when the upper-cased text is ``Y`` or ``TRUE``.

    Booleans read as their text, so a boolean true is true. Nothing is
    trimmed: ``' Y'`` is false. Null stays null.
    """
    return F.upper(col.cast("string")).isin("Y", "TRUE")


def null_sentinel(col: Column, sentinel: int) -> Column:
    """Null where the value equals the sentinel, else the value."""
    return F.nullif(col, F.lit(sentinel))


def offset_to_years(days: Column) -> Column:
    """Whole years before the application: ``floor(-days / 365.25)``.

    ``days`` is a long day offset (negative in the past). Exact decimal
    arithmetic keeps exact multiples of 365.25 on the right side of the floor.
    """
    exact = (-days).cast(T.DecimalType(20, 0)) / F.lit(DAYS_PER_YEAR)
    return F.floor(exact).cast("long")


def safe_ratio(num: Column, den: Column, places: int) -> Column:
    """Rounded exact quotient; null for a null operand or a zero denominator.

    The quotient is first rounded to 9 places, the scale of the staged
    decimals, then to ``places``; both roundings go half away from zero.
    """
    quotient = F.try_divide(num, den)
    return F.round(F.round(quotient, 9), places).cast(MONEY)


def zero_fill(col: Column) -> Column:
    """Read a missing history value as 0."""
    return F.coalesce(col, F.lit(0))
