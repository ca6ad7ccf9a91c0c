"""Money as exact integer hundredths.

Amounts are rounded half to even on their exact decimal value, never on a
binary float: ``12.345`` gives 1234 and ``12.355`` gives 1236.  Text is
rounded with string operations only, so any number of digits is exact and
nothing can overflow a decimal; values outside the 64-bit range give null.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from .text import WS, strip_ws

# A decimal number: optional sign, digits, optional point and fraction.
DECIMAL_TEXT = r"^([+-]?)([0-9]+)(?:\.([0-9]+))?$"

# Transfer money text: three capitals, whitespace, digits with commas
# anywhere (at least one digit), optional point and fraction.
MONEY_TEXT = rf"(?U)^([A-Z]{{3}}){WS}+([0-9,]*[0-9][0-9,]*)(?:\.([0-9]+))?$"


def _round_half_even(negative: Column, whole: Column, fraction: Column) -> Column:
    """Hundredths of ``[-]whole.fraction`` rounded half to even, as bigint.

    Pure string arithmetic on digit text: the first two fraction digits are
    the cents, the third decides, and any later non-zero digit breaks a tie.
    Only the final bigint cast can fail, on values beyond 64 bits.
    """
    frac3 = F.rpad(fraction, 3, "0")  # rpad also cuts longer text to 3
    cents_text = F.concat(whole, F.substring(frac3, 1, 2))
    third = F.substring(frac3, 3, 1)
    rest_nonzero = F.translate(F.substring(fraction, 4, 1 << 30), "0", "") != F.lit("")
    odd = F.substring(cents_text, -1, 1).isin("1", "3", "5", "7", "9")
    up = (third > F.lit("5")) | ((third == F.lit("5")) & (rest_nonzero | odd))
    cents = cents_text.try_cast("bigint")
    magnitude = F.try_add(cents, F.when(up, F.lit(1)).otherwise(F.lit(0)).cast("bigint"))
    return F.when(negative, -magnitude).otherwise(magnitude)


# Fraction digits after the third only matter as "zero or not": they are
# folded into one sticky fourth digit, so a 4-decimal cast is exact.
_LONG_FRACTION = r"^([+-]?[0-9]+\.[0-9]{3})([0-9]+)$"


def _decimal_to_minor(dec: Column) -> Column:
    """Hundredths of a decimal, half to even, as bigint (null beyond 64 bits)."""
    rounded = F.bround(dec, 2).try_cast("decimal(21,2)")
    return (rounded * F.lit(100)).try_cast("bigint")


def text_to_minor(col: Column) -> Column:
    """Decimal text (surrounding whitespace allowed) to hundredths; else null.

    Rounds half to even on the exact decimal value for any number of digits.
    """
    s = strip_ws(col)
    tail = F.regexp_extract(s, _LONG_FRACTION, 2)
    sticky = F.when(F.translate(tail, "0", "") != F.lit(""), F.lit("1")).otherwise(F.lit(""))
    four = F.when(tail != F.lit(""), F.concat(F.regexp_extract(s, _LONG_FRACTION, 1), sticky)).otherwise(s)
    return F.when(s.rlike(DECIMAL_TEXT), _decimal_to_minor(four.try_cast("decimal(38,4)")))


def number_to_minor(col: Column) -> Column:
    """A double or decimal amount to hundredths, half to even on its decimal value.

    A double is taken at its decimal text (the value a reader sees), not its
    binary expansion, so 12.345 gives 1234 although the double is below it.
    """
    return _decimal_to_minor(col.try_cast("decimal(38,18)"))


def to_minor(col: Column, data_type: str = "string") -> Column:
    """Hundredths of a text, double or decimal amount column."""
    if data_type == "string":
        return text_to_minor(col)
    return number_to_minor(col)


def split_money(col: Column) -> tuple[Column, Column, Column]:
    """(ok, currency, amount_minor) of transfer money text like ``AED 1,250.00``."""
    s = strip_ws(col)
    ok = s.rlike(MONEY_TEXT)
    currency = F.regexp_extract(s, MONEY_TEXT, 1)
    whole = F.replace(F.regexp_extract(s, MONEY_TEXT, 2), F.lit(","), F.lit(""))
    fraction = F.regexp_extract(s, MONEY_TEXT, 3)
    minor = _round_half_even(F.lit(False), whole, fraction)
    ok = F.coalesce(ok & minor.isNotNull(), F.lit(False))
    return ok, F.when(ok, currency), F.when(ok, minor)
