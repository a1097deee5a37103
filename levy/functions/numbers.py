"""Column expressions that turn text into exact numbers.

Everything is decimal: rates are ``decimal(9,6)`` fractions, amounts and
quantities ``decimal(18,2)``.  Casting uses ``try_cast`` so that malformed text
becomes null instead of failing the job under ANSI mode.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from levy.functions.text import ascii_trim

RATE_TYPE = "decimal(9,6)"
AMOUNT_TYPE = "decimal(18,2)"
QUANTITY_TYPE = "decimal(18,2)"
BASE_TYPE = "decimal(28,8)"

# Accepted shapes of the strict (corrected) rules.  \z is the very end: $ would let a final line break through.
PERCENT_PATTERN = r"^-?[0-9]+(,[0-9]+)?%\z"
AMOUNT_PATTERN = r"^[0-9]{1,3}(\.[0-9]{3})*(,[0-9]{1,2})?\z"
INTEGER_TEXT_PATTERN = r"^[0-9]+(\.[0-9]+)?\z"
QUANTITY_PATTERN = r"^[+-]?[0-9]+(\.[0-9]{1,2})?\z"


def _percent_of(number_text: Column) -> Column:
    """Divide a dot-decimal text by 100 exactly and fit it to the rate type."""
    wide = number_text.try_cast("decimal(30,10)") * F.lit(0.01).cast("decimal(3,2)")
    return wide.try_cast(RATE_TYPE)


def percent_as_written(text: Column) -> Column:
    """Keep digits and commas only, read the comma as a point, divide by 100.

    Signs and dots are lost: ``1.7%`` gives 0.17 and ``-1,7%`` gives 0.017.
    """
    kept = F.regexp_replace(text, r"[^0-9,]", "")
    return _percent_of(F.replace(kept, F.lit(","), F.lit(".")))


def percent_corrected(text: Column) -> Column:
    """Read ``-1,7%`` as -0.017; anything but sign, digits, comma decimal and % is null."""
    t = ascii_trim(text)
    number = F.replace(F.replace(t, F.lit("%"), F.lit("")), F.lit(","), F.lit("."))
    return F.when(t.rlike(PERCENT_PATTERN), _percent_of(number))


def percent(text: Column, strict: bool) -> Column:
    return percent_corrected(text) if strict else percent_as_written(text)


def amount_as_written(text: Column) -> Column:
    """Drop every dot and comma and read a whole number: ``2.412,35`` gives 241235."""
    return F.regexp_replace(text, r"[.,]", "").try_cast(AMOUNT_TYPE)


def amount_corrected(text: Column) -> Column:
    """Dot thousands and an optional comma with one or two decimals: ``2.190,5`` is 2190.50."""
    t = ascii_trim(text)
    number = F.replace(F.replace(t, F.lit("."), F.lit("")), F.lit(","), F.lit("."))
    return F.when(t.rlike(AMOUNT_PATTERN), number.try_cast(AMOUNT_TYPE))


def amount(text: Column, strict: bool) -> Column:
    return amount_corrected(text) if strict else amount_as_written(text)


def integer_part(text: Column) -> Column:
    """Integer part of a trimmed decimal number text (``2024.0`` is 2024), else null."""
    t = ascii_trim(text)
    return F.when(
        t.rlike(INTEGER_TEXT_PATTERN), F.regexp_extract(t, r"^([0-9]+)", 1).try_cast("int")
    )


def exact_quantity(text: Column) -> Column:
    """Exact dot-decimal quantity with at most two decimals, else null."""
    t = ascii_trim(text)
    return F.when(t.rlike(QUANTITY_PATTERN), t.try_cast(QUANTITY_TYPE))
