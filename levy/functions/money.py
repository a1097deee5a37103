"""Tax arithmetic: exact base, ordered clamp, half-up rounding."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from levy.functions.numbers import AMOUNT_TYPE, BASE_TYPE


def base_tax(rate: Column, quantity: Column) -> Column:
    """rate x quantity; decimal(9,6) x decimal(18,2) is an exact decimal(28,8)."""
    return (rate * quantity).cast(BASE_TYPE)


def clamp(value: Column, floor: Column, cap: Column) -> Column:
    """Floor first, then cap, strict comparisons; a null bound never acts.

    ``greatest``/``least`` would skip nulls and charge the floor on a null
    value, and would let the cap win when it lies below the floor.
    """
    return F.when(value < floor, floor.cast(BASE_TYPE)).when(value > cap, cap.cast(BASE_TYPE)).otherwise(value)


def clamp_branch(value: Column, floor: Column, cap: Column) -> Column:
    """Which bound decided: 'null', 'floor', 'cap' or 'within'."""
    return (
        F.when(value.isNull(), F.lit("null"))
        .when(value < floor, F.lit("floor"))
        .when(value > cap, F.lit("cap"))
        .otherwise(F.lit("within"))
    )


def to_cents(value: Column) -> Column:
    """Round half up to cents as decimal(18,2)."""
    return F.round(value, 2).try_cast(AMOUNT_TYPE)


def fits_decimal(value: Column, precision: int, scale: int) -> Column:
    """True when a non-null value survives a cast to decimal(precision, scale)."""
    return value.isNull() | value.try_cast(f"decimal({precision},{scale})").isNotNull()
