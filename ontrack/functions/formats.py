"""Rounding rules and text renderings of the monthly delay reports."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

MONTHS = 12


def ceil_mean(mean: Column) -> Column:
    """Smallest integer >= mean (4.33 gives 5, -2.5 gives -2)."""
    return F.ceil(mean).cast("int")


def round_half_up(mean: Column) -> Column:
    """Nearest integer with halves toward +infinity (5.5 gives 6, -2.5 gives -2).

    Spark's ``round`` sends -2.5 to -3, so this is floor(x + 0.5).
    """
    return F.floor(mean + F.lit(0.5)).cast("bigint")


def month_slots(month_values: Column) -> Column:
    """Twelve slots from a month -> value map; 0 where the month is absent."""
    return F.transform(
        F.sequence(F.lit(1), F.lit(MONTHS)),
        lambda k: F.coalesce(F.try_element_at(month_values, k), F.lit(0)),
    )


def running_slots(month_values: Column, upto: Column) -> Column:
    """Twelve slots filled from the map for months <= upto, 0 elsewhere."""
    return F.transform(
        F.sequence(F.lit(1), F.lit(MONTHS)),
        lambda k: F.when(k <= upto, F.coalesce(F.try_element_at(month_values, k), F.lit(0))).otherwise(F.lit(0)),
    )


def single_slot(month: Column, value: Column) -> Column:
    """Twelve slots with only ``month`` holding ``value``."""
    return F.transform(
        F.sequence(F.lit(1), F.lit(MONTHS)),
        lambda k: F.when(k == month, value).otherwise(F.lit(0)),
    )


def format_vector(vector: Column) -> Column:
    """``[a, b, ...]`` with comma-space separators."""
    return F.concat(F.lit("["), F.array_join(vector.cast("array<string>"), ", "), F.lit("]"))


def format_pairs(vector: Column) -> Column:
    """``(1, a1), (2, a2), ..., (12, a12)`` from a twelve-slot integer vector."""
    return F.array_join(
        F.transform(vector, lambda x, i: F.format_string("(%d, %d)", i + 1, x)),
        ", ",
    )


def two_decimals(value: Column) -> Column:
    """Text with two decimals, rounded half up on the exact binary value.

    ``%.2f`` rounds the shortest decimal text of a double: 0.075, which is
    stored slightly below the tie, would give 0.08. The fraction in units of
    2**-60 is an exact integer, so the hundredths are counted without error.
    """
    size = F.abs(value)
    whole = F.floor(size)
    units = ((size - whole) * float(1 << 60)).cast("bigint").cast("decimal(20,0)")
    unit = F.lit(1 << 60).cast("decimal(20,0)")
    rounded = units * 100 + (1 << 59)
    # Decimal division rounds its last digit, so the remainder goes first.
    cents = ((rounded - rounded % unit) / unit).cast("bigint")
    sign = F.when(value < 0, "-").otherwise("")
    return F.format_string("%s%d.%02d", sign, whole + F.floor(cents / 100), cents % 100)


def format_pairs_2dp(month: Column, mean: Column) -> Column:
    """Twelve pairs with ``month`` showing mean at two decimals, others ``0``.

    A null mean (no numeric value) leaves every slot at ``0``. Two-decimal
    text rounds half up on the exact binary value.
    """
    return F.array_join(
        F.transform(
            F.sequence(F.lit(1), F.lit(MONTHS)),
            lambda k: F.when(
                (k == month) & mean.isNotNull(), F.format_string("(%d, %s)", k, two_decimals(mean))
            ).otherwise(F.format_string("(%d, 0)", k)),
        ),
        ", ",
    )
