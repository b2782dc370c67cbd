"""Aggregate expressions with the views' exact arithmetic."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def truncated_mean(total: Column, count: Column) -> Column:
    """Integer mean truncated toward zero, as double; null when nothing was counted.

    The views average integer columns in integer arithmetic: the mean of 1 and 2
    is 1.0 and of -1 and -2 is -1.0.
    """
    whole = total.cast("bigint") - total.cast("bigint") % count.cast("bigint")
    return F.when(count > 0, whole.cast("double") / count.cast("double"))


def percent(count: Column, total: Column) -> Column:
    """``count * 100 / total`` in double arithmetic, multiplying first."""
    return (count.cast("double") * F.lit(100.0)) / total.cast("double")


def rounded_rate(covered: Column, total: Column) -> Column:
    """``covered * 100 / total`` rounded half up to hundredths, as ``decimal(10,4)``.

    Computed exactly in integers — hundredths = (20000 * covered + total) div (2 * total)
    — so a tie such as 2 of 64 (3.125) rounds to 3.13. Null when ``total`` is 0.
    """
    num = covered.cast("bigint") * F.lit(20000) + total.cast("bigint")
    den = total.cast("bigint") * F.lit(2)
    hundredths = ((num - num % den) / den).cast("decimal(20,0)")
    return F.when(total > 0, (hundredths / F.lit(100)).cast("decimal(10,4)"))
