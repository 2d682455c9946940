"""Exact decimal arithmetic for grades and points."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


#: Digits after the point to which ratios are exact, and to which a grade made of them is.
RATIO_PLACES, GRADE_PLACES = 24, 20


def pct_ratio(score: Column | str, max_points: Column | str) -> Column:
    """``score / max_points * 100`` as a decimal with 24 places; null for a null score or zero maximum.

    The types are as narrow as points allow, so that Spark keeps these places through sums and means.
    """
    num = (_col(score).cast("decimal(7,2)") * F.lit(100)).cast("decimal(9,2)")
    den = _col(max_points).cast("decimal(21,2)")
    return F.when(den != 0, num / den).cast(f"decimal(33,{RATIO_PLACES})")


def weighted(average: Column, weight: Column) -> Column:
    """``average * weight / 100`` of a mean ratio and a weight in percent, without losing a place."""
    return average.cast(f"decimal(33,{RATIO_PLACES})") * weight / F.lit(100)


def round_half_up(c: Column | str, scale: int = 2) -> Column:
    """Round half up to ``scale`` places.

    The value is first cast to 20 places (half up). That absorbs the error of repeating fractions that add up to a tie, and
    is finer than the distance of any other mean to a tie, unless its scores have nine or more large maxima without a common factor.
    """
    return F.round(_col(c).cast(f"decimal(38,{GRADE_PLACES})"), scale)


def mean_half_up(values: Column | str) -> Column:
    """The mean of an amount with two places over a group, rounded half up (away from zero) once; null without values.

    The sum in cents and the count are whole numbers, so no digit is lost however many rows a group has.
    """
    cents = (F.sum(_col(values)) * F.lit(100)).cast("decimal(20,0)")
    count = F.count(_col(values)).cast("decimal(19,0)")
    halves = F.floor((F.abs(cents) * F.lit(2) + count) / F.when(count > 0, count * F.lit(2)))
    return (F.when(cents < 0, -halves).otherwise(halves) / F.lit(100)).cast("decimal(38,2)")
