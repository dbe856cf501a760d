"""Physical range checks of a reading."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from obsflow import schemas


def _outside(c: Column, low: float, high: float) -> Column:
    # NaN compares above every number in Spark, so it fails the upper bound.
    return ~c.between(F.lit(low), F.lit(high))


def range_violations(
    temperature: Column,
    windspeed: Column,
    winddirection: Column,
    is_day: Column,
    weathercode: Column,
) -> Column:
    """Names of the broken rules, in rule order; empty for a clean reading.

    Rules (bounds inclusive): temperature in [-80, 60], windspeed in [0, 200],
    winddirection in [0, 360], is_day 0 or 1, weathercode at least 0.  A NULL
    optional field passes.
    """
    cols = {"temperature": temperature, "windspeed": windspeed, "winddirection": winddirection}
    checks = [
        F.when(F.coalesce(_outside(cols[col], lo, hi), F.lit(False)), F.lit(name))
        for name, col, lo, hi in schemas.RANGE_RULES
    ]
    checks.append(F.when(F.coalesce(~is_day.isin(0, 1), F.lit(False)), F.lit("is_day")))
    checks.append(F.when(F.coalesce(weathercode < 0, F.lit(False)), F.lit("weathercode")))
    return F.array_compact(F.array(*checks))
