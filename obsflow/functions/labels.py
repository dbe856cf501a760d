"""Reading labels: wind band, day or night, weather category.

Each label is a pure column expression with the project's vocabulary as the
default; bands and code maps are parameters.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

from obsflow import schemas


def wind_level(
    windspeed: Column,
    edges: Sequence[float] = schemas.WIND_EDGES,
    labels: Sequence[str] = schemas.WIND_LABELS,
) -> Column:
    """Band of a wind speed: the first label whose upper edge it is below;
    the last label otherwise (NaN included, as NaN is not below any edge)."""
    if len(labels) != len(edges) + 1:
        raise ValueError("need one label more than edges")
    expr = None
    for edge, label in zip(edges, labels):
        cond = windspeed < F.lit(edge)
        expr = F.when(cond, label) if expr is None else expr.when(cond, label)
    return expr.otherwise(labels[-1])


def day_night(is_day: Column, day: str = schemas.DAY_LABEL, night: str = schemas.NIGHT_LABEL) -> Column:
    """``day`` when the flag is 1, ``night`` for anything else, NULL included."""
    return F.when(F.coalesce(is_day == F.lit(1), F.lit(False)), day).otherwise(night)


def weather_category(
    code: Column,
    categories: Mapping[int, str] = schemas.WEATHER_CATEGORIES,
    unknown: str = schemas.UNKNOWN_CATEGORY,
) -> Column:
    """Category of a WMO weather code through a literal map; unmapped or NULL
    codes are ``unknown``."""
    lookup = F.create_map(*[F.lit(x) for kv in sorted(categories.items()) for x in kv])
    return F.coalesce(F.try_element_at(lookup, code), F.lit(unknown))


def label_columns(windspeed: Column, is_day: Column, weathercode: Column) -> dict[str, Column]:
    return {
        "wind_level": wind_level(windspeed),
        "day_night": day_night(is_day),
        "weather_category": weather_category(weathercode),
    }
