"""Learned views of the readings: anomaly scores and short-term forecasts.

Both models are per-location statistics fitted with grouped aggregates, so
fitting is one shuffle of partial sums whatever the number of readings, and
scoring is a join with a model of one row per location and time slot.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from obsflow import schemas

LOCATION = ("lat", "lon")


def _finite(c: str):
    return F.col(c).isNotNull() & ~F.isnan(c) & ~F.col(c).isin(float("inf"), float("-inf"))


def _null_safe_join(left: DataFrame, right: DataFrame, keys: tuple[str, ...]) -> DataFrame:
    cond = None
    for k in keys:
        c = left[k].eqNullSafe(right[f"_m_{k}"])
        cond = c if cond is None else cond & c
    return left.join(right, cond, "left").drop(*[f"_m_{k}" for k in keys])


def hourly_profile(readings: DataFrame) -> DataFrame:
    """Mean and standard deviation of temperature and wind per location and
    local hour of day, over finite values."""
    hour = F.hour("event_time").alias("hour")
    temp = F.when(_finite("temperature"), F.col("temperature"))
    wind = F.when(_finite("windspeed"), F.col("windspeed"))
    return readings.groupBy(*LOCATION, hour).agg(
        F.count(temp).alias("n_temperature"),
        F.avg(temp).alias("mean_temperature"),
        F.stddev_samp(temp).alias("sd_temperature"),
        F.count(wind).alias("n_windspeed"),
        F.avg(wind).alias("mean_windspeed"),
        F.stddev_samp(wind).alias("sd_windspeed"),
    )


def anomaly_scores(readings: DataFrame, profile: DataFrame, threshold: float = 3.0,
                   min_samples: int = 5, sd_floor: float = 0.5) -> DataFrame:
    """Score readings against the per-location, per-hour profile.

    ``z`` scores use the profile's standard deviation, floored at ``sd_floor``
    so a very steady history does not flag tiny changes; groups with fewer
    than ``min_samples`` finite values give no score.  A reading is anomalous
    when either score exceeds ``threshold`` or a measure is not finite.
    """
    model = profile.select(
        *[F.col(k).alias(f"_m_{k}") for k in LOCATION], F.col("hour").alias("_m_hour"),
        "n_temperature", "mean_temperature", "sd_temperature",
        "n_windspeed", "mean_windspeed", "sd_windspeed",
    )
    scored = _null_safe_join(readings.withColumn("hour", F.hour("event_time")), model, (*LOCATION, "hour"))

    def z(measure: str):
        sd = F.greatest(F.coalesce(F.col(f"sd_{measure}"), F.lit(sd_floor)), F.lit(sd_floor))
        ok = (F.col(f"n_{measure}") >= min_samples) & _finite(measure)
        return F.when(ok, (F.col(measure) - F.col(f"mean_{measure}")) / sd)

    scored = scored.withColumns({"temperature_z": z("temperature"), "windspeed_z": z("windspeed")})
    score = F.greatest(F.abs("temperature_z"), F.abs("windspeed_z"))
    not_finite = ~(_finite("temperature") & _finite("windspeed"))
    return scored.select(
        "topic", "partition", "offset", *LOCATION, "event_time", "temperature", "windspeed",
        "temperature_z", "windspeed_z", score.alias("score"),
        (F.coalesce(score > threshold, F.lit(False)) | not_finite).alias("anomalous"),
    )


def _loc_key(df: DataFrame, prefix: str) -> DataFrame:
    return df.withColumnsRenamed({k: f"{prefix}{k}" for k in LOCATION})


def _same_location(left: DataFrame, right: DataFrame, prefix: str):
    cond = None
    for k in LOCATION:
        c = left[k].eqNullSafe(right[f"{prefix}{k}"])
        cond = c if cond is None else cond & c
    return cond


def temperature_forecast(summary: DataFrame, horizon: int = 12, recent: int = 6,
                         minutes: int = schemas.WINDOW_MINUTES) -> DataFrame:
    """Forecast each location's mean temperature for its next ``horizon`` windows.

    Seasonal naive with a level correction: the forecast for a window is the
    location's value one day earlier, plus how much its last ``recent``
    windows differ from the same windows one day before.  A daily cycle with
    a steady trend is forecast exactly.  When the day-earlier window is
    missing, the location's mean for that time of day is used, then its
    overall mean; without a day-earlier history the correction is 0.

    Every step is a grouped aggregate or an equi-join on (location, window),
    so the work grows with the number of windows, not with their history per
    location.
    """
    step = F.make_dt_interval(F.lit(0), F.lit(0), F.lit(minutes))
    day = F.make_dt_interval(F.lit(1))
    slot = ((F.hour("window_start") * 60 + F.minute("window_start")) / minutes).cast("int")
    hist = summary.filter(_finite("avg_temperature")).select(*LOCATION, "window_start", "avg_temperature")

    last = hist.groupBy(*LOCATION).agg(
        F.max("window_start").alias("_last"), F.avg("avg_temperature").alias("_overall")
    )
    lk = _loc_key(last, "_l_")
    with_last = hist.join(lk, _same_location(hist, lk, "_l_")).drop(*[f"_l_{k}" for k in LOCATION])
    recent_span = F.make_dt_interval(F.lit(0), F.lit(0), F.lit(minutes * recent))
    now = with_last.filter(F.col("window_start") > F.col("_last") - recent_span)
    before = with_last.filter(
        (F.col("window_start") > F.col("_last") - day - recent_span) & (F.col("window_start") <= F.col("_last") - day)
    )
    level = now.groupBy(*LOCATION).agg(F.avg("avg_temperature").alias("_now")).join(
        _loc_key(before.groupBy(*LOCATION).agg(F.avg("avg_temperature").alias("_before")), "_b_"),
        [F.col(k).eqNullSafe(F.col(f"_b_{k}")) for k in LOCATION], "left",
    ).select(*LOCATION, (F.col("_now") - F.col("_before")).alias("_shift"))

    profile = hist.groupBy(*LOCATION, slot.alias("_slot")).agg(F.avg("avg_temperature").alias("_slot_mean"))

    targets = last.select(*LOCATION, "_overall", "_last",
                          F.explode(F.sequence(F.lit(1), F.lit(horizon))).alias("horizon"))
    targets = targets.withColumn(
        "window_start", F.col("_last") + F.make_dt_interval(F.lit(0), F.lit(0), F.col("horizon") * minutes)
    ).withColumn("_slot", slot)

    yesterday = _loc_key(hist.select(*LOCATION, (F.col("window_start") + day).alias("_ws"),
                                     F.col("avg_temperature").alias("_yesterday")), "_y_")
    joined = targets.join(
        yesterday,
        _same_location(targets, yesterday, "_y_") & (targets["window_start"] == yesterday["_ws"]), "left",
    )
    pk = _loc_key(profile, "_p_").withColumnRenamed("_slot", "_p_slot")
    joined = joined.join(pk, _same_location(joined, pk, "_p_") & (joined["_slot"] == pk["_p_slot"]), "left")
    sk = _loc_key(level, "_s_")
    joined = joined.join(sk, _same_location(joined, sk, "_s_"), "left")

    base = F.coalesce(F.col("_yesterday"), F.col("_slot_mean"), F.col("_overall"))
    pred = base + F.when(F.col("_yesterday").isNotNull(), F.coalesce(F.col("_shift"), F.lit(0.0))).otherwise(F.lit(0.0))
    return joined.select(
        *LOCATION, F.col("horizon").cast("int").alias("horizon"), "window_start",
        (F.col("window_start") + step).alias("window_end"),
        pred.alias("predicted_temperature"),
    )


def _attach(left: DataFrame, right: DataFrame, keys: tuple[str, ...]) -> DataFrame:
    return left.join(right, list(keys), "left")


def daily_cycle_forecast(train: DataFrame, wanted: DataFrame, weight: float = 3.0,
                         unknown: float = 15.0) -> DataFrame:
    """Add ``forecast``, a temperature learned from ``train``, to rows with lat, lon and window_start.

    Three averages add up: that of the hour of day everywhere, how much the
    location is off it, and how much the location is off both at that hour.
    The last two shrink towards 0 as if ``weight`` windows more had been seen
    there, so a location with little history follows the others.
    Without any history the forecast is ``unknown``.
    """
    rows = train.select(*LOCATION, F.hour("window_start").alias("_hour"), F.col("avg_temperature").alias("_t"))
    everywhere = rows.groupBy("_hour").agg(F.avg("_t").alias("_everywhere"))
    off = F.col("_t") - F.col("_everywhere")
    rows = _attach(rows, everywhere, ("_hour",))
    here = rows.groupBy(*LOCATION).agg((F.sum(off) / (F.count(F.lit(1)) + weight)).alias("_here"))
    rows = _attach(rows, here, LOCATION)
    at_hour = rows.groupBy(*LOCATION, "_hour").agg(
        (F.sum(off - F.col("_here")) / (F.count(F.lit(1)) + weight)).alias("_at_hour"))
    overall = train.select(F.avg("avg_temperature")).scalar()
    found = _attach(wanted.withColumn("_hour", F.hour("window_start")), everywhere, ("_hour",))
    found = _attach(_attach(found, here, LOCATION), at_hour, (*LOCATION, "_hour"))
    forecast = (F.coalesce(F.col("_everywhere"), overall, F.lit(unknown))
                + F.coalesce("_here", F.lit(0.0)) + F.coalesce("_at_hour", F.lit(0.0)))
    return found.withColumn("forecast", forecast).drop("_hour", "_everywhere", "_here", "_at_hour")


def forecast_backtest(summary: DataFrame, days: int = 7) -> DataFrame:
    """Mean absolute error of forecasts for the last ``days`` days, per location.

    The model sees earlier windows only.  ``naive_error`` is that of repeating
    the location's last earlier temperature.  ``summary`` is read several
    times, so pass a stored table.
    """
    usable = summary.filter(F.col("lat").isNotNull() & F.col("lon").isNotNull() & _finite("avg_temperature")).select(
        *LOCATION, "window_start", "avg_temperature")
    start = F.date_sub(usable.select(F.max(F.to_date("window_start"))).scalar(), days - 1)
    train = usable.filter(F.to_date("window_start") < start)
    test = usable.filter(F.to_date("window_start") >= start)
    last = train.groupBy(*LOCATION).agg(F.max_by("avg_temperature", "window_start").alias("_last"))
    forecast = _attach(daily_cycle_forecast(train, test), last, LOCATION)
    return forecast.groupBy(*LOCATION).agg(
        F.count(F.lit(1)).alias("windows"),
        F.avg(F.abs(F.col("avg_temperature") - F.col("forecast"))).alias("model_error"),
        F.avg(F.abs(F.col("avg_temperature") - F.col("_last"))).alias("naive_error"))
