"""Forecast of each province's mean AQI, so that warnings and measures can be prepared."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hazewatch.plans import state

AS_OF = dt.date(2026, 3, 24)
DAYS_AHEAD = 7
HALF_LIFE = 28


def aqi_forecast(measurements: DataFrame, as_of: dt.date, days: int = DAYS_AHEAD, half_life: float = HALF_LIFE) -> DataFrame:
    """Expected mean AQI per province for the ``days`` after ``as_of``, from ``province_id``, ``day`` and ``aqi``.

    A province's own mean is noisy, the mean of all is not but ignores what sets the province
    apart. The forecast lies between them: the more the provinces differ beyond chance, and the
    more measurements a province has, the nearer to its own mean. Measurements lose half their weight
    every ``half_life`` days. All days ahead get the same value.
    """
    known = measurements.where((F.col("day") <= F.lit(as_of)) & F.col("aqi").isNotNull())
    aqi = F.col("aqi").cast("double")
    daily = known.groupBy("province_id", "day").agg(F.count("*").alias("n"), F.sum(aqi).alias("s"), F.sum(aqi * aqi).alias("q"))
    # Never quite zero, so that a province with only old measurements still has a mean.
    weight = F.greatest(F.pow(F.lit(0.5), F.date_diff(F.lit(as_of), "day") / half_life), F.lit(1e-6))
    own = daily.withColumn("w", weight).groupBy("province_id").agg(
        F.sum(F.col("w") * F.col("n")).alias("weight"),
        F.sum(F.col("w") * F.col("w") * F.col("n")).alias("squares"),
        (F.sum(F.col("w") * F.col("s")) / F.sum(F.col("w") * F.col("n"))).alias("mean"),
        F.sum(F.col("w") * F.col("q")).alias("q"),
    )
    total = own.agg(
        F.count("*").alias("provinces"),
        F.sum("weight").alias("all_weight"),
        F.sum(F.col("weight") * F.col("weight")).alias("weight_squares"),
        (F.sum(F.col("weight") * F.col("mean")) / F.sum("weight")).alias("centre"),
        F.sum(F.col("weight") * F.col("mean") * F.col("mean")).alias("between"),
        F.sum("q").alias("all_q"),
        F.sum(F.col("squares") / F.col("weight")).alias("chance"),
    )
    # Variance among a province's measurements, and among the provinces beyond what chance gives.
    noise = F.greatest((F.col("all_q") - F.col("between")) / F.col("all_weight"), F.lit(0.0))
    spread = F.col("between") - F.col("all_weight") * F.col("centre") * F.col("centre")
    room = F.col("all_weight") - F.col("weight_squares") / F.col("all_weight")
    apart = F.greatest(F.coalesce(F.try_divide(spread - noise * F.col("chance"), room), F.lit(0.0)), F.lit(0.0))
    overall = total.select(F.struct("centre", noise.alias("noise"), apart.alias("apart"))).scalar()
    own = own.select("province_id", "mean", "weight", "squares", overall.alias("all")).select("*", "all.*")

    error = F.col("noise") * F.col("squares") / (F.col("weight") * F.col("weight"))
    trust = F.coalesce(F.try_divide(F.col("apart"), F.col("apart") + error), F.lit(0.0))
    expected = F.col("centre") + trust * (F.col("mean") - F.col("centre"))
    ahead = F.explode(F.sequence(F.date_add(F.lit(as_of), 1), F.date_add(F.lit(as_of), days)))
    return own.select("province_id", ahead.alias("day"), expected.alias("predicted_aqi"))


def province_aqi_forecast(spark: SparkSession, data_dir: str, as_of: dt.date = AS_OF) -> DataFrame:
    """The coming week's AQI per province, from the current measurements up to ``as_of``."""
    rows = state.load_current_measurements(spark, data_dir, columns=["province_id", "aqi", "confirm_datetime"])
    return aqi_forecast(rows.select("province_id", F.col("confirm_datetime").cast("date").alias("day"), "aqi"), as_of)
