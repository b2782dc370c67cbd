"""Measurements as open data: no personal data, and no area so small that it tells who reported."""

from __future__ import annotations

import secrets

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hazewatch.plans import state
from hazewatch.schemas import MEASURES
from hazewatch.session import shared_root, work_dir, write_version

AREAS = {"district": "district_id", "city": "city_id", "province": "province_id"}
REPORTERS = 5


def released_measurements(measurements: DataFrame, k: int = REPORTERS) -> DataFrame:
    """Each measurement at the finest area that at least ``k`` reporters shared on its day.

    An area is judged by the measurements that no finer area released. Those that not even a
    province can release are withheld, as are those without a date. ``reporter`` tells reporters apart.
    """
    left = measurements.where(F.col("day").isNotNull())
    released = None
    for level, code in AREAS.items():
        shared = left.where(F.col(code).isNotNull()).groupBy("day", code).agg(F.count_distinct("reporter").alias("_reporters"))
        shared = shared.where(F.col("_reporters") >= k).drop("_reporters")
        found = left.join(shared, ["day", code], "left_semi").select(
            "day", F.lit(level).alias("area_level"), F.col(code).alias("area_code"), *MEASURES
        )
        released = found if released is None else released.unionByName(found)
        left = left.join(shared, ["day", code], "left_anti")
    return released


def measurement_open_data(spark: SparkSession, data_dir: str, k: int = REPORTERS, table_dir: str | None = None) -> DataFrame:
    """Release the current measurements and write them as the open-data table.

    The current measurements are stored in between, with phone numbers only as digests under a
    salt that is kept nowhere.
    """
    columns = [*AREAS.values(), "fd_tel", "confirm_datetime", *MEASURES]
    current = state.load_current_measurements(spark, data_dir, columns=columns)
    salted = F.concat(F.lit(secrets.token_hex(16)), F.col("fd_tel"))
    folder = work_dir(spark, "open_data")
    current.select(
        F.col("confirm_datetime").cast("date").alias("day"), *AREAS.values(), F.unhex(F.sha2(salted, 256)).alias("reporter"), *MEASURES
    ).write.parquet(folder)
    released = released_measurements(spark.read.parquet(folder), k)
    return spark.read.parquet(write_version(released, table_dir or f"{shared_root(spark)}/hazewatch/tables/open_data"))
