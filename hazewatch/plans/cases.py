"""Whole cases: each measurement with the report it confirms, its district and its level."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hazewatch.functions.columns import at_time_of_day, document_id, truncate_to_millis
from hazewatch.operators.ranges import range_join
from hazewatch.plans import feedback, state
from hazewatch.sinks import publish_index
from hazewatch.sources import tables

INDEX = "measurement_details"


def _ordered_labels(matches: DataFrame, by: str, order: str, label: str, name: str) -> DataFrame:
    """Per value of ``by``, the non-null labels in ascending ``order``, repeats kept."""
    listed = matches.where(F.col(label).isNotNull()).groupBy(by).agg(F.sort_array(F.collect_list(F.struct(order, label))).alias("_l"))
    return listed.select(by, F.transform("_l", lambda x: x[label]).alias(name))


def measurement_details(measurements: DataFrame, reports: DataFrame, districts: DataFrame, bands: DataFrame) -> DataFrame:
    """One document per measurement, whether or not a report, district or band matches it.

    A district code may stand on several rows, and bands may overlap. Their labels are gathered once
    per code and per AQI value, so that no measurement is multiplied and a district with
    very many measurements costs no more than any other.
    """
    names = _ordered_labels(districts, "district_id", "id", "district_name", "district_names")
    values = measurements.select("aqi").distinct()
    levels = _ordered_labels(range_join(values, bands, "aqi", "aqi_min", "aqi_max"), "aqi", "aqi_id", "chinese_explain", "levels")
    reported = reports.select(
        "af_id",
        F.col("information").alias("report_information"),
        "estimated_grade",
        "state",
        at_time_of_day(F.col("af_date"), F.col("af_time")).alias("reported_at"),
    )
    found = measurements.join(reported, "af_id", "left").join(names, "district_id", "left").join(levels, "aqi", "left")
    none = F.array().cast("array<string>")
    return found.select(
        document_id("id", "af_id").alias("doc_id"),
        "id",
        "af_id",
        "province_id",
        "district_id",
        F.coalesce("district_names", none).alias("district_names"),
        "aqi",
        F.coalesce("levels", none).alias("levels"),
        truncate_to_millis(F.col("confirm_datetime")).alias("confirm_datetime"),
        "information",
        "report_information",
        "estimated_grade",
        "state",
        "reported_at",
    )


def measurement_detail_index(spark: SparkSession, data_dir: str, publish: bool = True) -> DataFrame:
    """The documents of all current measurements; with ``publish``, written as their index."""
    columns = ["province_id", "district_id", "aqi", "confirm_datetime", "information"]
    details = measurement_details(
        state.load_current_measurements(spark, data_dir, columns=columns),
        feedback.current_reports(tables.read_table(spark, data_dir, tables.FEEDBACK_FEED)),
        state.load_current_districts(spark, data_dir),
        state.load_current_bands(spark, data_dir),
    )
    return publish_index(details, INDEX) if publish else details
