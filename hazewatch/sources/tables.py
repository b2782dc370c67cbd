"""Named Parquet tables of a data folder, read with their declared schemas."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from hazewatch.schemas import (
    BAND,
    DISTRICT,
    FEED_SCHEMA,
    GRID_AREA,
    MEASUREMENT,
    SNAPSHOT_SCHEMA,
    changelog_schema,
)

STATISTICS_CHANGES = "statistics_changes"
STATISTICS_SNAPSHOT = "statistics_snapshot"
FEEDBACK_FEED = "feedback_feed"
AQI_LEVEL_CHANGES = "aqi_level_changes"
DISTRICT_CHANGES = "district_changes"
GRID_AREA_CHANGES = "grid_area_changes"

SCHEMAS = {
    STATISTICS_CHANGES: changelog_schema(MEASUREMENT),
    STATISTICS_SNAPSHOT: SNAPSHOT_SCHEMA,
    FEEDBACK_FEED: FEED_SCHEMA,
    AQI_LEVEL_CHANGES: changelog_schema(BAND),
    DISTRICT_CHANGES: changelog_schema(DISTRICT),
    GRID_AREA_CHANGES: changelog_schema(GRID_AREA),
}


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read ``<data_dir>/<name>.parquet`` with its declared schema (never inferred)."""
    reader = spark.read
    if name in SCHEMAS:
        reader = reader.schema(SCHEMAS[name])
    return reader.parquet(f"{data_dir.rstrip('/')}/{name}.parquet")
