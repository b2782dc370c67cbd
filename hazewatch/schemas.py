"""Declared schemas and keys of the monitored tables.

Schemas are written by hand, never inferred: a change feed or a snapshot is cast to the
declared types and a value that cannot be cast fails the job.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import types as T


@dataclass(frozen=True)
class TableSpec:
    """A table's name, declared row schema and primary key."""

    name: str
    schema: T.StructType
    key: tuple[str, ...]

    @property
    def columns(self) -> list[str]:
        return [f.name for f in self.schema.fields]

    @property
    def value_columns(self) -> list[str]:
        return [c for c in self.columns if c not in self.key]


_TYPES = {
    "bigint": T.LongType(),
    "int": T.IntegerType(),
    "string": T.StringType(),
    "date": T.DateType(),
    "timestamp": T.TimestampType(),
    "timestamp_ntz": T.TimestampNTZType(),
}


def _struct(spec: str) -> T.StructType:
    """A flat struct from ``"name type, name type"`` with the types listed above.

    Built without a Spark session so schemas exist at import time.
    """
    fields = []
    for part in spec.split(","):
        name, type_name = part.split()
        fields.append(T.StructField(name.strip("`"), _TYPES[type_name]))
    return T.StructType(fields)


# Measurements confirmed by grid managers; key (id, af_id).
MEASUREMENT = TableSpec(
    "statistics",
    _struct(
        "id bigint, af_id bigint, province_id string, city_id string, district_id string, "
        "address string, so2_value int, so2_aqi int, co_value int, co_aqi int, "
        "spm_value int, spm_aqi int, aqi int, confirm_datetime timestamp_ntz, "
        "gm_id string, fd_tel string, information string, remarks string"
    ),
    ("id", "af_id"),
)

# Public air-quality reports after decoding; key af_id.
REPORT = TableSpec(
    "aqi_feedback",
    _struct(
        "af_id bigint, tel_id string, province_id string, city_id string, "
        "district_id string, address string, information string, estimated_grade int, "
        "af_date date, af_time string, gm_id string, assign_date date, "
        "assign_time string, state int, confirm_datetime timestamp_ntz, remarks string"
    ),
    ("af_id",),
)

# Report images as the message feed encodes them: dates as day numbers, times of day as
# microseconds after midnight and the confirmation time as UTC ISO-8601 text.
REPORT_WIRE = _struct(
    "af_id bigint, tel_id string, province_id string, city_id string, "
    "district_id string, address string, information string, estimated_grade int, "
    "af_date int, af_time bigint, gm_id string, assign_date int, assign_time bigint, "
    "state int, confirm_datetime string, remarks string"
)

# Air-quality level bands; key aqi_id.
BAND = TableSpec(
    "aqi",
    _struct(
        "aqi_id bigint, chinese_explain string, aqi_explain string, aqi_min int, "
        "aqi_max int, color string, health_impact string, take_steps string, "
        "so2_min int, so2_max int, co_min int, co_max int, spm_min int, spm_max int, "
        "remarks string"
    ),
    ("aqi_id",),
)

DISTRICT = TableSpec(
    "districts",
    _struct("id bigint, district_id string, district_name string, city_id string"),
    ("id",),
)

GRID_AREA = TableSpec(
    "grid_manager_area",
    _struct("id bigint, district_id string, area_name string"),
    ("id",),
)

# Binlog coordinates carried by every change record.
SOURCE = _struct(
    "db string, `table` string, server_id int, file string, pos bigint, `row` int"
)

# Change record of the message feed, as far as the jobs read it.
FEED_RECORD = T.StructType(
    [
        T.StructField("op", T.StringType()),
        T.StructField("ts_ms", T.LongType()),
        T.StructField("before", REPORT_WIRE),
        T.StructField("after", REPORT_WIRE),
        T.StructField(
            "source",
            _struct(
                "version string, connector string, name string, ts_ms bigint, "
                "snapshot string, db string, `table` string, server_id int, "
                "file string, pos bigint, `row` int"
            ),
        ),
        T.StructField("_corrupt_record", T.StringType()),
    ]
)

# Declared columns of the three view indexes.
LEVEL_DISTRIBUTION_INDEX = T.StructType(
    [
        T.StructField("aqi_id", T.LongType()),
        T.StructField("chinese_explain", T.StringType()),
        T.StructField("aqi_count", T.LongType()),
        T.StructField("aqi_percentage", T.DoubleType()),
    ]
)
PROVINCE_AVERAGES_INDEX = T.StructType(
    [T.StructField("province_id", T.StringType())]
    + [T.StructField(f"avg_{m}", T.DoubleType()) for m in ("so2_value", "co_value", "spm_value", "aqi")]
)
GRID_COVERAGE_INDEX = T.StructType(
    [T.StructField("id", T.StringType()), T.StructField("coverage_rate", T.DecimalType(10, 4))]
)

CHANGE_OPS = ("c", "u", "d", "r")

# Wall-clock zone of the operational database server.
SERVER_ZONE = "Asia/Shanghai"

MEASURES = ("so2_value", "co_value", "spm_value", "aqi")


def changelog_schema(spec: TableSpec) -> T.StructType:
    """Envelope of a typed change log whose images follow ``spec``."""
    return T.StructType(
        [
            T.StructField("seq", T.LongType()),
            T.StructField("op", T.StringType()),
            T.StructField("ts_ms", T.LongType()),
            T.StructField("source", SOURCE),
            T.StructField("before", spec.schema),
            T.StructField("after", spec.schema),
            T.StructField("ingested_at", T.TimestampType()),
        ]
    )


SNAPSHOT_SCHEMA = T.StructType(
    MEASUREMENT.schema.fields + [T.StructField("snapshot_pos", T.LongType())]
)

FEED_SCHEMA = _struct(
    "msg_offset bigint, msg_partition int, topic string, msg_key string, "
    "msg_value string, msg_timestamp timestamp"
)
