"""The three air-quality views recomputed together and written to their indexes."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hazewatch.functions.columns import json_document
from hazewatch.plans import averages, coverage, distribution
from hazewatch.session import work_dir, write_version
from hazewatch.sinks import publish_index

NULL_PROVINCE_DOC_ID = "_null"


# Index of each view, with the column that identifies its documents.
DOCUMENT_KEYS = {"aqi_statistics": "aqi_id", "statistics_province": "province_id", "grid_coverage": "id"}


def view_documents(rows: DataFrame, index: str) -> DataFrame:
    """A view's rows as documents ``(index, doc_id, doc)``."""
    return rows.select(
        F.lit(index).alias("index"),
        F.coalesce(F.col(DOCUMENT_KEYS[index]).cast("string"), F.lit(NULL_PROVINCE_DOC_ID)).alias("doc_id"),
        json_document(*rows.columns).alias("doc"),
    )


def refresh_air_quality_views(
    spark: SparkSession, data_dir: str, as_of: dt.date = averages.DEFAULT_AS_OF, out_dir: str | None = None
) -> DataFrame:
    """Recompute the three views and replace each index's documents in full.

    All views are computed and stored first, so a failing view fails the run before any
    index changes. The indexes are those that the single jobs publish; ``out_dir`` names
    another folder to hold them.
    """
    views = {
        "aqi_statistics": distribution.aqi_level_distribution(spark, data_dir, publish=False),
        "statistics_province": averages.province_recent_averages(spark, data_dir, as_of, publish=False),
        "grid_coverage": coverage.grid_coverage(spark, data_dir, publish=False),
    }
    staging = work_dir(spark, "air_quality_views")
    staged = {index: spark.read.parquet(write_version(rows, f"{staging}/{index}")) for index, rows in views.items()}
    published = [
        view_documents(publish_index(rows, index, out_dir and f"{out_dir}/{index}"), index) for index, rows in staged.items()
    ]
    return published[0].unionByName(published[1]).unionByName(published[2])
