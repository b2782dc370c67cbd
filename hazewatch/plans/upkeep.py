"""Keeping stored copies of the measurement table right: a daily archive and the document index."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hazewatch.functions.columns import json_document
from hazewatch.operators.compare import content_digest, differing_rows
from hazewatch.schemas import MEASUREMENT
from hazewatch.session import committed_versions, write_version
from hazewatch.streaming.state import ActionLog


class DailyArchive:
    """Current measurements by calendar day, of which a refresh rewrites only the days that changed.

    Each refresh writes its days to a folder of its own, ``data/v=N/day=D``, and then a catalogue of all
    days with the folder that holds each. The catalogue becomes valid in one step, so readers see either
    the old archive or the new one. Files of untouched days are neither moved nor rewritten,
    and a day without measurements leaves the catalogue. Measurements without a time form a day
    of their own, null.
    """

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")

    def catalogue(self) -> DataFrame | None:
        """Per day: the folder of its files, its row count and the digests of its rows."""
        versions = committed_versions(self.spark, f"{self.root}/days", "v=")
        return self.spark.read.parquet(versions[-1][1]) if versions else None

    def read(self) -> DataFrame | None:
        """The archived measurements with their ``day``; null before the first refresh."""
        days = self.catalogue()
        if days is None:
            return None
        # One row per calendar day.
        folders = [f"{self.root}/data/{row.folder}" for row in days.select("folder").collect()]
        if not folders:
            return self.spark.createDataFrame([], MEASUREMENT.schema).withColumn("day", F.lit(None).cast("date"))
        rows = self.spark.read.schema(MEASUREMENT.schema).option("basePath", f"{self.root}/data").parquet(*folders)
        return rows.select(*MEASUREMENT.columns, F.col("confirm_datetime").cast("date").alias("day"))

    def refresh(self, measurements: DataFrame) -> DataFrame:
        """Bring the archive to ``measurements``. Per day: ``rows_before``, ``rows_after`` and ``rewritten``."""
        dated = measurements.select(*MEASUREMENT.columns, F.col("confirm_datetime").cast("date").alias("day"))
        found = dated.groupBy("day").agg(*content_digest(MEASUREMENT.columns)).withColumn("known", F.lit(True))
        before = self.catalogue()
        is_new = before is None
        if is_new:
            before = self.spark.createDataFrame([], "day date, folder string, rows long, digest_1 long, digest_2 long")
        old = before.select(*[F.col(c).alias(f"old_{c}") for c in before.columns])
        joined = found.join(old, found["day"].eqNullSafe(old["old_day"]), "full_outer")
        same = F.lit(True)
        for c in ("rows", "digest_1", "digest_2"):
            same = same & F.col(c).eqNullSafe(F.col(f"old_{c}"))
        compared = self.spark.read.parquet(
            write_version(joined.withColumn("rewritten", ~same).withColumn("day", F.coalesce("day", "old_day")), f"{self.root}/comparisons")
        )
        if is_new or not compared.where("rewritten").isEmpty():
            self._write(dated, compared)
        return compared.select(
            "day",
            F.coalesce("old_rows", F.lit(0)).cast("long").alias("rows_before"),
            F.coalesce("rows", F.lit(0)).cast("long").alias("rows_after"),
            "rewritten",
        )

    def _write(self, dated: DataFrame, compared: DataFrame) -> None:
        touched = compared.where("rewritten and known").select(F.col("day").alias("touched_day"))
        rows = dated.join(touched, dated["day"].eqNullSafe(touched["touched_day"]), "left_semi")
        # Rebalancing splits a day of very many rows over several files, and gathers small ones.
        version = write_version(rows.hint("rebalance", "day"), f"{self.root}/data", "day").rsplit("/", 1)[1]
        name = F.coalesce(F.col("day").cast("string"), F.lit("__HIVE_DEFAULT_PARTITION__"))
        folder = F.when(F.col("rewritten"), F.concat(F.lit(f"{version}/day="), name)).otherwise(F.col("old_folder"))
        write_version(
            compared.where("known").select("day", folder.alias("folder"), "rows", "digest_1", "digest_2").coalesce(1), f"{self.root}/days"
        )


def repair_index(index: ActionLog, documents: DataFrame) -> DataFrame:
    """Compare the stored measurement index with the right ``documents`` and repair it.

    Missing and outdated documents are written and surplus ones deleted, as one more batch of
    the index; correct documents are not touched. Returns per repaired document ``doc_id``, its ``fault`` (see
    ``differing_rows``) and ``doc``, the right document as JSON (null for a surplus one).
    """
    columns = MEASUREMENT.columns
    faults = differing_rows(index.documents(), documents, ["doc_id"], columns)
    action = F.when(F.col("fault") == "surplus", "delete").otherwise("index")
    batch = index.last_batch() + 1
    index.write(faults.select("doc_id", action.alias("action"), *columns, "fault"), batch)
    repaired = index.read(after_batch=batch - 1)
    return repaired.select("doc_id", "fault", F.when(F.col("action") == "index", json_document(*columns)).alias("doc"))
