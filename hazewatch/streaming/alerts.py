"""Warnings as measurements arrive: one whenever a district's air-quality level changes."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hazewatch.functions.columns import instant_to_local
from hazewatch.operators.ranges import range_join
from hazewatch.operators.running import highest_before, previous_values
from hazewatch.session import path_exists
from hazewatch.streaming.replication import run_until_drained
from hazewatch.streaming.state import ActionLog, BatchLog

ADVICE = ["aqi_id", "chinese_explain", "health_impact", "take_steps"]
ALERT_COLUMNS = ["seq", "ingested_at", "district_id", "aqi", "previous_aqi_id", *ADVICE]


class LevelAlerts:
    """Alerts of a district's level, with health impact and recommended steps.

    Records count in order of arrival (``ingested_at``, then ``seq``), and micro-batches must follow that
    order; where they begin and end makes no difference. A measurement sets its district's
    level unless it was confirmed before one that already counted, or more than a day after it arrived.
    Later updates and deletes of a measurement withdraw no alert.

    Each batch writes its alerts to a folder of its own; a replayed batch replaces that
    folder with the same rows. In between, only one row per district is kept: its
    level, and the latest confirmation and arrival that counted.
    """

    def __init__(self, spark: SparkSession, root: str, compact_every: int = 100):
        self.spark = spark
        self.root = root.rstrip("/")
        self.compact_every = compact_every
        self.levels = ActionLog(spark, f"{self.root}/levels", ["district_id"])
        self.log = BatchLog(spark, f"{self.root}/alerts")

    def start(self, bands: DataFrame) -> None:
        """Fix the level bands of this run; a restarted run keeps those it has."""
        if not path_exists(self.spark, f"{self.root}/bands/_SUCCESS"):
            bands.select("aqi_min", "aqi_max", *ADVICE).write.mode("overwrite").parquet(f"{self.root}/bands")

    def _levelled(self, batch: DataFrame) -> DataFrame:
        """Measurements that can set a level, each with its band."""
        measured = batch.where(F.col("after").isNotNull()).select(
            "seq", "ingested_at", "after.district_id", "after.aqi", F.col("after.confirm_datetime").alias("confirmed")
        )
        latest = instant_to_local(F.col("ingested_at")) + F.expr("interval 1 day")
        timely = measured.where(F.col("district_id").isNotNull() & (F.col("confirmed") <= latest)).dropDuplicates(["seq"])
        values = timely.select("aqi").distinct()
        held = range_join(values, self.spark.read.parquet(f"{self.root}/bands"), "aqi", "aqi_min", "aqi_max")
        band = held.groupBy("aqi").agg(F.max_by(F.struct(*ADVICE), F.struct("aqi_min", "aqi_id")).alias("band"))
        return timely.join(band, "aqi")

    def process(self, batch: DataFrame, batch_id: int) -> None:
        steps = self._levelled(batch).select("district_id", F.struct("ingested_at", "seq").alias("at"), "confirmed", "aqi", "band")
        carried = self.levels.documents(batch_id - 1)
        if carried is not None:
            carried = carried.select("district_id", "at", "confirmed", F.lit(None).cast("int").alias("aqi"), "band")
            # What arrived up to the carried record was dealt with before: it is a repeat.
            done = carried.select("district_id", F.col("at").alias("done"))
            steps = steps.join(done, "district_id", "left").where("done is null or at > done").drop("done").unionByName(carried)
        ordered = highest_before(steps, "at", "confirmed", partition_by=["district_id"])
        counted = ordered.where("confirmed_before is null or confirmed >= confirmed_before").drop("confirmed_before")
        placed = previous_values(counted.withColumn("level", F.col("band.aqi_id")), "at", ["level"], partition_by=["district_id"])
        # Carried rows have no value of their own.
        changed = placed.where("aqi is not null and (_first or not level <=> level_prev)")
        self.log.write(
            changed.select("at.seq", "at.ingested_at", "district_id", "aqi", F.col("level_prev").alias("previous_aqi_id"), "band.*"), batch_id
        )
        last = counted.groupBy("district_id").agg(
            F.max("at").alias("at"), F.max("confirmed").alias("confirmed"), F.max_by("band", "at").alias("band"), F.count("aqi").alias("new")
        )
        self.levels.write(last.where("new > 0").drop("new").withColumn("action", F.lit("index")), batch_id)
        if batch_id > 0 and batch_id % self.compact_every == 0:
            self.levels.compact(batch_id - 1)

    def run(self, stream: DataFrame, checkpoint: str | None = None, every: str | None = None):
        return run_until_drained(stream, self.process, checkpoint or f"{self.root}/checkpoint", every)

    def alerts(self) -> DataFrame | None:
        """All alerts so far; null before the first micro-batch."""
        rows = self.log.read()
        return None if rows is None else rows.select(*ALERT_COLUMNS)
