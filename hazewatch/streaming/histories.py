"""Histories that a stream appends to, one row for each arriving record that alters a result."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hazewatch.operators.changelog import signed_images
from hazewatch.operators.running import highest_before
from hazewatch.plans.averages import AVG_COLUMNS, COLUMNS, DEFAULT_AS_OF, TOTALS, changed_averages, window_contributions
from hazewatch.schemas import MEASUREMENT
from hazewatch.streaming.replication import run_until_drained
from hazewatch.streaming.state import BatchLog, DeltaLog, KeyedState
from hazewatch.streaming.views import MeasurementSide

KEY = list(MEASUREMENT.key)


class ProvinceAverageHistory:
    """Province averages after every record that alters them, in order of arrival.

    The history begins with the snapshot's averages. Records then count one by one by
    ``ingested_at``, then ``seq``; a record older than what its key already has changes nothing. Micro-batches must
    follow the order of arrival; where they begin and end makes no difference.

    Each batch carries over the touched measurements and the window totals of their provinces, and
    writes its rows to a folder of its own: a replayed batch replaces that folder with the
    same rows, and no other is ever changed. ``as_of`` fixes the window for the life of a history.
    """

    def __init__(self, spark: SparkSession, root: str, as_of: dt.date = DEFAULT_AS_OF, compact_every: int = 100):
        self.spark = spark
        self.root = f"{root.rstrip('/')}/as_of={as_of}"
        self.as_of = as_of
        self.compact_every = compact_every
        self.measurements = MeasurementSide(spark, self.root, COLUMNS)
        self.totals = DeltaLog(spark, f"{self.root}/totals", ["province_id"], TOTALS)
        self.log = BatchLog(spark, f"{self.root}/history")

    @property
    def state(self) -> KeyedState:
        return self.measurements.state

    def start(self, snapshot: DataFrame) -> None:
        """Write the snapshot and its averages once; a restarted run keeps what it has."""
        if self.log.holds(-1):
            return
        rows = self.measurements.start(snapshot)
        steps = rows.select(
            F.struct(F.lit(None).cast("timestamp").alias("ingested_at"), "seq").alias("at"),
            F.lit(None).cast(rows.select(F.struct(*COLUMNS)).schema[0].dataType).alias("prev"),
            F.struct(*COLUMNS).alias("cur"),
        )
        self._append(window_contributions(steps, "at", self.as_of), -1)

    def process(self, batch: DataFrame, batch_id: int) -> None:
        position = self.measurements.pos()
        later = batch if position is None else batch.where(F.col("seq") > F.lit(position))
        images = signed_images(later, [*KEY, *COLUMNS], carry=("seq", "ingested_at"))
        self.state.write_batch(images.drop("ingested_at"), batch_id)
        self._append(window_contributions(self._steps(images, batch_id), "at", self.as_of), batch_id)
        if batch_id > 0 and batch_id % self.compact_every == 0:
            self.totals.compact(batch_id)
            self.state.compact(batch_id)

    def _steps(self, images: DataFrame, batch_id: int) -> DataFrame:
        """Each record that decides its key, with the key's row before and after it."""
        row = F.struct(*COLUMNS)
        # Ordered by position, then weight: the highest state of a key is its current one.
        standing = F.struct("seq", "weight", F.when(F.col("weight") > 0, row).alias("row"))
        arrived = images.select(*KEY, F.struct("ingested_at", "seq").alias("at"), standing.alias("state"))
        steps = arrived.groupBy(*KEY, "at").agg(F.max_by("state", "state.weight").alias("state"))
        keys = self.state.touched_keys(batch_id)
        stored = None if keys is None else self.state.latest(batch_id - 1, keys=keys)
        if stored is not None:
            before = F.struct(F.lit(None).cast("timestamp").alias("ingested_at"), "seq").alias("at")
            steps = steps.unionByName(stored.select(*KEY, before, standing.alias("state")))
        known = highest_before(steps, "at", "state", partition_by=KEY)
        fresh = F.col("state_before").isNull() | (F.col("state.seq") > F.col("state_before.seq"))
        return known.where(F.col("at.ingested_at").isNotNull() & fresh).select(
            "at", F.col("state_before.row").alias("prev"), F.col("state.row").alias("cur")
        )

    def _append(self, contributions: DataFrame, batch_id: int) -> None:
        self.totals.write(contributions.groupBy("province_id").agg(*[F.sum(c).alias(c) for c in TOTALS]), batch_id)
        carried = self.totals.totals(batch_id - 1)
        if carried is not None:
            nothing = F.lit(None).cast(contributions.schema["at"].dataType).alias("at")
            contributions = contributions.unionByName(carried.select("province_id", nothing, *TOTALS))
        changed = changed_averages(contributions, "at").where(F.col("at").isNotNull())
        self.log.write(changed.select("at.seq", "at.ingested_at", "province_id", *AVG_COLUMNS, "emptied"), batch_id)

    def run(self, stream: DataFrame, checkpoint: str | None = None, every: str | None = None):
        return run_until_drained(stream, self.process, checkpoint or f"{self.root}/checkpoint", every)

    def history(self) -> DataFrame:
        """All rows written so far."""
        return self.log.read().drop("batch_id")
