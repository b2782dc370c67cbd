"""Replication of the measurement table into its keyed document index."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from hazewatch.functions.columns import document_id, json_document, truncate_to_millis
from hazewatch.plans import state
from hazewatch.schemas import MEASUREMENT
from hazewatch.session import work_dir
from hazewatch.sinks import publish_index

INDEX = "statistics_es"
DEFAULT_MAX_ACTIONS = 1000


def _document_columns() -> list[Column]:
    cols = []
    for c in MEASUREMENT.columns:
        col = F.col(c)
        if c == "confirm_datetime":
            col = truncate_to_millis(col)
        cols.append(col.alias(c))
    return cols


def replicate_statistics_of(snapshot: DataFrame, changes: DataFrame) -> DataFrame:
    """One document per current measurement, keyed ``id_afid``, times cut to milliseconds."""
    current = state.current_measurements(snapshot, changes)
    return current.select(document_id("id", "af_id").alias("doc_id"), *_document_columns())


def replicate_statistics(spark: SparkSession, data_dir: str, publish: bool = True) -> DataFrame:
    """The measurement documents; with ``publish``, written as the ``statistics_es`` index
    (documents of removed keys are gone from the new version)."""
    snapshot, changes = state.load_measurement_inputs(spark, data_dir)
    docs = replicate_statistics_of(snapshot, changes)
    return publish_index(docs, INDEX) if publish else docs


def index_actions(snapshot: DataFrame, changes: DataFrame) -> DataFrame:
    """An upsert per current key and a delete per removed key, with the deciding position."""
    st = state.measurement_state(snapshot, changes)
    docs = st.select(
        document_id("id", "af_id").alias("doc_id"),
        F.col("deleted"),
        json_document(*_document_columns()).alias("_doc"),
        "last_seq",
    )
    return docs.select(
        "doc_id",
        F.when(F.col("deleted"), F.lit("delete")).otherwise(F.lit("index")).alias("action"),
        F.when(~F.col("deleted"), F.col("_doc")).alias("doc"),
        "last_seq",
    )


def statistics_index_actions(spark: SparkSession, data_dir: str) -> DataFrame:
    snapshot, changes = state.load_measurement_inputs(spark, data_dir)
    return index_actions(snapshot, changes)


def bulk_requests(actions: DataFrame, max_actions: int = DEFAULT_MAX_ACTIONS) -> DataFrame:
    """Group index actions into bulk requests of at most ``max_actions`` actions.

    Groups are formed inside each partition from ``monotonically_increasing_id`` (the
    partition number in the upper bits, the row's place in the partition below), so no
    row moves and no global numbering is needed.
    """
    if max_actions < 1:
        raise ValueError("max_actions must be at least 1")
    rid = F.monotonically_increasing_id()
    part = F.shiftright(rid, 33)
    place = rid - F.shiftleft(part, 33)
    request = part * F.lit(1 << 33) + F.floor(place / F.lit(max_actions)).cast("bigint")
    return actions.select(request.alias("request_no"), "doc_id", "action", F.col("doc").alias("body"))


def bulk_lines(requests: DataFrame, index: str = INDEX) -> Column:
    """The NDJSON lines of one action: the action line and, for an upsert, the body."""
    meta = F.to_json(
        F.create_map(
            F.col("action"),
            F.struct(F.lit(index).alias("_index"), F.col("doc_id").alias("_id")),
        )
    )
    return F.when(F.col("body").isNull(), meta).otherwise(F.concat_ws("\n", meta, F.col("body")))


def write_bulk_files(requests: DataFrame, out_dir: str, index: str = INDEX, max_actions: int = DEFAULT_MAX_ACTIONS) -> None:
    """Write newline-delimited bulk files, each of at most ``max_actions`` actions.

    Every task cuts its own rows into files: nothing is shuffled, and no request needs a folder.
    """
    lines = requests.select(bulk_lines(requests, index).alias("value"))
    lines.write.option("maxRecordsPerFile", max_actions).mode("errorifexists").text(out_dir)


def statistics_bulk_actions(
    spark: SparkSession, data_dir: str, max_actions: int = DEFAULT_MAX_ACTIONS, out_dir: str | None = None
) -> DataFrame:
    """Bulk-index requests for the measurement index, written as NDJSON files."""
    snapshot, changes = state.load_measurement_inputs(spark, data_dir)
    target = out_dir or work_dir(spark, "statistics_bulk")
    requests = bulk_requests(index_actions(snapshot, changes), max_actions)
    requests.write.mode("errorifexists").parquet(f"{target}/requests")
    written = spark.read.parquet(f"{target}/requests")
    write_bulk_files(written, f"{target}/bulk", max_actions=max_actions)
    return written
