"""The raw message feed of the report table: parsing, validation and decoding.

Each message carries one change record as JSON text. Messages are identified by
``(msg_partition, msg_offset)``; a message read twice at one offset is a copy, while a
change re-sent at another offset is a second message of the same change. Which change
is later is decided by its binlog position ``(file number, pos, row)``, never by offset
or producer time.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hazewatch.functions.columns import micros_of_day_to_text, utc_text_to_local
from hazewatch.schemas import CHANGE_OPS, FEED_RECORD, REPORT, SERVER_ZONE

FEEDBACK_DATABASE = "aq_ops"
FEEDBACK_TABLE = "aqi_feedback"


def parse_feed(feed: DataFrame) -> DataFrame:
    """Parse ``msg_value`` with the declared record schema, never an inferred one.

    Adds ``m`` (the parsed record), ``is_object`` (the text is one complete JSON object) and
    ``file_no`` (numeric suffix of ``source.file``). Malformed text keeps its raw value in
    ``m._corrupt_record`` instead of failing the job.
    """
    m = F.from_json(
        F.col("msg_value"),
        FEED_RECORD,
        {"mode": "PERMISSIVE", "columnNameOfCorruptRecord": "_corrupt_record"},
    )
    # Filters do not cross a generator, so they use the parsed record and don't parse again.
    parsed = feed.select(
        "msg_partition", "msg_offset", "msg_key", "msg_value", F.inline(F.array(F.struct(m.alias("m"))))
    )
    empty = (
        F.col("m.op").isNull()
        & F.col("m.ts_ms").isNull()
        & F.col("m.before").isNull()
        & F.col("m.after").isNull()
        & F.col("m.source").isNull()
    )
    # A truncated object can still fill some fields before the parser gives up, so the
    # text itself must tokenize as one complete JSON object.
    whole_object = F.json_object_keys(F.col("msg_value")).isNotNull()
    is_object = whole_object & F.col("m").isNotNull() & ~(F.col("m._corrupt_record").isNotNull() & empty)
    file_no = F.regexp_extract(F.col("m.source.file"), r"(\d+)$", 1)
    return parsed.withColumn("is_object", is_object).withColumn(
        "file_no", F.when(file_no != "", file_no.cast("bigint"))
    )


def distinct_messages(feed: DataFrame) -> DataFrame:
    """One row per ``(msg_partition, msg_offset)``; rows equal in both are copies."""
    return feed.dropDuplicates(["msg_partition", "msg_offset"])


def is_valid_change(database: str = FEEDBACK_DATABASE, table: str = FEEDBACK_TABLE) -> Column:
    """A parsed message is a change of ``database.table`` with a known operation."""
    return (
        F.col("is_object")
        & F.col("m.op").isin(*CHANGE_OPS)
        & (F.col("m.source.db") == F.lit(database))
        & (F.col("m.source.table") == F.lit(table))
    )


def quarantine_reason() -> Column:
    """Why a non-null message cannot be read as a change; null when it can.

    Tests run in order and the first failure names the reason: not a JSON object,
    no operation, an unknown operation, or an image the operation needs is missing.
    """
    op = F.col("m.op")
    return (
        F.when(F.col("msg_value").isNull(), F.lit(None))
        .when(~F.col("is_object"), F.lit("malformed"))
        .when(op.isNull(), F.lit("no_op"))
        .when(~op.isin(*CHANGE_OPS), F.lit("bad_op"))
        .when(
            (op.isin("c", "r", "u") & F.col("m.after").isNull())
            | (op.isin("u", "d") & F.col("m.before").isNull()),
            F.lit("missing_image"),
        )
    )


def quarantined_messages(feed: DataFrame) -> DataFrame:
    """Every distinct message that cannot be read as a change, with its reason.

    Copies of a message are dropped after the bad ones are picked out, so only those
    few travel through the shuffle.
    """
    return quarantined_of_parsed(parse_feed(feed))


def quarantined_of_parsed(parsed: DataFrame) -> DataFrame:
    """:func:`quarantined_messages` over an already parsed feed."""
    bad = parsed.select(
        "msg_partition", "msg_offset", quarantine_reason().alias("reason"), "msg_value"
    ).where(F.col("reason").isNotNull())
    return distinct_messages(bad)


def decode_report(image: Column | None = None, zone: str = SERVER_ZONE) -> list[Column]:
    """Decode a wire-format report image into the declared 16 columns.

    Dates arrive as days since 1970-01-01, times of day as microseconds after midnight,
    and the confirmation time as UTC ISO-8601 text shown here as wall clock of ``zone``.
    Without ``image`` the wire fields are read as top-level columns.
    """
    out = []
    for f in REPORT.schema.fields:
        c = F.col(f.name) if image is None else image.getField(f.name)
        if f.name in ("af_date", "assign_date"):
            c = F.date_from_unix_date(c)
        elif f.name in ("af_time", "assign_time"):
            c = micros_of_day_to_text(c)
        elif f.name == "confirm_datetime":
            c = utc_text_to_local(c, zone)
        out.append(c.cast(f.dataType).alias(f.name))
    return out


def feed_changes(
    feed: DataFrame, database: str = FEEDBACK_DATABASE, table: str = FEEDBACK_TABLE
) -> DataFrame:
    """Valid changes of one table as rows of message id, op, position and raw images.

    Copies of a message are kept: they carry the same change at the same position, so
    every reduction by position absorbs them without a shuffle of the raw text.
    """
    return changes_of_parsed(parse_feed(feed), database, table)


def changes_of_parsed(
    parsed: DataFrame, database: str = FEEDBACK_DATABASE, table: str = FEEDBACK_TABLE
) -> DataFrame:
    """:func:`feed_changes` over an already parsed feed."""
    return parsed.where(is_valid_change(database, table)).select(
        "msg_partition",
        "msg_offset",
        F.col("m.op").alias("op"),
        "file_no",
        F.col("m.source.pos").alias("pos"),
        F.col("m.source.row").alias("row_no"),
        F.col("m.before").alias("before"),
        F.col("m.after").alias("after"),
    )


def feed_images(changes: DataFrame) -> DataFrame:
    """Raw (wire-format) report images with weight -1 (before) and +1 (after), one row
    per image, with the message id, operation and binlog position."""
    images = F.filter(
        F.array(
            F.when(
                F.col("before").isNotNull(),
                F.struct(F.lit("before").alias("image"), F.lit(-1).alias("weight"), F.col("before").alias("r")),
            ),
            F.when(
                F.col("after").isNotNull(),
                F.struct(F.lit("after").alias("image"), F.lit(1).alias("weight"), F.col("after").alias("r")),
            ),
        ),
        lambda x: x.isNotNull(),
    )
    exploded = changes.select("msg_partition", "msg_offset", "op", "file_no", "pos", "row_no", F.inline(images))
    return exploded.select(
        "msg_partition", "msg_offset", "op", "file_no", "pos", "row_no", "image", "weight", "r.*"
    )


def decode_images(images: DataFrame, zone: str = SERVER_ZONE) -> DataFrame:
    """Replace the wire-format report fields of ``images`` with the decoded 16 columns."""
    wire = set(REPORT.columns)
    return images.select(*[c for c in images.columns if c not in wire], *decode_report(None, zone))


def feed_signed_images(changes: DataFrame, zone: str = SERVER_ZONE) -> DataFrame:
    """Decoded report images with weight -1 (before) and +1 (after), one row per image."""
    return decode_images(feed_images(changes), zone)
