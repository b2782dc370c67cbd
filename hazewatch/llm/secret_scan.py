"""Finds credentials in texts, and drops false findings with a random forest.

Patterns find values that could be keys or passwords: long runs of letters and digits, and whatever is
assigned to a credential's name. Labelled findings train the forest on what such values
look like and on the words around them. All steps are expressions and Spark's own trees.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.ml.classification import RandomForestClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hazewatch import session

# Name and sign of assignment (optional), then 16 or more characters of keys, one a digit.
KEY = (
    r"(?<![A-Za-z0-9+/_=-])"
    r"(?:([A-Za-z_][A-Za-z0-9_-]{1,40}+)[\"']?+[ \t]{0,3}+[=:][ \t]{0,3}+[\"']?+)?+"
    r"((?=[A-Za-z+/_=-]{0,200}+[0-9])[A-Za-z0-9+/_=-]{16,}+)"
)
# Names under which programs keep credentials.
CREDENTIAL_NAMES = "token|secret|passw|pwd|api_?key|access_?key|private_?key|auth|credential"
# Such a name and sign, then a value in quotes, or six or more characters without white space.
NAMED = (
    rf"((?i:{CREDENTIAL_NAMES})[A-Za-z0-9_-]{{0,20}}+)[\"']?+[ \t]{{0,3}}+[=:][ \t]{{0,3}}+"
    r"(?:[\"']([^\"'\n]{4,200}+)[\"']|([^\s\"'<>,;]{6,}+))"
)
# Frequent letter groups of written words; keys hold few of them.
WORD_PARTS = "the|and|ing|ion|ent|er|re|on|an|en|in|es|st|th|he|or|te|ti|de|le|ou|la|el|os|ar"
FEATURES = ("length", "digit_share", "upper_share", "mark_share", "transitions", "covered", "is_path", "is_hex", "words_around", "signs_around")
_AROUND = 40


def findings(docs: DataFrame, doc_id: str, text: str) -> DataFrame:
    """One row per distinct candidate value of a text: its id, value, name before it (or empty), and features."""
    whole = F.coalesce(F.col(text), F.lit(""))
    keys = F.transform(
        F.regexp_extract_all(whole, F.lit(KEY), F.lit(0)),
        lambda m: F.struct(m.alias("match"), F.regexp_extract(m, KEY, 1).alias("name"), F.regexp_extract(m, KEY, 2).alias("value")),
    )
    named = F.transform(
        F.regexp_extract_all(whole, F.lit(NAMED), F.lit(0)),
        lambda m: F.struct(
            m.alias("match"),
            F.regexp_extract(m, NAMED, 1).alias("name"),
            F.concat(F.regexp_extract(m, NAMED, 2), F.regexp_extract(m, NAMED, 3)).alias("value"),
        ),
    )
    matched = docs.select(F.col(doc_id).alias("id"), whole.alias("text"), keys.alias("keys"), named.alias("named"))
    other = F.filter("named", lambda x: ~F.exists("keys", lambda y: F.contains(x["value"], y["value"])))
    listed = matched.where((F.size("keys") > 0) | (F.size("named") > 0)).select("id", "text", F.concat("keys", other).alias("found"))
    distinct = F.filter("found", lambda x, k: ~F.exists(F.slice("found", 1, k), lambda y: (y["value"] == x["value"]) & (y["name"] == x["name"])))
    each = listed.select("id", "text", F.explode(distinct).alias("f")).withColumn("at", F.expr("position(f.match, text)"))
    before = F.expr(f"substring(text, greatest(at - {_AROUND}, 1), least(at - 1, {_AROUND}))")
    after = F.expr(f"substring(text, at + length(f.match), {_AROUND})")
    return each.select("id", "f.name", "f.value", *_features(F.col("f.value"), F.concat_ws(" ", before, after)))


def _features(value: Column, around: Column) -> list[Column]:
    def number(name: str, column: Column) -> Column:
        return column.cast("double").alias(name)

    length = F.length(value)

    def share(pattern: str) -> Column:
        return 1 - F.length(F.regexp_replace(value, pattern, "")) / length

    changes = F.regexp_count(value, F.lit("[0-9](?=[^0-9])|[^0-9](?=[0-9])|[a-z](?=[A-Z])|[A-Z](?=[a-z])"))
    return [
        number("length", F.least(length, F.lit(400))),
        number("digit_share", share("[0-9]+")),
        number("upper_share", share("[A-Z]+")),
        number("mark_share", share("[^A-Za-z0-9]+")),
        number("transitions", changes / length),
        number("covered", share(f"(?i)({WORD_PARTS})+")),
        number("is_path", value.rlike("/.*/|^/|[a-z]{3,}/[a-z]{3,}")),
        number("is_hex", value.rlike("^[0-9a-fA-F]+$")),
        number("words_around", F.regexp_count(around, F.lit(r"\b\p{L}{2,}\b"))),
        number("signs_around", F.regexp_count(around, F.lit(r"[(){}\[\]<>=;]"))),
    ]


def labelled_by_name(found: DataFrame) -> DataFrame:
    """Labels findings by what they are assigned to, which is no feature of the forest.

    What stands under a credential's name mostly is one, and most other candidates are not. The
    forest learns how the two kinds look, and so overturns the label of single findings.
    """
    return found.withColumn("label", F.col("name").rlike(f"(?i)({CREDENTIAL_NAMES})").cast("double"))


def scan_secrets(
    docs: DataFrame,
    labelled: DataFrame | None = None,
    doc_id: str = "doc_id",
    text: str = "text",
    least_score: float = 0.5,
    most_labelled: int = 20_000,
) -> DataFrame:
    """Scores every candidate credential of every whole text.

    Returns one row per distinct candidate and document: `doc_id` (under its own name), `name`
    (what it is assigned to, or empty), `value`, `score` (0 to 1) and `is_secret`. Documents without
    candidates have no row; other columns are ignored.

    `labelled` holds findings with a `label` of 0 or 1; without it, `labelled_by_name` labels them. The
    forest is fitted on at most `most_labelled` kinds of findings of each label, those with the smallest hashes.
    If only one kind is labelled, there is nothing to tell apart and all candidates are secrets.

    Null and empty texts have no candidates. Repeated rows give repeated findings. An empty table
    gives an empty result.
    """
    folder = session.work_dir(docs.sparkSession, "secret_scan")
    # Written, so that the texts are searched only once.
    findings(docs, doc_id, text).write.parquet(f"{folder}/findings")
    found = docs.sparkSession.read.parquet(f"{folder}/findings")
    labelled = labelled if labelled is not None else labelled_by_name(found)
    # Findings that look the same are one row with their number as weight.
    kinds = labelled.groupBy("label", *FEATURES).agg(F.count("*").cast("double").alias("weight"))
    samples = [
        kinds.where(F.col("label") == label).orderBy(F.xxhash64(*FEATURES), *FEATURES).limit(most_labelled) for label in (0.0, 1.0)
    ]
    samples[0].union(samples[1]).write.parquet(f"{folder}/sample")
    sample = docs.sparkSession.read.parquet(f"{folder}/sample")
    if sample.select("label").distinct().count() < 2:
        scored = found.withColumn("score", F.lit(1.0))
    else:
        vectors = VectorAssembler(inputCols=list(FEATURES), outputCol="features")
        forest = RandomForestClassifier(labelCol="label", weightCol="weight", numTrees=30, maxDepth=6, seed=7, featureSubsetStrategy="sqrt")
        model = forest.fit(vectors.transform(sample))
        scored = model.transform(vectors.transform(found)).withColumn("score", vector_to_array("probability")[1])
    return scored.select(F.col("id").alias(doc_id), "name", "value", "score", (F.col("score") >= least_score).alias("is_secret"))


def mask_secrets(
    docs: DataFrame, found: DataFrame, doc_id: str = "doc_id", text: str = "text", carry: Sequence[str] = (), mask: str = "[secret]"
) -> DataFrame:
    """Replaces the confirmed secrets of `found` in the texts; all rows of `docs` stay.

    Returns `doc_id`, `text` and the columns named in `carry`.
    """
    confirmed = found.where("is_secret").groupBy(F.col(doc_id).alias("found_in")).agg(F.collect_set("value").alias("values"))
    # Longer values first: one may hold another.
    ordered = F.array_sort(
        F.coalesce("values", F.array().cast("array<string>")), lambda a, b: (F.length(b) - F.length(a)).cast("int")
    )
    masked = F.aggregate(ordered, F.col("whole"), lambda text, value: F.replace(text, value, F.lit(mask)))
    whole = docs.select(F.col(doc_id).alias("id"), F.col(text).alias("whole"), *[F.col(x).alias(f"carried_{x}") for x in carry])
    return whole.join(confirmed, F.col("id") == F.col("found_in"), "left").select(
        F.col("id").alias(doc_id), masked.alias(text), *[F.col(f"carried_{x}").alias(x) for x in carry]
    )
