"""Quality rules: texts whose make-up is far from that of any language are rejected.

Each text gives two histograms: characters by class, and words by the language whose common
words they are. The corpus gives the same histograms for each language. A text is judged by
its Jensen-Shannon distance to the nearest language; short texts are not judged by it, as
their histograms are mostly chance. Everything is an expression that Spark compiles.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hazewatch import session

# Frequent words of four languages, for the histogram of common words.
COMMON_WORDS = {
    "en": ("the", "of", "and", "to", "in", "is", "that", "it", "for", "was", "with", "be", "on", "this", "are", "by", "as", "from", "at", "an"),
    "fr": ("le", "la", "les", "et", "des", "du", "une", "un", "est", "que", "qui", "dans", "pour", "sur", "par", "pas", "au", "avec", "ce", "il"),
    "de": ("der", "die", "das", "und", "ist", "von", "den", "mit", "zu", "im", "nicht", "ein", "eine", "auf", "dem", "sich", "des", "für", "als", "auch"),
    "es": ("el", "los", "las", "que", "y", "del", "se", "por", "con", "una", "su", "para", "es", "al", "lo", "como", "más", "pero", "sus", "no"),
}
# References written into the query. Those of further languages are joined.
LANGUAGES_IN_QUERY = 50
WHITE_SPACE = " \t\n\x0b\x0c\r"
SYMBOLS = "#*$%&|<>"
CHARACTER_CLASSES = ("lower", "upper", "digit", "white", "symbol", "mark", "beyond_ascii")


def _let(value: Column, use: Callable[[Column], Column]) -> Column:
    """`use(value)`, with `value` computed once per row however often it is used."""
    return F.transform(F.array(value), use)[0]


def _one_of(listed: Sequence[str]) -> Callable[[Column], Column]:
    return lambda word: word.isin(*listed)


def words_of(text: Column) -> Column:
    """Runs of characters other than ASCII white space."""
    inner = F.btrim(text, F.lit(WHITE_SPACE))
    return F.when(inner == "", F.array().cast("array<string>")).otherwise(F.split(inner, "[ \\t-\\r]+"))


def repeated_words(words: Column) -> Column:
    """Number of words in those windows of three words that occur twice or more."""

    def covered(places: Column) -> Column:
        steps = F.transform(places, lambda at, k: F.least(F.lit(3), F.coalesce(F.get(places, k + 1) - at, F.lit(3))))
        return F.aggregate(steps, F.lit(0), lambda total, step: total + step)

    def in_pairs(ordered: Column) -> Column:
        same = F.filter(
            ordered,
            lambda x, k: (F.get(ordered, k + 1)["window"] == x["window"]) | (F.get(ordered, k - 1)["window"] == x["window"]),
        )
        return _let(F.array_sort(F.transform(same, lambda x: x["at"])), covered)

    def count(windows: Column) -> Column:
        ordered = F.array_sort(F.transform(windows, lambda x, k: F.struct(x.alias("window"), k.alias("at"))))
        return F.when(F.size(F.array_distinct(windows)) == F.size(windows), 0).otherwise(_let(ordered, in_pairs))

    def windows(hashes: Column) -> Column:
        here = F.transform(F.slice(hashes, 1, F.size(hashes) - 2), lambda x, k: F.xxhash64(x, F.get(hashes, k + 1), F.get(hashes, k + 2)))
        return F.when(F.size(hashes) < 3, 0).otherwise(_let(here, count))

    return _let(F.transform(words, lambda x: F.xxhash64(x)), windows)


def text_counts(docs: DataFrame, doc_id: str, text: str, carry: Sequence[str]) -> DataFrame:
    """Counts that the rules and histograms are made of, one row per document."""
    whole = F.coalesce(F.col(text), F.lit(""))
    spread = docs.select(F.col(doc_id).alias("id"), whole.alias("text"), *[F.col(name).alias(f"carried_{name}") for name in carry])

    def without(characters: str) -> Column:
        return F.length(F.col("text")) - F.length(F.regexp_replace("text", f"[{characters}]+", ""))

    def of_words(words: Column) -> Column:
        common = [F.size(F.filter(words, _one_of([*own, *map(str.capitalize, own)]))) for own in COMMON_WORDS.values()]
        return F.struct(F.size(words).alias("n_words"), repeated_words(words).alias("n_repeat_words"), F.array(*common).alias("common"))

    def of_lines(lines: Column) -> Column:
        return F.size(lines) - F.size(F.array_distinct(lines))

    lines = F.filter(F.split("text", "\n"), lambda x: F.btrim(x, F.lit(WHITE_SPACE)) != "")
    return spread.select(
        "id",
        *[f"carried_{name}" for name in carry],
        _let(words_of(F.col("text")), of_words).alias("words"),
        _let(lines, of_lines).alias("n_dup_lines"),
        F.length("text").alias("n_chars"),
        without(" \\t-\\r").alias("white"),
        without("#*$%&|<>").alias("symbol"),
        without("A-Z").alias("upper"),
        without("!\"'()+,./:;=?@\\\\\\[\\]^_`{}~-").alias("mark"),
        without("0-9").alias("digit"),
        without("^\\x00-\\x7f").alias("beyond_ascii"),
    )


def _shares(counts: Sequence[Column]) -> Column:
    total = sum(counts[1:], counts[0])
    return F.array(*[F.when(total == 0, 0.0).otherwise(x / total) for x in counts])


def _histograms(counts: DataFrame) -> DataFrame:
    """Adds `characters` and `vocabulary`: shares by character class, and by language of common words."""
    counted = [F.col(name) for name in CHARACTER_CLASSES[1:]]
    lower = F.col("n_chars") - sum(counted[1:], counted[0])
    common = [F.col("words.common")[k] for k in range(len(COMMON_WORDS))]
    other = F.greatest(F.col("words.n_words") - sum(common[1:], common[0]), F.lit(0))
    return counts.withColumn("characters", _shares([lower, *counted])).withColumn("vocabulary", _shares([*common, other]))


def distance(shares: Column, reference: Sequence[float | Column]) -> Column:
    """Jensen-Shannon distance (0 to 1) between a histogram and another, given by its shares."""

    def part(share: Column, middle: Column) -> Column:
        return F.when(share > 0, share * F.log2(share / middle)).otherwise(0.0)

    terms = []
    for k, expected in enumerate(reference):
        own, other = shares[k], expected if isinstance(expected, Column) else F.lit(expected)
        middle = (own + other) / 2
        terms.append(part(own, middle))
        if isinstance(expected, Column):
            terms.append(part(other, middle))
        elif expected > 0:
            terms.append(other * F.log2(other / middle))
    return F.sqrt(F.greatest(sum(terms[1:], terms[0]) / 2, F.lit(0.0)))


def _nearest_of(judged: DataFrame, references: DataFrame) -> DataFrame:
    """Per `row`, `further_distance`: from its characters to the nearest of many references."""
    others = references.select(F.col("characters").alias("reference"))
    expected = [F.col("reference")[k] for k in range(len(CHARACTER_CLASSES))]
    pairs = judged.select("row", "characters").crossJoin(others)
    return pairs.groupBy("row").agg(F.min(distance(F.col("characters"), expected)).alias("further_distance"))


def quality_rules(
    docs: DataFrame,
    doc_id: str = "doc_id",
    text: str = "text",
    lang: str = "lang",
    carry: Sequence[str] = (),
    most_characters: float = 0.3,
    most_words: float = 0.25,
    least_judged: int = 50,
) -> DataFrame:
    """Judges every text by simple counts and by its distance to the languages of the corpus.

    Returns one row per input row: `doc_id` (under its own name), `n_words`, `word_chars`,
    `n_symbols`, `n_dup_lines` (lines with a word that equal an earlier line), `n_repeat_words`
    (words in three-word windows that the text repeats), `base_failed` (under 50 words, or over half
    of them repeated), `character_distance` and `word_distance` (to the nearest language), `kept`, and the
    columns named in `carry`; other columns are ignored. A text is kept if it passes the base rules and
    neither distance exceeds its limit; texts under `least_judged` words have no distance to fail.

    `lang` groups documents for the references: every language with a text of `least_judged` words has one.
    It also says whether the distance by words counts, which it does only for languages with a word list.
    Null texts count as empty and fail.
    Repeated rows are judged each. An empty table gives an empty result.
    """
    spark, folder = docs.sparkSession, session.work_dir(docs.sparkSession, "quality_rules")
    # The histograms are written too: the distances use each share many times.
    counted = _histograms(text_counts(docs, doc_id, text, [*carry, lang]))
    counted.withColumn("row", F.monotonically_increasing_id()).write.parquet(f"{folder}/counts")
    judged = spark.read.parquet(f"{folder}/counts")

    language = F.col(f"carried_{lang}")
    known = judged.where(language.isNotNull() & (F.col("words.n_words") >= least_judged))
    means = known.groupBy(language.alias("language")).agg(
        F.count("*").alias("documents"),
        F.array(*[F.avg(F.col("characters")[k]) for k in range(len(CHARACTER_CLASSES))]).alias("characters"),
        F.array(*[F.avg(F.col("vocabulary")[k]) for k in range(len(COMMON_WORDS) + 1)]).alias("vocabulary"),
    )
    means.write.parquet(f"{folder}/references")
    means = spark.read.parquet(f"{folder}/references")
    has_words = F.col("language").isin(*COMMON_WORDS)
    first = means.orderBy(F.desc(has_words), F.desc("documents"), "language").limit(LANGUAGES_IN_QUERY)
    references = {row["language"]: row for row in first.collect()}
    with_words = [name for name in references if name in COMMON_WORDS]

    def nearest(name: str, languages: Sequence[str]) -> Column:
        found = [distance(F.col(name), references[x][name]) for x in languages]
        return F.least(*found) if len(found) > 1 else found[0] if found else F.lit(0.0)

    judged = judged.withColumn("character_distance", nearest("characters", list(references)))
    judged = judged.withColumn("word_distance", nearest("vocabulary", with_words))
    further = means.where(~F.col("language").isin(*references))
    if not further.isEmpty():
        judged = judged.join(_nearest_of(judged, further), "row")
        judged = judged.withColumn("character_distance", F.least("character_distance", "further_distance"))
    n_words, n_repeat_words = F.col("words.n_words"), F.col("words.n_repeat_words")
    base_failed = (n_words < 50) | (100 * n_repeat_words > 50 * n_words)
    far = (F.col("character_distance") > most_characters) | (
        F.coalesce(language.isin(*with_words), F.lit(False)) & (F.col("word_distance") > most_words)
    )
    return judged.select(
        F.col("id").alias(doc_id),
        n_words.cast("long").alias("n_words"),
        (F.col("n_chars") - F.col("white")).cast("long").alias("word_chars"),
        F.col("symbol").cast("long").alias("n_symbols"),
        F.col("n_dup_lines").cast("long").alias("n_dup_lines"),
        n_repeat_words.cast("long").alias("n_repeat_words"),
        base_failed.alias("base_failed"),
        "character_distance",
        "word_distance",
        (~base_failed & ~((n_words >= least_judged) & far)).alias("kept"),
        *[F.col(f"carried_{name}").alias(name) for name in carry],
    )
