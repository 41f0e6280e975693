"""Personal data in texts, and the words that would still give it away.

Addresses and numbers are found by patterns. Around each one, words are judged
by what the corpus says of them: a word found almost only beside one protected
value carries nearly all the information that the value itself does. Such words
are removed wherever they stand, less telling ones generalised. All of it is DataFrame expressions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from barwise.llm.text import table
from barwise.session import materialize

# Possessive counts, and a start only where a run starts (or the last match ended), keep these linear on long texts.
PATTERNS = {
    "email": r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
    "ip": r"(?:\G|(?<![0-9]))[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++",
    "card": r"[0-9]++(?:[\x20-][0-9]++)*+",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}
# Texts without these hold no value of the kind; they spare most texts the pattern.
HINTS = {"email": "@", "ip": r"[0-9]\.[0-9]++\.[0-9]++\.[0-9]", "card": r"[0-9](?:[\x20-]?[0-9]){15}", "phone": r"\+"}
BASE_KINDS = tuple(PATTERNS)
REMOVED, GENERAL = "term_removed", "term_general"
SPANS = "array<struct<start bigint, end bigint, value string>>"
WORD = r"\p{L}{3,}+"


def pattern_spans(text: Column, pattern: str | Column) -> Column:
    """(start, end, value) of the pattern's matches: the lengths of matches and of what lies between add up."""
    value = F.regexp_extract_all(text, F.lit(pattern), F.lit(0))
    zipped = F.arrays_zip(F.split(text, pattern, -1).alias("gap"), value.alias("value"))
    start = F.struct(F.lit(0).cast("long").alias("at"), F.array().cast(SPANS).alias("spans"))

    def step(done: Column, x: Column) -> Column:
        begin = done["at"] + F.length(x["gap"])
        end = begin + F.length(x["value"])
        return F.struct(F.coalesce(end, begin).alias("at"), F.when(x["value"].isNull(), done["spans"]).otherwise(
            F.concat(done["spans"], F.array(F.struct(begin.alias("start"), end.alias("end"), x["value"].alias("value"))))).alias("spans"))

    return F.aggregate(zipped, start, step, lambda done: done["spans"])


def _digits(value: Column) -> Column:
    return F.regexp_replace(value, "[^0-9]", "")


def _luhn(digits: Column) -> Column:
    """Every second digit from the right doubled, its digits added: the sum ends in 0."""
    size = F.length(digits)

    def add(total: Column, k: Column) -> Column:
        digit = F.substring(digits, k, F.lit(1)).cast("int") * F.when((size - k) % 2 == 1, 2).otherwise(1)
        return total + digit - F.when(digit > 9, 9).otherwise(0)

    return F.aggregate(F.sequence(F.lit(1), size), F.lit(0), add) % 10 == 0


def _valid(kind: str, value: Column) -> Column:
    if kind == "ip":
        bare = lambda part: F.regexp_replace(part, "^0+(?=[0-9])", "")
        return F.forall(F.split(value, r"\."), lambda part: (F.length(bare(part)) <= 3) & (F.substring(bare(part), 1, 3).cast("int") <= 255))
    if kind == "card":
        return F.when(F.length(_digits(value)).between(16, 19), _luhn(_digits(value))).otherwise(False)
    if kind == "phone":
        return F.length(_digits(value)).between(8, 15)
    return F.lit(True)


def personal_spans(text: Column, kind: str) -> Column:
    """Valid spans of one base kind; positions count characters from 0, the end excluded."""
    found = F.filter(pattern_spans(text, PATTERNS[kind]), lambda s: _valid(kind, s["value"]))
    return F.when(text.rlike(HINTS[kind]), found).otherwise(F.array().cast(SPANS))


def _mentions(found: DataFrame, reach: int) -> DataFrame:
    """Words within ``reach`` characters of a protected value: row, value, context, term, start, end."""
    near = found.select("row", F.explode("near").alias("near")).select("row", "near.*")
    words = pattern_spans(F.col("context"), WORD)
    return near.select("row", "value", "context", "from", F.explode(words).alias("w")).select(
        "row", "value", F.xxhash64("context").alias("context"), F.lower("w.value").alias("term"),
        (F.col("from") + F.col("w.start")).alias("start"), (F.col("from") + F.col("w.end")).alias("end"))


def _contexts(text: Column, reach: int) -> Column:
    """The text on either side of each protected value, cut at white space."""
    def sides(s: Column) -> Column:
        begin = F.greatest(s["start"] - reach, F.lit(0))
        ahead = F.substring(text, (begin + 1).cast("int"), (s["start"] - begin).cast("int"))
        # A word cut in two by the border does not count.
        ahead = F.when(begin == 0, ahead).otherwise(F.regexp_replace(ahead, r"^\S+", ""))
        after = F.regexp_replace(F.substring(text, (s["end"] + 1).cast("int"), F.lit(reach)), r"\S+\z", "")
        part = lambda context, start: F.struct(F.lower(s["value"]).alias("value"), context.alias("context"), start.cast("long").alias("from"))
        return F.array(part(ahead, s["start"] - F.length(ahead)), part(after, s["end"]))
    return F.flatten(F.transform(F.flatten(F.array(*BASE_KINDS)), sides))


def _terms(text: Column) -> Column:
    """The different words of a text, in small letters."""
    return F.array_distinct(F.split(F.lower(text), r"[^\p{L}]++"))


def telling_terms(mentions: DataFrame, texts: DataFrame, least_contexts: int, general: float, removed: float) -> DataFrame:
    """(value, term, kind) of terms that disclose a value.

    Disclosure is pointwise mutual information of term and value over the
    value's own information, from document counts of the whole corpus: 1 if the
    term occurs only beside the value, 0 if they are independent. Copies of one
    passage are one context, and one context proves nothing.
    """
    together = mentions.groupBy("value", "term").agg(
        F.count_distinct("context").alias("contexts"), F.count_distinct("row").alias("both")).filter(F.col("contexts") >= least_contexts)
    values = mentions.groupBy("value").agg(F.count_distinct("row").alias("with_value"))
    terms = texts.select(F.explode(_terms(F.col("text"))).alias("term")).filter(F.length("term") >= 3).groupBy("term").agg(F.count("*").alias("with_term"))
    total = texts.agg(F.count("*").alias("total"))
    information = F.log2(F.col("total") / F.col("with_value"))
    mutual = F.log2(F.col("both") * F.col("total") / (F.col("with_value") * F.greatest("with_term", "both")))
    return (together.join(terms, "term").join(values, "value").crossJoin(F.broadcast(total))
            .withColumn("disclosure", F.when(information > 0, mutual / information).otherwise(0.0))
            .filter(F.col("disclosure") >= general)
            .select("value", "term", F.when(F.col("disclosure") >= removed, REMOVED).otherwise(GENERAL).alias("kind")))


def _places(texts: DataFrame, telling: DataFrame) -> DataFrame:
    """Every place of a telling term in the whole texts: row, terms (kind, start, end)."""
    # Few words are telling. One that is so for several values is removed if any of them asks for it.
    kinds = F.broadcast(telling.groupBy("term").agg(F.max("kind").alias("kind")))
    held = texts.select("row", F.explode(_terms(F.col("text"))).alias("term")).join(kinds, "term").groupBy("row").agg(
        F.collect_set("term").alias("held"), F.collect_set(F.when(F.col("kind") == REMOVED, F.col("term"))).alias("removed"))
    pattern = F.concat(F.lit(r"(?iu)(?<!\p{L})(?:"), F.array_join("held", "|"), F.lit(r")(?!\p{L})"))
    kind = lambda s: F.when(F.array_contains("removed", F.lower(s["value"])), REMOVED).otherwise(GENERAL)
    spans = F.transform(pattern_spans(F.col("text"), pattern), lambda s: F.struct(kind(s).alias("kind"), s["start"].alias("start"), s["end"].alias("end")))
    return texts.join(held, "row").dropDuplicates(["row"]).select("row", F.array_sort(spans).alias("terms"))


def find_personal_data(docs: DataFrame, reach: int = 60, least_contexts: int = 3,
                       general: float = 0.7, removed: float = 0.9) -> DataFrame:
    """Per document: doc_id, row, an array of spans for each of ``BASE_KINDS``, and ``terms`` (kind, start, end).

    Words are judged within ``reach`` characters of protected values; telling ones
    are marked in all texts, except inside of protected values.
    ``row`` is a hash of id and text. Null and empty texts have no spans;
    repeated rows are returned as often as they come; other columns are ignored.
    """
    text = F.coalesce("text", F.lit(""))
    docs = docs.select("doc_id", text.alias("text"))
    found = docs.select("doc_id", F.xxhash64("doc_id", "text").alias("row"), "text",
                        *[personal_spans(F.col("text"), kind).alias(kind) for kind in BASE_KINDS])
    near = F.when(sum(F.size(k) for k in BASE_KINDS) > 0, _contexts(F.col("text"), reach))
    found = materialize(found.select("doc_id", "row", *BASE_KINDS, near.alias("near")))
    mentions = materialize(_mentions(found.filter("near is not null").dropDuplicates(["row"]), reach))
    telling = telling_terms(mentions, docs, least_contexts, general, removed)
    places = _places(docs.select(F.xxhash64("doc_id", "text").alias("row"), "text"), telling)
    values = F.flatten(F.array(*BASE_KINDS))
    outside = F.filter("terms", lambda t: ~F.exists(values, lambda v: (v["start"] < t["end"]) & (t["start"] < v["end"])))
    return found.drop("near").join(places, "row", "left").withColumn("terms", outside)


def all_spans(found: DataFrame) -> Column:
    """All spans as (kind, start, end), kinds in their order."""
    def of(kind: str) -> Column:
        return F.transform(kind, lambda s: F.struct(F.lit(kind).alias("kind"), s["start"].alias("start"), s["end"].alias("end")))

    return F.concat(*map(of, BASE_KINDS), F.coalesce("terms", F.array().cast("array<struct<kind string, start bigint, end bigint>>")))


def sanitise(docs: DataFrame, **settings) -> DataFrame:
    """Replace personal data by its kind, generalised terms by ``[term]``, and leave removed terms out.

    Of overlapping spans the first counts. All columns stay.
    """
    found = find_personal_data(docs, **settings)
    by_start = F.array_sort(F.transform(all_spans(found), lambda s: F.struct(s["start"].alias("start"), s["end"].alias("end"), s["kind"].alias("kind"))))
    spans = found.select("row", by_start.alias("_spans")).filter(F.size("_spans") > 0).dropDuplicates(["row"]).withColumnRenamed("row", "_row")

    def step(done: Column, s: Column) -> Column:
        mark = F.when(s["kind"] == REMOVED, "").when(s["kind"] == GENERAL, "[term]").otherwise(F.concat(F.lit("["), s["kind"], F.lit("]")))
        gap = F.substring("text", (done["at"] + 1).cast("int"), (s["start"] - done["at"]).cast("int"))
        return F.when(s["start"] < done["at"], done).otherwise(F.struct(s["end"].alias("at"), F.concat(done["out"], gap, mark).alias("out")))

    start = F.struct(F.lit(0).cast("long").alias("at"), F.lit("").alias("out"))
    rest = lambda done: F.concat(done["out"], F.substring("text", (done["at"] + 1).cast("int"), F.length("text")))
    row = F.xxhash64("doc_id", F.coalesce("text", F.lit("")))
    clean = F.when(F.col("_spans").isNull(), F.col("text")).otherwise(F.aggregate("_spans", start, step, rest))
    return docs.withColumn("_row", row).join(spans, "_row", "left").withColumn("text", clean).select(docs.columns)


def document_personal_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """Personal data in every whole text of ``documents``: counts, a digest of the base spans, and all spans."""
    found = find_personal_data(table(spark, data_dir, "documents"))
    written = lambda spans: F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")
    spans = all_spans(found)
    return found.select(
        "doc_id", *[F.size(k).cast("long").alias(f"n_{k}") for k in BASE_KINDS],
        F.sha2(written(F.filter(spans, lambda s: s["kind"].isin(*BASE_KINDS))).cast("binary"), 256).alias("base_sha256"),
        written(spans).alias("spans"))
