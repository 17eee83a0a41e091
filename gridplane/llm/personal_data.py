"""Finds personal data, and the words that would still give it away once it is gone.

Patterns find e-mail addresses, IP addresses, payment cards and phone numbers. Each
one found is a protected entity. Across the corpus, a word reveals an entity to the
degree that seeing the word removes the uncertainty about the entity: the pointwise
mutual information of the two, divided by the information content of the entity.
Words beyond the disclosure threshold are marked in the texts that name the entity,
and ``redact`` replaces every marked span by a general term.

Everything runs as Spark SQL expressions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from gridplane.session import cut_lineage

# Each pattern takes its leftmost matches. Possessive repeats and the look behind a
# run's first character keep the time linear on long runs of matching characters.
PATTERNS = {
    "email": r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
    "ip": r"(?:\G|(?<![0-9]))[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++",
    "card": r"[0-9](?:[\x20-]?[0-9])++",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}
TERM = "term"
KINDS = [*PATTERNS, TERM]
BYTE = r"0*(?:25[0-5]|2[0-4][0-9]|1[0-9][0-9]|[0-9]?[0-9])"

DISCLOSURE = 0.8
PRIOR_TEXTS = 1
WORD_GAP = r"[^\p{L}]+"
WORD_OR_EMAIL = r"(?<![A-Za-z0-9._%+-])[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++|\p{L}++"
GROUP = 256
SPAN = "struct<start:int,rank:int,end:int,value:string>"


def luhn(digits: Column) -> Column:
    """Whether a string of digits has a correct Luhn check digit."""
    from_right = F.sequence(F.lit(1), F.length(digits))

    def add(total: Column, i: Column) -> Column:
        digit = F.substring(digits, -i, F.lit(1)).cast("int")
        return total + F.when(i % 2 == 1, digit).otherwise(2 * digit - F.when(digit > 4, 9).otherwise(0))

    return F.aggregate(from_right, F.lit(0), add) % 10 == 0


def valid(kind: str, value: Column) -> Column:
    digits = F.regexp_replace(value, "[^0-9]", "")
    if kind == "ip":
        return value.rlike(rf"^{BYTE}(?:\.{BYTE}){{3}}$")
    if kind == "card":
        return F.when(F.length(digits).between(12, 19), luhn(digits)).otherwise(F.lit(False))
    if kind == "phone":
        return F.length(digits).between(9, 15)
    return F.lit(True)


def valid_only(kind: str, spans: Column) -> Column:
    return F.filter(spans, lambda s: valid(kind, s["value"]))


def matches(text: Column, pattern: Column, rank: int) -> Column:
    """All matches of a pattern as spans in code points, the end exclusive.

    The pieces of text between the matches give the positions.
    """
    found = F.regexp_extract_all(text, pattern, F.lit(0))
    pieces = F.zip_with(F.slice(F.split(text, pattern, -1), F.lit(1), F.size(found)), found, lambda gap, value: F.struct(F.length(gap).alias("gap"), value.alias("value")))
    nothing = F.array().cast(f"array<{SPAN}>")

    def step(done: Column, piece: Column) -> Column:
        at = done["at"] + piece["gap"]
        end = at + F.length(piece["value"])
        span = F.struct(at.alias("start"), F.lit(rank).alias("rank"), end.alias("end"), piece["value"].alias("value"))
        return F.struct(end.alias("at"), F.concat(done["spans"], F.array(span)).alias("spans"))

    # Appending copies a list, so spans gather in groups, and a text with very many stays fast.
    def group(done: Column, first: Column) -> Column:
        start = F.struct(done["at"].alias("at"), nothing.alias("spans"))
        new = F.aggregate(F.slice(done["pieces"], first, F.lit(GROUP)), start, step)
        return F.struct(new["at"].alias("at"), F.concat(done["groups"], F.array(new["spans"])).alias("groups"), done["pieces"].alias("pieces"))

    start = F.struct(F.lit(0).alias("at"), F.array().cast(f"array<array<{SPAN}>>").alias("groups"), pieces.alias("pieces"))
    firsts = F.sequence(F.lit(1), F.size(found), F.lit(GROUP))
    return F.when(F.size(found) == 0, nothing).otherwise(F.aggregate(firsts, start, group, lambda done: F.flatten(done["groups"])))


def personal_data(text: Column) -> Column:
    """All personal data of a text, ordered by start and then by kind; null texts have none.

    Kinds are ranked as in ``KINDS``. Matches that fail their check are left out.
    """
    text = F.coalesce(text, F.lit(""))
    none = F.array().cast(f"array<{SPAN}>")
    spans = []
    for rank, (kind, pattern) in enumerate(PATTERNS.items()):
        mark = {"email": text.contains("@"), "phone": text.contains("+")}.get(kind, text.rlike("[0-9][\\x20.-]?[0-9]"))
        spans.append(F.when(mark, valid_only(kind, matches(text, F.lit(pattern), rank))).otherwise(none))
    return F.array_sort(F.concat(*spans))


def words(text: Column) -> Column:
    """The distinct words of a text in small letters, without those inside its entities.

    Of all entities, only e-mail addresses hold letters.
    """
    rest = F.when(text.contains("@"), F.regexp_replace(text, F.lit(PATTERNS["email"]), F.lit(" "))).otherwise(text)
    return F.array_distinct(F.transform(F.array_distinct(F.filter(F.split(rest, WORD_GAP), lambda w: w != "")), F.lower))


def revealing_words(docs: DataFrame, named: DataFrame, text: str, disclosure: float) -> DataFrame:
    """``text_hash, word`` for every word that reveals an entity named in the same text.

    ``named`` has the distinct texts that name an entity. Word counts cover all of
    ``docs``. Each estimate counts ``PRIOR_TEXTS`` more texts with the word, in which the
    entity is as frequent as anywhere, so little evidence rates a word lower.
    """
    entities = named.select("text_hash", "copies", F.explode(F.array_distinct(F.transform("spans", lambda s: F.lower(s["value"])))).alias("entity"))
    # Entities named in the same texts get the same ratings, so they are rated as one.
    known = entities.groupBy("entity").agg(F.sum("copies").alias("with_entity"), F.bit_xor(F.xxhash64("text_hash")).alias("entities"))
    together_in = entities.join(known, "entity").select("text_hash", "copies", "entities", "with_entity").distinct()
    listed = named.select("text_hash", F.explode(words(F.col("text"))).alias("word"))
    pairs = together_in.join(listed, "text_hash")
    together = pairs.groupBy("entities", "word").agg(F.sum("copies").alias("both"), F.first("with_entity").alias("with_entity"))
    counts = docs.select(F.explode(F.transform(words(F.col(text)), lambda w: F.xxhash64(w))).alias("word_hash")).groupBy("word_hash").agg(F.count("*").alias("with_word"))
    total = docs.agg(F.count("*").alias("total"))
    rated = together.withColumn("word_hash", F.xxhash64("word")).join(counts, "word_hash").crossJoin(F.broadcast(total))
    share = F.col("with_entity") / F.col("total")
    gain = F.log((F.col("both") + PRIOR_TEXTS * share) / (F.col("with_word") + PRIOR_TEXTS) / share)
    revealing = rated.filter(gain >= -disclosure * F.log(share)).filter(F.col("with_entity") < F.col("total"))
    return pairs.join(revealing.select("entities", "word"), ["entities", "word"]).select("text_hash", "word").distinct()


def sensitive_spans(docs: DataFrame, keep: list[str], text: str = "text", disclosure: float = DISCLOSURE) -> DataFrame:
    """The columns ``keep`` of every row, and ``spans``: its personal data and revealing words.

    Null and empty texts have no spans. Rows with equal texts get equal spans. Only
    texts that name an entity are kept for the second pass, as a checkpoint.
    """
    rows = docs.select(*[F.col(c) for c in keep], F.col(text).alias("_text"), personal_data(F.col(text)).alias("_spans"))
    named = F.size("_spans") > 0
    rows = cut_lineage(rows.select(
        *keep, "_spans", F.when(named, F.col("_text")).alias("_text"),
        F.when(named, F.xxhash64("_text")).otherwise(F.xxhash64(*keep)).alias("_hash"),
    ))
    texts = rows.filter(F.col("_text").isNotNull()).groupBy(F.col("_hash").alias("text_hash")).agg(
        F.first("_text").alias("text"), F.first("_spans").alias("spans"), F.count("*").alias("copies")
    )
    found = revealing_words(docs, texts, text, disclosure)
    # E-mail addresses match whole and reveal nothing more, so no word inside them is marked again.
    placed = texts.select("text_hash", F.explode(matches(F.col("text"), F.lit(WORD_OR_EMAIL), KINDS.index(TERM))).alias("span"))
    marked = placed.withColumn("word", F.lower("span.value")).join(found, ["text_hash", "word"])
    added = marked.groupBy(F.col("text_hash").alias("_hash")).agg(F.collect_list("span").alias("_added"))
    added = added.withColumnRenamed("_hash", "_named")
    joined = rows.join(added, (F.col("_hash") == F.col("_named")) & F.col("_text").isNotNull(), "left")
    return joined.select(*keep, F.array_sort(F.concat("_spans", F.coalesce("_added", F.array().cast(f"array<{SPAN}>")))).alias("spans"))


def redact(text: Column, spans: Column) -> Column:
    """The text with every span replaced by its kind in angle brackets.

    A span that starts inside an earlier one only extends it. A null text stays null.
    """
    names = F.array(*[F.lit(f"<{k}>") for k in KINDS])
    start = F.struct(F.lit(0).alias("at"), F.array().cast("array<string>").alias("parts"))

    def step(done: Column, s: Column) -> Column:
        gap = F.substring(text, done["at"] + 1, s["start"] - done["at"])
        fresh = s["start"] >= done["at"]
        parts = F.when(fresh, F.concat(done["parts"], F.array(gap, F.element_at(names, s["rank"] + 1)))).otherwise(done["parts"])
        return F.struct(F.greatest(done["at"], s["end"]).alias("at"), parts.alias("parts"))

    return F.aggregate(spans, start, step, lambda done: F.concat(F.array_join(done["parts"], ""), F.substring(text, done["at"] + 1, F.length(text))))


def listed(spans: Column) -> Column:
    """Spans as text, ``kind:start:end``, joined by commas."""
    names = F.array(*[F.lit(k) for k in KINDS])
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", F.element_at(names, s["rank"] + 1), s["start"], s["end"])), ",")


def document_personal_data(spark: SparkSession, folder: str) -> DataFrame:
    """Counts, a digest and a list of the sensitive spans of every document."""
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    found = sensitive_spans(docs, ["doc_id"])
    count = lambda rank: F.size(F.filter("spans", lambda s: s["rank"] == rank)).cast("long")
    base = F.filter("spans", lambda s: s["rank"] < KINDS.index(TERM))
    return found.select(
        "doc_id", *[count(rank).alias(f"n_{kind}") for rank, kind in enumerate(PATTERNS)],
        F.sha2(listed(base), 256).alias("base_sha256"), listed(F.col("spans")).alias("spans"),
    )
