"""Personal data in texts: known forms, and identifiers that appear in the same contexts.

Addresses, numbers, network addresses and long keys of known form are the seeds.  What
stands before them makes lexical patterns: the last word, and the last two words with
the marks after them, as in ``token = "``.  Patterns and instances score each other over
a few rounds.  A pattern is as good as the share of seeds among all places where it
occurs, whatever follows there, so common words are none.  An instance is as good as the
better pattern before each of its occurrences.  Whatever looks like an identifier and
follows patterns of high confidence is reported too.

Everything is a Spark expression.  Texts are searched once and never shuffled
for the search; the scoring sees only the few instances with their contexts.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from orderlens.llm.scratch import Scratch

#: Known kinds in reporting order: what a text must contain, and the form itself.
#: The forms never take up a run of characters half-way, so long runs cost linear time.
KINDS = {
    "email": ("@", r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++"),
    "ip": (r"[0-9]\.[0-9]", r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++"),
    "card": (r"[0-9][ -]?[0-9]", r"[0-9](?:[ -]?[0-9])++"),
    "phone": (r"\+[0-9]", r"\+[0-9][ ().0-9-]+[0-9]"),
}
#: Anything that looks like an identifier: at least six characters with four digits.
OTHER = ("[0-9]", r"(?<![\p{L}0-9._@+-])(?=(?:[A-Za-z._@+-]*+[0-9]){4})[A-Za-z0-9._@+-]{6,}+")
#: Long keys, which no word or number is by chance: a seed, but reported only after a good pattern.
KEY = r"^(?=.*[0-9])(?=.*[a-fA-F])[0-9a-fA-F]{32,}$"
#: Two words and the marks that follow them, up to a place where an identifier may start.
WIDE = r"(\S{1,24}\s{1,3}\S{1,24}\s{1,3}[^\s\p{L}0-9._@+-]{0,3})"
SPAN = "struct<start: int, end: int, kind: string, value: string, contexts: array<string>>"
#: Rounds of scoring, different seeds that a pattern needs, and the confidence to report by.
ROUNDS, SUPPORT, CONFIDENCE = 3, 5, 0.8
#: Numbers of 64 bits in the table that rules out other contexts before they are counted (half a megabyte).
#: It always has this size; with very many patterns it rules out less, which changes no result.
SLOTS = 1 << 16


def _spans(text: Column, kind: str, probe: str, form: str) -> Column:
    """Leftmost matches of ``form``, each with its place in code points and the patterns before it."""
    search = F.lit(rf"(?s)\G(.*?)({form})")
    found = F.zip_with(F.regexp_extract_all(text, search, F.lit(0)), F.regexp_extract_all(text, search, F.lit(2)),
                       lambda whole, value: F.struct(F.length(whole).alias("length"), value.alias("value"),
                                                     F.right(F.substring(whole, F.lit(1), F.length(whole) - F.length(value)), F.lit(80)).alias("before")))
    placed = F.aggregate(found, F.struct(F.lit(0).alias("at"), F.array().cast(f"array<{SPAN}>").alias("spans")), lambda done, x: F.struct(
        (done["at"] + x["length"]).alias("at"),
        F.when(_valid(kind, x["value"]), F.array_append(done["spans"], F.struct(
            (done["at"] + x["length"] - F.length(x["value"])).alias("start"), (done["at"] + x["length"]).alias("end"), F.lit(kind).alias("kind"),
            x["value"].alias("value"), _contexts(x["before"]).alias("contexts")))).otherwise(done["spans"]).alias("spans")))
    return F.when(text.rlike(probe), placed["spans"]).otherwise(F.array().cast(f"array<{SPAN}>"))


def _contexts(before: Column) -> Column:
    """The patterns at the end of ``before``, the text that precedes a match."""
    last = F.regexp_extract(F.right(before, F.lit(40)), r"([^\s]+\s*)$", 1)
    return F.array_distinct(F.filter(F.transform(F.array(last, F.regexp_extract(before, rf"(?:^|\s){WIDE}$", 1)), F.lower), lambda x: x != ""))


def _valid(kind: str, value: Column) -> Column:
    """Whether a match of this kind's form is one; only these are gathered, as long texts may hold very many numbers."""
    digits = F.regexp_replace(value, "[^0-9]", "")
    too_big = r"(?:^|\.)0*(?:[1-9][0-9]{3,}|[3-9][0-9]{2}|2[6-9][0-9]|25[6-9])(?:\.|$)"
    return {"ip": ~value.rlike(too_big), "card": F.length(digits).between(12, 19) & F.call_function("luhn_check", digits),
            "phone": F.length(digits).between(9, 15)}.get(kind, F.lit(True))


def _slot_and_bit(hashed: Column) -> tuple[Column, Column]:
    return F.pmod(hashed, F.lit(SLOTS)), F.pmod(F.shiftright(hashed, 16), F.lit(64)).cast("int")


def _marked(contexts: DataFrame) -> Column:
    """One array of ``SLOTS`` numbers with a bit set for the hash of each of ``contexts``."""
    slot, bit = _slot_and_bit(F.xxhash64("context"))
    marks = contexts.groupBy(slot.alias("id")).agg(F.bit_or(F.call_function("shiftleft", F.lit(1).cast("long"), bit)).alias("bits"))
    every = contexts.sparkSession.range(SLOTS).join(marks, "id", "left").select(F.struct("id", F.coalesce("bits", F.lit(0)).alias("bits")).alias("slot"))
    return every.agg(F.transform(F.array_sort(F.collect_list("slot")), lambda x: x["bits"]).alias("bits")).scalar()


def _places(docs: DataFrame, contexts: DataFrame) -> DataFrame:
    """How often each of ``contexts`` occurs in all texts, whatever follows it: context and places.

    A context ends before a word, or inside one after a character that may stand
    before an identifier.  Marks at its end count by themselves too, as they are
    the context of what follows an identifier.  Most other contexts are ruled out where
    they are found; the rest are counted by hash before they meet ``contexts``.
    """
    words = docs.select(F.explode(F.regexp_extract_all("text", F.lit(r"[^\s]+\s*"), F.lit(0))).alias("word")).groupBy("word").agg(F.count("*").alias("n"))
    parts = F.split("word", r"(?<=[^\s\p{L}0-9._@+-])(?=[^\s])")
    before = lambda _, i: F.lower(F.right(F.array_join(F.slice("parts", F.greatest(i - 38, F.lit(1)), F.least(i + 1, F.lit(40))), ""), F.lit(40)))
    marks = lambda x: F.array(x, F.nullif(F.regexp_extract(x, r"([^\s\p{L}0-9]+\s*)$", 1), x))
    ends = words.select("n", parts.alias("parts")).select("n", F.transform("parts", before).alias("ends"))
    ends = ends.select("n", F.explode(F.flatten(F.transform("ends", marks))).alias("context")).where("context is not null")
    # A match of no length at the start of every word, so that the pairs of words overlap.
    pairs = docs.select(F.explode(F.regexp_extract_all("text", F.lit(rf"(?<!\S)(?={WIDE})"), F.lit(1))).alias("pair"))
    pairs = pairs.select(F.lit(1).cast("long").alias("n"), F.lower("pair").alias("context"))
    slot, bit = _slot_and_bit(F.col("hash"))
    places = ends.unionByName(pairs).select("n", F.xxhash64("context").alias("hash"))
    places = places.where(F.getbit(F.get(_marked(contexts), slot), bit) == 1).groupBy("hash").agg(F.sum("n").alias("places"))
    return places.join(contexts.select("context", F.xxhash64("context").alias("hash")), "hash").select("context", "places")


def find_spans(docs: DataFrame, scratch: Scratch) -> DataFrame:
    """For each row: doc_id, content (a hash of its text), base and learned spans."""
    text = F.coalesce("text", F.lit(""))
    every = [_spans(text, kind, *how) for kind, how in KINDS.items()]
    found = scratch.keep("found", docs.select(F.monotonically_increasing_id().alias("row"), "doc_id", F.xxhash64("text").alias("content"),
                                              F.concat(*every).alias("base"), _spans(text, "id", *OTHER).alias("other")))

    free = F.filter("other", lambda x: ~F.exists("base", lambda y: (x["start"] < y["end"]) & (y["start"] < x["end"])))
    seen = found.where("size(base) + size(other) > 0").select("row", F.explode(F.concat("base", free)).alias("at")).select("row", "at.*")
    seen = scratch.keep("seen", seen.where("size(contexts) > 0"))
    known = (F.col("kind") != "id") | F.col("value").rlike(KEY)
    graph = scratch.keep("graph", seen.groupBy("value", "contexts").agg(F.max(known.cast("double")).alias("seed"), F.count("*").alias("n")))
    context = F.explode("contexts").alias("context")
    likely = graph.select("value", "seed", "n", context).groupBy("context", "value").agg(F.max("seed").alias("seed"), F.sum("n").alias("n"))
    likely = scratch.keep("likely", likely.groupBy("context").agg(F.sum("seed").alias("seeds"), F.sum("n").alias("found")).where(F.col("seeds") >= SUPPORT))
    likely = scratch.keep("places", likely.join(_places(docs, likely), "context", "left").select(
        "context", F.greatest("found", F.coalesce("places", F.lit(0))).alias("places")))
    score = F.col("seed")
    scored = graph.withColumn("score", score)
    for _ in range(ROUNDS):
        patterns = (scored.select("score", "n", context).groupBy("context").agg(F.sum(F.col("score") * F.col("n")).alias("score"))
                          .join(likely, "context").select("context", (F.col("score") / F.col("places")).alias("confidence")))
        better = (graph.select("value", "contexts", context).join(patterns, "context", "left")
                       .groupBy("value", "contexts").agg(F.max(F.coalesce("confidence", F.lit(0.0))).alias("best")))
        instances = better.groupBy("value").agg(F.avg("best").alias("found"))
        scored = graph.join(instances, "value").withColumn("score", F.greatest("seed", "found")).drop("found")
    good = scratch.keep("good", patterns.where(F.col("confidence") >= CONFIDENCE).select("context"))
    values = scored.where(F.col("score") >= CONFIDENCE).select("value").distinct()
    learned = (seen.where("kind = 'id'").select("*", context).join(good, "context", "left_semi").join(values, "value", "left_semi")
                   .groupBy("row").agg(F.collect_set(F.struct("start", "end", "kind", "value", "contexts")).alias("learned")))
    return (found.join(learned, "row", "left")
                 .select("doc_id", "content", "base", F.coalesce("learned", F.array().cast(f"array<{SPAN}>")).alias("learned")))


def _listing(spans: Column) -> Column:
    """kind:start:end by start and kind, joined by commas."""
    order = F.array_sort(F.transform(spans, lambda x: F.struct(
        x["start"].alias("start"), F.when(x["kind"] == "id", len(KINDS) + 1).otherwise(F.array_position(F.array(*map(F.lit, KINDS)), x["kind"])).alias("rank"),
        F.concat_ws(":", x["kind"], x["start"], x["end"]).alias("text"))))
    return F.array_join(F.transform(order, lambda x: x["text"]), ",")


def report(docs: DataFrame) -> DataFrame:
    """Personal data of every row of ``docs``.

    Returns doc_id, n_email, n_ip, n_card, n_phone, base_sha256 (of the known
    spans as kind:start:end, by start and then kind, comma-joined), spans (those
    and the learned ones, of kind ``id``) and n_learned.  Places count code
    points from 0, with the end excluded.  Missing texts are empty texts; rows
    may repeat and ids may be missing.
    """
    found = find_spans(docs, Scratch(docs.sparkSession, "personal_data"))
    number = lambda kind: F.size(F.filter("base", lambda x: x["kind"] == kind)).cast("long").alias(f"n_{kind}")
    return found.select("doc_id", *map(number, KINDS), F.sha2(_listing(F.col("base")), 256).alias("base_sha256"),
                        _listing(F.concat("base", "learned")).alias("spans"), F.size("learned").cast("long").alias("n_learned"))


def redact(docs: DataFrame) -> DataFrame:
    """The same rows with every span in ``text`` replaced by its kind in brackets.

    Spans that overlap become one, named for the first.  Rows without personal
    data, missing texts included, are left as they are.  Other columns may have any names.
    """
    scratch = Scratch(docs.sparkSession, "redact")
    spans = F.array_sort(F.transform(F.concat("base", "learned"), lambda x: F.struct(x["start"], x["end"], x["kind"])))
    found = find_spans(docs, scratch).where("size(base) + size(learned) > 0")
    found = scratch.keep("spans", found.select(F.col("doc_id").alias("span_id"), F.col("content").alias("span_text"), spans.alias("found_spans"))
                         .dropDuplicates(["span_id", "span_text"]))
    text = F.col("docs.text")
    start = F.struct(F.lit(0).alias("at"), F.array().cast("array<string>").alias("parts"))
    cut = F.aggregate("found.found_spans", start, lambda done, x: F.when(x["start"] < done["at"], F.struct(
        F.greatest(done["at"], x["end"]).alias("at"), done["parts"].alias("parts"))).otherwise(F.struct(
            x["end"].alias("at"), F.concat(done["parts"], F.array(F.substring(text, done["at"] + 1, x["start"] - done["at"]),
                                                                  F.concat(F.lit("["), F.upper(x["kind"]), F.lit("]")))).alias("parts"))),
                      lambda done: F.concat(F.array_join(done["parts"], ""), F.substring(text, done["at"] + 1, F.length(text))))
    same = F.col("docs.doc_id").eqNullSafe(F.col("found.span_id")) & (F.xxhash64(text) == F.col("found.span_text"))
    joined = docs.alias("docs").join(found.hint("merge").alias("found"), same, "left")
    return joined.select(*[F.when(F.col("found.found_spans").isNull(), text).otherwise(cut).alias("text") if c == "text" else F.col(f"docs.`{c}`")
                           for c in docs.columns])


def personal_data_report(spark: SparkSession, source: str) -> DataFrame:
    """Personal data in the whole ``documents`` table in the folder ``source``."""
    return report(spark.read.parquet(f"{source}/documents.parquet"))
