"""Language identification that weighs a text against what its host and markup say.

The posterior of a language is the product of three kinds of evidence:

* the text: byte trigrams under a model fitted to labelled documents,
* the declared language: how often each declaration goes with each language,
* the host: its mix of languages, smoothed towards the mix of its address
  suffix, which is smoothed towards that of the whole corpus.

The last two are counted over all rows by grouped aggregation, from what the
texts alone suggest.  Only scores, hosts and declarations are shuffled, not text.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from orderlens.llm.columns import sum_between, text_blocks
from orderlens.llm.scratch import Scratch

#: Hashed trigrams that the model tells apart, and labelled documents that it is fitted to.
GRAMS, SAMPLE = 1 << 15, 8_000
#: Neighbouring trigrams share bytes, so each counts as this much of an independent observation.
WEIGHT = 0.25
#: Rows that the wider level counts as when it smooths a narrower one.
PRIOR_ROWS = 20.0


def _grams(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Hashed trigrams of the letters of each text, and where each text's trigrams start."""
    letters = pc.replace_substring_regex(pc.utf8_lower(texts), r"[^\pL]+", " ")
    letters = letters.cast(pa.string())
    data = np.frombuffer(letters.buffers()[2] or b"", np.uint8).astype(np.uint32)
    offsets = np.frombuffer(letters.buffers()[1], np.int32)[letters.offset:letters.offset + len(letters) + 1].astype(np.int64)
    starts, lengths = offsets[:-1], np.maximum(0, np.diff(offsets) - 2)
    code = (data[:-2] * 961 + data[1:-1] * 31 + data[2:]) * np.uint32(2654435761) >> np.uint32(17) if len(data) > 2 else data[:0]
    ends = np.concatenate([[0], np.cumsum(lengths)])
    return code[np.repeat(starts - ends[:-1], lengths) + np.arange(ends[-1])], ends


def fit(labelled: DataFrame) -> tuple[list[str], np.ndarray]:
    """Languages and their log-likelihoods by trigram, from about ``SAMPLE`` rows of lang and text.

    The rows are drawn by a hash of the text, so that a rerun draws the same ones.
    """
    labelled = labelled.where("lang is not null and text is not null").select("lang", "text")
    share = min(1.0, SAMPLE / max(1, labelled.count()))
    drawn = labelled.where(F.pmod(F.xxhash64("text"), F.lit(1_000_000)) < share * 1_000_000)

    def tally(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen: dict[str, np.ndarray] = {}
        for block in text_blocks(batches):
            grams, starts = _grams(block["text"])
            for i, lang in enumerate(block["lang"].to_pylist()):
                seen[lang] = seen.get(lang, 0) + np.bincount(grams[starts[i]:starts[i + 1]], minlength=GRAMS)
        for lang, counts in seen.items():
            used = np.flatnonzero(counts)
            yield pa.record_batch({"lang": pa.repeat(lang, len(used)), "gram": used, "n": counts[used].astype(np.int64)})

    counts = drawn.mapInArrow(tally, "lang string, gram long, n long").groupBy("lang", "gram").agg(F.sum("n").alias("n")).toPandas()
    langs = sorted(counts["lang"].unique())
    table = np.full((len(langs), GRAMS), 0.5)
    table[np.searchsorted(langs, counts["lang"]), counts["gram"]] += counts["n"]
    return langs, np.log(table / table.sum(1, keepdims=True)).astype(np.float32)


def _score(table: np.ndarray) -> Callable[[Iterable[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    def score(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in text_blocks(batches):
            grams, starts = _grams(block["text"])
            sums = np.stack([WEIGHT * np.diff(np.concatenate([[0], np.cumsum(row[grams], dtype=np.float64)])[starts]) for row in table], 1)
            sums -= sums.max(1, keepdims=True)
            scores = pa.ListArray.from_arrays(np.arange(len(sums) + 1, dtype=np.int32) * len(table), pa.array(sums.ravel()))
            at = block.schema.get_field_index("text")
            yield block.set_column(at, "scores", scores).append_column("n_grams", pa.array(np.diff(starts), pa.int64()))
    return score


def _mix(rows: DataFrame, keys: list[str], n: int) -> DataFrame:
    """How many rows of each group lean to each language."""
    return rows.groupBy(*keys).agg(F.array(*[F.sum((F.col("lean") == i).cast("double")) for i in range(n)]).alias("counts"))


def _smoothed(counts: str, wider: str) -> Column:
    """Shares of the languages in a group, drawn towards those of the wider group."""
    total = F.aggregate(counts, F.lit(PRIOR_ROWS), lambda a, b: a + b)
    return F.zip_with(counts, wider, lambda own, prior: (own + PRIOR_ROWS * prior) / total)


def identify(rows: DataFrame, model: tuple[list[str], np.ndarray], least: float = 0.5) -> DataFrame:
    """Language of every row of ``rows``, which has text, declared, suffix and host besides its own columns.

    Returns the other columns with language, probability and accepted: the text
    has letters and the language a probability of at least ``least``.  Missing
    declarations, suffixes and hosts are groups of their own.  Missing texts and
    texts without letters get the likeliest language of their host and are not
    accepted.  Without any labelled language everything is refused.
    """
    langs, table = model
    own = [c for c in rows.columns if c not in ("text", "declared", "suffix", "host", "language", "probability", "accepted")]
    if not langs:
        return rows.select(*own, F.lit(None).cast("string").alias("language"), F.lit(0.0).alias("probability"), F.lit(False).alias("accepted"))
    n = len(langs)
    scratch = Scratch(rows.sparkSession, "languages")
    rows = rows.select(*own, "text", *[F.coalesce(F.lower(c), F.lit("")).alias(c) for c in ("declared", "suffix", "host")])
    kinds = {f.name: f.dataType.simpleString() for f in rows.schema} | {"text": "array<double>"}
    schema = ", ".join(f"`{'scores' if c == 'text' else c}` {kind}" for c, kind in kinds.items())
    scored = scratch.keep("scored", rows.mapInArrow(_score(table), f"{schema}, n_grams long"))

    leaning = scored.where("n_grams > 0").withColumn("lean", F.array_position("scores", F.lit(0.0)) - 1)
    overall = F.lit([1.0 / n] * n).cast("array<double>")
    hosts = scratch.keep("hosts", _mix(leaning, ["suffix", "host"], n))
    total = lambda: [F.sum(F.col("counts")[i]) for i in range(n)]
    everything = hosts.agg(F.array(*total()).alias("all")).scalar()
    suffixes = (hosts.groupBy("suffix").agg(F.array(*total()).alias("of_suffix")).withColumn("all", everything)
                     .select("suffix", _smoothed("of_suffix", _smoothed("all", overall)).alias("wider")))
    priors = scratch.keep("priors", hosts.join(suffixes, "suffix").select("suffix", "host", _smoothed("counts", "wider").alias("prior")))
    declared = _mix(leaning, ["declared"], n).withColumn("all", everything).select("declared", F.transform(
        F.arrays_zip("counts", "all"), lambda x: (x["counts"] + 1) / (x["all"] + PRIOR_ROWS)).alias("fits"))
    declared = scratch.keep("declared", declared)

    joined = scored.join(priors, ["suffix", "host"], "left").join(declared, "declared", "left")
    even = F.array(*[F.lit(1.0)] * n)
    weight = reduce(lambda a, b: F.zip_with(a, b, lambda x, y: x * y),
                    [F.transform("scores", F.exp), F.coalesce("prior", even), F.coalesce("fits", even)])
    judged = joined.withColumn("weight", weight).withColumn("top", F.array_max("weight"))
    share = F.col("top") / F.aggregate("weight", F.lit(0.0), lambda a, b: a + b)
    return judged.select(*own, F.element_at(F.array(*map(F.lit, langs)), F.array_position("weight", F.col("top")).cast("int")).alias("language"),
                         share.alias("probability"), ((F.col("n_grams") > 0) & (share >= least)).alias("accepted"))


def corpus_languages(spark: SparkSession, source: str) -> DataFrame:
    """Language of every row of the ``documents`` and ``pages`` tables in the folder ``source``.

    Returns doc_id or page_id, language, probability and accepted.  A document
    declares its ``lang`` and has its ``source`` as host; a page declares the
    language of its markup and has the host and suffix of its address.
    """
    docs = spark.read.parquet(f"{source}/documents.parquet")
    return identify(_documents(docs).unionByName(page_evidence(spark.read.parquet(f"{source}/pages.parquet")), allowMissingColumns=True), fit(docs))


def _documents(docs: DataFrame) -> DataFrame:
    return docs.select("doc_id", "text", F.col("lang").alias("declared"), F.lit("").alias("suffix"), F.col("source").alias("host"))


def page_evidence(pages: DataFrame) -> DataFrame:
    """Text, declared language, address suffix and host of web pages."""
    host = F.regexp_extract("url", r"^[a-zA-Z]+://(?:[^/@?#]*@)?([^/:?#]+)", 1)
    text = F.regexp_replace("html", r"(?is)<(script|style)\b.*?</\1\s*>|<!--.*?-->|<[^>]*>|&#?\w+;", " ")
    return pages.select("page_id", text.alias("text"), F.regexp_extract("html", r"(?i)<html[^>]*\blang\s*=\s*[\"']?([a-z]+)", 1).alias("declared"),
                        F.regexp_extract(host, r"([^.]+)$", 1).alias("suffix"), host.alias("host"))


def accepted_documents(docs: DataFrame) -> DataFrame:
    """The rows of ``docs`` (doc_id, text, lang, source) whose language is accepted; see :func:`identify`.

    Rows that share doc_id and text are accepted or refused together.
    """
    scratch = Scratch(docs.sparkSession, "accepted")
    found = identify(_documents(docs).withColumn("content", F.xxhash64("text")), fit(docs))
    refused = scratch.keep("refused", found.where("not accepted").select(F.col("doc_id").alias("refused_id"), F.col("content").alias("refused_text")))
    same = F.col("docs.doc_id").eqNullSafe(F.col("refused.refused_id")) & (F.xxhash64("docs.text") == F.col("refused.refused_text"))
    return docs.alias("docs").join(refused.alias("refused"), same, "left_anti")
