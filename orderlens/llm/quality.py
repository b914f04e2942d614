"""Quality rules for documents, with line frequencies over the whole corpus.

A line that a host repeats on many of its documents (menus, notices, footers)
says nothing about any one of them.  Each task describes its documents and
hashes their normalised lines; Spark counts the distinct documents of each line
and host, and documents that lose most of their words with the frequent lines
are rejected.  Only hashes and counts are shuffled, never text.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from orderlens.llm.columns import mix, running, split_lines, split_words, string_hashes, sum_between, text_blocks
from orderlens.llm.scratch import Scratch

#: Words in the windows that are looked for twice.
WINDOW = 8
PROFILE = ("doc_id long, source string, content long, n_words long, word_chars long, n_symbols long, n_dup_lines long, "
           "n_repeat_words long, lines array<struct<line: long, words: long>>")


def repeated_words(words: np.ndarray, starts: np.ndarray, size: int = WINDOW) -> np.ndarray:
    """Words of each text that lie in a window of ``size`` words found more than once in that text."""
    text = np.repeat(np.arange(len(starts) - 1), np.diff(starts))
    n = len(words) - size + 1
    if n < 1:
        return np.zeros(len(starts) - 1, np.int64)
    spread, window = mix(words + 1), mix(text[:n] + 1)
    for i in range(size):
        window = window * np.uint64(0x9E3779B97F4A7C15) + spread[i:n + i]
    inside = np.flatnonzero(text[:n] == text[size - 1:])
    window = window[inside]
    order = np.sort(window)
    twice = np.unique(order[1:][order[1:] == order[:-1]])
    at = inside[np.isin(window, twice)]
    covered = np.zeros(len(words) + 1, np.int64)
    np.add.at(covered, at, 1)
    np.add.at(covered, at + size, -1)
    return sum_between(np.cumsum(covered)[:-1] > 0, starts)


def describe(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Counts of each document and the hashes of its lines that have a word."""
    for block in text_blocks(batches):
        texts = block["text"]
        lines, line_starts = split_lines(texts)
        words, word_starts = split_words(lines)
        per_line, starts = np.diff(word_starts), word_starts[line_starts]
        coded = words.dictionary_encode()
        codes = np.asarray(coded.indices, dtype=np.int64)

        text = np.repeat(np.arange(len(texts)), np.diff(line_starts))
        full = per_line > 0
        kinds = lines.dictionary_encode()
        different = np.unique(text[full] * len(kinds.dictionary) + np.asarray(kinds.indices, dtype=np.int64)[full])
        count = lambda rows: np.bincount(rows, minlength=len(texts))

        plain = pc.replace_substring_regex(pc.utf8_lower(lines.filter(pa.array(full))), "[0-9]+", "0")
        hashes = string_hashes(pc.utf8_trim_whitespace(pc.replace_substring_regex(plain, r"\s+", " ")))
        pairs = pa.StructArray.from_arrays([pa.array(hashes.view(np.int64)), pa.array(per_line[full])], ["line", "words"])
        yield pa.record_batch({
            "doc_id": block["doc_id"], "source": block["source"], "content": string_hashes(texts).view(np.int64),
            "n_words": np.diff(starts), "word_chars": sum_between(np.asarray(pc.utf8_length(coded.dictionary))[codes], starts),
            "n_symbols": pc.count_substring_regex(texts, r"[#*$%&|<>]").cast(pa.int64()),
            "n_dup_lines": count(text[full]) - count(different // max(1, len(kinds.dictionary))),
            "n_repeat_words": repeated_words(codes, starts),
            "lines": pa.ListArray.from_arrays(pa.array(running(full)[line_starts], pa.int32()), pairs)})


def judge(docs: DataFrame, most_docs: int = 100, least_words: int = 20) -> DataFrame:
    """Counts and a verdict for every document.

    One row for each input row: doc_id, n_words, word_chars, n_symbols,
    n_dup_lines (lines equal to an earlier one), n_repeat_words (words in
    repeated eight-word windows), base_failed (fewer than ``least_words`` words,
    or over 30% of them repeated), n_frequent_words (words in lines that more than
    ``most_docs`` different documents of the same source hold) and kept: not
    failed, and without the frequent lines at least ``least_words`` words and
    half of the document are left.

    Lines are compared in lower case with numbers alike.  Exact copies count as
    one document, so copying a document does not condemn it.  Missing texts
    count as empty and fail; a missing source is a source of its own.
    """
    scratch = Scratch(docs.sparkSession, "quality")
    rows = scratch.keep("rows", docs.select("doc_id", "text", F.col("source").cast("string")).mapInArrow(describe, PROFILE)
                        .withColumn("row", F.monotonically_increasing_id()))
    lines = (rows.select("row", "source", "content", F.explode("lines").alias("at"))
                 .select("row", "content", F.xxhash64("source", "at.line").alias("line"), "at.words"))
    # Written first, so that Spark can split a very common line over several tasks when joining.
    frequent = scratch.keep("frequent", lines.select("line", "content").distinct()
                                             .groupBy("line").count().where(F.col("count") > most_docs).select("line"))
    lost = lines.join(frequent, "line").groupBy("row").agg(F.sum("words").alias("n_frequent_words"))

    left = F.col("n_words") - F.col("n_frequent_words")
    failed = (F.col("n_words") < least_words) | (100 * F.col("n_repeat_words") > 30 * F.col("n_words"))
    return (rows.join(lost, "row", "left").fillna(0, ["n_frequent_words"])
                .select("doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
                        failed.alias("base_failed"), "n_frequent_words",
                        (~failed & (left >= least_words) & (2 * left >= F.col("n_words"))).alias("kept")))


def document_quality(spark: SparkSession, source: str) -> DataFrame:
    """Verdicts on the whole ``documents`` table in the folder ``source``."""
    return judge(spark.read.parquet(f"{source}/documents.parquet"))
