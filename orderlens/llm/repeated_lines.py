"""Removing passages that earlier documents, or earlier lines, already hold.

Texts are made of units: lines, and the sentences of long lines.  Every three
consecutive units are hashed as one window, and so are a long line and a whole text
of fewer units.  A window found more than once in the corpus stays where it occurs
first, and the units that any later occurrence covers are removed; windows that
overlap merge into longer passages.  A single short line in common is not enough to
lose anything, and the text of every removed unit remains at an earlier place.

The list of cuts grows with the corpus, so it is joined by sorting, never broadcast.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from orderlens.llm.columns import mix, running, split_lines, split_words, string_hashes, text_blocks
from orderlens.llm.scratch import Scratch

#: Units in a window, and words in a line that is long.
SIZE, LONG = 3, 50
#: The end of a sentence and the first character of the next one.
SENTENCE = r"([.!?…][\"'”’)\]]*[ \t]+|[。！？])([^ \t])"


def split_units(texts: pa.Array) -> tuple[pa.Array, np.ndarray, np.ndarray, pa.Array, np.ndarray]:
    """All units of all texts, where each line's units and each text's lines start, the lines, and which are long."""
    lines, starts = split_lines(texts)
    long = np.diff(split_words(lines)[1]) >= LONG
    mask = pa.array(long)
    marked = pc.replace_with_mask(lines, mask, pc.replace_substring_regex(lines.filter(mask), SENTENCE, "\\1\n\\2"))
    units, unit_starts = split_lines(marked)
    return units, unit_starts, starts, lines, long


def window_hashes(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Where the windows with a word start in each text, how many units they have, and their hashes."""
    for block in text_blocks(batches):
        units, unit_starts, line_starts, lines, long = split_units(block["text"])
        starts, per_line = unit_starts[line_starts], np.diff(unit_starts)
        words = np.diff(split_words(units)[1])
        inside = pa.array(np.repeat(long, per_line))
        coded = pc.replace_with_mask(units, inside, pc.ascii_rtrim_whitespace(units.filter(inside))).dictionary_encode()
        codes = mix(string_hashes(coded.dictionary))[np.asarray(coded.indices)]
        n = max(0, len(codes) - SIZE + 1)
        window, filled = np.zeros(n, np.uint64), np.zeros(n, np.int64)
        for i in range(SIZE):
            window = window * np.uint64(0x9E3779B97F4A7C15) + codes[i:n + i]
            filled += words[i:n + i]
        text = np.repeat(np.arange(len(starts) - 1), np.diff(starts))
        full = np.flatnonzero((text[:n] == text[SIZE - 1:][:n]) & (filled > 0))
        line = np.flatnonzero(long & (per_line < SIZE))
        short = np.flatnonzero((np.diff(starts) < SIZE) & (running(words)[starts[1:]] > running(words)[starts[:-1]]))
        whole = lambda values, rows, kind: string_hashes(values.take(pa.array(rows))) + np.uint64(kind)
        first = np.concatenate([full, unit_starts[line], starts[short]])
        size = np.concatenate([np.full(len(full), SIZE), per_line[line], np.diff(starts)[short]])
        found = mix(np.concatenate([window[full], whole(lines, line, 1), whole(block["text"], short, 2)]))
        order = np.argsort(first, kind="stable")
        owner = text[first[order]]
        windows = pa.StructArray.from_arrays([pa.array(found[order].view(np.int64)), pa.array(first[order] - starts[owner], pa.int32()),
                                              pa.array(size[order], pa.int32())], ["window", "unit", "size"])
        ends = running(np.bincount(owner, minlength=len(starts) - 1))
        yield pa.record_batch({"doc_id": block["doc_id"], "content": block["content"],
                               "at": pa.ListArray.from_arrays(pa.array(ends, pa.int32()), windows)})


def _without(text: str, gone: set[int]) -> tuple[str, int]:
    """``text`` without the units numbered ``gone``, and how many of its lines lost any."""
    units, starts, *_ = split_units(pa.array([text]))
    units, left, touched = units.to_pylist(), [], 0
    for a, b in zip(starts[:-1].tolist(), starts[1:].tolist()):
        kept = [units[i] for i in range(a, b) if i not in gone]
        touched += len(kept) < b - a
        if kept:
            left.append("".join(kept))
    return "\n".join(left), touched


def _cut(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        texts, removed = batch["text"].to_pylist(), []
        for i, cuts in enumerate(batch.columns[-1].to_pylist()):
            lines = 0
            if cuts:
                texts[i], lines = _without(texts[i], {x["unit"] + k for x in cuts for k in range(x["size"])})
            removed.append(lines)
        batch = batch.set_column(batch.schema.get_field_index("text"), "text", pa.array(texts, pa.string()))
        yield batch.select(batch.schema.names[:-1]).append_column("n_removed_lines", pa.array(removed, pa.int64()))


def remove_repeated_lines(docs: DataFrame) -> DataFrame:
    """The same rows with repeated passages cut from ``text``, and n_removed_lines,
    the number of lines that lost all or some of their sentences.

    Documents are ordered by doc_id, those without one first, and then by a hash
    of their text.  Rows with both the same are one document and are cut alike.
    Missing and empty texts stay as they are; a text of which nothing new is left becomes empty.  Other columns are
    kept, but for earlier ones named n_removed_lines.
    """
    scratch = Scratch(docs.sparkSession, "repeated_lines")
    docs = docs.drop("n_removed_lines")
    content = F.xxhash64("text")
    windows = (docs.select("doc_id", "text", content.alias("content"))
                   .mapInArrow(window_hashes, "doc_id long, content long, at array<struct<window: long, unit: int, size: int>>")
                   .select("doc_id", "content", F.explode("at").alias("at")).select("doc_id", "content", "at.*"))
    windows = scratch.keep("windows", windows)
    place = F.struct("doc_id", "content", "unit")
    # Written first: between two written tables Spark splits a window that very many documents share over several tasks.
    firsts = scratch.keep("firsts", windows.groupBy("window").agg(F.min(place).alias("first"), F.count("*").alias("n"))
                                           .where("n > 1").select("window", "first"))
    later = windows.join(firsts, "window").where(place != F.col("first"))
    cuts = scratch.keep("cuts", later.groupBy("doc_id", "content").agg(F.collect_list(F.struct("unit", "size")).alias("cuts")))
    cuts = cuts.select(F.col("doc_id").alias("cut_id"), F.col("content").alias("cut_content"), "cuts")
    same = F.col("docs.doc_id").eqNullSafe(F.col("found.cut_id")) & (F.xxhash64("docs.text") == F.col("found.cut_content"))
    found = docs.alias("docs").join(cuts.hint("merge").alias("found"), same, "left")
    last = max(["cuts", *docs.columns], key=len) + "_"
    schema = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in docs.schema)
    return found.select("docs.*", F.col("found.cuts").alias(last)).mapInArrow(_cut, f"{schema}, n_removed_lines long")


def documents_without_repeats(spark: SparkSession, source: str) -> DataFrame:
    """The whole ``documents`` table in ``source`` without passages that occur earlier in it."""
    return remove_repeated_lines(spark.read.parquet(f"{source}/documents.parquet"))
