"""Phrases whose words occur together far more often than apart.

Texts are cut into pieces at punctuation and line ends, and no phrase crosses a
cut.  Every task indexes its share of the pieces (an FM-index over word numbers)
and reads all short phrases from it with their counts; the counts are then summed
over the corpus.  A phrase can only be frequent if all shorter ones in it are.  One
pass for each length, pairs first, therefore counts phrases by hash and leaves out
those that hold a phrase known to be rare in the whole corpus.  Hashes only rule
out; what the last pass counts is the text of each phrase that is left.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from orderlens.llm.columns import BLOCK_BYTES, mix, running, split_lines, split_words, string_hashes, text_blocks
from orderlens.llm.scratch import Scratch

#: Bits of the table that marks the frequent phrases of a length: 16 MB.  More of them rule out more, but change no result.
BITS = 27
#: Bits of the table that one row of counts speaks of.
PART = 2 ** 15
#: A-Z in lower case; what ends a piece becomes a line feed.
FOLDED = bytes.maketrans(b"ABCDEFGHIJKLMNOPQRSTUVWXYZ.,;:!?\v\f\r", b"abcdefghijklmnopqrstuvwxyz" + b"\n" * 9)


class PhraseIndex:
    """An FM-index of numbered words, for phrases of up to ``depth`` words.

    ``words`` holds numbers from 1 on, and 0 after every piece.  The rows of the
    index are the places of the text, sorted by the next ``depth`` words.  The word
    before each place (the Burrows-Wheeler transform) leads from a row to that of the
    place before it, so that all phrases grow by a word on their left in one step.
    """

    def __init__(self, words: np.ndarray, depth: int):
        self.depth = depth
        ahead = np.append(words, np.zeros(depth, words.dtype))
        rows = np.arange(len(words))
        for offset in reversed(range(depth)):
            rows = rows[_in_order(ahead[rows + offset])]
        self.first = words[rows]
        #: For each row, the row of the place one word further on.
        self.next = _in_order(words[rows - 1])

    def phrases(self) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
        """For phrases of 1, 2, ... words: the first row of each, its count, and the phrase number of every row."""
        changes = np.diff(self.first, prepend=-1) != 0
        same_word = changes
        for _ in range(self.depth):
            number = np.cumsum(changes) - 1
            starts = np.flatnonzero(changes)
            yield starts, np.diff(starts, append=len(changes)), number
            changes = same_word | (np.diff(number[self.next], prepend=-1) != 0)

    def words_at(self, rows: np.ndarray, size: int) -> list[np.ndarray]:
        """The next ``size`` words from each of ``rows``."""
        found = []
        for _ in range(size):
            found.append(self.first[rows])
            rows = self.next[rows]
        return found


def _in_order(keys: np.ndarray) -> np.ndarray:
    """Places of ``keys`` in rising order, those of equal keys as they stand."""
    n = max(1, len(keys))
    return np.sort(keys.astype(np.int64) * n + np.arange(len(keys))) % n


def _pieces(texts: pa.Array) -> Iterator[pa.Array]:
    """The pieces of ``texts``, about ``BLOCK_BYTES`` at a time."""
    kind, (_, offsets, data) = texts.type, texts.buffers()
    folded = pa.py_buffer(data.to_pybytes().translate(FOLDED)) if data else data
    pieces, _ = split_lines(pa.Array.from_buffers(kind, len(texts), [None, offsets, folded], offset=texts.offset))
    block = running(np.asarray(pc.binary_length(pieces)))[:-1] // BLOCK_BYTES
    starts = np.append(np.flatnonzero(np.diff(block, prepend=-1)), len(pieces))
    for start, stop in zip(starts[:-1], starts[1:]):
        yield pieces.slice(start, stop - start)


def _numbered(pieces: pa.Array) -> tuple[np.ndarray, pa.Array]:
    """The words of all pieces as numbers from 1 on, with a 0 after each piece, and the words that they stand for."""
    words, starts = split_words(pieces)
    coded = words.dictionary_encode()
    ends = np.unique(starts)[1:]
    numbers = np.insert(np.asarray(coded.indices, dtype=np.int64) + 1, ends, 0)
    return numbers, coded.dictionary


def _shards(batches: Iterable[pa.RecordBatch]) -> Iterator[tuple[str, np.ndarray, pa.Array]]:
    """Language, numbered words and dictionary of each share of the text."""
    for block in text_blocks(batches):
        for lang in pc.unique(block["lang"]).to_pylist():
            for pieces in _pieces(block["text"].filter(pc.equal(block["lang"], lang))):
                numbers, words = _numbered(pieces)
                if len(words):
                    yield lang, numbers, words


def _slots(lang: str, words: pa.Array, phrases: list[np.ndarray], bits: int) -> np.ndarray:
    """Where phrases, given as the numbers of their first, second, ... words, stand in a table of ``2**bits``."""
    codes = string_hashes(pa.concat_arrays([pa.array([lang]), words]))
    code = codes[:1]
    for numbers in phrases:
        code = code * np.uint64(0x9E3779B97F4A7C15) + codes[numbers]
    return (mix(code) >> np.uint64(64 - bits)).astype(np.int64)


def _likely(index: PhraseIndex, lang: str, words: pa.Array, tables: list[np.ndarray], bits: int) -> Iterator[tuple[list[np.ndarray], np.ndarray]]:
    """Phrases of 2, 3, ... words whose shorter phrases, and they themselves where there is a table, are marked as frequent.

    Each phrase is given by the numbers of its words, with its count.
    """
    good = index.first > 0
    for size, (starts, counts, number) in enumerate(index.phrases(), 1):
        if size > 1:
            left = np.flatnonzero(good[starts] & good[index.next[starts]])
            phrases = index.words_at(starts[left], size)
            if size - 2 < len(tables):
                slots, table = _slots(lang, words, phrases, bits), tables[size - 2]
                marked = (table[slots >> 3] >> (slots & 7).astype(np.uint8)) & 1 == 1
                left, phrases = left[marked], [x[marked] for x in phrases]
            good = np.isin(np.arange(len(starts)), left, assume_unique=True)[number]
            yield phrases, counts[left]


def _binary(values: np.ndarray, starts: np.ndarray) -> pa.Array:
    """The bytes of each stretch of ``values`` from one of ``starts`` to the next."""
    offsets = (np.append(starts, len(values)) * values.itemsize).astype(np.int32)
    return pa.Array.from_buffers(pa.binary(), len(starts), [None, pa.py_buffer(offsets), pa.py_buffer(values.tobytes())])


def _count_slots(size: int, bits: int, tables: list[Broadcast]) -> Callable[[Iterable[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """Counts of phrases of ``size`` words (255 stands for more), packed into one row for each part of the table."""
    def count(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for lang, numbers, words in _shards(batches):
            *_, (phrases, counts) = _likely(PhraseIndex(numbers, size), lang, words, [x.value for x in tables], bits)
            slots, place = np.unique(_slots(lang, words, phrases, bits), return_inverse=True)
            n = np.minimum(np.bincount(place, counts, len(slots)), 255).astype(np.uint8)
            starts = np.flatnonzero(np.diff(slots // PART, prepend=-1))
            yield pa.record_batch({"part": slots[starts] // PART, "places": _binary((slots % PART).astype(np.uint16), starts), "counts": _binary(n, starts)})
    return count


def _mark_frequent(least: int) -> Callable[[Iterable[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """Sums the counts of each part and sets the bits of those that reach ``least``; holds a byte for each bit."""
    def mark(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums: dict[int, np.ndarray] = {}
        for batch in batches:
            for part, places, counts in zip(*(column.to_pylist() for column in batch.columns)):
                total, at = sums.setdefault(part, np.zeros(PART, np.uint8)), np.frombuffer(places, np.uint16)
                total[at] = np.minimum(total[at].astype(np.uint16) + np.frombuffer(counts, np.uint8), 255)
        for part, total in sums.items():
            yield pa.record_batch({"part": [part], "bits": [np.packbits(total >= min(least, 255), bitorder="little").tobytes()]})
    return mark


def _count_phrases(longest: int, bits: int, tables: list[Broadcast]) -> Callable[[Iterable[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """Counts of the likely phrases, of each word, and of all words (as phrase null).

    A word that stands in a phrase of one share of the text also counts where it stands alone in the others.
    """
    def count(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for lang, numbers, words in _shards(batches):
            often = np.bincount(numbers, minlength=len(words) + 1)[1:]
            found = [(pa.nulls(1, pa.string()), often.sum(keepdims=True)), (words, often)]
            for phrases, counts in _likely(PhraseIndex(numbers, longest), lang, words, [x.value for x in tables], bits):
                found.append((pc.binary_join_element_wise(*[words.take(pa.array(x - 1)) for x in phrases], " "), counts))
            for phrases, counts in found:
                yield pa.record_batch({"lang": pa.array([lang]).take(pa.array(np.zeros(len(counts), np.int64))),
                                       "phrase": phrases, "f": counts.astype(np.int64)})
    return count


def _marked(docs: DataFrame, size: int, least: int, bits: int, tables: list[Broadcast]) -> np.ndarray:
    """A table of ``2**bits`` bits, set for all phrases of ``size`` words that may occur ``least`` times or more."""
    counts = docs.mapInArrow(_count_slots(size, bits, tables), "part long, places binary, counts binary")
    table = np.zeros((2 ** bits // PART, PART // 8), np.uint8)
    for row in counts.repartition("part").mapInArrow(_mark_frequent(least), "part long, bits binary").collect():
        table[row["part"]] = np.frombuffer(row["bits"], np.uint8)
    return table.ravel()


def _first_words(phrase: str, n: Column) -> Column:
    return F.call_function("substring_index", F.col(phrase), F.lit(" "), n)


def find_phrases(docs: DataFrame, longest: int = 3, least: int = 10, top: int = 2000, covered: int = 50, bits: int = BITS) -> DataFrame:
    """The ``top`` phrases of 2 to ``longest`` words of each language, by how firmly they hold together.

    ``docs`` has text and lang.  A phrase that occurs a times is cut where it holds
    least firmly, into parts that occur l and r times; its score is a * a / (l * r)
    in millionths, rounded down.  Phrases that occur fewer than ``least`` times are
    left out, and those of which ``covered`` percent or more lie inside one and the
    same longer phrase.  Returns lang, rank, phrase, a, l, r, n (all words of the
    language) and score.  Equal scores rank by a, then by the phrase.

    Missing, empty and blank texts count as without words, and a missing language as
    ``und``.  Repeated rows count each time.  An empty table gives no rows.
    """
    spark, scratch = docs.sparkSession, Scratch(docs.sparkSession, "phrases")
    docs = docs.select("text", F.coalesce("lang", F.lit("und")).alias("lang"))
    tables: list[Broadcast] = []
    for size in range(2, longest + 1):
        tables.append(spark.sparkContext.broadcast(_marked(docs, size, least, bits, tables)))
    counts = docs.mapInArrow(_count_phrases(longest, bits, tables), "lang string, phrase string, f long")
    counts = scratch.keep("counts", counts.groupBy("lang", "phrase").agg(F.sum("f").alias("f")).where((F.col("f") >= least) | F.col("phrase").isNull()))
    for table in tables:
        table.unpersist()

    size = F.size(F.split("phrase", " "))
    candidates = counts.where("instr(phrase, ' ') > 0").withColumnRenamed("f", "a")
    inner = F.array(_first_words("phrase", size - 1), F.expr("substr(phrase, instr(phrase, ' ') + 1)"))
    longer = (candidates.where(size > 2).select("lang", "a", F.explode(inner).alias("phrase"))
                        .groupBy("lang", "phrase").agg(F.max("a").alias("longer")))
    candidates = (candidates.join(longer, ["lang", "phrase"], "left")
                            .where(F.col("longer").isNull() | (100 * F.col("longer") < covered * F.col("a"))).drop("longer"))

    cuts = candidates.withColumn("k", F.explode(F.sequence(F.lit(1), size - 1))).withColumn("head", _first_words("phrase", F.col("k")))
    cuts = cuts.withColumn("tail", F.expr("substr(phrase, length(head) + 2)"))
    cuts = (cuts.join(counts.select("lang", F.col("phrase").alias("head"), F.col("f").alias("l")), ["lang", "head"])
                .join(counts.select("lang", F.col("phrase").alias("tail"), F.col("f").alias("r")), ["lang", "tail"]))
    exact = {c: F.col(c).cast("decimal(38,0)") for c in "alr"}
    score = F.call_function("div", F.lit(1_000_000).cast("decimal(38,0)") * exact["a"] * exact["a"], exact["l"] * exact["r"])
    weakest = cuts.groupBy("lang", "phrase", "a").agg(F.min(F.struct(score.alias("score"), "k", "l", "r")).alias("cut"))
    best = Window.partitionBy("lang").orderBy(F.desc("score"), F.desc("a"), "phrase")
    ranked = weakest.select("lang", "phrase", "a", "cut.*").withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= top)
    words = counts.where("phrase is null").select("lang", F.col("f").alias("n"))
    return ranked.join(words, "lang").select("lang", "rank", "phrase", "a", "l", "r", "n", "score")


def corpus_phrases(spark: SparkSession, source: str) -> DataFrame:
    """The 2,000 firmest phrases of each language in the whole ``documents`` table in ``source``."""
    return find_phrases(spark.read.parquet(f"{source}/documents.parquet"))
