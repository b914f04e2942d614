"""Packing documents into fixed-length training sequences.

Harmonic packing: a piece of length in (capacity / (k + 1), capacity / k] is of
class k, and each sequence of class k takes exactly k such pieces.  No task
needs to know what another one packs, so nothing is shuffled, sorted or
gathered, and a lost task is simply packed again.

Documents may be cut, so whatever would leave more than ``MOST_PADDING`` of a
class's sequences empty is first cut down to the largest length that fills the
next class.  What is left in unfilled sequences when a task ends is laid end to
end, which leaves at most one short sequence a task.
"""

from __future__ import annotations

import zlib
from collections import defaultdict
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession

from orderlens.llm.columns import gather, split_words, text_blocks
from orderlens.llm.pieces import default_vocabulary, piece_table

#: Share of a sequence that may stay empty before a piece is cut instead.
MOST_PADDING = 0.02
SCHEMA = ("doc_id long, start long, length long, ids_crc32 long, doc_tokens long, sequence_id long, offset long")


def piece_lengths(tokens: int, capacity: int) -> Iterator[tuple[int, int]]:
    """Cut ``tokens`` into (class, length) pieces; a class k piece fits k times into ``capacity``."""
    while tokens:
        k = max(1, capacity // tokens)
        if tokens > capacity:
            length = capacity
        elif capacity - k * tokens <= MOST_PADDING * capacity:
            length = tokens
        else:
            k += 1
            length = capacity // k
        yield k, length
        tokens -= length


class Packer:
    """Sequences of one task, each handed out when it is full."""

    def __init__(self, capacity: int, first_id: int):
        self.capacity, self.next_id = capacity, first_id
        self.waiting: dict[int, list[tuple]] = defaultdict(list)

    def add(self, doc_id: int | None, ids: np.ndarray) -> Iterator[tuple]:
        start = 0
        for k, length in piece_lengths(len(ids), self.capacity):
            group = self.waiting[k]
            group.append((doc_id, start, ids[start:start + length] if k == 1 else ids[start:start + length].copy(), len(ids)))
            start += length
            if len(group) == k:
                yield from self._sequence(group)
                group.clear()

    def finish(self) -> Iterator[tuple]:
        """Lay the pieces of unfilled sequences end to end, cutting where a sequence is full."""
        group, room = [], self.capacity
        for doc_id, start, ids, total in (piece for k in sorted(self.waiting) for piece in self.waiting[k]):
            while len(ids):
                group.append((doc_id, start, ids[:room], total))
                start, ids, room = start + len(group[-1][2]), ids[room:], room - len(group[-1][2])
                if not room:
                    yield from self._sequence(group)
                    group, room = [], self.capacity
        if group:
            yield from self._sequence(group)
        self.waiting.clear()

    def _sequence(self, group: list[tuple]) -> Iterator[tuple]:
        offset = 0
        for doc_id, start, ids, total in group:
            yield doc_id, start, len(ids), zlib.crc32(ids.tobytes()), total, self.next_id, offset
            offset += len(ids)
        self.next_id += 1


def pack(docs: DataFrame, vocabulary: str | None = None, capacity: int = 2048, end_id: int = 1) -> DataFrame:
    """Where every piece of every document lies in the packed sequences.

    A document's token ids are those of its text followed by ``end_id``, so a
    missing or empty text still packs one token.  Repeated rows are packed each
    for itself.  One row for each piece: doc_id, start (ids of the document
    before it), length, ids_crc32 (of its ids as little-endian 32-bit numbers),
    doc_tokens (ids of the whole document), sequence_id and offset in that
    sequence.  Offsets have no gaps; the end of a sequence may be padding.
    """
    path = vocabulary or default_vocabulary()

    def pack_task(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        packer = Packer(capacity, TaskContext.get().partitionId() << 40)
        for block in text_blocks(batches):
            words, starts = split_words(block["text"])
            distinct = words.dictionary_encode()
            ids, ends = gather(*piece_table(path).word_ids(distinct.dictionary), np.asarray(distinct.indices))
            at = ends[starts]
            rows = [row for i, doc_id in enumerate(block["doc_id"].to_pylist())
                    for row in packer.add(doc_id, np.append(ids[at[i]:at[i + 1]], end_id).astype("<u4"))]
            yield _batch(rows)
        yield _batch(list(packer.finish()))

    return docs.select("doc_id", "text").mapInArrow(pack_task, SCHEMA)


def _batch(rows: list[tuple]) -> pa.RecordBatch:
    names = [column.split()[0] for column in SCHEMA.split(", ")]
    columns = zip(*rows) if rows else [[]] * len(names)
    return pa.record_batch([pa.array(column, pa.int64()) for column in columns], names=names)


def packed_documents(spark: SparkSession, source: str) -> DataFrame:
    """The whole ``documents`` table in the folder ``source``, packed into sequences of 2,048 tokens."""
    return pack(spark.read.parquet(f"{source}/documents.parquet"))
