"""Columnar text helpers for code that runs on Arrow batches inside Spark tasks."""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

#: Bytes of text handled at once, which bounds a worker's memory; a longer text is handled alone.
BLOCK_BYTES = 8_000_000


def text_blocks(batches: Iterable[pa.RecordBatch], text_col: str = "text", size: int = BLOCK_BYTES) -> Iterator[pa.RecordBatch]:
    """The same rows in blocks of at most ``size`` bytes of text; missing text becomes empty text."""
    for batch in batches:
        at = batch.schema.get_field_index(text_col)
        batch = batch.set_column(at, text_col, pc.fill_null(batch.column(at), ""))
        ends = np.cumsum(np.asarray(pc.binary_length(batch.column(at)), dtype=np.int64))
        start = 0
        while start < batch.num_rows:
            done = ends[start - 1] if start else 0
            stop = max(start + 1, int(np.searchsorted(ends, done + size, side="right")))
            yield batch.slice(start, stop - start)
            start = stop


def split_words(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """All words of all texts in order, and where each text's words start (one more entry than texts).

    Words are runs of anything but the six ASCII white-space characters.
    """
    return _without_empty(pc.ascii_split_whitespace(texts))


def split_lines(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """All lines of all texts, split at line feeds, and where each text's lines start."""
    lines = pc.split_pattern(texts, "\n")
    return lines.flatten(), _starts(lines)


def _starts(lists: pa.ListArray) -> np.ndarray:
    offsets = np.asarray(lists.offsets, dtype=np.int64)
    return offsets - offsets[0]


def _without_empty(lists: pa.ListArray) -> tuple[pa.Array, np.ndarray]:
    values, starts = lists.flatten(), _starts(lists)
    full = pc.greater(pc.binary_length(values), 0)
    return values.filter(full), running(np.asarray(full))[starts]


def running(values: np.ndarray) -> np.ndarray:
    """Running sums with a leading zero."""
    out = np.zeros(len(values) + 1, dtype=np.int64)
    np.cumsum(values, out=out[1:])
    return out


def sum_between(values: np.ndarray, starts: np.ndarray) -> np.ndarray:
    """Sum of ``values`` in each stretch between consecutive ``starts``."""
    return np.diff(running(values)[starts])


def gather(values: np.ndarray, starts: np.ndarray, rows: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Lay the stretches numbered ``rows`` end to end; also where each of them starts."""
    lengths = np.diff(starts)[rows]
    ends = running(lengths)
    where = np.repeat(starts[:-1][rows] - ends[:-1], lengths) + np.arange(ends[-1])
    return values[where], ends


def mix(values: np.ndarray) -> np.ndarray:
    """Spread 64-bit numbers evenly over 64 bits (an invertible multiply-and-shift mix)."""
    x = values.astype(np.uint64, copy=True)
    for shift, factor in ((30, 0xBF58476D1CE4E5B9), (27, 0x94D049BB133111EB)):
        x ^= x >> np.uint64(shift)
        x *= np.uint64(factor)
    return x ^ (x >> np.uint64(31))


def string_hashes(values: pa.Array) -> np.ndarray:
    """A 64-bit hash of each string, the same in every task and session."""
    import xxhash

    digest = xxhash.xxh3_64_intdigest
    return np.fromiter((digest(v) for v in values.cast(pa.binary()).to_pylist()), np.uint64, len(values))
