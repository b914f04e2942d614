"""Hard negatives: vectors of another label that score almost as high as an anchor's own kind.

Scores are inner products of whole numbers and have to be exact.  They are computed in
a residue number system: both matrices are reduced modulo several small primes, each
pair of residue matrices is multiplied in float32 (fast, and exact for numbers this
small), and the signed score is put together again by the Chinese remainder theorem.

Anchors are compared with all rows in blocks.  A first pass finds the best rows of an
anchor's own label, a second one the best rows of other labels in the window of scores
that each of those opens.  Every block keeps only its few best rows for an anchor.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from orderlens.llm.scratch import Scratch

#: Rows and anchors of one block, and anchors that are multiplied at once; they bound the memory of a task.
ROWS, ANCHORS, TILE = 16_384, 4_096, 128
#: Whole numbers up to this size are exact in float32.
EXACT = 2 ** 24


def small_primes(width: int, bound: int) -> list[int]:
    """Odd primes, largest first, for exact scores of up to ``bound`` between rows of ``width`` numbers.

    Residues lie between -p/2 and p/2, so that their inner products stay within float32.
    """
    found, product = [], 1
    p = min(4095, 2 * int((EXACT / max(1, width)) ** 0.5) + 1) | 1
    while product <= 2 * bound and p > 2:
        if all(p % q for q in range(3, int(p ** 0.5) + 1, 2)):
            found.append(p)
            product *= p
        p -= 2
    return found


def _balanced(values: np.ndarray, p: int) -> np.ndarray:
    """Residues of ``values`` between -p/2 and p/2."""
    rest = np.mod(values, p)
    return rest - p * (rest > p // 2)


class Residues:
    """Rows of whole numbers, reduced modulo each of ``primes``."""

    def __init__(self, rows: np.ndarray, primes: list[int]):
        self.primes, self.parts = primes, [_balanced(rows, p).astype(np.float32) for p in primes]

    def products(self, other: Residues, which: slice) -> np.ndarray:
        """Exact inner products of all rows with those of ``other`` that ``which`` picks.

        The digits of each score in the mixed base of the primes are balanced around
        zero, so that their weighted sum is the signed score itself.
        """
        score, digits, weight = 0, [], 1
        for i, p in enumerate(self.primes):
            digit = _balanced((self.parts[i] @ other.parts[i][which].T).astype(np.int64), p)
            for q, earlier in zip(self.primes, digits):
                digit = _balanced((digit - earlier) * pow(q, -1, p), p)
            digits.append(digit)
            score = score + digit * weight
            weight *= p
        return score


def _matrix(vectors: pa.ChunkedArray, width: int) -> np.ndarray:
    lists = vectors.combine_chunks()
    out = np.zeros((len(lists), width), np.int64)
    lengths = np.diff(np.asarray(lists.offsets, dtype=np.int64))
    out[np.arange(width) < lengths[:, None]] = np.asarray(lists.flatten())
    return out


def _best(rows: np.ndarray, scores: np.ndarray, ids: np.ndarray, k: int) -> np.ndarray:
    """The ``k`` of ``rows`` with the highest scores, equal ones by id."""
    if len(rows) > k:
        rows = rows[scores[rows] >= np.partition(scores[rows], -k)[-k]]
    return rows[np.lexsort((ids[rows], -scores[rows]))[:k]]


def _compare(width: int, bound: int, pick: Callable[..., Iterator[tuple]], names: list[str]) -> Callable[[pa.Table, pa.Table], pa.Table]:
    """Scores between a block of rows and a block of anchors; ``pick`` says which of them each anchor keeps."""
    def compare(rows: pa.Table, anchors: pa.Table) -> pa.Table:
        ids, labels, found = np.asarray(rows["vec_id"]), np.asarray(rows["label"]), []
        if len(ids) and anchors.num_rows:
            primes = small_primes(width, bound)
            own, asked = Residues(_matrix(rows["vector"], width), primes), Residues(_matrix(anchors["vector"], width), primes)
            about = anchors.drop_columns(["vector"]).to_pylist()
            for start in range(0, len(about), TILE):
                scores = np.ascontiguousarray(own.products(asked, slice(start, start + TILE)).T)
                for anchor, row in zip(about[start:start + TILE], scores):
                    found += pick(anchor, ids, labels, row)
        return pa.table([pa.array(x, pa.int64()) for x in zip(*found)] or [pa.array([], pa.int64())] * len(names), names=names)
    return compare


def _positives(k: int) -> Callable[..., Iterator[tuple]]:
    def pick(anchor: dict, ids: np.ndarray, labels: np.ndarray, scores: np.ndarray) -> Iterator[tuple]:
        for i in _best(np.flatnonzero((labels == anchor["label"]) & (ids != anchor["vec_id"])), scores, ids, k):
            yield anchor["vec_id"], ids[i], scores[i]
    return pick


def _negatives(k: int, low: int, high: int) -> Callable[..., Iterator[tuple]]:
    """Best rows of another label that score ``low`` to ``high`` percent of each positive."""
    def pick(anchor: dict, ids: np.ndarray, labels: np.ndarray, scores: np.ndarray) -> Iterator[tuple]:
        windows = [(-(-low * p["score"] // 100), high * p["score"] // 100, p["place"]) for p in anchor["positives"]]
        others = np.flatnonzero((labels != anchor["label"]) & (scores >= min(x[0] for x in windows)) & (scores <= max(x[1] for x in windows)))
        for least, most, place in windows:
            inside = others[(scores[others] >= least) & (scores[others] <= most)]
            for i in _best(inside, scores, ids, k):
                yield anchor["vec_id"], place, ids[i], scores[i]
    return pick


def mine_negatives(vectors: DataFrame, asked: Column, positives: int = 5, negatives: int = 3, low: int = 50, high: int = 95, scale: int = 256) -> DataFrame:
    """For every anchor and each of its best positives, the hardest negatives that are not too close.

    ``vectors`` has vec_id, embedding and label; ``asked`` selects the anchors.  Works on
    the whole numbers floor(scale * component).  An anchor's positives are the rows of
    its label with the highest inner products; a negative has another label and scores
    ``low`` to ``high`` percent of the positive.  Returns anchor_id, positive_id, rank
    (from 1), negative_id, positive_score and negative_score; equal scores rank by id.

    Rows without an id or label take no part, nor do vectors that are missing or hold a
    missing or non-finite component.  Shorter vectors count as filled up with zeros.  An
    anchor is not compared with rows of its own id.  Repeated rows each count; a repeated
    anchor is answered once.  Anchors without positives or negatives give no rows.
    Scores must fit 64 bits.
    """
    scratch = Scratch(vectors.sparkSession, "hard_negatives")
    number = F.transform("embedding", lambda x: F.floor(F.lit(float(scale)) * x.cast("double")).cast("long"))
    sound = F.forall("embedding", lambda x: x.isNotNull() & (F.abs(x) < float("inf")))
    usable = vectors.where(F.col("vec_id").isNotNull() & F.col("label").isNotNull() & sound).select(
        F.col("vec_id").cast("long").alias("vec_id"), F.col("label").cast("long").alias("label"), number.alias("vector"))
    squares = F.aggregate("vector", F.lit(0.0), lambda total, x: total + x.cast("double") * x)
    usable = scratch.keep("vectors", usable.withColumn("square", squares))
    anchors = usable.where(asked).groupBy("vec_id").agg(F.min(F.struct("label", "vector")).alias("x"))
    anchors = scratch.keep("anchors", anchors.select("vec_id", "x.*"))
    n, width, square, n_anchors = usable.agg(F.count("*"), F.max(F.size("vector")), F.max("square"), F.count_if(asked)).first()
    width, bound = width or 1, int(min(square or 0, 2.0 ** 63) * 1.001) + 1
    blocks, parts = -(-n // ROWS) or 1, -(-n_anchors // ANCHORS) or 1

    def all_of(numbers: int) -> Column:
        return F.explode(F.sequence(F.lit(0), F.lit(numbers - 1)))

    def dealt(numbers: int) -> Column:
        return F.pmod(F.xxhash64("vec_id"), F.lit(numbers)).cast("int")

    def search(anchors: DataFrame, pick: Callable[..., Iterator[tuple]], names: list[str]) -> DataFrame:
        rows = usable.drop("square").withColumn("block", dealt(blocks)).withColumn("part", all_of(parts))
        anchors = anchors.withColumn("part", dealt(parts)).withColumn("block", all_of(blocks))
        return (rows.groupBy("block", "part").cogroup(anchors.groupBy("block", "part"))
                    .applyInArrow(_compare(width, bound, pick, names), ", ".join(f"{name} long" for name in names)))

    best = Window.partitionBy("anchor_id").orderBy(F.desc("positive_score"), "positive_id")
    near = search(anchors, _positives(positives), ["anchor_id", "positive_id", "positive_score"])
    near = scratch.keep("positives", near.withColumn("place", F.row_number().over(best).cast("long")).where(F.col("place") <= positives))
    windows = near.groupBy(F.col("anchor_id").alias("vec_id")).agg(F.collect_list(F.struct("place", F.col("positive_score").alias("score"))).alias("positives"))

    best = Window.partitionBy("anchor_id", "place").orderBy(F.desc("negative_score"), "negative_id")
    hard = search(anchors.join(windows, "vec_id"), _negatives(negatives, low, high), ["anchor_id", "place", "negative_id", "negative_score"])
    hard = hard.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= negatives)
    return hard.join(near, ["anchor_id", "place"]).select("anchor_id", "positive_id", "rank", "negative_id", "positive_score", "negative_score")
