"""Exact search for the vectors with the highest inner products.

Vectors are sorted by length into blocks, longest first, and searched block by
block for blocks of queries.  The first block gives each query a score that its
results must reach.  Blocks whose longest vector cannot reach it are never sent to
the query.  In the others a vector is passed over when its own length cannot reach it, or when the inner product over the leading directions of a
singular value decomposition, plus the product of the lengths of the rest
(Cauchy-Schwarz), stays below it.  Only the vectors that remain are multiplied
out, so the result is exact.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from orderlens.llm.scratch import Scratch

#: Vectors and queries of one block, which bound the memory of a task.
VECTORS, QUERIES = 16_384, 4_096
#: Vectors that the rotation is fitted to; it only decides how early a vector is passed over.
SAMPLE = 4_096
FOUND = "query_id long, vec_id long, score long"


def whole_vectors(batches: Iterable[pa.RecordBatch], scale: int) -> Iterator[pa.RecordBatch]:
    """Components times ``scale`` rounded down, with the vector's length; unusable vectors are left out."""
    for batch in batches:
        ids, rows, lengths = [], [], []
        for vec_id, values in zip(batch["vec_id"].to_pylist(), batch["embedding"].to_pylist()):
            if values is not None and None not in values:
                row = np.floor(scale * np.asarray(values, np.float64))
                if np.isfinite(row).all():
                    ids.append(vec_id), rows.append(row), lengths.append(float(np.sqrt(row @ row)))
        yield pa.record_batch([pa.array(ids, pa.int64()), pa.array(rows, pa.list_(pa.float64())), pa.array(lengths, pa.float64())],
                              names=["vec_id", "vector", "length"])


def _matrix(rows: pd.Series, width: int) -> np.ndarray:
    out = np.zeros((len(rows), width))
    for i, row in enumerate(rows):
        out[i, :len(row)] = row
    return out


def _best(query: int, ids: np.ndarray, scores: np.ndarray, k: int) -> Iterator[tuple[int, int, int]]:
    if len(scores) > k:
        near = scores >= np.partition(scores, -k)[-k]
        ids, scores = ids[near], scores[near]
    for i in np.lexsort((ids, -scores))[:k]:
        yield query, int(ids[i]), int(scores[i])


def searcher(rotation: np.ndarray, k: int) -> Callable[[pd.DataFrame, pd.DataFrame], pd.DataFrame]:
    """Search of one block of vectors for one block of queries with the columns vec_id, vector, length and least."""
    width, lead = len(rotation), max(1, len(rotation) // 4)

    def search(vectors: pd.DataFrame, queries: pd.DataFrame) -> pd.DataFrame:
        vectors = vectors.sort_values("length", ascending=False)
        ids, lengths, v = vectors["vec_id"].to_numpy(), vectors["length"].to_numpy(), _matrix(vectors["vector"], width)
        turned = v @ rotation
        rest = np.sqrt((turned[:, lead:] ** 2).sum(1))
        found: list[tuple[int, int, int]] = []
        for query, vector, length, least in queries[["vec_id", "vector", "length", "least"]].itertuples(index=False):
            q = _matrix([vector], width)[0]
            slack = 1e-6 + 1e-9 * length * (lengths[0] if len(lengths) else 0)
            n = int(np.searchsorted(-lengths * length, slack - least, side="right"))
            turn = q @ rotation
            bound = turned[:n, :lead] @ turn[:lead] + rest[:n] * np.sqrt((turn[lead:] ** 2).sum())
            at = np.flatnonzero((bound >= least - slack) & (ids[:n] != query))
            scores = v[at] @ q
            found += _best(query, ids[at], scores, k)
        return pd.DataFrame(found, columns=["query_id", "vec_id", "score"], dtype="int64")
    return search


def top_inner_products(vectors: DataFrame, asked: Column, k: int = 20, scale: int = 64) -> DataFrame:
    """The ``k`` vectors with the highest inner products for every vector that ``asked`` selects.

    Works on the whole numbers floor(scale * component) of the columns vec_id and
    embedding.  Returns query_id, rank (from 1), vec_id and score; equal scores
    rank by vec_id.  Vectors that are missing or hold a missing or non-finite
    component take no part, nor do vectors without a vec_id.  A query is not
    compared with rows of its own vec_id; repeated rows each take a rank, and a
    repeated query is answered once.  Shorter vectors count as filled up with
    zeros.  Fewer than ``k`` candidates give fewer rows.  Scores are exact up to 2**53.
    """
    scratch = Scratch(vectors.sparkSession, "top_products")
    usable = vectors.where("vec_id is not null").select("vec_id", "embedding").mapInArrow(
        lambda batches: whole_vectors(batches, scale), "vec_id long, vector array<double>, length double")
    usable = scratch.keep("vectors", usable)
    n, width = usable.agg(F.count("*"), F.max(F.size("vector"))).first()
    sample = usable.select("vector").limit(SAMPLE).toPandas()["vector"]
    rotation = np.linalg.svd(_matrix(sample, width or 1), full_matrices=True)[2].T if n and width else np.eye(1)

    blocks = -(-n // VECTORS) or 1
    sorted_blocks = scratch.keep("blocks", usable.repartitionByRange(blocks, F.desc("length"), "vec_id").withColumn("block", F.spark_partition_id()))
    queries = usable.where(asked).dropDuplicates(["vec_id"])
    parts = -(-queries.count() // QUERIES) or 1
    queries = scratch.keep("queries", queries.withColumn("part", F.pmod(F.xxhash64("vec_id"), F.lit(parts)).cast("int")))

    def search(candidates: DataFrame, queries: DataFrame) -> DataFrame:
        return candidates.groupBy("block", "part").cogroup(queries.groupBy("block", "part")).applyInPandas(searcher(rotation, k), FOUND)

    lowest = F.lit(float("-inf"))
    longest = sorted_blocks.where("block = 0").withColumn("part", F.explode(F.sequence(F.lit(0), F.lit(parts - 1))))
    first = scratch.keep("first", search(longest, queries.withColumns({"block": F.lit(0), "least": lowest})))
    reached = (first.groupBy(F.col("query_id").alias("vec_id")).agg(F.min("score").cast("double").alias("least"), F.count("*").alias("n"))
                    .where(F.col("n") >= k).select("vec_id", "least"))
    queries = with_last_block(queries.drop("part").join(reached, "vec_id", "left").withColumn("least", F.coalesce("least", lowest)), sorted_blocks)
    # Queries that need equally many blocks share a part, so that a block is copied to few parts.
    queries = scratch.keep("reached", queries.repartitionByRange(parts, "last_block", "vec_id").withColumn("part", F.spark_partition_id()))

    needs = queries.groupBy("part").agg(F.max("last_block").alias("last_block"))
    needs = needs.select(F.collect_list(F.struct("part", "last_block"))).scalar()
    needed = F.filter("needs", lambda need: need["last_block"] >= F.col("block"))
    rest = (sorted_blocks.where("block > 0").withColumn("needs", needs)
                         .withColumn("part", F.explode(F.transform(needed, lambda need: need["part"]))).drop("needs"))
    asked_of = queries.where("last_block > 0").withColumn("block", F.explode(F.sequence(F.lit(1), F.col("last_block"))))
    best = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return (first.union(search(rest, asked_of)).withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= k)
                 .select("query_id", "rank", "vec_id", "score"))


def with_last_block(queries: DataFrame, blocks: DataFrame) -> DataFrame:
    """Queries with the number of the last block whose longest vector can still reach the score ``least``.

    Blocks are numbered by falling length, so none behind it has to be searched.  One
    number for each block goes to the tasks.
    """
    tops = blocks.groupBy("block").agg(F.max("length").alias("top")).select(F.collect_list(F.struct("block", "top"))).scalar()
    reaching = F.filter("tops", lambda b: b["top"] * F.col("length") * (1 + 1e-9) + 1e-6 >= F.col("least"))
    last = F.coalesce(F.array_max(F.transform(reaching, lambda b: b["block"])), F.lit(0))
    return queries.withColumn("tops", tops).withColumn("last_block", last).drop("tops")


def nearest_embeddings(spark: SparkSession, source: str) -> DataFrame:
    """The 20 best matches in the whole ``embeddings`` table for every twentieth of its vectors."""
    return top_inner_products(spark.read.parquet(f"{source}/embeddings.parquet"), F.col("vec_id") % 20 == 0)
