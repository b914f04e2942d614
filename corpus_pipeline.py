"""From raw documents to packed training sequences, in five stages.

Each stage takes (spark, docs, source) and returns the documents that it keeps,
with the columns of ``docs``; the last one returns the packed pieces.  Stages are
written as Parquet and read again, so a stopped run loses one stage at most.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from orderlens.llm import languages, near_duplicates, packing, personal_data, repeated_lines
from orderlens.llm.scratch import Scratch


def _measured(docs: DataFrame) -> DataFrame:
    return docs.withColumn("n_chars", F.length("text").cast("long"))


def known_language(spark: SparkSession, docs: DataFrame, source: str) -> DataFrame:
    """Documents whose language is certain enough; empty ones and those without letters go."""
    return languages.accepted_documents(docs)


def new_lines(spark: SparkSession, docs: DataFrame, source: str) -> DataFrame:
    """Documents without the passages that occur earlier; those of which no word is left go."""
    cut = repeated_lines.remove_repeated_lines(docs)
    return _measured(cut.where(r"n_removed_lines = 0 or text rlike '[^ \\t-\\r]'").select(*docs.columns))


def one_of_each(spark: SparkSession, docs: DataFrame, source: str) -> DataFrame:
    """One document of each group of near-duplicates."""
    return near_duplicates.without_near_duplicates(docs)


def without_personal_data(spark: SparkSession, docs: DataFrame, source: str) -> DataFrame:
    """All documents, with personal data replaced by its kind."""
    return _measured(personal_data.redact(docs))


def packed(spark: SparkSession, docs: DataFrame, source: str) -> DataFrame:
    """Where each piece of each document lies in the training sequences."""
    return packing.pack(docs)


STAGES = [
    ("language", known_language),
    ("repeated lines", new_lines),
    ("near-duplicates", one_of_each),
    ("personal data", without_personal_data),
    ("packing", packed),
]


def run(spark: SparkSession, source: str) -> DataFrame:
    """All stages over the ``documents`` table in the folder ``source``."""
    scratch = Scratch(spark, "corpus_pipeline")
    docs = spark.read.parquet(f"{source}/documents.parquet")
    for number, (_, stage) in enumerate(STAGES, 1):
        docs = scratch.keep(f"stage-{number}", stage(spark, docs, source))
    return docs
