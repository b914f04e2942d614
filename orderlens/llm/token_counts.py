"""Token counts of documents, without making their token ids.

Every task lists the distinct words of a block of documents, counts the tokens
of each distinct pre-token once, joins these counts to the words of each
document and sums.  No row leaves its task, so there is nothing to shuffle and
a lost executor costs only its running tasks.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession

from orderlens.llm.columns import split_words, sum_between, text_blocks
from orderlens.llm.pieces import default_vocabulary, piece_table


def count_tokens(docs: DataFrame, vocabulary: str | None = None, limit: int = 2048) -> DataFrame:
    """Size of every document: doc_id, n_bytes, n_tokens, over_limit (more than ``limit`` tokens).

    One row for each input row, repeated rows and missing ids included.  Missing
    and empty texts have no bytes and no tokens.  Other columns are ignored.
    Strings that the vocabulary declares as special count as it reads them.
    ``vocabulary`` is a tokenizer file that every worker can open; it must drop
    white space.
    """
    path = vocabulary or default_vocabulary()

    def count(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in text_blocks(batches):
            words, starts = split_words(block["text"])
            distinct = words.dictionary_encode()
            n_tokens = sum_between(piece_table(path).counts(distinct.dictionary)[np.asarray(distinct.indices)], starts)
            yield pa.record_batch({"doc_id": block["doc_id"], "n_bytes": pc.binary_length(block["text"]).cast(pa.int64()),
                                   "n_tokens": n_tokens, "over_limit": n_tokens > limit})

    return docs.select("doc_id", "text").mapInArrow(count, "doc_id long, n_bytes long, n_tokens long, over_limit boolean")


def document_token_counts(spark: SparkSession, source: str) -> DataFrame:
    """Token counts of the whole ``documents`` table in the folder ``source``."""
    return count_tokens(spark.read.parquet(f"{source}/documents.parquet"))
