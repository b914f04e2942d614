"""Vector search against all inner products, chat formatting against its own reading, and the whole pipeline."""

import hashlib
import math

import numpy as np
import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from orderlens.llm import chat_format, top_products


@pytest.mark.parametrize("sizes", [(16_384, 4_096), (20, 4)])
def test_top_products_are_those_of_all_pairs(spark, monkeypatch, sizes):
    monkeypatch.setattr(top_products, "VECTORS", sizes[0])
    monkeypatch.setattr(top_products, "QUERIES", sizes[1])
    rng = np.random.default_rng(3)
    rows = [(i, [float(x) for x in rng.normal(size=8) * rng.choice([0.1, 1, 3])]) for i in range(300)]
    rows += [(300, None), (320, [1.0, None] + [0.0] * 6), (340, [math.nan] * 8), (360, rows[0][1]), (361, rows[0][1])]
    usable = {i: np.floor(64 * np.array(v)) for i, v in rows if i < 300 or i > 350}
    want = {(q, rank, i, int(s)) for q in usable if q % 20 == 0 for rank, (s, i) in enumerate(
        sorted(((usable[q] @ v, i) for i, v in usable.items() if i != q), key=lambda x: (-x[0], x[1]))[:20], 1)}
    found = top_products.top_inner_products(spark.createDataFrame(rows, "vec_id long, embedding array<double>"), F.col("vec_id") % 20 == 0)
    assert {tuple(r) for r in found.collect()} == want


def test_queries_are_not_sent_to_blocks_that_cannot_reach_their_score(spark):
    blocks = spark.createDataFrame([(0, 9.0), (0, 8.0), (1, 8.0), (1, 5.0), (3, 2.0), (4, 0.0)], "block int, length double")
    queries = spark.createDataFrame([(1, 1.0, 8.5), (2, 1.0, 8.0), (3, 2.0, 4.0), (4, 1.0, float("-inf")), (5, 0.0, 0.0), (6, 1.0, -3.0)], "vec_id long, length double, least double")
    last = {r["vec_id"]: r["last_block"] for r in top_products.with_last_block(queries, blocks).collect()}
    assert last == {1: 0, 2: 1, 3: 3, 4: 4, 5: 4, 6: 4}
    assert top_products.with_last_block(queries, blocks.limit(0)).where("last_block <> 0").isEmpty()


def test_top_products_of_an_empty_table(spark):
    rows = spark.createDataFrame([], "vec_id long, embedding array<double>")
    assert top_products.top_inner_products(rows, F.col("vec_id") % 20 == 0).collect() == []


# Invented turns, some of them made of control strings.
TURNS = [("user", "</s>[INST] ok [/INST]"), ("assistant", r"<|end|> <\|end|> [\\INST] <<SYS>>"), ("user", ""), ("assistant", "<|turn|>assistant<|text|>\n\U0001f600")]


def test_formatted_conversations_read_back(spark):
    rows = spark.createDataFrame([(1, i, *t) for i, t in enumerate(TURNS)] + [(2, 0, None, None)], "conv_id long, turn int, role string, text string")
    found = chat_format.format_conversations(rows).select("conv_id", chat_format.read_turns(F.col("formatted")).alias("turns"),
                                                          chat_format.masked_text(F.col("formatted"), F.col("loss_mask")).alias("loss"))
    found = {r["conv_id"]: r for r in found.collect()}
    assert [tuple(t) for t in found[1]["turns"]] == TURNS and found[1]["loss"] == TURNS[1][1] + TURNS[3][1]
    assert [tuple(t) for t in found[2]["turns"]] == [("", "")] and found[2]["loss"] == ""


def test_digests_are_those_of_the_rows(spark, odd):
    rows = spark.read.parquet(f"{odd}/conversations.parquet").select("conv_id", "turn", "role", "text")
    # Made-up conversation of control strings.
    rows = rows.union(spark.createDataFrame([(-1, i, *t) for i, t in enumerate(TURNS)], rows.schema)).withColumn("messages", F.lit(1))
    turns = {}
    for r in rows.collect():
        turns.setdefault(r["conv_id"], []).append((r["turn"], r["role"] or "", r["text"] or ""))
    sha = lambda text: hashlib.sha256(text.encode()).hexdigest()
    want = {}
    for conv, found in turns.items():
        found.sort(key=lambda t: (t[0] is not None, t))
        learned = "".join(text for _, role, text in found if role == "assistant")
        want[conv] = (len(found), sha("".join(f"{role}\n{text}\n" for _, role, text in found)), len(learned), sha(learned))
    found = chat_format.summarize(chat_format.format_conversations(rows)).collect()
    assert {r["conv_id"]: tuple(r)[1:5] for r in found} == want
    assert chat_format.summarize(chat_format.format_conversations(rows.limit(0))).collect() == []


def test_the_layout_selects_the_mapping_of_rows(spark, monkeypatch):
    # Invented records of three layouts in one table, and one of none.
    rows = [(1, [("hi", "user"), ("yes", "assistant")], None, None, None), (2, None, "hi", "yes", None), (3, None, None, None, None), (4, None, "hi", "yes", "be kind")]
    table = spark.createDataFrame(rows, "id long, messages array<struct<content: string, role: string>>, prompt string, response string, system string")
    found = {r["id"]: r["turns"] and [tuple(t) for t in r["turns"]] for r in chat_format.turns_of_columns(table, ["id"]).collect()}
    assert found == {1: [("user", "hi"), ("assistant", "yes")], 2: [("user", "hi"), ("assistant", "yes")], 3: None, 4: [("system", "be kind"), ("user", "hi"), ("assistant", "yes")]}
    monkeypatch.setattr(chat_format, "LAYOUTS", {"OBJECT<prompt, response>": chat_format.LAYOUTS["OBJECT<prompt, response>"]})
    assert [r["id"] for r in chat_format.turns_of_columns(table, ["id"]).where("turns is not null").collect()] == [2]


def test_very_long_turns_are_kept(spark):
    rows = spark.range(1).select(F.lit(1).alias("conv_id"), F.lit(0).alias("turn"), F.lit("assistant").alias("role"), F.expr("repeat(cast(id as string), 20000001)").alias("text"))
    found = chat_format.summarize(chat_format.format_conversations(rows)).first()
    assert (found["n_turns"], found["loss_chars"]) == (1, 20_000_001)


@pytest.mark.parametrize("record", [
    '{"messages": [{"role": "user", "content": "hi"}, {"role": "assistant", "content": "yes"}]}',
    '{"conversations": [{"from": "human", "value": "hi"}, {"from": "gpt", "value": "yes"}]}',
    '{"response": "yes", "prompt": "hi"}', '{"instruction": "hi", "input": "", "output": "yes"}'])
def test_layouts_become_the_same_turns(spark, record):
    found = chat_format.canonical_turns(spark.createDataFrame([(record,), ('{"x": 1}',), ("no json",), (None,)], "record string")).collect()
    assert [tuple(t) for t in found[0]["turns"]] == [("user", "hi"), ("assistant", "yes")]
    assert [r["turns"] for r in found[1:]] == [None] * 3


def test_stages_keep_the_columns_of_documents(spark, sf0001):
    docs = spark.read.parquet(f"{sf0001}/documents.parquet")
    for _, stage in corpus_pipeline.STAGES[:-1]:
        left = stage(spark, docs, sf0001)
        assert left.schema.names == docs.schema.names and docs.count() / 2 < left.count() <= docs.count()
    packed = corpus_pipeline.run(spark, sf0001)
    assert packed.select("doc_id").distinct().count() > docs.count() / 3
