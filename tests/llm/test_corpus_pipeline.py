"""The whole pipeline over a small folder of made-up tables."""

import random

import pytest

import corpus_pipeline
from millrace.llm.jobs import PACKING_TOKENIZER
from millrace.llm.packing import token_ids
from millrace.llm.token_counts import read_model


@pytest.fixture()
def words():
    return random.Random(8).sample([f"{a}{b}{c}" for a in "bdfgklmnprst" for b in ("a", "e", "io", "ou") for c in ("n", "r", "st", "l")], 190)


def write_tables(spark, folder, texts):
    rows = [(i, text, "en", "s", len(text or ""), "x", 2.5) for i, text in enumerate(texts)]
    spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, n_chars long, row string, found double"
                          ).write.parquet(f"{folder}/documents.parquet")


def test_pipeline_keeps_cleans_and_packs(spark, words, scratch):
    rng = random.Random(9)
    prose = lambda n: " ".join(rng.choices(words, k=n))
    item, plain, other, more = prose(14), prose(300), prose(400), prose(350)
    secret = "password: " + "q7" * 6  # made up for the test
    texts = [plain, None, "too short", plain, f"{other} {item} {more}", f"{prose(60)} {item}", f"{prose(120)} {secret} {prose(90)}"]
    write_tables(spark, scratch, texts)
    spark.createDataFrame([(1, item)], "item_id long, text string").write.parquet(f"{scratch}/benchmark.parquet")
    rows = corpus_pipeline.run(spark, scratch).collect()
    clean = {0: plain, 4: f"{other}  {more}", 6: texts[6].replace(secret, "[secret]")}
    files = [read_model(f"{PACKING_TOKENIZER}.{kind}") for kind in ("json", "tiktoken")]
    want = {i: len(token_ids(text, *files)) // 4 + 1 for i, text in clean.items()}
    assert {row.doc_id: row.doc_tokens for row in rows} == want
    assert sum(row.length for row in rows) == sum(want.values())


def test_stages_keep_columns_of_any_name(spark, words, scratch):
    text = " ".join(words)
    write_tables(spark, scratch, [text, "short"])
    spark.createDataFrame([(1, " ".join(words[:5]))], "item_id long, text string").write.parquet(f"{scratch}/benchmark.parquet")
    docs = spark.read.parquet(f"{scratch}/documents.parquet")
    for _, stage in corpus_pipeline.STAGES[:-1]:
        docs = stage(spark, docs, scratch)
    rest = " " + " ".join(words[5:])
    assert [tuple(row) for row in docs.collect()] == [(0, rest, "en", "s", len(rest), "x", 2.5)]


def test_no_documents_give_no_sequences(spark, scratch):
    write_tables(spark, scratch, [])
    spark.createDataFrame([(1, "a b")], "item_id long, text string").write.parquet(f"{scratch}/benchmark.parquet")
    assert corpus_pipeline.run(spark, scratch).count() == 0
