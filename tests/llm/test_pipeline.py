"""The corpus pipeline on small invented documents whose column names are those that operators use."""

import os
import random
import tempfile

import pytest

import corpus_pipeline
from parkgrid.llm import bpe
from parkgrid.llm.queries import vocabulary

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, id string, content string, words long, kept string, _lines string"


@pytest.fixture(scope="module")
def folder(spark):
    # Made up for the test: clean texts, a copy, a near copy, junk, a shared passage, a leaked question and odd rows.
    rng = random.Random(11)
    text = lambda n: " ".join("".join(rng.choice("abcdefgh") for _ in range(rng.randint(3, 8))) for _ in range(n))
    clean, passage, question = [text(120) for _ in range(8)], text(40), text(20)
    texts = [
        *clean, clean[0], clean[1] + " more", f"{text(80)} {passage} {text(30)}", f"{text(70)} {passage} {text(60)}",
        f"{text(60)} {question} {text(60)}", "too short", "spam spam " * 80, None, "",
    ]
    rows = [(i, t, "en", "src", len(t or ""), "own id", "own content", i, "own kept", "own lines") for i, t in enumerate(texts)]
    path = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    spark.createDataFrame([*rows, rows[2]], SCHEMA).write.parquet(f"{path}/documents.parquet")
    spark.createDataFrame([(1, question)], "item_id long, text string").write.parquet(f"{path}/benchmark.parquet")
    spark.createDataFrame([(0, 1, 0)], "doc_id long, quality int, toxic int").write.parquet(f"{path}/labels.parquet")
    return path


def test_stages_keep_clean_documents_and_all_their_columns(spark, folder):
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    before = {row.doc_id: row for row in docs.collect()}
    kept = []
    for number, (_, stage) in enumerate(corpus_pipeline.STAGES[:-1]):
        path = os.path.join(tempfile.mkdtemp(prefix="run-", dir="/tmp"), str(number))
        stage(spark, docs, folder).write.parquet(path)
        docs = spark.read.parquet(path)
        assert docs.columns == list(before[0].__fields__)
        kept.append(sorted(row.doc_id for row in docs.collect()))
    assert kept == [[*range(3), 2, *range(3, 13)], [*range(8), 10, 11, 12], [*range(8), 10, 11, 12], [*range(8), 10, 11]]
    after = {row.doc_id: row for row in docs.collect()}
    changed = {i for i, row in after.items() if row != before[i]}
    assert changed == {11} and after[11].text != before[11].text and after[11].n_chars == len(after[11].text)
    assert after[11][5:] == before[11][5:]


def test_pipeline_ends_with_token_ids(spark, folder):
    ids = corpus_pipeline.run(spark, folder)
    decoded = {row.doc_id: row.decoded for row in bpe.decode(ids, vocabulary(spark)).collect()}
    texts = {row.doc_id: row.text for row in spark.read.parquet(f"{folder}/documents.parquet").collect()}
    assert set(decoded) == {*range(8), 10, 11} and all(decoded[i] == texts[i] for i in range(8))
