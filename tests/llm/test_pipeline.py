"""End-to-end tests of the corpus pipeline. The low-quality texts and credential are synthetic."""

import base64

import numpy as np

import corpus_pipeline
from footreach.llm.queries import BYTE_TOKENIZER
from tests.llm.corpus import documents, generate_text
from tests.llm.test_bpe import library


def run_pipeline(spark, folder, rows):
    docs = documents(spark, rows).selectExpr("*", "bigint(length(text)) AS n_chars")
    docs.write.parquet(f"{folder}/documents.parquet")
    return corpus_pipeline.run(spark, str(folder))


def test_output_is_quality_filtered_deduplicated_and_redacted(spark, tmp_path):
    clean_texts = {i: generate_text(i, 150 + 10 * i) for i in range(80)}
    clean_texts[None] = generate_text(80, 150)
    secret = base64.b64encode(b"token=made-up-value").decode()
    rows = [
        *clean_texts.items(),
        (0, clean_texts[0]),
        (100, clean_texts[1]),
        (101, clean_texts[2] + " Tail words."),
        (102, generate_text(102).replace(" ", "$$$ ")),
        (103, "buy now " * 100),
        (104, None),
        (105, ""),
        (106, f"{generate_text(106, 300)} {secret}"),
    ]
    ids_by_doc = {}
    for chunk in run_pipeline(spark, tmp_path, rows).orderBy("start").collect():
        ids_by_doc.setdefault(chunk.doc_id, []).extend(
            np.frombuffer(chunk.ids, "<u4").tolist()
        )
    texts = {
        doc_id: library(BYTE_TOKENIZER).decode(ids[:-1])
        for doc_id, ids in ids_by_doc.items()
    }
    assert texts == clean_texts | {106: f"{generate_text(106, 300)} [REDACTED]"}


def test_stages_preserve_document_schema(spark, data_folder):
    folder = f"{data_folder}/sf0.001"
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    for _, transform in corpus_pipeline.STAGES[:-1]:
        result = transform(spark, docs, folder)
        assert result.dtypes == docs.dtypes
        assert {row.n_chars == len(row.text) for row in result.collect()} == {True}


def test_empty_table(spark, tmp_path):
    assert run_pipeline(spark, tmp_path, []).count() == 0
