"""End-to-end tests that the packed sequences reflect the output of every pipeline stage."""

import zlib

import numpy as np
from pyspark.sql.functions import length

import corpus_pipeline
from tests.llm.corpus import EDGE_CASE_DOCUMENTS, make_documents_df, generate_text


def run_pipeline(spark, rows, data_dir):
    docs_df = make_documents_df(spark, rows).withColumn(
        "n_chars", length("text").cast("long")
    )
    docs_df.write.parquet(str(data_dir / "documents.parquet"))
    return corpus_pipeline.run(spark, str(data_dir)).collect()


def test_packs_only_filtered_deduplicated_and_sanitised_texts(
    spark, tmp_path, tokenizer
):
    # The email address is synthetic.
    rows = [
        *EDGE_CASE_DOCUMENTS,
        (19, generate_text(20, 200) + " spam" * 400),
        (20, generate_text(20, 200)),
        (21, generate_text(20, 200) + " nearly"),
        (22, generate_text(22, 90) + " someone@mail.test"),
        (23, generate_text(23, 90).replace(" ", "### ")),
    ]
    expected_texts = {
        doc_id: text for doc_id, text in rows if doc_id in (6, 8, None, 20)
    }
    expected_texts[22] = generate_text(22, 90) + " [EMAIL]"
    ids_by_doc = {
        i: np.array([*tokenizer.encode(text).ids, 0], "<u4")
        for i, text in expected_texts.items()
    }
    pieces = run_pipeline(spark, rows, tmp_path)
    assert sum(piece.length for piece in pieces) == sum(map(len, ids_by_doc.values()))
    for piece in pieces:
        assert piece.ids_crc32 == zlib.crc32(
            ids_by_doc[piece.doc_id][piece.start :][: piece.length]
        )


def test_handles_empty_input(spark, tmp_path):
    assert run_pipeline(spark, [], tmp_path) == []
