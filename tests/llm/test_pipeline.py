from collections import defaultdict

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

import corpus_pipeline
from tests.brute_force.sanitisation import sanitised
from tests.llm.corpora import generate_text, table

BENCHMARK_ITEM = generate_text("item", 30)
CLEAN_TEXTS = {n: generate_text(n, 150) for n in range(30)}


def write_tables(spark, data_dir, rows):
    docs_df = table(spark, rows, doc_id=pa.int64(), text=pa.string(), lang=pa.string())
    docs_df.withColumn("n_chars", F.length("text").cast("long")).write.parquet(
        f"{data_dir}/documents.parquet"
    )
    table(
        spark, [(1, BENCHMARK_ITEM)], item_id=pa.int64(), text=pa.string()
    ).write.parquet(f"{data_dir}/benchmark.parquet")
    return str(data_dir)


def test_applies_all_stages_and_preserves_clean_documents(
    spark, tmp_path, vocabulary_file
):
    # The email address is synthetic.
    edge_cases = {
        100: None,
        101: "12345 !!!",
        102: CLEAN_TEXTS[3],
        103: CLEAN_TEXTS[4] + "one more",
        104: generate_text("leak", 150) + BENCHMARK_ITEM,
        105: generate_text("private", 50) + "me@mail.example",
        None: generate_text("no id", 50),
    }
    rows = [(n, text, "en") for n, text in CLEAN_TEXTS.items()] * 2 + [
        (n, text, None) for n, text in edge_cases.items()
    ]
    token_ids_by_doc = defaultdict(list)
    for piece in (
        corpus_pipeline.run(spark, write_tables(spark, tmp_path, rows))
        .orderBy("start")
        .collect()
    ):
        token_ids_by_doc[piece.doc_id] += np.frombuffer(piece.token_ids, "<u4").tolist()
    tokenizer = Tokenizer.from_file(vocabulary_file)
    redacted_text = sanitised(
        [edge_cases[105], edge_cases[None], *CLEAN_TEXTS.values()]
    )[0]
    assert redacted_text.endswith("[EMAIL]")
    expected = CLEAN_TEXTS | {105: redacted_text, None: edge_cases[None]}
    assert {
        doc_id: tokenizer.decode(token_ids[:-1])
        for doc_id, token_ids in token_ids_by_doc.items()
    } == expected


@pytest.mark.parametrize("name, stage", corpus_pipeline.STAGES)
def test_stages_accept_empty_input_and_preserve_schema(spark, tmp_path, name, stage):
    data_dir = write_tables(spark, tmp_path, [])
    docs_df = spark.read.parquet(f"{data_dir}/documents.parquet")
    result_df = stage(spark, docs_df, data_dir)
    assert result_df.collect() == []
    assert result_df.dtypes == docs_df.dtypes or name == "packing"
