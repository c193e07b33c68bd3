"""Test the corpus pipeline on a synthetic corpus that exercises every stage."""

from pyspark.sql import functions as F
from tokenizers import Tokenizer

import corpus_pipeline
from rooftally.sources.tables import table_path
from tests.compare import assert_rows_equal
from tests.llm.corpus import make_documents, random_text, with_clashing_columns


def make_paragraph(seed):
    return " ".join(f"the {random_text(seed * 100 + part, 9)}" for part in range(12))


def write_tables(spark, data_dir, rows):
    docs = with_clashing_columns(make_documents(spark, rows)).withColumn(
        "n_chars", F.length("text").cast("long")
    )
    docs.write.parquet(table_path(data_dir, "documents"))
    make_documents(spark, [(1, make_paragraph(9))]).toDF(
        "item_id", "text"
    ).write.parquet(table_path(data_dir, "benchmark"))
    return spark.read.parquet(table_path(data_dir, "documents"))


def test_each_stage_produces_expected_output(spark, tmp_path, tokenizer_path):
    rows = [
        (1, make_paragraph(1)),
        (2, "too short"),
        (3, None),
        (4, make_paragraph(1)),
        (5, f"{make_paragraph(2)}\n{make_paragraph(1)}"),
        (6, f"{make_paragraph(1)} indeed"),
        (7, f"{make_paragraph(3)} {make_paragraph(9)}"),
        (None, make_paragraph(4)),
    ]
    docs = write_tables(spark, str(tmp_path), rows)
    expected_ids_by_stage = [
        {1, 4, 5, 6, 7, None},
        {1, 5, 6, 7, None},
        {1, 5, 7, None},
        {1, 5, None},
    ]
    *filter_stages, (_, tokenize) = corpus_pipeline.STAGES
    for (name, stage), expected_ids in zip(
        filter_stages, expected_ids_by_stage, strict=True
    ):
        stage(spark, docs, str(tmp_path)).write.parquet(str(tmp_path / name))
        filtered_df = spark.read.parquet(str(tmp_path / name))
        assert filtered_df.schema == docs.schema
        assert {
            row.doc_id: len(row.text) - row.n_chars for row in filtered_df.collect()
        } == dict.fromkeys(expected_ids, 0)
        docs = filtered_df
    tokenizer = Tokenizer.from_file(tokenizer_path)
    expected_tokens = [
        (doc_id, tokenizer.encode(make_paragraph(seed)).ids)
        for doc_id, seed in [(1, 1), (5, 2), (None, 4)]
    ]
    assert_rows_equal(
        tokenize(spark, docs, str(tmp_path)).select("doc_id", "token_ids"),
        expected_tokens,
    )


def test_returns_empty_result_when_first_stage_drops_all_rows(spark, tmp_path):
    write_tables(spark, str(tmp_path), [(1, "")])
    result = corpus_pipeline.run(spark, str(tmp_path))
    assert (
        result.columns == ["doc_id", "token_ids", "decoded", "n_tokens"]
        and result.collect() == []
    )
