"""Test that each stage of the corpus pipeline processes the previous stage's output."""

import os

import pytest
from pyspark.sql.functions import col, lit

import corpus_pipeline
from tallyhouse.llm.bpe import decode, load_ranks
from tests.llm.texts import (
    CLASHING_COLUMNS,
    RandomTextGenerator,
    make_documents_df,
    sort_rows,
    collect_sorted_rows,
    with_edge_case_rows,
)
from tests.support import make_df

pytestmark = pytest.mark.skipif(
    "TOKENIZER_DIR" not in os.environ, reason="needs a vocabulary"
)


def run(spark, data_dir, document_rows, benchmark_rows):
    make_documents_df(spark, document_rows).write.parquet(
        f"{data_dir}/documents.parquet"
    )
    make_df(spark, "item_id long, text string", benchmark_rows).write.parquet(
        f"{data_dir}/benchmark.parquet"
    )
    decoded_df = decode(corpus_pipeline.run(spark, str(data_dir)), load_ranks())
    return collect_sorted_rows(
        decoded_df.select("doc_id", col("decoded").cast("string"))
    )


def test_applies_all_stages_end_to_end(spark, tmp_path):
    rng = RandomTextGenerator(0)
    clean_text, passage, benchmark_text, prefix, suffix = (
        rng.prose(n) for n in (200, 60, 20, 80, 70)
    )
    long_text = rng.prose(20_000)
    cases = [
        (clean_text, clean_text),
        (rng.edited(clean_text, 2), None),
        (f"{passage} {'# ' * 50}", None),
        (f"{prefix}\n{passage}", f"{prefix}\n{passage}"),
        (f"{passage} {suffix}", suffix),
        (passage, None),
        (f"{rng.prose(60)} {rng.edited(benchmark_text, 1)}", None),
        (long_text, long_text),
    ]
    rows = with_edge_case_rows([text for text, _ in cases])
    expected = sort_rows(
        (row[0], expected_text)
        for row, (_, expected_text) in zip(rows, cases)
        if expected_text
    )
    assert run(spark, tmp_path, rows, [(1, benchmark_text), (None, None)]) == expected


def test_passage_removal_updates_n_chars_and_preserves_schema(spark):
    passage = RandomTextGenerator(1).prose(60)
    docs_df = make_documents_df(
        spark, [(1, passage), (2, f"Für\n{passage}"), (3, None), (4, "")]
    )
    docs_df = docs_df.withColumn("n_chars", lit(999))
    result_df = corpus_pipeline.cut_repeated_passages(spark, docs_df, "")
    assert result_df.dtypes == docs_df.dtypes
    assert collect_sorted_rows(result_df) == [
        (doc_id, text, *CLASHING_COLUMNS, length)
        for doc_id, text, length in [
            (1, passage, 999),
            (2, "Für", 3),
            (3, None, 999),
            (4, "", 999),
        ]
    ]


def test_empty_input(spark, tmp_path):
    assert run(spark, tmp_path, [], []) == []
