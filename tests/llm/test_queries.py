"""Tests for the built-in corpus jobs and the pipeline, using generated tables and injected rows."""

import zlib
from collections import Counter

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import count_distinct, length

import corpus_pipeline
from slicepost.llm import queries, queries_sql
from slicepost.llm.corpus import read_table
from tests.llm.corpora import counted, documents, replace_words, generate_text
from tests.support import JobSpec, assert_matches_sql


@pytest.mark.parametrize("name", ["repeated_words", "near_duplicates"])
def test_jobs_match_reference_sql(spark, small_tables, name):
    job = JobSpec(
        getattr(queries, name), getattr(queries_sql, name.upper()), is_whole=True
    )
    assert_matches_sql(job.run(spark, small_tables).toArrow(), small_tables, job)


@pytest.mark.parametrize(
    "job",
    [queries.benchmark_contamination, queries.personal_data, queries.repeated_bytes],
)
def test_jobs_return_one_row_per_document(spark, small_tables, job):
    expected_ids = counted(read_table(spark, small_tables, "documents"), "doc_id")
    assert (
        Counter(row[:1] for row in job(spark, small_tables).collect()) == expected_ids
    )


def test_packing_is_near_optimal(spark, medium_tables):
    packed_df = queries.packed_pieces(spark, medium_tables)
    num_tokens, num_sequences = packed_df.agg(
        F.sum("length"), count_distinct("sequence_id")
    ).first()
    assert num_sequences <= 1.01 * num_tokens / queries.SEQUENCE_TOKENS


@pytest.mark.parametrize(
    "job, table, agrees, fold, least",
    [
        (queries.quality_scores, "labels", "predicted = quality", (5, 0), 0.97),
        (queries.toxicity_scores, "labels", "predicted = toxic", (3, 1), 0.93),
        (queries.languages, "documents", "lang_pred = lang", (3, 1), 0.99),
    ],
)
def test_held_out_accuracy(spark, medium_tables, job, table, agrees, fold, least):
    labels_df = read_table(spark, medium_tables, table)
    rows = (
        job(spark, medium_tables)
        .join(labels_df, "doc_id")
        .selectExpr("doc_id", "held_out", agrees)
    )
    rows = rows.collect()
    assert all(
        is_held_out == (zlib.crc32(b"%d" % doc_id) % fold[0] == fold[1])
        for doc_id, is_held_out, _ in rows
    )
    held_out_results = [
        is_correct for _, is_held_out, is_correct in rows if is_held_out
    ]
    assert sum(held_out_results) >= least * len(held_out_results)


def write_corpus(spark, path, rows, benchmark_items):
    docs_df = documents(spark, rows).withColumn("n_chars", length("text").cast("long"))
    docs_df.write.parquet(str(path / "documents.parquet"))
    spark.createDataFrame(benchmark_items, "item_id long, text string").write.parquet(
        str(path / "benchmark.parquet")
    )
    return str(path), docs_df.columns


def test_each_pipeline_stage_writes_expected_output(spark, tmp_path):
    benchmark_item = generate_text("item", 30)
    clean_rows = [
        (n, generate_text(n, 120, lang), lang)
        for n, lang in enumerate(["aa", "bb"] * 20)
    ]
    # The email address is synthetic.
    injected_rows = [
        (100, None, None),
        (101, "12345 !!", "aa"),
        (102, replace_words(clean_rows[0][1], [50], "x"), "aa"),
        clean_rows[1],
        (103, f"{generate_text(103, 50)} {benchmark_item}", None),
        (104, f"{generate_text(104, 50)} kim@mail.example", "aa"),
        (None, generate_text(105, 50_000), None),
    ]
    input_dir, columns = write_corpus(
        spark, tmp_path, clean_rows + injected_rows, [(1, benchmark_item)]
    )
    packed_df = corpus_pipeline.run(spark, input_dir, str(tmp_path / "stages"))

    final_ids = [*range(40), 104, None]
    ids_per_stage = [[*final_ids, 1, 102, 103], [*final_ids, 103], final_ids, final_ids]
    for (name, _), expected_ids in zip(corpus_pipeline.PIPELINE_STAGES, ids_per_stage):
        stage_df = spark.read.parquet(str(tmp_path / "stages" / name))
        assert (stage_df.columns, counted(stage_df, "doc_id")) == (
            columns,
            Counter((n,) for n in expected_ids),
        )
    masked_row = stage_df.filter("doc_id = 104").first()
    assert (masked_row.text, masked_row.n_chars) == (
        f"{generate_text(104, 50)} <EMAIL>",
        len(masked_row.text),
    )
    assert counted(stage_df.filter("doc_id < 40"), "doc_id", "text", "lang") == Counter(
        clean_rows
    )
    assert counted(packed_df.filter("piece = 0"), "doc_id") == Counter(
        (n,) for n in final_ids
    )


def test_pipeline_handles_empty_input(spark, tmp_path):
    assert (
        corpus_pipeline.run(spark, write_corpus(spark, tmp_path, [], [])[0]).count()
        == 0
    )
