"""Tests for the predefined corpus queries and the pipeline, using the sample tables."""

import zlib

import duckdb
from pyspark.sql import functions as F

import corpus_pipeline
from pitwall.llm import definitions, quality, queries, sentence_pieces
from pitwall.llm.columns import held_out
from pitwall.runtime.scratch import stage
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    assert_columns_preserved,
    generate_text,
    with_conflicting_columns,
)
from tests.support import assert_same_rows, make_df, to_sorted_tuples

DOCUMENTS_SCHEMA = (
    "doc_id bigint, text string, lang string, source string, n_chars bigint"
)


def test_substring_digests_match_reference_sql(spark, sample_dir):
    connection = duckdb.connect()
    connection.execute(
        f"CREATE VIEW documents AS FROM '{sample_dir}/documents.parquet'"
    )
    expected = connection.sql(definitions.DEDUPLICATED_SUBSTRINGS_SQL).fetchall()
    assert_same_rows(
        queries.deduplicated_substrings(spark, sample_dir).collect(), expected
    )


def test_context_mixing_outperforms_unigram_baseline_on_held_out_data(
    spark, sample_dir
):
    rows = queries.language_model_scores(spark, sample_dir).collect()
    held_out_rows = [
        row for row in rows if zlib.crc32(str(row.doc_id).encode()) % 10 == 0
    ]
    assert held_out_rows == [row for row in rows if row.held_out]
    assert rows[0].train_tokens == sum(row.n_tokens for row in rows if not row.held_out)
    assert sum(row.score for row in held_out_rows) > sum(
        row.base_score for row in held_out_rows
    )


def test_quality_predictions_match_labels(spark, sample_dir):
    labels_df = queries.read_table(spark, sample_dir, "labels")
    passed_df = queries.quality_verdicts(spark, sample_dir).filter("NOT base_failed")
    labelled_df = passed_df.join(labels_df, "doc_id")
    assert labelled_df.agg(F.expr("avg(int(int(kept) = quality))")).first()[0] > 0.99


def test_quality_predictions_match_held_out_labels(spark, sample_dir):
    documents_df, labels_df = (
        queries.read_table(spark, sample_dir, name) for name in ("documents", "labels")
    )
    trusted_df = quality.select_trusted_documents(
        documents_df, labels_df.filter(~held_out(3))
    )
    scored_df = quality.score_quality(
        documents_df, quality.fit_ratios(documents_df, trusted_df)
    )
    held_out_df = scored_df.filter("NOT base_failed").join(
        labels_df.filter(held_out(3)), "doc_id"
    )
    assert held_out_df.agg(F.expr("avg(int(int(kept) = quality))")).first()[0] > 0.97


def test_each_stage_processes_previous_stage_output(spark, sample_dir):
    text = generate_text(0, 200)
    header = "a header line that is long enough to be cut"
    injected_rows = [
        (-5, f"{header}\n{text}"),
        (-4, f"{header}\n{text}"),
        (-3, f"{text} more"),
    ]
    injected_rows += [(-2, f"{header}\n{generate_text(1, 99)}")] * 2 + [
        (None, case) for case in EDGE_CASE_TEXTS
    ]
    documents_df = queries.read_table(spark, sample_dir, "documents")
    documents_df = with_conflicting_columns(
        documents_df.unionByName(make_df(spark, DOCUMENTS_SCHEMA, injected_rows))
    )
    stage_dfs = [documents_df]
    for _, transform in corpus_pipeline.STAGES:
        stage_dfs.append(stage(transform(spark, stage_dfs[-1], sample_dir)))
    stage_rows = [df.collect() for df in stage_dfs]

    retained_ids = [
        sorted(row.doc_id for row in rows if row.doc_id < 0) for rows in stage_rows[1:4]
    ]
    assert retained_ids == [[-5, -4, -3, -2, -2], [-5, -3, -2, -2], [-5, -2]]
    assert all(df.dtypes == documents_df.dtypes for df in stage_dfs[:-1])
    assert all(row.n_chars == len(row.text) for row in stage_rows[2])
    assert {row.text for row in stage_rows[3] if row.doc_id == -2} == {
        generate_text(1, 99)
    }
    assert (
        0.5 * len(stage_rows[3])
        < len(stage_rows[4])
        == len(stage_rows[5])
        < 0.7 * len(stage_rows[3])
    )
    decoded_df = sentence_pieces.decode(
        stage_dfs[5], queries.default_vocabulary(), into="again"
    )
    assert decoded_df.filter("NOT again <=> text").isEmpty()
    assert_columns_preserved(stage_rows[5])


def test_downstream_stages_handle_edge_case_rows(spark, sample_dir):
    rows = [
        *enumerate(EDGE_CASE_TEXTS),
        (None, generate_text(0, 20_000), "en", "web"),
        *[(9, "twice")] * 2,
    ]
    documents_df = with_conflicting_columns(make_df(spark, DOCUMENTS_SCHEMA, rows))
    cleaned, deduplicated, sampled, encoded = (
        transform(spark, documents_df, sample_dir).collect()
        for _, transform in corpus_pipeline.STAGES[1:]
    )
    assert to_sorted_tuples(row[:2] for row in cleaned) == to_sorted_tuples(
        row[:2] for row in rows
    )
    assert to_sorted_tuples(row[:1] for row in deduplicated) == [
        (None,),
        (0,),
        (3,),
        (4,),
        (5,),
        (9,),
    ]
    assert set(sampled) <= set(documents_df.collect())
    assert sum(row.doc_id == 9 for row in sampled) in (0, 2)
    assert [row.round_trip for row in encoded] == [True] * len(rows)
    assert_columns_preserved([*cleaned, *deduplicated, *sampled, *encoded])


def test_pipeline_completes_when_all_rows_are_filtered_out(spark, tmp_path):
    rows = [(1, "too short to be kept")]
    make_df(spark, DOCUMENTS_SCHEMA, rows).write.parquet(
        str(tmp_path / "documents.parquet")
    )
    empty_labels_df = make_df(spark, "doc_id bigint, quality bigint", [])
    empty_labels_df.write.parquet(str(tmp_path / "labels.parquet"))
    assert corpus_pipeline.run(spark, str(tmp_path)).collect() == []
