"""End-to-end tests for the queries and pipeline on sample, edge-case and empty tables."""

import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from starmart.llm import duckdb_sql, queries
from starmart.session import run_in_parallel
from starmart.sources.scratch import materialise
from tests.comparison import assert_matches_sql
from tests.llm.texts import with_clashing_columns

PER_DOCUMENT = [
    queries.benchmark_contamination,
    queries.quality_scores,
    queries.exact_duplicate_groups,
    queries.language_predictions,
    queries.hilbert_shards,
    queries.bpe_round_trip,
    queries.token_counts,
    queries.near_duplicate_classes,
]
OTHERS = [queries.url_verdicts, queries.chat_perspectives]


@pytest.mark.parametrize("tables", ["sample_tables", "odd_corpus"])
@pytest.mark.parametrize(
    "query", [queries.benchmark_contamination, queries.exact_duplicate_groups]
)
def test_query_matches_reference_sql(spark, request, query, tables):
    data_dir = request.getfixturevalue(tables)
    assert_matches_sql(
        query(spark, data_dir), data_dir, getattr(duckdb_sql, query.__name__.upper())
    )


def run_queries(spark, data_dir, query_fns):
    """Return each query's rows by name. Queries run concurrently, since small jobs mostly wait."""
    results = run_in_parallel(
        spark, lambda query: query(spark, data_dir).collect(), query_fns
    )
    return {query.__name__: rows for query, rows in zip(query_fns, results)}


def test_queries_preserve_all_edge_case_rows(spark, odd_corpus):
    results = run_queries(spark, odd_corpus, [*PER_DOCUMENT, *OTHERS])
    assert len(results.pop("url_verdicts")) == 4
    assert sorted(row.n_turns for row in results.pop("chat_perspectives")) == [1, 2]
    doc_ids = {
        name: sorted(row.doc_id or 0 for row in rows) for name, rows in results.items()
    }
    assert doc_ids == dict.fromkeys(results, [0, 0, 1, 1, 2, 3, 4, 4, 5, 6, 7])


def test_empty_tables_return_no_rows(spark, empty_corpus):
    results = run_queries(
        spark, empty_corpus, [*PER_DOCUMENT, *OTHERS, corpus_pipeline.run]
    )
    assert results == dict.fromkeys(results, [])


def test_pipeline_stages_keep_expected_documents_and_preserve_schema(spark, odd_corpus):
    docs = with_clashing_columns(queries.read_table(spark, odd_corpus, "documents"))
    input_dtypes, ids_by_stage = docs.dtypes, []
    for _, stage in corpus_pipeline.STAGES:
        assert docs.dtypes == input_dtypes
        docs = materialise(stage(spark, docs, odd_corpus))
        ids_by_stage.append(
            sorted(row.doc_id or 0 for row in docs.select("doc_id").collect())
        )
    assert ids_by_stage == [
        [0, 1, 1, 2, 3, 4, 4, 7],
        [0, 1, 3, 4, 4, 7],
        [0, 1, 4, 4, 7],
        [0, 1, 4, 7],
        [0, 1, 4, 7],
    ]


def test_quality_is_accurate_and_calibrated_on_held_out_labels(spark, sample_tables):
    scores = queries.quality_scores(spark, sample_tables).filter("held_out")
    eval_df = scores.join(queries.read_table(spark, sample_tables, "labels"), "doc_id")
    accuracy, brier_score = eval_df.selectExpr(
        "avg(int(predicted = quality))", "avg(pow(score - quality, 2))"
    ).first()
    assert accuracy >= 0.95
    assert brier_score <= 0.04


def test_language_predictions_are_accurate_on_held_out_documents(spark, sample_tables):
    predictions = queries.language_predictions(spark, sample_tables).filter("held_out")
    eval_df = predictions.join(
        queries.read_table(spark, sample_tables, "documents"), "doc_id"
    )
    assert (
        eval_df.agg(F.avg((F.col("lang") == F.col("lang_pred")).cast("int"))).first()[0]
        >= 0.97
    )
