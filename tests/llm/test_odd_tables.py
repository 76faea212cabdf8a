"""Test every corpus query and pipeline stage on empty tables and combined edge cases."""

import inspect

import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from lakeferry.llm import queries
from lakeferry.llm.corpus import read_documents
from lakeferry.plans.scratch import materialize
from tests.building import table
from tests.comparing import assert_rows_equal, collect_rows

QUERIES = [
    query
    for _, query in inspect.getmembers(queries, inspect.isfunction)
    if query.__module__ == queries.__name__
]

CONFLICTING_COLUMNS = """
    key row carried size rank runs spans score kept copies origin weight offset draw language
    held_out lang_pred n_words votes ids quality bucket start a.b
""".split()

# These texts are synthetic.
PROSE = "The first line is here.\nAnd the second follows.\nA third ends it."
ROWS = [
    (1, PROSE, "en", "a", 1),
    (1, PROSE, "en", "a", 1),
    (1, "Another text under the same id.", "en", "b", None),
    (2, PROSE, None, None, None),
    (3, None, "de", "a", 0),
    (4, "", "de", "", 0),
    (5, " \n\t", None, "a", 3),
    (6, "Ein Satz \x00 mit 😀 und a@b.example", "de", None, 1),
    (7, " ".join(f"the w{i}" for i in range(50_000)), "en", "b", 1),
    (-(2**63), "the least id", "en", "a", 1),
    (2**63 - 1, "the greatest id", "en", "a", 1),
    (None, "the text without an id", "en", "a", 1),
    (None, None, None, None, None),
]


def write_corpus(spark, output_dir, rows, labels):
    docs = table(
        spark,
        "doc_id long, text string, lang string, source string, n_chars long",
        rows,
    )
    extra_columns = (F.lit("extra").alias(name) for name in CONFLICTING_COLUMNS)
    docs.select("*", *extra_columns).write.parquet(f"{output_dir}/documents.parquet")
    table(spark, "doc_id long, quality int", labels).write.parquet(
        f"{output_dir}/labels.parquet"
    )
    return str(output_dir)


@pytest.fixture(scope="module")
def odd_corpus(spark, tmp_path_factory):
    labels = [(1, 1), (1, 0), (2, None), (None, 1), (3, 0), (6, 1), (404, 1)]
    return write_corpus(spark, tmp_path_factory.mktemp("odd"), ROWS, labels)


@pytest.fixture(scope="module")
def empty_corpus(spark, tmp_path_factory):
    return write_corpus(spark, tmp_path_factory.mktemp("empty"), [], [])


@pytest.mark.parametrize("query", QUERIES)
def test_query_returns_one_row_per_input_row(spark, odd_corpus, empty_corpus, query):
    result = materialize(query(spark, odd_corpus))
    empty_result = query(spark, empty_corpus)
    assert_rows_equal(result.select("doc_id"), [row[:1] for row in ROWS])
    nullable_columns = "doc_id", "text", "source", "keep_id", "class_id"
    assert all(None not in row for row in collect_rows(result.drop(*nullable_columns)))
    assert collect_rows(empty_result) == [] and empty_result.dtypes == result.dtypes


@pytest.mark.parametrize("stage", dict(corpus_pipeline.STAGES[:-1]).values())
def test_stages_preserve_columns_despite_name_conflicts(spark, odd_corpus, stage):
    docs = read_documents(spark, odd_corpus)
    result = stage(spark, docs, odd_corpus)
    assert result.dtypes == docs.dtypes
    passthrough_values = {(row[0], *row[2:4], *row[5:]) for row in collect_rows(result)}
    assert passthrough_values and passthrough_values <= {
        (row[0], *row[2:4], *row[5:]) for row in collect_rows(docs)
    }


def test_empty_corpus_produces_empty_training_set(spark, empty_corpus):
    assert (
        collect_rows(
            corpus_pipeline.run_pipeline(spark, empty_corpus).select("doc_id", "ids")
        )
        == []
    )
