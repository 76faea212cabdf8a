"""Test winnowing-based line deduplication against a brute-force pairwise reference."""

import random

import pytest

from lakeferry.llm import queries
from lakeferry.llm.line_dedup import delete_repeated_lines, drop_repeated_lines
from tests.building import table
from tests.comparing import assert_rows_equal
from tests.llm.brute_force import remove_repeated_lines
from tests.llm.corpora import documents, collect_by_doc_id


def test_query_matches_brute_force(spark, small_corpus, small_texts):
    expected = remove_repeated_lines(small_texts, 3, 50)
    assert expected != small_texts
    assert (
        collect_by_doc_id(queries.line_dedup(spark, small_corpus), "text") == expected
    )


@pytest.mark.parametrize(("min_lines", "min_words"), [(1, 50), (3, 5), (5, 7)])
def test_fingerprints_detect_all_runs_meeting_threshold(
    spark, as_if_large, min_lines, min_words
):
    rng = random.Random(min_lines)
    lines = ["a", " a\r", "b", "c c", "d d d", "é e e e e", "f", "", " "]
    texts = ["\n".join(rng.choices(lines, k=rng.randrange(25))) for _ in range(40)]
    result = delete_repeated_lines(documents(spark, texts), min_lines, min_words)
    assert collect_by_doc_id(result, "text") == remove_repeated_lines(
        texts, min_lines, min_words
    )

    # Blank lines are only removed inside a run, so double spacing verifies each run's full extent.
    double_spaced = [text.replace("\n", "\n\n") for text in texts]
    result = delete_repeated_lines(
        documents(spark, double_spaced), min_lines, min_words
    )
    assert collect_by_doc_id(result, "text") == remove_repeated_lines(
        double_spaced, min_lines, min_words
    )


def test_extends_runs_in_both_directions_and_removes_short_repeats(spark):
    passage = " ".join(map(str, range(50)))
    texts = [
        "a\nb\nc\nd\ne",
        "x\na\nb\n\nc\nd\ne\ny",
        "a\nb\nz",
        passage,
        f"q\n{passage}",
        None,
    ]
    result = delete_repeated_lines(documents(spark, texts))
    assert collect_by_doc_id(result, "text") == [
        texts[0],
        "x\ny",
        "z",
        passage,
        "q",
        None,
    ]
    expected_counts = [(5, 0), (8, 6), (3, 2), (1, 0), (2, 1), (0, 0)]
    assert collect_by_doc_id(result, "n_lines", "n_removed") == expected_counts


def test_handles_long_text_with_many_runs(spark):
    text = "\n".join(f"own {i}\na\nb\nc" for i in range(20_000))
    result = delete_repeated_lines(documents(spark, [text, "x\n" * 5_000]))
    assert collect_by_doc_id(result, "n_removed") == [3 * 19_999, 4_999]


def test_drops_emptied_documents_and_preserves_identical_rows(spark):
    rows = [(1, "a\nb\nc"), (1, "a\nb\nc"), (2, "a\nb\nc\n"), (3, ""), (4, None)]
    deduplicated = drop_repeated_lines(table(spark, "doc_id bigint, text string", rows))
    assert_rows_equal(deduplicated, rows[:2] + rows[3:])


def test_removes_short_repeats_regardless_of_document_frequency(spark, as_if_large):
    # Synthetic cases: a common footer, two lines shared by two texts, and a repeat within one text.
    pages = [f"page {i}\n Back to top\r" for i in range(30)]
    texts = [*pages, "a\nb\nx", "y\na\nb", "again\n\nown\n\nagain", "Back to top"]
    expected = [pages[0], *(f"page {i}" for i in range(1, 30))]
    expected += ["a\nb\nx", "y", "again\n\nown\n"]
    docs = documents(spark, texts)
    assert collect_by_doc_id(delete_repeated_lines(docs), "text") == [*expected, ""]
    assert collect_by_doc_id(drop_repeated_lines(docs), "text") == expected
