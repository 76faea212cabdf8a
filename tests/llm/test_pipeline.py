"""Test that each stage's output propagates through the pipeline end to end."""

from collections import Counter

import corpus_pipeline
from lakeferry.llm.corpus import read_documents
from lakeferry.llm.tokenizing import decode
from lakeferry.plans.scratch import materialize
from tests.building import table
from tests.comparing import assert_rows_equal, collect_rows
from tests.llm.brute_force import (
    cluster_near_duplicates,
    remove_repeated_lines,
    split_words,
)


def test_each_stage_processes_previous_stage_output(
    spark, small_corpus, small_texts, vocabulary
):
    docs = read_documents(spark, small_corpus)
    original = max(small_texts, key=lambda text: len(set(split_words(text))))
    # Synthetic rows: a text without letters, an exact duplicate, and a near duplicate that
    # shares no whole line with the original.
    injected_rows = [
        (1_000, "12 34"),
        (1_001, original),
        (1_002, original.replace(" ", "  ")),
    ]
    injected_docs = table(spark, "doc_id bigint, text string", injected_rows)
    results = [docs.unionByName(injected_docs, allowMissingColumns=True)]
    for _, stage in corpus_pipeline.STAGES:
        results.append(materialize(stage(spark, results[-1], small_corpus)))
    raw, language_filtered, line_deduped, near_deduped, mixed = (
        sorted(collect_rows(df.select("doc_id", "text"))) for df in results[:-1]
    )
    assert all(df.dtypes == docs.dtypes for df in results[:-1])

    assert set(language_filtered) <= set(raw) - {injected_rows[0]}
    assert all(
        len(split_words(text)) < 5 for _, text in set(raw) - set(language_filtered)
    )

    doc_ids, texts = zip(*language_filtered)
    expected = zip(doc_ids, remove_repeated_lines(list(texts), 3, 50))
    assert line_deduped == [
        (doc_id, text) for doc_id, text in expected if split_words(text)
    ]
    assert results[2].filter("n_chars != length(text)").count() == 0
    assert injected_rows[2] in line_deduped and 1_001 not in dict(line_deduped)

    representatives = set(cluster_near_duplicates([text for _, text in line_deduped]))
    assert (
        near_deduped == [line_deduped[i] for i in sorted(representatives)]
        and injected_rows[2] not in near_deduped
    )

    assert set(mixed) < set(near_deduped) and 1 < max(Counter(mixed).values()) <= 3
    assert_rows_equal(decode(results[-1], vocabulary), mixed)
