"""Test the forward algorithm against brute force, and language ID against held-out labels."""

from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from lakeferry.llm import language, queries
from lakeferry.llm.corpus import is_held_out, read_documents
from lakeferry.llm.lattice import Lattice
from tests.building import table
from tests.comparing import assert_rows_equal, collect_rows
from tests.llm.brute_force import enumerate_segmentations
from tests.llm.corpora import documents, collect_by_doc_id


@pytest.mark.parametrize("text", ["then", "über alles", "a𝒳b", "房子in那里 to"])
def test_scores_and_expected_counts_sum_over_all_segmentations(
    vocabulary, processor, text
):
    piece_ids = {processor.id_to_piece(piece): piece for piece in range(len(processor))}
    scores = np.log(np.random.default_rng(0).random((2, vocabulary.size)))
    paths = list(enumerate_segmentations(f" {text}", piece_ids))
    path_probs = np.exp([scores[:, path].sum(axis=1) for path in paths])
    model = language.LanguageModel(vocabulary, ("x", "y"), np.zeros(2), scores)
    log_likelihoods = language.log_likelihoods(
        pa.array([f"{text.upper()}, 12!"]), model
    )
    assert log_likelihoods[0] == pytest.approx(np.log(path_probs.sum(axis=0)), abs=1e-4)

    expected = Counter()
    for path, posterior in zip(paths, path_probs[:, 0] / path_probs[:, 0].sum()):
        expected.update(
            {piece: posterior * count for piece, count in Counter(path).items()}
        )
    lattice = Lattice(vocabulary, pa.array([f" {text}"]))
    counts = np.bincount(
        lattice.pieces, lattice.edge_posteriors(scores[0, lattice.pieces])
    )
    assert {piece: counts[piece] for piece in np.flatnonzero(counts)} == pytest.approx(
        expected
    )


def test_held_out_predictions_are_accurate_without_label_leakage(
    spark, medium_tables, tmp_path
):
    docs = read_documents(spark, medium_tables)
    predictions = queries.language_id(spark, medium_tables)
    held_out = predictions.where("held_out").join(docs, "doc_id").toPandas()
    assert len(held_out) > 150 and held_out.score.between(0, 1).all()
    assert (held_out.lang_pred == held_out.lang).mean() >= 0.99

    mislabelled = docs.withColumn(
        "lang", F.when(is_held_out(), "xx").otherwise(F.col("lang"))
    )
    mislabelled.drop("source").write.parquet(f"{tmp_path}/documents.parquet")
    mislabelled_predictions = queries.language_id(spark, str(tmp_path))
    assert_rows_equal(
        mislabelled_predictions.drop("score"), collect_rows(predictions.drop("score"))
    )


def test_texts_without_letters_are_undetermined_and_low_scores_are_filtered(
    spark, vocabulary
):
    samples = {
        "en": "the house is there ",
        "de": "das Haus ist dort ",
        "ru": "дом там ",
    }
    rows = [
        (doc_id, text * 1_000, lang)
        for doc_id, (lang, text) in enumerate(samples.items())
    ]
    labelled = table(
        spark, "doc_id int, text string, lang string", [*rows, (4, "lost", None)]
    )
    model = language.fit_language_model(labelled, vocabulary)
    texts = [
        "THE HOUSE",
        "das " * 200_000,
        "Дом",
        None,
        "",
        "12 ?! ½",
        "房子就在那里" * 5,
    ]
    docs = documents(spark, texts)
    predictions = collect_by_doc_id(
        language.identify_languages(docs, model), "lang_pred", "score"
    )
    assert [lang for lang, _ in predictions[:3]] == ["en", "de", "ru"]
    assert predictions[3:6] == [("und", 0)] * 3
    assert collect_by_doc_id(
        language.filter_by_language_score(docs, model), "doc_id"
    ) == [0, 1, 2]


def test_ties_break_alphabetically_and_empty_model_predicts_undetermined(
    spark, vocabulary
):
    tied_docs = table(
        spark, "doc_id int, text string, lang string", [(1, "a", "y"), (2, "a", "x")]
    )
    for labelled, expected in (
        (tied_docs, ("x", 0.5)),
        (tied_docs.limit(0), ("und", 0)),
    ):
        predictions = language.identify_languages(
            tied_docs, language.fit_language_model(labelled, vocabulary)
        )
        assert (
            collect_by_doc_id(predictions, "lang_pred", "score")
            == [pytest.approx(expected)] * 2
        )


def test_training_set_is_capped_at_sample_size(spark, vocabulary):
    def fit_log_probs(num_docs):
        labelled = spark.range(num_docs).selectExpr(
            "id doc_id", "'the' text", "'en' lang"
        )
        return language.fit_language_model(
            labelled, vocabulary, 5, iterations=1
        ).log_probabilities

    assert np.array_equal(
        fit_log_probs(1_000), fit_log_probs(5)
    ) and not np.array_equal(fit_log_probs(4), fit_log_probs(5))


def test_training_row_duplicated_beyond_sample_size_counts_once(spark, vocabulary):
    def fit_log_probs(num_copies):
        labelled = spark.range(num_copies).selectExpr(
            "7 doc_id", "'the' text", "'en' lang"
        )
        return language.fit_language_model(
            labelled, vocabulary, 5, iterations=1
        ).log_probabilities

    assert np.array_equal(fit_log_probs(20), fit_log_probs(1))
