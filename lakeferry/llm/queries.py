"""Queries that run each corpus operator on a directory's ``documents`` with production settings."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lakeferry.llm.corpus import is_held_out, read_documents, read_labels, text_or_empty
from lakeferry.llm.exact_dedup import find_exact_duplicates
from lakeferry.llm.language import fit_language_model, identify_languages
from lakeferry.llm.line_dedup import delete_repeated_lines
from lakeferry.llm.mixing import assign_cyclic_weights, plan_mix
from lakeferry.llm.near_dedup import find_near_duplicates
from lakeferry.llm.personal_data import find_personal_data
from lakeferry.llm.quality_classifier import (
    extract_document_features,
    fit_quality_model,
    score_quality,
)
from lakeferry.llm.quality_rules import assess_quality
from lakeferry.llm.span_labelers import PII_KINDS
from lakeferry.llm.substring_dedup import remove_repeated_substrings
from lakeferry.llm.tokenizing import encode
from lakeferry.llm.vocabulary import load_vocabulary

SOURCE_WEIGHTS = (5, 2, 1)
MIN_QUALITY_SCORE = 0.3


def line_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove lines and sequences of lines that appeared earlier in the corpus."""
    return delete_repeated_lines(read_documents(spark, data_dir))


def quality_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's basic counts and whether it passes the weighted rule vote."""
    results_df, _ = assess_quality(read_documents(spark, data_dir))
    count_cols = "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"
    return results_df.select(
        "doc_id", *count_cols, "base_failed", "kept", "p_good", "objections"
    )


def exact_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group exact duplicates, ignoring whitespace, and mark the longest in each group as kept."""
    groups_df = find_exact_duplicates(
        read_documents(spark, data_dir), rank=-F.length(text_or_empty())
    )
    return groups_df.drop("key")


def substring_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove repeats of 400+ bytes and return each document's removal counts and output hash."""
    return remove_repeated_substrings(read_documents(spark, data_dir)).select(
        "doc_id",
        "n_bytes",
        "n_removed",
        F.size("spans").cast("long").alias("n_spans"),
        F.sha2("kept_bytes", 256).alias("kept_sha256"),
    )


def language_id(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language with a model trained without the 20% holdout set."""
    docs = read_documents(spark, data_dir)
    model = fit_language_model(docs.filter(~is_held_out()), load_vocabulary())
    return identify_languages(docs, model).select(
        "doc_id", is_held_out().alias("held_out"), "lang_pred", "score"
    )


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Plan the words sampled per document for a corpus-sized mix with source weights 5, 2, 1."""
    docs = read_documents(spark, data_dir)
    return plan_mix(docs, assign_cyclic_weights(docs, SOURCE_WEIGHTS)).drop("key")


def personal_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's PII spans, with counts and a hash of those marked ``certain``."""
    certain_spans = F.filter("spans", lambda span: span["certain"])

    def count_spans(kind: str) -> Column:
        spans = F.filter("spans", lambda span: span["kind"] == kind)
        return F.size(spans).cast("long").alias(f"n_{kind}")

    def serialize_spans(spans: Column) -> Column:
        fields = "kind", "start", "stop"
        entries = F.transform(
            spans, lambda span: F.concat_ws(":", *(span[key] for key in fields))
        )
        return F.array_join(entries, ",")

    return find_personal_data(read_documents(spark, data_dir)).select(
        "doc_id",
        *(count_spans(kind.name) for kind in PII_KINDS if kind.certain),
        F.sha2(serialize_spans(certain_spans), 256).alias("base_sha256"),
        serialize_spans(F.col("spans")).alias("spans"),
    )


def quality_classifier(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's probability of good quality, training without the holdout labels."""
    features_df = extract_document_features(read_documents(spark, data_dir))
    model = fit_quality_model(
        features_df, read_labels(spark, data_dir).filter(~is_held_out())
    )
    return score_quality(features_df, model).select(
        "doc_id",
        is_held_out().alias("held_out"),
        "score",
        (F.col("score") >= MIN_QUALITY_SCORE).cast("int").alias("predicted"),
    )


def sentencepiece_nbest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's top four segmentations and whether the best one round-trips."""
    return encode(read_documents(spark, data_dir), load_vocabulary())


def near_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster near-duplicate documents with a five-word shingle similarity of at least 0.8."""
    return find_near_duplicates(read_documents(spark, data_dir)).drop("key")
