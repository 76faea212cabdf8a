"""From raw documents to a deduplicated, mixed and tokenized training corpus.

Each stage takes a SparkSession, the previous stage's output, and the raw table directory. All
stages except the last preserve the input columns. Each stage's output is materialized under
``spark.checkpoint.dir``, so losing an executor only requires recomputing part of one stage.

Usage: spark-submit corpus_pipeline.py TABLES OUTPUT
"""

import argparse

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lakeferry.llm.corpus import corpus_settings, is_held_out, read_documents
from lakeferry.llm.language import fit_language_model, filter_by_language_score
from lakeferry.llm.line_dedup import drop_repeated_lines
from lakeferry.llm.mixing import assign_cyclic_weights, mix_documents
from lakeferry.llm.near_dedup import drop_near_duplicates
from lakeferry.llm.queries import SOURCE_WEIGHTS
from lakeferry.llm.tokenizing import encode
from lakeferry.llm.vocabulary import load_vocabulary
from lakeferry.plans.scratch import materialize
from lakeferry.session import build_session


def identify_language(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that contain no letters or have a low language score.

    If there are no ``lang`` labels to train on, all documents are dropped.
    """
    return filter_by_language_score(
        docs, fit_language_model(docs.filter(~is_held_out()), load_vocabulary())
    )


def deduplicate_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the first occurrence of each line, and drop documents that end up empty."""
    return drop_repeated_lines(docs).withColumn(
        "n_chars", F.length("text").cast("long")
    )


def deduplicate_documents(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep exactly one row per near-duplicate cluster, choosing the lowest document ID."""
    return drop_near_duplicates(docs)


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Sample each document up to three times to match the source weights, preserving its ID."""
    return mix_documents(docs, assign_cyclic_weights(docs, SOURCE_WEIGHTS))


def tokenize(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Encode each document with its n-best segmentations, and verify that it decodes."""
    return encode(docs, load_vocabulary())


STAGES = [
    ("language_id", identify_language),
    ("line_dedup", deduplicate_lines),
    ("near_dedup", deduplicate_documents),
    ("source_mix", mix_sources),
    ("sentencepiece_nbest", tokenize),
]


def run_pipeline(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the ``documents`` table in ``sf_dir``. Empty input yields empty output."""
    docs = read_documents(spark, sf_dir)
    with corpus_settings(spark):
        for _, stage in STAGES:
            docs = materialize(stage(spark, docs, sf_dir))
    return docs


if __name__ == "__main__":
    parser = argparse.ArgumentParser(description=__doc__.partition("\n")[0])
    parser.add_argument("tables", help="folder that holds documents.parquet")
    parser.add_argument("output", help="new folder for the tokenized corpus")
    options = parser.parse_args()
    run_pipeline(build_session(), options.tables).write.parquet(options.output)
