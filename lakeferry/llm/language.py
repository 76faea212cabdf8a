"""Language identification with one unigram model per language over a fixed vocabulary.

A text's likelihood under a language is the sum over all its tokenizations into subword pieces,
computed with the forward algorithm. That sum factors over segments whose boundaries no piece can
cross (mostly words), so each distinct segment is scored once per chunk. Case, ASCII digits and
ASCII punctuation are ignored.
"""

from collections.abc import Iterator
from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lakeferry.llm.arrays import lengths_to_run_ids
from lakeferry.llm.chunks import (
    Columns,
    map_chunks,
    map_partitions,
    pack_strings,
    unpack_strings,
)
from lakeferry.llm.corpus import document_id, text_or_empty
from lakeferry.llm.lattice import iter_lattices
from lakeferry.llm.vocabulary import Vocabulary
from lakeferry.plans.scratch import materialize

UNDETERMINED = "und"

# The model is sent to every task. At this limit, with 32,000 pieces per language, it is 64 MB.
MAX_LANGUAGES = 500

_PSEUDO_COUNT = 0.01
_UNKNOWN_PRIOR = 1e-6
_CHUNK_BYTES = 1 << 23
_SPACE = 32
_LETTER_LOOKUP = np.array(
    [byte if byte > 127 or chr(byte).isalpha() else _SPACE for byte in range(256)],
    np.uint8,
)


@dataclass(frozen=True)
class LanguageModel:
    """A log prior and a row of piece log probabilities for each language."""

    vocabulary: Vocabulary
    languages: tuple[str, ...]
    log_priors: np.ndarray
    log_probabilities: np.ndarray

    def with_unknown_language(self) -> "LanguageModel":
        """Return a copy with an unknown language appended, whose piece distribution is uniform."""
        uniform = _smoothed_log_probs(np.zeros((1, self.vocabulary.size)))
        return replace(
            self,
            languages=(*self.languages, UNDETERMINED),
            log_priors=np.append(self.log_priors, np.log(_UNKNOWN_PRIOR)),
            log_probabilities=np.vstack([self.log_probabilities, uniform]),
        )


def fit_language_model(
    labelled: DataFrame,
    vocabulary: Vocabulary,
    documents_per_language: int = 2_000,
    iterations: int = 3,
) -> LanguageModel:
    """Learn piece probabilities from ``text`` and ``lang`` by expectation-maximisation.

    Rows with a null ``lang`` are skipped. Priors are estimated from all remaining rows, and piece
    probabilities from a hash-based sample of at most ``documents_per_language`` full texts per
    language. Duplicate rows are sampled at most once.
    """
    sample_key = F.pmod(F.xxhash64("doc_id", "text"), F.lit(1 << 53)) / (1 << 53)
    labelled = labelled.select(
        F.col("lang").cast("string"),
        text_or_empty().alias("text"),
        sample_key.alias("draw"),
    ).filter("lang IS NOT NULL")
    doc_counts = dict(
        sorted(labelled.groupBy("lang").count().limit(MAX_LANGUAGES + 1).collect())
    )
    if len(doc_counts) > MAX_LANGUAGES:
        raise ValueError(f"lang has more than {MAX_LANGUAGES} values")
    piece_counts = np.zeros((len(doc_counts), vocabulary.size))
    if doc_counts:
        sample = _sample_per_language(labelled, doc_counts, documents_per_language)
        segment_counts = materialize(_count_segments(sample, vocabulary))
        for _ in range(iterations):
            piece_counts = _expected_counts(
                segment_counts, vocabulary, _smoothed_log_probs(piece_counts)
            )
    log_priors = _smoothed_log_probs(np.array(list(doc_counts.values())))
    return LanguageModel(
        vocabulary, tuple(doc_counts), log_priors, _smoothed_log_probs(piece_counts)
    )


def identify_languages(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """Return each ``doc_id`` with its most likely language ``lang_pred`` and posterior ``score``.

    The posterior accounts for an unknown language, so text in an unseen script scores low. Ties
    are broken alphabetically. Text that is null or contains no letters gets `UNDETERMINED` and a
    score of 0, as does every text if the model has no trained languages.
    """
    return _predict_languages(docs, model, document_id()).withColumnRenamed(
        "carried", "doc_id"
    )


def filter_by_language_score(
    docs: DataFrame, model: LanguageModel, min_score: float = 0.5
) -> DataFrame:
    """Keep documents whose identified language scores at least ``min_score``, with all columns."""
    predictions = _predict_languages(docs, model, F.struct("*"))
    is_accepted = (F.col("lang_pred") != UNDETERMINED) & (F.col("score") >= min_score)
    return predictions.filter(is_accepted).select("carried.*")


def _sample_per_language(
    labelled: DataFrame, doc_counts: dict[str, int], limit: int
) -> DataFrame:
    """Sample each language's texts with the lowest ``draw``, encoding ``language`` as an index."""
    language_id = (F.array_position(F.lit(list(doc_counts)), F.col("lang")) - 1).cast(
        "int"
    )

    def is_below_threshold(thresholds: list[float]) -> Column:
        return F.col("draw") < F.get(F.lit(thresholds), "language")

    # Downsample first, so even a large language has few enough rows to compute the exact cutoff.
    fractions = [(1.5 * limit + 20) / count for count in doc_counts.values()]
    candidates = labelled.withColumn("language", language_id).filter(
        is_below_threshold(fractions)
    )
    candidates = materialize(candidates.distinct())
    first_excluded = F.get(F.sort_array(F.collect_list("draw")), limit)
    cutoffs = dict(candidates.groupBy("lang").agg(first_excluded).collect())
    sample = candidates.filter(
        is_below_threshold([cutoffs.get(name) or 1.0 for name in doc_counts])
    )
    return sample.select("language", F.make_valid_utf8("text").alias("text"))


def _count_segments(sample: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    def count_chunk_segments(chunk: pa.RecordBatch) -> Columns:
        segments, segment_ids, row_ids = _split_segments(chunk["text"], vocabulary)
        language_ids = chunk["language"].to_numpy().astype(np.int64)
        pairs, counts = np.unique(
            language_ids[row_ids] << 32 | segment_ids, return_counts=True
        )
        return {
            "language": pairs >> 32,
            "stretch": segments.take(pairs & 0xFFFFFFFF),
            "uses": counts,
        }

    schema = "language int, stretch binary, uses bigint"
    partial_counts = map_chunks(sample, count_chunk_segments, schema, _CHUNK_BYTES)
    return partial_counts.groupBy("language", "stretch").agg(
        F.sum("uses").alias("uses")
    )


def _expected_counts(
    segment_counts: DataFrame, vocabulary: Vocabulary, log_probs: np.ndarray
) -> np.ndarray:
    """Compute the expected piece counts per language under the current ``log_probs`` (E-step)."""

    def accumulate_piece_counts(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        expected = np.zeros(log_probs.size)
        for batch in batches:
            for rows, lattice in iter_lattices(vocabulary, batch["stretch"]):
                edge_rows = lattice.edge_strings()
                flat_indices = (
                    batch["language"][rows].to_numpy()[edge_rows] * vocabulary.size
                    + lattice.pieces
                )
                posteriors = lattice.edge_posteriors(
                    log_probs.reshape(-1)[flat_indices]
                )
                np.add.at(
                    expected,
                    flat_indices,
                    posteriors * batch["uses"][rows].to_numpy()[edge_rows],
                )
        nonzero_indices = np.flatnonzero(expected)
        yield {"cell": nonzero_indices, "uses": expected[nonzero_indices]}

    partial_counts = map_partitions(
        segment_counts, accumulate_piece_counts, "cell bigint, uses double"
    )
    totals = partial_counts.groupBy("cell").agg(F.sum("uses").alias("uses")).toArrow()
    counts = np.zeros(log_probs.size)
    counts[totals["cell"].to_numpy()] = totals["uses"].to_numpy()
    return counts.reshape(log_probs.shape)


def _smoothed_log_probs(counts: np.ndarray) -> np.ndarray:
    smoothed = counts + _PSEUDO_COUNT
    return np.log(smoothed / smoothed.sum(axis=-1, keepdims=True)).astype(np.float32)


def _predict_languages(
    docs: DataFrame, model: LanguageModel, passthrough: Column
) -> DataFrame:
    num_trained, model = len(model.languages), model.with_unknown_language()
    names = pa.array(model.languages)

    def score_languages(chunk: pa.RecordBatch) -> Columns:
        best = np.full(len(chunk), num_trained)
        score = np.zeros(len(chunk))
        if num_trained:
            has_letter = chunk["has_letter"].to_numpy(zero_copy_only=False)
            log_joint = (
                log_likelihoods(chunk["text"], model)[has_letter] + model.log_priors
            )
            log_posteriors = (
                log_joint - np.logaddexp.reduce(log_joint, axis=1, keepdims=True)
            )[:, :num_trained]
            best[has_letter], score[has_letter] = log_posteriors.argmax(axis=1), np.exp(
                log_posteriors.max(axis=1)
            )
        return {
            "carried": chunk["carried"],
            "lang_pred": names.take(best),
            "score": score,
        }

    texts = docs.select(
        passthrough.alias("carried"),
        F.make_valid_utf8(text_or_empty()).alias("text"),
        text_or_empty().rlike(r"\p{L}").alias("has_letter"),
    )
    schema = texts.select(
        "carried", F.lit("").alias("lang_pred"), F.lit(0.0).alias("score")
    ).schema
    return map_chunks(texts, score_languages, schema, _CHUNK_BYTES)


def log_likelihoods(texts: pa.Array, model: LanguageModel) -> np.ndarray:
    """Return a log-likelihood matrix with one row per text and one column per language."""
    segments, segment_ids, row_ids = _split_segments(texts, model.vocabulary)
    scores = np.empty((len(model.languages), len(segments)), np.float32)
    for segment_slice, lattice in iter_lattices(model.vocabulary, segments):
        for language_id, log_probs in enumerate(model.log_probabilities):
            forward_scores = lattice.forward(log_probs[lattice.pieces], np.logaddexp)
            scores[language_id, segment_slice] = forward_scores[lattice.last]
    return np.column_stack(
        [
            np.bincount(row_ids, lang_scores[segment_ids], len(texts))
            for lang_scores in scores
        ]
    )


def _split_segments(
    texts: pa.Array, vocabulary: Vocabulary
) -> tuple[pa.Array, np.ndarray, np.ndarray]:
    """Return the distinct segments, and the segment index and row index of each occurrence."""
    segments, offsets = vocabulary.stretches(_normalize_texts(texts))
    encoded = segments.dictionary_encode()
    return (
        encoded.dictionary,
        encoded.indices.to_numpy(),
        lengths_to_run_ids(np.diff(offsets)),
    )


def _normalize_texts(texts: pa.Array) -> pa.Array:
    """Reduce each text to its lowercase words, each preceded by a single space."""
    data, offsets = unpack_strings(
        pc.binary_replace_slice(pc.utf8_lower(texts), 0, 0, " ")
    )
    data = _LETTER_LOOKUP[data]
    is_space = np.append(data == _SPACE, True)
    extra_spaces = np.flatnonzero(is_space[:-1] & is_space[1:])
    return pack_strings(
        np.delete(data, extra_spaces), offsets - np.searchsorted(extra_spaces, offsets)
    )
