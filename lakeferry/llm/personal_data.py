"""PII detection and redaction using weak supervision, without Python UDFs.

1. Broad patterns extract candidate spans, and regex, gazetteer and context labelers vote on each.
2. A label model estimates each labeler's accuracy from all candidates.
3. Its posteriors provide training labels for a logistic span classifier, which also uses each
   span's kind and shape. The classifier decides on every span with at least one positive vote.

Email addresses, IP addresses, card numbers and international phone numbers are ``certain``: they
are detected if and only if their format is valid, but are still used to train both models. The
classifier handles all other `span_labelers.PII_KINDS`. Texts are read once and never shuffled.
"""

from collections.abc import Sequence
from operator import add

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lakeferry.llm.corpus import document_id, text_or_empty
from lakeferry.llm.expressions import (
    bind,
    extract_substrings,
    find_gaps,
    logistic,
    merge_spans,
    prefix_scan,
)
from lakeferry.llm.label_model import count_patterns, fit_label_model
from lakeferry.llm.span_labelers import (
    CONTEXT_CHARS,
    PII_KINDS,
    LABELERS,
    SHAPE_FEATURES,
    PiiKind,
    shape_features,
    build_prefilters,
)
from lakeferry.operators.columns import with_columns_once
from lakeferry.plans.scratch import materialize

# The first control character delimits matches. Any already in the text are replaced by the second.
_FENCE, _NOT_A_FENCE = "\x01", "\x02"

_L2_PENALTY = 1.0
_NEWTON_STEPS = 50


def find_personal_data(
    docs: DataFrame, kinds: Sequence[PiiKind] = PII_KINDS, min_probability: float = 0.6
) -> DataFrame:
    """Return each ``doc_id`` with its PII ``spans``, sorted by start and then by ``kinds`` order.

    A span has a ``kind``, ``start`` and ``stop`` in code points, the classifier's ``probability``
    and a ``certain`` flag. Matches of one kind are leftmost and non-overlapping, and a match that
    fails validation is not retried on its substrings. ``certain`` spans of different kinds may
    overlap; any other is dropped if an earlier span covers it. Null and empty texts have no spans.
    """
    return _with_spans(docs, document_id(), kinds, min_probability).toDF(
        "doc_id", "spans"
    )


def redact_personal_data(
    docs: DataFrame,
    mask: str = "[REDACTED]",
    kinds: Sequence[PiiKind] = PII_KINDS,
    min_probability: float = 0.6,
) -> DataFrame:
    """Replace each merged PII span with ``mask``, preserving all columns. Null text stays null."""
    text = F.col("carried.text")
    redacted = F.array_join(
        extract_substrings(text, find_gaps(F.col("runs"), F.length(text))), mask
    )
    docs_with_spans = _with_spans(docs, F.struct("*"), kinds, min_probability)
    rows = with_columns_once(docs_with_spans, {"runs": merge_spans(F.col("spans"))})
    row = F.col("carried").withField(
        "text", F.when(F.size("runs") > 0, redacted).otherwise(text)
    )
    return rows.select(row.alias("row")).select("row.*")


def fit_span_classifier(
    patterns: np.ndarray, counts: np.ndarray, num_kinds: int
) -> np.ndarray:
    """Fit logistic regression weights for votes, shapes and kinds, in that order.

    Each pattern holds a candidate's votes, shape features and kind index, and ``counts`` gives its
    frequency. Candidates with no votes do not affect the fit. Weights are regularized towards the
    label model's, so patterns unseen in the corpus are scored by their votes.
    """
    votes = patterns[:, : len(LABELERS)]
    label_model = fit_label_model(votes, counts, balance=0.5)
    features = np.column_stack(
        [patterns[:, :-1], np.eye(num_kinds)[patterns[:, -1].astype(int)]]
    )
    posteriors = label_model.posteriors(votes)
    # Train on each candidate's most likely label, weighted by the label model's confidence.
    targets = posteriors > 0.5
    counts = counts * np.abs(2 * posteriors - 1)
    prior = np.concatenate(
        [label_model.weights, np.zeros(len(SHAPE_FEATURES) + num_kinds)]
    )
    weights = prior.copy()
    for _ in range(_NEWTON_STEPS):
        predictions = 1 / (1 + np.exp(-features @ weights))
        gradient = features.T @ (counts * (predictions - targets)) + _L2_PENALTY * (
            weights - prior
        )
        hessian = (features.T * (counts * predictions * (1 - predictions))) @ features
        step = (
            np.linalg.pinv(hessian + _L2_PENALTY * np.eye(len(prior)), hermitian=True)
            @ gradient
        )
        weights -= step / max(1, np.abs(step).max())
    return weights


def _with_spans(
    docs: DataFrame,
    passthrough_col: Column,
    kinds: Sequence[PiiKind],
    min_probability: float,
) -> DataFrame:
    sanitized_text = F.replace(text_or_empty(), F.lit(_FENCE), F.lit(_NOT_A_FENCE))
    texts = docs.select(passthrough_col.alias("carried"), sanitized_text.alias("text"))
    texts = with_columns_once(texts, build_prefilters(F.col("text")))
    candidates_by_kind = (
        _extract_candidates(kind, idx) for idx, kind in enumerate(kinds)
    )
    candidates = F.sort_array(F.concat(*candidates_by_kind)).alias("candidates")
    candidates_df = materialize(texts.select("carried", candidates))

    # Each kind has at most 216 vote patterns and 8 shape patterns.
    num_features = len(LABELERS) + len(SHAPE_FEATURES)
    pattern = F.array_append("features", F.col("kind"))
    pattern_counts = count_patterns(
        candidates_df.select(F.inline("candidates")), pattern, num_features + 1
    )
    weights = fit_span_classifier(*pattern_counts, len(kinds)).tolist()

    def classify_candidate(candidate: Column) -> Column:
        features = candidate["features"]
        kind_index = candidate["kind"]
        logit_terms = (
            features[idx] * weight for idx, weight in enumerate(weights[:num_features])
        )
        probability = logistic(
            sum(logit_terms, F.lit(weights[num_features:])[kind_index])
        )
        is_certain = F.lit([kind.certain for kind in kinds])[kind_index]
        is_valid = features[LABELERS.index("format")] > 0
        has_positive_vote = F.array_max(F.slice(features, 1, len(LABELERS))) > 0
        is_accepted = has_positive_vote & (probability >= min_probability)
        return F.struct(
            candidate["start"].alias("start"),
            candidate["stop"].alias("stop"),
            F.lit([kind.name for kind in kinds])[kind_index].alias("kind"),
            probability.alias("probability"),
            is_certain.alias("certain"),
            F.when(is_certain, is_valid).otherwise(is_accepted).alias("accepted"),
        )

    accepted_spans = F.filter(
        F.transform("candidates", classify_candidate), lambda span: span["accepted"]
    )
    return candidates_df.select(
        "carried", bind(accepted_spans, _drop_covered_spans).alias("spans")
    )


def _extract_candidates(kind: PiiKind, kind_index: int) -> Column:
    """Extract a kind's matches from ``text`` as (``start``, ``kind``, ``stop``, ``features``)."""
    delimited_text = F.regexp_replace("text", kind.pattern, f"{_FENCE}$0{_FENCE}")

    def build_candidates(parts: Column, stops: Column) -> Column:
        # Parts alternate between unmatched text and matches, so matches are at odd indices.
        def build_candidate(_: Column, match_index: Column) -> Column:
            idx = 2 * match_index + 1
            features = bind(
                F.right(parts[idx - 1], F.lit(CONTEXT_CHARS)),
                lambda context: F.concat(
                    kind.votes(parts[idx], context), shape_features(parts[idx], context)
                ),
            )
            return F.struct(
                stops[idx - 1].alias("start"),
                F.lit(kind_index).alias("kind"),
                stops[idx].alias("stop"),
                features.alias("features"),
            )

        return F.transform(
            F.array_repeat(F.lit(0), F.shiftright(F.size(parts), 1)), build_candidate
        )

    def locate_candidates(parts: Column) -> Column:
        stops = prefix_scan(F.transform(parts, lambda part: F.length(part)), add)
        return F.when(
            F.size(parts) > 1, bind(stops, lambda ends: build_candidates(parts, ends))
        )

    passes_prefilter = F.col(kind.sign) if kind.sign else F.lit(True)
    return F.coalesce(
        F.when(
            passes_prefilter, bind(F.split(delimited_text, _FENCE), locate_candidates)
        ),
        F.array(),
    )


def _drop_covered_spans(spans: Column) -> Column:
    def filter_spans(max_stops: Column) -> Column:
        return F.filter(
            spans,
            lambda span, idx: span["certain"]
            | (idx == 0)
            | (span["stop"] > max_stops[idx - 1]),
        )

    remaining = bind(prefix_scan(spans["stop"], F.greatest), filter_spans)
    return F.transform(remaining, lambda span: span.dropFields("accepted"))
