"""Test PII detection and redaction. All names, numbers, addresses and keys are synthetic."""

import hashlib
import random

import pytest

from lakeferry.llm import queries
from lakeferry.llm.personal_data import find_personal_data, redact_personal_data
from tests.llm.brute_force import (
    HIGH_CONFIDENCE_PII_PATTERNS,
    find_high_confidence_pii_spans,
)
from tests.llm.corpora import documents, collect_by_doc_id

PII_EXAMPLES = {
    "Contact Maria Garcia about it.": ("name", "Maria Garcia"),
    "We met Dr. Zorblat Quenn there.": ("name", "Zorblat Quenn"),
    "Please call (415) 555-0132 today.": ("tel", "(415) 555-0132"),
    "Her SSN: 219-09-9999.": ("ssn", "219-09-9999"),
    "Pay to GB82 WEST 1234 5698 7654 32 soon.": ("iban", "GB82 WEST 1234 5698 7654 32"),
    'set token = "0a1b2c3d4e5f6a7b8c9d0e1f" first': (
        "secret",
        "0a1b2c3d4e5f6a7b8c9d0e1f",
    ),
    "He was born on 1984-03-09 at home.": ("birthdate", "1984-03-09"),
    "She lives at 12 Elm Street now.": ("address", "12 Elm Street"),
    "Dial +1 (415) 555-0132 now.": ("phone", "+1 (415) 555-0132"),
}

NON_PII_EXAMPLES = [
    "It is under the General Public License, version 3.",
    "The Long Winter began on 1984-03-09.",
    "See commit 0a1b2c3d4e5f6a7b8c9d0e1f for more.",
    "The totals were 300 400 5000 and 999.1.1.1 in all.",
    "The The The The",
    "Walk down Victoria Street to Saint Mary Church.",
]


def format_spans(spans):
    return ",".join(f"{kind}:{start}:{stop}" for kind, start, stop in spans)


@pytest.mark.parametrize("ansi", [True, False])
def test_high_confidence_spans_match_reference_regexes(
    spark, tmp_path, configure, ansi
):
    configure("spark.sql.ansi.enabled", ansi)
    rng = random.Random(ansi)
    parts = [
        *"0125.. -+@(a_😀\n\x01$",
        "255",
        "256",
        "007",
        "1.2.",
        "a@b.c",
        "4111 1111 1111 1111",
    ]
    texts = ["".join(rng.choices(parts, k=rng.randrange(60))) for _ in range(1_500)]
    texts += [
        "a@b.c_d@e.f",
        "1.2.3.4.5.6.7.8",
        "0001.0255.0.00",
        "+4111111111119",
        None,
        "",
    ]
    documents(spark, texts).write.parquet(f"{tmp_path}/documents.parquet")
    result = queries.personal_data(spark, str(tmp_path))
    for text, (*counts, digest, spans) in zip(
        texts, collect_by_doc_id(result, *result.columns[1:])
    ):
        expected = find_high_confidence_pii_spans(text)
        assert (
            digest == hashlib.sha256(format_spans(expected).encode()).hexdigest()
        ), text
        assert counts == [
            sum(span[0] == kind for span in expected)
            for kind in HIGH_CONFIDENCE_PII_PATTERNS
        ]
        high_confidence_spans = [
            span
            for span in spans.split(",")
            if span.split(":")[0] in HIGH_CONFIDENCE_PII_PATTERNS
        ]
        assert ",".join(high_confidence_spans) == format_spans(expected)


@pytest.mark.parametrize("in_a_corpus", [False, True])
def test_classifier_detects_pii_without_false_positives(
    spark, small_texts, in_a_corpus
):
    texts = [*PII_EXAMPLES, *NON_PII_EXAMPLES]
    result = find_personal_data(documents(spark, texts + small_texts * in_a_corpus))
    detected_pii = [
        [(span["kind"], text[span["start"] : span["stop"]]) for span in spans]
        for text, spans in zip(texts, collect_by_doc_id(result, "spans"))
    ]
    assert detected_pii == [[span] for span in PII_EXAMPLES.values()] + [[]] * len(
        NON_PII_EXAMPLES
    )


def test_detection_handles_long_repetitive_texts_and_many_spans(spark):
    fragments = ["1", "1 ", "a", "a.", "Ab ", "+1 (", "-"]
    texts = [f"{fragment * 200_000} @" for fragment in fragments] + [
        "x@y" + ".z" * 100_000,
        "é a@b.c " * 20_000,
    ]
    span_counts = find_personal_data(documents(spark, texts)).selectExpr(
        "doc_id", "size(spans) AS n"
    )
    assert collect_by_doc_id(span_counts, "n") == [0] * len(fragments) + [1, 20_000]


def test_redaction_masks_overlapping_spans_once(spark):
    docs = documents(spark, ["😀 a@b.example or +4111111111119!", "nothing\x01", None])
    expected = ["😀 # or #!", "nothing\x01", None]
    assert collect_by_doc_id(redact_personal_data(docs, "#"), "text") == expected


def test_redaction_handles_long_text_with_many_spans(spark):
    non_pii_segments = [f" {'😀é' * (i % 7)}\r\n" for i in range(60_000)] + [
        " 😀é" * 50_000,
        "",
    ]
    redacted = redact_personal_data(
        documents(spark, ["a@b.example".join(non_pii_segments)]), "#"
    )
    assert collect_by_doc_id(redacted, "text") == ["#".join(non_pii_segments)]
