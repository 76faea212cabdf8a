"""Test n-best segmentation against brute-force enumeration, and decoding with exact round trips."""

import numpy as np
import pyarrow as pa
import pytest
import sentencepiece
from hypothesis import given, settings
from hypothesis import strategies as st

from lakeferry.llm import queries
from lakeferry.llm.segmentation import segment, decode_to_bytes
from lakeferry.llm.tokenizing import decode, encode, explode_segmentations
from lakeferry.llm.vocabulary import SCORE_UNIT, load_vocabulary
from tests.building import table
from tests.comparing import get_physical_plan, collect_rows
from tests.llm.brute_force import enumerate_segmentations
from tests.llm.corpora import documents, collect_by_doc_id


def collect_paths_by_document(encoded_df):
    paths = {}
    for doc_id, _, score, ids in sorted(
        collect_rows(explode_segmentations(encoded_df))
    ):
        paths.setdefault(doc_id, []).append((score, ids))
    return paths


@pytest.mark.parametrize("n_best", [1, 3, 25])
def test_n_best_segmentations_match_brute_force(spark, vocabulary, processor, n_best):
    texts = [
        "",
        "a",
        "the the the",
        "in a to of it",
        "  über\n𝒳 ",
        "nationals",
        "a b c d e f g",
    ]
    texts += ["go\ning", "in中to文the", "to1day2s", "梦"]
    piece_to_id = {
        processor.id_to_piece(piece_id): piece_id for piece_id in range(len(processor))
    }
    paths_by_doc = collect_paths_by_document(
        encode(documents(spark, texts), vocabulary, n_best)
    )
    for doc_id, text in enumerate(texts):
        all_paths = map(
            tuple, enumerate_segmentations(text and f" {text}", piece_to_id)
        )
        scores = {
            path: vocabulary.scores[list(path)].sum() * SCORE_UNIT for path in all_paths
        }
        best_scores = sorted(scores.values(), reverse=True)[:n_best]
        assert [score for score, _ in paths_by_doc[doc_id]] == best_scores
        assert [
            scores.pop(tuple(ids)) for _, ids in paths_by_doc[doc_id]
        ] == best_scores


def test_text_without_spaces_is_split_at_boundaries_no_piece_spans(vocabulary):
    chunks, offsets = vocabulary.stretches(
        pa.array(["房子就在那里", "", " two words\n"])
    )
    assert [chunk.decode() for chunk in chunks.to_pylist()] == [
        *"房子就在那里",
        " two",
        " words",
        "\n",
    ]
    assert offsets.tolist() == [0, 6, 6, 9]


def test_vocabulary_pieces_are_never_split(vocabulary, processor):
    piece_ids = [
        piece_id
        for piece_id in range(len(processor))
        if not processor.is_control(piece_id)
    ]
    pieces = vocabulary.spell(np.array(piece_ids))
    assert vocabulary.stretches(pieces)[0].to_pylist() == pieces.to_pylist()


def test_unigram_segmentation_matches_sentencepiece(spark, processor, tmp_path):
    model_pb2 = pytest.importorskip("sentencepiece.sentencepiece_model_pb2")
    model = model_pb2.ModelProto.FromString(processor.serialized_model_proto())
    model.trainer_spec.model_type = model_pb2.TrainerSpec.UNIGRAM
    for piece, score in zip(model.pieces, load_vocabulary().scores * SCORE_UNIT):
        piece.score = score - len(piece.piece) % 3
    (path := tmp_path / "unigram.model").write_bytes(model.SerializeToString())
    reference_processor = sentencepiece.SentencePieceProcessor(str(path))
    texts = [
        "Unbelievably long words make segmentation interesting.",
        "Zürich liegt am See",
    ]
    paths_by_doc = collect_paths_by_document(
        encode(documents(spark, texts), load_vocabulary(str(path)), 6)
    )
    for doc_id, text in enumerate(texts):
        assert [
            ids for _, ids in paths_by_doc[doc_id]
        ] == reference_processor.nbest_encode(text, nbest_size=6)


@settings(deadline=None, database=None)
@given(st.lists(st.text() | st.text(" a\n▁<s>"), min_size=1, max_size=5))
def test_segmentation_round_trips_and_is_batch_independent(vocabulary, texts):
    batched = segment(pa.array(texts), vocabulary, 3)
    assert decode_to_bytes(batched["ids"], vocabulary).to_pylist() == [
        text.encode() for text in texts
    ]
    single = segment(pa.array(texts[-1:]), vocabulary, 3)
    assert all(single[column][0] == batched[column][-1] for column in single)


def test_nbest_query_round_trips_through_decode_and_sentencepiece(
    spark, small_corpus, small_texts, vocabulary, processor
):
    encoded_df = queries.sentencepiece_nbest(spark, small_corpus)
    assert "Exchange" not in get_physical_plan(encoded_df)
    assert all(collect_by_doc_id(encoded_df, "round_trip"))
    assert collect_by_doc_id(decode(encoded_df, vocabulary), "text") == small_texts
    for doc_id, paths in collect_paths_by_document(encoded_df).items():
        assert len({tuple(ids) for _, ids in paths}) == len(paths)
        assert {processor.decode(ids) for _, ids in paths} == {small_texts[doc_id]}


def test_long_texts_round_trip_with_and_without_spaces(spark, vocabulary):
    texts = ["many words " * 200_000, "a" * 30_000, "梦" * 500_000, " " * 5_000, None]
    decoded_df = decode(encode(documents(spark, texts), vocabulary), vocabulary)
    assert collect_by_doc_id(decoded_df, "text") == [text or "" for text in texts]


def test_decode_handles_null_control_and_invalid_ids(spark, vocabulary, processor):
    word_id, lead_byte_id = processor.piece_to_id(["▁the", "<0xC3>"])
    id_sequences = [
        None,
        [processor.bos_id(), word_id],
        [word_id, None, -4, 10**6],
        [lead_byte_id],
    ]
    decoded_df = decode(
        table(spark, "doc_id int, ids array<int>", enumerate(id_sequences)), vocabulary
    )
    assert collect_by_doc_id(decoded_df, "text") == ["", "the", "the" + "�" * 3, "�"]
