"""SentencePiece N-best encoding and decoding. Neither requires a shuffle.

Segmentations are ranked by the summed log probabilities of their pieces, which matches how a
unigram model ranks them. With a BPE model, every segmentation is valid and decodes losslessly, but
the top-ranked one may differ from the result of applying the model's merges in order.
"""

from collections.abc import Iterator

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lakeferry.llm.chunks import Columns, map_chunks, map_partitions
from lakeferry.llm.corpus import document_id, text_bytes
from lakeferry.llm.expressions import slice_array, find_gaps
from lakeferry.llm.segmentation import segment, decode_to_bytes
from lakeferry.llm.vocabulary import Vocabulary

_EDITS_FIELD = "edits: array<struct<start: int, stop: int, ids: array<int>>>"
_ENCODED_SCHEMA = (
    "doc_id bigint, n_tokens bigint, ids array<int>, score double, "
    f"alternatives array<struct<score: double, {_EDITS_FIELD}>>, round_trip boolean"
)

_CHUNK_BYTES = 1 << 22
_DECODE_BATCH_SIZE = 500


def encode(docs: DataFrame, vocabulary: Vocabulary, n_best: int = 4) -> DataFrame:
    """Return ``n_tokens``, ``ids`` and ``score`` of the best segmentation for each ``doc_id``.

    ``alternatives`` holds the next best segmentations, up to ``n_best`` including the best. Each
    is stored as a score and its ``edits`` relative to the best; `explode_segmentations` expands
    them. Ties are broken deterministically from the text alone. ``round_trip`` is true if the ids
    decode to the original text. Null or empty text has no ids, no alternatives and a score of 0.
    """
    if n_best < 1:
        raise ValueError("n_best must be positive")

    def encode_texts(chunk: pa.RecordBatch) -> Columns:
        best = segment(chunk["text"], vocabulary, n_best)
        return best | {
            "doc_id": chunk["doc_id"],
            "n_tokens": best["ids"].value_lengths(),
            "round_trip": pc.equal(
                decode_to_bytes(best["ids"], vocabulary), chunk["text"]
            ),
        }

    texts = docs.select(document_id(), text_bytes())
    return map_chunks(texts, encode_texts, _ENCODED_SCHEMA, _CHUNK_BYTES)


def explode_segmentations(encoded: DataFrame) -> DataFrame:
    """Return one row per segmentation from `encode`: ``doc_id``, ``rank``, ``score``, ``ids``."""
    best_ids = F.col("ids")

    def concat_gap_and_edit(gap: Column, edit: Column) -> Column:
        return F.concat(slice_array(best_ids, gap), F.coalesce(edit["ids"], F.array()))

    def apply_edits(alternative: Column) -> Column:
        edits = alternative["edits"]
        ids = F.flatten(
            F.zip_with(find_gaps(edits, F.size(best_ids)), edits, concat_gap_and_edit)
        )
        return F.struct(alternative["score"].alias("score"), ids.alias("ids"))

    paths = F.concat(
        F.array(F.struct("score", "ids")), F.transform("alternatives", apply_edits)
    )
    ranked = encoded.select("doc_id", F.posexplode(paths).alias("place", "path"))
    return ranked.select("doc_id", (F.col("place") + 1).alias("rank"), "path.*")


def decode(encoded: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """Decode ``ids`` to ``text`` for each ``doc_id``.

    Null arrays and control ids decode to an empty string. Null ids, unknown ids and invalid
    UTF-8 bytes become U+FFFD.
    """

    def decode_ids(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        for batch in batches:
            for offset in range(0, len(batch), _DECODE_BATCH_SIZE):
                rows = batch.slice(offset, _DECODE_BATCH_SIZE)
                yield {
                    "doc_id": rows["doc_id"],
                    "text": decode_to_bytes(rows["ids"], vocabulary),
                }

    ids = encoded.select(document_id(), F.col("ids").cast("array<int>"))
    decoded = map_partitions(ids, decode_ids, "doc_id bigint, text binary")
    return decoded.withColumn("text", F.make_valid_utf8(F.col("text").cast("string")))
