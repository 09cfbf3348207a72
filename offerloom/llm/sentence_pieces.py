"""SentencePiece tokenization: encode texts as token ids and decode them back."""

from __future__ import annotations

import os
from array import array
from collections.abc import Iterator
from dataclasses import dataclass, fields
from functools import cached_property
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import arrow_udf, make_valid_utf8
from sentencepiece.sentencepiece_model_pb2 import ModelProto, TrainerSpec

from offerloom.llm.arrays import segment_offsets
from offerloom.llm.texts import (
    Columns,
    TextBatch,
    with_text_derived_columns,
    binary_array,
)
from offerloom.llm.viterbi import Segmenter

MODEL_DIR_ENV_VAR = "TOKENIZER_DIR"
DEFAULT_MODEL = "piece_bpe_32k.model"

# The character that represents a space in a model file.
SPACE_MARKER = "▁"

# Duplicate words within a slice of this size are tokenized only once.
SLICE_BYTES = 8 * 1024 * 1024
DECODE_BATCH_SIZE = 256


@dataclass(frozen=True)
class PieceModel:
    """A lossless unigram or BPE tokenizer: every text decodes back to the original.

    ``surfaces`` holds the bytes of every token id. ``scores`` covers only normal pieces, by id.
    """

    surfaces: list[bytes]
    scores: dict[int, float]
    byte_ids: list[int]
    unknown_id: int
    by_merges: bool
    adds_space: bool

    def __getstate__(self) -> dict[str, object]:
        """Pickle only the dataclass fields; each task rebuilds its lookup tables and caches."""
        return {field.name: getattr(self, field.name) for field in fields(self)}

    def encode(self, texts: TextBatch) -> pa.Array:
        """Return the token ids of each text, tokenizing each distinct segment only once."""
        chunks = [self._segments(chunk) for chunk in texts.slices()]
        dict_array = pa.chunked_array(
            [chunk.values for chunk in chunks]
        ).dictionary_encode()
        dict_array = dict_array.combine_chunks()
        ids_by_segment = self._encode_segments(dict_array.dictionary)
        id_lists = []
        start = 0
        for chunk in chunks:
            ids = ids_by_segment.take(
                dict_array.indices.slice(start, len(chunk.values))
            )
            id_lists.append(
                pa.ListArray.from_arrays(ids.offsets.take(chunk.offsets), ids.values)
            )
            start += len(chunk.values)
        return pa.concat_arrays(id_lists)

    def decode(self, id_lists: pa.Array) -> pa.Array:
        """Decode each list of token ids to bytes."""
        surfaces, decoded = pa.array(self.surfaces), []
        for start in range(0, len(id_lists), DECODE_BATCH_SIZE):
            batch = id_lists.slice(start, DECODE_BATCH_SIZE)
            ids = batch.flatten().fill_null(-1).to_numpy()
            ids = np.where((ids >= 0) & (ids < len(surfaces)), ids, self.unknown_id)
            offsets = segment_offsets(batch.value_lengths().fill_null(0).to_numpy())
            texts = pc.binary_join(
                pa.LargeListArray.from_arrays(offsets, surfaces.take(ids)), b""
            )
            if self.adds_space:
                without_prefix = pc.binary_replace_slice(texts, 0, 1, "")
                texts = pc.if_else(pc.starts_with(texts, " "), without_prefix, texts)
            decoded.append(texts)
        return pa.concat_arrays(decoded)

    def _segments(self, texts: TextBatch) -> pa.Array:
        """Split each text into segments, mostly words, that can be tokenized independently.

        A token boundary is guaranteed between two bytes that are not adjacent in any piece.
        """
        if self.adds_space:
            prefixed = pc.binary_replace_slice(texts.strings, 0, 0, " ")
            texts = TextBatch(pc.if_else(texts.sizes > 0, prefixed, texts.strings))
        is_start = np.ones(len(texts.data) + 1, bool)
        is_start[1:-1] = ~self._may_join[texts.data[:-1], texts.data[1:]]
        is_start[texts.offsets] = True
        boundaries = np.flatnonzero(is_start)
        segments = binary_array(texts.data, np.diff(boundaries)).cast(pa.binary())
        return pa.LargeListArray.from_arrays(
            np.searchsorted(boundaries, texts.offsets), segments
        )

    def _encode_segments(self, segments: pa.Array) -> pa.Array:
        order = pc.sort_indices(segments)
        ids = array("i")
        offsets = array("i", [0])
        vocab = self._ids
        for segment in segments.take(order).cast(pa.string()):
            for piece in self._segmenter.pieces(segment.as_py()):
                if piece in vocab:
                    ids.append(vocab[piece])
                else:
                    ids.extend(self.byte_ids[byte] for byte in piece.encode())
            offsets.append(len(ids))
        ids_by_sorted_segment = pa.ListArray.from_arrays(
            np.array(offsets), np.array(ids)
        )
        return ids_by_sorted_segment.take(pc.sort_indices(order))

    @cached_property
    def _ids(self) -> dict[str, int]:
        return {self.surfaces[token_id].decode(): token_id for token_id in self.scores}

    @cached_property
    def _segmenter(self) -> Segmenter:
        scores = {piece: self.scores[token_id] for piece, token_id in self._ids.items()}
        return Segmenter(scores, self.by_merges)

    @cached_property
    def _may_join(self) -> np.ndarray:
        """Lookup table of byte pairs that can be adjacent within a piece or a UTF-8 character."""
        table = np.zeros((256, 256), bool)
        table[:, 0x80:0xC0] = True
        pieces = b"\xff".join(self.surfaces[token_id] for token_id in self.scores)
        pieces = np.frombuffer(pieces, np.uint8)
        table[pieces[:-1], pieces[1:]] = True
        return table


def load_model(path: str | None = None) -> PieceModel:
    """Load a ``.model`` file, by default ``DEFAULT_MODEL`` in ``$TOKENIZER_DIR``.

    Raises ``ValueError`` for unsupported models, such as those that normalize the text or have no
    byte fallback.
    """
    path = path or os.path.join(os.environ[MODEL_DIR_ENV_VAR], DEFAULT_MODEL)
    proto = ModelProto.FromString(Path(path).read_bytes())
    piece_type = ModelProto.SentencePiece
    trainer = proto.trainer_spec
    normalizer = proto.normalizer_spec
    error_conditions = {
        "is neither unigram nor BPE": trainer.model_type > TrainerSpec.BPE,
        "has no byte fallback": not trainer.byte_fallback,
        "normalizes characters": normalizer.precompiled_charsmap,
        "removes white space": normalizer.remove_extra_whitespaces,
        "puts spaces after words": trainer.treat_whitespace_as_suffix,
        "has user-defined or unused pieces": any(
            piece.type in (piece_type.USER_DEFINED, piece_type.UNUSED)
            for piece in proto.pieces
        ),
    }
    if errors := [message for message, applies in error_conditions.items() if applies]:
        raise ValueError(f"{path} {' and '.join(errors)}")

    surfaces = []
    scores = {}
    byte_ids = [trainer.unk_id] * 256
    for token_id, piece in enumerate(proto.pieces):
        if piece.type == piece_type.NORMAL:
            surfaces.append(piece.piece.replace(SPACE_MARKER, " ").encode())
            scores[token_id] = piece.score
        elif piece.type == piece_type.BYTE:
            surfaces.append(bytes.fromhex(piece.piece[3:5]))
            byte_ids[surfaces[-1][0]] = token_id
        else:
            surfaces.append(
                trainer.unk_surface.encode()
                if piece.type == piece_type.UNKNOWN
                else b""
            )
    is_bpe = trainer.model_type == TrainerSpec.BPE
    return PieceModel(
        surfaces, scores, byte_ids, trainer.unk_id, is_bpe, normalizer.add_dummy_prefix
    )


def encode_texts(docs: DataFrame, model: PieceModel) -> DataFrame:
    """Tokenize ``text``, adding or replacing ``ids``, ``n_tokens`` and ``round_trips``.

    The ids match SentencePiece's output for the whole ``text``, without BOS or EOS tokens, except
    that a literal U+2581 is encoded as byte tokens instead of being treated as a space.
    ``round_trips`` is true if the ids decode back to the text. A null or empty text has no ids.
    Rows are encoded independently, duplicates included, so no shuffle is needed.
    """

    def encode_batch(texts: TextBatch) -> Columns:
        ids = model.encode(texts)
        round_trips = pc.equal(model.decode(ids), texts.strings.cast(pa.large_binary()))
        return {"ids": ids, "n_tokens": ids.value_lengths(), "round_trips": round_trips}

    schema = "ids array<int>, n_tokens long, round_trips boolean"
    return with_text_derived_columns(docs, "text", encode_batch, schema, SLICE_BYTES)


def decode_ids(df: DataFrame, model: PieceModel) -> DataFrame:
    """Decode ``ids``, adding or replacing ``text``.

    A null list decodes to an empty string and control tokens are skipped. Null and unknown ids
    decode to the model's unknown-token string, and invalid UTF-8 is replaced with U+FFFD.
    """

    @arrow_udf("binary")
    def decode_udf(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        return map(model.decode, batches)

    return df.withColumn("text", make_valid_utf8(decode_udf("ids").cast("string")))
