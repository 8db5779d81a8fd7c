"""Encode text to SentencePiece token ids and decode token ids back to text."""

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from sentencepiece import SentencePieceProcessor

from lockstep.llm.arrays import (
    to_binary_array,
    to_code_points,
    counts_to_offsets,
    to_byte_buffer,
)
from lockstep.llm.frames import with_computed_columns
from lockstep.llm.piece_lattice import PieceLattice

# SentencePiece represents a space with this character.
_SPACE_MARKER = "▁"
_DECODE_BATCH_IDS = 1 << 19
_PROBE_TEXT = "  Unsegmentable ﬁnancial  disclosures,\tlockstep:\n1234.5 Ｋöp 𠜎 "


class PieceModel:
    """A SentencePiece BPE model with byte fallback and no text normalisation, as used by most language models."""

    def __init__(self, model: bytes) -> None:
        """Initialise from a serialised model. Raises ValueError if the model type is unsupported."""
        processor = SentencePieceProcessor(model_proto=model)
        piece_to_id = {}
        scores = {}
        token_bytes = []
        self._byte_ids = np.full(256, -1, np.int32)
        for token_id in range(len(processor)):
            piece = processor.id_to_piece(token_id).replace(_SPACE_MARKER, " ")
            if processor.is_byte(token_id):
                self._byte_ids[int(piece[1:-1], 16)] = token_id
                token_bytes.append(bytes([int(piece[1:-1], 16)]))
            elif processor.is_control(token_id) or processor.is_unknown(token_id):
                token_bytes.append(processor.decode([token_id]).encode())
            else:
                piece_to_id[piece], scores[piece] = token_id, processor.get_score(
                    token_id
                )
                token_bytes.append(piece.encode())
        if self._byte_ids.min() < 0 or any(
            " " in piece.lstrip(" ") for piece in piece_to_id
        ):
            raise ValueError(
                "The model must have byte fallback, and no pieces that span words"
            )

        self._unknown_id = processor.unk_id()
        self._surfaces = pa.array(token_bytes, pa.large_binary())
        self._opens_word = np.isin(
            np.arange(len(token_bytes)),
            [piece_to_id[piece] for piece in piece_to_id if piece[0] == " "],
        )
        self._lattice = PieceLattice(scores)
        self._piece_ids = np.array(
            [piece_to_id[piece] for piece in self._lattice.pieces], np.int32
        )
        if self.encode(pa.array([_PROBE_TEXT])).to_pylist() != processor.encode(
            [_PROBE_TEXT]
        ):
            raise ValueError(
                "Only byte-pair models that do not normalise text are supported"
            )

    @classmethod
    def load(cls, path: str) -> "PieceModel":
        """Load a model file. The model is serialised with each task, so executors need no access to the path."""
        with open(path, "rb") as file:
            return cls(file.read())

    def encode(self, texts: pa.Array) -> pa.Array:
        """Return the token ids of each text, encoding each distinct word only once. Texts must not be null."""
        data, text_offsets = to_byte_buffer(
            pc.replace_substring(texts, _SPACE_MARKER, " ")
        )
        if not len(data):
            return pa.array([[]] * len(texts), pa.list_(pa.int32()))
        # Prefix each text with a space, so every run of spaces starts a word. Pieces never cross word boundaries.
        has_text = np.diff(text_offsets) > 0
        data = np.insert(data, text_offsets[:-1][has_text], ord(" "))
        text_offsets = text_offsets + counts_to_offsets(has_text)
        is_word_start = np.append(data == ord(" "), True)
        is_word_start[1:] &= data != ord(" ")
        is_word_start[text_offsets] = True
        word_offsets = np.flatnonzero(is_word_start)
        words = (
            to_binary_array(data, word_offsets)
            .view(pa.large_string())
            .dictionary_encode()
        )

        encoded = self._encode_words(words.dictionary).take(words.indices)
        return pa.ListArray.from_arrays(
            encoded.offsets.take(np.searchsorted(word_offsets, text_offsets)),
            encoded.values,
        )

    def _encode_words(self, words: pa.Array) -> pa.Array:
        code_points, offsets = to_code_points(words)
        positions, pieces = self._lattice.segment(code_points, offsets)
        # Byte fallback: encode out-of-vocabulary characters as their UTF-8 bytes.
        oov_code_points = code_points[positions[pieces < 0]]
        token_counts = np.ones(len(pieces), np.int64)
        token_counts[pieces < 0] += np.searchsorted(
            [0x80, 0x800, 0x10000], oov_code_points, "right"
        )
        ids = np.repeat(self._piece_ids[pieces], token_counts)
        oov_bytes = np.frombuffer(
            oov_code_points.tobytes().decode("utf-32-le").encode(), np.uint8
        )
        ids[np.repeat(pieces < 0, token_counts)] = self._byte_ids[oov_bytes]
        return pa.ListArray.from_arrays(
            counts_to_offsets(token_counts)[np.searchsorted(positions, offsets)], ids
        )

    def decode(self, encoded: pa.Array) -> pa.Array:
        """Decode each list of token ids to text."""
        ids = encoded.flatten().fill_null(self._unknown_id).to_numpy()
        ids = np.where((ids >= 0) & (ids < len(self._surfaces)), ids, self._unknown_id)
        data, token_offsets = to_byte_buffer(self._surfaces.take(ids))
        text_offsets = token_offsets[
            counts_to_offsets(encoded.value_lengths().fill_null(0).to_numpy())
        ]
        # Strip the prefix space that the encoder added before each text's first piece.
        has_text = np.diff(text_offsets) > 0
        has_prefix_space = np.zeros(len(encoded), bool)
        has_prefix_space[has_text] = self._opens_word[
            ids[
                np.searchsorted(token_offsets, text_offsets[:-1][has_text], "right") - 1
            ]
        ]
        data = data.tobytes()
        spans = zip(
            (text_offsets[:-1] + has_prefix_space).tolist(),
            text_offsets[1:].tolist(),
            strict=True,
        )
        return pa.array(
            [data[start:end].decode(errors="replace") for start, end in spans],
            pa.string(),
        )


def encode_texts(
    docs: DataFrame, model: PieceModel, *, verify: bool = False
) -> DataFrame:
    """Add ``token_ids``, the SentencePiece encoding of the full ``text``, and the token count ``n_tokens``.

    Null or empty text yields no tokens, and control token names in the text are encoded as ordinary text. With
    `verify`, the ids are decoded and ``round_trip`` records whether the result matches the input. It matches
    unless the text contains U+2581, which SentencePiece treats as a space. Rows, including duplicates, are
    encoded independently, without a shuffle.
    Output columns overwrite columns of the same name, other columns are preserved, and empty input gives empty output.
    """

    def encode_batch(texts: pa.Array) -> dict:
        encoded = model.encode(texts)
        round_trip = pc.equal(model.decode(encoded), texts) if verify else None
        return {
            "token_ids": encoded,
            "n_tokens": encoded.value_lengths(),
            "round_trip": round_trip,
        }

    schema = "token_ids array<int>, n_tokens long" + (
        ", round_trip boolean" if verify else ""
    )
    return with_computed_columns(docs, encode_batch, schema)


def decode_tokens(df: DataFrame, model: PieceModel) -> DataFrame:
    """Decode ``token_ids`` into a ``text`` column. A null or empty list decodes to an empty string.

    Control ids are skipped, null or unknown ids decode to the model's unknown marker, and invalid UTF-8 to U+FFFD.
    """
    return with_computed_columns(
        df,
        lambda ids: {"text": model.decode(ids)},
        "text string",
        ["token_ids"],
        _DECODE_BATCH_IDS,
    )
