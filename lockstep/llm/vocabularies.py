"""A common interface to public Hugging Face and SentencePiece tokenizers: text to token ids, and token ids to bytes.

Neither tokenizer type produces a token that spans a word and the space after it. Texts can therefore be split
at that boundary, so each distinct word in a batch is encoded only once.
"""

import json
import os
import re
from abc import ABC, abstractmethod
from dataclasses import dataclass
from functools import cached_property
from itertools import batched, chain
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import sentencepiece
import tokenizers

from lockstep.llm.arrays import (
    Words,
    to_binary_array,
    counts_to_offsets,
    to_byte_buffer,
)
from lockstep.options import require

_SPACE, _PIECE_SPACE = ord(" "), "▁"
# A byte-level vocabulary maps these bytes to themselves, and the rest to consecutive characters from U+0100.
_VISIBLE_BYTES = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
# The last two UTF-8 bytes of each non-ASCII whitespace character. U+180E was whitespace in older Unicode versions.
_WIDE_SPACE_ENDS = [
    int.from_bytes(chr(code).encode()[-2:])
    for code in range(0x80, 0x3001)
    if chr(code).isspace() or code == 0x180E
]
_WORDS_PER_CALL = 256
_ID_LISTS = pa.large_list(pa.int32())


def split_space_prefixed_words(texts: pa.Array) -> Words:
    """Prefix each text with a space, then split before every space that follows a non-whitespace character."""
    data, offsets = to_byte_buffer(texts)
    data = np.insert(data, offsets[:-1], _SPACE)
    offsets = offsets + np.arange(len(offsets))
    space_positions = np.flatnonzero(data == _SPACE)
    prev_two_bytes = (
        data.take(space_positions - 2, mode="clip").astype(np.uint16) << 8
        | data[space_positions - 1]
    )
    is_word_start = (data[space_positions - 1] > _SPACE) & ~np.isin(
        prev_two_bytes, _WIDE_SPACE_ENDS
    )
    is_word_start[np.searchsorted(space_positions, offsets[:-1])] = True
    word_offsets = np.append(space_positions[is_word_start], len(data))
    encoded = to_binary_array(data, word_offsets).dictionary_encode()
    return Words(
        encoded.dictionary,
        encoded.indices.to_numpy(),
        np.diff(np.searchsorted(word_offsets, offsets)),
    )


class Vocabulary(ABC):
    """Base class for tokenizers that are serialised to Spark tasks as their file contents."""

    @property
    @abstractmethod
    def spellings(self) -> pa.Array:
        """The bytes of each token, indexed by token id."""

    @abstractmethod
    def encode(self, words: pa.Array) -> pa.Array:
        """Return the token ids of each word from `split_space_prefixed_words`, without special tokens."""

    @cached_property
    def lengths(self) -> np.ndarray:
        """The byte length of each token, indexed by token id."""
        return pc.binary_length(self.spellings).to_numpy()

    def spells(self, encoded: pa.Array, words: pa.Array) -> np.ndarray:
        """Return whether each list of token ids decodes back to the bytes of its word."""
        data, offsets = to_byte_buffer(self.spellings.take(encoded.values))
        return pc.equal(
            to_binary_array(data, offsets[encoded.offsets.to_numpy()]), words
        ).to_numpy(zero_copy_only=False)


@dataclass(frozen=True)
class ByteLevelVocabulary(Vocabulary):
    """A byte-level BPE tokenizer backed by the Hugging Face tokenizers library."""

    definition: str

    @classmethod
    def load(cls, path: str) -> "ByteLevelVocabulary":
        """Load a JSON file, rejecting tokenizers that normalise text or do not pre-tokenize it into words."""
        definition = Path(path).read_text("utf-8")
        config = json.loads(definition)
        pre_tokenizer = config["pre_tokenizer"] or {}
        is_byte_level = pre_tokenizer.get("type") == "ByteLevel" and pre_tokenizer.get(
            "use_regex", True
        )
        require(
            is_byte_level and not config["normalizer"],
            f"{path} is no plain byte-level tokenizer",
        )
        require(
            all(token["special"] for token in config["added_tokens"]),
            f"{path} has added ordinary tokens",
        )
        return cls(definition)

    @cached_property
    def _tokenizer(self) -> tokenizers.Tokenizer:
        # Default to a single thread: each task has one core, and Spark already uses the others.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        tokenizer = tokenizers.Tokenizer.from_str(self.definition)
        tokenizer.encode_special_tokens = True
        tokenizer.no_padding()
        tokenizer.no_truncation()
        return tokenizer

    @cached_property
    def spellings(self) -> pa.Array:
        byte_decoder = dict(
            enumerate(sorted(set(range(0x100)) - set(_VISIBLE_BYTES)), 0x100)
        )
        tokens = map(
            self._tokenizer.id_to_token, range(self._tokenizer.get_vocab_size())
        )
        return pa.array(
            [
                token.translate(byte_decoder).encode("latin-1", "replace")
                for token in tokens
            ],
            pa.large_binary(),
        )

    def encode(self, words: pa.Array) -> pa.Array:
        encodings = (
            self._tokenizer.encode_batch_fast(
                [batch], is_pretokenized=True, add_special_tokens=False
            )[0]
            for batch in batched(
                words.cast(pa.large_string()).to_numpy(zero_copy_only=False),
                _WORDS_PER_CALL,
            )
        )
        ids = np.fromiter(
            chain.from_iterable(encoding.ids for encoding in encodings), np.int32
        )
        return pa.LargeListArray.from_arrays(
            np.searchsorted(
                counts_to_offsets(self.lengths[ids]), to_byte_buffer(words)[1]
            ),
            ids,
        )


@dataclass(frozen=True)
class PieceVocabulary(Vocabulary):
    """A SentencePiece tokenizer that prefixes each text with a space."""

    model: bytes

    @classmethod
    def load(cls, path: str) -> "PieceVocabulary":
        """Load a model file, rejecting models that drop spaces or have multi-word pieces."""
        vocabulary = cls(Path(path).read_bytes())
        token_bytes = vocabulary.spellings.to_pylist()
        preserves_spaces = (
            b"".join(
                token_bytes[token_id]
                for token_id in vocabulary._processor.encode(" a  ")
            )
            == b"  a  "
        )
        require(
            preserves_spaces,
            f"{path} must keep all spaces and put one before each text",
        )
        require(
            not any(re.search(b"[^ ] ", piece) for piece in token_bytes),
            f"{path} has pieces of several words",
        )
        return cls(vocabulary.model)

    @cached_property
    def _processor(self) -> sentencepiece.SentencePieceProcessor:
        return sentencepiece.SentencePieceProcessor(model_proto=self.model)

    @cached_property
    def spellings(self) -> pa.Array:
        ids = list(range(self._processor.vocab_size()))
        token_bytes = (
            (
                bytes.fromhex(piece[3:5])
                if is_byte
                else piece.replace(_PIECE_SPACE, " ").encode()
            )
            for piece, is_byte in zip(
                self._processor.id_to_piece(ids),
                self._processor.is_byte(ids),
                strict=True,
            )
        )
        return pa.array(token_bytes, pa.large_binary())

    def encode(self, words: pa.Array) -> pa.Array:
        unprefixed_words = (
            pc.binary_replace_slice(words, 0, 1, "")
            .cast(pa.large_string())
            .to_numpy(zero_copy_only=False)
        )
        # SentencePiece returns no tokens for an empty string, not even the prefix space.
        space_ids = [self._processor.piece_to_id(_PIECE_SPACE)]
        encoded_batches = (
            self._processor.encode(list(batch), num_threads=1)
            for batch in batched(unprefixed_words, _WORDS_PER_CALL)
        )
        return pa.concat_arrays(
            [
                pa.array([ids or space_ids for ids in batch_ids], _ID_LISTS)
                for batch_ids in encoded_batches
            ]
        )
