"""Test encoding and decoding against the SentencePiece library."""

import os

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings, strategies
from sentencepiece import SentencePieceProcessor

from lockstep.llm.piece_lattice import find_occurrence_ranges, build_suffix_array
from lockstep.llm.queries import document_tokens
from lockstep.llm.tokenization import decode_tokens, encode_texts
from tests.llm.texts import (
    EDGE_CASE_TEXTS,
    documents,
    make_doc_records,
    generate_text,
    with_conflicting_columns,
)
from tests.support import read_records, collect_records, values


@pytest.fixture(scope="module")
def library():
    return SentencePieceProcessor(
        model_file=os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    )


@pytest.mark.parametrize("alphabet", [[1, 2], [1, 70_000, 1_000_000]])
def test_suffix_array_binary_search_finds_all_occurrences(alphabet):
    rng = np.random.default_rng(1)
    symbols = rng.choice(alphabet, 3000)
    patterns = rng.choice(alphabet, (200, 11))
    lengths = rng.integers(1, 12, 200)
    suffix_array = build_suffix_array(symbols, 11)
    text = symbols.tolist()
    for pattern, length, lo, hi in zip(
        patterns,
        lengths,
        *find_occurrence_ranges(symbols, suffix_array, patterns, lengths),
    ):
        target = pattern[:length].tolist()
        assert sorted(suffix_array[lo:hi]) == [
            start for start in range(3000) if text[start : start + length] == target
        ]


@settings(max_examples=40, deadline=None, database=None)
@given(
    strategies.lists(
        strategies.text(" aab=-\n\r.é▁𠜎the日") | strategies.text(),
        min_size=1,
        max_size=30,
    )
)
def test_token_ids_match_sentencepiece_for_arbitrary_text(piece_model, library, texts):
    encoded = piece_model.encode(pa.array(texts))
    assert encoded.to_pylist() == library.encode(texts)
    assert piece_model.decode(encoded).to_pylist() == [
        text.replace("▁", " ") for text in texts
    ]


def test_edge_case_texts_round_trip(spark, piece_model, library):
    texts = [
        *EDGE_CASE_TEXTS,
        *EDGE_CASE_TEXTS[:5],
        " " * 77,
        "<s> <unk> <0x41>",
        generate_text(0, 40_000),
        generate_text(1, 300, "cc"),
    ]
    docs_df = with_conflicting_columns(
        documents(spark, make_doc_records([*texts, "a▁b"])), "token_ids n_tokens"
    )
    encoded_df = encode_texts(docs_df, piece_model, verify=True)
    rows = sorted(
        collect_records(decode_tokens(encoded_df, piece_model)),
        key=lambda row: row["doc_id"],
    )
    assert [row["text"] for row in rows] == [*(text or "" for text in texts), "a b"]
    assert [row["round_trip"] for row in rows] == [True] * len(texts) + [False]
    assert all(row["token_ids"] == library.encode(row["text"]) for row in rows)
    assert all(row["n_tokens"] == len(row["token_ids"]) for row in rows)


def test_decode_handles_null_special_and_invalid_token_ids(spark, piece_model, library):
    word_ids = library.encode("word")
    unk_text = library.decode([library.unk_id()])
    token_id_lists = [
        None,
        [],
        [1, *word_ids, 2],
        [*word_ids, None, -1, 99_999],
        [library.piece_to_id("<0xC3>")],
    ]
    decoded_df = decode_tokens(
        spark.createDataFrame(
            list(enumerate(token_id_lists)), "id int, token_ids array<int>"
        ),
        piece_model,
    )
    assert [text for _, text in values(decoded_df, "id", "text")] == [
        "",
        "",
        "word",
        "word" + 3 * unk_text,
        "�",
    ]


def test_query_token_ids_match_sentencepiece(spark, larger_tables, library):
    texts_by_id = {
        row["doc_id"]: row["text"] for row in read_records(larger_tables, "documents")
    }
    rows = collect_records(document_tokens(spark, larger_tables))
    assert len(rows) == len(texts_by_id)
    assert all(
        row["round_trip"]
        and row["token_ids"] == library.encode(texts_by_id[row["doc_id"]])
        for row in rows
    )
