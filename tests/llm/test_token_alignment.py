"""Test token alignment against a byte-range comparison of both tokenizer libraries' full-text encodings."""

import json
from collections import Counter
from functools import cache
from itertools import accumulate
from random import Random

import numpy as np
import pytest
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from lockstep.llm.queries import (
    BYTE_LEVEL_MODEL,
    PIECE_MODEL,
    token_alignments,
    tokenizer_path,
)
from lockstep.llm.token_alignment import (
    ALIGNMENT_COLUMNS,
    align_tokens,
    count_links,
    score_links,
    find_terminal_nodes,
)
from lockstep.llm.vocabularies import ByteLevelVocabulary, PieceVocabulary
from tests.llm.brute_force import digest
from tests.llm.texts import (
    EDGE_CASE_TEXTS,
    documents,
    write_corpus,
    make_doc_records,
    generate_text,
    with_conflicting_columns,
)
from tests.support import assert_same_rows, read_records, collect_records, values


@cache
def libraries():
    byte_tokenizer = Tokenizer.from_file(tokenizer_path(BYTE_LEVEL_MODEL))
    byte_tokenizer.encode_special_tokens = True
    return byte_tokenizer, SentencePieceProcessor(
        model_file=tokenizer_path(PIECE_MODEL)
    )


def compute_expected_alignment(text):
    byte_tokenizer, piece_tokenizer = libraries()
    encoding = byte_tokenizer.encode(f" {text}", add_special_tokens=False)
    b_ids = piece_tokenizer.encode(text or "")
    piece_bytes = [
        (
            bytes([int(piece[1:-1], 16)])
            if piece_tokenizer.is_byte(token_id)
            else piece.replace("▁", " ").encode()
        )
        for token_id, piece in zip(b_ids, map(piece_tokenizer.id_to_piece, b_ids))
    ]
    tokenizations = [
        list(zip(encoding.ids, map(len, encoding.tokens))),
        list(zip(b_ids, map(len, piece_bytes))),
    ]
    if b"".join(piece_bytes) != f" {text}".encode():
        tokenizations = [[], []]

    end_offsets = [
        list(accumulate(length for _, length in tokens)) for tokens in tokenizations
    ]
    shared_boundaries = set(end_offsets[0]) & set(end_offsets[1])
    group_ids = [
        list(accumulate((end in shared_boundaries for end in offsets), initial=0))[:-1]
        for offsets in end_offsets
    ]
    groups = [([], []) for _ in shared_boundaries]
    for side, tokens in enumerate(tokenizations):
        for (token_id, _), group_id in zip(tokens, group_ids[side]):
            groups[group_id][side].append(str(token_id))
    byte_to_token = [
        [i for i, (_, length) in enumerate(tokens) for _ in range(length)]
        for tokens in tokenizations
    ]
    link_counts = Counter(
        (tokenizations[0][a][0], tokenizations[1][b][0])
        for a, b in set(zip(*byte_to_token))
    )
    return {
        "n_a": len(tokenizations[0]),
        "n_b": len(tokenizations[1]),
        "n_groups": len(shared_boundaries),
        "n_links": link_counts.total(),
        "a_ids": [token_id for token_id, _ in tokenizations[0]],
        "b_ids": [token_id for token_id, _ in tokenizations[1]],
        "a_groups": group_ids[0],
        "b_groups": group_ids[1],
        "groups": ";".join("|".join(map(",".join, group)) for group in groups),
        "links": [
            {"a_id": a, "b_id": b, "uses": occurrences}
            for (a, b), occurrences in sorted(link_counts.items())
        ],
    }


def compute_expected_query_rows(docs):
    alignments = [compute_expected_alignment(doc.get("text")) for doc in docs]
    doc_counts = Counter(
        (link["a_id"], link["b_id"]) for row in alignments for link in row["links"]
    )
    max_counts = Counter()
    for (a_id, _), count in doc_counts.items():
        max_counts[a_id] = max(max_counts[a_id], count)
    rows = []
    for doc, row in zip(docs, alignments):
        link_stats = [
            (
                link["uses"],
                doc_counts[link["a_id"], link["b_id"]],
                max_counts[link["a_id"]],
            )
            for link in row["links"]
        ]
        rows.append({name: row[name] for name in ("n_a", "n_b", "n_groups", "n_links")})
        rows[-1] |= {
            "doc_id": doc.get("doc_id"),
            "n_best": sum(
                occurrences
                for occurrences, count, max_count in link_stats
                if count == max_count
            ),
            "count_sum": sum(
                occurrences * count for occurrences, count, _ in link_stats
            ),
            "groups_sha256": row["groups"] and digest(row["groups"]),
        }
    return rows


@pytest.fixture(scope="module")
def vocabularies():
    return ByteLevelVocabulary.load(
        tokenizer_path(BYTE_LEVEL_MODEL)
    ), PieceVocabulary.load(tokenizer_path(PIECE_MODEL))


def test_pointer_jumping_finds_terminal_nodes_of_long_and_branching_chains():
    assert find_terminal_nodes(np.array([2, 2, 2, 3, 5, 6, 6])).tolist() == [
        2,
        2,
        2,
        3,
        6,
        6,
        6,
    ]
    assert set(find_terminal_nodes(np.minimum(np.arange(100_000) + 1, 99_999))) == {
        99_999
    }


@pytest.mark.parametrize("memory_bytes", [0, 1 << 25])
def test_alignment_columns_match_full_text_reference(
    spark, settings, vocabularies, memory_bytes
):
    rng = Random(1)
    fragments = [*"    ab'.1é中😀\n\t\r\x00\x1c\x85\xa0\u2003\u2029\u3000\u180e"]
    fragments += ["the", "'s", "<s>", "<|endoftext|>", "<0x41>"]
    texts = ["".join(rng.choices(fragments, k=rng.randrange(25))) for _ in range(4000)]
    texts += [
        *EDGE_CASE_TEXTS,
        *EDGE_CASE_TEXTS,
        "a ▁ b",
        " " * 70,
        generate_text(0, 20_000, "bb"),
        generate_text(0, 300, "cc"),
    ]
    docs_df = with_conflicting_columns(
        documents(spark, make_doc_records(texts)), "links groups n_a"
    )
    with settings({"spark.sql.execution.arrow.maxRecordsPerBatch": "300"}):
        rows = collect_records(
            align_tokens(docs_df, *vocabularies, memory_bytes=memory_bytes)
        )
    assert len(rows) == len(texts)
    for row in rows:
        assert {
            name: row[name] for name in ALIGNMENT_COLUMNS
        } == compute_expected_alignment(row["text"]), repr(row["text"])
    assert {row["text"] for row in rows if not row["n_a"]} == {None, "", "a ▁ b"}
    assert (
        values(
            align_tokens(docs_df.filter("text IS NULL"), *vocabularies),
            "groups",
            "links",
        )
        == [("", [])] * 2
    )


@pytest.mark.parametrize("broadcast_pairs", [0, 2, 100])
def test_marks_all_tied_links_as_best_and_counts_pairs_once_per_document(
    spark, broadcast_pairs
):
    links = [
        [(1, 7, 5), (1, 9, 1)],
        [(1, 7, 1), (1, 8, 2)],
        [(1, 8, 1), (2, 7, 3)],
        [],
        None,
    ]
    schema = f"id int, links {ALIGNMENT_COLUMNS['links']}"
    aligned_df = with_conflicting_columns(
        spark.createDataFrame(list(enumerate(links)), schema), "row_key n_best a_id"
    )
    counts = values(count_links(aligned_df), "a_id", "b_id", "documents", "is_best")
    assert counts == [
        (1, 7, 2, True),
        (1, 8, 2, True),
        (1, 9, 1, False),
        (2, 7, 1, True),
    ]
    scores = values(
        score_links(aligned_df, broadcast_pairs), "id", "n_best", "count_sum", "row_key"
    )
    assert scores == [
        (0, 5, 11, "own"),
        (1, 3, 6, "own"),
        (2, 4, 5, "own"),
        (3, 0, 0, "own"),
        (4, 0, 0, "own"),
    ]


def test_query_matches_reference_implementation(spark, sample_tables, tmp_path):
    edge_case_dir = write_corpus(
        tmp_path,
        [
            *make_doc_records([*EDGE_CASE_TEXTS, "▁", generate_text(1)]) * 2,
            {"text": generate_text(2)},
        ],
    )
    for data_dir in (edge_case_dir, sample_tables):
        assert_same_rows(
            collect_records(token_alignments(spark, data_dir)),
            compute_expected_query_rows(read_records(data_dir, "documents")),
        )


def test_rejects_tokenizer_with_normalizer(vocabularies, tmp_path):
    tokenizer_config = json.loads(vocabularies[0].definition) | {
        "normalizer": {"type": "Lowercase"}
    }
    (tmp_path / "lower.json").write_text(json.dumps(tokenizer_config))
    with pytest.raises(ValueError, match="no plain byte-level tokenizer"):
        ByteLevelVocabulary.load(f"{tmp_path}/lower.json")
