"""Queries that run the corpus operators on full tables. Each takes a Spark session and a data directory."""

import os

from pyspark.sql import DataFrame, SparkSession

from lockstep.functions.sql import aliased_exprs
from lockstep.llm.filter_audit import audit_filters, evaluate_filters
from lockstep.llm.languages import fit_language_filters, identify_languages
from lockstep.llm.mixing import Mixture, plan_mix
from lockstep.llm.near_duplicates import MinMaxHash, find_near_duplicate_groups
from lockstep.llm.page_text import extract_main_text
from lockstep.llm.pii import find_personal_data, fit_to_corpus
from lockstep.llm.pii_patterns import PATTERN_KINDS
from lockstep.llm.quality import score_quality, build_language_references
from lockstep.llm.repeated_passages import remove_repeated_passages
from lockstep.llm.similar_vectors import similar_vector_groups
from lockstep.llm.token_alignment import align_tokens, score_links
from lockstep.llm.tokenization import PieceModel, encode_texts
from lockstep.llm.toxicity import fit_severity_model, score_toxicity
from lockstep.llm.vocabularies import ByteLevelVocabulary, PieceVocabulary
from lockstep.options import require
from lockstep.sources.tables import table_path

ROTATING_WEIGHTS = Mixture(weights=(1, 2, 3), max_epochs=3)
PIECE_MODEL = "piece_bpe_32k.model"
BYTE_LEVEL_MODEL = "byte_bpe_50k.json"


def read_corpus_table(
    spark: SparkSession, data_dir: str, table_name: str = "documents"
) -> DataFrame:
    """Read a corpus table: documents, labels, pages or embeddings."""
    return spark.read.parquet(table_path(data_dir, table_name))


def tokenizer_path(filename: str, directory: str | None = None) -> str:
    """Return the path of a tokenizer file in `directory`, which defaults to the TOKENIZER_DIR environment variable."""
    directory = directory or os.environ.get("TOKENIZER_DIR")
    require(bool(directory), f"Set TOKENIZER_DIR to the folder that holds {filename}")
    require(
        os.path.isfile(path := os.path.join(directory, filename)),
        f"The tokenizer folder {directory} holds no {filename}",
    )
    return path


def default_piece_model() -> PieceModel:
    """Load the 32,000-piece SentencePiece model from the default tokenizer directory."""
    return PieceModel.load(tokenizer_path(PIECE_MODEL))


def toxicity_grades(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit a toxicity severity model on the labelled documents and score every document."""
    docs = read_corpus_table(spark, data_dir)
    labels = read_corpus_table(spark, data_dir, "labels").selectExpr(
        "doc_id", "toxic AS grade"
    )
    scored = score_toxicity(docs, fit_severity_model(docs, labels))
    return scored.select("doc_id", "expected_severity", "grade", "p_toxic", "toxic")


def personal_data_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """List each document's PII spans as kind:start:end, with counts and a digest of the regex matches."""
    docs = read_corpus_table(spark, data_dir)

    def format_spans(column: str) -> str:
        return f"array_join(transform({column}, span -> concat_ws(':', span.kind, span.start, span.end)), ',')"

    return find_personal_data(docs, fit_to_corpus(docs)).selectExpr(
        "doc_id",
        *(
            f"bigint(size(filter(pattern_spans, span -> span.kind = '{kind}'))) AS n_{kind}"
            for kind in PATTERN_KINDS
        ),
        f"sha2({format_spans('pattern_spans')}, 256) AS base_sha256",
        f"{format_spans('spans')} AS spans",
    )


def near_duplicate_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group each label's vectors with a cosine similarity of at least 0.93, and keep the first of each group."""
    return similar_vector_groups(
        read_corpus_table(spark, data_dir, "embeddings"), min_cosine=0.93
    )


def document_tokens(
    spark: SparkSession, data_dir: str, model_path: str | None = None
) -> DataFrame:
    """Tokenize every document with a SentencePiece model and verify the encode/decode round trip."""
    model = PieceModel.load(model_path) if model_path else default_piece_model()
    encoded = encode_texts(read_corpus_table(spark, data_dir), model, verify=True)
    return encoded.select("doc_id", "n_tokens", "token_ids", "round_trip")


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit a language identifier on a 75% training split and predict the language of every document."""
    is_held_out = "coalesce(crc32(string(doc_id)) % 4 = 2, false)"
    docs = read_corpus_table(spark, data_dir).selectExpr(
        "doc_id", "text", "lang", f"{is_held_out} AS held_out"
    )
    predictions = identify_languages(
        docs, fit_language_filters(docs.filter("doc_id IS NOT NULL AND NOT held_out"))
    )
    return predictions.select("doc_id", "held_out", "lang_pred", "score")


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Plan a corpus-sized data mixture with source weights cycling through 1, 2 and 3, capped at three epochs."""
    plan = plan_mix(read_corpus_table(spark, data_dir), ROTATING_WEIGHTS)
    return plan.select("doc_id", "size", "source_size", "target", "taken", "source")


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the main text of every web page."""
    extracted = extract_main_text(read_corpus_table(spark, data_dir, "pages"))
    return extracted.selectExpr(
        "page_id", "url", "text", "bigint(length(text)) AS n_chars", "n_shared_lines"
    )


def near_duplicate_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group the documents that share at least 85% of their five-word shingles, and keep the first of each group."""
    return find_near_duplicate_groups(
        read_corpus_table(spark, data_dir), MinMaxHash(similarity=0.85)
    )


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove every 20-word window seen earlier in the corpus, and return a digest of each document's remaining text."""
    cleaned = remove_repeated_passages(
        read_corpus_table(spark, data_dir), window_words=20
    )
    return cleaned.selectExpr(
        "doc_id", "n_words", "n_removed", "sha2(kept_text, 256) AS kept_sha256"
    )


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every document against its language's character and word distributions, and flag which to keep."""
    docs = read_corpus_table(spark, data_dir).select("doc_id", "text", "lang")
    return score_quality(docs, build_language_references(docs)).drop("text", "lang")


def token_alignments(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Align every document's byte-level tokens with its SentencePiece tokens, and score the links by frequency."""
    byte_vocab = ByteLevelVocabulary.load(
        tokenizer_path(BYTE_LEVEL_MODEL, tokenizer_dir)
    )
    piece_vocab = PieceVocabulary.load(tokenizer_path(PIECE_MODEL, tokenizer_dir))
    count_cols = ["n_a", "n_b", "n_groups", "n_links"]
    aligned = align_tokens(
        read_corpus_table(spark, data_dir),
        byte_vocab,
        piece_vocab,
        [*count_cols, "groups", "links"],
    )
    hashed = aligned.selectExpr(
        "doc_id",
        *count_cols,
        "links",
        "if(n_a = 0, '', sha2(groups, 256)) AS groups_sha256",
    )
    return score_links(hashed).select(
        "doc_id", *count_cols, "n_best", "count_sum", "groups_sha256"
    )


def filter_interactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report what each step removes, including labelled documents, by source and for every ordering of five filters."""
    labels = read_corpus_table(spark, data_dir, "labels").groupBy("doc_id")
    labels = labels.agg(
        *aliased_exprs(is_good="bool_or(quality = 1)", is_toxic="bool_or(toxic = 1)")
    )
    filter_results = evaluate_filters(
        read_corpus_table(spark, data_dir).select("doc_id", "text", "source")
    )
    loss_conditions = {"good_lost": "is_good", "toxic_lost": "is_toxic"}
    return audit_filters(
        filter_results.join(labels, "doc_id", "left"), losses=loss_conditions
    )
