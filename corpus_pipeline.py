"""Build a deduplicated, redacted, mixed and tokenized training corpus from raw documents.

Each stage takes a SparkSession, the previous stage's output, the data directory and any pre-fitted models.
All stages except the last return exactly the columns of the documents table. Every stage processes texts
without truncation and returns an empty DataFrame for empty input.
"""

import logging
from argparse import ArgumentParser
from dataclasses import dataclass, replace
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lockstep.llm.languages import (
    LanguageFilters,
    fit_language_filters,
    filter_by_language_score,
)
from lockstep.llm.mixing import mix_sources
from lockstep.llm.near_duplicates import MinMaxHash, drop_near_duplicates
from lockstep.llm.pii import SpanFinder, fit_to_corpus, redact_personal_data
from lockstep.llm.queries import (
    ROTATING_WEIGHTS,
    default_piece_model,
    read_corpus_table,
)
from lockstep.llm.tokenization import PieceModel, encode_texts
from lockstep.options import require
from lockstep.session import session_builder
from lockstep.sources.tables import write_table
from lockstep.sources.workspace import staged

DOCUMENT_COLUMNS = ("doc_id", "text", "lang", "source", "n_chars")

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class PipelineModels:
    """Optional stage models. Missing models are fitted on the stage's input; a missing tokenizer uses the default."""

    languages: LanguageFilters | None = None
    personal_data: SpanFinder | None = None
    pieces: PieceModel | None = None


class StageRowCount(NamedTuple):
    """Input and output row counts for a pipeline stage."""

    stage: str
    rows_in: int
    rows_out: int


def identify_language(
    spark: SparkSession,
    docs: DataFrame,
    sf_dir: str,
    models: PipelineModels = PipelineModels(),
) -> DataFrame:
    """Set ``lang`` to the predicted language, dropping texts that are null, have no letters or match no known language.

    Ties resolve to the language with more labelled texts, and duplicate rows are preserved. Without filters
    or labels, language filtering is skipped and all texts containing a letter are returned unchanged.
    """
    docs = docs.select(*DOCUMENT_COLUMNS)
    filters = models.languages or fit_language_filters(docs)
    return (
        filter_by_language_score(docs, filters)
        if filters.languages
        else docs.filter(F.col("text").rlike(r"\p{L}"))
    )


def deduplicate(
    spark: SparkSession,
    docs: DataFrame,
    sf_dir: str,
    models: PipelineModels = PipelineModels(),
) -> DataFrame:
    """Deduplicate texts sharing 80% of their five-word shingles, keeping one row with the lowest doc_id per cluster.

    Rows with a null id, null text or no words are never clustered and are always kept.
    """
    return drop_near_duplicates(
        docs.select(*DOCUMENT_COLUMNS), MinMaxHash(similarity=0.8, shingle_words=5)
    )


def redact(
    spark: SparkSession,
    docs: DataFrame,
    sf_dir: str,
    models: PipelineModels = PipelineModels(),
) -> DataFrame:
    """Replace PII with its entity type and recompute ``n_chars``.

    All rows are kept, including duplicates. Null and empty texts are unchanged, with ``n_chars`` of null and 0
    respectively. Overlapping spans are merged and take the type of the first span.
    """
    redacted = redact_personal_data(
        docs.select(*DOCUMENT_COLUMNS), models.personal_data or fit_to_corpus(docs)
    )
    return redacted.withColumn("n_chars", F.length("text").cast("long"))


def mix(
    spark: SparkSession,
    docs: DataFrame,
    sf_dir: str,
    models: PipelineModels = PipelineModels(),
) -> DataFrame:
    """Upsample or downsample whole documents to match source weights that cycle through 1, 2 and 3.

    Texts that are null or have no words are dropped, and a null source sorts last. Ties in block allocation
    go to the earlier source, and documents are sampled by a seeded hash, so the result is deterministic.
    """
    return mix_sources(docs.select(*DOCUMENT_COLUMNS), ROTATING_WEIGHTS)


def tokenize(
    spark: SparkSession,
    docs: DataFrame,
    sf_dir: str,
    models: PipelineModels = PipelineModels(),
) -> DataFrame:
    """Replace each text with its SentencePiece token ids and flag whether they decode back to the original.

    Null or empty texts produce no tokens, and duplicate rows produce identical tokens.
    """
    encoded = encode_texts(
        docs.select(*DOCUMENT_COLUMNS),
        models.pieces or default_piece_model(),
        verify=True,
    )
    return encoded.select(
        "doc_id", "lang", "source", "n_chars", "n_tokens", "token_ids", "round_trip"
    )


STAGES = [
    ("language_id", identify_language),
    ("near_duplicates", deduplicate),
    ("personal_data", redact),
    ("source_mix", mix),
    ("tokens", tokenize),
]


def run_with_row_counts(
    spark: SparkSession, sf_dir: str, models: PipelineModels = PipelineModels()
) -> tuple[DataFrame, list[StageRowCount]]:
    """Run all stages on the documents in `sf_dir` and return the result with per-stage row counts.

    Each stage's output is written to the shared directory and read back. Fails before any stage runs if no
    tokenizer is available, or if there are texts but neither ``lang`` labels nor fitted language filters.
    """
    models = replace(models, pieces=models.pieces or default_piece_model())
    docs = read_corpus_table(spark, sf_dir)
    non_empty_docs = docs.filter("text != ''")
    can_identify_language = (
        models.languages.languages
        if models.languages
        else not non_empty_docs.filter("lang IS NOT NULL").isEmpty()
    )
    require(
        bool(can_identify_language) or non_empty_docs.isEmpty(),
        f"No language can be identified in {sf_dir}: label some texts, or pass filters fitted to labelled ones",
    )

    stage_counts, row_count = [], docs.count()
    for name, stage in STAGES:
        docs = staged(stage(spark, docs, sf_dir, models))
        stage_counts.append(StageRowCount(name, row_count, row_count := docs.count()))
        log.info("%s: %d rows in, %d rows out", *stage_counts[-1])
    return docs, stage_counts


def run(
    spark: SparkSession, sf_dir: str, models: PipelineModels = PipelineModels()
) -> DataFrame:
    """Return the tokenized corpus from `run_with_row_counts`. Row counts are only logged."""
    return run_with_row_counts(spark, sf_dir, models)[0]


def main() -> None:
    """Run the pipeline from the command line, or fit its models for later runs."""
    parser = ArgumentParser(
        description="Turn raw documents into a tokenized training corpus."
    )
    parser.add_argument(
        "--data", required=True, help="folder that holds documents.parquet"
    )
    mode_group = parser.add_mutually_exclusive_group(required=True)
    mode_group.add_argument(
        "--output",
        help="Parquet table to write; each stage's row counts go to OUTPUT_stages",
    )
    mode_group.add_argument(
        "--fit",
        metavar="FOLDER",
        help="only fit FOLDER/languages and FOLDER/personal_data",
    )
    parser.add_argument(
        "--languages",
        help="saved language filters, which documents without labels need",
    )
    parser.add_argument("--personal-data", help="saved personal data model")
    parser.add_argument(
        "--tokenizer",
        help="SentencePiece model file; by default the one in TOKENIZER_DIR",
    )
    args = parser.parse_args()
    logging.basicConfig(format="%(message)s")
    log.setLevel(logging.INFO)
    spark = session_builder().getOrCreate()

    if args.fit:
        docs = read_corpus_table(spark, args.data)
        filters = fit_language_filters(docs)
        require(
            bool(filters.languages), f"No text in {args.data} has a lang to learn from"
        )
        filters.save(spark, f"{args.fit}/languages")
        fit_to_corpus(docs).save(spark, f"{args.fit}/personal_data")
        return
    models = PipelineModels(
        args.languages and LanguageFilters.load(spark, args.languages),
        args.personal_data and SpanFinder.load(spark, args.personal_data),
        args.tokenizer and PieceModel.load(args.tokenizer),
    )
    tokenized_docs, stage_counts = run_with_row_counts(spark, args.data, models)
    write_table(tokenized_docs, args.output)
    write_table(
        spark.createDataFrame(stage_counts).coalesce(1),
        f"{args.output.rstrip('/')}_stages",
    )


if __name__ == "__main__":
    main()
